"""DuckDB SQL queries for the experience point (XP) reports."""

from peerloom.operators.outcomes_sql import CHECK_OUTCOMES

EARNED_XP = f"""
SELECT check_id, peer, task, xp_amount AS xp
FROM ({CHECK_OUTCOMES}) WHERE outcome = 'success' AND xp_amount IS NOT NULL
"""

_TOTALS = """
SELECT peer, sum(xp_amount)::BIGINT AS xp FROM checks c JOIN xp a ON a.check_id = c.id GROUP BY ALL
"""

TOP_XP_PEER = f"FROM ({_TOTALS}) QUALIFY row_number() OVER (ORDER BY xp DESC, peer) = 1"

XP_LEADERBOARD = f"""
WITH everyone AS (
    SELECT nickname AS peer, coalesce(xp, 0) AS xp FROM peers LEFT JOIN ({_TOTALS}) t ON t.peer = nickname
)
SELECT peer, xp, rank() OVER (ORDER BY xp DESC) AS place,
       (SELECT min(o.xp) FROM everyone o WHERE o.xp > e.xp) - xp AS xp_to_next
FROM everyone e
"""
