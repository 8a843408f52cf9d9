"""DuckDB SQL queries for upserting into and rebuilding the points ledger."""


def _merge_transfers_sql(extra_points_sql: str) -> str:
    return f"""
    WITH transfers AS (
        SELECT checking_peer, peer AS checked_peer, count(*) FILTER (state = 'Start') AS starts,
               starts + {extra_points_sql} AS opening
        FROM (SELECT DISTINCT * FROM check_calls)
        WHERE kind = 'p2p' AND state IN ('Start', 'Success', 'Failure')
          AND peer IN (SELECT nickname FROM peers) AND checking_peer IN (SELECT nickname FROM peers)
        GROUP BY 1, 2 HAVING opening > 0
    )
    SELECT checking_peer, checked_peer, id AS stored_id,
           if(id IS NULL, opening, points_amount + coalesce(starts, 0)) AS points_amount,
           CASE WHEN id IS NULL THEN 'inserted' WHEN starts > 0 THEN 'updated' ELSE 'unchanged' END AS action
    FROM transferred_points FULL JOIN transfers USING (checking_peer, checked_peer)
    """


APPLY_POINT_TRANSFERS = _merge_transfers_sql("0")
APPLY_POINT_TRANSFERS_CODED = _merge_transfers_sql(
    "(arg_min(state, seq) <> 'Start')::INT"
)

REBUILD_LEDGER = """
SELECT checking_peer, peer AS checked_peer, count(DISTINCT check_id) AS points_amount,
       count(*) FILTER (state <> 'Start') AS verdict_rows
FROM checks JOIN p2p ON check_id = checks.id GROUP BY ALL
"""

REBUILD_LEDGER_CODED = f"""
SELECT * REPLACE (verdict_rows AS points_amount) FROM ({REBUILD_LEDGER}) WHERE verdict_rows > 0
"""
