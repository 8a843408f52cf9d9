"""DuckDB SQL queries for check outcomes and reviews."""

CHECK_OUTCOMES = """
WITH stages AS (
    SELECT stage, check_id, min(time_us) FILTER (state = 'Start') AS start_us,
           CASE WHEN bool_or(state = 'Failure') THEN 'failure'
                WHEN bool_or(state = 'Success') THEN 'success' ELSE 'open' END AS result
    FROM (SELECT 'p2p' AS stage, check_id, state, time_us FROM p2p
          UNION ALL SELECT 'verter', check_id, state, time_us FROM verter)
    GROUP BY stage, check_id
)
SELECT c.id AS check_id, c.peer, c.task, c.date, p.start_us,
       coalesce(p.result, 'none') AS p2p_state, coalesce(v.result, 'none') AS verter_state,
       CASE WHEN 'failure' IN (p2p_state, verter_state) THEN 'failure'
            WHEN p2p_state = 'success' AND verter_state IN ('success', 'none') THEN 'success'
            ELSE 'pending' END AS outcome,
       (SELECT max(xp_amount) FROM xp WHERE xp.check_id = c.id) AS xp_amount
FROM checks c
LEFT JOIN (FROM stages WHERE stage = 'p2p') p ON p.check_id = c.id
LEFT JOIN (FROM stages WHERE stage = 'verter') v ON v.check_id = c.id
"""

FIRST_PASSES = f"""
SELECT peer, task, min(date) AS passed_on FROM ({CHECK_OUTCOMES}) WHERE outcome = 'success' GROUP BY ALL
"""

REVIEWS = """
SELECT check_id, checking_peer, peer, task, date,
       min(time_us) FILTER (state = 'Start') AS start_us,
       min(time_us) FILTER (state IN ('Success', 'Failure')) AS end_us,
       CASE WHEN bool_or(state = 'Failure') THEN 'failed'
            WHEN bool_or(state = 'Success') THEN 'passed' ELSE 'unfinished' END AS result
FROM p2p JOIN checks ON checks.id = check_id
GROUP BY check_id, checking_peer, peer, task, date
"""
