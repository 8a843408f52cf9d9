"""DuckDB reference queries for the audits of the stored tables."""

from peerloom.operators.outcomes_sql import CHECK_OUTCOMES, FIRST_PASSES, REVIEWS

XP_VIOLATIONS = f"""
WITH outcomes AS ({CHECK_OUTCOMES}),
findings(check_id, rule) AS (
    SELECT check_id, 'unknown_check' FROM xp ANTI JOIN outcomes USING (check_id)
    UNION SELECT check_id, 'above_max' FROM outcomes JOIN tasks ON title = task WHERE xp_amount > max_xp
    UNION SELECT check_id, 'not_successful' FROM outcomes WHERE xp_amount IS NOT NULL AND outcome <> 'success'
    UNION SELECT check_id, 'missing_award' FROM outcomes WHERE xp_amount IS NULL AND outcome = 'success'
    UNION SELECT check_id, 'repeated_award' FROM xp SEMI JOIN outcomes USING (check_id)
          GROUP BY check_id HAVING count(*) > 1
)
SELECT *, (SELECT count(*) FROM xp WHERE xp.check_id = findings.check_id) AS awards FROM findings
"""

PROTOCOL_VIOLATIONS = f"""
WITH stages AS (
    SELECT stage, check_id, count(*) FILTER (state = 'Start') AS starts,
           count(*) FILTER (state IN ('Success', 'Failure')) AS verdicts
    FROM (SELECT 'p2p' AS stage, check_id, state FROM p2p
          UNION ALL SELECT 'verter', check_id, state FROM verter)
    GROUP BY ALL
), findings(check_id, rule) AS (
    SELECT id, 'no_p2p' FROM checks WHERE id NOT IN (SELECT check_id FROM p2p)
    UNION SELECT check_id, stage || '_no_start' FROM stages WHERE verdicts > 0 AND starts = 0
    UNION SELECT check_id, stage || '_repeated_start' FROM stages WHERE starts > 1
    UNION SELECT check_id, stage || '_repeated_verdict' FROM stages WHERE verdicts > 1
    UNION SELECT check_id, 'verter_without_p2p_success' FROM verter
          WHERE check_id NOT IN (SELECT check_id FROM p2p WHERE state = 'Success')
    UNION SELECT check_id, 'several_open_reviews' FROM ({REVIEWS})
          WHERE start_us IS NOT NULL AND end_us IS NULL
          QUALIFY count(*) OVER (PARTITION BY peer, task, checking_peer) > 1
)
FROM findings WHERE check_id IN (SELECT id FROM checks)
"""

PREREQUISITE_VIOLATIONS = f"""
SELECT id AS check_id, c.peer, c.task, date, parent_task, passed_on
FROM checks c JOIN tasks ON title = c.task
LEFT JOIN ({FIRST_PASSES}) p ON p.peer = c.peer AND p.task = parent_task
WHERE parent_task IS NOT NULL AND (passed_on <= date) IS NOT TRUE
"""

ATTENDANCE_VIOLATIONS = """
SELECT peer, date, count(*) FILTER (state = 1) AS entries, count(*) FILTER (state = 2) AS exits
FROM time_tracking GROUP BY ALL HAVING entries <> exits
"""

LEDGER_RECONCILIATION = """
SELECT checking_peer, checked_peer, coalesce(booked, 0)::BIGINT AS ledger_points,
       coalesce(starts, 0) AS log_points, ledger_points - log_points AS difference,
       CASE WHEN booked IS NULL THEN 'not_in_ledger' WHEN log_points = 0 THEN 'not_in_log'
            ELSE 'different' END AS problem
FROM (SELECT checking_peer, checked_peer, sum(points_amount) AS booked FROM transferred_points GROUP BY ALL)
FULL JOIN (SELECT checking_peer, peer AS checked_peer, count(*) AS starts
           FROM p2p JOIN checks ON checks.id = check_id WHERE state = 'Start' GROUP BY ALL)
USING (checking_peer, checked_peer)
WHERE difference <> 0
"""
