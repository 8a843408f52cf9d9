"""DuckDB reference queries for the study activity reports, using their default parameters."""

from peerloom.operators.curriculum_sql import BLOCK_OF_TASK
from peerloom.operators.outcomes_sql import CHECK_OUTCOMES

MOST_CHECKED_TASKS = """
SELECT date AS day, task, count(*) AS amount FROM checks GROUP BY date, task
QUALIFY amount = max(amount) OVER (PARTITION BY date)
"""

LUCKY_DAYS = f"""
WITH marks AS (
    SELECT date, check_id,
           coalesce(start_us, (SELECT min(time_us) FROM p2p WHERE p2p.check_id = o.check_id)) AS began,
           if(outcome = 'success' AND 10 * xp_amount::BIGINT >= 8 * max_xp::BIGINT, '+', ' ') AS mark
    FROM ({CHECK_OUTCOMES}) o LEFT JOIN tasks ON title = task WHERE outcome <> 'pending'
), runs AS (
    SELECT date, unnest(string_split(string_agg(mark, '' ORDER BY began NULLS LAST, check_id), ' ')) AS run
    FROM marks GROUP BY date
)
SELECT date AS day, max(length(run)) AS longest_run FROM runs GROUP BY date HAVING longest_run >= 2
"""

BIRTHDAY_CHECKS = f"""
SELECT success_peers, failure_peers,
       round(100 * success_peers / (SELECT nullif(count(*), 0) FROM peers))::BIGINT AS success_pct,
       round(100 * failure_peers / (SELECT nullif(count(*), 0) FROM peers))::BIGINT AS failure_pct
FROM (SELECT count(DISTINCT peer) FILTER (outcome = 'success') AS success_peers,
             count(DISTINCT peer) FILTER (outcome = 'failure') AS failure_peers
      FROM ({CHECK_OUTCOMES}) JOIN peers ON nickname = peer
      WHERE strftime(date, '%m-%d') = strftime(birthday, '%m-%d'))
"""

CHECK_ACTIVITY_TOTALS = f"""
SELECT block, month, count(*) AS attempts, count(*) FILTER (outcome = 'success') AS successes,
       count(*) FILTER (outcome = 'failure') AS failures, count(*) FILTER (outcome = 'pending') AS pending,
       count(DISTINCT peer) AS active_peers
FROM (SELECT *, coalesce({BLOCK_OF_TASK}, '(none)') AS block, strftime(date, '%Y-%m') AS month
      FROM ({CHECK_OUTCOMES}))
GROUP BY CUBE (block, month)
"""

COHORT_RETENTION = """
WITH active AS (SELECT peer, date FROM checks UNION SELECT peer, date FROM time_tracking),
members AS (SELECT peer, date_trunc('month', min(date)) AS began FROM active GROUP BY peer),
sizes AS (SELECT began, count(*) AS cohort_size FROM members GROUP BY began)
SELECT strftime(began, '%Y-%m') AS cohort, date_diff('month', began, date)::INT AS months_later,
       count(DISTINCT peer) AS active_peers, cohort_size, count(DISTINCT peer) / cohort_size AS retention
FROM active JOIN members USING (peer) JOIN sizes USING (began)
GROUP BY cohort, months_later, cohort_size
"""
