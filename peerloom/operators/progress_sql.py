"""DuckDB SQL for the progress reports, using their default parameters."""

from peerloom.operators.curriculum_sql import (
    BLOCK_OF_TASK,
    PREREQUISITE_CLOSURE,
    TASK_BLOCKS,
)
from peerloom.operators.outcomes_sql import CHECK_OUTCOMES, FIRST_PASSES

FINISHED_BLOCK = f"""
WITH wanted AS (SELECT title FROM ({TASK_BLOCKS}) WHERE block = 'G')
SELECT peer, max(passed_on) AS day FROM ({FIRST_PASSES}) JOIN wanted ON title = task
GROUP BY peer HAVING count(*) = (SELECT count(*) FROM wanted)
"""

BLOCKS_STARTED = f"""
SELECT nickname IN (SELECT peer FROM checks WHERE {BLOCK_OF_TASK} = 'NET') AS one,
       nickname IN (SELECT peer FROM checks WHERE {BLOCK_OF_TASK} = 'DB') AS two
FROM peers
"""

BLOCK_PARTICIPATION = f"""
SELECT round(avg(100 * (one AND NOT two)::INT))::BIGINT AS block1_pct,
       round(avg(100 * (two AND NOT one)::INT))::BIGINT AS block2_pct,
       round(avg(100 * (one AND two)::INT))::BIGINT AS both_pct,
       round(avg(100 * (NOT one AND NOT two)::INT))::BIGINT AS neither_pct
FROM ({BLOCKS_STARTED})
"""

PASSED_TWO_NOT_THIRD = f"""
SELECT peer FROM ({FIRST_PASSES}) GROUP BY peer
HAVING list_has_all(list(task), ['G3_text_tools', 'NET1_sockets'])
   AND NOT list_contains(list(task), 'DB1_flat_store')
"""

PEER_TRANSCRIPT = f"""
SELECT peer, task, count(*) AS attempts, count(*) FILTER (outcome = 'failure') AS failures,
       min(date) AS first_attempt, min(date) FILTER (outcome = 'success') AS first_pass,
       min(nth) FILTER (outcome = 'success') AS attempts_to_pass,
       max(xp_amount) FILTER (outcome = 'success') AS best_xp
FROM (SELECT *, row_number() OVER (PARTITION BY peer, task ORDER BY date, check_id) AS nth
      FROM ({CHECK_OUTCOMES}))
GROUP BY peer, task
"""

UNLOCKED_TASKS = f"""
WITH record AS ({PEER_TRANSCRIPT})
SELECT nickname AS peer, title AS task, parent.first_pass AS unlocked_on,
       coalesce(own.attempts, 0) AS attempts
FROM (SELECT nickname, unnest((SELECT list(title) FROM tasks)) AS title FROM peers)
JOIN tasks USING (title)
LEFT JOIN record parent ON parent.peer = nickname AND parent.task = parent_task
LEFT JOIN record own ON own.peer = nickname AND own.task = title
WHERE own.first_pass IS NULL AND (parent_task IS NULL OR parent.first_pass IS NOT NULL)
"""

TASK_DIFFICULTY = f"""
SELECT title AS task, count(peer) AS peers_tried, count(first_pass) AS peers_passed,
       count(*) FILTER (attempts_to_pass = 1) / nullif(count(peer), 0) AS first_try_rate,
       avg(first_pass - first_attempt) AS mean_days,
       list_sort(list(first_pass - first_attempt))[(9 * count(first_pass) + 9) // 10]::INT AS p90_days
FROM tasks LEFT JOIN ({PEER_TRANSCRIPT}) record ON record.task = title
GROUP BY title
"""

REMAINING_TASKS_TO_GOAL = f"""
WITH path AS (
    SELECT title, max_xp, min(distance) AS distance
    FROM (FROM ({PREREQUISITE_CLOSURE}) UNION ALL SELECT title, title, 0 FROM tasks)
    JOIN tasks ON title = ancestor WHERE task = 'ALG3_route_finder' GROUP BY ALL
), remaining AS (
    SELECT nickname, path.*
    FROM (SELECT nickname, unnest((SELECT list(title) FROM path)) AS title FROM peers)
    JOIN path USING (title)
    ANTI JOIN ({FIRST_PASSES}) done ON done.peer = nickname AND done.task = title
)
SELECT nickname AS peer, count(title) AS tasks_left, coalesce(sum(max_xp), 0)::BIGINT AS xp_left,
       arg_max(title, distance) AS next_task
FROM peers LEFT JOIN remaining USING (nickname) GROUP BY nickname
"""
