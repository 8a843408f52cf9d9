"""DuckDB SQL queries for blocks and prerequisites."""

BLOCK_OF_TASK = "nullif(regexp_extract(task, '(?s)^(.+?)[0-9]', 1), '')"

TASK_BLOCKS = f"""
SELECT task AS title, {BLOCK_OF_TASK} AS block,
       (SELECT count(*) FROM checks c WHERE c.task = t.task) AS attempts
FROM (SELECT title AS task FROM tasks) t
"""

PREREQUISITE_CLOSURE = """
WITH RECURSIVE walks(task, ancestor, distance) AS (
    SELECT title, parent_task, 1 FROM tasks
    UNION ALL
    SELECT task, parent_task, distance + 1 FROM walks JOIN tasks ON title = ancestor
    WHERE distance < (SELECT count(*) FROM tasks)
)
SELECT task, ancestor, min(distance) AS distance FROM walks WHERE ancestor IS NOT NULL GROUP BY ALL
"""

PREREQUISITE_DEPTH = f"""
SELECT task, distance AS prev_count
FROM (FROM ({PREREQUISITE_CLOSURE}) UNION ALL SELECT title, title, 0 FROM tasks)
JOIN tasks ON title = ancestor WHERE parent_task IS NULL
"""
