"""DuckDB SQL for the expected result of each streaming job once all rows have arrived."""

from peerloom.operators.activity_sql import MOST_CHECKED_TASKS
from peerloom.operators.calls_sql import CALLS, VALIDATE_XP
from peerloom.operators.outcomes_sql import CHECK_OUTCOMES
from peerloom.schema import DUMP_COLUMN_ALIASES, STORED_TABLES
from peerloom.sources.records_sql import PARSED

STREAM_XP_GATE = VALIDATE_XP

STREAM_LEDGER = """
SELECT checking_peer, checked_peer, sum(added)::BIGINT AS added, sum(points)::BIGINT AS points_amount
FROM (SELECT checking_peer, checked_peer, 0 AS added, points_amount AS points FROM transferred_points
      UNION ALL SELECT checking_peer, peer, 1, 1 FROM p2p JOIN checks ON checks.id = check_id
      WHERE state = 'Start')
GROUP BY 1, 2
"""

STREAM_P2P_CALLS = f"""
WITH {CALLS}, opened AS (
    FROM review_calls QUALIFY state = 'Start'
    AND lag(state) OVER (PARTITION BY peer, task, checking_peer ORDER BY seq) IS DISTINCT FROM 'Start'
)
SELECT o.seq AS start_seq, o.peer, o.task, o.checking_peer, o.date, o.time_us AS start_us,
       arg_min(v.state, v.seq) AS verdict, min(v.seq) AS verdict_seq
FROM opened o LEFT JOIN (FROM review_calls WHERE state <> 'Start') v
ON v.peer = o.peer AND v.task = o.task AND v.checking_peer = o.checking_peer AND v.seq > o.seq
GROUP BY ALL
"""

STREAM_CHECK_OUTCOMES = f"""
FROM (SELECT check_id, peer, task,
             (SELECT count(*) FROM p2p WHERE p2p.check_id = o.check_id) AS p2p_rows,
             (SELECT count(*) FROM verter WHERE verter.check_id = o.check_id) AS verter_rows, outcome
      FROM ({CHECK_OUTCOMES}) o)
WHERE p2p_rows + verter_rows > 0
"""

STREAM_MOST_CHECKED_TASKS = f"""
SELECT *, (SELECT count(*) FROM checks WHERE date = day) AS day_total FROM ({MOST_CHECKED_TASKS})
"""

STREAM_CAMPUS_PRESENCE = """
SELECT peer, state = 1 AS on_campus, date AS last_date, time_us AS last_us,
       count(*) OVER (PARTITION BY peer) AS swipes
FROM time_tracking WHERE state IN (1, 2)
QUALIFY row_number() OVER (PARTITION BY peer ORDER BY date DESC, time_us DESC, id DESC) = 1
"""

STREAM_GATE_TRAFFIC = """
SELECT date, (time_us // 3600000000)::INT AS hour, count(*) FILTER (state = 1) AS entries,
       count(*) FILTER (state = 2) AS exits, count(DISTINCT peer) FILTER (state = 1) AS peers_in
FROM time_tracking WHERE state IN (1, 2) GROUP BY ALL
"""

STREAM_IMPORT_FILES = f"""
WITH {PARSED}, sorted AS (
    SELECT line_id, bool_or((required AND value IS NULL)
                            OR (len(allowed) > 0 AND NOT list_contains(allowed, value))) AS is_invalid
    FROM cells GROUP BY line_id
)
SELECT file_name, table_name, count(*) FILTER (NOT is_invalid) AS landed,
       count(*) FILTER (line_no <> 1 AND is_invalid IS NULL) AS malformed,
       count(*) FILTER (is_invalid) AS invalid
FROM import_lines LEFT JOIN sorted USING (line_id) GROUP BY ALL
"""

_INSERTED_CELLS = " UNION ALL ".join(
    f"""SELECT row_id, table_name, {table.key}::VARCHAR, {DUMP_COLUMN_ALIASES.get((name, field.name), field.name)}::VARCHAR,
               {field.required}, {[str(state) for state in field.allowed]}::VARCHAR[], '{field.parent or ""}'
        FROM legacy_rows WHERE table_name = '{name}'"""
    for name, table in STORED_TABLES.items()
    for field in table.fields
)

# `founded` holds the rows that meet every constraint except key uniqueness, so its first row per key is accepted.
STREAM_CHECKED_INSERTS = f"""
WITH RECURSIVE cells AS (
    FROM ({_INSERTED_CELLS}) cells(row_id, table_name, row_key, value, required, allowed, parent)
), inserts AS (
    SELECT row_id, table_name, row_key,
           CASE WHEN bool_or(required AND value IS NULL) THEN 'null_value'
                WHEN bool_or(len(allowed) > 0 AND NOT list_contains(allowed, value)) THEN 'bad_state' END AS fault
    FROM cells GROUP BY ALL
), links AS (
    FROM cells WHERE parent <> '' AND value IS NOT NULL AND (parent, value) <> (table_name, row_key)
), sound AS (
    SELECT row_id, table_name, row_key FROM inserts WHERE fault IS NULL
), named AS (
    FROM sound ANTI JOIN links USING (row_id)
    UNION SELECT sound.* FROM sound JOIN links USING (row_id, table_name)
          JOIN named ON (named.table_name, named.row_key) = (parent, value) AND named.row_id < sound.row_id
          WHERE sound.table_name = 'tasks'
), parents AS (
    FROM named UNION ALL FROM sound WHERE table_name = 'checks' AND row_id NOT IN (
        SELECT row_id FROM links l
        ANTI JOIN named p ON p.table_name = parent AND p.row_key = value AND p.row_id < l.row_id)
), founded AS (
    FROM sound WHERE row_id NOT IN (
        SELECT row_id FROM links l
        ANTI JOIN parents p ON p.table_name = parent AND p.row_key = value AND p.row_id < l.row_id)
)
SELECT row_id, table_name,
       coalesce(fault, CASE WHEN holder < row_id THEN 'repeated_key' WHEN holder = row_id THEN 'accepted'
                            ELSE 'missing_parent' END) AS status
FROM inserts LEFT JOIN (SELECT table_name, row_key, min(row_id) AS holder FROM founded GROUP BY ALL)
USING (table_name, row_key)
"""
