"""DuckDB SQL queries for the results of importing incoming files."""

from peerloom.sources.records_sql import PARSED

_VALIDATED_RECORDS = f"""{PARSED},
stored_keys AS (SELECT table_name, value FROM stored_cells WHERE place = 1),
new_keys AS (SELECT line_id, file_name, table_name, value FROM cells WHERE place = 1 AND value IS NOT NULL),
screened AS (
    SELECT line_id, file_name, table_name, CASE
        WHEN reason IS NOT NULL THEN 'malformed'
        WHEN line_id IN (SELECT line_id FROM cells WHERE required AND value IS NULL) THEN 'null_value'
        WHEN line_id IN (SELECT line_id FROM cells WHERE len(allowed) > 0
                         AND NOT list_contains(allowed, value)) THEN 'bad_state'
        WHEN line_id IN (SELECT line_id FROM new_keys SEMI JOIN stored_keys USING (table_name, value))
          OR line_id NOT IN (SELECT min(line_id) FROM new_keys GROUP BY table_name, value)
        THEN 'repeated_key' END AS fault
    FROM records
), needs AS (
    SELECT c.line_id, c.file_name, c.table_name, c.parent, k.line_id AS parent_line, k.file_name AS parent_file
    FROM (FROM cells WHERE parent IS NOT NULL AND value IS NOT NULL) c
    ANTI JOIN stored_keys s ON s.table_name = c.parent AND s.value = c.value
    LEFT JOIN (FROM new_keys SEMI JOIN (FROM screened WHERE fault IS NULL) USING (line_id)) k
           ON k.table_name = c.parent AND k.value = c.value
)"""

IMPORT_CSV_QUARANTINE = f"""
WITH RECURSIVE {_VALIDATED_RECORDS},
refused(line_id) AS (
    SELECT line_id FROM needs WHERE parent_line IS NULL
    UNION SELECT needs.line_id FROM needs JOIN refused ON refused.line_id = parent_line
)
SELECT line_id, table_name,
       coalesce(fault, if(line_id IN (FROM refused), 'missing_parent', 'accepted')) AS status
FROM screened
"""

_REJECTED_FILES = f"""{_VALIDATED_RECORDS},
refused(file_name, table_name) AS (
    FROM (SELECT file_name, table_name FROM needs WHERE parent_line IS NULL
          UNION SELECT file_name, table_name FROM screened WHERE fault IS NOT NULL)
    UNION SELECT n.file_name, n.table_name FROM needs n
          JOIN refused r ON r.file_name = parent_file AND r.table_name = parent
)"""

LOCATE_LOAD_ERRORS = f"""
WITH RECURSIVE {_REJECTED_FILES},
faults AS (
    SELECT line_id, 0 AS rank, coalesce(reason, fault) AS why, coalesce(misfit, (
        SELECT arg_min(column_name, place) FROM cells c WHERE c.line_id = screened.line_id AND CASE fault
            WHEN 'null_value' THEN required AND value IS NULL WHEN 'bad_state' THEN len(allowed) > 0 ELSE place = 1 END
    )) AS column_name
    FROM screened JOIN records USING (line_id) WHERE fault IS NOT NULL
    UNION ALL
    SELECT line_id, 1, 'missing_parent', arg_min(column_name, place) FROM cells c
    WHERE parent IS NOT NULL AND value IS NOT NULL
      AND NOT EXISTS (FROM stored_keys s WHERE s.table_name = c.parent AND s.value = c.value)
      AND NOT EXISTS (
          FROM new_keys k LEFT JOIN (SELECT *, true AS is_refused FROM refused) USING (file_name, table_name)
          WHERE k.table_name = c.parent AND k.value = c.value
            AND (is_refused IS NULL OR (k.file_name = c.file_name AND k.table_name = c.table_name)))
    GROUP BY line_id
)
SELECT file_name, table_name, line_id, line_no, why AS reason, column_name, line
FROM faults JOIN import_lines USING (line_id)
QUALIFY row_number() OVER (PARTITION BY file_name, table_name ORDER BY rank, line_no, line_id) = 1
"""

IMPORT_CSV = f"""
WITH RECURSIVE {_REJECTED_FILES}
SELECT file_name, table_name, count(line_id) AS records, count(fault) AS bad_records,
       CASE WHEN count(fault) > 0 THEN 'bad_records' WHEN bool_or(is_refused) THEN 'missing_parent'
            ELSE 'loaded' END AS status
FROM (SELECT DISTINCT file_name, table_name FROM import_lines)
LEFT JOIN screened USING (file_name, table_name)
LEFT JOIN (SELECT *, true AS is_refused FROM refused) USING (file_name, table_name)
GROUP BY file_name, table_name
"""

APPEND_ROWS = f"""
WITH {PARSED},
batch AS (
    SELECT line_id, list(value ORDER BY place) AS v FROM cells WHERE table_name = 'time_tracking' GROUP BY 1
)
SELECT (SELECT coalesce(max(id), 0) FROM time_tracking) + row_number() OVER (ORDER BY line_id) AS id,
       line_id, v[2] AS peer, v[3]::DATE AS date, v[4]::BIGINT AS time_us, v[5]::INT AS state
FROM batch
WHERE v[2] IN (SELECT nickname FROM peers) AND v[3] IS NOT NULL AND v[4] IS NOT NULL AND v[5] IN ('1', '2')
"""
