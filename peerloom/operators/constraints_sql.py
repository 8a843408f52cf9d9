"""DuckDB SQL queries for the constraint checks."""

from peerloom.sources.records_sql import PARSED

MALFORMED_RECORDS = f"""
WITH {PARSED} SELECT line_id, table_name, reason, misfit AS column_name FROM records WHERE reason IS NOT NULL
"""

NULL_VIOLATIONS = f"""
WITH {PARSED} SELECT line_id, table_name, column_name FROM cells WHERE required AND value IS NULL
"""

_COMBINED_CELLS = f"""{PARSED}, pool AS (
    SELECT 'stored' AS source, * FROM stored_cells
    UNION ALL BY NAME SELECT 'delivered' AS source, line_id::VARCHAR AS row_key, * FROM cells
)"""

KEY_VIOLATIONS = f"""
WITH {_COMBINED_CELLS}
SELECT table_name, value AS row_key, bool_or(source = 'stored') AS stored, count(line_id) AS delivered,
       min(line_id) AS first_line_id
FROM pool WHERE place = 1 AND value IS NOT NULL GROUP BY table_name, value HAVING count(*) > 1
"""

ORPHAN_ROWS = f"""
WITH {_COMBINED_CELLS}
SELECT source, table_name, row_key, column_name, value AS missing_value FROM pool child
WHERE parent IS NOT NULL AND value IS NOT NULL
  AND NOT EXISTS (FROM pool p WHERE p.place = 1 AND p.table_name = child.parent AND p.value = child.value)
"""

DOMAIN_VIOLATIONS = f"""
WITH {_COMBINED_CELLS}
SELECT source, table_name, try_cast(row_key AS BIGINT) AS row_key, value AS state FROM pool
WHERE len(allowed) > 0 AND NOT list_contains(allowed, value)
"""
