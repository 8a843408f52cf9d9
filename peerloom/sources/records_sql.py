"""DuckDB SQL for parsing and serialising the CSV record format."""

from peerloom.schema import STORED_TABLES, Field

_COLUMNS = ", ".join(
    f"""('{name}', {position}, {len(table.fields)}, '{field.name}', '{field.kind}', {field.required},
         nullif('{field.parent or ""}', ''), {[str(state) for state in field.allowed]}::VARCHAR[])"""
    for name, table in STORED_TABLES.items()
    for position, field in enumerate(table.fields, start=1)
)
_LAYOUT = f"(VALUES {_COLUMNS}) layout(table_name, place, width, column_name, kind, required, parent, allowed)"

_FIELD_PATTERN = """'("(?:[^"]|"")*"|[^"' || sep || ']*)'"""

# Common table expressions: `records` has each record's error `reason`, `cells` has one row per field
# of the well-formed records, and `stored_cells` is its equivalent for the stored rows.
PARSED = f"""
split_lines AS (
    SELECT *, CASE WHEN line IS NULL OR table_name NOT IN {tuple(STORED_TABLES)}
                        OR sep NOT IN (',', ';', '|', chr(9)) THEN 'unreadable'
                   WHEN NOT regexp_full_match(line || sep, '(?:' || {_FIELD_PATTERN} || '[' || sep || '])+')
                        THEN 'bad_quotes' END AS fault,
           CASE WHEN fault IS NULL
                THEN regexp_extract_all(line || sep, {_FIELD_PATTERN} || '[' || sep || ']', 1) END AS fields
    FROM import_lines WHERE line_no <> 1
), texts AS (
    SELECT line_id, file_name, layout.*,
           CASE WHEN fields[place] LIKE '"%' THEN replace(fields[place][2:-2], '""', '"')
                ELSE nullif(fields[place], '') END AS text
    FROM split_lines JOIN {_LAYOUT} USING (table_name) WHERE len(fields) = width
), readings AS (
    SELECT *, CASE
        WHEN kind = 'string' THEN text
        WHEN kind = 'int' AND regexp_full_match(text, '-?[0-9]+') THEN try_cast(text AS INT)::VARCHAR
        WHEN kind = 'bigint' AND regexp_full_match(text, '-?[0-9]+') THEN try_cast(text AS BIGINT)::VARCHAR
        WHEN kind = 'date' AND regexp_full_match(text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND text >= '0001'
            THEN try_cast(text AS DATE)::VARCHAR
        WHEN kind = 'time' AND regexp_full_match(text, '[0-9]{{2}}(:[0-5][0-9]){{2}}([.][0-9]{{1,6}})?')
            AND text < '24' THEN epoch_us(try_cast(text AS TIME))::VARCHAR END AS value
    FROM texts
), records AS (
    SELECT line_id, file_name, table_name, misfit,
           coalesce(fault, CASE WHEN fitted IS NULL THEN 'field_count'
                                WHEN misfit IS NOT NULL THEN 'bad_value' END) AS reason
    FROM split_lines
    LEFT JOIN (SELECT line_id, true AS fitted,
                      arg_min(column_name, place) FILTER (text IS NOT NULL AND value IS NULL) AS misfit
               FROM readings GROUP BY line_id) USING (line_id)
), cells AS (
    FROM readings WHERE line_id IN (SELECT line_id FROM records WHERE reason IS NULL)
), stored_cells AS (
    FROM ({" UNION ALL ".join(
        f"SELECT '{name}', {table.key}::VARCHAR, '{field.name}', {field.name}::VARCHAR FROM {name}"
        for name, table in STORED_TABLES.items()
        for field in table.fields
    )}) stored(table_name, row_key, column_name, value) JOIN {_LAYOUT} USING (table_name, column_name)
)"""


def _csv_field_sql(field: Field, separator: str) -> str:
    if field.kind == "time":
        return f"(TIME '00:00:00' + to_microseconds({field.name}))::VARCHAR"
    if field.kind != "string":
        return f"{field.name}::VARCHAR"
    return f"""CASE WHEN {field.name} = '' OR regexp_matches({field.name}, '[{separator}"\\r\\n]')
                    THEN '"' || replace({field.name}, '"', '""') || '"'
                    ELSE coalesce({field.name}, '') END"""


def _csv_line_sql(table_name: str, separator: str) -> str:
    return f" || '{separator}' || ".join(
        _csv_field_sql(field, separator) for field in STORED_TABLES[table_name].fields
    )


EXPORT_CSV = (
    f"SELECT id, {_csv_line_sql('time_tracking', ';')} AS line FROM time_tracking"
)

EXPORT_DATASET = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {table.key}::VARCHAR AS row_key, {_csv_line_sql(name, ',')} AS line FROM {name}"
    for name, table in STORED_TABLES.items()
)
