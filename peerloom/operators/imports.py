"""Validate incoming records against the constraints of the stored tables.

`records` is the output of `parse_records`. It is read several times, so callers should materialize it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from peerloom.functions.columns import exprs, union_all
from peerloom.functions.graphs import find_nodes_reaching
from peerloom.functions.ordered import number_rows
from peerloom.functions.scratch import materialize
from peerloom.functions.skew import join_spread
from peerloom.operators.constraints import (
    ROW,
    delivered_keys,
    delivered_links,
    stored_among,
)
from peerloom.schema import STORED_TABLES, Field, Table
from peerloom.sources.records import field_array_sql, to_typed_rows
from peerloom.sources.tables import Tables

FILE_KEY = ["file_name", "table_name"]
_FILE_KEY_STRUCT = f"struct({', '.join(FILE_KEY)})"


def _find_dependencies(tables: Tables, records: DataFrame, unit_sql: str) -> DataFrame:
    """Find duplicate primary keys and foreign keys with no match in the stored tables.

    `unit_sql` identifies the unit (record or file) that is accepted or rejected atomically.
    Rows with `repeats_key` are records with a duplicate key. All other rows are unmatched foreign
    keys, where `needs` is the unit that supplies the parent, or null if none does.
    """
    records = records.selectExpr(
        "line_id", "table_name", "cells", f"{unit_sql} AS unit"
    )
    key_occurrences = (
        delivered_keys(records)
        .selectExpr(*ROW, "line_id", "unit", "true AS own", "NULL AS column_name")
        .union(
            delivered_links(records).selectExpr(
                "parent", "value", "line_id", "unit", "false", "column_name"
            )
        )
    )
    # Only the first record with a key can be accepted, so only it can serve as a parent.
    owner_line_sql = "IF(own, line_id, NULL)"
    distinct_keys = materialize(
        key_occurrences.groupBy(*ROW).agg(
            *exprs(
                f"min({owner_line_sql}) AS first_line_id",
                f"min_by(unit, {owner_line_sql}) AS needs",
            )
        )
    )
    return materialize(
        join_spread(
            key_occurrences,
            distinct_keys.join(stored_among(tables, distinct_keys), ROW, "left"),
            ROW,
        )
        .where("IF(own, stored OR first_line_id < line_id, stored IS NULL)")
        .selectExpr(
            "line_id",
            "unit",
            "column_name",
            "own AS repeats_key",
            "IF(own, NULL, needs) AS needs",
        )
    )


def _validate_units(
    records: DataFrame, dependencies: DataFrame, unit_sql: str
) -> tuple[DataFrame, DataFrame]:
    """Return the records with 'repeated_key' faults added, and the rejected units."""
    invalid_units = records.where("fault IS NOT NULL").selectExpr(f"{unit_sql} AS node")
    unresolvable_units = dependencies.where("needs IS NULL").select("unit")
    edges = dependencies.where("needs <> unit").selectExpr(
        "unit AS source", "needs AS target"
    )
    duplicates = dependencies.where("repeats_key").select("line_id", "repeats_key")
    validated = records.join(duplicates, "line_id", "left").withColumn(
        "fault", expr("coalesce(fault, IF(repeats_key, 'repeated_key', NULL))")
    )
    return validated.drop("repeats_key"), find_nodes_reaching(
        edges, invalid_units.union(unresolvable_units)
    )


def validate_records(tables: Tables, records: DataFrame) -> DataFrame:
    """Add a `status` to each record: its `fault` if set, otherwise 'missing_parent' or 'accepted'.

    A parent may appear later or in another file. Rejection cascades to all descendants.
    """
    validated, rejected = _validate_units(
        records, _find_dependencies(tables, records, "line_id"), "line_id"
    )
    return (
        validated.join(
            rejected.selectExpr("node AS line_id", "true AS refused"), "line_id", "left"
        )
        .withColumn(
            "status", expr("coalesce(fault, IF(refused, 'missing_parent', 'accepted'))")
        )
        .drop("refused")
    )


def validate_files(tables: Tables, lines: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per file in `lines`, with its `status` and its total and invalid record counts.

    A single invalid record rejects the whole file and every file that depends on it.
    """
    validated, rejected = _validate_units(
        records, _find_dependencies(tables, records, _FILE_KEY_STRUCT), _FILE_KEY_STRUCT
    )
    status_inputs = [
        validated.select(*FILE_KEY, "line_id", "fault"),
        lines.where("line_no = 1").select(*FILE_KEY),
        rejected.selectExpr("node.*", "true AS refused"),
    ]
    return (
        union_all(status_inputs)
        .groupBy(*FILE_KEY)
        .agg(
            *exprs(
                "count(line_id) AS records",
                "count(fault) AS bad_records",
                """CASE WHEN count(fault) > 0 THEN 'bad_records'
                        WHEN bool_or(refused) THEN 'missing_parent'
                        ELSE 'loaded' END AS status""",
            )
        )
    )


def find_first_errors(tables: Tables, records: DataFrame) -> DataFrame:
    """Return the failing record, `reason` and leftmost failing column for each file that `validate_files` rejects.

    The failing record is the file's first invalid record or, if there is none, the first whose parent
    is not in the stored tables, an accepted file or the same file.
    """
    dependencies = _find_dependencies(tables, records, _FILE_KEY_STRUCT)
    validated, rejected = _validate_units(records, dependencies, _FILE_KEY_STRUCT)
    missing_parents = (
        join_spread(
            dependencies,
            rejected.selectExpr("node AS needs", "true AS refused"),
            ["needs"],
            "left",
        )
        .where("NOT repeats_key AND (needs IS NULL OR (refused AND needs <> unit))")
        .groupBy("line_id")
        .agg(expr("collect_set(column_name) AS unmet"))
    )

    def failing_column_sql(position: int, field: Field) -> str:
        conditions = [f"fault IS NULL AND array_contains(unmet, '{field.name}')"]
        conditions += [
            f"fault = 'null_value' AND cells[{position}] IS NULL"
        ] * field.required
        conditions += ["fault = 'bad_state'"] * bool(field.allowed) + [
            "fault = 'repeated_key'"
        ] * (position == 0)
        return f"IF({' OR '.join(conditions)}, '{field.name}', NULL)"

    error_sql = f"""struct(line_id, line_no, coalesce(reason, fault, 'missing_parent') AS reason,
        coalesce(bad_column, get(array_compact({field_array_sql(failing_column_sql)}), 0)) AS column_name, line)"""
    return (
        validated.join(missing_parents, "line_id", "left")
        .where("fault IS NOT NULL OR unmet IS NOT NULL")
        .groupBy(*FILE_KEY)
        .agg(
            expr(
                f"min_by({error_sql}, struct(fault IS NULL, line_no, line_id)) AS first"
            )
        )
        .select(*FILE_KEY, "first.*")
    )


def validate_for_append(tables: Tables, table: Table, records: DataFrame) -> DataFrame:
    """Return a table's records with typed columns and a `status`, for appending with newly generated keys.

    The incoming primary key is ignored, and parent rows must already be stored.
    """
    typed_rows = to_typed_rows(records, table, *records.columns)
    non_key_fields = table.fields[1:]
    cases = ["WHEN reason IS NOT NULL THEN 'malformed'"]
    cases += [
        f"WHEN {field.name} IS NULL THEN 'null_value'"
        for field in non_key_fields
        if field.required
    ]
    cases += [
        f"WHEN {field.name} NOT IN {field.allowed} THEN 'bad_state'"
        for field in non_key_fields
        if field.allowed
    ]
    joined = typed_rows
    for field in non_key_fields:
        if field.parent:
            parent_keys = tables[field.parent].selectExpr(
                f"{STORED_TABLES[field.parent].key} AS {field.name}",
                f"true AS has_{field.name}",
            )
            joined = join_spread(
                joined, parent_keys, [field.name], "left", gauge=typed_rows
            )
            cases.append(
                f"WHEN {field.name} IS NOT NULL AND has_{field.name} IS NULL THEN 'missing_parent'"
            )
    return joined.selectExpr(
        *typed_rows.columns, f"CASE {' '.join(cases)} ELSE 'accepted' END AS status"
    )


def with_next_ids(stored: DataFrame, new_rows: DataFrame, order_col: str) -> DataFrame:
    """Assign `new_rows` sequential ids after the maximum id in `stored`, ordered by the unique `order_col`."""
    max_id = stored.selectExpr("coalesce(max(id), 0)").first()[0]
    return number_rows(new_rows.drop("id"), [order_col], "id").withColumn(
        "id", col("id") + max_id
    )


def table_checksums(tables: Tables) -> DataFrame:
    """Return each table's row count (`rows_read`), total string length and sum of numeric and date values.

    Compare these with the source's checksums to detect data loss or corruption.
    """
    checksum_dfs = []
    for name, table in STORED_TABLES.items():
        length_sums = ["0L"]
        numeric_sums = ["CAST(0 AS DECIMAL(38, 0))"]
        for field in table.fields:
            if field.kind == "string":
                length_sums.append(f"coalesce(sum(length({field.name})), 0)")
            else:
                numeric_sql = (
                    f"unix_date({field.name})" if field.kind == "date" else field.name
                )
                numeric_sums.append(
                    f"coalesce(sum(CAST({numeric_sql} AS DECIMAL(19, 0))), 0)"
                )
        checksum_dfs.append(
            tables[name].selectExpr(
                f"'{name}' AS table_name",
                "count(*) AS rows_read",
                f"{' + '.join(length_sums)} AS text_chars",
                f"{' + '.join(numeric_sums)} AS number_sum",
            )
        )
    return union_all(checksum_dfs)
