"""Validate a batch of inserts into the ten tables as if they were applied sequentially in `row_id` order.

An insert's key checks depend only on when its primary key and referenced keys first exist, either in a stored
row or through the first accepted insert with that key. This is computed for whole tables at a time, parents
before children, so no row-by-row processing is needed.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from peerloom.functions.columns import exprs, union_all
from peerloom.functions.graphs import find_nodes_reaching
from peerloom.functions.ordered import latest, look_back
from peerloom.functions.scratch import materialize
from peerloom.functions.skew import join_spread
from peerloom.operators.constraints import ROW, row_faults, stored_among
from peerloom.schema import DUMP_COLUMN_ALIASES, STORED_TABLES, Table
from peerloom.sources.tables import Tables

_KEY_ALREADY_EXISTS = "(stored OR holder < row_id) IS TRUE"


def classify_inserts(tables: Tables, inserts: DataFrame) -> DataFrame:
    """Add the first matching `status` to each row of `inserts`, which has the `legacy_rows` schema.

    - 'null_value': a required value is missing.
    - 'bad_state': the state is not an allowed value.
    - 'repeated_key': a stored or previously accepted row has the same primary key.
    - 'missing_parent': a foreign key matches no stored or previously accepted row. A task may reference itself.
    - 'accepted': none of the above.

    A rejected row does not reserve its key, and stays rejected even if its parent is inserted later.
    Rows for other tables are ignored, and the rest are deduplicated by `row_id`.
    """
    annotated_inserts = materialize(
        inserts.where(col("table_name").isin(*STORED_TABLES))
        .dropDuplicates(["row_id"])
        .selectExpr(
            "*",
            _case_by_table(lambda table: f"string({table.key})", "row_key"),
            _case_by_table(_first_violation_sql, "fault"),
            _case_by_table(_links, "links"),
        )
    )
    valid_rows = annotated_inserts.where("fault IS NULL").select(
        "row_id", *ROW, "links"
    )
    distinct_keys = materialize(
        valid_rows.selectExpr(
            "inline(array_append(links, struct(table_name, row_key)))"
        ).distinct()
    )
    stored_keys = materialize(stored_among(tables, distinct_keys))

    def merge_key_claims(*claims: DataFrame) -> DataFrame:
        agg_exprs = exprs("min(holder) AS holder", "bool_or(stored) AS stored")
        return materialize(union_all(claims).groupBy(*ROW).agg(*agg_exprs))

    def filter_by_table(condition: str) -> DataFrame:
        return valid_rows.where(f"table_name {condition}")

    key_owners = merge_key_claims(
        stored_keys,
        _key_claims(filter_by_table("= 'peers'")),
        _resolve_task_claims(filter_by_table("= 'tasks'"), stored_keys),
    )
    for child_condition in ("= 'checks'", "NOT IN ('peers', 'tasks', 'checks')"):
        key_owners = merge_key_claims(
            key_owners,
            _key_claims(
                _filter_with_existing_parents(
                    filter_by_table(child_condition), key_owners
                )
            ),
        )
    status_sql = f"CASE WHEN {_KEY_ALREADY_EXISTS} THEN 'repeated_key' WHEN holder = row_id THEN 'accepted' END"
    return join_spread(annotated_inserts, key_owners, ROW, "left").selectExpr(
        *inserts.columns, f"coalesce(fault, {status_sql}, 'missing_parent') AS status"
    )


def _case_by_table(build_sql: Callable[[Table], str], alias: str) -> str:
    """Build a SQL CASE on `table_name`, named `alias`, applying `build_sql` to each table with dump column names."""

    def with_dump_names(table: Table) -> Table:
        fields = (
            replace(
                field,
                name=DUMP_COLUMN_ALIASES.get((table.name, field.name), field.name),
            )
            for field in table.fields
        )
        return replace(table, fields=tuple(fields))

    cases = " ".join(
        f"WHEN '{table.name}' THEN {build_sql(with_dump_names(table))}"
        for table in STORED_TABLES.values()
    )
    return f"CASE table_name {cases} END AS {alias}"


def _first_violation_sql(table: Table) -> str:
    ordered_violations = sorted(
        row_faults(table), key=lambda violation: violation[1] != "null_value"
    )
    return f"CASE {' '.join(f'WHEN {condition} THEN {rule!r}' for condition, rule, _ in ordered_violations)} END"


def _links(table: Table) -> str:
    """Build SQL for an array of a row's non-null foreign keys, excluding self-references."""
    foreign_keys_sql = ", ".join(
        f"struct('{field.parent}', string({field.name}))"
        for field in table.fields
        if field.parent
    )
    return f"""filter(CAST(array({foreign_keys_sql}) AS array<struct<table_name: string, row_key: string>>),
        link -> link.row_key IS NOT NULL AND (link.table_name <> table_name OR link.row_key <> string({table.key})))"""


def _key_claims(inserts: DataFrame) -> DataFrame:
    return inserts.selectExpr(*ROW, "row_id AS holder")


def _filter_with_existing_parents(
    inserts: DataFrame, key_owners: DataFrame
) -> DataFrame:
    """Keep inserts whose parents are all stored or were accepted earlier in the batch."""
    orphans = join_spread(
        inserts.selectExpr("row_id", "inline(links)"), key_owners, ROW, "left"
    ).where(f"NOT {_KEY_ALREADY_EXISTS}")
    return inserts.join(orphans, "row_id", "left_anti")


def _resolve_task_claims(tasks: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Return key claims for task rows whose title exists once that row has been processed.

    A row qualifies if the previous row with the same title does, or if the latest preceding row for its parent
    does. Following these two kinds of edges must reach a row that does not depend on a newly inserted parent.
    """
    unresolved_parents = materialize(
        join_spread(
            tasks.selectExpr("row_id", "inline(links)"), stored_keys, ROW, "left_anti"
        )
    )
    if unresolved_parents.isEmpty():
        return _key_claims(tasks)
    key_occurrences = union_all(
        [
            unresolved_parents.select("row_id", "row_key"),
            tasks.selectExpr("row_id", "row_key", "row_id AS own"),
        ]
    )
    edges = look_back(
        key_occurrences, ["row_key"], ["row_id"], target=latest("own")
    ).selectExpr("row_id AS source", "target")
    resolved_ids = find_nodes_reaching(
        edges.dropna(),
        tasks.join(unresolved_parents, "row_id", "left_anti").select("row_id"),
    )
    return _key_claims(tasks.join(resolved_ids.toDF("row_id"), "row_id", "left_semi"))
