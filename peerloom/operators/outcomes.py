"""Compute check and review outcomes, the base datasets for most reports.

A check has a peer review stage (`p2p`) and may have an automated test stage (`verter`). Both logs may
contain duplicate or conflicting rows, so each is aggregated to one level per check before any join.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from peerloom.functions.columns import exprs, union_all
from peerloom.functions.scratch import is_small, materialize
from peerloom.functions.skew import join_spread
from peerloom.functions.spans import MAX_SPANS, covering_spans, within
from peerloom.sources.tables import Tables

_CHECK_ID_COLUMNS = {
    "checks": "id",
    "p2p": "check_id",
    "verter": "check_id",
    "xp": "check_id",
}

# A stage's level is the maximum over its rows, so a failure takes precedence over any success.
ABSENT, OPEN, PASSED, FAILED = range(4)
_LEVEL_NAMES = "array('none', 'open', 'success', 'failure')"

LEVEL_OF_STATE = f"CASE state WHEN 'Failure' THEN {FAILED} WHEN 'Success' THEN {PASSED} ELSE {OPEN} END"

OUTCOME_OF_LEVELS = f"""
    CASE WHEN p2p_level = {FAILED} OR verter_level = {FAILED} THEN 'failure'
         WHEN p2p_level = {PASSED} AND coalesce(verter_level, {ABSENT}) <> {OPEN} THEN 'success'
         ELSE 'pending' END"""


def checks_by_id(tables: Tables) -> DataFrame:
    """Return `checks` with `id` renamed to `check_id`, the join key used by the logs."""
    return tables.checks.withColumnRenamed("id", "check_id")


def check_facts(tables: Tables, with_awards: bool = False) -> DataFrame:
    """Return one row per check with its stage levels, review times and `outcome`.

    `with_awards` adds `xp_amount`, the check's highest award.
    """
    if (cached_facts := tables.at_hand("check_facts")) is not None:
        return cached_facts
    logs = [
        tables.p2p.selectExpr(
            "check_id",
            f"{LEVEL_OF_STATE} AS p2p_level",
            "IF(state = 'Start', time_us, NULL) AS start_us",
            "time_us AS first_review_us",
        ),
        tables.verter.selectExpr("check_id", f"{LEVEL_OF_STATE} AS verter_level"),
    ]
    agg_exprs = [
        "max(p2p_level) AS p2p_level",
        "max(verter_level) AS verter_level",
        "min(start_us) AS start_us",
        "min(first_review_us) AS first_review_us",
    ]
    if with_awards:
        logs.append(tables.xp.select("check_id", "xp_amount"))
        agg_exprs.append("max(xp_amount) AS xp_amount")
    stages = union_all(logs).groupBy("check_id").agg(*exprs(*agg_exprs))
    return (
        checks_by_id(tables)
        .join(stages, "check_id", "left")
        .withColumn("outcome", expr(OUTCOME_OF_LEVELS))
    )


def with_materialized_facts(tables: Tables) -> Tables:
    """Materialize `check_facts` once for reuse across multiple reports."""
    return tables.including(
        check_facts=materialize(check_facts(tables, with_awards=True))
    )


def prune_to_check_id_ranges(tables: Tables, batch: DataFrame) -> Tables:
    """Filter checks and their logs to a few id ranges that cover every `check_id` in `batch`.

    Ids follow insertion order and new rows mostly reference recent checks, so scans skip most files.
    """
    id_ranges = covering_spans(
        batch, "check_id", 1 if is_small(tables.checks) else MAX_SPANS
    )

    def open_pruned_table(name: str) -> DataFrame:
        return (
            tables[name].where(within(_CHECK_ID_COLUMNS[name], id_ranges))
            if name in _CHECK_ID_COLUMNS
            else tables[name]
        )

    return Tables(open_table=open_pruned_table)


def filter_checks(
    tables: Tables, filter_fn: Callable[[DataFrame], DataFrame]
) -> Tables:
    """Return the tables with checks filtered by `filter_fn`, which receives them keyed by `check_id`.

    Large logs are also filtered before aggregation. When few checks are selected, Spark broadcasts
    their ids and drops non-matching rows during the scan instead of shuffling them.
    """
    selected_checks, should_filter_logs = filter_fn(checks_by_id(tables)), False
    overrides = {}
    if (cached_facts := tables.at_hand("check_facts")) is not None:
        overrides["check_facts"] = filter_fn(cached_facts)
    elif not is_small(tables.p2p):
        selected_checks, should_filter_logs = materialize(selected_checks), True

    def open_table(name: str) -> DataFrame:
        if should_filter_logs and name in ("p2p", "verter", "xp"):
            return join_spread(tables[name], selected_checks, ["check_id"], "left_semi")
        return tables[name]

    return Tables(
        overrides | {"checks": selected_checks.withColumnRenamed("check_id", "id")},
        open_table,
    )


def check_outcomes(tables: Tables) -> DataFrame:
    """Return each check with the result of both stages, its outcome and its highest award.

    A stage is 'failure' if any row failed, else 'success' if any succeeded, else 'open' if it has rows,
    else 'none'. Duplicate rows therefore have no effect. Rows for unknown checks are ignored.
    """
    return check_facts(tables, with_awards=True).selectExpr(
        "check_id",
        "peer",
        "task",
        "date",
        "start_us",
        f"{_LEVEL_NAMES}[coalesce(p2p_level, {ABSENT})] AS p2p_state",
        f"{_LEVEL_NAMES}[coalesce(verter_level, {ABSENT})] AS verter_state",
        "outcome",
        "xp_amount",
    )


def successful_checks(tables: Tables, with_awards: bool = False) -> DataFrame:
    return check_facts(tables, with_awards).where("outcome = 'success'")


def first_passes(tables: Tables, titles: DataFrame | None = None) -> DataFrame:
    """Return the date each peer first passed each task (`passed_on`), optionally limited to the tasks in `titles`."""
    if titles is not None:
        tables = filter_checks(
            tables, lambda checks: checks.join(titles, "task", "left_semi")
        )
    return (
        successful_checks(tables)
        .groupBy("peer", "task")
        .agg(expr("min(date) AS passed_on"))
    )


def summarize_reviews(p2p: DataFrame) -> DataFrame:
    """Aggregate the `p2p` log to one row per review, keyed by check and reviewer."""
    return p2p.groupBy("check_id", "checking_peer").agg(
        *exprs(
            f"max({LEVEL_OF_STATE}) AS level",
            "min(IF(state = 'Start', time_us, NULL)) AS start_us",
            "min(IF(state IN ('Success', 'Failure'), time_us, NULL)) AS end_us",
            "count_if(state = 'Start') AS start_rows",
            "count_if(state <> 'Start') AS verdict_rows",
            "min(id) AS first_row_id",
        )
    )


def reviews(tables: Tables) -> DataFrame:
    """Return reviews of known checks, with the check's columns and the review duration (`length_us`).

    The duration is null if the start or end time is missing, or if the verdict came after midnight.
    """
    joined = join_spread(
        summarize_reviews(tables.p2p),
        checks_by_id(tables),
        ["check_id"],
        gauge=tables.p2p,
    )
    return joined.withColumn(
        "length_us", expr("IF(end_us >= start_us, end_us - start_us, NULL)")
    )
