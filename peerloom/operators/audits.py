"""Audit the stored tables against the school's business rules, which file formats cannot enforce."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from peerloom.functions.columns import explode_rule_violations, exprs, union_all
from peerloom.functions.scratch import shared
from peerloom.functions.skew import join_spread
from peerloom.operators.outcomes import (
    OPEN,
    check_facts,
    checks_by_id,
    first_passes,
    reviews,
)
from peerloom.schema import ENTRY, EXIT
from peerloom.sources.tables import Tables

_AWARD_RULES = {
    "unknown_check": "outcome IS NULL",
    "above_max": "highest > max_xp",
    "not_successful": "awards > 0 AND outcome <> 'success'",
    "repeated_award": "awards > 1 AND outcome IS NOT NULL",
    "missing_award": "awards = 0 AND outcome = 'success'",
}

_PROTOCOL_RULES = {
    "no_p2p": "p2p_rows = 0",
    "p2p_no_start": "p2p_verdicts > 0 AND p2p_starts = 0",
    "p2p_repeated_start": "p2p_starts > 1",
    "p2p_repeated_verdict": "p2p_verdicts > 1",
    "verter_no_start": "verter_verdicts > 0 AND verter_starts = 0",
    "verter_repeated_start": "verter_starts > 1",
    "verter_repeated_verdict": "verter_verdicts > 1",
    "verter_without_p2p_success": "verter_rows > 0 AND p2p_passes = 0",
}


def xp_violations(tables: Tables) -> DataFrame:
    """Find XP awards that are too high, duplicated or unearned, and successful checks with no award."""
    awards = tables.xp.groupBy("check_id").agg(
        *exprs("count(*) AS awards", "max(xp_amount) AS highest")
    )
    return (
        check_facts(tables)
        .join(tables.tasks.selectExpr("title AS task", "max_xp"), "task", "left")
        .join(awards, "check_id", "full")
        .fillna(0, ["awards"])
        .select("check_id", explode_rule_violations(_AWARD_RULES), "awards")
    )


def protocol_violations(tables: Tables) -> DataFrame:
    """Find checks whose stages are not one start followed by one verdict, with a row per violated rule."""
    events = union_all(
        [
            tables.checks.selectExpr("id AS check_id", "true AS known"),
            tables.p2p.selectExpr("check_id", "state AS p2p"),
            tables.verter.selectExpr("check_id", "state AS verter"),
        ]
    )
    agg_exprs = ["bool_or(known) AS known", "count_if(p2p = 'Success') AS p2p_passes"]
    for stage in ("p2p", "verter"):
        agg_exprs += [
            f"count({stage}) AS {stage}_rows",
            f"count_if({stage} = 'Start') AS {stage}_starts",
            f"count_if({stage} IN ('Success', 'Failure')) AS {stage}_verdicts",
        ]
    per_check_violations = (
        events.groupBy("check_id")
        .agg(*exprs(*agg_exprs))
        .where("known")
        .select("check_id", explode_rule_violations(_PROTOCOL_RULES))
    )
    return per_check_violations.union(_find_multiple_open_reviews(tables))


def _find_multiple_open_reviews(tables: Tables) -> DataFrame:
    key_cols = ["peer", "task", "checking_peer"]
    open_reviews = shared(
        reviews(tables)
        .where(f"level = {OPEN} AND start_rows > 0")
        .select("check_id", *key_cols)
    )
    duplicate_keys = (
        open_reviews.groupBy(*key_cols)
        .agg(expr("count(check_id) AS open"))
        .where("open > 1")
    )
    return (
        join_spread(open_reviews, duplicate_keys, key_cols, "left_semi")
        .selectExpr("check_id", "'several_open_reviews' AS rule")
        .distinct()
    )


def prerequisite_violations(tables: Tables) -> DataFrame:
    """Find attempts made before the peer passed the task's direct prerequisite.

    A same-day pass is valid. `passed_on` is the later date the prerequisite was passed, or null if never.
    """
    prerequisites = tables.tasks.where("parent_task IS NOT NULL").selectExpr(
        "title AS task", "parent_task"
    )
    attempts = checks_by_id(tables).join(prerequisites, "task")
    passes = first_passes(tables).withColumnRenamed("task", "parent_task")
    return (
        join_spread(attempts, passes, ["peer", "parent_task"], "left")
        .where("passed_on IS NULL OR passed_on > date")
        .select("check_id", "peer", "task", "date", "parent_task", "passed_on")
    )


def attendance_violations(tables: Tables) -> DataFrame:
    """Find days on which a peer's entry and exit counts differ.

    This detects missing and duplicate swipes. An overnight stay is flagged on both days.
    """
    return (
        tables.time_tracking.groupBy("peer", "date")
        .agg(
            *exprs(
                f"count_if(state = {ENTRY}) AS entries",
                f"count_if(state = {EXIT}) AS exits",
            )
        )
        .where("entries <> exits")
    )


def ledger_reconciliation(tables: Tables) -> DataFrame:
    """Find peer pairs whose ledger points differ from the number of review starts in the log.

    Each Start row counts as one point, including duplicates, matching how the ledger is updated.
    """
    review_starts = reviews(
        tables.including(p2p=tables.p2p.where("state = 'Start'"))
    ).selectExpr("checking_peer", "peer AS checked_peer", "start_rows")
    return (
        union_all([tables.transferred_points.drop("id"), review_starts])
        .groupBy("checking_peer", "checked_peer")
        .agg(*exprs("sum(points_amount) AS booked", "sum(start_rows) AS logged"))
        .selectExpr(
            "checking_peer",
            "checked_peer",
            "coalesce(booked, 0) AS ledger_points",
            "coalesce(logged, 0) AS log_points",
            "coalesce(booked, 0) - coalesce(logged, 0) AS difference",
            """CASE WHEN booked IS NULL THEN 'not_in_ledger'
                    WHEN logged IS NULL THEN 'not_in_log'
                    ELSE 'different' END AS problem""",
        )
        .where("difference <> 0")
    )
