"""Streaming jobs for check outcomes, each day's most checked tasks, and XP award validation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from peerloom.functions.columns import exprs, union_all
from peerloom.functions.scratch import materialize
from peerloom.operators.calls import get_award_limits, validate_xp
from peerloom.operators.outcomes import (
    LEVEL_OF_STATE,
    OUTCOME_OF_LEVELS,
    prune_to_check_id_ranges,
    checks_by_id,
)
from peerloom.sources.dataset import Change, Dataset, append_change, upsert_change
from peerloom.sources.tables import Tables
from peerloom.streaming.sink import Sink

_OUTCOMES = "check_outcomes"
_LEADERS = "daily_leaders"
ACCEPTED_XP = "accepted_xp"
REJECTED_XP = "rejected_xp"


def start_check_outcomes(
    tables: Tables, p2p: DataFrame, verter: DataFrame, sink: Sink
) -> StreamingQuery:
    """Track each stored check's outcome. A later failure or test start can revert a success.

    The two streams are unioned and aggregated rather than joined, so the state is four numbers per
    check instead of all its rows.
    """
    events = [
        p2p.selectExpr("check_id", f"{LEVEL_OF_STATE} AS p2p"),
        verter.selectExpr("check_id", f"{LEVEL_OF_STATE} AS verter"),
    ]
    stage_stats = (
        union_all(events)
        .groupBy("check_id")
        .agg(
            *exprs(
                "count(p2p) AS p2p_rows",
                "count(verter) AS verter_rows",
                "max(p2p) AS p2p_level",
                "max(verter) AS verter_level",
            )
        )
    )

    def build_changes(updates: DataFrame) -> list[Change]:
        updates = materialize(updates)
        outcomes = updates.join(
            checks_by_id(prune_to_check_id_ranges(tables, updates)), "check_id"
        ).selectExpr(
            "check_id",
            "peer",
            "task",
            "p2p_rows",
            "verter_rows",
            f"{OUTCOME_OF_LEVELS} AS outcome",
        )
        return [upsert_change(_OUTCOMES, outcomes, ["check_id"])]

    return sink.start(stage_stats, build_changes, "update")


def read_check_outcomes(dataset: Dataset) -> DataFrame:
    return dataset.read(_OUTCOMES)


def start_most_checked_tasks(checks: DataFrame, sink: Sink) -> StreamingQuery:
    """Track each day's most frequently checked tasks.

    Counts only increase, so a day's top tasks are among its previous top tasks and those whose count
    just changed. A day's total is counted under a null task.
    """
    counts = (
        checks.selectExpr("date AS day", "explode(array(task, NULL)) AS task")
        .groupBy("day", "task")
        .agg(expr("count(*) AS amount"))
    )
    day_window = Window.partitionBy("day")

    def build_changes(updates: DataFrame) -> list[Change]:
        if sink.dataset.has(_LEADERS):
            updates = (
                updates.union(read_most_checked_tasks(sink.dataset).drop("day_total"))
                .groupBy("day", "task")
                .agg(expr("max(amount) AS amount"))
            )
        leaderboard = (
            updates.withColumns(
                {
                    "day_total": expr("max(IF(task IS NULL, amount, NULL))").over(
                        day_window
                    ),
                    "top": expr("max(IF(task IS NULL, NULL, amount))").over(day_window),
                }
            )
            .where("task IS NOT NULL AND day_total IS NOT NULL")
            .selectExpr("day", "task", "amount", "day_total", "amount = top AS leads")
        )
        return [upsert_change(_LEADERS, leaderboard, ["day", "task"])]

    return sink.start(counts, build_changes, "update")


def read_most_checked_tasks(dataset: Dataset) -> DataFrame:
    return dataset.read(_LEADERS).where("leads").drop("leads")


def start_xp_gate(tables: Tables, awards: DataFrame, sink: Sink) -> StreamingQuery:
    """Route incoming awards to `accepted_xp`, or to `rejected_xp` with the rejection reason."""

    def build_initial_changes() -> list[Change]:
        empty_df = awards.sparkSession.createDataFrame([], awards.schema).limit(0)
        return _route_awards_by_status(
            empty_df.withColumn("status", lit("")), ACCEPTED_XP
        )

    return sink.start(
        awards,
        lambda batch: route_awards(tables, batch, ACCEPTED_XP),
        opening=build_initial_changes,
    )


def route_awards(tables: Tables, batch: DataFrame, accepted_table: str) -> list[Change]:
    """Validate a batch of awards and build the changes that append each to `accepted_table` or `rejected_xp`."""
    return _route_awards_by_status(
        materialize(
            validate_xp(
                batch, get_award_limits(prune_to_check_id_ranges(tables, batch))
            )
        ),
        accepted_table,
    )


def _route_awards_by_status(validated: DataFrame, accepted_table: str) -> list[Change]:
    return [
        append_change(
            accepted_table, validated.where("status = 'accepted'").drop("status")
        ),
        append_change(REJECTED_XP, validated.where("status <> 'accepted'")),
    ]


def read_xp_gate(dataset: Dataset) -> DataFrame:
    accepted = dataset.read(ACCEPTED_XP).withColumn("status", lit("accepted"))
    return accepted.unionByName(dataset.read(REJECTED_XP))
