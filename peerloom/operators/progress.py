"""Reports on curriculum progress and task difficulty."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, expr, row_number

from peerloom.functions.columns import extract_block, exprs, union_all, rounded_percent
from peerloom.functions.ordered import look_back, total
from peerloom.functions.scratch import materialize, shared
from peerloom.operators.curriculum import block_titles, get_prerequisite_path
from peerloom.operators.outcomes import (
    check_facts,
    checks_by_id,
    first_passes,
    filter_checks,
    successful_checks,
)
from peerloom.sources.tables import Tables


def finished_block(tables: Tables, block: str) -> DataFrame:
    """Return peers who passed every task in a block, with their completion date, newest first.

    The completion date is the latest first-pass date, so retakes do not affect it. Prerequisites are ignored.
    """
    titles_df = block_titles(tables, block)
    return (
        first_passes(tables, titles_df)
        .groupBy("peer")
        .agg(*exprs("count(*) AS passed", "max(passed_on) AS day"))
        .where(col("passed") == titles_df.groupBy().count().scalar())
        .select("peer", "day")
        .orderBy(desc("day"), "peer")
    )


def count_block_starters(tables: Tables, block1: str, block2: str) -> DataFrame:
    """Return one row counting all `peers` and those who started `only1`, `only2`, `both` or `neither`."""
    block_col = col("block")
    started_df = (
        tables.checks.select("peer", extract_block("task").alias("block"))
        .where(block_col.isin(block1, block2))
        .groupBy("peer")
        .agg(
            bool_or(block_col == block1).alias("first"),
            bool_or(block_col == block2).alias("second"),
        )
    )
    return (
        tables.peers.selectExpr("nickname AS peer")
        .join(started_df, "peer", "left")
        .selectExpr(
            "count(*) AS peers",
            "count_if(first AND NOT second) AS only1",
            "count_if(second AND NOT first) AS only2",
            "count_if(first AND second) AS both",
            "count_if(first IS NULL) AS neither",
        )
    )


def block_participation(tables: Tables, block1: str, block2: str) -> DataFrame:
    """Return the percentages of peers who started only the first block, only the second, both or neither.

    Any check counts as starting a block, regardless of outcome. Each percentage is relative to all
    peers and rounded independently, so the four may not sum to exactly 100.
    """
    return count_block_starters(tables, block1, block2).select(
        rounded_percent("only1", "peers").alias("block1_pct"),
        rounded_percent("only2", "peers").alias("block2_pct"),
        rounded_percent("both", "peers").alias("both_pct"),
        rounded_percent("neither", "peers").alias("neither_pct"),
    )


def filter_passed_two_not_third(
    passes_df: DataFrame, task1: str, task2: str, task3: str
) -> DataFrame:
    """Return peers with rows in `passes_df` for `task1` and `task2` but not `task3`."""
    task_col = col("task")
    qualifies = (
        bool_or(task_col == task1)
        & bool_or(task_col == task2)
        & ~bool_or(task_col == task3)
    )
    return (
        passes_df.where(task_col.isin(task1, task2, task3))
        .groupBy("peer")
        .agg(qualifies.alias("qualifies"))
        .where("qualifies")
        .select("peer")
        .orderBy("peer")
    )


def passed_two_not_third(
    tables: Tables, task1: str, task2: str, task3: str
) -> DataFrame:
    """Return peers who passed `task1` and `task2` but not `task3`."""
    filtered_tables = filter_checks(
        tables, lambda df: df.where(col("task").isin(task1, task2, task3))
    )
    return filter_passed_two_not_third(
        successful_checks(filtered_tables), task1, task2, task3
    )


def peer_transcript(tables: Tables) -> DataFrame:
    """Return attempt counts, first pass date and best XP for each peer and attempted task.

    `attempts_to_pass` counts checks up to and including the first success, ordered by date and id.
    `best_xp` only considers awards on successful checks.
    """
    partition_cols = ["peer", "task"]
    order_cols = ["date", "check_id"]
    attempts_df = check_facts(tables, with_awards=True).select(
        *partition_cols, *order_cols, "outcome", "xp_amount"
    )
    return (
        look_back(
            attempts_df,
            partition_cols,
            order_cols,
            gauge=checks_by_id(tables),
            earlier=total("1"),
        )
        .groupBy("peer", "task")
        .agg(
            *exprs(
                "count(*) AS attempts",
                "count_if(outcome = 'failure') AS failures",
                "min(date) AS first_attempt",
                "min(date) FILTER (WHERE outcome = 'success') AS first_pass",
                "min(earlier + 1) FILTER (WHERE outcome = 'success') AS attempts_to_pass",
                "max(xp_amount) FILTER (WHERE outcome = 'success') AS best_xp",
            )
        )
    )


def _aggregate_task_attempts(tables: Tables) -> DataFrame:
    """Aggregate checks to one row per peer and attempted task, without an ordered window."""
    return (
        check_facts(tables)
        .groupBy("peer", "task")
        .agg(
            *exprs(
                "count(*) AS attempts",
                "min(date) AS first_attempt",
                "min(date) FILTER (WHERE outcome = 'success') AS passed_on",
                "min_by(outcome = 'success', struct(date, check_id)) AS at_first_try",
            )
        )
    )


def unlocked_tasks(tables: Tables) -> DataFrame:
    """Return the tasks each peer has not yet passed whose prerequisite, if any, is passed.

    Only the direct prerequisite is checked. `unlocked_on` is its first pass date, or null for a root task.
    """
    attempts_df = shared(
        _aggregate_task_attempts(tables).select("peer", "task", "attempts", "passed_on")
    )
    peers_df = tables.peers.selectExpr("nickname AS peer")
    # Add a null-task row per peer so the null-safe join matches root tasks, whose prerequisite is null.
    passed_df = union_all(
        [attempts_df.where("passed_on IS NOT NULL").join(peers_df, "peer"), peers_df]
    )
    unlocked_df = passed_df.join(tables.tasks, expr("task <=> parent_task")).selectExpr(
        "peer", "title AS task", "passed_on AS unlocked_on"
    )
    return (
        unlocked_df.join(attempts_df, ["peer", "task"], "left")
        .where("passed_on IS NULL")
        .selectExpr("peer", "task", "unlocked_on", "coalesce(attempts, 0) AS attempts")
    )


def task_difficulty(tables: Tables) -> DataFrame:
    """Return per-task counts of peers who tried and passed, the first-try pass rate and days to pass.

    Days to pass run from a peer's first check to their first pass. `p90_days` is the nearest-rank
    90th percentile among peers who passed.
    """
    # Compute the exact percentile from a histogram of days, whose size is bounded by the date range.
    task_window = Window.partitionBy("task")
    histogram_df = (
        _aggregate_task_attempts(tables)
        .groupBy("task", expr("datediff(passed_on, first_attempt) AS days"))
        .agg(
            *exprs(
                "count(*) AS tried",
                "count(passed_on) AS passed",
                "count_if(at_first_try) AS at_once",
            )
        )
        .withColumn("passed_by_then", F.sum("passed").over(task_window.orderBy("days")))
        .withColumn("passed_ever", F.sum("passed").over(task_window))
    )
    difficulty_df = histogram_df.groupBy("task").agg(
        *exprs(
            "sum(tried) AS peers_tried",
            "sum(passed) AS peers_passed",
            "sum(at_once) / sum(tried) AS first_try_rate",
            "try_divide(sum(days * passed), sum(passed)) AS mean_days",
            "min(days) FILTER (WHERE 10 * passed_by_then >= 9 * passed_ever) AS p90_days",
        )
    )
    return (
        tables.tasks.selectExpr("title AS task")
        .join(difficulty_df, "task", "left")
        .fillna(0, ["peers_tried", "peers_passed"])
    )


def remaining_tasks_to_goal(tables: Tables, goal: str) -> DataFrame:
    """Return each peer's remaining task count, remaining XP and earliest unpassed task on the path to `goal`.

    Completed totals are subtracted from the path totals, so the cost scales with the number of passed tasks.
    """
    path_df = materialize(get_prerequisite_path(tables, goal))
    path_length, path_xp = path_df.selectExpr(
        "count(*)", "coalesce(sum(max_xp), 0)"
    ).first()
    # Each window partition has at most one row per task on the path.
    path_window = Window.partitionBy("peer").orderBy(desc("distance"))
    completed_df = (
        first_passes(tables, path_df.select("task"))
        .join(path_df, "task")
        .withColumn("position", row_number().over(path_window))
        .groupBy("peer")
        .agg(
            *exprs(
                "count(*) AS tasks_done",
                "sum(max_xp) AS xp_done",
                f"count_if(position + distance = {path_length}) AS done_without_gap",
            )
        )
    )
    return (
        tables.peers.selectExpr("nickname AS peer")
        .join(completed_df, "peer", "left")
        .selectExpr(
            "peer",
            f"{path_length} - coalesce(tasks_done, 0) AS tasks_left",
            f"{path_xp} - coalesce(xp_done, 0) AS xp_left",
            f"{path_length} - 1 - coalesce(done_without_gap, 0) AS distance",
        )
        .join(path_df, "distance", "left")
        .selectExpr("peer", "tasks_left", "xp_left", "task AS next_task")
    )
