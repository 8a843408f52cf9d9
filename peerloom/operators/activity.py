"""Study activity reports by date: top tasks, success streaks, birthdays, totals and retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_format, desc, expr, lit

from peerloom.functions.columns import (
    DAY_US,
    extract_block,
    exprs,
    union_all,
    rounded_percent,
)
from peerloom.functions.ordered import look_back, total
from peerloom.functions.skew import join_spread
from peerloom.operators.outcomes import check_facts, filter_checks
from peerloom.sources.tables import Tables

# An award of at least 80% of the task's maximum, compared using integer arithmetic.
HIGH_SCORE = "5L * xp_amount >= 4L * max_xp"


def most_checked_tasks(tables: Tables) -> DataFrame:
    """Return the most frequently checked task for each day, including ties."""
    # Spark prunes rows that cannot rank first before the shuffle for this window.
    rank = F.rank().over(Window.partitionBy("day").orderBy(desc("amount")))
    return (
        tables.checks.groupBy(expr("date AS day"), "task")
        .agg(expr("count(*) AS amount"))
        .withColumn("rank", rank)
        .where("rank = 1")
        .drop("rank")
        .orderBy("day", "task")
    )


def lucky_days(tables: Tables, min_run: int) -> DataFrame:
    """Return days with at least `min_run` consecutive successful, high-scoring checks.

    Checks are ordered by review start time; pending checks are skipped.
    """
    completed_checks = (
        check_facts(tables, with_awards=True)
        .where("outcome <> 'pending'")
        .join(tables.tasks.selectExpr("title AS task", "max_xp"), "task", "left")
        .selectExpr(
            "date AS day",
            f"coalesce(start_us, first_review_us, {DAY_US}) AS began_us",
            "check_id",
            f"(outcome = 'success' AND {HIGH_SCORE}) IS TRUE AS good",
        )
    )
    # Gaps and islands: checks in the same run have the same number of preceding non-qualifying checks.
    return (
        look_back(
            completed_checks,
            ["day"],
            ["began_us", "check_id"],
            run=total("int(NOT good)"),
        )
        .where("good")
        .groupBy("day", "run")
        .count()
        .groupBy("day")
        .agg(expr("max(count) AS longest_run"))
        .where(col("longest_run") >= min_run)
    )


def filter_birthday_checks(tables: Tables) -> Tables:
    """Return the tables with checks filtered to those on the peer's birthday (month and day)."""
    birthdays = tables.peers.selectExpr("nickname AS peer", "birthday")
    is_birthday = "month(date) = month(birthday) AND day(date) = day(birthday)"
    return filter_checks(
        tables,
        lambda checks: join_spread(checks, birthdays, ["peer"])
        .where(is_birthday)
        .drop("birthday"),
    )


def birthday_checks(tables: Tables) -> DataFrame:
    """Count the peers who ever passed, and who ever failed, a check on their birthday.

    A peer can be in both counts, and percentages are of all peers. 29 February matches only in leap years.
    """
    return (
        check_facts(filter_birthday_checks(tables))
        .select("peer", "outcome")
        .distinct()
        .selectExpr(
            "count_if(outcome = 'success') AS success_peers",
            "count_if(outcome = 'failure') AS failure_peers",
        )
        .withColumn("peers", tables.peers.groupBy().count().scalar())
        .select(
            "success_peers",
            "failure_peers",
            rounded_percent("success_peers", "peers").alias("success_pct"),
            rounded_percent("failure_peers", "peers").alias("failure_pct"),
        )
    )


def check_activity_totals(tables: Tables) -> DataFrame:
    """Count checks, outcomes and distinct peers by block and month; null marks a total over that dimension."""
    count_cols = ["attempts", "successes", "failures", "pending"]
    sum_exprs = exprs(*[f"coalesce(sum({name}), 0) AS {name}" for name in count_cols])
    monthly = (
        check_facts(tables)
        .groupBy(
            coalesce(extract_block("task"), lit("(none)")).alias("block"),
            expr("trunc(date, 'month') AS month"),
            "peer",
        )
        .agg(
            *exprs(
                "count(*) AS attempts",
                "count_if(outcome = 'success') AS successes",
                "count_if(outcome = 'failure') AS failures",
                "count_if(outcome = 'pending') AS pending",
            )
        )
    )
    per_peer = monthly.groupingSets(
        [["block", "month", "peer"], ["block", "peer"], ["month", "peer"], ["peer"]],
        "block",
        "month",
        "peer",
    ).agg(*sum_exprs)
    # An all-null row guarantees a grand total even when there are no checks.
    null_row = per_peer.sparkSession.range(1, numPartitions=1).drop("id")
    return (
        union_all([per_peer, null_row])
        .groupBy("block", "month")
        .agg(*sum_exprs, expr("count(peer) AS active_peers"))
        .withColumn("month", date_format("month", "yyyy-MM"))
    )


def cohort_retention(tables: Tables) -> DataFrame:
    """Compute monthly retention for cohorts defined by each peer's first active month.

    A peer is active in any month with a check or swipe, and may return after a gap.
    """
    active_months = union_all(
        events.selectExpr("peer", "trunc(date, 'month') AS month")
        for events in (tables.checks, tables.time_tracking)
    ).distinct()
    # In both windows, a partition has at most one row per calendar month.
    return (
        active_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("peer"))
        )
        .groupBy("cohort", "month")
        .agg(expr("count(*) AS active_peers"))
        .withColumn(
            "cohort_size", F.max("active_peers").over(Window.partitionBy("cohort"))
        )
        .selectExpr(
            "date_format(cohort, 'yyyy-MM') AS cohort",
            "int(months_between(month, cohort)) AS months_later",
            "active_peers",
            "cohort_size",
            "active_peers / cohort_size AS retention",
        )
    )
