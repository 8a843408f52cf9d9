"""The school's seventeen standard reports, and the job that publishes them.

Each report's business rules are documented on its operator in `peerloom.operators`.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from peerloom.functions.columns import union_all
from peerloom.functions.concurrency import map_concurrently
from peerloom.operators import (
    activity,
    attendance,
    curriculum,
    experience,
    points,
    progress,
    social,
)
from peerloom.operators.outcomes import with_materialized_facts
from peerloom.sources.dataset import (
    Dataset,
    Listing,
    Source,
    open_tables,
    replace_change,
)

# Default report parameters.
BLOCK = "G"
FIRST_BLOCK, SECOND_BLOCK = "NET", "DB"
FIRST_TASK = "G3_text_tools"
SECOND_TASK = "NET1_sockets"
THIRD_TASK = "DB1_flat_store"
LUCKY_RUN = 2
CAMPUS_DAY = dt.date(2023, 10, 10)
EARLY, EARLY_TIMES = dt.time(9), 1
TODAY = dt.date(2024, 10, 10)
RECENT_DAYS = 360
USUAL_BREAKS = 2


def net_transfers(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the points ledger to one net amount per pair of peers."""
    return points.net_transfers(open_tables(spark, source))


def points_change(spark: SparkSession, source: Source) -> DataFrame:
    """Rank peers by review points earned minus points paid."""
    return points.points_change(open_tables(spark, source))


def points_change_from_net(spark: SparkSession, source: Source) -> DataFrame:
    """Rank peers by ledger balance after netting reciprocal transfers."""
    return points.points_change_from_net(open_tables(spark, source))


def earned_xp(spark: SparkSession, source: Source) -> DataFrame:
    """Return the XP earned for each successful check."""
    return experience.earned_xp(open_tables(spark, source))


def top_xp_peer(spark: SparkSession, source: Source) -> DataFrame:
    """Return the peer with the most XP."""
    return experience.top_xp_peer(open_tables(spark, source))


def most_checked_tasks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the most frequently checked tasks for each day."""
    return activity.most_checked_tasks(open_tables(spark, source))


def birthday_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the shares of peers who passed and who failed a check on their birthday."""
    return activity.birthday_checks(open_tables(spark, source))


def lucky_days(
    spark: SparkSession, source: Source, min_run: int = LUCKY_RUN
) -> DataFrame:
    """Return days with at least `min_run` consecutive successful, high-scoring checks."""
    return activity.lucky_days(open_tables(spark, source), min_run)


def finished_block(
    spark: SparkSession, source: Source, block: str = BLOCK
) -> DataFrame:
    """Return peers who passed every task in a block, with the completion date."""
    return progress.finished_block(open_tables(spark, source), block)


def block_participation(
    spark: SparkSession,
    source: Source,
    block1: str = FIRST_BLOCK,
    block2: str = SECOND_BLOCK,
) -> DataFrame:
    """Return the shares of peers who started one, both or neither of two blocks."""
    return progress.block_participation(open_tables(spark, source), block1, block2)


def passed_two_not_third(
    spark: SparkSession,
    source: Source,
    task1: str = FIRST_TASK,
    task2: str = SECOND_TASK,
    task3: str = THIRD_TASK,
) -> DataFrame:
    """Return peers who passed `task1` and `task2` but not `task3`."""
    return progress.passed_two_not_third(
        open_tables(spark, source), task1, task2, task3
    )


def prerequisite_depth(spark: SparkSession, source: Source) -> DataFrame:
    """Count the direct and transitive prerequisites of each task."""
    return curriculum.prerequisite_depth(open_tables(spark, source))


def recommended_reviewers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the reviewer most recommended by each peer's friends."""
    return social.recommended_reviewers(open_tables(spark, source))


def stayed_on_campus(
    spark: SparkSession, source: Source, day: dt.date = CAMPUS_DAY
) -> DataFrame:
    """Return peers who entered campus on `day` and took no breaks."""
    return attendance.stayed_on_campus(open_tables(spark, source), day)


def early_arrivals(
    spark: SparkSession,
    source: Source,
    before: dt.time = EARLY,
    at_least: int = EARLY_TIMES,
) -> DataFrame:
    """Return peers with `at_least` or more arrivals earlier than `before`."""
    return attendance.early_arrivals(open_tables(spark, source), before, at_least)


def frequent_leavers(
    spark: SparkSession,
    source: Source,
    days: int = RECENT_DAYS,
    more_than: int = USUAL_BREAKS,
    today: dt.date = TODAY,
) -> DataFrame:
    """Return peers whose break count over the last `days` days exceeds `more_than`."""
    return attendance.frequent_leavers(
        open_tables(spark, source), days, more_than, today
    )


def early_entry_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of campus entries made before noon, by birth month."""
    return attendance.early_entry_share(open_tables(spark, source))


# Schedule the slower reports first so the faster ones run concurrently with them.
REPORTS = {
    report.__name__: report
    for report in (
        prerequisite_depth,
        recommended_reviewers,
        frequent_leavers,
        lucky_days,
        finished_block,
        earned_xp,
        birthday_checks,
        block_participation,
        passed_two_not_third,
        net_transfers,
        points_change,
        points_change_from_net,
        top_xp_peer,
        most_checked_tasks,
        stayed_on_campus,
        early_arrivals,
        early_entry_share,
    )
}


def publish_reports(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    report: str | None = None,
    **parameters,
) -> DataFrame:
    """Publish all reports as tables, or one `report` with its `parameters`, and return their row counts.

    All reports read the same source snapshot and replace their previous versions in one atomic commit.
    """
    tables = open_tables(spark, source)
    if report is None:
        if parameters:
            raise ValueError("Name the report that the parameters are meant for")
        report_names, tables = list(REPORTS), with_materialized_facts(tables)
    elif report in REPORTS:
        report_names = [report]
    else:
        raise ValueError(
            f"Unknown report {report!r}; choose one of {', '.join(sorted(REPORTS))}"
        )
    dataset = Dataset.at(spark, target)

    def stage_report(name: str) -> Listing:
        return dataset.stage(
            replace_change(name, REPORTS[name](spark, tables, **parameters))
        )[name]

    dataset.commit(
        dict(zip(report_names, map_concurrently(spark, stage_report, report_names)))
    )
    return union_all(
        dataset.read(name).selectExpr(f"'{name}' AS report", "count(*) AS row_count")
        for name in report_names
    )
