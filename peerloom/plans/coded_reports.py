"""Coded variants of the standard reports. These use the logs as recorded, without validation.

See `peerloom.operators.coded_reports` for details.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from peerloom.operators import coded_reports as coded
from peerloom.plans import reports
from peerloom.sources.dataset import Source, open_tables


def net_transfers_coded(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ledger row net of transfers in the opposite direction."""
    return coded.net_transfers_coded(open_tables(spark, source))


def earned_xp_coded(spark: SparkSession, source: Source) -> DataFrame:
    """Return each stored XP award with its peer and task."""
    return coded.earned_xp_coded(open_tables(spark, source))


def stayed_on_campus_coded(
    spark: SparkSession, source: Source, day: dt.date = reports.CAMPUS_DAY
) -> DataFrame:
    """Return peers with an entry but no exit on `day`."""
    return coded.stayed_on_campus_coded(open_tables(spark, source), day)


def finished_block_coded(
    spark: SparkSession, source: Source, block: str = reports.BLOCK
) -> DataFrame:
    """Return completions of a block's last task (by title) that passed both review and automated tests."""
    return coded.finished_block_coded(open_tables(spark, source), block)


def recommended_reviewers_coded(spark: SparkSession, source: Source) -> DataFrame:
    """Return all reviewers recommended by each peer's friends."""
    return coded.recommended_reviewers_coded(open_tables(spark, source))


def block_participation_coded(
    spark: SparkSession,
    source: Source,
    block1: str = reports.FIRST_BLOCK,
    block2: str = reports.SECOND_BLOCK,
) -> DataFrame:
    """Return the shares of peers who started two blocks, based on the first block's participants."""
    return coded.block_participation_coded(open_tables(spark, source), block1, block2)


def birthday_checks_coded(spark: SparkSession, source: Source) -> DataFrame:
    """Return the truncated shares of peers who passed and who failed a review on their birthday."""
    return coded.birthday_checks_coded(open_tables(spark, source))


def passed_two_not_third_coded(
    spark: SparkSession,
    source: Source,
    task1: str = reports.FIRST_TASK,
    task2: str = reports.SECOND_TASK,
    task3: str = reports.THIRD_TASK,
) -> DataFrame:
    """Return peers with XP awards for `task1` and `task2` but not `task3`."""
    return coded.passed_two_not_third_coded(
        open_tables(spark, source), task1, task2, task3
    )


def lucky_days_coded(
    spark: SparkSession, source: Source, min_hits: int = reports.LUCKY_RUN
) -> DataFrame:
    """Return days with at least `min_hits` high-scoring passed reviews, not necessarily consecutive."""
    return coded.lucky_days_coded(open_tables(spark, source), min_hits)


def early_arrivals_coded(
    spark: SparkSession,
    source: Source,
    before: dt.time = reports.EARLY,
    at_least: int = reports.EARLY_TIMES,
) -> DataFrame:
    """Return peers whose count of entry and exit swipes before a cutoff time meets the threshold."""
    return coded.early_arrivals_coded(open_tables(spark, source), before, at_least)


def frequent_leavers_coded(
    spark: SparkSession,
    source: Source,
    days: int = reports.RECENT_DAYS,
    at_least: int = reports.USUAL_BREAKS,
    today: dt.date = reports.TODAY,
) -> DataFrame:
    """Return peers whose campus exit count meets the threshold on any single day in the lookback window."""
    return coded.frequent_leavers_coded(
        open_tables(spark, source), days, at_least, today
    )


def early_entry_share_coded(spark: SparkSession, source: Source) -> DataFrame:
    """Return, per calendar month, the share of swipes made before noon by peers born in that month."""
    return coded.early_entry_share_coded(open_tables(spark, source))
