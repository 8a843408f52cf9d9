"""The *coded* reports: simpler row-level definitions that schools' historical figures may be based on.

They use the logs as is: duplicate rows are counted, an award implies a pass, and exits count as
swipes just like entries. Use them to continue an existing series; for new work prefer the
report of the same name without `_coded`.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from peerloom.functions.columns import (
    exprs,
    time_to_microseconds,
    union_all,
    rounded_percent,
)
from peerloom.functions.scratch import shared
from peerloom.functions.skew import join_spread, join_spread_both
from peerloom.operators.activity import HIGH_SCORE, filter_birthday_checks
from peerloom.operators.attendance import BEFORE_NOON
from peerloom.operators.curriculum import block_titles
from peerloom.operators.outcomes import checks_by_id
from peerloom.operators.progress import (
    count_block_starters,
    filter_passed_two_not_third,
)
from peerloom.operators.social import friendships
from peerloom.schema import ENTRY, EXIT
from peerloom.sources.tables import Tables


def net_transfers_coded(tables: Tables) -> DataFrame:
    """Net every ledger row against each row in the opposite direction. Unmatched rows keep their amount."""
    join_keys = ["peer1", "peer2"]
    transfers = tables.transferred_points.selectExpr(
        "id",
        "checking_peer AS peer1",
        "checked_peer AS peer2",
        "bigint(points_amount) AS points",
    )
    reverse_transfers = transfers.toDF("reverse_id", "peer2", "peer1", "reverse_points")
    matched = join_spread_both(transfers, reverse_transfers, join_keys)
    unmatched = join_spread(
        transfers,
        reverse_transfers.select(*join_keys).distinct(),
        join_keys,
        "left_anti",
    )
    return union_all([matched, unmatched]).selectExpr(
        "id",
        "reverse_id",
        *join_keys,
        "points - coalesce(reverse_points, 0) AS points_amount",
    )


def earned_xp_coded(tables: Tables) -> DataFrame:
    """Return every stored award with its peer and task, regardless of its check's outcome."""
    peers = tables.peers.selectExpr("nickname AS peer")
    checks = join_spread(checks_by_id(tables), peers, ["peer"], "left_semi")
    return (
        join_spread(tables.xp, checks, ["check_id"])
        .selectExpr("id AS award_id", "peer", "task", "xp_amount AS xp")
        .orderBy("peer", "award_id")
    )


def stayed_on_campus_coded(tables: Tables, day: dt.date) -> DataFrame:
    """Return the peers with an entry but no exit on `day`."""
    return (
        tables.time_tracking.where(col("date") == day)
        .groupBy("peer")
        .agg(expr("max(state) AS state"))
        .where(f"state = {ENTRY}")
        .select("peer")
    )


def finished_block_coded(tables: Tables, block: str) -> DataFrame:
    """Join passed reviews to passed tests of the same check, for the block's last task by title."""
    last_title = block_titles(tables, block).agg(F.max("task")).scalar()
    checks = checks_by_id(tables).where(col("task") == last_title)

    def get_success_events(table_name: str) -> DataFrame:
        return (
            tables[table_name]
            .where("state = 'Success'")
            .selectExpr("check_id", f"id AS {table_name}_id")
        )

    passed_reviews = shared(
        join_spread(get_success_events("p2p"), checks, ["check_id"])
    )
    return join_spread_both(
        passed_reviews, get_success_events("verter"), ["check_id"]
    ).selectExpr("p2p_id", "verter_id", "peer", "date AS day")


def recommended_reviewers_coded(tables: Tables) -> DataFrame:
    """Return all reviewers recommended by each peer's friends, with one vote per recommendation row."""
    recommendation_counts = tables.recommendations.groupBy(
        expr("peer AS friend"), "recommended_peer"
    ).count()
    return (
        join_spread_both(
            shared(friendships(tables)), shared(recommendation_counts), ["friend"]
        )
        .where("recommended_peer <> peer")
        .groupBy("peer", "recommended_peer")
        .agg(expr("sum(count) AS votes"))
        .orderBy("peer", "votes", "recommended_peer")
    )


def block_participation_coded(tables: Tables, block1: str, block2: str) -> DataFrame:
    """Return participation percentages based on the peers who started the first block.

    The four columns are the percentage of peers who started the first block, the percentage who
    started both, the first percentage again, and 100 minus the third. If nobody started the first
    block, the second and third columns count the peers who started the second block instead. The
    result is empty if nobody started either.
    """
    return (
        count_block_starters(tables, block1, block2)
        .where("neither < peers")
        .selectExpr(
            "peers",
            "only1 + both AS first",
            "IF(only1 + both > 0, both, only2) AS second",
        )
        .select(
            rounded_percent("first", "peers").alias("block1_pct"),
            rounded_percent("second", "peers").alias("block2_pct"),
            rounded_percent("greatest(first, second)", "peers").alias("both_pct"),
        )
        .selectExpr("*", "100 - both_pct AS neither_pct")
    )


def birthday_checks_coded(tables: Tables) -> DataFrame:
    """Return the truncated percentages of peers who passed and who failed a review on their birthday.

    Automated tests are ignored. The result is empty if no birthday check was reviewed.
    """
    birthday_tables = filter_birthday_checks(tables)
    verdicts = birthday_tables.p2p.groupBy("check_id").agg(
        *exprs(
            "bool_or(state = 'Success') AS passed",
            "bool_or(state = 'Failure') AS failed",
        )
    )
    return (
        checks_by_id(birthday_tables)
        .join(verdicts, "check_id")
        .groupBy("peer")
        .agg(*exprs("bool_or(passed) AS passed", "bool_or(failed) AS failed"))
        .selectExpr(
            "count(*) AS reviewed",
            "count_if(passed) AS passed",
            "count_if(failed) AS failed",
        )
        .where("reviewed > 0")
        .withColumn("peers", tables.peers.groupBy().count().scalar())
        .selectExpr(
            "100 * passed div peers AS success_pct",
            "100 * failed div peers AS failure_pct",
        )
    )


def passed_two_not_third_coded(
    tables: Tables, task1: str, task2: str, task3: str
) -> DataFrame:
    """Return the peers with an award for each of the first two tasks and none for the third."""
    awarded_checks = checks_by_id(tables).join(
        tables.xp.select("check_id").distinct(), "check_id"
    )
    return filter_passed_two_not_third(awarded_checks, task1, task2, task3)


def lucky_days_coded(tables: Tables, min_hits: int) -> DataFrame:
    """Return the days with at least `min_hits` pairs of a passed review and a high award on the same check."""
    pass_counts = (
        tables.p2p.where("state = 'Success'")
        .groupBy("check_id")
        .agg(expr("count(*) AS passes"))
    )
    award_counts = tables.xp.groupBy("check_id", "xp_amount").agg(
        expr("count(*) AS awards")
    )
    passed_checks = checks_by_id(tables).join(pass_counts, "check_id")
    return (
        join_spread(award_counts, passed_checks, ["check_id"], gauge=tables.xp)
        .join(tables.tasks.selectExpr("title AS task", "max_xp"), "task")
        .where(HIGH_SCORE)
        .groupBy(expr("date AS day"))
        .agg(expr("sum(passes * awards) AS hits"))
        .where(col("hits") >= min_hits)
    )


def early_arrivals_coded(tables: Tables, before: dt.time, at_least: int) -> DataFrame:
    """Return the peers with `at_least` or more swipes (entries or exits) before a time of day."""
    return (
        tables.time_tracking.where(col("time_us") < time_to_microseconds(before))
        .groupBy("peer")
        .agg(expr("count(*) AS swipes"))
        .where(col("swipes") >= at_least)
        .orderBy("peer")
    )


def frequent_leavers_coded(
    tables: Tables, days: int, at_least: int, today: dt.date
) -> DataFrame:
    """Return each peer's distinct daily exit counts of `at_least` or more, for dates after `today - days`."""
    return (
        tables.time_tracking.where(f"state = {EXIT}")
        .where(col("date") > today - dt.timedelta(days))
        .groupBy("peer", "date")
        .agg(expr("count(*) AS exits"))
        .where(col("exits") >= at_least)
        .select("peer", "exits")
        .distinct()
    )


def early_entry_share_coded(tables: Tables) -> DataFrame:
    """Return the percentage of swipes before noon per calendar month, among peers born in that month."""
    monthly_peer_swipes = tables.time_tracking.groupBy(
        *exprs("peer AS nickname", "trunc(date, 'month') AS first_day")
    ).agg(*exprs("count(*) AS swipes", f"count_if({BEFORE_NOON}) AS early_swipes"))
    return (
        monthly_peer_swipes.join(tables.peers, "nickname")
        .where("month(first_day) = month(birthday)")
        .groupBy(expr("date_format(first_day, 'yyyy-MM') AS month"))
        .agg(*exprs("sum(swipes) AS swipes", "sum(early_swipes) AS early_swipes"))
        .withColumn("early_pct", rounded_percent("early_swipes", "swipes"))
        .orderBy("month")
    )
