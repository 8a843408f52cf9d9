"""Peer review reports: workload, duration, bias towards friends, and overlapping or off-campus reviews."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from peerloom.functions.columns import SECOND_US, exprs, union_all
from peerloom.functions.ordered import preceding_max, group_total, look_back, total
from peerloom.functions.scratch import shared
from peerloom.operators.attendance import visits
from peerloom.operators.outcomes import FAILED, OPEN, PASSED, reviews
from peerloom.operators.social import friendships
from peerloom.sources.tables import Tables


def reviewer_scorecard(tables: Tables) -> DataFrame:
    """Return each reviewer's workload, verdict counts, passes overruled by a test, and exact median duration.

    The median is computed by rank because Spark's built-in median would buffer all of a high-volume
    reviewer's durations in a single task.
    """
    failed_tests_df = (
        tables.verter.where("state = 'Failure'")
        .selectExpr("check_id AS id")
        .distinct()
        .withColumn("test_failed", lit(True))
    )
    reviews_df = reviews(
        tables.including(checks=tables.checks.join(failed_tests_df, "id", "left"))
    ).select("checking_peer", "length_us", "check_id", "peer", "level", "test_failed")
    has_duration = "int(length_us IS NOT NULL)"
    ranked_df = look_back(
        reviews_df,
        ["checking_peer"],
        ["length_us", "check_id"],
        shorter=total(has_duration),
        timed=group_total(has_duration),
    )
    is_median_row = "2 * shorter BETWEEN timed - 2 AND timed"
    return ranked_df.groupBy("checking_peer").agg(
        *exprs(
            "count(*) AS reviews",
            f"count_if(level = {PASSED}) AS passed",
            f"count_if(level = {FAILED}) AS failed",
            f"count_if(level = {OPEN}) AS unfinished",
            "count(DISTINCT peer) AS peers_reviewed",
            f"count_if(level = {PASSED} AND test_failed) AS overruled",
            f"avg(IF({is_median_row}, length_us, NULL)) / {SECOND_US} AS median_seconds",
        )
    )


def overlapping_reviews(tables: Tables) -> DataFrame:
    """Return reviews that overlap others by the same reviewer, with the overlap count.

    The count is the number of other reviews that start before this one ends, minus those that end by
    its start. Both are running counts per reviewer and date, which avoids a self-join.
    """
    review_cols = ["check_id", "checking_peer", "date", "start_us", "end_us"]
    intervals_df = shared(
        reviews(tables).where("end_us > start_us").select(*review_cols)
    )
    events_df = intervals_df.selectExpr(
        "*", "stack(2, start_us, 1, end_us, 0) AS (at_us, is_start)"
    )
    running_counts_df = look_back(
        events_df,
        ["checking_peer", "date"],
        ["at_us", "is_start", "check_id"],
        gauge=events_df,
        started=total("is_start"),
        ended=total("1 - is_start"),
    )
    return (
        running_counts_df.groupBy(*review_cols)
        .agg(expr("sum(IF(is_start = 1, -ended, started)) - 1 AS overlap_count"))
        .where("overlap_count > 0")
    )


def off_campus_reviews(tables: Tables) -> DataFrame:
    """Return reviews that started while the checked peer or the reviewer was off campus.

    Review starts and visits are unioned and sorted per person and date, and the latest preceding visit
    determines presence. This as-of join avoids comparing each review with every visit that day.
    """
    review_cols = ["check_id", "checking_peer", "peer", "date", "start_us"]
    review_starts_df = reviews(
        tables.including(p2p=tables.p2p.where("state = 'Start'"))
    ).selectExpr(
        *review_cols, "explode(array_distinct(array(peer, checking_peer))) AS person"
    )
    visits_df = visits(tables).selectExpr(
        "peer AS person", "date", "in_us AS start_us", "out_us"
    )
    # Visits have a null check_id, so they sort before reviews with the same start time.
    timeline_df = look_back(
        union_all([review_starts_df, visits_df]),
        ["person", "date"],
        ["start_us", "check_id", "checking_peer"],
        leaves_us=preceding_max("out_us"),
    )
    return (
        timeline_df.where("check_id IS NOT NULL AND (leaves_us > start_us) IS NOT TRUE")
        .groupBy(*review_cols)
        .agg(
            *exprs(
                "NOT bool_or(person = peer) AS peer_present",
                "NOT bool_or(person = checking_peer) AS reviewer_present",
            )
        )
    )


def friend_review_bias(tables: Tables) -> DataFrame:
    """Return friend and non-friend pass rates for each reviewer who has reviewed both.

    Unfinished reviews and self-reviews are excluded. A review with both verdicts counts as failed.
    """
    friends_df = friendships(tables).selectExpr(
        "peer AS checking_peer", "friend AS peer", "true AS close"
    )
    return (
        reviews(tables)
        .where(f"level <> {OPEN} AND peer <> checking_peer")
        .groupBy("checking_peer", "peer")
        .agg(*exprs("count(*) AS decided", f"count_if(level = {PASSED}) AS passed"))
        .join(friends_df, ["checking_peer", "peer"], "left")
        .groupBy("checking_peer")
        .agg(
            *exprs(
                "sum(IF(close, decided, 0)) AS friend_reviews",
                "sum(IF(close, 0, decided)) AS other_reviews",
                "sum(IF(close, passed, 0)) AS friends_passed",
                "sum(IF(close, 0, passed)) AS others_passed",
            )
        )
        .where("friend_reviews > 0 AND other_reviews > 0")
        .selectExpr(
            "checking_peer",
            "friend_reviews",
            "other_reviews",
            "try_divide(friends_passed, friend_reviews) AS friend_pass_rate",
            "try_divide(others_passed, other_reviews) AS other_pass_rate",
        )
    )
