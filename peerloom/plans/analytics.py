"""Analytics jobs beyond the standard reports: progress, attendance, reviews and the social graph."""

from pyspark.sql import DataFrame, SparkSession

from peerloom.operators import (
    activity,
    attendance,
    curriculum,
    estimates,
    experience,
    outcomes,
    points,
    profiles,
    progress,
    reviewing,
    social,
)
from peerloom.sources.dataset import Dataset, Source, open_tables, replace_change


def _publish_result(name: str, rows: DataFrame, target: str | None) -> DataFrame:
    dataset = Dataset.at(rows.sparkSession, target)
    dataset.publish(replace_change(name, rows))
    return dataset.read(name)


def check_outcomes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the table of checks with their stage results, outcome and XP."""
    return _publish_result(
        "check_outcomes", outcomes.check_outcomes(open_tables(spark, source)), target
    )


def peer_profile(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the profile table, with one summary row per peer."""
    return _publish_result(
        "peer_profile", profiles.peer_profile(open_tables(spark, source)), target
    )


def daily_attendance(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the attendance table, with one row per peer and day."""
    return _publish_result(
        "daily_attendance",
        attendance.daily_attendance(open_tables(spark, source)),
        target,
    )


def task_blocks(spark: SparkSession, source: Source) -> DataFrame:
    """Return each task's block and attempt count."""
    return curriculum.task_blocks(open_tables(spark, source))


def prerequisite_closure(spark: SparkSession, source: Source) -> DataFrame:
    """Return all direct and transitive prerequisites of each task."""
    return curriculum.prerequisite_closure(open_tables(spark, source))


def peer_transcript(spark: SparkSession, source: Source) -> DataFrame:
    """Return each peer's results for every task they attempted."""
    return progress.peer_transcript(open_tables(spark, source))


def unlocked_tasks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the tasks each peer has unlocked but not yet passed."""
    return progress.unlocked_tasks(open_tables(spark, source))


def task_difficulty(spark: SparkSession, source: Source) -> DataFrame:
    """Return how many peers attempted and passed each task, and the days taken to pass."""
    return progress.task_difficulty(open_tables(spark, source))


def remaining_tasks_to_goal(
    spark: SparkSession, source: Source, goal: str = "ALG3_route_finder"
) -> DataFrame:
    """Return each peer's remaining task count, remaining XP and next task on the path to a goal."""
    return progress.remaining_tasks_to_goal(open_tables(spark, source), goal)


def xp_leaderboard(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all peers by total XP."""
    return experience.xp_leaderboard(open_tables(spark, source))


def check_activity_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Count checks, outcomes and active peers by block and month, with totals."""
    return activity.check_activity_totals(open_tables(spark, source))


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Count the peers in each monthly cohort who are active in later months."""
    return activity.cohort_retention(open_tables(spark, source))


def campus_breaks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the breaks where a peer left campus and came back on the same day."""
    return attendance.campus_breaks(open_tables(spark, source))


def campus_occupancy(spark: SparkSession, source: Source) -> DataFrame:
    """Return the peak number of peers on campus for each day."""
    return attendance.campus_occupancy(open_tables(spark, source))


def attendance_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Return each peer's longest streak of consecutive days on campus."""
    return attendance.attendance_streaks(open_tables(spark, source))


def reviewer_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return each reviewer's workload, verdict counts and median review duration."""
    return reviewing.reviewer_scorecard(open_tables(spark, source))


def overlapping_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Return reviews that overlap others by the same reviewer."""
    return reviewing.overlapping_reviews(open_tables(spark, source))


def off_campus_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Return reviews that started while the checked peer or the reviewer was off campus."""
    return reviewing.off_campus_reviews(open_tables(spark, source))


def friend_review_bias(spark: SparkSession, source: Source) -> DataFrame:
    """Return each reviewer's pass rates for friends and non-friends."""
    return reviewing.friend_review_bias(open_tables(spark, source))


def points_balance_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each peer's daily balance of review points."""
    return points.points_balance_history(open_tables(spark, source))


def review_rings(spark: SparkSession, source: Source, min_points: int = 3) -> DataFrame:
    """Find three-peer cycles of review point transfers."""
    return points.review_rings(open_tables(spark, source), min_points)


def friends_time_together(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total time each pair of friends overlapped on campus."""
    return social.friends_time_together(open_tables(spark, source))


def friend_circles(spark: SparkSession, source: Source) -> DataFrame:
    """Find the connected components of the friendship graph."""
    return social.friend_circles(open_tables(spark, source))


def nearest_helper(
    spark: SparkSession, source: Source, task: str = "G10_capstone"
) -> DataFrame:
    """For each peer, find the nearest peer in the friendship graph who has passed a task."""
    return social.nearest_helper(open_tables(spark, source), task)


def reviewer_reputation(spark: SparkSession, source: Source) -> DataFrame:
    """Score peers by running PageRank on the recommendation graph."""
    return social.reviewer_reputation(open_tables(spark, source))


def approx_active_peers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate daily, weekly and monthly distinct campus visitors."""
    return estimates.approx_active_peers(open_tables(spark, source))


def approx_review_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and tail percentiles of review duration for each task."""
    return estimates.approx_review_durations(open_tables(spark, source))


def approx_block_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """For each pair of blocks, estimate how many peers started either and how many started both."""
    return estimates.approx_block_overlap(open_tables(spark, source))
