"""Jobs that fit a model to the tables and return its output; see `peerloom.models`."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from peerloom.models import (
    check_outcome,
    communities,
    dropout,
    review_effects,
    segments,
    suggestions,
)
from peerloom.sources.dataset import Source, open_tables

# Checks on or after this date are excluded from training and used as the holdout set for evaluation.
HELD_OUT_FROM = dt.date(2024, 7, 1)


def predict_check_outcome(
    spark: SparkSession, source: Source, since: dt.date = HELD_OUT_FROM
) -> DataFrame:
    """Predict the success probability of each check on or after `since`, training on earlier checks."""
    return check_outcome.predict_check_outcome(open_tables(spark, source), since)


def predict_dropout(
    spark: SparkSession, source: Source, today: dt.date = dt.date(2024, 9, 30)
) -> DataFrame:
    """Predict each active peer's risk of making no submissions in the next 90 days."""
    return dropout.predict_dropout(open_tables(spark, source), today)


def fit_review_effects(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the skill of each peer, the ease of each task and the leniency of each reviewer."""
    return review_effects.fit_review_effects(open_tables(spark, source))


def learn_reviewer_suggestions(
    spark: SparkSession,
    source: Source,
    before: dt.date = HELD_OUT_FROM,
    per_peer: int = 5,
    min_gain: float = 0.0,
) -> DataFrame:
    """Recommend the top new reviewers for each peer.

    `min_gain` is the convergence tolerance for community detection, as in `study_communities`.
    """
    return suggestions.learn_reviewer_suggestions(
        open_tables(spark, source), before, per_peer, min_gain
    )


def attendance_segments(
    spark: SparkSession, source: Source, groups: int = 4, min_days: int = 5
) -> DataFrame:
    """Cluster regular visitors by arrival time, visit duration and re-entry frequency."""
    return segments.attendance_segments(open_tables(spark, source), groups, min_days)


def study_communities(
    spark: SparkSession, source: Source, min_gain: float = 0.0
) -> DataFrame:
    """Detect peer communities in the graph of friendships and reviews.

    Iteration continues while the modularity gain exceeds `min_gain`. A value such as
    0.01 gives more approximate communities in far fewer iterations.
    """
    return communities.study_communities(open_tables(spark, source), min_gain)
