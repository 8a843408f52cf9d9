"""Predict whether a check will succeed from the history of its peer, task and reviewers."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from peerloom.functions.columns import exprs
from peerloom.functions.scratch import materialize, shared
from peerloom.functions.skew import join_spread
from peerloom.models.logistic import fit_probability
from peerloom.operators.outcomes import check_facts
from peerloom.sources.tables import Tables

# The retake role tracks a peer's history on a single task.
_ROLES = ("peer", "task", "retake", "reviewer")
# Smooth each subject's history with this many pseudo-observations at the school's base success rate.
_PRIOR_CHECKS = 8


def predict_check_outcome(tables: Tables, since: dt.date) -> DataFrame:
    """Train on completed checks before `since` and predict the success probability of those on or after it.

    The features are the log-odds of success and the experience of each subject involved, as of the previous
    day. This prevents leakage from the check's own verdicts or from others on the same day.
    """
    completed_checks = materialize(
        check_facts(tables)
        .where("outcome <> 'pending'")
        .selectExpr(
            "check_id", "peer", "task", "date", "outcome = 'success' AS succeeded"
        )
    )
    is_training = col("date") < since
    base_rate = (
        completed_checks.where(is_training)
        .selectExpr("(count_if(succeeded) + 1) / (count(*) + 2)")
        .first()[0]
    )
    features_df = materialize(
        _build_features(
            _with_prior_stats(_explode_subjects(tables, completed_checks)), base_rate
        )
    )
    feature_cols = [
        f"{role}_{metric}" for role in _ROLES for metric in ("edge", "experience")
    ]
    probability = fit_probability(
        features_df.where(is_training), feature_cols, "succeeded"
    )
    return features_df.where(~is_training).select(
        "check_id", "succeeded", probability.alias("p_success")
    )


def _explode_subjects(tables: Tables, completed_checks: DataFrame) -> DataFrame:
    """Expand each check to one row per associated `role` and `subject`."""
    check_cols = ["check_id", "date", "succeeded"]
    check_subjects = completed_checks.selectExpr(
        *check_cols,
        """stack(3, 'peer', xxhash64(peer), 'task', xxhash64(task), 'retake', xxhash64(peer, task))
           AS (role, subject)""",
    )
    reviewers = tables.p2p.selectExpr(
        "check_id", "xxhash64(checking_peer) AS subject"
    ).distinct()
    reviewer_subjects = join_spread(
        reviewers, completed_checks.select(*check_cols), ["check_id"], gauge=tables.p2p
    )
    return shared(
        check_subjects.union(
            reviewer_subjects.selectExpr(*check_cols, "'reviewer'", "subject")
        )
    )


def _with_prior_stats(subjects: DataFrame) -> DataFrame:
    daily_keys = ["role", "subject", "date"]
    prior_days_window = (
        Window.partitionBy("role", "subject")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_stats = (
        subjects.groupBy(*daily_keys)
        .agg(*exprs("count_if(succeeded) AS wins", "count_if(NOT succeeded) AS losses"))
        .withColumns(
            {name: F.sum(name).over(prior_days_window) for name in ("wins", "losses")}
        )
        .where("wins IS NOT NULL")
    )
    return join_spread(subjects, prior_stats, daily_keys, "left")


def _build_features(prior_stats: DataFrame, base_rate: float) -> DataFrame:
    """Compute the log-odds relative to the base rate and the log count of prior checks, per check and role."""
    prior_wins = _PRIOR_CHECKS * base_rate
    prior_losses = _PRIOR_CHECKS * (1 - base_rate)
    metrics = {
        "edge": f"log1p(wins / {prior_wins}D) - log1p(losses / {prior_losses}D)",
        "experience": "log1p(wins + losses)",
    }
    return prior_stats.groupBy("check_id", "date", "succeeded").agg(
        *[
            expr(
                f"coalesce(avg(IF(role = '{role}', {expression}, NULL)), 0) AS {role}_{metric}"
            )
            for role in _ROLES
            for metric, expression in metrics.items()
        ]
    )
