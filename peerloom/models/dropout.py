"""Predict which active peers are about to stop submitting tasks."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, expr, lit

from peerloom.functions.columns import exprs, union_all
from peerloom.functions.scratch import materialize
from peerloom.models.logistic import fit_probability
from peerloom.operators.outcomes import check_facts
from peerloom.sources.tables import Tables

# Training snapshots are taken this many days before the latest date with a fully observed label window.
_TRAINING_LAG_DAYS = (0, 30, 60, 90)
_LONG_ABSENCE_DAYS = 180

# Peer activity features as of a snapshot date; `age` is the number of days from the event to that date.
_FEATURE_EXPRESSIONS = {
    "days_since_check": "min(age) FILTER (WHERE age >= 0 AND checks > 0)",
    "days_since_swipe": f"least(min(age) FILTER (WHERE age >= 0 AND swiped), {_LONG_ABSENCE_DAYS})",
    "days_enrolled": "max(age)",
    "checks_in_month": "sum(IF(age BETWEEN 0 AND 29, checks, 0))",
    "checks_in_quarter": "sum(IF(age BETWEEN 0 AND 89, checks, 0))",
    "checks_ever": "sum(IF(age >= 0, checks, 0))",
    "failures_in_quarter": "sum(IF(age BETWEEN 0 AND 89, failures, 0))",
    "visits_in_fortnight": "count_if(age BETWEEN 0 AND 13 AND swiped)",
    "visits_in_quarter": "count_if(age BETWEEN 0 AND 89 AND swiped)",
}


def predict_dropout(
    tables: Tables, as_of_date: dt.date, horizon_days: int = 90
) -> DataFrame:
    """Predict the `risk` that each peer with a check in the last `horizon_days` has none in the next.

    The model is trained on historical snapshots whose labels were known by `as_of_date`.
    Later rows are used only to populate `dropped_out`, for evaluating the predictions.
    """
    events = [
        check_facts(tables).select("peer", "date", "outcome"),
        tables.time_tracking.where(col("date") <= as_of_date).select("peer", "date"),
    ]
    daily_activity = (
        union_all(events)
        .groupBy("peer", datediff(lit(as_of_date), "date").alias("days_ago"))
        .agg(
            *exprs(
                "count(outcome) AS checks",
                "count_if(outcome = 'failure') AS failures",
                "bool_or(outcome IS NULL) AS swiped",
            )
        )
    )
    snapshot_offsets = (0, *(horizon_days + lag for lag in _TRAINING_LAG_DAYS))
    features_df = materialize(
        daily_activity.selectExpr("*", f"explode(array{snapshot_offsets}) AS viewpoint")
        .selectExpr("*", "days_ago - viewpoint AS age")
        .groupBy("peer", "viewpoint")
        .agg(
            expr(
                f"NOT bool_or(checks > 0 AND -age BETWEEN 1 AND {horizon_days}) AS dropped_out"
            ),
            *exprs(
                *[
                    f"{expression} AS {name}"
                    for name, expression in _FEATURE_EXPRESSIONS.items()
                ]
            ),
        )
        .where(col("days_since_check") < horizon_days)
    )
    features = [
        *(f"log1p({name})" for name in _FEATURE_EXPRESSIONS),
        "days_since_check",
        "days_since_swipe",
    ]
    risk = fit_probability(features_df.where("viewpoint > 0"), features, "dropped_out")
    return features_df.where("viewpoint = 0").select(
        "peer", "dropped_out", risk.alias("risk")
    )
