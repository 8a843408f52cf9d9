"""Cluster peers by their campus attendance patterns."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, lit

from peerloom.functions.columns import HOUR_US, exprs
from peerloom.functions.scratch import materialize
from peerloom.schema import ENTRY
from peerloom.sources.tables import Tables

ATTENDANCE_FEATURES = ("arrival_hour", "span_hours", "reentry_rate")
_MAX_STEPS = 300
_log = logging.getLogger(__name__)


def build_attendance_features(tables: Tables, min_days: int) -> DataFrame:
    """Compute mean arrival hour, daily span and re-entry rate for peers present on at least `min_days` days."""
    return (
        tables.time_tracking.groupBy("peer", "date")
        .agg(
            *exprs(
                f"min(IF(state = {ENTRY}, time_us, NULL)) AS arrival_us",
                "max(time_us) AS last_us",
                f"count_if(state = {ENTRY}) AS entries",
            )
        )
        .where("entries > 0")
        .groupBy("peer")
        .agg(
            *exprs(
                "count(*) AS days",
                f"avg(arrival_us) / {HOUR_US} AS arrival_hour",
                f"avg(last_us - arrival_us) / {HOUR_US} AS span_hours",
                "avg(int(entries > 1)) AS reentry_rate",
            )
        )
        .where(col("days") >= min_days)
        .drop("days")
    )


def attendance_segments(tables: Tables, groups: int, min_days: int) -> DataFrame:
    """Return each regular visitor's features and `segment`, using k-means on the standardised features.

    Segments are numbered from 0 in order of centroid arrival time.
    """
    features = materialize(build_attendance_features(tables, min_days))
    stats = features.selectExpr(
        *[f"struct(avg({name}), stddev_pop({name}))" for name in ATTENDANCE_FEATURES]
    ).first()
    if not any(stddev for _, stddev in stats):
        return features.withColumn("segment", lit(0))
    standardised = [
        (col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(ATTENDANCE_FEATURES, stats)
    ]
    training_data = features.withColumn(
        "features", array_to_vector(array(*standardised))
    )
    model = KMeans(k=groups, seed=1, maxIter=_MAX_STEPS, tol=1e-3).fit(training_data)
    if model.summary.numIter >= _MAX_STEPS:
        _log.warning("The segments were still moving after %d steps", _MAX_STEPS)
    arrivals = [centroid[0] for centroid in model.clusterCenters()]
    clusters_by_arrival = sorted(range(len(arrivals)), key=arrivals.__getitem__)
    segment = array_position(lit(clusters_by_arrival), col("prediction")) - 1
    return model.transform(training_data).select(
        "peer", *ATTENDANCE_FEATURES, segment.cast("int").alias("segment")
    )
