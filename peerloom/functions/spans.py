"""Range filters that use Parquet min/max statistics to skip data outside a batch's id ranges."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, signum

# Yields at most about 2,000 buckets for 64-bit ids on both sides of the median.
_BUCKETS_PER_DOUBLING = 16
MAX_SPANS = 16


def covering_spans(
    df: DataFrame, column: str, max_spans: int = MAX_SPANS
) -> list[tuple[int, int]]:
    """Return up to `max_spans` closed intervals covering all values of an integer column, excluding the widest gaps.

    Values are bucketed on a log scale by distance from the median, so a few very old or very large
    ids get their own short spans instead of widening the main one.
    """
    ids = df.select(col(column).alias("id")).dropna()
    min_id, max_id, median = ids.selectExpr(
        "min(id)", "max(id)", "percentile_approx(double(id), 0.5, 100)"
    ).first()
    if min_id is None or max_spans == 1:
        return [] if min_id is None else [(min_id, max_id)]
    distance = col("id").cast("double") - median
    bucket = floor(signum(distance) * log2(1 + F.abs(distance)) * _BUCKETS_PER_DOUBLING)
    _, starts, ends = zip(
        *sorted(ids.groupBy(bucket).agg(F.min("id"), F.max("id")).collect())
    )
    splits = sorted(
        sorted(range(1, len(starts)), key=lambda i: ends[i - 1] - starts[i])[
            : max_spans - 1
        ]
    )
    return [
        (starts[first], ends[stop - 1])
        for first, stop in zip([0, *splits], [*splits, len(starts)])
    ]


def within(column: str, spans: list[tuple[int, int]]) -> Column:
    return reduce(or_, (col(column).between(*span) for span in spans), lit(False))
