"""Approximate aggregates using mergeable sketches, which shuffle kilobytes instead of raw rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from peerloom.functions.columns import extract_block, exprs
from peerloom.functions.ordered import number_rows
from peerloom.operators.attendance import entries
from peerloom.operators.outcomes import reviews
from peerloom.sources.tables import Tables

# 2^15 registers give a standard error of 0.6% and take 32 kB at most.
_SKETCH_BITS = 15
# The rank error of a quantile is at most 1/2000 of the row count.
_QUANTILE_ACCURACY = 2000
_WINDOW_DAYS = (1, 7, 30)


def _peer_sketch() -> Column:
    # Hash the name first, because HLL sketches ignore empty strings.
    return expr(f"hll_sketch_agg(xxhash64(peer), {_SKETCH_BITS}) AS sketch")


def approx_active_peers(tables: Tables) -> DataFrame:
    """Estimate distinct visitors over the trailing 1, 7 and 30 days, for each day with entries."""
    daily_sketches = (
        entries(tables).groupBy("date").agg(expr("count(*) AS entries"), _peer_sketch())
    )
    window_aggs = [
        f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE age < {days})) AS peers_{days}d"
        for days in _WINDOW_DAYS
    ]
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {max(_WINDOW_DAYS) - 1})) AS age"
        )
        .groupBy(expr("date_add(date, age) AS date"))
        .agg(*exprs("sum(entries) FILTER (WHERE age = 0) AS entries", *window_aggs))
        .where("entries IS NOT NULL")
    )


def approx_review_durations(tables: Tables) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of review duration for each task."""
    quantiles_sql = f"percentile_approx(length_us, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS q"
    return (
        reviews(tables)
        .where("length_us IS NOT NULL")
        .groupBy("task")
        .agg(*exprs("count(*) AS reviews", quantiles_sql))
        .selectExpr(
            "task", "reviews", "q[0] AS p50_us", "q[1] AS p90_us", "q[2] AS p99_us"
        )
    )


def approx_block_overlap(tables: Tables) -> DataFrame:
    """Estimate, for each pair of blocks, how many peers started either and how many started both.

    The checks are aggregated to one sketch per block before the self-join, so the join costs
    one row per output row and does not depend on the number of peers.
    """
    sketches = tables.checks.groupBy(extract_block("task").alias("block")).agg(
        _peer_sketch()
    )
    blocks = number_rows(sketches.where("block IS NOT NULL"), ["block"], "position")
    right_blocks = blocks.where("position > 1").selectExpr(
        "block AS block2",
        "sketch AS sketch2",
        "explode(sequence(1, position - 1)) AS position",
    )
    return (
        blocks.join(right_blocks, "position")
        .selectExpr(
            "block AS block1",
            "block2",
            "hll_sketch_estimate(hll_union(sketch, sketch2)) AS either_peers",
            "hll_sketch_estimate(sketch) + hll_sketch_estimate(sketch2) AS starts",
        )
        .selectExpr(
            "block1",
            "block2",
            "either_peers",
            "greatest(0, least(either_peers, starts - either_peers)) AS both_peers",
        )
    )
