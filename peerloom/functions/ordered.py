"""Skew-safe window calculations that never process a large group in a single task.

A standard window sorts each group in one task. `look_back` splits a skewed group into consecutive
slices, runs the window within each slice, and combines the results using one summary row per slice.
Other groups are not split and cost one shuffle, the same as a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from peerloom.functions.scratch import materialize, shared
from peerloom.functions.skew import find_hot_keys


@dataclass(frozen=True)
class WindowAggregate:
    """A window aggregate of the SQL expression `value` that can be merged from per-slice partial results."""

    value: str
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    if_empty: int | None = None
    needs_order: bool = False
    whole_group: bool = False

    def over(self, value: str, keys: Sequence[str], order: Sequence[str]) -> Column:
        frame_end = Window.unboundedFollowing if self.whole_group else -1
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return self.filled(self.aggregate(expr(value)).over(window))

    def of_slice(self, order: Sequence[str]) -> Column:
        value = expr(self.value)
        if self.needs_order:
            return max_by(value, when(value.isNotNull(), struct(*order)))
        return self.aggregate(value)

    def filled(self, result: Column) -> Column:
        return result if self.if_empty is None else coalesce(result, lit(self.if_empty))


def total(value: str) -> WindowAggregate:
    """Sum `value` over the preceding rows; 0 for the first row."""
    return WindowAggregate(
        value, F.sum, lambda within_slice, carried: within_slice + carried, if_empty=0
    )


def group_total(value: str) -> WindowAggregate:
    """Sum `value` over the entire group, including following rows."""
    return replace(total(value), whole_group=True)


def preceding_max(value: str) -> WindowAggregate:
    """Take the maximum `value` over the preceding rows, or null if there is none."""
    return WindowAggregate(value, F.max, greatest)


def least(value: str) -> WindowAggregate:
    """Take the minimum `value` over the preceding rows, or null if there is none."""
    return WindowAggregate(value, F.min, F.least)


def latest(value: str) -> WindowAggregate:
    """Take the last non-null `value` from the preceding rows, or null if there is none."""
    return WindowAggregate(
        value, lambda column: last(column, True), coalesce, needs_order=True
    )


def look_back(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    gauge: DataFrame | None = None,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows in each row's group.

    `keys` must not be null. `order` is ascending with nulls first and should end with a unique
    tiebreaker column, because tied rows stay in the same slice.

    Large inputs are materialized first, since they are sampled for slice boundaries and then read twice.
    Pass a stored table with similar keys and ordering as `gauge` to sample it instead. `rows` is then
    materialized only if a group is skewed, and never if it is `gauge` itself.
    """
    if gauge is None:
        rows = gauge = shared(rows)
    return SkewedWindow(gauge, keys, order).look_back(rows, **aggregates)


class SkewedWindow:
    """Slice boundaries for the skewed groups in `gauge`, sampled once and reused across window calculations."""

    def __init__(self, gauge: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._gauge = gauge
        self._keys = list(keys)
        self._order = order
        self._cuts = find_hot_keys(
            gauge, keys, sort_array(collect_list(struct(*order))).alias("_cuts")
        )

    def look_back(self, rows: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        keys, order = self._keys, self._order
        if self._cuts is None:
            return rows.withColumns(
                {
                    name: agg.over(agg.value, keys, order)
                    for name, agg in aggregates.items()
                }
            )
        return _aggregate_across_slices(
            rows if rows is self._gauge else shared(rows),
            keys,
            order,
            self._cuts,
            aggregates,
        )


def _aggregate_across_slices(
    rows: DataFrame,
    keys: list[str],
    order: Sequence[str],
    bounds: DataFrame,
    aggregates: dict[str, WindowAggregate],
) -> DataFrame:
    sliced = _with_slices(rows, keys, order, bounds)
    slice_keys = [*keys, "_slice"]
    carried_df = (
        sliced.where("_is_cut")
        .groupBy(*slice_keys)
        .agg(
            *[
                agg.of_slice(order).alias(f"_in_{name}")
                for name, agg in aggregates.items()
            ]
        )
        .select(
            *slice_keys,
            *[
                agg.over(f"_in_{name}", keys, ["_slice"]).alias(f"_carried_{name}")
                for name, agg in aggregates.items()
            ],
        )
    )

    def merge_partials(name: str, agg: WindowAggregate) -> Column:
        within_slice = agg.over(agg.value, slice_keys, order)
        carried = col(f"_carried_{name}")
        if agg.whole_group:
            return coalesce(carried, within_slice)
        return agg.merge(within_slice, agg.filled(carried))

    return (
        sliced.join(broadcast(carried_df), slice_keys, "left")
        .withColumns(
            {name: merge_partials(name, agg) for name, agg in aggregates.items()}
        )
        .select(*dict.fromkeys([*rows.columns, *aggregates]))
    )


def _with_slices(
    rows: DataFrame, keys: list[str], order: Sequence[str], bounds: DataFrame
) -> DataFrame:
    """Add `_slice`, the number of slice boundaries at or before each row in its group, using binary search.

    The sample size limit bounds the number of boundaries, and therefore the number of slices.
    """
    max_boundaries = bounds.agg(F.max(size("_cuts"))).first()[0]
    sort_key = f"struct({', '.join(order)})"
    sliced = rows.join(broadcast(bounds), keys, "left").withColumn("_slice", lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = f"_slice + {1 << bit}"
        boundary_reached = f"try_element_at(_cuts, {candidate}) <= {sort_key}"
        sliced = sliced.withColumn(
            "_slice", expr(f"IF({boundary_reached}, {candidate}, _slice)")
        )
    return sliced.withColumn("_is_cut", expr("_cuts IS NOT NULL")).drop("_cuts")


# Number of low bits that `monotonically_increasing_id` uses for the row position within a partition.
POSITION_BITS = 33


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Assign consecutive global row numbers starting at 1. Only identical rows may tie in `order`.

    Range partitions are sorted and numbered in parallel. Only one row count per partition is
    collected to the driver, to compute the partition offsets.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_range": spark_partition_id(),
                "_position": monotonically_increasing_id().bitwiseAND(
                    (1 << POSITION_BITS) - 1
                ),
            }
        )
    )
    row_counts = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    row_number_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range] + _position"
    )
    return partitioned.withColumn(output_column, expr(row_number_sql)).drop(
        "_range", "_position"
    )
