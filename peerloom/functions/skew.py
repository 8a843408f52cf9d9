"""Salted joins for skewed data, where one join key (such as a shared badge) accounts for much of a table.

Hot keys are detected from a small random sample. The sample only affects how work is distributed
across tasks, never the results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    pmod,
    rand,
    sequence,
    xxhash64,
)

from peerloom.functions.scratch import is_small, materialize

ROWS_PER_SLICE = "spark.peerloom.rowsPerSlice"
_DEFAULT_ROWS_PER_SLICE = 100_000

# Limits the broadcast size. If the sample has more hot-key rows than this, resample at a lower rate.
_MOST_DRAWS = 1_000_000
# A key with fewer sampled rows than this is no larger than a typical shuffle partition.
_HOT_DRAWS = 3


def rows_per_slice(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_SLICE, str(_DEFAULT_ROWS_PER_SLICE)))


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame | None:
    """Return the keys with too many rows for one task, or None if there are none.

    `agg_expr` aggregates each key's sampled rows; the sample has roughly one row per slice that the
    key should be split into. The result is materialized so that every consumer sees the same sample.
    """
    if is_small(rows):
        return None
    fraction = 1 / rows_per_slice(rows.sparkSession)
    hot_keys = None
    while True:
        sample = (
            rows.where(rand(seed=1) < fraction)
            .groupBy(*keys)
            .agg(agg_expr, expr("count(*) AS _draws"))
        )
        hot_keys = materialize(
            sample.where(f"_draws >= {_HOT_DRAWS}"), replacing=hot_keys
        )
        sample_count = hot_keys.agg(F.sum("_draws")).first()[0]
        if sample_count is None:
            return None
        if sample_count <= _MOST_DRAWS:
            return hot_keys.drop("_draws")
        fraction *= _MOST_DRAWS / (2 * sample_count)


class SaltedJoin:
    """A reusable join on `keys` that salts the hot keys found in `gauge`.

    `gauge` is scanned once to detect hot keys, which can then be used for any number of joins.
    """

    def __init__(self, gauge: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        self._hot = find_hot_keys(gauge, keys, expr("count(*) AS _salts"))

    def salted(
        self, many: DataFrame, other: DataFrame, salt_column: str
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return both sides, with `salt_column` added if there are hot keys, and the list of added columns.

        Each row of `many` gets one of its key's salt values; each row of `other` is replicated for all of them.
        """
        if self._hot is None:
            return many, other, []

        # Use a null-safe lookup: null keys never match, but an outer join still shuffles them.
        hot_keys = self._hot.withColumnsRenamed(
            {key: f"_hot_{key}" for key in self._keys}
        )
        is_hot = expr(" AND ".join(f"{key} <=> _hot_{key}" for key in self._keys))

        def with_salt(df: DataFrame, salt: Column) -> DataFrame:
            return df.join(broadcast(hot_keys), is_hot, "left").select(
                *df.columns, salt.alias(salt_column)
            )

        num_salts = expr("coalesce(_salts, 1)")
        # Use a row hash instead of a random number so the salt is deterministic across task retries.
        salted_many = with_salt(many, pmod(xxhash64(*many.columns), num_salts))
        return (
            salted_many,
            with_salt(other, explode(sequence(lit(0), num_salts - 1))),
            [salt_column],
        )

    def join(
        self,
        many: DataFrame,
        one: DataFrame,
        how: str = "inner",
        shuffled: bool = False,
    ) -> DataFrame:
        many, one, salt_keys = self.salted(many, one, "_salt")
        joined = many.join(
            one.hint("merge") if shuffled else one, self._keys + salt_keys, how
        )
        return joined.drop(*salt_keys) if salt_keys else joined


def join_spread(
    many: DataFrame,
    one: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    gauge: DataFrame | None = None,
    shuffled: bool = False,
) -> DataFrame:
    """Perform a many-to-one inner, left, semi or anti join, salting the hot keys of `many`.

    Hot key detection requires an extra scan of `many`. If that is expensive, pass the stored table
    that its keys come from as `gauge`.

    Set `shuffled` to force a sort-merge join instead of a broadcast. Spark estimates each side from its
    file size, which is far too low for exploded or highly compressed rows.
    """
    return SaltedJoin(many if gauge is None else gauge, keys).join(
        many, one, how, shuffled
    )


def join_spread_both(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform an inner join, salting keys that are hot on either or both sides."""
    left_salter = SaltedJoin(left, keys)
    right_salter = SaltedJoin(right, keys)
    left, right, left_salt_keys = left_salter.salted(left, right, "_left_salt")
    right, left, right_salt_keys = right_salter.salted(right, left, "_right_salt")
    return left.join(right, [*keys, *left_salt_keys, *right_salt_keys]).drop(
        *left_salt_keys, *right_salt_keys
    )
