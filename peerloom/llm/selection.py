"""Row selection: key-based filtering that avoids shuffling texts where safe, and bounded sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from peerloom.functions.columns import union_all
from peerloom.functions.scratch import materialize
from peerloom.functions.skew import SaltedJoin, join_spread
from peerloom.llm.batches import unique_column_name
from peerloom.llm.bloom import MAX_FILTER_BYTES, BlockedBloomFilter

BROADCAST_KEYS = "spark.peerloom.broadcastKeys"
# A hash table with this many 64-bit keys takes about 130 MB.
_DEFAULT_BROADCAST_KEYS = 4_000_000
FILTER_BYTES = "spark.peerloom.keyFilterBytes"
# At this load the Bloom filter's false positive rate is one in three. Beyond it, a second scan does not pay off.
_MAX_KEYS_PER_BYTE = 2


def having_key(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows whose 64-bit `key` is in the single column of `keys` (a left semi join).

    The keys are counted and broadcast if they are within the configured limit. Otherwise they are shuffled,
    along with the rows that `split_by_bloom_filter` cannot rule out.
    """
    matched, _ = split_by_key(rows, key, keys)
    return rows.limit(0) if matched is None else matched


def lacking_key(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows that `having_key` excludes (a left anti join)."""
    return split_by_key(rows, key, keys)[1]


def split_by_key(
    rows: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame | None, DataFrame]:
    """Return the results of both `having_key` and `lacking_key`. The first is None if `keys` is empty."""
    key_col = unique_column_name(rows, "key")
    keyed, keys = rows.withColumn(key_col, key), materialize(keys.toDF(key_col))
    if not (num_keys := keys.count()):
        return None, rows
    broadcast_limit = int(
        rows.sparkSession.conf.get(BROADCAST_KEYS, str(_DEFAULT_BROADCAST_KEYS))
    )
    if num_keys <= broadcast_limit:
        matched, unmatched = (
            keyed.join(broadcast(keys), key_col, how)
            for how in ("left_semi", "left_anti")
        )
    else:
        candidates, rejected = split_by_bloom_filter(keyed, keys, key_col)
        salted_join = SaltedJoin(candidates, [key_col])
        matched, unmatched = (
            salted_join.join(candidates, keys, how)
            for how in ("left_semi", "left_anti")
        )
        unmatched = unmatched.unionByName(rejected)
    return matched.drop(key_col), unmatched.drop(key_col)


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows by whether their 64-bit `key_col` may be in the materialized `keys` or definitely is not.

    A Bloom filter of at most the configured size is broadcast, so the rows are not shuffled. If the keys exceed
    its capacity, all rows are returned as candidates.
    """
    num_keys = keys.count()
    max_bytes = int(rows.sparkSession.conf.get(FILTER_BYTES, str(MAX_FILTER_BYTES)))
    if num_keys > max_bytes * _MAX_KEYS_PER_BYTE:
        return rows, rows.limit(0)
    flag_col = unique_column_name(rows, "passes")
    probed = BlockedBloomFilter(keys, key_col, num_keys, max_bytes).probe(
        rows, flag_col
    )
    return probed.where(flag_col).drop(flag_col), probed.where(f"NOT {flag_col}").drop(
        flag_col
    )


def with_lookup_columns(rows: DataFrame, key: Column, lookup: DataFrame) -> DataFrame:
    """Left join the value columns of `lookup` on `key`. Its first column must hold unique 64-bit join keys.

    Existing columns with the same names are replaced. Only matching rows go through the join; the rest get nulls.
    """
    key_col = unique_column_name(rows, "entry")
    value_cols = lookup.columns[1:]
    lookup = materialize(lookup.toDF(key_col, *value_cols))
    matched, unmatched = split_by_key(
        rows.withColumn(key_col, key).drop(*value_cols),
        col(key_col),
        lookup.select(key_col),
    )
    joined = (
        lookup.limit(0) if matched is None else join_spread(matched, lookup, [key_col])
    )
    return union_all([unmatched, joined]).drop(key_col)


def bounded_sample(rows: DataFrame, key: Column, size: int) -> DataFrame:
    """Return the `size` rows with the lowest values of the 64-bit hash `key`.

    The rows are counted and prefiltered, so only about twice that many reach the final sort.
    """
    rows = materialize(rows)
    fraction = min(1, (2 * size + 100) / max(rows.count(), 1))
    return rows.where(key / 2.0**64 + 0.5 <= fraction).orderBy(key).limit(size)
