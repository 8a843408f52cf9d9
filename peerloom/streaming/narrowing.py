"""Hash bucketing for data skipping: lets a batch prune unrelated stored rows using Parquet statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

BUCKET = "bucket"
_NUM_BUCKETS = 2048
# Buckets share a lower bound per tier, the oldest in the smallest tiers, so a late row widens only its tier's scan.
_TIER_ENDS = (1, 4, 16, 64, 256, _NUM_BUCKETS)


def add_bucket_column(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add a `bucket` hashed from `key` and sort partitions by it, so each bucket spans few Parquet pages."""
    return df.withColumn(BUCKET, _compute_bucket(key)).sortWithinPartitions(BUCKET)


class BucketLowerBounds:
    """The minimum of the integer column `order` for each bucket that a batch's keys hash to."""

    def __init__(self, batch: DataFrame, key: Sequence[str], order: str):
        lower_bounds = batch.groupBy(_compute_bucket(key)).agg(F.min(order)).collect()
        self._lowest = dict(sorted(lower_bounds, key=lambda row: row[1]))

    def buckets(self) -> Column:
        """Return a filter on the column from `add_bucket_column` that keeps at least the rows with a batch key."""
        return expr(_build_bucket_filter(list(self._lowest)))

    def since(self, column: str) -> Column:
        """Like `buckets`, but may also drop rows whose `column` is below their key's minimum `order` in the batch."""
        buckets = list(self._lowest)
        tiers = (buckets[start:end] for start, end in zip((0, *_TIER_ENDS), _TIER_ENDS))
        predicates = [
            f"{_build_bucket_filter(tier)} AND {column} >= {self._lowest[tier[0]]}"
            for tier in tiers
            if tier
        ]
        return expr(" OR ".join(predicates) or "false")


def _build_bucket_filter(buckets: list[int]) -> str:
    return f"{BUCKET} IN ({', '.join(map(str, buckets)) or 'NULL'})"


def _compute_bucket(key: Sequence[str]) -> Column:
    return pmod(F.hash(*key), lit(_NUM_BUCKETS))
