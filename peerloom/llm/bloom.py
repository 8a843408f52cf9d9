"""A blocked Bloom filter stored as a size-bounded DataFrame. Uses only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from peerloom.functions.scratch import materialize
from peerloom.llm.batches import unique_column_name

MAX_FILTER_BYTES = 128 << 20
_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK
# 16 bits per value gives a false positive rate of about 0.1%.
_BYTES_PER_VALUE = 2


class BlockedBloomFilter:
    """A Bloom filter with one row per 512-bit block. Each value hashes to one block and sets one bit per word.

    The filter is sized for `count` values, capped at `max_bytes`. Exceeding its capacity raises the false
    positive rate but never causes false negatives.
    """

    def __init__(
        self,
        values: DataFrame,
        column: str,
        count: int,
        max_bytes: int = MAX_FILTER_BYTES,
    ):
        self._column = column
        self._blocks = max(1, min(count * _BYTES_PER_VALUE, max_bytes) // _BLOCK_BYTES)
        hashed_df = values.select(xxhash64(column).alias("digest"))
        words = array(*[bit_or(mask) for mask in self._bits("digest")])
        self._table = materialize(
            hashed_df.groupBy(self._block("digest").alias("block")).agg(
                words.alias("words")
            )
        )

    def probe(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean `output_col` that is false only if the row's value is definitely not in the filter."""
        digest_col, block_col, words_col = (
            unique_column_name(df, prefix) for prefix in ["digest", "block", "words"]
        )
        might_contain = col(words_col).isNotNull()
        for word_idx, mask in enumerate(self._bits(digest_col)):
            might_contain &= col(words_col)[word_idx].bitwiseAND(mask) != 0
        return (
            df.withColumn(digest_col, xxhash64(self._column))
            .join(
                broadcast(self._table.toDF(block_col, words_col)),
                self._block(digest_col) == col(block_col),
                "left",
            )
            .withColumn(output_col, might_contain & col(self._column).isNotNull())
            .drop(digest_col, block_col, words_col)
        )

    def _block(self, digest_col: str) -> Column:
        return pmod(digest_col, lit(self._blocks))

    @staticmethod
    def _bits(digest_col: str) -> list[Column]:
        return [
            expr(f"shiftleft(1L, int(xxhash64({digest_col}, {word}) & 63))")
            for word in range(_WORDS_PER_BLOCK)
        ]
