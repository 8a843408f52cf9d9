"""Pack documents into training sequences without splitting any document that fits in one sequence.

`split_into_pieces` tokenizes and splits the documents, `pack_pieces` assigns each piece to a
sequence, and `build_sequences` concatenates their token ids.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from peerloom.functions.scratch import materialize
from peerloom.llm.batches import unique_column_name, ship_package, with_computed_columns
from peerloom.llm.tokenizing import encoder_for

CAPACITY = 2048
_PIECES_PER_SHARD = 20_000


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it into pieces of at most `capacity` tokens.

    Output columns are `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`,
    and `ids` (little-endian unsigned 32-bit integers). Null or empty text yields one piece containing
    only `eos_id`. Rows are split independently, even if `doc_id` is null or duplicated, and empty
    input yields no pieces. Other input columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def split_ids(ids: np.ndarray) -> list[tuple]:
        chunks = (
            ids[start : start + capacity] for start in range(0, len(ids), capacity)
        )
        return [
            (index, index * capacity, len(chunk), chunk.tobytes())
            for index, chunk in enumerate(chunks)
        ]

    def tokenize_and_split(texts: pa.Array) -> dict:
        ids, offsets = encoder_for(tokenizer_broadcast.value).encode(texts)
        ids_with_eos, offsets = np.insert(
            ids, offsets[1:], eos_id
        ), offsets + np.arange(len(offsets))
        return {
            "pieces": [
                split_ids(ids_with_eos[start:end])
                for start, end in pairwise(offsets.tolist())
            ]
        }

    schema = "pieces array<struct<piece: int, start: long, length: long, ids: binary>>"
    return with_computed_columns(
        docs.select("doc_id", "text"), "text", tokenize_and_split, schema
    ).select("doc_id", inline("pieces"))


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    pieces_per_shard: int = _PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, based on its `length`.

    Pieces are hashed evenly into shards, regardless of document or length, and each shard is bin-packed
    with `place`. Sharding costs about one partly filled sequence per shard.

    A null length is treated as 0, and a length outside 0 to `capacity` raises an error. Duplicate rows
    are separate pieces, and ties in length are broken by stored order. Existing `sequence_id` and
    `offset` columns are overwritten.
    """
    ship_package(pieces.sparkSession)
    row_id_col = unique_column_name(pieces, "row")
    pieces = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    num_shards = max(1, math.ceil(pieces.count() / pieces_per_shard))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(row_id_col)
        bins, offsets = place(shard["length"].fill_null(0).to_pylist(), capacity)
        sequence_ids = np.array(bins, np.int64) * num_shards + shard["shard"][0].as_py()
        return pa.table(
            {
                row_id_col: shard[row_id_col],
                "sequence_id": sequence_ids,
                "offset": np.array(offsets, np.int64),
            }
        )

    assignments = (
        pieces.select(
            row_id_col,
            "length",
            pmod(xxhash64(row_id_col), lit(num_shards)).alias("shard"),
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, f"{row_id_col} long, sequence_id long, offset long")
    )
    return pieces.join(assignments, row_id_col).drop(row_id_col)


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, its `length`, and the `doc_ids` and `offsets` of its pieces."""
    return (
        packed.groupBy("sequence_id")
        .agg(
            expr("array_sort(collect_list(struct(offset, doc_id, ids))) AS parts"),
            expr("sum(length) AS length"),
        )
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids",
            "length",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def place(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin-pack items by length and return each item's bin index and offset within that bin.

    A bin holds at most two *large* items (over a third of the capacity), so these are paired first:
    the largest remaining item opens a bin and is paired with the largest one that still fits.
    The other items are then packed using best-fit decreasing.
    """
    if not all(0 <= length <= capacity for length in lengths):
        raise ValueError(f"Every piece must have from 0 to {capacity} tokens")
    bins = [0] * len(lengths)
    offsets = [0] * len(lengths)
    bin_loads = []

    def assign_to_bin(item: int, bin_id: int | None) -> int:
        if bin_id is None:
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bins[item], offsets[item] = bin_id, bin_loads[bin_id]
        bin_loads[bin_id] += lengths[item]
        return bin_id

    large_items = _SizeIndex()
    small_items = []
    bins_by_free_space = _SizeIndex()
    for item, length in enumerate(lengths):
        if 3 * length > capacity:
            large_items.add(length, item)
        else:
            small_items.append(item)
    while (first := large_items.take_at_most(capacity)) is not None:
        bin_id = assign_to_bin(first, None)
        if (
            second := large_items.take_at_most(capacity - bin_loads[bin_id])
        ) is not None:
            assign_to_bin(second, bin_id)
        bins_by_free_space.add(capacity - bin_loads[bin_id], bin_id)
    for item in sorted(small_items, key=lambda item: -lengths[item]):
        bin_id = assign_to_bin(item, bins_by_free_space.take_at_least(lengths[item]))
        bins_by_free_space.add(capacity - bin_loads[bin_id], bin_id)
    return bins, offsets


class _SizeIndex:
    """Integer ids indexed by size, with support for popping the closest one at or below, or at or above, a size."""

    def __init__(self):
        self._sizes: list[int] = []
        self._things: dict[int, list[int]] = defaultdict(list)

    def add(self, size: int, entry_id: int) -> None:
        if not self._things[size]:
            insort(self._sizes, size)
        self._things[size].append(entry_id)

    def take_at_most(self, size: int) -> int | None:
        return self._take(bisect_right(self._sizes, size) - 1)

    def take_at_least(self, size: int) -> int | None:
        return self._take(bisect_left(self._sizes, size))

    def _take(self, index: int) -> int | None:
        if not 0 <= index < len(self._sizes):
            return None
        entry_ids = self._things[self._sizes[index]]
        if len(entry_ids) == 1:
            del self._sizes[index]
        return entry_ids.pop()
