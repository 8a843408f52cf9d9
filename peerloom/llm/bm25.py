"""A BM25 inverted index with score-threshold search using block-max WAND (Ding and Suel, 2011)."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log1p

from peerloom.functions.columns import exprs
from peerloom.functions.skew import join_spread
from peerloom.llm.batches import lengths_to_offsets, concat_ranges

_BLOCK_SIZE = 32
# Upper bounds and scores are summed in different orders, so allow for floating-point error.
_ROUNDING_TOLERANCE = 1e-6


def build_bm25_postings(
    items_df: DataFrame, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Build (`term`, `item`, `weight`) postings from rows with a unique `item` and a `terms` array.

    Each weight is the term's BM25 score, normalised by the item's score against its own text, so any
    query scores between 0 and 1 against any item.
    """
    num_items, mean_length = items_df.agg(
        *exprs("count(*)", "coalesce(nullif(avg(size(terms)), 0), 1)")
    ).first()
    term_freqs_df = (
        items_df.selectExpr("item", "size(terms) AS length", "explode(terms) AS term")
        .groupBy("item", "length", "term")
        .agg(expr("count(*) AS tf"))
    )
    doc_freqs_df = term_freqs_df.groupBy("term").agg(expr("count(*) AS df"))
    term_freq, doc_freq = col("tf"), col("df")
    idf = log1p((num_items - doc_freq + 0.5) / (doc_freq + 0.5))
    score = (
        idf
        * term_freq
        * (k1 + 1)
        / (term_freq + k1 * (1 - b + b * col("length") / mean_length))
    )
    return join_spread(term_freqs_df, doc_freqs_df, ["term"]).select(
        "term",
        "item",
        (score / F.sum(score).over(Window.partitionBy("item"))).alias("weight"),
    )


class BlockMaxIndex:
    """Posting lists sorted by item, with the maximum weight per list and per block."""

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        weights: np.ndarray,
        block_size: int = _BLOCK_SIZE,
    ):
        unique_terms, list_ids, lengths = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        order = np.lexsort((items, list_ids))
        self._terms = pd.Index(unique_terms)
        self._items = items[order]
        self._weights = weights[order]
        self._no_item = int(items.max()) + 1
        self._keys = self._key(list_ids[order], self._items)
        self._list_offsets = lengths_to_offsets(lengths)
        self._list_highest = np.maximum.reduceat(self._weights, self._list_offsets[:-1])

        num_blocks = -(-lengths // block_size)
        starts = np.repeat(
            self._list_offsets[:-1], num_blocks
        ) + block_size * concat_ranges(np.zeros_like(num_blocks), num_blocks)
        self._block_offsets = lengths_to_offsets(num_blocks)
        self._block_highest = np.maximum.reduceat(self._weights, starts)
        self._block_last_item = np.maximum.reduceat(self._items, starts)
        self._block_keys = np.maximum.reduceat(self._keys, starts)

    def lists_of(self, terms: np.ndarray) -> np.ndarray:
        """Return the posting list ID of each term, or -1 if the term is not indexed."""
        return self._terms.get_indexer(terms)

    def search(
        self, query_ids: np.ndarray, list_ids: np.ndarray, threshold: float
    ) -> list[np.ndarray]:
        """Return the query IDs, items and scores of all matches that score at least `threshold`.

        A score is the sum of the item's weights in the query's posting lists. `query_ids` and `list_ids` are
        parallel arrays with one *cursor* per (query, posting list) pair. The cursors of all queries advance
        together, so each step takes only a few vectorised operations.
        """
        pairs = np.unique(query_ids * len(self._terms) + list_ids, return_counts=True)[
            0
        ]
        query_ids, list_ids = np.divmod(pairs, len(self._terms))
        positions = self._list_offsets[list_ids]
        results = [(query_ids[:0], self._items[:0], self._weights[:0])]
        while len(query_ids):
            order = np.argsort(
                self._key(query_ids, self._items[positions]), kind="stable"
            )
            query_ids = query_ids[order]
            list_ids = list_ids[order]
            positions, matches = self._step(
                query_ids, list_ids, positions[order], threshold - _ROUNDING_TOLERANCE
            )
            results.append(matches)
            is_active = positions < self._list_offsets[list_ids + 1]
            query_ids = query_ids[is_active]
            list_ids = list_ids[is_active]
            positions = positions[is_active]
        return list(map(np.concatenate, zip(*results)))

    def _step(
        self,
        query_ids: np.ndarray,
        list_ids: np.ndarray,
        positions: np.ndarray,
        threshold: float,
    ) -> tuple:
        """Run one WAND step and return the new cursor positions and the matches at the old positions.

        Cursors must be sorted by query and item. A query's *pivot* is the first item at which the cumulative
        list upper bound reaches `threshold`. If the block upper bound at the pivot is below the threshold, skip
        ahead, at most to the nearest block boundary. Otherwise advance the cursors to the pivot and, once they
        are aligned, score it and move past it.
        """
        query_starts = np.flatnonzero(np.diff(query_ids, prepend=-1))
        query_idx = np.repeat(
            np.arange(len(query_starts)), np.diff(query_starts, append=len(query_ids))
        )
        items = self._items[positions]
        max_weights = self._list_highest[list_ids]
        cumulative_bounds = np.cumsum(max_weights)
        cumulative_bounds -= (cumulative_bounds - max_weights)[query_starts][query_idx]
        pivots = np.minimum.reduceat(
            np.where(cumulative_bounds >= threshold, items, self._no_item), query_starts
        )
        cursor_pivots = pivots[query_idx]

        is_leading = items <= cursor_pivots
        blocks = np.searchsorted(self._block_keys, self._key(list_ids, cursor_pivots))
        has_block = is_leading & (blocks < self._block_offsets[list_ids + 1])
        block_bounds = np.add.reduceat(
            self._block_highest.take(blocks, mode="clip") * has_block, query_starts
        )
        block_ends = np.where(
            has_block,
            self._block_last_item.take(blocks, mode="clip") + 1,
            self._no_item,
        )
        skip_targets = np.minimum.reduceat(
            np.where(is_leading, block_ends, items), query_starts
        )

        is_aligned = items[query_starts] == pivots
        scores = np.add.reduceat(
            self._weights[positions] * (items == cursor_pivots), query_starts
        )
        is_match = is_aligned & (scores >= threshold)
        targets = np.where(block_bounds < threshold, skip_targets, pivots + is_aligned)[
            query_idx
        ]
        next_positions = np.where(
            is_leading,
            np.searchsorted(self._keys, self._key(list_ids, targets)),
            positions,
        )
        return next_positions, (
            query_ids[query_starts][is_match],
            pivots[is_match],
            scores[is_match],
        )

    def _key(self, groups: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Encode each (group, item) pair as a single integer sort key."""
        return groups * (self._no_item + 1) + items
