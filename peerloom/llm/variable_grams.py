"""A variable-length gram index for finding words at edit distance 1 (based on Li, Wang and Yang, 2007).

Grams are extended while they are frequent, so common character sequences get long grams with short posting lists,
and rare ones get short grams, few of which an edit can affect. Two words at edit distance 1 share all their grams
except those the edit *affects*. Merging a word's posting lists with that bound leaves few candidates to verify.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from peerloom.llm.batches import (
    slice_by_size,
    lengths_to_offsets,
    concat_ranges,
    utf8_bytes,
)
from peerloom.llm.words import mix_hashes

SHORTEST_GRAM, LONGEST_GRAM = 2, 5
# One above the highest Unicode code point.
_PADDING = 0x110000
_POSTINGS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Spellings:
    """Words as a flat array of code points, padded so boundary characters appear in as many grams as inner ones."""

    letters: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "Spellings":
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        starts = lengths_to_offsets(lengths + LONGEST_GRAM) + LONGEST_GRAM
        code_points = np.full(starts[-1], _PADDING, np.uint32)
        text = utf8_bytes(words.cast(pa.string()))[0].tobytes().decode()
        code_points[concat_ranges(starts[:-1], lengths)] = np.frombuffer(
            text.encode("utf-32-le"), "<u4"
        )
        return cls(code_points, starts[:-1], lengths)

    @cached_property
    def word_at(self) -> np.ndarray:
        """The word index for each gram start position, covering a word's leading padding and its characters."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths + LONGEST_GRAM)

    def sequences(self) -> Iterator[np.ndarray]:
        """Yield the n-gram hashes at every position, one array per supported gram length."""
        num_positions = len(self.word_at)
        hashes = np.ones(num_positions, np.uint64)
        for offset in range(LONGEST_GRAM):
            hashes = mix_hashes(hashes + self.letters[offset : offset + num_positions])
            if offset + 1 >= SHORTEST_GRAM:
                yield hashes.view(np.int64)

    def grams(self, frequent_hashes: np.ndarray) -> "Grams":
        """Select the shortest sequence not in `frequent_hashes` at each position, unless it contains the next gram.

        Whether a sequence is a gram therefore depends only on its own characters. Every word's first gram is all
        padding, which no edit affects.
        """
        shortest, *longer = self.sequences()
        hashes = shortest.copy()
        active = np.arange(len(shortest))
        ends = active + SHORTEST_GRAM
        for ngram_hashes in longer:
            active = active[
                pc.is_in(hashes[active], pa.array(frequent_hashes)).to_numpy(
                    zero_copy_only=False
                )
            ]
            hashes[active] = ngram_hashes[active]
            ends[active] += 1
        keep_mask = np.append(ends[:-1] < ends[1:], True)
        return Grams(
            self, hashes[keep_mask], np.flatnonzero(keep_mask), ends[keep_mask]
        )

    def edit_places(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the first mismatch position for each pair at edit distance 1, and -1 for other pairs.

        Each `right` word must be the same length as its `left` word or one character longer.
        """
        lengths = self.lengths[left]
        length_diff = self.lengths[right] - self.lengths[left]
        prefix_len = self._agreement(self.starts[left], self.starts[right], lengths, 1)
        remaining = lengths - prefix_len - 1 + length_diff
        suffix_len = self._agreement(
            self.starts[left] + lengths - 1,
            self.starts[right] + lengths + length_diff - 1,
            remaining,
            -1,
        )
        return np.where(suffix_len == remaining, prefix_len, -1)

    def _agreement(
        self,
        left_pos: np.ndarray,
        right_pos: np.ndarray,
        max_len: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        """Count consecutive matching characters from each pair of positions, up to `max_len`.

        The stride doubles, so long words need few iterations.
        """
        match_len, active, stride = (
            np.zeros(len(left_pos), np.int64),
            np.flatnonzero(max_len > 0),
            4,
        )
        while len(active):
            offsets = direction * (match_len[active, None] + np.arange(stride))
            left, right = (
                self.letters.take(pos[active, None] + offsets, mode="clip")
                for pos in (left_pos, right_pos)
            )
            run_len = np.pad(left == right, ((0, 0), (0, 1))).argmin(axis=1)
            match_len[active] = np.minimum(match_len[active] + run_len, max_len[active])
            active = active[(run_len == stride) & (match_len[active] < max_len[active])]
            stride = max(4, min(2 * stride, _POSTINGS_PER_BATCH // max(len(active), 1)))
        return match_len


@dataclass(frozen=True)
class Grams:
    """The grams of all words, each with its span in `spellings.letters`."""

    spellings: Spellings
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def most_affected(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return the maximum number of grams per word affected by one edit at a position in `[start, end)`."""
        size = len(self.spellings.letters) + 1
        coverage = np.cumsum(
            np.bincount(self.starts, minlength=size)
            - np.bincount(self.ends, minlength=size)
        )
        positions = concat_ranges(self.spellings.starts + start, end - start)
        return np.maximum.reduceat(
            coverage[positions], lengths_to_offsets(end - start)[:-1]
        )


class GramIndex:
    """An inverted index from each shard and gram to a sorted posting list of word IDs."""

    def __init__(self, grams: Grams, shards: np.ndarray):
        self._count = len(shards)
        word_ids = grams.spellings.word_at[grams.starts]
        list_ids = (
            pa.array(grams.hashes ^ shards[word_ids])
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        self._postings = np.unique(
            list_ids * self._count + word_ids, return_counts=True
        )[0]
        self._lists, self._words = np.divmod(self._postings, self._count)
        list_sizes = np.bincount(self._lists)
        self._following = (
            np.cumsum(list_sizes)[self._lists] - np.arange(len(self._postings)) - 1
        )
        self._shortest_first = np.argsort(
            self._words * (self._count + 1) + list_sizes[self._lists]
        )
        self._gram_counts = np.bincount(self._words, minlength=self._count)
        self._first_gram = lengths_to_offsets(self._gram_counts)

    def candidates(
        self, word_ids: np.ndarray, max_affected: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each of `word_ids` with later words, where each lacks at most `max_affected` of the other's grams.

        A match can be missing from at most `max_affected` of a word's posting lists, so it must appear in one of
        any `max_affected + 1`. Only that many of the shortest lists are merged (prefix filtering), and the longer
        lists are probed for the resulting candidates.
        """
        num_merged = np.minimum(max_affected + 1, self._gram_counts)
        probes = self._shortest_first[
            concat_ranges(self._first_gram[word_ids], num_merged[word_ids])
        ]
        bounds = lengths_to_offsets(num_merged[word_ids])
        for batch in slice_by_size(
            np.diff(lengths_to_offsets(self._following[probes])[bounds]),
            _POSTINGS_PER_BATCH,
        ):
            batch_probes = probes[bounds[batch.start] : bounds[batch.stop]]
            candidate_ids = self._words[
                concat_ranges(batch_probes + 1, self._following[batch_probes])
            ]
            query_ids = np.repeat(
                self._words[batch_probes], self._following[batch_probes]
            )
            pairs, overlap = np.unique(
                query_ids * self._count + candidate_ids, return_counts=True
            )
            left, right = np.divmod(pairs, self._count)
            num_missing = self._count_missing(
                left,
                right,
                num_merged[left],
                num_merged[left] - overlap,
                max_affected[left],
            )
            num_extra = self._gram_counts[right] - (
                self._gram_counts[left] - num_missing
            )
            is_candidate = (num_missing <= max_affected[left]) & (
                num_extra <= max_affected[right]
            )
            yield left[is_candidate], right[is_candidate]

    def _count_missing(
        self,
        left: np.ndarray,
        right: np.ndarray,
        num_probed: np.ndarray,
        num_missing: np.ndarray,
        max_missing: np.ndarray,
    ) -> np.ndarray:
        """Probe the remaining posting lists of `left` for `right`, counting misses until they exceed `max_missing`."""
        num_lists = self._gram_counts[left]
        active = np.flatnonzero(num_probed < num_lists)
        while len(active):
            list_ids = self._lists[
                self._shortest_first[
                    self._first_gram[left[active]] + num_probed[active]
                ]
            ]
            keys = list_ids * self._count + right[active]
            num_missing[active] += (
                self._postings.take(np.searchsorted(self._postings, keys), mode="clip")
                != keys
            )
            num_probed[active] += 1
            active = active[
                (num_missing[active] <= max_missing[active])
                & (num_probed[active] < num_lists[active])
            ]
        return num_missing
