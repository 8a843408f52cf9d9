"""Dictionary-encoded words for a batch of texts, so each distinct word is processed only once."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from peerloom.llm.batches import lengths_to_offsets, concat_ranges

# An odd 64-bit multiplier derived from the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Tokenized texts, where text `t` consists of the words `vocabulary[ids[offsets[t]:offsets[t + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace: spaces and the control characters from tab to carriage return."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, token_lists: pa.ListArray) -> "Words":
        """Build from one list of tokens per text, dropping empty strings."""
        encoded = token_lists.flatten().dictionary_encode()
        offsets = lengths_to_offsets(token_lists.value_lengths().to_numpy())
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets
        )._without_empty()

    def respelled(self, replacements: pa.Array) -> "Words":
        """Map each vocabulary entry to its replacement, which may contain zero or more words."""
        tokenized = Words.of(replacements)
        counts = tokenized.counts[self.ids]
        ids = tokenized.ids[concat_ranges(tokenized.offsets[self.ids], counts)]
        return Words(
            tokenized.vocabulary, ids, lengths_to_offsets(counts)[self.offsets]
        )

    def _without_empty(self) -> "Words":
        empty = np.flatnonzero(self.ids == self.vocabulary.index("").as_py())
        return Words(
            self.vocabulary,
            np.delete(self.ids, empty),
            self.offsets - np.searchsorted(empty, self.offsets),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(lengths_to_offsets(values)[self.offsets])

    def words_left(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.ids))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.ids]

    def run_hashes(self, length: int) -> np.ndarray:
        """Hash the n-gram of `length` words starting at each word, truncated at the end of its text."""
        remaining = self.words_left()
        num_words = len(self.ids)
        padded = np.concatenate([self.hashes, np.zeros(length, np.uint64)])
        result = np.zeros(num_words, np.uint64)
        for offset in range(length):
            result += padded[offset : offset + num_words] * (remaining > offset)
            result = mix_hashes(result)
        return result.view(np.int64)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values in place, as one step of hashing a sequence."""
    hashes *= _MULTIPLIER
    hashes ^= hashes >> np.uint64(32)
    return hashes
