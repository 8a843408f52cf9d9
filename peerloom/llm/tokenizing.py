"""Encode full texts as token ids using a `tokenizers` file."""

import os
from functools import lru_cache
from itertools import batched, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from peerloom.llm.batches import lengths_to_offsets, utf8_bytes
from peerloom.llm.words import Words

ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 300_000
_WORDS_PER_CALL = 500
# Sentinel inserted between words so that many can be encoded in one call.
_SEPARATOR = "\x01"
# A plain word consists of these letters, optionally followed by this punctuation.
_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0x80), *range(0xC0, 0x100)])
    if letter.isalpha()
)
_PUNCTUATION = ".,;:!?#$%&*"
# Per-word encoding is enabled if this text gets the same ids when encoded whole and as normalised words.
_PROBE_TEXT = " It's  Two\twords,\n\nÖR\x0b3\x0cof!! the$%&\r\nsAme. . "


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Produces the same ids as running the tokenizer on each full text, without adding special tokens.

    If the tokenizer drops whitespace, ignores case and splits off punctuation, a text's ids are the concatenated
    ids of its words. In that case only cache misses, about one word in fifteen, are passed to the tokenizer.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        self._divider = self._ids(_SEPARATOR)
        self._goes_by_words = (
            len(self._divider) == 1
            and self._by_words(pa.array([_PROBE_TEXT]))[0].as_py()
            == self._ids(_PROBE_TEXT).tobytes()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of all texts, and each text's start offset followed by the final end offset."""
        if not self._goes_by_words:
            encoded = [self._ids(text) for text in texts.to_pylist()]
            return np.concatenate([np.empty(0, ID_TYPE), *encoded]), lengths_to_offsets(
                [len(ids) for ids in encoded]
            )
        content, offsets = utf8_bytes(self._by_words(texts))
        return content.view(ID_TYPE), offsets // ID_TYPE.itemsize

    def _by_words(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        parts = Words.of(_normalise_words(words.vocabulary))
        return _concat_token_ids(
            words, _concat_token_ids(parts, self._look_up(parts.vocabulary))
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )

    def _look_up(self, vocabulary: pa.Array) -> pa.Array:
        if len(self._known) > _WORD_CACHE_SIZE:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._known = dict(islice(self._known.items(), _WORD_CACHE_SIZE * 3 // 4))
        words = vocabulary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, words))
        for miss_indices in batched(
            [i for i, ids in enumerate(encoded) if ids is None], _WORDS_PER_CALL
        ):
            for i, ids in zip(
                miss_indices, self._encode_words([words[i] for i in miss_indices])
            ):
                encoded[i] = self._known[words[i]] = ids
        return pa.array(encoded, pa.binary())

    def _encode_words(self, words: list[str]) -> list[bytes]:
        ids = self._ids(f" {_SEPARATOR} ".join(words))
        separator_indices = np.flatnonzero(ids == self._divider[0])
        if len(separator_indices) != len(words) - 1:
            return [self._ids(word).tobytes() for word in words]
        content, width = ids.tobytes(), ID_TYPE.itemsize
        bounds = [-1, *separator_indices.tolist(), len(ids)]
        return [
            content[width * (start + 1) : width * end]
            for start, end in pairwise(bounds)
        ]


def _normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase plain words and insert a space before their trailing punctuation to improve the cache hit rate."""
    stems = pc.ascii_lower(pc.ascii_rtrim(words, _PUNCTUATION))
    punctuation = pc.utf8_ltrim(words, _LETTERS)
    is_plain = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$")
    return pc.if_else(
        is_plain, pc.binary_join_element_wise(stems, punctuation, " "), words
    )


def _concat_token_ids(words: Words, ids_by_word: pa.Array) -> pa.Array:
    """Return each text's token ids as bytes, concatenated from the ids of its vocabulary words."""
    content, offsets = utf8_bytes(ids_by_word.take(words.ids))
    buffers = [offsets[words.offsets].astype(np.int32), content]
    return pa.Array.from_buffers(
        pa.binary(), len(words.counts), [None, *map(pa.py_buffer, buffers)]
    )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return the per-process encoder for a tokenizer's JSON definition. Its word cache persists across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)
