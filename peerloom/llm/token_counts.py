"""Count tokens per field or section from a single encoding of the whole document.

Encoding sections separately changes the tokens at their boundaries, so the counts would not add up to
what a model sees. Instead, each token is mapped to its character span and interval-joined to the sections.
"""

import base64
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, lit, struct
from pyspark.sql.types import StructType

from peerloom.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    ship_package,
    iter_text_slices,
    utf8_bytes,
)

# The common pre-tokenization pattern for byte-level BPE. Long whitespace runs are consumed 64 characters
# at a time, which gives the same result without overflowing the regex engine's stack.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{64}(?=\s\s))*\s+(?!\S)|\s+"""

# Each rule maps a token's first and last character offsets to the anchor offset used to allocate it.
ALLOCATION_RULES: dict[str, Callable[[np.ndarray, np.ndarray], np.ndarray]] = {
    "first": lambda first, last: first,
    "middle": lambda first, last: (first + last) // 2,
    "last": lambda first, last: last,
}

Section = tuple[str, int, int]
_SECTIONS_TYPE = pa.list_(
    pa.struct({"name": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_COUNTS_SCHEMA = "section int, name string, start long, end long, n_tokens long, n_crossing long, doc_tokens long"
_SENTENCE_END = re.compile(r"[.!?]\s|\n")
_LINE = re.compile(r"[^\n]*\n|[^\n]+")


def lead_and_lines(text: str) -> list[Section]:
    """Split the whole text into a `lead` section (its first sentence) and a `line` section per remaining line."""
    lead_end = match.end() if (match := _SENTENCE_END.search(text)) else len(text)
    return [
        ("lead", 0, lead_end),
        *(("line", *line.span()) for line in _LINE.finditer(text, lead_end)),
    ]


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate `fields` into `text` (nulls as empty) and add `sections`: each field plus its trailing separator."""
    parts = [coalesce(col(field).cast("string"), lit("")) for field in fields]
    parts = [*(concat(part, lit(separator)) for part in parts[:-1]), parts[-1]]
    sections, start = [], lit(0).cast("long")
    for field, part in zip(fields, parts):
        end = start + F.length(part)
        sections.append(
            struct(lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end
    return df.withColumns({"text": concat(*parts), "sections": array(*sections)})


def count_section_tokens(
    df: DataFrame,
    ranks_file: str,
    sections: str | Callable[[str], list[Section]] = lead_and_lines,
    rule: str = "middle",
    keys: Sequence[str] = ("doc_id",),
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Return one row of `keys` and token counts per section of each `text`, using a tiktoken BPE ranks file.

    `sections` is a column of (name, start, end) structs, or a function that extracts them from a text. Offsets
    are in code points, end exclusive, and sections may nest, overlap or leave gaps. `n_tokens` counts the tokens
    allocated to a section, `n_crossing` those that cross its boundaries, and `doc_tokens` all tokens in the text.

    A token is allocated to the sections containing its `first`, `middle` or `last` character, depending on `rule`.
    Between adjacent sections, `middle` picks the one containing more of the token, or the earlier on a tie.
    Counts for sections that cover the text exactly once therefore sum to `doc_tokens`.

    Null text is treated as empty. Bounds are clipped to the text, and null bounds default to its start or end. A row
    without sections yields one section with a null name spanning the text. Duplicate rows are counted separately,
    texts are never truncated, and empty input produces no rows. A key whose name collides with an output column,
    `text` or the sections column is prefixed with `key_`. Other columns are ignored.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ALLOCATION_RULES)}")
    ship_package(df.sparkSession)
    ranks = df.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())
    counts_schema = StructType.fromDDL(_COUNTS_SCHEMA)
    section_cols = [] if callable(sections) else [sections]
    reserved_names = {
        name.lower() for name in (*counts_schema.names, "text", *section_cols)
    }
    key_names = [f"key_{key}" if key.lower() in reserved_names else key for key in keys]
    key_cols = [col(key).alias(name) for key, name in zip(keys, key_names)]

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in iter_text_slices(batch["text"]):
                chunk = batch.slice(offset, len(texts))
                offset = offset + len(texts)
                section_lists = (
                    map(sections, texts.to_pylist())
                    if callable(sections)
                    else chunk[sections].to_pylist()
                )
                spans = pa.array(
                    [
                        section_list or [(None, None, None)]
                        for section_list in section_lists
                    ],
                    _SECTIONS_TYPE,
                )
                counts = _allocate_tokens(
                    texts, spans, *_token_spans(texts, ranks.value, pattern), rule
                )
                parent_keys = chunk.select(key_names).take(
                    pc.list_parent_indices(spans)
                )
                yield pa.record_batch(
                    dict(zip(key_names, parent_keys.columns)) | counts
                )

    schema = StructType([*df.select(*key_cols).schema, *counts_schema])
    return df.select(*key_cols, col("text").cast("string"), *section_cols).mapInArrow(
        count_tokens, schema
    )


@lru_cache(maxsize=1)
def _load_encoding(
    ranks_text: bytes, pattern: str
) -> tuple[tiktoken.Encoding, np.ndarray]:
    """Return the encoding and the byte length of each token."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks_text.splitlines())
    }
    byte_lengths = np.zeros(max(ranks.values()) + 1, np.int32)
    byte_lengths[list(ranks.values())] = [len(token) for token in ranks]
    return (
        tiktoken.Encoding(
            "sections", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        ),
        byte_lengths,
    )


def _token_spans(
    texts: pa.Array, ranks_text: bytes, pattern: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's first and last character offset in the concatenated texts. Tokens may share a character."""
    encoding, byte_lengths = _load_encoding(ranks_text, pattern)
    ids = [
        encoding.encode_to_numpy(text, disallowed_special=())
        for text in texts.to_pylist()
    ]
    byte_offsets = lengths_to_offsets(
        byte_lengths[np.concatenate([np.empty(0, np.uint32), *ids])]
    )
    byte_to_char = np.cumsum((utf8_bytes(texts)[0] & 0xC0) != 0x80, dtype=np.int32) - 1
    return byte_to_char[byte_offsets[:-1]].astype(np.int64), byte_to_char[
        byte_offsets[1:] - 1
    ].astype(np.int64)


def _allocate_tokens(
    texts: pa.Array, spans: pa.ListArray, first: np.ndarray, last: np.ndarray, rule: str
) -> dict:
    """Join tokens to sections. Tokens are sorted, so two binary searches find those in an interval."""
    sections = spans.flatten()
    sections_per_text = spans.value_lengths().to_numpy()
    names, raw_start, raw_end = sections.flatten()
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    base = np.repeat(lengths_to_offsets(lengths)[:-1], sections_per_text)
    length = np.repeat(lengths, sections_per_text)
    start = np.clip(raw_start.fill_null(0).to_numpy(), 0, length)
    end = np.clip(raw_end.fill_null(2**62).to_numpy(), start, length)

    def count_in_range(
        at_or_after_start: np.ndarray, before_end: np.ndarray
    ) -> np.ndarray:
        counts = np.searchsorted(before_end, base + end) - np.searchsorted(
            at_or_after_start, base + start
        )
        return np.where(start < end, np.maximum(counts, 0), 0)

    anchors = ALLOCATION_RULES[rule](first, last)
    return {
        "section": concat_ranges(
            np.zeros_like(sections_per_text), sections_per_text
        ).astype(np.int32),
        "name": names,
        "start": start,
        "end": end,
        "n_tokens": count_in_range(anchors, anchors),
        "n_crossing": count_in_range(last, first) - count_in_range(first, last),
        "doc_tokens": np.searchsorted(first, base + length)
        - np.searchsorted(first, base),
    }
