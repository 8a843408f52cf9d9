"""Detect benchmark contamination in training documents.

Benchmark items are indexed, and every passage of every document is run as a query against the index. Each
candidate item is then verified by its question and answer overlap within a window of the document.

Retrieval has no false negatives. An item's threshold is the minimum score of any possible leak of it. Items
are indexed in groups of similar length, with enough passage overlap that any leak fits within one passage.

Case and punctuation are ignored. Index terms are word trigrams, because single words occur in nearly
every passage and would leave the search nothing to prune.
"""

import math
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    lit,
    nullif,
    pmod,
    regexp_extract,
    size,
    sort_array,
    xxhash64,
)

from peerloom.functions.columns import union_all
from peerloom.functions.scratch import materialize
from peerloom.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    utf8_bytes,
    with_computed_columns,
)
from peerloom.llm.bm25 import BlockMaxIndex, build_bm25_postings
from peerloom.llm.leak_rules import LeakEvidence, BenchmarkItem, LeakRules
from peerloom.llm.selection import with_lookup_columns
from peerloom.llm.words import Words

# An index with this many terms takes about 200 MB per Python worker.
_TERMS_PER_INDEX = 1_500_000
_MIN_STRIDE = 32
_PUNCTUATION_AS_SPACE = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
# Matches one character and its combining marks in scripts written without spaces between words.
_UNSPACED_SCRIPT_CHAR = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]\pM*"
_LONGEST_WORD_BYTES, _PIECE_CHARS = 48, 8
_LEAK_SCHEMA = """struct<item_id: long, kind: string, score: double,
    question_overlap: double, answer_overlap: double, first_word: long>"""


def split_items(benchmark_df: DataFrame) -> DataFrame:
    """Split each item's `text` and return `item_id`, `question` and `answer`.

    The answer is the text after `Answer:`, falling back to the text after the last question mark and then
    to the last sentence. A single-sentence text becomes the question, with an empty answer.
    """
    patterns = [
        r"(?is)\A(.*\banswer\s*:)\s*\S",
        r"(?s)\A(.*(?:\?(?=\s)|？))\s*\S",
        r"(?s)\A(.*(?:[.!](?=\s)|。))\s*\S",
    ]
    question = coalesce(
        *[nullif(regexp_extract("text", pattern, 1), lit("")) for pattern in patterns],
        "text",
    )
    return benchmark_df.select(
        "item_id", "text", question.alias("question")
    ).selectExpr(
        "item_id", "question", "substring(text, length(question) + 1) AS answer"
    )


def find_leaks(
    docs_df: DataFrame,
    items_df: DataFrame,
    rules: LeakRules = LeakRules(),
    terms_per_index: int = _TERMS_PER_INDEX,
) -> DataFrame:
    """Add a `contaminated` flag and a `leaks` array with one entry per item that matches `text` under `rules`.

    `items_df` has an integer `item_id`, a `question` and an `answer`. Each leak reports the first `kind` that
    applies anywhere in the text, and the window of that kind with the most matching terms (the earliest on ties):
    its `score` relative to the item's self-score, the question and answer overlaps (null if that part is missing),
    and its `first_word`. Leaks are sorted by `item_id`. Only the score depends on the other items.

    The index is broadcast in shards of about `terms_per_index` terms, and the shard count does not affect the
    result. Each shard takes one pass over the documents and is then released. With multiple passes, only the
    leaks are materialized.

    Null texts, questions and answers are treated as empty, and texts are never truncated. Empty items match
    nothing, items shorter than one term only match an entire text, and identical items are deduplicated. Rows are
    evaluated independently, and empty input produces empty output. Existing `contaminated` and `leaks` columns
    are replaced.
    """
    items_df = _with_terms(items_df, rules.term_words)
    num_shards = max(
        1,
        math.ceil(
            items_df.selectExpr("coalesce(sum(size(terms)), 0)").first()[0]
            / terms_per_index
        ),
    )
    postings_df = materialize(build_bm25_postings(items_df))

    def broadcast_finder(shard: int) -> Broadcast:
        in_shard = pmod("item", lit(num_shards)) == shard
        finder = _LeakFinder(
            items_df.where(in_shard).toArrow(),
            postings_df.where(in_shard).toArrow(),
            rules,
        )
        return docs_df.sparkSession.sparkContext.broadcast(finder)

    def with_leaks(df: DataFrame, finder_bc: Broadcast) -> DataFrame:
        return with_computed_columns(
            df,
            "text",
            lambda texts: {"leaks": finder_bc.value.leaks(texts)},
            f"leaks array<{_LEAK_SCHEMA}>",
        )

    def materialize_leaks(shard: int) -> DataFrame:
        leaks_df = with_leaks(
            docs_df.select("text"), finder_bc := broadcast_finder(shard)
        ).where("size(leaks) > 0")
        leaks_df = materialize(
            leaks_df.selectExpr("xxhash64(text) AS key", "leaks").distinct()
        )
        finder_bc.destroy()
        return leaks_df

    if num_shards == 1:
        annotated_df = with_leaks(docs_df, broadcast_finder(0))
    else:
        by_text = union_all(map(materialize_leaks, range(num_shards))).groupBy("key")
        annotated_df = with_lookup_columns(
            docs_df,
            xxhash64("text"),
            by_text.agg(expr("flatten(collect_list(leaks)) AS leaks")),
        )
    leaks = sort_array(coalesce("leaks", array()))
    return annotated_df.withColumns({"leaks": leaks, "contaminated": size(leaks) > 0})


def tokenize_normalised(texts: pa.Array) -> Words:
    """Tokenize into lowercase, NFKD-normalised words, splitting on ASCII punctuation and stripping other punctuation.

    In scripts without spaces, each character is a token. Overlong words, such as gene sequences, are split into pieces.
    """
    content, offsets = utf8_bytes(texts)
    buffers = [
        offsets.astype(np.int32),
        content.tobytes().translate(_PUNCTUATION_AS_SPACE).lower(),
    ]
    words = Words.of(
        pa.StringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))
    )
    is_ascii = pc.string_is_ascii(words.vocabulary)
    vocabulary = words.vocabulary
    is_overlong = pc.and_(
        is_ascii, pc.greater(pc.binary_length(vocabulary), _LONGEST_WORD_BYTES)
    )
    pieces = pc.replace_substring_regex(
        vocabulary.filter(is_overlong), f".{{{_PIECE_CHARS}}}", r"\0 "
    )
    non_ascii = pc.utf8_lower(
        pc.utf8_normalize(vocabulary.filter(pc.invert(is_ascii)), "NFKD")
    )
    non_ascii = pc.replace_substring_regex(
        pc.replace_substring(non_ascii, "ß", "ss"), r"[\pP\pS\pC]+", ""
    )
    non_ascii = pc.replace_substring_regex(non_ascii, _UNSPACED_SCRIPT_CHAR, r" \0 ")
    vocabulary = pc.replace_with_mask(vocabulary, is_overlong, pieces)
    return words.respelled(
        pc.replace_with_mask(vocabulary, pc.invert(is_ascii), non_ascii)
    )


def _terms(words: Words, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened n-gram hashes and per-text offsets. A text shorter than one n-gram is a single term."""
    counts = np.maximum(words.counts - ngram_size + 1, words.counts > 0)
    return words.run_hashes(ngram_size)[
        concat_ranges(words.offsets[:-1], counts)
    ], lengths_to_offsets(counts)


def _with_terms(items_df: DataFrame, ngram_size: int) -> DataFrame:
    """Return the deduplicated items, keyed by `item`, with the columns needed to build a `BenchmarkItem`."""

    def compute_term_columns(texts: pa.Array) -> dict:
        words = tokenize_normalised(texts)
        is_unspaced = (
            2 * pc.count_substring_regex(texts, _UNSPACED_SCRIPT_CHAR).to_numpy()
            > words.counts
        )
        return {
            "terms": to_list_array(*_terms(words, ngram_size)),
            "words": words.counts,
            "is_unspaced": is_unspaced,
        }

    items_df = items_df.selectExpr(
        "bigint(item_id)", "question", "concat_ws(' ', question, answer) AS whole"
    )
    items_df = with_computed_columns(
        items_df,
        "question",
        lambda texts: {"asked": tokenize_normalised(texts).counts},
        "asked long",
    )
    items_df = with_computed_columns(
        items_df,
        "whole",
        compute_term_columns,
        "terms array<long>, words long, is_unspaced boolean",
    )
    distinct_df = items_df.drop("question", "whole").where("words > 0").distinct()
    return materialize(distinct_df.withColumn("item", xxhash64("*")))


class _LeakFinder:
    """Finds leaks for one shard of benchmark items, using one index per passage stride."""

    def __init__(self, items: pa.Table, postings: pa.Table, rules: LeakRules):
        items, postings = items.sort_by("item"), postings.sort_by(
            [("item", "ascending"), ("term", "ascending")]
        )
        self._rules = rules
        self._items = items.combine_chunks()
        self._weights = postings["weight"].to_numpy()
        item_indices = np.searchsorted(
            items["item"].to_numpy(), postings["item"].to_numpy()
        )
        self._first_posting = lengths_to_offsets(
            np.bincount(item_indices, minlength=len(items))
        )

        search_params = [
            (item.least_score(), item.window)
            for item in map(self._item, range(len(items)))
        ]
        thresholds, windows = np.reshape(search_params, (-1, 2)).T
        strides = (2 ** np.ceil(np.log2(np.maximum(windows, _MIN_STRIDE)))).astype(
            np.int64
        )[item_indices]
        # Scale weights by their item's threshold so that all items share a search threshold of 1.
        scaled_weights = np.minimum(self._weights / thresholds[item_indices], 1)
        term_ids, self._known = pd.factorize(pd.Index(postings["term"].to_numpy()))
        self._indexes = {
            stride: BlockMaxIndex(
                *(
                    values[strides == stride]
                    for values in (term_ids, item_indices, scaled_weights)
                )
            )
            for stride in np.unique(strides).tolist()
        }

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        terms, offsets = _terms(tokenize_normalised(texts), self._rules.term_words)
        best_matches: list[dict[int, LeakEvidence]] = [{} for _ in range(len(texts))]
        for item_idx, text_idx, start, stride in self._retrieved(terms, offsets):
            evidence = self._item(item_idx).verify(
                terms[offsets[text_idx] : offsets[text_idx + 1]], start, start + stride
            )
            if evidence:
                best_matches[text_idx][item_idx] = min(
                    evidence, best_matches[text_idx].get(item_idx, evidence)
                )
        item_ids = self._items["item_id"]
        return [
            [
                match.as_leak(item_ids[item_idx].as_py())
                for item_idx, match in matches.items()
            ]
            for matches in best_matches
        ]

    def _retrieved(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (item index, text index, passage start, stride) for each candidate. A passage spans two strides."""
        term_ids = self._known.get_indexer(terms)
        indexed_positions = np.flatnonzero(term_ids >= 0)
        for stride, index in self._indexes.items():
            list_ids = index.lists_of(term_ids[indexed_positions])
            positions = indexed_positions[list_ids >= 0]
            list_ids = list_ids[list_ids >= 0]
            relative_positions = (
                positions - offsets[np.searchsorted(offsets, positions, "right") - 1]
            )
            # Passages are keyed by start offset. Each term is in the first half of one and the second half of another.
            starts = positions - relative_positions % stride
            has_previous = relative_positions >= stride
            passage_starts, item_indices, _ = index.search(
                np.append(starts, starts[has_previous] - stride),
                np.append(list_ids, list_ids[has_previous]),
                1.0,
            )
            text_indices = np.searchsorted(offsets, passage_starts, "right") - 1
            for candidate in zip(
                item_indices.tolist(),
                text_indices.tolist(),
                (passage_starts - offsets[text_indices]).tolist(),
            ):
                yield *candidate, stride

    def _item(self, item_idx: int) -> BenchmarkItem:
        num_words, num_question_words, is_unspaced = (
            self._items[name][item_idx].as_py()
            for name in ("words", "asked", "is_unspaced")
        )
        weights = self._weights[
            self._first_posting[item_idx] : self._first_posting[item_idx + 1]
        ]
        rules = self._rules.for_characters() if is_unspaced else self._rules
        return BenchmarkItem(
            self._items["terms"][item_idx].values.to_numpy(),
            weights,
            num_words,
            num_question_words,
            rules,
        )
