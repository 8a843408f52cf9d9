"""Quality rules: length and repetition, then how far a document is from ordinary text of any language.

Two histograms of a document are held against a *reference* per language by Jensen-Shannon
distance: that of its character classes, which gives away shouting and symbol soup, and that of
the language's common words, which gives away menus and keyword lists.
"""

import math
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import batched
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exists, lit, pmod, when, xxhash64

from peerloom.functions.columns import exprs, union_all
from peerloom.functions.scratch import materialize
from peerloom.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    ship_package,
    iter_text_slices,
    utf8_bytes,
    with_computed_columns,
)
from peerloom.llm.language_references import (
    SHARE_STEPS,
    DEFAULT_CLASS_SHARES,
    VOTES_PER_DOCUMENT,
    build_references,
)
from peerloom.llm.selection import with_lookup_columns
from peerloom.llm.words import Words

CHARACTER_CLASSES = tuple(DEFAULT_CLASS_SHARES)
# Unicode general categories, or their first letters, and the class of each.
_CLASS_BY_CATEGORY = {
    "Lu": "upper",
    "L": "lower",
    "M": "lower",
    "N": "digit",
    "Z": "space",
    "P": "punctuation",
    "S": "symbol",
    "C": "other",
}
# Characters that Unicode files as punctuation although running text has few of them.
_SYMBOL_LIKE = "!#%&*@\\_"
_COUNTED_SYMBOLS = b"#*$%&|<>"
_SLICES_PER_TALLY = 8
# Room for the references of several thousand languages.
_REFERENCE_BYTES = 8 << 20
_BYTES_PER_SHARE = 16

_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_DISTANCES_SCHEMA = """nearest_lang string, char_distance double, word_distance double, odd_characters boolean,
    odd_words boolean, langs_in_reach array<string>"""
_DISTANCE_MERGE_EXPRS = [
    "min(IF(word_distance IS NULL, NULL, struct(word_distance, nearest_lang))).nearest_lang AS nearest_lang",
    *(
        f"min({name}) AS {name}"
        for name in ("char_distance", "word_distance", "odd_characters", "odd_words")
    ),
    "sort_array(flatten(collect_set(langs_in_reach))) AS langs_in_reach",
]


@dataclass(frozen=True)
class QualityThresholds:
    """The bounds beyond which a document is rejected.

    A histogram of few observations strays from its source by chance. So no distance counts below
    `min_words` words, and above that its limit is widened by `chance_factor` times the divergence
    that sampling so many words is expected to cause. Words are the sample for characters too, since
    those of one word are not independent.

    A language with few common words is near to any list of keywords. So the words of a document pass
    as another language than its own only if `min_common_share` of them are common there.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    char_distance: float = 0.18
    word_distance: float = 0.22
    chance_factor: float = 2.0
    min_common_share: float = 0.1

    def exceeded(
        self, distances: np.ndarray, limit: float, bins: int, observations: np.ndarray
    ) -> np.ndarray:
        by_chance = (bins - 1) / (8 * math.log(2) * np.maximum(observations, 1))
        return distances**2 > limit**2 + self.chance_factor * by_chance


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    limits: QualityThresholds = QualityThresholds(),
    reference_bytes: int = _REFERENCE_BYTES,
) -> DataFrame:
    """Add to each row the measures of its `text`, and whether it is `kept` or the `reason` why not.

    Words are separated by ASCII white space. `n_words`, `word_chars` and `n_symbols` count words,
    their code points and the characters `#*$%&|<>`. `n_dup_lines` counts lines with a word that equal
    an earlier line, and `n_repeat_words` the words within three-word runs that occur more than once.
    `base_failed` marks a document that is too short or too repetitive.

    Any other is kept unless its characters, or its words, fit none of the `references`, a table that by
    default is fitted to `docs`. `char_distance` and `word_distance` are the least distances, and
    `nearest_lang` has the latter; ties go to the lowest name. `langs_in_reach` lists those within the
    limit for words.

    The references are measured, and broadcast if they take no more than `reference_bytes`. Beyond that each
    part of them takes a pass of its own, and the distances are joined back; the result is the same.

    A null text is an empty one, and so too short, and a very long one is measured whole. Rows are judged one
    by one, repeated ones too, and an empty table stays empty. Columns named like the added ones are replaced.
    """
    references = fit_references(docs, limits) if references is None else references
    lang = _lang_column(docs)

    def is_own(other: Column) -> Column:
        return other.eqNullSafe(lang)

    too_short, repetitive = _check_base_rules(
        col("n_words"), col("n_repeat_words"), limits
    )
    reason = (
        when(too_short, "too_short")
        .when(repetitive, "repetitive")
        .when(col("odd_characters"), "odd_characters")
        .when(col("odd_words"), "odd_words")
    )
    return (
        _with_quality_metrics(docs, references, limits, reference_bytes)
        .withColumn("odd_words", col("odd_words") & ~exists("langs_in_reach", is_own))
        .withColumns(
            {
                "base_failed": too_short | repetitive,
                "kept": reason.isNull(),
                "reason": reason,
            }
        )
    )


def _with_quality_metrics(
    docs: DataFrame,
    references: DataFrame,
    limits: QualityThresholds,
    reference_bytes: int,
) -> DataFrame:
    size = f"octet_length(concat_ws('', lang, words)) + {_BYTES_PER_SHARE} * (size(class_shares) + size(words))"
    parts = math.ceil(
        references.selectExpr(f"coalesce(sum({size}), 1)").first()[0] / reference_bytes
    )

    def broadcast(part: int) -> Broadcast:
        rows = references.where(pmod(xxhash64("lang"), lit(parts)) == part).toArrow()
        return docs.sparkSession.sparkContext.broadcast(
            rows.sort_by("lang", null_placement="at_start")
        )

    def stored_distances(part: int) -> DataFrame:
        sent = broadcast(part)

        def measure_part(texts: pa.Array) -> dict:
            return _compute_distances(texts, Words.of(texts), sent.value, limits)

        keyed = docs.selectExpr("xxhash64(text) AS key", "text")
        distances = materialize(
            with_computed_columns(keyed, "text", measure_part, _DISTANCES_SCHEMA).drop(
                "text"
            )
        )
        sent.destroy()
        return distances

    if parts > 1:
        nearest = (
            union_all(map(stored_distances, range(parts)))
            .groupBy("key")
            .agg(*exprs(*_DISTANCE_MERGE_EXPRS))
        )
        joined = with_lookup_columns(docs, xxhash64("text"), nearest)
        return with_computed_columns(
            joined,
            "text",
            lambda texts: _compute_text_counts(texts, Words.of(texts)),
            _COUNTS_SCHEMA,
        )
    everything = broadcast(0)

    def measure(texts: pa.Array) -> dict:
        words = Words.of(texts)
        return _compute_text_counts(texts, words) | _compute_distances(
            texts, words, everything.value, limits
        )

    return with_computed_columns(
        docs, "text", measure, f"{_COUNTS_SCHEMA}, {_DISTANCES_SCHEMA}"
    )


def fit_references(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    min_word_share: float = 0.004,
    prior_documents: float = 5,
) -> DataFrame:
    """A table with a reference for every `lang`, from all its documents that are long enough and not repetitive.

    What is usual in all languages counts for as much as `prior_documents` more. So a reference exists from
    the first document on, and becomes the language's own as they add up. Null counts as a language, and an
    empty table gives no references. `references_from` describes the columns.
    """
    ship_package(docs.sparkSession)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode(null_encoding="encode")
            for number, lang in enumerate(langs.dictionary):
                texts = batch["text"].filter(pc.equal(langs.indices, number))
                for parts in batched(iter_text_slices(texts), _SLICES_PER_TALLY):
                    tallies = pa.concat_tables(
                        [_compute_tallies(part, limits) for part in parts]
                    )
                    summed = tallies.group_by(
                        ["word", "class", "step"], use_threads=False
                    ).aggregate([("n", "sum")])
                    yield from summed.append_column(
                        "lang", pa.repeat(lang, len(summed))
                    ).to_batches()
                    pa.default_memory_pool().release_unused()

    texts = docs.select(_lang_column(docs).alias("lang"), col("text").cast("string"))
    tallies = texts.mapInArrow(
        tally, "word string, class int, step int, n_sum long, lang string"
    )
    return build_references(
        tallies.withColumnRenamed("n_sum", "n"), min_word_share, prior_documents
    )


def jensen_shannon_distance(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """The distance, from 0 to 1, of each row of `counts` from the distribution `shares`; 1 for a row of zeros."""
    totals = counts.sum(axis=1, keepdims=True)
    return _overlap_to_distance(
        _js_overlap(counts / np.maximum(totals, 1), shares).sum(axis=1)
    )


def _js_overlap(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """By how much a bin with these two shares lowers the divergence from one bit; by nothing if either is 0."""

    def weighted_log(share: np.ndarray) -> np.ndarray:
        return share * np.log2(np.where(share > 0, share, 1))

    return (weighted_log(one + other) - weighted_log(one) - weighted_log(other)) / 2


def _overlap_to_distance(in_common: np.ndarray) -> np.ndarray:
    return np.sqrt(np.clip(1 - in_common, 0, 1))


def _lang_column(docs: DataFrame) -> Column:
    return (col("lang") if "lang" in docs.columns else lit(None)).cast("string")


def _check_base_rules[Counts](
    n_words: Counts, n_repeat_words: Counts, limits: QualityThresholds
) -> tuple[Counts, Counts]:
    """Whether a text is too short and whether it is repetitive, for columns or arrays of counts."""
    return (
        n_words < limits.min_words,
        100 * n_repeat_words > limits.max_repeat_percent * n_words,
    )


def _compute_text_counts(texts: pa.Array, words: Words) -> dict:
    content, offsets = utf8_bytes(texts)
    is_symbol = np.isin(np.arange(256), list(_COUNTED_SYMBOLS))
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.vocabulary)).to_numpy() > 0
    )
    seen_before = pd.Index(
        lines.text_of * len(lines.vocabulary) + lines.ids
    ).duplicated()
    return {
        "n_words": words.counts,
        "word_chars": words.sum_by_text(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
        ),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(is_symbol[content]), offsets)
        ),
        "n_dup_lines": lines.sum_by_text(seen_before & has_word[lines.ids]),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = np.flatnonzero(words.words_left() >= 3)
    runs = words.text_of[starts]
    for step in range(3):
        runs, _ = pd.factorize(runs * len(words.vocabulary) + words.ids[starts + step])
        recurs = np.bincount(runs)[runs] > 1
        starts, runs = starts[recurs], runs[recurs]
    covered = np.zeros(len(words.ids), bool)
    covered[starts[:, None] + np.arange(3)] = True
    return words.sum_by_text(covered)


@cache
def _code_point_class_table() -> np.ndarray:
    number = {
        category: CHARACTER_CLASSES.index(name)
        for category, name in _CLASS_BY_CATEGORY.items()
    }
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    classes = np.fromiter(
        (number.get(category, number[category[0]]) for category in categories), np.uint8
    )
    classes[list(b"\t\n\x0b\x0c\r")] = CHARACTER_CLASSES.index("space")
    classes[list(_SYMBOL_LIKE.encode())] = CHARACTER_CLASSES.index("symbol")
    return classes


def _histograms(
    rows: np.ndarray, bins: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    return np.bincount(rows * shape[1] + bins, minlength=math.prod(shape)).reshape(
        shape
    )


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    """The characters of each text by class. A run of digits counts once, so a few long numbers do no harm."""
    code_points = np.frombuffer(
        str(utf8_bytes(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    text_of = np.repeat(
        np.arange(len(texts), dtype=np.int32), pc.utf8_length(texts).to_numpy()
    )
    classes = _code_point_class_table()[code_points]
    digit = CHARACTER_CLASSES.index("digit")
    counts = _histograms(text_of, classes, (len(texts), len(CHARACTER_CLASSES)))
    digits = np.flatnonzero(classes == digit)
    continuing = digits[1:][(np.diff(digits) == 1) & (np.diff(text_of[digits]) == 0)]
    counts[:, digit] -= np.bincount(text_of[continuing], minlength=len(texts))
    return counts


def _normalise_vocabulary(words: Words) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(words.vocabulary, punctuation))


def _compute_distances(
    texts: pa.Array, words: Words, references: pa.Table, limits: QualityThresholds
) -> dict:
    odd_words = long_enough = words.counts >= limits.min_words
    if not len(references):
        unknown = dict.fromkeys(
            ["nearest_lang", "char_distance", "word_distance"], [None] * len(texts)
        )
        return unknown | {
            "odd_characters": long_enough,
            "odd_words": odd_words,
            "langs_in_reach": [[]] * len(texts),
        }

    # The texts that have each common word are listed once, so a reference costs only as much as its words occur.
    listed = pc.list_flatten(references["words"]).combine_chunks().dictionary_encode()
    numbers = (
        pc.index_in(_normalise_vocabulary(words), listed.dictionary)
        .fill_null(-1)
        .to_numpy()[words.ids]
    )
    cells = (
        numbers[numbers >= 0].astype(np.int64) * len(texts)
        + words.text_of[numbers >= 0]
    )
    cells, counts = np.unique(cells, return_counts=True)
    firsts = np.searchsorted(cells, np.arange(len(listed.dictionary) + 1) * len(texts))
    own_words = np.split(
        listed.indices.to_numpy(),
        np.cumsum(pc.list_value_length(references["words"]).to_numpy()),
    )
    classes = _count_character_classes(texts)
    lengths = np.maximum(words.counts, 1)

    by_characters, by_words, in_reach = [], [], []
    for own, *shares in zip(
        own_words, references["class_shares"], references["word_shares"]
    ):
        class_shares, word_shares = (row.values.to_numpy() for row in shares)
        entries = concat_ranges(firsts[own], holders := firsts[own + 1] - firsts[own])
        text_of = cells[entries] % len(texts)
        common = np.bincount(text_of, counts[entries], len(texts))
        by_word = _js_overlap(
            counts[entries] / lengths[text_of], np.repeat(word_shares, holders)
        )
        by_rest = _js_overlap(
            (words.counts - common) / lengths, max(0.0, 1 - word_shares.sum())
        )
        by_words.append(
            _overlap_to_distance(np.bincount(text_of, by_word, len(texts)) + by_rest)
        )
        by_characters.append(
            jensen_shannon_distance(classes, class_shares / class_shares.sum())
        )
        in_reach.append(
            ~limits.exceeded(
                by_words[-1], limits.word_distance, len(own) + 1, words.counts
            )
        )
        odd_words = odd_words & ~(
            in_reach[-1] & (common >= limits.min_common_share * words.counts)
        )
    langs = references["lang"].combine_chunks()
    in_reach = np.transpose(in_reach)
    char_distance = np.min(by_characters, axis=0)
    is_far = limits.exceeded(
        char_distance, limits.char_distance, len(CHARACTER_CLASSES), words.counts
    )
    return {
        "nearest_lang": langs.take(np.argmin(by_words, axis=0)),
        "char_distance": char_distance,
        "word_distance": np.min(by_words, axis=0),
        "odd_characters": long_enough & is_far,
        "odd_words": odd_words,
        "langs_in_reach": to_list_array(
            langs.take(np.nonzero(in_reach)[1]),
            lengths_to_offsets(in_reach.sum(axis=1)),
        ),
    }


def _compute_tallies(texts: pa.Array, limits: QualityThresholds) -> pa.Table:
    """From the texts that pass the base rules: votes per `word`, and texts per `class` and `step` of its share."""
    words = Words.of(texts)
    sound = ~np.logical_or(
        *_check_base_rules(words.counts, _count_repeated_words(words), limits)
    ) & (words.counts > 0)
    vote = np.where(
        sound, np.maximum(VOTES_PER_DOCUMENT // np.maximum(words.counts, 1), 1), 0
    )
    votes = np.bincount(words.ids, vote[words.text_of], len(words.vocabulary)).astype(
        np.int64
    )
    classes = _count_character_classes(texts)[sound]
    steps = np.rint(SHARE_STEPS * classes / classes.sum(axis=1, keepdims=True)).astype(
        np.int32
    )
    by_class = {
        "class": np.tile(np.arange(len(CHARACTER_CLASSES), dtype=np.int32), len(steps)),
        "step": steps.ravel(),
        "n": np.ones(steps.size, np.int64),
    }
    by_word = pa.table({"word": _normalise_vocabulary(words), "n": votes}).filter(
        pa.array(votes > 0)
    )
    return pa.concat_tables([by_word, pa.table(by_class)], promote_options="default")
