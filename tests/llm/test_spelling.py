import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from peerloom.llm.batches import rebatch_by_key
from peerloom.llm.spelling import (
    _assign_shards,
    find_frequent_grams,
    group_spelling_variants,
    extract_words,
    find_one_edit_pairs,
)
from peerloom.llm.variable_grams import (
    LONGEST_GRAM,
    SHORTEST_GRAM,
    GramIndex,
    Spellings,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import normalize_rows, collect_rows


def is_one_edit_apart(left: str, right: str) -> bool:
    short, long = sorted([left, right], key=len)
    if len(short) == len(long):
        return sum(a != b for a, b in zip(short, long)) == 1
    return len(long) == len(short) + 1 and any(
        long[:i] + long[i + 1 :] == short for i in range(len(long))
    )


def correct_spelling_brute_force(
    counts: dict[str, int], dominance: int = 10
) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    best = {
        word: min(
            neighbors[word], key=lambda other: (-counts[other], other), default=word
        )
        for word in counts
    }
    forms = {
        word: other
        for word, other in best.items()
        if counts[other] >= dominance * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbors[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    ]


def generate_words(seed: int, count: int, alphabet: str, lengths: range) -> list[str]:
    rng = random.Random(seed)
    weights = [2.0**-rank for rank in range(len(alphabet))]
    return sorted(
        {
            "".join(rng.choices(alphabet, weights, k=rng.choice(lengths)))
            for _ in range(count)
        }
    )


def make_word_counts_df(spark, counts: dict[str | None, int]):
    return spark.createDataFrame(list(counts.items()), "word string, n long")


def make_occurrences_df(spark, counts: dict[str | None, int]):
    return make_word_counts_df(spark, counts).selectExpr(
        "explode(array_repeat(word, int(n))) AS word"
    )


def get_ngrams(words: list[str], frequent_grams: np.ndarray) -> list[list[str]]:
    spellings = Spellings.of(pa.array(words))
    grams = spellings.grams(frequent_grams)
    grams_by_word = [[] for _ in words]
    for start, end in zip(grams.starts, grams.ends):
        letters = (
            chr(code) if code <= 0x10FFFF else "_"
            for code in spellings.letters[start:end]
        )
        grams_by_word[spellings.word_at[start]].append("".join(letters))
    return grams_by_word


@pytest.mark.parametrize(
    ("shard_words", "crowded"), [(10_000, False), (40, False), (1, True)]
)
def test_groups_match_brute_force_for_any_shard_size(
    shard_words, crowded, spark, crowded_spark
):
    rng = random.Random(shard_words)
    counts = {
        word: 3 ** rng.randrange(5)
        for word in generate_words(1, 1500, "abé\U0001f600￮", range(1, 10))
    }
    df = make_occurrences_df(crowded_spark if crowded else spark, counts)
    result = group_spelling_variants(
        df, min_length=1, min_count=1, dominance=3, shard_words=shard_words
    )
    assert normalize_rows(result) == normalize_rows(
        correct_spelling_brute_force(counts, dominance=3)
    )


def test_chains_ties_and_thresholds_match_hand_computed_groups(spark):
    counts = {
        "necessary": 2000,
        "necesary": 200,
        "necesery": 20,
        "nesesery": 2,
        "neccessary": 201,
        "necessari": 1,
    }
    counts |= {
        "formats": 30,
        "formate": 30,
        "formatz": 3,
        "format": 900,
        None: 5,
        "": 5,
    }
    assert normalize_rows(
        group_spelling_variants(make_occurrences_df(spark, counts))
    ) == [
        ("formate", None, "formate", 30, 2, None),
        ("formats", None, "formats", 30, 2, None),
        ("formatz", "formate", "formate", 3, 2, 30),
        ("neccessary", None, "neccessary", 201, 1, None),
        ("necesary", "necessary", "necessary", 200, 2, 2000),
        ("necesery", "necesary", "necessary", 20, 2, 200),
        ("necessary", None, "necessary", 2000, 2, None),
        ("nesesery", "necesery", "necessary", 2, 1, 20),
    ]


def test_long_correction_chain_resolves_to_root(spark):
    counts = {"a" * (7 + step): 2 ** (1 + step) for step in range(10)}
    result = group_spelling_variants(make_occurrences_df(spark, counts), dominance=2)
    assert normalize_rows(result) == normalize_rows(
        correct_spelling_brute_force(counts, dominance=2)
    )


def test_dictionary_holds_frequent_grams_and_grams_extend_until_rare(spark):
    words = generate_words(2, 400, "abcdefg", range(5, 12))
    frequent = find_frequent_grams(
        make_word_counts_df(spark, dict.fromkeys(words, 1)).repartition(3), share=0.01
    )
    padded = ["_" * LONGEST_GRAM + word + "_" * LONGEST_GRAM for word in words]
    suffixes_by_word = [
        [text[pos:] for pos in range(len(text) - LONGEST_GRAM)] for text in padded
    ]
    lengths = range(SHORTEST_GRAM, LONGEST_GRAM)
    counts = Counter(
        suffix[:length]
        for suffixes in suffixes_by_word
        for suffix in suffixes
        for length in lengths
    )
    expected_frequent = {
        gram
        for gram, count in counts.items()
        if count > 0.01 * sum(map(len, suffixes_by_word))
    }

    def get_expected_grams(suffixes: list[str]) -> list[str]:
        grams = [
            next(
                (s[:n] for n in lengths if s[:n] not in expected_frequent),
                s[:LONGEST_GRAM],
            )
            for s in suffixes
        ]
        return [
            gram
            for gram in grams
            if len(gram) == SHORTEST_GRAM or gram[1:] in expected_frequent
        ]

    actual = get_ngrams(words, frequent)
    assert len(frequent) == len(expected_frequent) and actual == [
        get_expected_grams(s) for s in suffixes_by_word
    ]
    assert {len(gram) for word_grams in actual for gram in word_grams} == {
        *lengths,
        LONGEST_GRAM,
    }


def test_grams_lost_to_single_edit_do_not_exceed_bound(spark):
    words = generate_words(3, 150, "abcdefg", range(2, 12))
    frequent = find_frequent_grams(
        make_word_counts_df(spark, dict.fromkeys(words, 1)), share=0.01
    )
    bounds = set()
    for word in words:
        grams = Spellings.of(pa.array([word])).grams(frequent)
        for pos in range(len(word) + 1):
            edited = [
                word[:pos] + char + word[pos + n_deleted :]
                for char in ("", *"abg")
                for n_deleted in (0, 1)
            ]
            original_grams, *edited_gram_sets = map(
                set, get_ngrams([word, *edited], frequent)
            )
            (bound,) = grams.most_affected(np.array([pos]), np.array([pos + 1]))
            assert (
                max(
                    len(original_grams - edited_grams)
                    for edited_grams in edited_gram_sets
                )
                <= bound
            )
            bounds.add(bound)
    assert len(bounds) > 2


def test_merging_posting_lists_prunes_candidates_without_losing_matches(spark):
    words = generate_words(4, 1200, "abcdefgh", range(12, 13))
    grams = Spellings.of(pa.array(words)).grams(
        find_frequent_grams(
            make_word_counts_df(spark, dict.fromkeys(words, 1)), share=0.002
        )
    )
    zeros = np.zeros(len(words), np.int64)
    chunks = GramIndex(grams, zeros).candidates(
        np.arange(len(words)), grams.most_affected(zeros, zeros + 13)
    )
    candidates = {
        (words[a], words[b])
        for left_ids, right_ids in chunks
        for a, b in zip(left_ids, right_ids)
    }
    one_edit_pairs = {
        pair for pair in combinations(words, 2) if is_one_edit_apart(*pair)
    }
    assert (
        one_edit_pairs
        and one_edit_pairs <= candidates
        and len(candidates) < len(words) ** 2 / 1000
    )


def test_shard_size_is_bounded_for_words_with_common_prefix(spark):
    words_df = make_word_counts_df(
        spark, {"commonstem" + "".join(end): 1 for end in product("abcdefgh", repeat=4)}
    )
    shard_sizes_df = _assign_shards(words_df, 100).groupBy("shard").count()
    assert shard_sizes_df.agg({"count": "max"}).first()[0] <= 100
    assert find_one_edit_pairs(words_df, 100).count() == 8**4 * 4 * 7 // 2


def test_extracts_whole_words_and_lowercases_only_ascii(spark):
    docs = documents(
        spark, ["ÉCOLIERS short, Straße×Weg naïveté2theatre œuvres", *EDGE_CASE_TEXTS]
    )
    assert collect_rows(extract_words(docs)) == [
        (0, "Écoliers"),
        (0, "straße×weg"),
        (0, "naïveté"),
        (0, "theatre"),
    ]


def test_handles_very_long_words_duplicate_rows_and_column_collisions(spark):
    long_word = "ab" * 100_000
    words = [
        long_word,
        long_word[:150_000] + "z" + long_word[150_000:],
        "y" + long_word[1:-1] + "y",
    ]
    docs = documents(spark, [" ".join(words)] * 2 + EDGE_CASE_TEXTS).selectExpr(
        "bigint(NULL) AS doc_id", "text", "1 AS word", "2 AS run"
    )
    result = group_spelling_variants(
        extract_words(docs).selectExpr("*", "0 AS n", "0 AS form", "0 AS shard")
    )
    assert normalize_rows(result) == normalize_rows(
        (word, None, word, 2, n_near, None) for word, n_near in zip(words, [1, 1, 0])
    )


def test_empty_input_returns_no_rows_and_invalid_dominance_raises(spark):
    result = group_spelling_variants(extract_words(documents(spark, [])))
    assert result.isEmpty() and result.columns == [
        "word",
        "form",
        "root",
        "n",
        "n_near",
        "form_n",
    ]
    with pytest.raises(ValueError, match="dominance"):
        group_spelling_variants(result, dominance=1)


def test_rebatch_splits_only_at_key_boundaries():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [2], [], [2, 2], [3], [3, 4])
    ]
    assert [
        batch["key"].to_pylist() for batch in rebatch_by_key(iter(batches), "key")
    ] == [[1], [2] * 4, [3, 3], [4]]
