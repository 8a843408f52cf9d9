import math
import random
import re
from collections import Counter, defaultdict
from statistics import median_low

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from peerloom.llm import jobs
from peerloom.llm.language_references import DEFAULT_CLASS_SHARES
from peerloom.llm.quality_rules import (
    fit_references,
    jensen_shannon_distance,
    evaluate_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    documents,
    in_order,
    get_physical_plan,
    generate_prose,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_counts(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    ]


def generate_keyword_list(rng, n_words=500):
    return " ".join(
        word for word in generate_prose(rng, n_words).split() if len(word) > 5
    )


def classify_brute_force(rows):
    """Yield the minimum character distance, minimum word distance and verdict for each (ASCII text, language) row."""
    patterns = ["[a-z]", "[A-Z]", "[0-9]+", r"\s", "[.,]", "[$!]", "\0"]
    class_counts = [
        np.array([len(re.findall(pattern, text)) for pattern in patterns])
        for text, _ in rows
    ]
    word_counts = [
        Counter(word.strip(".,!$").lower() for word in text.split()) for text, _ in rows
    ]
    class_prior = np.array(list(DEFAULT_CLASS_SHARES.values()))
    ids_by_lang = defaultdict(list)
    medians = {}
    word_weights = defaultdict(Counter)
    for n, (text, lang) in enumerate(rows):
        if not compute_expected_counts(text)[-1]:
            ids_by_lang[lang].append(n)
            word_weights[lang] += {
                word: count * (10**6 // word_counts[n].total())
                for word, count in word_counts[n].items()
            }
    for lang, ids in ids_by_lang.items():
        quantized_shares = np.rint(
            [1000 * class_counts[n] / class_counts[n].sum() for n in ids]
            + [1000 * class_prior] * 5
        )
        medians[lang] = (
            np.array(list(map(median_low, quantized_shares.T))) * len(ids) / 1000
        )
    top_words = {
        lang: sorted(weights, key=lambda word: (-weights[word], word))[:250]
        for lang, weights in word_weights.items()
    }
    share_sums = {
        lang: np.pad([word_weights[lang][w] / 10**6 for w in top], (0, 250 - len(top)))
        for lang, top in top_words.items()
    }

    def apply_shrinkage(totals, lang, prior):
        pooled = (sum(totals.values()) + 5 * prior) / (
            sum(map(len, ids_by_lang.values())) + 5
        )
        return (totals[lang] + 5 * pooled) / (len(ids_by_lang[lang]) + 5)

    def js_distance(left, right):
        pairs = list(zip(np.divide(left, sum(left)), np.divide(right, sum(right))))
        return math.sqrt(
            sum(p * math.log2(2 * p / sum(pair)) for pair in pairs for p in pair if p)
            / 2
        )

    for (text, doc_lang), doc_classes, doc_words in zip(
        rows, class_counts, word_counts
    ):
        char_distances = []
        word_distances = []
        matches_reference = False
        tolerance = 1 / (4 * math.log(2) * doc_words.total())
        for lang in ids_by_lang:
            char_distances.append(
                js_distance(doc_classes, apply_shrinkage(medians, lang, class_prior))
            )
            shares = zip(
                top_words[lang],
                apply_shrinkage(share_sums, lang, 0.07 / np.arange(1, 251)),
            )
            counts, shares = zip(
                *[(doc_words[word], share) for word, share in shares if share >= 0.004]
            )
            word_distances.append(
                js_distance(
                    [*counts, doc_words.total() - sum(counts)],
                    [*shares, 1 - sum(shares)],
                )
            )
            within_threshold = (
                word_distances[-1] ** 2 <= 0.22**2 + len(shares) * tolerance
            )
            matches_reference |= within_threshold and (
                lang == doc_lang or sum(counts) >= 0.1 * doc_words.total()
            )
        passed = (
            not compute_expected_counts(text)[-1]
            and matches_reference
            and min(char_distances) ** 2 <= 0.18**2 + 6 * tolerance
        )
        yield pytest.approx(min(char_distances)), pytest.approx(
            min(word_distances)
        ), passed


def corpus(spark, extra_rows):
    rng = random.Random(1)
    clean_rows = [
        (generate_prose(rng, rng.choice([50, 80, 400]), lang), lang)
        for lang in ["en", "de"] * 40
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(extra_rows + clean_rows)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_counts_match_reference_implementation(spark):
    rng = random.Random(2)
    fragments = ["a", "b", "é", "#", "<|", " ", " ", "\n", "\n", "\r", "\t", "\xa0"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 400_000),
        *("".join(rng.choices(fragments, k=n)) for n in range(300)),
    ]
    actual = in_order(evaluate_quality(documents(spark, texts)).drop("text"))
    assert [[row[name] for name in COUNT_COLUMNS] for row in actual] == [
        compute_expected_counts(text) for text in texts
    ]
    assert not any(row.kept and row.base_failed for row in actual)


def test_rejects_low_quality_text_with_expected_reason_and_keeps_clean_text(spark):
    rng = random.Random(3)
    words = generate_prose(rng, 300).split()
    # Synthetic text, deliberately corrupted.
    cases = [
        (" ".join(words).upper(), "en", "odd_characters"),
        ("$$$ ".join(words), "en", "odd_characters"),
        (" ".join(word for word in words if len(word) > 5), "en", "odd_words"),
        (" ".join(words[:30] * 3), "en", "repetitive"),
        ("$$$ ".join(words[:49]), "en", "too_short"),
        (None, None, "too_short"),
        (
            f"{generate_prose(rng, 60)} 0123456789012345678901234567890123456789 9876543210987654",
            "en",
            None,
        ),
        (generate_prose(rng, 300, "de"), "en", None),
        (generate_prose(rng, 300, "de"), None, None),
        (generate_keyword_list(rng, 900), "fi", "odd_words"),
        (generate_prose(rng, 300).replace("e", "y").replace("o", "ä"), "et", None),
        ("$$$ ".join(words), "fi", "odd_characters"),
    ]
    actual = in_order(evaluate_quality(corpus(spark, [case[:2] for case in cases])))
    assert [row.reason for row in actual] == [case[2] for case in cases] + [None] * 80
    assert [row.kept for row in actual] == [row.reason is None for row in actual]
    assert actual[7].nearest_lang == "de"


def test_reference_without_common_words_accepts_only_same_language_documents(spark):
    rng = random.Random(5)
    keywords = [generate_keyword_list(rng) for _ in range(21)]
    actual = in_order(
        evaluate_quality(corpus(spark, list(zip(keywords, ["en", *["fi"] * 20]))))
    )
    assert [row.reason for row in actual] == ["odd_words"] + [None] * 100
    assert actual[0].langs_in_reach == ["fi"]


@pytest.mark.parametrize("reference_bytes", [1 << 20, 700])
def test_distances_and_verdicts_match_brute_force_with_and_without_reference_batching(
    reference_bytes, spark
):
    rng = random.Random(6)

    def generate_corrupted_text(corruption_rate: float) -> str:
        # Synthetic text, deliberately corrupted to fall on both sides of the thresholds.
        corrupt = rng.choice(
            [
                str.upper,
                "{}$$!".format,
                lambda word: word + rng.choice(words) * (len(word) < 6),
            ]
        )
        words = generate_prose(
            rng, rng.choice([40, 60, 300]), rng.choice(["en", "de"])
        ).split()
        return " ".join(
            corrupt(word) if rng.random() < corruption_rate else word for word in words
        )

    docs = corpus(
        spark,
        [
            (
                generate_corrupted_text(n / 89),
                rng.choice(["en"] * 9 + ["de"] * 9 + ["fi", None]),
            )
            for n in range(90)
        ],
    )
    actual = in_order(evaluate_quality(docs, reference_bytes=reference_bytes))
    expected = list(classify_brute_force([(row.text, row.lang) for row in actual]))
    assert [
        (row.char_distance, row.word_distance, row.kept) for row in actual
    ] == expected
    assert {row.reason for row in actual} == {
        None,
        "too_short",
        "odd_characters",
        "odd_words",
    }


@pytest.mark.parametrize("clean", [0, 1, 8, 9])
def test_rejects_corrupted_text_and_keeps_clean_text_regardless_of_table_size(
    clean, spark
):
    rng = random.Random(7)
    # Synthetic text, deliberately corrupted.
    texts = [
        generate_prose(rng, 200).upper().replace(" ", "$$$ "),
        *(generate_prose(rng, 200) for _ in range(clean)),
    ]
    assert [
        row.kept for row in in_order(evaluate_quality(documents(spark, texts)))
    ] == [False] + [True] * clean


def test_rejects_keyword_list_across_hundreds_of_languages(spark):
    rng = random.Random(8)
    docs = documents(
        spark,
        [generate_keyword_list(rng), *(generate_prose(rng, 100) for _ in range(4))],
    )
    evaluated = evaluate_quality(
        docs.selectExpr("*", "explode(sequence(1, 300)) AS lang")
    )
    assert sorted(
        map(tuple, evaluated.groupBy("doc_id", "kept").count().collect())
    ) == [(n, n > 0, 300) for n in range(5)]


def test_references_are_independent_of_partitioning(spark):
    docs = corpus(spark, [])
    references = fit_references(docs.coalesce(1))
    assert in_order(references, "lang") == in_order(
        fit_references(docs.repartition(5)), "lang"
    )
    assert [(row.lang, row.words[0]) for row in in_order(references, "lang")] == [
        ("de", "der"),
        ("en", "the"),
    ]
    assert "Exchange" not in get_physical_plan(evaluate_quality(docs, references))


def test_jensen_shannon_distance_matches_definition():
    distances = jensen_shannon_distance(
        np.array([[3, 3, 0], [0, 0, 9], [4, 0, 0], [0, 0, 0]]), np.array([0.5, 0.5, 0])
    )
    expected = math.sqrt(
        (
            math.log2(1 / 0.75)
            + 0.5 * math.log2(0.5 / 0.75)
            + 0.5 * math.log2(0.5 / 0.25)
        )
        / 2
    )
    assert distances.tolist() == pytest.approx([0, 1, expected, 1])


def test_handles_duplicate_rows_column_name_collisions_and_empty_table(spark):
    docs = documents(spark, [generate_prose(random.Random(4), 60)]).withColumns(
        {"kept": lit("x"), "N_WORDS": lit("y")}
    )
    assert [
        (row.n_words, row.kept) for row in evaluate_quality(docs.union(docs)).collect()
    ] == [(60, True)] * 2
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_verdicts_match_sample_corpus_labels(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    evaluated = jobs.quality_verdicts(spark, input_dir).join(
        jobs.read_table(spark, input_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        evaluated.where("NOT base_failed")
        .groupBy("quality")
        .agg(expr("avg(int(kept))"))
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1
