import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from peerloom.llm import jobs
from peerloom.llm.bm25 import BlockMaxIndex, build_bm25_postings
from peerloom.llm.decontamination import find_leaks, split_items
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    in_order,
    get_physical_plan,
    generate_prose,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"


def find_leak_brute_force(
    text: list[str], question: list[str], answer: list[str]
) -> tuple | None:
    """Scan every window of the text and return the leak's kind, overlaps and first word index, or None."""
    words = question + answer
    item_trigrams = list(zip(words, words[1:], words[2:]))
    text_trigrams = list(zip(text, text[1:], text[2:]))
    item_trigram_set = set(item_trigrams)
    for kind, size in [
        ("question_and_answer", len(words)),
        ("question", len(question)),
        ("excerpt", len(words)),
    ]:
        candidates = []
        for start in (
            pos for pos, term in enumerate(text_trigrams) if term in item_trigram_set
        ):
            window = set(text_trigrams[start : start + 2 * size - 2])
            shared = {pos for pos, term in enumerate(item_trigrams) if term in window}
            matched = {pos + offset for pos in shared for offset in range(3)}
            n_question_matches = sum(pos < len(question) for pos in matched)
            overlaps = [
                n_question_matches / len(question),
                (len(matched) - n_question_matches) / len(answer),
            ]
            if kind == "excerpt":
                has_run = any(shared.issuperset(range(pos, pos + 11)) for pos in shared)
                is_leak = has_run or len(matched) >= max(13, len(words) / 2)
            else:
                is_leak = overlaps[0] >= 0.7 and (
                    n_question_matches >= 10
                    if kind == "question"
                    else overlaps[1] >= 0.7
                )
            candidates += [(-len(shared), start, overlaps)] * is_leak
        if candidates:
            return kind, *min(candidates)[2], min(candidates)[1]
    return None


def find_leak_kinds(spark, texts: list[str], items: list[tuple]) -> list[list[tuple]]:
    flagged_df = find_leaks(
        documents(spark, texts), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    return [
        [(leak.item_id, leak.kind) for leak in row.leaks]
        for row in in_order(flagged_df)
    ]


@pytest.mark.parametrize(
    ("block_size", "threshold"), [(1, 0.3), (4, 0.6), (4, 1.5), (32, 0.01)]
)
def test_block_max_search_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    weights = rng.random((40, 300)) ** 4 * (
        rng.random((40, 300)) < np.geomspace(0.9, 0.02, 40)[:, None]
    )
    terms, items = np.nonzero(weights)
    index = BlockMaxIndex(terms, items, weights[terms, items], block_size)
    queries = [
        rng.choice(np.unique(terms), length, replace=False) for length in range(30)
    ]
    scores = np.array([weights[query].sum(axis=0) for query in queries])
    expected = {
        (query, item): scores[query, item]
        for query, item in zip(*np.nonzero(scores >= threshold))
    }
    *hits, hit_scores = index.search(
        np.repeat(range(30), range(30)), index.lists_of(np.hstack(queries)), threshold
    )
    assert len(hit_scores) == len(expected) and dict(
        zip(zip(*hits), hit_scores)
    ) == pytest.approx(expected)


def test_weights_are_bm25_scores_normalized_per_item(spark):
    items = [[1, 1, 2], [2, 3, 4, 5, 5, 5], [2]]
    doc_freq = Counter(term for terms in items for term in set(terms))
    expected = {}
    for item, terms in enumerate(items):
        length_norm = 1.2 * (0.25 + 0.75 * len(terms) / (10 / 3))
        scores = {
            t: math.log(4 / (doc_freq[t] + 0.5)) * n * 2.2 / (n + length_norm)
            for t, n in Counter(terms).items()
        }
        expected |= {
            (term, item): score / sum(scores.values()) for term, score in scores.items()
        }
    postings_df = build_bm25_postings(
        spark.createDataFrame(list(enumerate(items)), "item long, terms array<long>")
    )
    assert {
        (row.term, row.item): row.weight for row in postings_df.collect()
    } == pytest.approx(expected)


@pytest.mark.parametrize("terms_per_index", [100_000, 200])
def test_detects_leaks_regardless_of_position_and_formatting(terms_per_index, spark):
    rng = random.Random(1)
    items = [
        (n, generate_prose(rng, 40) + " Größe", generate_prose(rng, 8))
        for n in range(12)
    ]
    words = [f"{question} {answer}".split() for _, question, answer in items]
    cases = [
        (
            f"{generate_prose(rng, 300_000)} {' '.join(words[0])}",
            [(0, "question_and_answer")],
        ),
        ("Q:“" + "\n".join(words[1]).upper() + "”", [(1, "question_and_answer")]),
        (
            " ".join(
                "other" if n % 12 == 5 else word for n, word in enumerate(words[2])
            ),
            [(2, "question_and_answer")],
        ),
        (f"{items[3][1]} {generate_prose(rng, 50)}", [(3, "question")]),
        (f"{generate_prose(rng, 50)} {' '.join(words[4][10:24])}", [(4, "excerpt")]),
        (
            " ".join(words[6] + words[5] + words[6]),
            [(5, "question_and_answer"), (6, "question_and_answer")],
        ),
        (f"{generate_prose(rng, 50)} {' '.join(words[7][3:12])}", []),
        (" ".join(sorted(words[8])), []),
        (items[9][2], []),
        *((text, []) for text in EDGE_CASE_TEXTS),
        *(
            (
                f"{'x ' * n}{' '.join(words[10])} {'y ' * 200}",
                [(10, "question_and_answer")],
            )
            for n in range(140)
        ),
    ]
    docs_df = documents(spark, [text for text, _ in cases])
    actual = in_order(
        find_leaks(
            docs_df,
            spark.createDataFrame(items, ITEMS_SCHEMA),
            terms_per_index=terms_per_index,
        ).drop("text")
    )
    assert [[(leak.item_id, leak.kind) for leak in row.leaks] for row in actual] == [
        leaks for _, leaks in cases
    ]
    assert [row.contaminated for row in actual] == [bool(leaks) for _, leaks in cases]
    assert {row.leaks[0].score for row in actual[-140:]} == {1.0}


@pytest.mark.parametrize("terms_per_index", [100_000, 1_500])
def test_leaks_match_brute_force_for_items_of_any_length(terms_per_index, spark):
    rng = random.Random(2)

    def generate_words(count: int) -> list[str]:
        return [f"w{rng.randrange(60)}" for _ in range(count)]

    def sample_noisy_excerpt(words: list[str]) -> list[str]:
        start = rng.choice([0, 0, rng.randrange(len(words))])
        excerpt = words[start : start + rng.choice([9, 12, 13, 30, 200])]
        noise_rate = rng.choice([0, 0, 0.1, 0.2])
        return [
            token
            for word in excerpt
            for token in (
                generate_words(rng.choice([0, 1, 8]))
                if rng.random() < noise_rate
                else [word]
            )
        ]

    sizes = [
        (3, 2),
        (6, 1),
        (10, 5),
        (12, 40),
        (25, 200),
        (33, 1),
        (60, 5),
        (300, 10),
        (11, 1989),
    ]
    items = [
        (generate_words(question_len), generate_words(answer_len))
        for question_len, answer_len in sizes
    ] + [(["w1", "w2"] * 9, ["w1"] * 4)]
    texts = [
        [
            word
            for item in rng.choices(items, k=3)
            for word in generate_words(rng.randrange(90))
            + sample_noisy_excerpt(item[0] + item[1])
        ]
        for _ in range(120)
    ]
    items_df = spark.createDataFrame(
        [(n, *map(" ".join, item)) for n, item in enumerate(items)], ITEMS_SCHEMA
    )
    flagged_df = find_leaks(
        documents(spark, list(map(" ".join, texts))),
        items_df,
        terms_per_index=terms_per_index,
    )
    actual = [
        [(*leak[:2], *leak[3:]) for leak in row.leaks] for row in in_order(flagged_df)
    ]
    assert actual == [
        [
            (n, *leak)
            for n, item in enumerate(items)
            if (leak := find_leak_brute_force(t, *item))
        ]
        for t in texts
    ]
    assert len({leak[1] for leaks in actual for leak in leaks}) == 3


def test_detects_small_part_of_long_item_and_ignores_scattered_fragments(spark):
    rng = random.Random(3)
    sizes = [(25, 200), (300, 10), (15, 3)]
    items = [
        (n, generate_prose(rng, question_len), generate_prose(rng, answer_len))
        for n, (question_len, answer_len) in enumerate(sizes)
    ]
    short_item_words = " ".join(items[2][1:]).split()
    texts = [
        f"{generate_prose(rng, 80)} {items[0][1]} {generate_prose(rng, 80)}",
        f"{generate_prose(rng, 80)} {' '.join(items[1][1].split()[100:140])}",
        " ".join(
            f"{' '.join(short_item_words[start : start + 3])} {generate_prose(rng, 300)}"
            for start in range(0, 18, 3)
        ),
    ]
    for unrelated_items in (
        [],
        [(3, generate_prose(rng, 1990), generate_prose(rng, 10))],
    ):
        assert find_leak_kinds(spark, texts, items + unrelated_items) == [
            [(0, "question")],
            [(1, "excerpt")],
            [],
        ]


def test_handles_items_without_spaces_and_very_short_items(spark):
    gene = "".join(random.Random(4).choices("ACGT", k=200))
    items = [
        (0, "一个数的三倍加上五等于二十，这个数是多少？", "这个数是五。"),
        (1, gene, None),
        (2, "Capital?", "Paris"),
    ]
    texts = [
        items[0][1] + items[0][2],
        f"今天的练习题如下：{items[0][1]}\n答：{items[0][2]}请大家完成",
        "这个数是多少？没有人知道。",
        f"The gene {gene} was read.",
        "capital: PARIS",
        "The capital Paris is large.",
    ]
    leaks = [[(item_id, "question_and_answer")] for item_id in range(3)]
    assert find_leak_kinds(spark, texts, items) == [
        leaks[0],
        leaks[0],
        [],
        leaks[1],
        leaks[2],
        [],
    ]


def test_reports_first_window_on_tie(spark):
    docs_df = documents(
        spark, [f"{'x ' * 70}one two three four {'y ' * 500}one two three four"]
    )
    (leak,) = (
        find_leaks(
            docs_df, spark.createDataFrame([(1, "one two three", "four")], ITEMS_SCHEMA)
        )
        .first()
        .leaks
    )
    assert (leak.first_word, leak.score) == (70, 1.0)


def test_handles_edge_case_items_duplicate_rows_and_column_name_collisions(spark):
    items = [
        (1, "one two three", None),
        (1, "one two three", None),
        (None, None, "do re mi"),
        (2, "hi", ""),
        (3, None, None),
    ]
    docs_df = documents(spark, ["hi, one two three: do re mi"]).withColumn(
        "leaks", lit(1)
    )
    flagged_df = find_leaks(
        docs_df.union(docs_df), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    actual = [
        [
            (leak.item_id, leak.question_overlap, leak.answer_overlap)
            for leak in row.leaks
        ]
        for row in flagged_df.collect()
    ]
    assert actual == [[(None, None, 1.0), (1, 1.0, None)]] * 2
    assert "Exchange" not in get_physical_plan(flagged_df)


def test_handles_empty_tables(spark):
    assert (
        not find_leaks(
            documents(spark, ["a b c"]), spark.createDataFrame([], ITEMS_SCHEMA)
        )
        .first()
        .contaminated
    )
    assert (
        find_leaks(
            documents(spark, []), spark.createDataFrame([(1, "a b", "c")], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_splits_items_into_question_and_answer(spark):
    parts = [
        ("Why? Say. Answer:", " So. Yes."),
        ("Look. Why?", " So. Yes."),
        ("One. Two.", "\nThree."),
        ("Alone.", ""),
    ]
    texts = [*map("".join, parts), None]
    split_df = split_items(
        spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    )
    assert [tuple(row[1:]) for row in in_order(split_df, "item_id")] == [
        *parts,
        (None, None),
    ]


def test_sample_corpus_leaks_match_verbatim_occurrences(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    docs, items = (
        jobs.read_table(spark, input_dir, name).collect()
        for name in ["documents", "benchmark"]
    )
    expected = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text.upper() in doc.text.upper()
    }
    assert (
        {
            (row.doc_id, row.item_id)
            for row in jobs.benchmark_leaks(spark, input_dir).collect()
        }
        == expected
        != set()
    )
