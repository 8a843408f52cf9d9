import random
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from peerloom.llm import near_duplicates
from peerloom.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicate_links,
)
from peerloom.llm.selection import (
    BROADCAST_KEYS,
    bounded_sample,
    having_key,
    lacking_key,
)
from peerloom.llm.signature_tree import SignatureSearch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    documents,
    in_order,
    generate_prose,
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, length=5):
    words = WORD_PATTERN.findall((text or "").translate(_LOWER))
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    }


def components(sets, percent=80):
    """Label each set with the lowest index in its connected component, using all-pairs Jaccard similarity."""
    labels = list(range(len(sets)))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if (
            a
            and b
            and labels[i] != labels[j]
            and 100 * len(a & b) >= percent * len(a | b)
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"w{rng.randrange(30)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def generate_near_duplicates(seed):
    """Generate chains of edited copies around the similarity threshold, plus documents that only share a passage."""
    rng = random.Random(seed)
    texts = []
    for length, n_copies in [(12, 6), (30, 12), (90, 70), (160, 40), (400, 8), (60, 1)]:
        cluster = [generate_prose(rng, length)]
        for _ in range(n_copies):
            cluster.append(
                apply_random_edits(rng, rng.choice(cluster), rng.randint(0, 4))
            )
        texts += cluster
    passage = generate_prose(rng, 100)
    texts += [f"{passage} {generate_prose(rng, rng.randint(5, 40))}" for _ in range(30)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One Two",
        "one  two",
        "one two three",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("seed", "length", "percent", "block_weight"),
    [
        (1, 5, 80, 250_000),
        (2, 5, 80, 5_000),
        (3, 3, 50, 9_000),
        (4, 1, 90, 20_000),
        (5, 5, 100, 250_000),
    ],
)
def test_groups_match_brute_force(seed, length, percent, block_weight, spark):
    texts = generate_near_duplicates(seed)
    sets = [shingles(text, length) for text in texts]
    actual = in_order(
        near_duplicate_groups(
            documents(spark, texts), length, percent / 100, block_weight
        )
    )
    assert [row.n_shingles for row in actual] == [len(s) for s in sets]
    assert [row.component_id for row in actual] == components(sets, percent)


@pytest.mark.parametrize(
    ("seed", "length", "percent", "block_weight"),
    [(8, 5, 80, 250_000), (9, 3, 50, 5_000)],
)
def test_links_match_brute_force(seed, length, percent, block_weight, spark):
    texts = generate_near_duplicates(seed)
    sets = [shingles(text, length) for text in texts]
    distinct_sets = [
        (doc_id, s) for doc_id, s in enumerate(sets) if s and sets.index(s) == doc_id
    ]
    exact_links = [
        (sets.index(s), n, len(s), 1.0)
        for n, s in enumerate(sets)
        if s and sets.index(s) < n
    ]
    near_links = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(distinct_sets, 2)
        if 100 * len(a & b) >= percent * len(a | b)
    ]
    docs = documents(spark, texts)
    dirty_docs = (
        docs.union(docs.limit(40))
        .union(docs.selectExpr("NULL", "text"))
        .withColumn("similarity", lit("mine"))
    )
    actual = near_duplicate_links(dirty_docs, length, percent / 100, block_weight)
    assert (
        exact_links
        and near_links
        and sorted(map(tuple, actual.collect())) == sorted(exact_links + near_links)
    )


def test_salting_hot_keys_preserves_groups(crowded_spark):
    texts = (
        generate_near_duplicates(6) + ["the very same words in every single copy"] * 80
    )
    actual = in_order(
        near_duplicate_groups(documents(crowded_spark, texts), block_weight=20_000)
    )
    assert [row.component_id for row in actual] == components(
        [shingles(text) for text in texts]
    )


@pytest.mark.parametrize(
    "shape", ["one long passage", "copies that link only with their original"]
)
def test_large_cluster_avoids_cross_block_comparisons(shape, spark, monkeypatch):
    rng = random.Random(7)
    row_counts = []
    original_search = near_duplicates._search
    words = generate_prose(rng, 200).split()
    if shape == "one long passage":
        texts = [" ".join([*words, generate_prose(rng, 45)]) for _ in range(3000)]
        n_groups = 3000
    else:
        edit_positions = [[], *(rng.sample(range(200), 4) for _ in range(3000))]
        copies = [
            [f"new{n}" if i in edits else word for i, word in enumerate(words)]
            for n, edits in enumerate(edit_positions)
        ]
        texts, n_groups = list(map(" ".join, copies)), 1

    def search_spy(assignments, *args):
        row_counts.append(assignments.count())
        return original_search(assignments, *args)

    monkeypatch.setattr(near_duplicates, "_search", search_spy)
    assert (
        near_duplicate_groups(documents(spark, texts))
        .select("component_id")
        .distinct()
        .count()
        == n_groups
    )
    assert row_counts[0] < 4 * len(texts) and row_counts[1] == 0


def test_templated_texts_are_pruned_by_signature_alone(spark, monkeypatch):
    rng = random.Random(10)
    row_counts = {"signature": 0, "shingles": 0}
    by_tile_pair = near_duplicates._by_tile_pair
    template = " ".join(
        word if pos % 10 else "v{}"
        for pos, word in enumerate(generate_prose(rng, 300).split())
    )
    texts = [template.format(*rng.choices(range(50), k=30)) for _ in range(999)]

    def by_tile_pair_spy(assignments, sets):
        row_counts[sets.columns[-1]] += assignments.count()
        return by_tile_pair(assignments, sets)

    monkeypatch.setattr(near_duplicates, "_by_tile_pair", by_tile_pair_spy)
    actual = in_order(
        near_duplicate_groups(documents(spark, [*texts, f"{texts[5]} again"]))
    )
    assert [row.component_id for row in actual] == [*range(999), 5]
    assert row_counts["shingles"] <= 4 and row_counts["signature"] < 12 * len(actual)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(150_000)]
    short = [f"s{i}" for i in range(104)]
    texts = [
        short,
        short[:84],
        short[21:],
        words,
        words[:120_004],
        words[:100_000] + short * 500,
    ]
    actual = in_order(
        near_duplicate_groups(documents(spark, [" ".join(text) for text in texts]))
    )
    assert [row.n_shingles for row in actual] == [
        100,
        80,
        79,
        149_996,
        120_000,
        100_104,
    ]
    assert [row.component_id for row in actual] == [0, 0, 2, 3, 3, 3]


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    rows = [
        (None, "a b c"),
        (4, "A b c"),
        (4, "A b c"),
        (7, "a b c"),
        (7, "other"),
        (8, None),
        (9, ""),
        (None, "z"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {name: lit("mine") for name in ["set_id", "label", "n_shingles", "_key0"]}
    )
    actual = [
        (row.doc_id, row.component_id) for row in near_duplicate_groups(docs).collect()
    ]
    expected = [(None, 4), (4, 4), (4, 4), (7, 4), (7, 7), (8, 8), (9, 9), (None, None)]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted((tuple(row[:2]) for row in deduplicated.collect()), key=str) == [
        rows[1],
        *rows[4:],
    ]


@pytest.mark.parametrize("join", [near_duplicate_groups, near_duplicate_links])
def test_empty_table_has_no_groups_or_links(join, spark):
    assert join(documents(spark, [])).collect() == []


@pytest.mark.parametrize("bound", [0, 10])
def test_key_filters_match_with_and_without_broadcast(bound, spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_KEYS, bound)
    for key_filter, expected in [
        (having_key, [(0, "a"), (1, "b")]),
        (lacking_key, [(2, "c"), (3, "d")]),
    ]:
        filtered = key_filter(
            documents(session, list("abcd")), col("doc_id") * 2, session.range(3)
        )
        assert [tuple(row) for row in in_order(filtered)] == expected


def test_prefiltering_does_not_change_bounded_sample(spark):
    df, key = spark.range(100_000), xxhash64("id")
    assert bounded_sample(df, key, 50).collect() == df.orderBy(key).limit(50).collect()


def make_reference_search(sets, **options):
    tokens = np.array([token for s in sets for token in sorted(s)])
    search = SignatureSearch(
        tokens,
        np.array([len(s) for s in sets]),
        range(len(sets)),
        Fraction(4, 5),
        **options,
    )
    tree = search.tree(range(len(sets)))
    search.connect(tree, tree)
    return search


@pytest.mark.parametrize("bits", [1, 7, 64, 4096])
def test_narrow_bitmaps_cause_no_false_negatives(bits):
    rng = random.Random(bits)
    sets = [
        set(rng.sample(range(base, base + 30), rng.randint(15, 27)))
        for base in [0, 5, 100] * 40
    ]
    search = make_reference_search(sets, bits=bits)
    groups = [search.group_of(member) for member in range(len(sets))]
    assert [groups.index(group) for group in groups] == components(sets)


def test_near_duplicate_group_needs_one_comparison_per_member():
    sets = [
        set(range(base, base + 100)) | {-member}
        for member, base in enumerate([1, 60, 500] * 200)
    ]
    assert make_reference_search(sets).comparisons == len(sets) - 3
