import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from peerloom.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from tests.llm.support import in_order, get_physical_plan

SCHEMA = "doc_id long, text string, source string"


def test_removes_boilerplate_from_edge_case_rows(spark):
    rows = [
        (1, "menu\nown\n\nours\nours", "a", "own\n\nours\nours", 5, 1),
        (2, "  menu\r\nours\n", "b", "ours\n", 3, 1),
        (3, "menu", "", "", 1, 1),
        (3, "menu", "", "", 1, 1),
        (3, "x\nmenu", "", "x", 2, 1),
        (None, "ours\nMenu\nmenu", None, "ours\nMenu", 3, 1),
        (5, None, "c", None, 0, 0),
        (6, "", "d", "", 0, 0),
    ]
    docs_df = spark.createDataFrame([row[:3] for row in rows], SCHEMA)
    cleaned_df = remove_boilerplate(
        docs_df.withColumns({name: lit(7) for name in ["line", "_gone0", "n_lines"]}), 3
    )
    actual = cleaned_df.select(
        "doc_id", "text", "n_lines", "n_removed_lines", "line", "_gone0"
    ).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(
        ((row[0], *row[3:], 7, 7) for row in rows), key=str
    )
    assert "Python" not in get_physical_plan(cleaned_df)


def test_keep_first_preserves_lines_in_first_document(spark):
    docs_df = spark.createDataFrame(
        [(n, "story\nmore", f"site{n}") for n in range(5)], SCHEMA
    )
    assert [
        row.text for row in in_order(remove_boilerplate(docs_df, keep_first=True))
    ] == ["story\nmore", "", "", "", ""]


@pytest.mark.parametrize(("min_sites", "sketch_bits"), [(5, 12), (60, 12), (60, 5)])
def test_removal_matches_exact_counts_even_with_low_precision_sketches(
    min_sites, sketch_bits, crowded_spark
):
    rng = random.Random(min_sites)
    lines_by_doc = [
        ["everywhere", *(f"line {int(rng.expovariate(1 / 40))}" for _ in range(9))]
        for _ in range(900)
    ]
    rows = [
        (n, "\n".join(doc_lines), f"site{max(0, rng.randint(-100, 200))}")
        for n, doc_lines in enumerate(lines_by_doc)
    ]
    sites_by_line = defaultdict(set)
    for doc_lines, (_, _, site) in zip(lines_by_doc, rows):
        for line in doc_lines:
            sites_by_line[line].add(site)
    actual = in_order(
        remove_boilerplate(
            crowded_spark.createDataFrame(rows, SCHEMA),
            min_sites,
            sketch_bits=sketch_bits,
        )
    )
    assert [row.text for row in actual] == [
        "\n".join(x for x in doc_lines if len(sites_by_line[x]) < min_sites)
        for doc_lines in lines_by_doc
    ]


def test_only_lines_near_the_threshold_are_counted_exactly(spark):
    rows = [
        (
            n,
            "\n".join(f"on {n_sites}" for n_sites in (1, 4, 5, 30) if n < n_sites),
            str(n),
        )
        for n in range(30)
    ]
    lines_df = find_boilerplate_lines(spark.createDataFrame(rows, SCHEMA))
    actual = [
        (row.estimated_sites, row.exact_sites)
        for row in in_order(lines_df, "estimated_sites")
    ]
    assert actual == [(5, 5), (30, None)]


def test_handles_very_long_text_and_empty_table(spark):
    long_text = "\n".join(f"own {n}\nmenu" for n in range(100_000))
    docs_df = spark.createDataFrame([(0, long_text, "a"), (1, "menu", "b")], SCHEMA)
    assert in_order(remove_boilerplate(docs_df, 2))[0].text == long_text.replace(
        "\nmenu", ""
    )
    assert remove_boilerplate(spark.createDataFrame([], SCHEMA)).collect() == []


def test_spare_copies_keeps_near_duplicate_content_and_removes_boilerplate(spark):
    story = [
        "The first long paragraph of a story that many sites carry.",
        "Its second paragraph, nearly as long.",
    ]
    near_duplicates = ["\n".join([*story, f"Edit {i}"]) for i in range(5)]
    unique_texts = [
        f"Another text, number {i}, with a line of its own." for i in range(5)
    ]
    rows = [
        (n, f"{text}\nShare this page", f"site{n}")
        for n, text in enumerate(near_duplicates + unique_texts)
    ]
    docs_df = spark.createDataFrame(
        rows + rows[-1:] * 9, "doc_id long, text string, source string"
    )
    assert [
        row.text
        for row in in_order(remove_boilerplate(docs_df, spare_copies=True).distinct())
    ] == near_duplicates + unique_texts
