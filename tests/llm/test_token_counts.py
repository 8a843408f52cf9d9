import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from tokenizers import Tokenizer

from peerloom.llm.token_counts import count_section_tokens, concat_fields
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_prose,
    get_tokenizer_path,
)

RANKS_FILE = "byte_bpe_50k.tiktoken"


def get_reference_token_spans(texts):
    """Yield each text's inclusive token character spans, using Hugging Face tokenizers with the same vocabulary."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for text in texts:
        byte_to_char = [
            pos for pos, char in enumerate(text or "") for _ in char.encode()
        ]
        spans, byte_offset = [], 0
        for token in tokenizer.encode(text or "", add_special_tokens=False).tokens:
            spans.append(
                (byte_to_char[byte_offset], byte_to_char[byte_offset + len(token) - 1])
            )
            byte_offset += len(token)
        yield spans


@pytest.mark.parametrize("rule", ["first", "middle", "last"])
def test_assigns_tokens_to_arbitrary_sections_by_rule(rule, spark):
    rng = random.Random(1)
    texts = [
        f"{generate_prose(rng, 8)} 漢字\U0001f600 é\n\n<|endoftext|> {generate_prose(rng, 8)}"
        for _ in range(30)
    ]
    spans = [
        [(f"s{n}", *sorted(rng.sample(range(len(text) + 1), 2))) for n in range(6)]
        for text in texts
    ]
    schema = "doc_id long, text string, parts array<struct<name: string, start: int, end: int>>"
    df = spark.createDataFrame(list(zip(range(30), texts, spans)), schema)
    actual = (
        count_section_tokens(df, get_tokenizer_path(RANKS_FILE), "parts", rule)
        .orderBy("doc_id", "section")
        .collect()
    )
    expected = []
    for tokens, sections in zip(get_reference_token_spans(texts), spans):
        anchors = [
            {"first": first, "middle": (first + last) // 2, "last": last}[rule]
            for first, last in tokens
        ]
        for name, start, end in sections:
            crossing = sum(
                first < end and last >= start and not start <= first <= last < end
                for first, last in tokens
            )
            expected.append(
                (
                    name,
                    start,
                    end,
                    sum(start <= anchor < end for anchor in anchors),
                    crossing,
                    len(tokens),
                )
            )
    assert [tuple(row[2:]) for row in actual] == expected


def test_default_sections_sum_to_document_totals_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "One. Two\n\nthree\n",
        generate_prose(random.Random(2), 350_000).replace(". ", ".\n"),
        "ab" * 200_000,
    ]
    texts.append(" " * 1_200_000 + "x")
    counts = count_section_tokens(
        documents(spark, texts).withColumn("n_tokens", lit("x")),
        get_tokenizer_path(RANKS_FILE),
    )
    totals = (
        counts.groupBy("doc_id", "doc_tokens")
        .agg(F.sum("n_tokens"), expr("sum(end - start)"))
        .orderBy("doc_id")
    )
    expected = [
        (len(tokens), len(tokens), len(text or ""))
        for text, tokens in zip(texts, get_reference_token_spans(texts))
    ]
    assert [tuple(row[1:]) for row in totals.collect()] == expected
    assert "Exchange" not in get_physical_plan(counts)


def test_token_spanning_two_fields_is_assigned_by_largest_overlap(spark):
    df = spark.createDataFrame(
        [(None, "the", None, "world")] * 2,
        "id long, title string, note string, body string",
    )
    concatenated_df = concat_fields(df, ["title", "note", "body"], " ")
    actual = count_section_tokens(
        concatenated_df, get_tokenizer_path(RANKS_FILE), "sections", keys=["id"]
    ).collect()
    actual = [(row.name, row.n_tokens, row.n_crossing) for row in actual]
    assert actual == [("title", 2, 0), ("note", 0, 1), ("body", 1, 1)] * 2


def test_handles_null_sections_invalid_bounds_and_empty_input(spark):
    rows = [(0, "a b", None), (1, "a b", [("wide", -5, 99), ("backwards", 2, 1), None])]
    docs = spark.createDataFrame(
        rows,
        "doc_id long, text string, s array<struct<name: string, start: long, end: long>>",
    )
    actual = (
        count_section_tokens(docs, get_tokenizer_path(RANKS_FILE), "s")
        .orderBy("doc_id", "section")
        .collect()
    )
    assert [row[2:6] for row in actual] == [
        (None, 0, 3, 2),
        ("wide", 0, 3, 2),
        ("backwards", 2, 2, 0),
        (None, 0, 3, 2),
    ]
    assert (
        count_section_tokens(
            documents(spark, []), get_tokenizer_path(RANKS_FILE)
        ).collect()
        == []
    )


def test_keys_colliding_with_output_columns_are_prefixed(spark):
    df = spark.createDataFrame(
        [("mine", 7, "a b")], "name string, Start int, text string"
    )
    row = count_section_tokens(
        df, get_tokenizer_path(RANKS_FILE), keys=df.columns
    ).first()
    assert (row.key_name, row.key_Start, row.key_text, row.name, row.start) == (
        "mine",
        7,
        "a b",
        "lead",
        0,
    )
