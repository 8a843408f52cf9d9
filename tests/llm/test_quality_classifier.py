import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from peerloom.llm import jobs
from peerloom.llm.byte_network import ByteNetwork, chunk_texts
from peerloom.llm.quality_classifier import score_documents, train_classifier
from tests.llm.support import EDGE_CASE_TEXTS, documents, in_order, generate_prose

LABELS_SCHEMA = "doc_id long, quality int"


def test_chunks_overlap_and_cover_every_byte():
    texts = [
        "".join(f"{n:04}," for n in range(400))[:length]
        for length in [0, 5, 127, 128, 129, 240, 241, 2000]
    ]
    chunks, counts = chunk_texts(pa.array(texts))
    assert counts.tolist() == [1, 1, 1, 1, 2, 2, 3, 18]
    for text, text_chunks in zip(texts, np.split(chunks, np.cumsum(counts))):
        parts = [chunk.tobytes().rstrip(b"\xff").decode() for chunk in text_chunks]
        assert all(part in text for part in parts)
        assert all(
            any(text[start : start + 16] in part for part in parts)
            for start in range(len(text))
        )


def make_random_network() -> ByteNetwork:
    rng = np.random.default_rng(1)
    return ByteNetwork(rng.normal(0, 0.3, (4, 256, 32)), rng.normal(0, 0.1, 65))


def test_predictions_match_naive_forward_pass():
    network = make_random_network()
    texts = [
        "",
        "é",
        *(generate_prose(random.Random(1), length) for length in (20, 70)),
    ]
    filters, expected = network.filters.tolist(), []
    for text in texts:
        padded = text.encode().ljust(128, b"\xff")
        chunks = [
            padded[start : start + 128]
            for start in [*range(0, len(padded) - 128, 112), len(padded) - 128]
        ]
        pooled = [
            [
                max(
                    sum(filters[tap][chunk[pos + tap]][n] for tap in range(4))
                    for pos in range(125)
                )
                for chunk in chunks
            ]
            for n in range(32)
        ]
        features = [*(sum(row) / len(row) for row in pooled), *map(max, pooled), 1]
        expected.append(1 / (1 + math.exp(-math.sumprod(features, network.output))))
    assert network.predict(*chunk_texts(pa.array(texts))).tolist() == pytest.approx(
        expected
    )


def test_gradient_matches_finite_differences():
    rng = random.Random(1)
    labels = np.array([0.0, 1.0, 1.0])
    network = make_random_network()
    chunks, counts = chunk_texts(
        pa.array([generate_prose(rng, length) for length in (5, 40, 90)])
    )
    gradient = network.filter_gradient(chunks, counts, labels)
    for weight_index in rng.sample(np.flatnonzero(gradient).tolist(), 40):
        losses = []
        for delta in (1e-6, -2e-6, 1e-6):
            network.filters.flat[weight_index] += delta
            losses.append(
                -np.log(np.abs(1 - labels - network.predict(chunks, counts))).sum()
            )
        assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
            gradient.flat[weight_index], abs=1e-7
        )


def test_learns_label_from_single_chunk_of_long_text(spark):
    rng = random.Random(3)
    texts = [generate_prose(rng, 3000) for _ in range(160)]
    for doc_id in range(1, 160, 2):
        pos = rng.randrange(len(texts[doc_id]))
        # Inject synthetic spam.
        texts[doc_id] = f"{texts[doc_id][:pos]} casino jackpot {texts[doc_id][pos:]}"
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(n, 1 - n % 2) for n in range(120)], LABELS_SCHEMA)
    held_out = in_order(
        score_documents(docs, train_classifier(docs, labels)).drop("text")
    )[120:]
    assert [row.score > 0.5 for row in held_out] == [True, False] * 20


def test_scores_are_independent_of_held_out_labels_and_partitioning(spark, tmp_path):
    rng, scores = random.Random(4), []
    docs = documents(
        spark,
        [
            generate_prose(rng, 30).upper() if n % 3 else generate_prose(rng, 30)
            for n in range(90)
        ],
    )
    for n_partitions, flip_held_out in [(1, False), (5, True)]:
        labels = [
            (n, int((n % 3 == 0) != (flip_held_out and zlib.crc32(b"%d" % n) % 5 == 0)))
            for n in range(90)
        ]
        docs.repartition(n_partitions).write.parquet(
            f"{tmp_path}/{n_partitions}/documents.parquet"
        )
        spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
            f"{tmp_path}/{n_partitions}/labels.parquet"
        )
        scores.append(
            in_order(jobs.quality_scores(spark, f"{tmp_path}/{n_partitions}"))
        )
    assert scores[0] == scores[1] and any(row.held_out for row in scores[0])


def test_training_uses_min_text_for_duplicate_ids(spark):
    labels = spark.createDataFrame([(0, 0), (1, 1), (1, 1)], LABELS_SCHEMA)
    base_docs = documents(spark, [None, "b"])
    conflicting_docs = documents(spark, ["x", "y"])
    expected, actual = (
        train_classifier(docs, labels, steps=1)
        for docs in (base_docs, conflicting_docs.union(base_docs).union(base_docs))
    )
    assert np.array_equal(expected.filters, actual.filters) and np.array_equal(
        expected.output, actual.output
    )


def test_classifies_held_out_sample_documents(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    scored = jobs.quality_scores(spark, input_dir).join(
        jobs.read_table(spark, input_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        scored.where("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1


def test_scores_depend_only_on_full_text(spark):
    rng = random.Random(2)
    clean = [generate_prose(rng, 80) for _ in range(40)]
    # Synthetic text, deliberately corrupted.
    corrupted = [text.upper().replace(" ", "!! ") for text in clean]
    labels = [
        *((n, int(n < 40)) for n in range(80)),
        (None, 1),
        (3, None),
        (4, 0),
        (5, 1),
        (999, 0),
    ]
    network = train_classifier(
        documents(spark, clean + corrupted),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    texts = [
        " ".join(clean * 150),
        " ".join(clean + corrupted * 20),
        clean[0],
        clean[0],
        *EDGE_CASE_TEXTS,
    ]
    scores = [
        row.score
        for row in in_order(
            score_documents(
                documents(spark, texts).withColumn("score", lit("x")), network
            )
        )
    ]
    assert scores[0] > 0.9 > 0.1 > scores[1]
    assert (
        scores[2] == scores[3]
        and scores[4] == scores[5]
        and all(0 <= score <= 1 for score in scores)
    )


def test_scores_default_to_half_without_labels(spark):
    network = train_classifier(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert [
        row.score
        for row in score_documents(documents(spark, ["a", None]), network).collect()
    ] == [0.5, 0.5]
    assert score_documents(documents(spark, []), network).collect() == []
