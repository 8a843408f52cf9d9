"""Tests for cached block partitions and the review effects model fitted on them, using synthetic reviews."""

import datetime as dt
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from peerloom import open_tables
from peerloom.functions.blocks import BlockPartitioner, route_rows
from peerloom.models import review_effects
from tests.support import normalize_rows, count_reads, collect_rows, write_school
from tests.test_physical_plans import explain_plan


def write_school_with_reviews(folder, reviews: list[tuple]) -> str:
    checks = [
        (key, peer, task, dt.date(2024, 1, 1))
        for key, (peer, task, _, _) in enumerate(reviews)
    ]
    p2p = [
        (key, key, reviewer, "Success" if passed else "Failure", 0)
        for key, (_, _, reviewer, passed) in enumerate(reviews)
    ]
    return write_school(folder, {"checks": checks, "p2p": p2p})


def test_routes_rows_in_order_without_shuffling_cached_blocks(crowded_spark):
    with BlockPartitioner(crowded_spark, 360) as partitioner:
        df = crowded_spark.range(6).selectExpr("id", "int(id % 2) AS block")
        prepared = partitioner.prepare(
            lambda table: {"own": table.select(["id"]).sort_by("id")}, df
        )
        routed = partitioner.visit(
            lambda block, tables: route_rows(
                block, "sent", tables["own"], np.array([1, -1, 0])
            ),
            prepared,
        )
        result = partitioner.visit(
            lambda block, tables: pa.table(
                {"block": [block], "ids": [tables["sent"]["id"].to_pylist()]}
            ),
            prepared,
            routed,
            "block long, ids array<long>",
        )
        plan_above_cache, cache_scan, _ = explain_plan(result, "simple").partition(
            "InMemoryTableScan"
        )
        assert cache_scan and "Exchange" not in plan_above_cache
        assert normalize_rows(result) == [(0, [4, 5]), (1, [0, 1])]
    assert not prepared.storageLevel.useMemory


def test_fits_skewed_reviews_without_rereading_each_iteration(
    crowded_spark, tmp_path, monkeypatch
):
    reviews = [
        (
            "guest" if n % 2 else f"p{n // 4}",
            f"A{n % 3}",
            f"r{n % 7}",
            n % 3 == 0 or n % 5 > 1,
        )
        for n in range(400)
    ]
    read_counts = count_reads(monkeypatch, review_effects)
    rows = collect_rows(
        review_effects.fit_review_effects(
            open_tables(crowded_spark, write_school_with_reviews(tmp_path, reviews))
        )
    )
    assert max(read_counts.values()) <= 2

    effects = {(role, name): effect for role, name, _, effect in rows}
    gradients, counts = Counter(effects), Counter()
    for *names, passed in reviews:
        terms = list(zip(("peer", "task", "reviewer"), names))
        counts.update(terms)
        gradients.update(
            dict.fromkeys(
                terms, 1 / (1 + np.exp(-sum(map(effects.get, terms)))) - passed
            )
        )
    assert normalize_rows(row[:3] for row in rows) == normalize_rows(
        (*term, count) for term, count in counts.items()
    )
    assert max(map(abs, gradients.values())) <= 0.02


def test_fit_excludes_review_with_null_task(spark, tmp_path):
    folder = write_school_with_reviews(
        tmp_path, [("ann", "A1", "bo", True), ("cy", None, "bo", False)]
    )
    rows = collect_rows(review_effects.fit_review_effects(open_tables(spark, folder)))
    fitted = dict.fromkeys(
        [("peer", "ann"), ("task", "A1"), ("reviewer", "bo")],
        (1, pytest.approx(0.293, abs=0.02)),
    )
    assert {row[:2]: row[2:] for row in rows} == fitted | dict.fromkeys(
        [("peer", "cy"), (None, None)], (None, None)
    )
