"""Check that the review call log lets batches skip settled calls while still matching a sequential replay."""

import datetime as dt
import random

import pytest

from peerloom import Dataset
from peerloom.plans import live
from peerloom.streaming.call_log import (
    CARRIED_CALLS,
    SETTLED_CALLS,
    build_log_changes,
    read_relevant_calls,
    with_affected_calls,
)
from tests.support import normalize_rows, write_school, write_table

DAY = dt.date(2025, 1, 1)
PEERS = [f"p{n}" for n in range(6)]
SCHOOL = {"peers": [(peer, DAY) for peer in PEERS], "tasks": [("A1", None, 10)]}


def call(seq: int, state: str, peer: str = "p0", reviewer: str = "p1") -> tuple:
    return seq, "p2p", DAY, peer, reviewer, "A1", state, 0, None, None


def replay_calls_sequentially(calls: list[tuple]) -> list[tuple]:
    open_start_seqs, reviews = {}, {}
    for seq, _, _, peer, reviewer, _, state, *_ in sorted(set(calls)):
        if state == "Start" and (peer, reviewer) not in open_start_seqs:
            open_start_seqs[peer, reviewer], reviews[seq] = seq, (None, None)
        elif state != "Start" and (peer, reviewer) in open_start_seqs:
            reviews[open_start_seqs.pop((peer, reviewer))] = (state, seq)
    return normalize_rows(
        (start_seq, *verdict) for start_seq, verdict in reviews.items()
    )


def run_call_batches(spark, folder, batches: list[list[tuple]]) -> list[tuple]:
    source = write_school(folder / "source", SCHOOL)
    for batch_id, batch in enumerate(batches):
        write_table(
            folder / "inbox" / "check_calls" / f"{batch_id}.parquet",
            "check_calls",
            batch,
        )
        reviews = live.stream_p2p_calls(
            spark, source, folder / "target", folder / "inbox"
        )
    return normalize_rows(reviews.select("start_seq", "verdict", "verdict_seq"))


def generate_paired_calls(spark, start: int, end: int):
    """Generate a Start at each even `seq` and its verdict at the next, spread over 5,000 review keys."""
    key_exprs = [
        "string(id div 2 % 5000) AS peer",
        "'A1' AS task",
        "'p1' AS checking_peer",
    ]
    return spark.range(start, end).selectExpr(
        "id AS seq",
        *key_exprs,
        "IF(id % 2 = 0, 'Start', 'Success') AS state",
        f"DATE '{DAY}' AS date",
        "0L AS time_us",
    )


@pytest.mark.parametrize(("seed", "crowded"), [(1, False), (2, False), (3, True)])
def test_late_and_duplicate_calls_match_sequential_replay(
    seed, crowded, spark, crowded_spark, tmp_path
):
    rng = random.Random(seed)
    batches = [[] for _ in range(3 if crowded else 6)]
    states = ["Start", "Start", "Success", "Failure"]
    calls = [
        call(seq - 300, rng.choice(states), *rng.choices(PEERS, k=2))
        for seq in range(900)
    ]
    for index, call_row in enumerate(calls):
        on_time_batch = index * len(batches) // len(calls)
        for _ in range(rng.choice([1, 1, 1, 1, 2]) if seed > 1 else 1):
            batches[
                (
                    rng.randrange(on_time_batch, len(batches))
                    if rng.random() < 0.1
                    else on_time_batch
                )
            ].append(call_row)

    assert run_call_batches(
        crowded_spark if crowded else spark, tmp_path, batches
    ) == replay_calls_sequentially(calls)
    target = Dataset(spark, tmp_path / "target")
    logged_seqs = [
        row
        for table in (SETTLED_CALLS, CARRIED_CALLS)
        for row in normalize_rows(target.read(table).select("seq"))
    ]
    assert normalize_rows(logged_seqs) == normalize_rows(
        call_row[:1] for call_row in calls
    )


def test_closed_review_start_is_always_read_with_its_verdict(spark, tmp_path):
    batches = [
        [call(1, "Start"), call(2, "Start", "p2"), call(90, "Success", "p2")],
        [call(3, "Failure"), call(4, "Failure", "p2")],
        [
            call(5, "Start"),
            call(6, "Start", "p2"),
            call(2**63 - 1, "Success"),
            call(-(2**63), "Start", "p3"),
        ],
    ]
    assert run_call_batches(spark, tmp_path, batches) == normalize_rows(
        [
            (1, "Failure", 3),
            (2, "Failure", 4),
            (5, "Success", 2**63 - 1),
            (6, "Success", 90),
            (-(2**63), None, None),
        ]
    )


def test_batch_spanning_all_buckets_reads_only_open_reviews_and_calls_after_late_arrivals(
    spark, tmp_path
):
    log = Dataset(spark, tmp_path)
    log.publish(
        *build_log_changes(
            with_affected_calls(log, generate_paired_calls(spark, 0, 100_001))
        )
    )
    on_time_calls = generate_paired_calls(spark, 100_001, 120_000)
    assert normalize_rows(read_relevant_calls(log, on_time_calls).select("seq")) == [
        (100_000,)
    ]

    relevant_calls = read_relevant_calls(
        log, on_time_calls.union(generate_paired_calls(spark, 1, 2))
    )
    assert (
        relevant_calls.where("peer = '0'").count() == 21
        and relevant_calls.count() < 300
    )
