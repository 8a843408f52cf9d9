"""Streaming job results are independent of arrival order, batch size and crashes."""

import datetime as dt
import os
import random
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from peerloom import Dataset, open_tables
from peerloom.operators.calls import SLOT_KEY
from peerloom.operators.outcomes import prune_to_check_id_ranges
from peerloom.plans import changes, live
from peerloom.plans.catalog import JOBS
from peerloom.sources.streams import BATCH_BYTES_CONF, stream_table, read_stream
from peerloom.streaming import campus, checks, deliveries, reviews, school
from peerloom.streaming.call_log import read_relevant_calls
from peerloom.streaming.sink import Sink
from tests.support import (
    SQL_STATEMENTS,
    normalize_rows,
    collect_rows,
    query,
    write_school,
    write_table,
)

# Job name -> (start function, whether it takes the static tables, streamed input tables).
STREAMS = {
    "stream_p2p_calls": (reviews.start_p2p_calls, True, ["check_calls"]),
    "stream_import_files": (deliveries.start_import_files, False, ["import_lines"]),
    "stream_ledger": (reviews.start_ledger, True, ["p2p"]),
    "stream_xp_gate": (checks.start_xp_gate, True, ["xp"]),
    "stream_check_outcomes": (checks.start_check_outcomes, True, ["p2p", "verter"]),
    "stream_most_checked_tasks": (checks.start_most_checked_tasks, False, ["checks"]),
    "stream_campus_presence": (campus.start_campus_presence, False, ["time_tracking"]),
    "stream_gate_traffic": (campus.start_gate_traffic, False, ["time_tracking"]),
}
DAY = dt.date(2025, 1, 1)


class CrashBeforeCommit(Dataset):
    def commit(self, staged, **marks):
        if "batch" in marks:
            raise OSError("power cut")
        super().commit(staged, **marks)


class CrashAfterCommit(Dataset):
    def commit(self, staged, **marks):
        super().commit(staged, **marks)
        if "batch" in marks:
            raise OSError("power cut")


@pytest.mark.parametrize("job", STREAMS)
def test_stream_matches_batch_with_out_of_order_rows_and_crashes(
    job, spark, odd_dir, odd_rows, tmp_path
):
    start_stream, takes_static_tables, streamed_tables = STREAMS[job]
    static_args = [open_tables(spark, odd_dir)] * takes_static_tables
    target = tmp_path / "target"
    for start, end, crash_cls in [
        (0, 30, CrashAfterCommit),
        (30, 300, CrashBeforeCommit),
        (300, None, None),
    ]:
        for table in streamed_tables:
            shuffled_rows = random.Random(7).sample(
                odd_rows[table], len(odd_rows[table])
            )
            write_table(
                tmp_path / table / f"{start}.parquet", table, shuffled_rows[start:end]
            )
        if crash_cls:
            streams = [
                stream_table(
                    Dataset(spark, odd_dir), table, target / "backfill", tmp_path
                )
                for table in streamed_tables
            ]
            with pytest.raises(StreamingQueryException, match="power cut"):
                start_stream(
                    *static_args, *streams, Sink(crash_cls(spark, target))
                ).awaitTermination()

    assert normalize_rows(
        JOBS[job](spark, odd_dir, target, inbox=tmp_path)
    ) == normalize_rows(query(odd_dir, SQL_STATEMENTS[job]))


@pytest.mark.parametrize("job", STREAMS)
def test_stream_matches_batch_after_empty_inbox_backfill_and_backdated_files(
    job, spark, odd_dir, odd_rows, tmp_path
):
    streamed_tables = STREAMS[job][2]
    target = tmp_path / "target"
    inbox = tmp_path / "inbox"
    source = write_school(
        tmp_path / "source",
        odd_rows | {table: odd_rows[table][100:] for table in streamed_tables},
    )
    assert JOBS[job](spark, source, target, inbox).isEmpty() == (job != "stream_ledger")
    JOBS[job](spark, source, target)
    for start, days_old in [(0, 0), (50, 30)]:
        for table in streamed_tables:
            write_table(
                file := inbox / table / f"{start}.parquet",
                table,
                odd_rows[table][start : start + 50],
            )
            os.utime(file, (time.time(), time.time() - days_old * 86_400))
        result_df = JOBS[job](spark, source, target, inbox)
    assert normalize_rows(result_df) == normalize_rows(
        query(odd_dir, SQL_STATEMENTS[job])
    )


def test_backfills_partitioned_table_in_place_with_byte_limit_then_streams_inbox(
    spark, tmp_path
):
    session = spark.newSession()
    target = tmp_path / "target"
    session.conf.set(BATCH_BYTES_CONF, "1")
    history_df = session.range(5, numPartitions=5).selectExpr(
        "id", "'p' AS peer", "'a' AS task", f"DATE '{DAY}' AS date"
    )
    history_df.write.partitionBy("date").parquet(str(tmp_path / "checks.parquet"))
    live.stream_most_checked_tasks(session, tmp_path, target)
    assert Dataset(spark, target).marks["batch"] == 4 and not list(
        (target / "backfill").rglob("*.parquet")
    )
    write_table(
        tmp_path / "inbox" / "checks" / "0.parquet", "checks", [(9, "p", "a", DAY)]
    )
    assert collect_rows(
        live.stream_most_checked_tasks(session, tmp_path, target, tmp_path / "inbox")
    ) == [(DAY, "a", 6, 6)]
    with pytest.raises(ValueError, match="another inbox"):
        live.stream_most_checked_tasks(
            session, tmp_path, target, tmp_path / "elsewhere"
        )


def test_go_live_matches_hand_computed_results(spark, tmp_path):
    history = {
        "tasks": [("A1", None, 10)],
        "checks": [(1, "ann", "A1", DAY)],
        "p2p": [
            (1, 1, "bo", "Start", 0),
            (2, 1, "bo", "Start", 0),
            (3, 1, "bo", "Success", 1),
        ],
        "xp": [(1, 1, 99)],
    }
    incoming_rows = {
        "checks": [(2, "bo", "A1", DAY), (3, "ann", "A1", DAY)],
        "p2p": [
            *[
                (4, 2, "cy", "Start", 0),
                (5, 2, "cy", "Start", 0),
                (6, 2, "cy", "Success", 1),
            ],
            *[(7, 3, "bo", "Start", 0), (8, 9, "di", "Start", 0)],
        ],
        "verter": [(1, 2, "Failure", 2)],
        "xp": [(2, 1, 10), (3, 1, 11), (4, 2, 1), (5, 3, 1), (6, 9, 1)],
    }
    source = write_school(tmp_path / "source", history)
    target = tmp_path / "target"
    inbox = tmp_path / "inbox"
    assert normalize_rows(live.go_live(spark, source, target, inbox)) == [
        ("ann", 1, 99, 0, -1),
        ("bo", 0, 0, 0, 1),
    ]
    for mtime, (table, rows) in enumerate(incoming_rows.items(), start=1):
        write_table(inbox / table / "0.parquet", table, rows)
        os.utime(inbox / table / "0.parquet", (mtime, mtime))
    for crash_cls in (CrashAfterCommit, CrashAfterCommit, CrashBeforeCommit):
        per_file_stream = school.read_arrivals(spark, inbox, batch_bytes=1)
        with pytest.raises(StreamingQueryException, match="power cut"):
            sink = Sink(crash_cls(spark, target))
            school.start_school(
                open_tables(spark, source), per_file_stream, sink
            ).awaitTermination()

    actual = normalize_rows(live.go_live(spark, source, target, inbox))
    assert actual == [("ann", 2, 109, 2, -2), ("bo", 1, 0, 1, 0), ("cy", 0, 0, 0, 2)]
    tables = open_tables(spark, target)
    assert normalize_rows(tables.p2p) == history["p2p"] + incoming_rows["p2p"]
    assert normalize_rows(tables.transferred_points) == [
        (1, "bo", "ann", 2),
        (4, "cy", "bo", 2),
    ]
    actual = [row[-1] for row in normalize_rows(tables["rejected_xp"])]
    assert actual == ["above_max", "check_failed", "check_pending", "unknown_check"]


def test_batch_predicates_are_pushed_down_to_scans(spark, odd_dir, tmp_path):
    def get_parquet_scans(df) -> list[str]:
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        return [scan for scan in plan.split("\n\n")[1:] if "Scan parquet" in scan]

    pruned_tables = prune_to_check_id_ranges(
        open_tables(spark, odd_dir), spark.range(3, 8).toDF("check_id")
    )
    assert "LessThanOrEqual(id,7)" in get_parquet_scans(pruned_tables.checks)[0]
    assert "GreaterThanOrEqual(check_id,3)" in get_parquet_scans(pruned_tables.p2p)[0]
    slot_df = (
        live.stream_p2p_calls(spark, odd_dir, tmp_path)
        .selectExpr(*SLOT_KEY, "start_seq AS seq")
        .limit(1)
    )
    scans = get_parquet_scans(read_relevant_calls(Dataset(spark, tmp_path), slot_df))
    assert len(scans) > 2 and all("EqualTo(bucket," in scan for scan in scans)
    assert sum("GreaterThanOrEqual(until," in scan for scan in scans) == len(scans) / 2


ONE_REVIEW = {
    "checks": [(1, "ann", "A1", DAY)],
    "p2p": [(1, 1, "bo", "Start", 0), (2, 1, "cy", "Start", 0)],
    "transferred_points": [
        (1, "bo", "ann", 4),
        (2, "bo", "ann", -3),
        (3, "cy", "ann", 1),
    ],
}


@pytest.mark.parametrize(
    ("job", "table"),
    [(live.stream_ledger, "ledger"), (live.go_live, "transferred_points")],
)
def test_batch_looks_up_totals_by_key_without_scanning_ledger(
    job, table, spark, tmp_path
):
    source = write_school(tmp_path / "source", ONE_REVIEW)
    target = tmp_path / "target"
    inbox = tmp_path / "inbox"
    job(spark, source, target, inbox)
    for p2p_id in (3, 4):
        # Corrupt the files holding totals or earlier amounts so that any attempt to read them fails.
        for file in [
            Path(source, "transferred_points.parquet"),
            *target.glob("totals/**/*.parquet"),
        ]:
            file.write_text("unreadable")
        write_table(
            inbox / "p2p" / f"{p2p_id}.parquet", "p2p", [(p2p_id, 1, "bo", "Start", 0)]
        )
        job(spark, source, target, inbox)
        latest_part_df = spark.read.parquet(Dataset(spark, target).parts(table)[-1])
        assert collect_rows(
            latest_part_df.select("checking_peer", "checked_peer", "points_amount")
        ) == [("bo", "ann", p2p_id - 1)]


def test_stopped_totals_query_fails_batch_without_data_loss(spark, tmp_path):
    source = write_school(tmp_path / "source", ONE_REVIEW)
    target = tmp_path / "target"
    inbox = tmp_path / "inbox"
    stream = stream_table(Dataset(spark, source), "p2p", target / "backfill", inbox)
    stream_query = reviews.start_ledger(
        open_tables(spark, source),
        stream,
        Sink(Dataset(spark, target), "100 milliseconds"),
    )
    stream_query.following.stop()
    write_table(
        tmp_path / "arrived" / "p2p" / "0.parquet", "p2p", [(3, 1, "bo", "Start", 0)]
    )
    (tmp_path / "arrived").rename(inbox)
    with pytest.raises(StreamingQueryException, match="was stopped"):
        stream_query.awaitTermination()
    assert normalize_rows(reviews.read_ledger(Dataset(spark, target))) == [
        ("bo", "ann", 0, 1),
        ("cy", "ann", 0, 1),
    ]
    assert normalize_rows(live.stream_ledger(spark, source, target, inbox)) == [
        ("bo", "ann", 1, 2),
        ("cy", "ann", 0, 1),
    ]


def test_go_live_resumes_from_ledger_modified_by_another_job(spark, tmp_path):
    source = write_school(tmp_path / "source", ONE_REVIEW)
    target = tmp_path / "target"
    inbox = tmp_path / "inbox"
    write_table(
        inbox / "p2p" / "0.parquet",
        "p2p",
        [(p2p_id, 1, "bo", "Start", 0) for p2p_id in (3, 4, 5)],
    )
    live.go_live(spark, source, target, inbox)
    changes.rebuild_ledger(spark, target, target)
    write_table(inbox / "p2p" / "1.parquet", "p2p", [(0, 1, "bo", "Start", 0)])
    live.go_live(spark, source, target, inbox)
    assert normalize_rows(open_tables(spark, target).transferred_points) == [
        (1, "bo", "ann", 2),
        (2, "cy", "ann", 1),
    ]


def test_go_live_reads_partitioned_tables_and_nested_directories(spark, tmp_path):
    source = write_school(tmp_path / "source", {})
    target = tmp_path / "target"
    inbox = tmp_path / "peer=x" / "in box"
    incoming_rows = {
        "checks": [(1, "a+b/c 100%=", "A1", DAY), (2, "bo", "A1", None)],
        "p2p": [(1, 1, "bo", "Start", 0)],
    }
    incoming_tables = open_tables(spark, write_school(tmp_path / "new", incoming_rows))
    incoming_tables.checks.write.partitionBy("date", "peer").parquet(
        str(inbox / "checks")
    )
    incoming_tables.p2p.write.parquet(str(inbox / "p2p" / "monday" / "xp"))
    assert normalize_rows(live.go_live(spark, source, target, inbox)) == [
        ("a+b/c 100%=", 1, 0, 0, -1),
        ("bo", 1, 0, 0, 1),
    ]
    assert normalize_rows(open_tables(spark, target).checks) == incoming_rows["checks"]


def test_late_start_event_updates_published_review(spark, odd_dir, tmp_path):
    def process_calls(*calls):
        rows = [
            (seq, "p2p", DAY, "p00", "p01", "GFX1", state, seq, None, None)
            for seq, state in calls
        ]
        write_table(
            tmp_path / "check_calls" / f"{calls[0][0]}.parquet", "check_calls", rows
        )
        result_df = live.stream_p2p_calls(spark, odd_dir, tmp_path / "target", tmp_path)
        return collect_rows(result_df.select("start_seq", "verdict", "verdict_seq"))

    assert process_calls((5, "Start"), (6, "Success"), (7, "Done")) == [
        (5, "Success", 6)
    ]
    assert process_calls((4, "Start"), (7, "Done")) == [(4, "Success", 6)]
    assert collect_rows(
        Dataset(spark, tmp_path / "target").read(reviews.UNUSABLE_CALLS).select("seq")
    ) == [(7,)]


def test_import_stages_typed_rows_and_quarantines_invalid_lines_with_reason(
    spark, empty_dir, tmp_path
):
    # Synthetic input: a valid record, a record with an invalid state and a truncated record.
    raw_lines = [
        "header",
        "1;p00;2025-01-01;00:00:01.5;1",
        "2;p00;2025-01-01;00:00:01;9",
        "3;p00",
    ]
    rows = [
        (n, "file", "time_tracking", ";", n, line)
        for n, line in enumerate(raw_lines, start=1)
    ]
    write_table(tmp_path / "import_lines" / "0.parquet", "import_lines", rows)
    live.stream_import_files(spark, empty_dir, tmp_path / "target", tmp_path)

    target = Dataset(spark, tmp_path / "target")
    assert collect_rows(target.read("staged_time_tracking")) == [
        (2, "file", 1, "p00", DAY, 1_500_000, 1)
    ]
    assert normalize_rows(
        target.read(deliveries.REJECTED_LINES).select("line", "fault", "reason")
    ) == normalize_rows(
        [(raw_lines[2], "bad_state", None), (raw_lines[3], "malformed", "field_count")]
    )


def test_backfills_multi_file_table_in_batches_without_copying(spark, tmp_path):
    for n in range(6):
        write_table(
            tmp_path / "checks.parquet" / f"{n}.parquet",
            "checks",
            [(n, "p00", "ab"[n > 1], DAY)],
        )
    assert collect_rows(
        live.stream_most_checked_tasks(spark, tmp_path, tmp_path / "target")
    ) == [(DAY, "b", 4, 6)]
    assert Dataset(spark, tmp_path / "target").marks["batch"] == 2
    assert not list((tmp_path / "target" / "backfill").rglob("*.parquet"))


def test_resume_fails_when_checkpoint_is_missing(spark, odd_dir, tmp_path):
    Dataset(spark, tmp_path).publish(batch=4)
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        live.stream_campus_presence(spark, odd_dir, tmp_path)


def test_running_query_updates_table_as_files_arrive(spark, tmp_path):
    sink = Sink(Dataset(spark, tmp_path / "target"), every="100 milliseconds")
    (tmp_path / "gate").mkdir()
    stream_query = campus.start_campus_presence(
        read_stream(spark, "time_tracking", str(tmp_path / "gate")), sink
    )
    try:
        for event_id, state in ((1, 1), (2, 2)):
            write_table(
                tmp_path / "swipe.parquet",
                "time_tracking",
                [(event_id, "p00", DAY, event_id, state)],
            )
            (tmp_path / "swipe.parquet").rename(
                tmp_path / "gate" / f"{event_id}.parquet"
            )
            stream_query.processAllAvailable()
            presence_df = open_tables(spark, tmp_path / "target")["campus_presence"]
            assert collect_rows(presence_df) == [
                ("p00", state == 1, DAY, event_id, event_id)
            ]
    finally:
        stream_query.stop()
