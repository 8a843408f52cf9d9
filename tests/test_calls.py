"""Check that applying a call log matches sequential processing, regardless of how the log is batched."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql.functions import col

from peerloom import Dataset, open_tables
from peerloom.operators.calls import with_check_references
from peerloom.plans import changes
from peerloom.schema import CHECK_STATES, STORED_TABLES
from tests.support import (
    SQL_STATEMENTS,
    normalize_rows,
    collect_rows,
    query,
    write_school,
    write_table,
)

DAY = dt.date(2025, 1, 1)
SMALL_SCHOOL = {"peers": [("ann", DAY), ("bo", DAY)], "tasks": [("A1", None, 100)]}


def make_review_call(seq: int, state: str) -> tuple:
    return (seq, "p2p", DAY, "ann", "bo", "A1", state, 0, None, None)


def make_award_call(seq: int, check_id: int) -> tuple:
    return (seq, "xp", DAY, None, None, None, None, None, check_id, 50)


class ReferenceCallProcessor:
    """In-memory reference for the call rules. A check's key is (0, id) if stored or (1, seq) if created by a call."""

    def __init__(self, school):
        self.peers = {name for name, _ in school["peers"]}
        self.max_xp = {title: max_xp for title, _, max_xp in school["tasks"]}
        self.checks = {(0, key): tuple(rest) for key, *rest in school["checks"]}
        self.logs = {
            log: [((0, check), *rest) for _, check, *rest in school[log]]
            for log in ("p2p", "verter", "xp")
        }
        self.points = Counter()
        self.statuses = []
        for seq, kind, *args in sorted(set(school["check_calls"])):
            handler = {"p2p": self.review, "verter": self.test, "xp": self.award}.get(
                kind
            )
            status, check = handler(seq, *args) if handler else ("invalid", None)
            check_refs = [
                check[1] if check and check[0] == origin else None for origin in (0, 1)
            ]
            self.statuses.append((seq, kind, status, *check_refs))

    def review_rows(self, peer, task):
        return [
            row
            for row in self.logs["p2p"]
            if self.checks.get(row[0], ())[:2] == (peer, task)
        ]

    def review(self, seq, date, peer, reviewer, task, state, time, *_):
        if (
            time is None
            or state not in CHECK_STATES
            or task not in self.max_xp
            or {peer, reviewer} - self.peers
        ):
            return "invalid", None
        rows = [
            (check, event)
            for check, checking_peer, event, _ in self.review_rows(peer, task)
            if checking_peer == reviewer
        ]
        check = max((check for check, event in rows if event == "Start"), default=None)
        is_open = (
            check and (check, "Success") not in rows and (check, "Failure") not in rows
        )
        if state == "Start":
            if is_open:
                return "already_open", None
            check = (1, seq)
            self.checks[check] = (peer, task, date)
            self.points[reviewer, peer] += 1
        elif not is_open:
            return "not_open", None
        self.logs["p2p"].append((check, reviewer, state, time))
        return "accepted", check

    def test(self, _seq, _date, peer, _reviewer, task, state, time, *_):
        if None in (peer, task, time) or state not in CHECK_STATES:
            return "invalid", None
        passed_reviews = [
            (self.checks[check][2], event_time, check)
            for check, _, event, event_time in self.review_rows(peer, task)
            if event == "Success"
        ]
        if not passed_reviews:
            return "no_passed_review", None
        self.logs["verter"].append((max(passed_reviews)[2], state, time))
        return "accepted", max(passed_reviews)[2]

    def award(self, *args):
        check_id, amount = args[-2:]
        check = (0, check_id)
        if None in (check_id, amount):
            return "invalid", None
        if check not in self.checks or self.checks[check][1] not in self.max_xp:
            return "unknown_check", None
        if amount > self.max_xp[self.checks[check][1]]:
            return "above_max", None
        p2p_states, verter_states = (
            {row[-2] for row in self.logs[log] if row[0] == check}
            for log in ("p2p", "verter")
        )
        if "Failure" in p2p_states | verter_states:
            return "check_failed", None
        if "Success" not in p2p_states or (
            verter_states and "Success" not in verter_states
        ):
            return "check_pending", None
        self.logs["xp"].append((check, amount))
        return "accepted", check


@pytest.mark.parametrize(
    ("earlier_runs", "in_order"),
    [
        ([], True),
        (["seq <= 300", "seq <= 300"], True),
        (["seq % 4 = 1", "seq % 7 < 3 AND seq < 900"], False),
    ],
    ids=["in one go", "stopped, rerun and resumed", "with late calls"],
)
def test_replay_matches_sequential_processing(
    earlier_runs, in_order, spark, odd_dir, odd_rows, tmp_path
):
    for run in range(len(earlier_runs)):
        calls = open_tables(spark, odd_dir).check_calls.where(
            " OR ".join(earlier_runs[: run + 1])
        )
        changes.apply_calls(Dataset.branch(spark, odd_dir, tmp_path), calls)
    statuses = collect_rows(changes.replay_calls(spark, odd_dir, tmp_path))

    dataset = Dataset(spark, tmp_path)
    tables = {name: sorted(collect_rows(dataset.read(name))) for name in STORED_TABLES}
    accepted_calls = with_check_references(dataset.read(changes.ACCEPTED_CALLS))
    start_seq_by_check = dict(
        collect_rows(accepted_calls.select("attached_to", "start_seq"))
    )
    expected = ReferenceCallProcessor(odd_rows)
    assert normalize_rows(statuses) == normalize_rows(expected.statuses)
    assert len({status for _, _, status, _, _ in statuses}) == 9

    def get_check_key(check_id):
        return (
            (0, check_id)
            if start_seq_by_check.get(check_id) is None
            else (1, start_seq_by_check[check_id])
        )

    # IDs increase with seq, except that a late call cannot get an ID lower than those already assigned.
    order_rows = list if in_order else sorted
    assert order_rows(
        (get_check_key(key), tuple(rest)) for key, *rest in tables["checks"]
    ) == sorted(expected.checks.items())
    for log, rows in expected.logs.items():
        stored_count = len(odd_rows[log])
        assert tables[log][:stored_count] == sorted(odd_rows[log])
        assert order_rows(
            (get_check_key(check), *rest)
            for _, check, *rest in tables[log][stored_count:]
        ) == order_rows(rows[stored_count:])

    updated_ledger = [
        (key, *pair, n + expected.points[tuple(pair)])
        for key, *pair, n in odd_rows["transferred_points"]
    ]
    new_pairs = expected.points.keys() - {row[1:3] for row in updated_ledger}
    assert tables["transferred_points"][: len(updated_ledger)] == sorted(updated_ledger)
    assert normalize_rows(
        row[1:] for row in tables["transferred_points"][len(updated_ledger) :]
    ) == normalize_rows((*pair, expected.points[pair]) for pair in new_pairs)
    assert all(len({row[0] for row in rows}) == len(rows) for rows in tables.values())


def test_incremental_logs_keep_ids_stable_after_late_calls(spark, tmp_path):
    school = write_school(tmp_path / "school", SMALL_SCHOOL)

    def replay_batch(*calls):
        write_table(
            log_path := tmp_path / f"{calls[0][0]}.parquet", "check_calls", calls
        )
        statuses = changes.replay_calls(spark, school, school, str(log_path))
        return {
            seq: (status, start) for seq, _, status, _, start in collect_rows(statuses)
        }

    actual = replay_batch(
        make_review_call(10, "Start"),
        make_review_call(11, "Success"),
        make_award_call(12, 1),
    )[12]
    assert actual == ("unknown_check", None)
    assert replay_batch(make_award_call(20, 1), make_review_call(21, "Start"))[20] == (
        "accepted",
        10,
    )
    replay_batch(make_review_call(1, "Start"), make_review_call(2, "Failure"))
    assert replay_batch(make_review_call(30, "Failure")) == {
        seq: ("accepted", start)
        for seq, start in [
            (1, 1),
            (2, 1),
            (10, 10),
            (11, 10),
            (20, 10),
            (21, 21),
            (30, 21),
        ]
    } | {12: ("unknown_check", None)}
    assert collect_rows(Dataset(spark, school).read("xp")) == [(1, 1, 50)]
    assert collect_rows(Dataset(spark, school).read("transferred_points")) == [
        (1, "bo", "ann", 3)
    ]


def test_new_check_skips_ids_referenced_by_orphan_rows(spark, tmp_path):
    orphans = {
        "verter": [(1, 1, "Failure", 0)],
        "xp": [(1, 2, 99)],
        "check_calls": [make_review_call(10**15, "Start")],
    }
    changes.add_p2p_events(
        spark, write_school(tmp_path, SMALL_SCHOOL | orphans), tmp_path
    )
    assert collect_rows(Dataset(spark, tmp_path).read("checks")) == [
        (3, "ann", "A1", DAY)
    ]


def test_ids_do_not_overflow_when_seq_spans_64_bits(spark, odd_dir, tmp_path):
    dataset = Dataset.branch(spark, odd_dir, tmp_path)
    calls = dataset.read("check_calls").withColumn("seq", (col("seq") - 750) * 10**16)
    accepted_calls = changes.apply_calls(dataset, calls, "xp").where(
        "status = 'accepted'"
    )

    expected = collect_rows(
        accepted_calls.orderBy("seq").select("check_id", "xp_amount")
    )
    assert (
        expected
        and collect_rows(dataset.read("xp").orderBy("id").drop("id"))[-len(expected) :]
        == expected
    )


def test_strict_batch_with_rejected_call_publishes_nothing(spark, odd_dir, tmp_path):
    dataset = Dataset.branch(spark, odd_dir, tmp_path)
    with pytest.raises(changes.RejectedCallsError):
        changes.apply_calls(dataset, dataset.read("check_calls"), "xp", strict=True)
    assert Dataset(spark, tmp_path).version == 0


def test_apply_point_transfers_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        changes.apply_point_transfers(spark, odd_dir, tmp_path)
    expected = query(odd_dir, SQL_STATEMENTS["apply_point_transfers"]).drop(
        ["stored_id", "action"]
    )
    assert normalize_rows(
        Dataset(spark, tmp_path).read("transferred_points").drop("id")
    ) == normalize_rows(expected)


def test_rebuild_overwrites_ledger(spark, odd_dir, tmp_path):
    for _ in range(2):
        changes.rebuild_ledger(spark, odd_dir, tmp_path)
    ledger = collect_rows(Dataset(spark, tmp_path).read("transferred_points"))
    assert normalize_rows(row[1:] for row in ledger) == normalize_rows(
        query(odd_dir, SQL_STATEMENTS["rebuild_ledger"]).drop("verdict_rows")
    )
    assert len({row[0] for row in ledger}) == len(ledger)
