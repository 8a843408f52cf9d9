"""Job tests on a five-peer dataset, small enough to compute every expected result by hand."""

import datetime as dt

import pytest

from peerloom.plans.catalog import JOBS
from tests.support import normalize_rows, parse_time_us, collect_rows, write_school


def day(month_and_day: str) -> dt.date:
    return dt.date.fromisoformat(f"2023-{month_and_day}")


# Task title -> (prerequisite, max XP, prerequisite depth).
TASKS = {
    "C2": (None, 250, 0),
    "C3": ("C2", 500, 1),
    "C4": ("C2", 300, 1),
    "C5": ("C4", 350, 2),
    "C6": ("C5", 200, 3),
    "C7": ("C6", 500, 4),
    "C8": ("C7", 750, 5),
    "DO1": ("C3", 300, 2),
    "DO2": ("DO1", 250, 3),
    "DO3": ("DO2", 350, 4),
    "SQL1": ("C8", 1500, 6),
}

# (peer, task, date, reviewer, P2P verdict, Verter verdict, XP awards). The last two reviews have no Start event.
ATTEMPTS = [
    ("A", "C2", "01-01", "E", "Success", "Failure", []),
    ("A", "C2", "01-02", "C", "Success", "Success", [210, 210]),
    ("B", "C2", "02-01", "D", "Failure", None, []),
    ("B", "C2", "02-02", "C", "Success", "Success", [230]),
    ("A", "C3", "03-01", "C", "Success", "Success", [490]),
    ("A", "C4", "03-10", "B", "Success", "Success", [300]),
    ("A", "C5", "03-10", "C", "Success", "Success", [301]),
    ("A", "C6", "03-10", "D", "Success", "Success", [161]),
    ("A", "C7", "04-10", "E", "Success", "Success", [490]),
    ("A", "C8", "05-10", "B", "Success", "Success", [749]),
    ("A", "DO1", "05-10", "C", "Success", "Success", [270]),
    ("A", "SQL1", "05-10", "B", "Success", "Success", [1450]),
    ("B", "C4", "02-02", "C", "Success", "Success", []),
    ("C", "C4", "02-02", "D", "Success", "Success", []),
]
LEDGER = [
    ("E", "A", 2),
    ("C", "B", 2),
    ("C", "A", 4),
    ("D", "A", 1),
    ("B", "A", 3),
    ("D", "B", 1),
    ("D", "C", 1),
]
VISITS = [
    ("A", "01-01", "07:30", "17:30"),
    ("B", "02-01", "07:30", "17:30"),
    ("B", "02-03", "17:30", "20:30"),
    ("E", "02-05", "06:30", "12:30"),
    ("E", "02-05", "13:30", "19:30"),
    ("C", "03-08", "10:00", "19:30"),
    ("C", "03-08", "20:00", "21:30"),
    ("C", "04-08", "10:00", "19:30"),
    ("C", "04-08", "20:00", "21:30"),
]
CALLS = [
    (
        1,
        "p2p",
        day("06-01"),
        "D",
        "B",
        "C5",
        "Start",
        parse_time_us("10:00"),
        None,
        None,
    ),
    (
        2,
        "p2p",
        day("06-01"),
        "D",
        "B",
        "C5",
        "Failure",
        parse_time_us("10:30"),
        None,
        None,
    ),
    (
        3,
        "verter",
        day("06-01"),
        "B",
        None,
        "C4",
        "Success",
        parse_time_us("11:00"),
        None,
        None,
    ),
    (4, "xp", day("06-01"), None, None, None, None, None, 14, 670),
]


def build_example_school() -> dict[str, list[tuple]]:
    checks, p2p, verter, xp = [], [], [], []
    for check_id, (
        peer,
        task,
        date,
        reviewer,
        p2p_verdict,
        verter_verdict,
        awards,
    ) in enumerate(ATTEMPTS, start=1):
        checks.append((peer, task, day(date)))
        if check_id <= 12:
            p2p.append((check_id, reviewer, "Start", parse_time_us("08:00")))
        p2p.append(
            (
                check_id,
                reviewer,
                p2p_verdict,
                parse_time_us("08:20" if check_id <= 12 else "18:20"),
            )
        )
        if verter_verdict:
            verter += [
                (check_id, "Start", parse_time_us("19:00")),
                (check_id, verter_verdict, parse_time_us("19:01")),
            ]
        xp += [(check_id, amount) for amount in awards]
    rows_without_ids = {
        "checks": checks,
        "p2p": p2p,
        "verter": verter,
        "xp": xp,
        "transferred_points": LEDGER,
        "friends": ["AB", "BC", "CD", "DE", "EA"],
        "recommendations": ["AE", "AC", "AB", "BC", "BD"],
        "time_tracking": [
            (peer, day(date), parse_time_us(time), state)
            for peer, date, *times in VISITS
            for state, time in enumerate(times, start=1)
        ],
    }
    rows = {
        name: [(n, *row) for n, row in enumerate(table, start=1)]
        for name, table in rows_without_ids.items()
    }
    birthdays = ["1986-01-01", "1999-02-05", "2000-03-06", "2003-04-18", "2005-04-23"]
    rows["peers"] = list(zip("ABCDE", map(dt.date.fromisoformat, birthdays)))
    rows["tasks"] = [
        (title, parent, max_xp) for title, (parent, max_xp, _) in TASKS.items()
    ]
    return rows | {"check_calls": CALLS}


BALANCES = [("C", 5), ("D", 3), ("E", 2), ("B", 0), ("A", -10)]
TWO_BLOCKS_PARAMS = {"block1": "C", "block2": "SQL"}
THREE_TASKS_PARAMS = {"task1": "C2", "task2": "C3", "task3": "DO3"}
EVENING_CUTOFF_PARAMS = {"before": dt.time(18), "at_least": 2}

# (job, parameters, expected rows). Lists are compared in order; sets ignore row order.
CASES = [
    ("net_transfers", {}, set(LEDGER)),
    ("points_change", {}, BALANCES),
    ("points_change_from_net", {}, BALANCES),
    ("top_xp_peer", {}, [("A", 4631)]),
    ("stayed_on_campus", {"day": day("01-01")}, [("A",)]),
    ("stayed_on_campus", {"day": day("02-05")}, []),
    ("stayed_on_campus_coded", {"day": day("01-01")}, []),
    ("finished_block", {"block": "C"}, [("A", day("05-10"))]),
    ("finished_block", {"block": "DO"}, []),
    ("finished_block", {"block": "none"}, []),
    ("finished_block_coded", {"block": "C"}, [(20, 18, "A", day("05-10"))]),
    (
        "recommended_reviewers",
        {},
        [("A", "C", 1), ("B", "C", 1), ("C", "D", 1), ("E", "B", 1)],
    ),
    (
        "recommended_reviewers_coded",
        {},
        [(*pair, 1) for pair in "AC AD BC BE CD EB EC".split()],
    ),
    ("block_participation", TWO_BLOCKS_PARAMS, [(40, 0, 20, 40)]),
    ("block_participation_coded", TWO_BLOCKS_PARAMS, [(60, 20, 60, 40)]),
    ("block_participation_coded", {"block1": "none", "block2": "C"}, [(0, 60, 60, 40)]),
    ("birthday_checks", {}, [(0, 1, 0, 20)]),
    ("birthday_checks_coded", {}, [(20, 0)]),
    ("passed_two_not_third", THREE_TASKS_PARAMS, [("A",)]),
    ("passed_two_not_third_coded", THREE_TASKS_PARAMS, [("A",)]),
    (
        "prerequisite_depth",
        {},
        {(title, depth) for title, (_, _, depth) in TASKS.items()},
    ),
    ("lucky_days", {}, {(day("03-10"), 3), (day("05-10"), 3)}),
    ("lucky_days_coded", {}, {(day("01-02"), 2), (day("03-10"), 3), (day("05-10"), 3)}),
    ("early_arrivals", {}, [("A", 1), ("B", 1), ("E", 1)]),
    ("early_arrivals", EVENING_CUTOFF_PARAMS, [("B", 2), ("C", 2), ("E", 2)]),
    (
        "early_arrivals_coded",
        EVENING_CUTOFF_PARAMS,
        [("A", 2), ("B", 3), ("C", 2), ("E", 3)],
    ),
    ("frequent_leavers", {"today": day("10-10")}, []),
    ("frequent_leavers", {"today": day("10-10"), "more_than": 1}, [("C", 2)]),
    (
        "frequent_leavers",
        {"today": day("04-08"), "days": 31, "more_than": 0},
        [("C", 1)],
    ),
    ("frequent_leavers_coded", {"today": day("10-10")}, {("C", 2), ("E", 2)}),
    (
        "early_entry_share",
        {},
        [
            ("January", 1, 1, 100),
            ("February", 2, 1, 50),
            ("March", 4, 2, 50),
            ("April", 2, 1, 50),
        ],
    ),
    (
        "early_entry_share_coded",
        {},
        [("2023-01", 2, 1, 50), ("2023-02", 4, 1, 25), ("2023-03", 4, 1, 25)],
    ),
    ("attendance_violations", {}, []),
    ("constraint_violations", {}, []),
    ("protocol_violations", {}, {(13, "p2p_no_start"), (14, "p2p_no_start")}),
    ("prerequisite_violations", {}, [(14, "C", "C4", day("02-02"), "C2", None)]),
    (
        "xp_violations",
        {},
        {(2, "repeated_award", 2), (13, "missing_award", 0), (14, "missing_award", 0)},
    ),
    ("rebuild_ledger", {}, {(*pair, points, points) for *pair, points in LEDGER}),
    (
        "remaining_tasks_to_goal",
        {"goal": "C5"},
        {
            ("A", 0, 0, None),
            ("B", 1, 350, "C5"),
            ("C", 2, 600, "C2"),
            ("D", 3, 900, "C2"),
            ("E", 3, 900, "C2"),
        },
    ),
    (
        "replay_calls",
        {},
        {
            (1, "p2p", "accepted", None, 1),
            (2, "p2p", "accepted", None, 1),
            (3, "verter", "accepted", 13, None),
            (4, "xp", "above_max", None, None),
        },
    ),
]


@pytest.mark.parametrize(
    ("job", "parameters", "expected"), CASES, ids=[case[0] for case in CASES]
)
def test_job_matches_hand_computed_results(job, parameters, expected, spark, tmp_path):
    rows = collect_rows(
        JOBS[job](spark, write_school(tmp_path, build_example_school()), **parameters)
    )
    if isinstance(expected, set):
        assert normalize_rows(rows) == normalize_rows(expected)
    else:
        assert rows == expected
