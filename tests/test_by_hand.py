"""Check jobs against hand-computed results for four synthetic peers and six checks, and verify report sort order."""

import datetime as dt

import pytest

from peerloom.plans.catalog import JOBS
from tests.support import normalize_rows, collect_rows, write_school

D1 = dt.date(2024, 1, 30)
D2 = dt.date(2024, 1, 31)
D3 = dt.date(2024, 3, 1)
ANN, BO, CY, DI = PEERS = "ann", "bo", "cy", "di"


def numbered(*rows: tuple) -> list[tuple]:
    return [(number, *row) for number, row in enumerate(rows, start=1)]


def make_event(
    kind: str, peer: str, reviewer: str | None, task: str, state: str
) -> tuple:
    return (kind, D3, peer, reviewer, task, state, 0, None, None)


def award(check_id: int, amount: int | None) -> tuple:
    return ("xp", D3, None, None, None, None, None, check_id, amount)


# A header followed by deliberately invalid records.
CSV_LINES = [
    "h",
    "1,1,ann,Start,10:00:00",
    "020,77,,start,10:00:00",
    "20,1,ann,Start,",
    "21,1,ann,Start,25:00:00",
    '"',
]
SCHOOL = {
    "peers": [(peer, D1) for peer in PEERS],
    "tasks": [("A1", None, 10), ("A2", "A1", 10), ("A3", "A2", 10), ("Intro", None, 0)],
    "checks": numbered(
        (BO, "A1", D1),
        (BO, "A1", D2),
        (CY, "A1", D1),
        (ANN, "A1", D3),
        (CY, "A2", D2),
        (ANN, "A2", D1),
    ),
    "p2p": numbered(
        *[
            (1, ANN, "Start", 10),
            (1, ANN, "Success", 30),
            (2, CY, "Start", 10),
            (2, CY, "Success", 20),
        ],
        *[
            (3, ANN, "Start", 20),
            (3, ANN, "Success", 60),
            (4, BO, "Start", 5),
            (4, BO, "Start", 6),
        ],
        *[(4, BO, "Success", 8), (5, ANN, "Start", 40), (6, BO, "Failure", 50)],
    ),
    "verter": numbered((1, "Failure", 70), (3, "Start", 70), (3, "Success", 80)),
    "xp": numbered((2, 7), (3, 11), (4, 10), (2, 9), (5, 1), (6, 2), (9, 1)),
    "transferred_points": numbered(
        (ANN, BO, 3), (BO, CY, 4), (CY, ANN, 5), (BO, ANN, 2), (CY, BO, 1)
    ),
    "friends": numbered((ANN, BO), (BO, ANN), (CY, DI)),
    "recommendations": numbered((BO, ANN), (BO, ANN), (ANN, ANN)),
    "time_tracking": numbered(
        *[(ANN, D1, 0, 1), (ANN, D1, 15, 2), (ANN, D1, 25, 1), (ANN, D1, 70, 2)],
        *[
            (BO, D1, 5, 1),
            (BO, D1, 8, 1),
            (BO, D1, 40, 2),
            (ANN, D2, 30, 1),
            (ANN, D3, 1, 1),
            (ANN, D3, 9, 2),
        ],
    ),
    "check_calls": numbered(
        make_event("p2p", CY, ANN, "A2", "Start"),
        make_event("p2p", CY, ANN, "A2", "Success"),
        make_event("p2p", DI, BO, "A1", "Failure"),
        make_event("p2p", BO, ANN, "A2", "Start"),
        make_event("verter", BO, None, "A1", "Start"),
        make_event("verter", DI, None, "A1", "Start"),
        award(5, 3),
        award(2, None),
    ),
    "import_lines": [
        (n, "file", "p2p", ",", n, line) for n, line in enumerate(CSV_LINES, start=1)
    ],
}


def build_expected_awards(pending_status: str) -> list[tuple]:
    statuses = [
        "accepted",
        "above_max",
        "accepted",
        "accepted",
        pending_status,
        "check_failed",
        "unknown_check",
    ]
    return [(*row, status) for row, status in zip(SCHOOL["xp"], statuses)]


EXPECTED_LEDGER = [
    (ANN, BO, 1, 4, "updated"),
    (ANN, CY, None, 1, "inserted"),
    *(
        (payee, payer, key, points, "unchanged")
        for key, payee, payer, points in SCHOOL["transferred_points"][1:]
    ),
]
EXPECTED_MONTHLY_ROWS = [
    ("2024-01", 5, 2, 2, 1, 3),
    ("2024-03", 1, 1, 0, 0, 1),
    (None, 6, 3, 2, 1, 3),
]
EXPECTED = {
    "check_outcomes": [
        (1, BO, "A1", D1, 10, "success", "failure", "failure", None),
        (2, BO, "A1", D2, 10, "success", "none", "success", 9),
        (3, CY, "A1", D1, 20, "success", "success", "success", 11),
        (4, ANN, "A1", D3, 5, "success", "none", "success", 10),
        (5, CY, "A2", D2, 40, "open", "none", "pending", 1),
        (6, ANN, "A2", D1, None, "failure", "none", "failure", 2),
    ],
    "earned_xp": [(4, ANN, "A1", 10), (2, BO, "A1", 9), (3, CY, "A1", 11)],
    "earned_xp_coded": [
        (3, ANN, "A1", 10),
        (6, ANN, "A2", 2),
        (1, BO, "A1", 7),
        (4, BO, "A1", 9),
        (2, CY, "A1", 11),
        (5, CY, "A2", 1),
    ],
    "most_checked_tasks": [(D1, "A1", 2), (D2, "A1", 1), (D2, "A2", 1), (D3, "A1", 1)],
    "net_transfers_coded": [
        (1, 4, ANN, BO, 1),
        (4, 1, BO, ANN, -1),
        (2, 5, BO, CY, 3),
        (5, 2, CY, BO, -3),
        (3, None, CY, ANN, 5),
    ],
    "ledger_reconciliation": [
        (ANN, BO, 3, 1, 2, "different"),
        (BO, CY, 4, 0, 4, "not_in_log"),
        (CY, ANN, 5, 0, 5, "not_in_log"),
        (ANN, CY, 0, 2, -2, "not_in_ledger"),
    ],
    "task_blocks": [("A1", "A", 4), ("A2", "A", 2), ("A3", "A", 0), ("Intro", None, 0)],
    "peer_transcript": [
        (BO, "A1", 2, 1, D1, D2, 2, 9),
        (CY, "A1", 1, 0, D1, D1, 1, 11),
        (ANN, "A1", 1, 0, D3, D3, 1, 10),
        (CY, "A2", 1, 0, D2, None, None, None),
        (ANN, "A2", 1, 1, D1, None, None, None),
    ],
    "unlocked_tasks": [
        *((peer, "Intro", None, 0) for peer in PEERS),
        *[
            (DI, "A1", None, 0),
            (ANN, "A2", D3, 1),
            (BO, "A2", D2, 0),
            (CY, "A2", D1, 1),
        ],
    ],
    "task_difficulty": [
        ("A1", 3, 3, 2 / 3, 1 / 3, 1),
        ("A2", 2, 0, 0.0, None, None),
        *((task, 0, 0, None, None, None) for task in ("A3", "Intro")),
    ],
    "xp_leaderboard": [
        (BO, 16, 1, None),
        (ANN, 12, 2, 4),
        (CY, 12, 2, 4),
        (DI, 0, 4, 12),
    ],
    "check_activity_totals": [
        (block, *month) for block in ("A", None) for month in EXPECTED_MONTHLY_ROWS
    ],
    "cohort_retention": [("2024-01", 0, 3, 3, 1.0), ("2024-01", 2, 1, 3, 1 / 3)],
    "peer_profile": [
        (ANN, 2, 1, 12, 3, -4, 1, 1, 3, D3),
        (BO, 2, 1, 16, 2, 2, 1, 0, 1, D2),
        (CY, 2, 1, 12, 1, 2, 1, 0, 0, D2),
        (DI, 0, 0, 0, 0, 0, 1, 0, 0, None),
    ],
    "campus_breaks": [(2, ANN, D1, 15, 25, 10)],
    "daily_attendance": [
        (ANN, D1, 0, 70, 2, 60, 0),
        (BO, D1, 5, 40, 1, 32, 1),
        (ANN, D2, 30, None, 0, 0, 1),
        (ANN, D3, 1, 9, 1, 8, 0),
    ],
    "campus_occupancy": [(D1, 2, 8, 2), (D3, 1, 1, 1)],
    "attendance_streaks": [(ANN, 3, 2, 2, D1, D2), (BO, 1, 1, 1, D1, D1)],
    "attendance_violations": [(BO, D1, 2, 1), (ANN, D2, 1, 0)],
    "off_campus_reviews": [
        (2, CY, BO, D2, 10, False, False),
        (3, ANN, CY, D1, 20, False, False),
        (4, BO, ANN, D3, 5, True, False),
        (5, ANN, CY, D2, 40, False, False),
    ],
    "friends_time_together": [(ANN, BO, 1, 22)],
    "reviewer_scorecard": [
        (ANN, 3, 2, 0, 1, 2, 1, 30e-6),
        (BO, 2, 1, 1, 0, 1, 0, 3e-6),
        (CY, 1, 1, 0, 0, 1, 0, 10e-6),
    ],
    "overlapping_reviews": [(1, ANN, D1, 10, 30, 1), (3, ANN, D1, 20, 60, 1)],
    "friend_review_bias": [(ANN, 1, 1, 1.0, 1.0)],
    "points_balance_history": [
        *[(ANN, D1, 2, 0, 2), (ANN, D2, 1, 0, 3), (ANN, D3, 0, 2, 1)],
        *[
            (BO, D1, 0, 1, -1),
            (BO, D2, 0, 1, -2),
            (BO, D3, 2, 0, 0),
            (CY, D1, 0, 1, -1),
            (CY, D2, 1, 1, -1),
        ],
    ],
    "prerequisite_closure": [("A2", "A1", 1), ("A3", "A2", 1), ("A3", "A1", 2)],
    "friend_circles": [(ANN, ANN, 2), (BO, ANN, 2), (CY, CY, 2), (DI, CY, 2)],
    "nearest_helper": [(ANN, ANN, 0), (BO, BO, 0), (CY, CY, 0), (DI, CY, 1)],
    "review_rings": [(ANN, CY, BO, 3)],
    "validate_xp": build_expected_awards("check_pending"),
    "validate_xp_coded": build_expected_awards("accepted"),
    "rebuild_ledger_coded": [
        (ANN, BO, 1, 1),
        (CY, BO, 1, 1),
        (ANN, CY, 1, 1),
        (BO, ANN, 2, 2),
    ],
    "add_p2p_events": numbered(
        ("already_open", None, None),
        ("accepted", 5, None),
        ("not_open", None, None),
        ("accepted", None, 4),
    ),
    "add_p2p_events_coded": numbered(
        ("accepted", None, 1),
        ("accepted", None, 1),
        ("no_check", None, None),
        ("accepted", None, 4),
    ),
    "add_verter_events": [(5, "accepted", 2), (6, "no_passed_review", None)],
    "add_verter_events_coded": [(5, "accepted", 2), (6, "no_passed_review", None)],
    "add_xp_awards": [(7, 5, 3, "check_pending"), (8, 2, None, "invalid")],
    "add_xp_awards_coded": [(7, 5, 3, "accepted"), (8, 2, None, "invalid")],
    "apply_point_transfers": EXPECTED_LEDGER,
    "apply_point_transfers_coded": [*EXPECTED_LEDGER, (BO, DI, None, 1, "inserted")],
    "malformed_records": [
        (5, "p2p", "bad_value", "time_us"),
        (6, "p2p", "bad_quotes", None),
    ],
    "null_violations": [(3, "p2p", "checking_peer"), (4, "p2p", "time_us")],
    "key_violations": [("p2p", "1", True, 1, 2), ("p2p", "20", False, 2, 3)],
    "orphan_rows": [
        ("delivered", "p2p", "3", "check_id", "77"),
        ("stored", "xp", "7", "check_id", "9"),
    ],
    "domain_violations": [("delivered", "p2p", 3, "start")],
    "locate_load_errors": [("file", "p2p", 2, 2, "repeated_key", "id", CSV_LINES[1])],
}
PARAMETERS = {"nearest_helper": {"task": "A1"}}

SORT_KEYS = {
    **dict.fromkeys(
        [
            "early_arrivals",
            "earned_xp",
            "earned_xp_coded",
            "passed_two_not_third",
            "recommended_reviewers",
        ],
        lambda row: row.peer,
    ),
    **dict.fromkeys(
        ["points_change", "points_change_from_net"], lambda row: -row.points_change
    ),
    "early_entry_share_coded": lambda row: row.month,
    "finished_block": lambda row: -row.day.toordinal(),
    "most_checked_tasks": lambda row: row.day,
    "recommended_reviewers_coded": lambda row: (row.peer, row.votes),
}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(job, spark, tmp_path):
    result = JOBS[job](spark, write_school(tmp_path, SCHOOL), **PARAMETERS.get(job, {}))
    assert normalize_rows(collect_rows(result)) == normalize_rows(EXPECTED[job])


@pytest.mark.parametrize("job", SORT_KEYS)
def test_report_is_sorted_by_expected_key(job, schools):
    keys = [SORT_KEYS[job](row) for row in JOBS[job](*schools["small"]).collect()]
    assert len(set(keys)) > 5 and keys == sorted(keys)
