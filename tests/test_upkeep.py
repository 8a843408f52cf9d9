"""Tests for merging, auditing and repairing datasets, and for erasing peers. The invalid rows are synthetic."""

import datetime as dt

import pytest
from peerloom.functions.graphs import find_nodes_reaching
from peerloom.plans import quality
from peerloom.schema import DUMP_COLUMN_ALIASES, FEED_TABLES, STORED_TABLES
from tests.support import normalize_rows, query, write_school, write_table

OLD = dt.date(2023, 12, 31)
NEW = dt.date(2024, 1, 1)
TARGET_SCHOOL = {
    "peers": [("ann", OLD)],
    "tasks": [("A1", None, 10)],
    "checks": [(7, "ann", "A1", OLD)],
}
# (table, input row, expected merge status, expected new id, expected new check id)
SITE_MERGE_CASES = [
    ("peers", ("ann", NEW), "matched", None, None),
    ("peers", ("bo", None), "invalid", None, None),
    ("peers", ("bo", NEW), "added", None, None),
    ("peers", ("ann", NEW), "repeated_key", None, None),
    ("tasks", ("B1", "B2", 1), "added", None, None),
    ("tasks", ("B2", "B1", 1), "added", None, None),
    ("tasks", ("C2", "C1", 1), "missing_parent", None, None),
    ("tasks", ("C1", "", 1), "missing_parent", None, None),
    ("checks", (3, "bo", "A1", NEW), "added", 8, None),
    ("checks", (2, "bo", "C2", NEW), "missing_parent", None, None),
    ("checks", (1, "ann", "B1", NEW), "added", 9, None),
    ("xp", (5, 1, 99), "added", 1, 9),
    ("xp", (6, 2, 1), "missing_parent", None, None),
    ("xp", (7, 7, 1), "missing_parent", None, None),
    ("p2p", (1, 3, "ann", "start", 0), "invalid", None, None),
    ("time_tracking", (1, "bo", NEW, 0, 3), "invalid", None, None),
    ("time_tracking", (4, "bo", NEW, 0, 2), "added", 1, None),
]


def to_dump_row(row_id: int, table: str, row: tuple) -> tuple:
    values = {
        DUMP_COLUMN_ALIASES.get((table, column), column): value
        for column, value in zip(STORED_TABLES[table].columns, row)
    }
    return (row_id, table, *map(values.get, FEED_TABLES["legacy_rows"].columns[2:]))


def write_school_with_dump(output_dir) -> str:
    dump_rows = [
        to_dump_row(row_id, table, row)
        for row_id, (table, row, *_) in enumerate(SITE_MERGE_CASES)
    ]
    return write_school(
        output_dir,
        TARGET_SCHOOL | {"legacy_rows": [*dump_rows, (99, "Peers", *dump_rows[0][2:])]},
    )


def test_constraint_violations_match_hand_computed_results(spark, tmp_path):
    expected = [
        *(
            ("peers", row_id, "nickname", "repeated_key", name)
            for row_id, name in enumerate(["ann", "bo", "bo", "ann"])
        ),
        ("peers", 1, "birthday", "null_value", None),
        ("tasks", 7, "parent_task", "missing_parent", ""),
        ("checks", 8, "task", "missing_parent", "A1"),
        ("xp", 13, "check_id", "missing_parent", "7"),
        ("p2p", 14, "state", "bad_state", "start"),
        ("time_tracking", 15, "state", "bad_state", "3"),
    ]
    assert normalize_rows(
        quality.constraint_violations(spark, write_school_with_dump(tmp_path))
    ) == normalize_rows(
        ("legacy", table, str(row_id), *rest) for table, row_id, *rest in expected
    )
