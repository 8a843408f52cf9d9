"""Tests for looking up incoming keys in large tables. The import data is synthetic."""

import datetime as dt
import re

from peerloom.plans import quality
from tests.support import normalize_rows, write_school
from tests.test_physical_plans import explain_plan


def test_finds_sparse_keys_without_casting_stored_ids_to_string(
    crowded_spark, tmp_path
):
    stored_keys = {key for key in range(-200, 3000) if key % 3} | {-(2**63), 2**63 - 1}
    incoming_keys = [
        *range(-300, 3300, 31),
        -(2**63),
        1 - 2**63,
        2**63 - 2,
        2**63 - 1,
        9000,
        9000,
    ]
    lines = [
        *(("xp", f"{key},1,1") for key in incoming_keys),
        ("peers", "ann,2000-01-01"),
        ("friends", "1,ann,ann"),
    ]
    rows_by_table = {
        "peers": [("ann", dt.date(2000, 1, 1))],
        "xp": [(key, 1, 1) for key in stored_keys],
        "import_lines": [
            (n, f"{table}.csv", table, ",", n + 2, line)
            for n, (table, line) in enumerate(lines)
        ],
    }
    violations_df = quality.key_violations(
        crowded_spark, write_school(tmp_path, rows_by_table)
    )
    assert not re.search(r"cast\(id#\w+ as string\)", explain_plan(violations_df))
    assert normalize_rows(violations_df) == normalize_rows(
        [
            *(
                ("xp", str(key), True, 1, n)
                for n, key in enumerate(incoming_keys)
                if key in stored_keys
            ),
            ("xp", "9000", False, 2, incoming_keys.index(9000)),
            ("peers", "ann", True, 1, len(incoming_keys)),
        ]
    )
