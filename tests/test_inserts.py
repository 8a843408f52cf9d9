"""Compare streaming inserts with a row-by-row reference implementation. The invalid rows are synthetic."""

import datetime as dt
import os
import random

import pytest

from peerloom import open_tables
from peerloom.operators.inserts import classify_inserts
from peerloom.plans import live
from peerloom.schema import STORED_TABLES
from peerloom.streaming import inserts
from tests.support import (
    SQL_STATEMENTS,
    normalize_rows,
    query,
    write_school,
    write_table,
)
from tests.test_upkeep import to_dump_row

DAY = dt.date(2025, 1, 1)


def generate_random_inserts(seed: int, count: int) -> list[tuple[str, tuple]]:
    """Generate rows with low-cardinality keys, so many duplicate a key or arrive before their parent row."""
    rng = random.Random(seed)

    def generate_value(field):
        if rng.random() < (0.02 if field.required else 0.08):
            return None
        if field.allowed:
            return rng.choice(
                [*field.allowed] * 5 + ["start" if field.kind == "string" else 3]
            )
        if field.kind == "string":
            return rng.choice(["", "a", "a ", "A", *"1234567bcdefgh"])
        return DAY if field.kind == "date" else rng.randrange(30)

    table_names = rng.choices([*STORED_TABLES, "tasks", "checks"], k=count)
    return [
        (name, tuple(map(generate_value, STORED_TABLES[name].fields)))
        for name in table_names
    ]


def apply_inserts_sequentially(
    rows: list[tuple[str, tuple]], existing_rows: dict[str, list[tuple]]
) -> tuple[list[str], dict[str, dict]]:
    tables = {
        name: {row[0]: row for row in existing_rows.get(name, [])}
        for name in STORED_TABLES
    }
    statuses = []
    for name, row in rows:
        field_values = list(zip(STORED_TABLES[name].fields, row))
        foreign_keys = [
            (field.parent, value)
            for field, value in field_values
            if field.parent and value is not None
        ]
        if any(field.required and value is None for field, value in field_values):
            statuses.append("null_value")
        elif any(
            field.allowed and value not in field.allowed
            for field, value in field_values
        ):
            statuses.append("bad_state")
        elif row[0] in tables[name]:
            statuses.append("repeated_key")
        elif any(
            key not in tables[parent] and (parent, key) != (name, row[0])
            for parent, key in foreign_keys
        ):
            statuses.append("missing_parent")
        else:
            statuses.append("accepted")
            tables[name][row[0]] = row
    return statuses, tables


def to_dump_rows(rows: list[tuple[str, tuple]]) -> list[tuple]:
    return [to_dump_row(row_id, *row) for row_id, row in enumerate(rows)]


@pytest.mark.parametrize("school", ["odd", "crowded"])
def test_unordered_dump_is_validated_in_row_id_order(school, schools, tmp_path):
    rows = generate_random_inserts(1, 900)
    source = write_school(
        tmp_path,
        {"legacy_rows": random.Random(2).sample(to_dump_rows(rows), len(rows))},
    )
    expected = normalize_rows(
        (row_id, rows[row_id][0], status)
        for row_id, status in enumerate(apply_inserts_sequentially(rows, {})[0])
    )
    assert len({status for *_, status in expected}) == 5
    assert (
        normalize_rows(live.stream_checked_inserts(schools[school][0], source))
        == expected
    )
    assert (
        normalize_rows(query(source, SQL_STATEMENTS["stream_checked_inserts"]))
        == expected
    )


def test_long_task_chain_is_accepted_only_on_second_attempt(spark, tmp_path):
    chain = [("tasks", (f"t{number}", f"t{number - 1}", 1)) for number in range(1, 150)]
    rows = [*chain, ("tasks", ("t0", "t0", 1)), *chain, *chain]
    tables = open_tables(
        spark, write_school(tmp_path, {"legacy_rows": to_dump_rows(rows)})
    )
    result = classify_inserts(
        tables, tables["legacy_rows"].union(tables["legacy_rows"])
    ).orderBy("row_id")
    assert [row.status for row in result.collect()] == apply_inserts_sequentially(
        rows, {}
    )[0]
