"""Check that the nightly update matches running its three jobs in sequence and publishes atomically."""

import datetime as dt

import pytest

from peerloom import Dataset
from peerloom.plans import changes, loading, nightly, reports
from peerloom.schema import STORED_TABLES
from tests.support import (
    SQL_STATEMENTS,
    normalize_rows,
    collect_rows,
    query,
    write_school,
    write_table,
)

DAY = dt.date(2025, 1, 1)


def summary(kind: str, name: str, table) -> tuple:
    checksum_columns = [
        column.to_pylist()
        for key, column in zip(table.schema.names, table)
        if key not in ("id", "check_id")
    ]
    return (
        kind,
        name,
        len(table),
        sum(
            value
            for column in checksum_columns
            for value in column
            if type(value) is int
        ),
    )


def test_nightly_update_matches_import_replay_and_sql_reports(
    spark, data_dir, tmp_path
):
    source = str(data_dir / "sf0.001")
    sequential_dir = tmp_path / "stepwise"
    result = nightly.nightly_update(spark, source, tmp_path / "target")
    files_df = loading.import_csv(spark, source, sequential_dir)
    changes.replay_calls(spark, source, sequential_dir)

    reference_dir = write_school(
        tmp_path / "plain",
        {
            name: collect_rows(Dataset(spark, sequential_dir).read(name))
            for name in STORED_TABLES
        },
    )
    expected = [
        ("table", name, query(reference_dir, f"FROM {name}")) for name in STORED_TABLES
    ]
    expected += [
        ("report", name, query(reference_dir, SQL_STATEMENTS[name]))
        for name in reports.REPORTS
    ]
    assert sorted(collect_rows(result)) == sorted(summary(*entry) for entry in expected)
    assert [dtype for _, dtype in result.dtypes] == [
        "string",
        "string",
        "bigint",
        "decimal(38,0)",
    ]
    published = Dataset(spark, tmp_path / "target")
    assert [normalize_rows(published.read(name)) for _, name, _ in expected] == [
        normalize_rows(table) for *_, table in expected
    ]
    assert normalize_rows(
        published.read(loading.DELIVERED_FILES).select(files_df.columns)
    ) == normalize_rows(files_df)


def test_failed_run_publishes_nothing_and_rerun_is_idempotent(spark, tmp_path):
    source = write_school(
        tmp_path / "school", {"peers": [("ann", DAY)], "tasks": [("A1", None, 10)]}
    )
    target = tmp_path / "target"
    csv_dir = tmp_path / "files"
    log_dir = str(tmp_path / "log")
    csv_dir.mkdir()
    (csv_dir / "friends.csv").write_text("id,peer_1,peer_2\n1,ann,bo\n")
    nightly.nightly_update(spark, source, target, csv_dir)
    assert collect_rows(
        Dataset(spark, target).read(loading.DELIVERED_FILES).select("status")
    ) == [("missing_parent",)]

    (csv_dir / "peers.csv").write_text("nickname,birthday\nbo,2000-01-01\n")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        nightly.nightly_update(spark, source, target, csv_dir, log_dir)
    assert (
        Dataset(spark, target).version == 1
        and Dataset(spark, target).read("friends").isEmpty()
    )

    calls = [
        (seq, "p2p", DAY, "ann", "bo", "A1", "Start", 0, None, None) for seq in (1, 2)
    ]
    write_table(tmp_path / "log" / "0.parquet", "check_calls", calls)
    first_run, second_run = (
        normalize_rows(nightly.nightly_update(spark, source, target, csv_dir, log_dir))
        for _ in range(2)
    )
    published = Dataset(spark, target)
    assert first_run == second_run and collect_rows(published.read("friends")) == [
        (1, "ann", "bo")
    ]
    assert normalize_rows(published.read("points_change")) == [("ann", -1), ("bo", 1)]
    assert collect_rows(
        published.read(changes.REJECTED_CALLS).select("seq", "status")
    ) == [(2, "already_open")]
    assert (
        collect_rows(published.read(loading.DELIVERED_FILES).select("status"))
        == [("loaded",)] * 2
    )
    assert normalize_rows(published.read(loading.REFUSED_LINES).select("line")) == [
        ("1,ann,bo",),
        ("id,peer_1,peer_2",),
    ]
