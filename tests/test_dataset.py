"""Check that publishing to a dataset is atomic and leaves existing files unchanged."""

from pathlib import Path

import pytest

from peerloom import Dataset
from peerloom.plans import loading, reports
from peerloom.schema import STORED_TABLES
from peerloom.sources import dataset as dataset_module
from peerloom.sources.dataset import append_change, replace_change, upsert_change
from peerloom.sources.folders import ConcurrentPublishError, Folder
from tests.support import SQL_STATEMENTS, normalize_rows, collect_rows, query


def test_failed_write_publishes_no_tables(spark, tmp_path):
    Dataset(spark, tmp_path).publish(replace_change("first", spark.range(2)))
    failing_df = spark.range(1).selectExpr("string(raise_error('disk full')) AS id")
    with pytest.raises(Exception, match="disk full"):
        Dataset(spark, tmp_path).publish(
            append_change("first", spark.range(5)), replace_change("second", failing_df)
        )

    reopened = Dataset(spark, tmp_path)
    assert normalize_rows(reopened.read("first")) == [(0,), (1,)]
    assert not reopened.has("second")


def test_readers_have_snapshot_isolation(spark, tmp_path):
    dataset = Dataset(spark, tmp_path)
    dataset.publish(replace_change("numbers", spark.range(1)))
    snapshot, (old_part,) = dataset.tables(), dataset.parts("numbers")
    dataset.publish(replace_change("numbers", spark.range(7, 8)))

    assert collect_rows(snapshot["numbers"]) == [(0,)]
    assert collect_rows(Dataset(spark, tmp_path).read("numbers")) == [(7,)]
    assert dataset.superseded() == [old_part]


def test_rejects_publish_from_stale_writer(spark, tmp_path):
    first_writer = Dataset(spark, tmp_path)
    second_writer = Dataset(spark, tmp_path)
    first_writer.publish(winner="first")
    with pytest.raises(ConcurrentPublishError):
        second_writer.publish(winner="second")
    assert Dataset(spark, tmp_path).marks == {"winner": "first"}


def test_finds_latest_manifest_for_any_history_length(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    assert folder.newest_manifest() == (0, {})
    for version in range(1, 19):
        folder.add_manifest(version, {"is": version})
        assert folder.newest_manifest() == (version, {"is": version})


def test_branch_does_not_modify_source(spark, odd_dir, odd_rows, tmp_path):
    original_paths = sorted(Path(odd_dir).rglob("*"))
    extra_df = spark.sql("SELECT 99L AS id, 'x' AS peer_1, 'y' AS peer_2")
    Dataset.branch(spark, odd_dir, tmp_path / "first").publish(
        append_change("friends", extra_df)
    )
    Dataset.branch(spark, tmp_path / "first", tmp_path / "second").publish()

    branch = Dataset(spark, tmp_path / "second")
    assert normalize_rows(branch.read("friends")) == normalize_rows(
        [*odd_rows["friends"], (99, "x", "y")]
    )
    assert normalize_rows(branch.read("peers")) == normalize_rows(odd_rows["peers"])
    assert sorted(Path(odd_dir).rglob("*")) == original_paths


def test_full_copy_writes_independent_files_partitioned_by_date(
    spark, odd_dir, odd_rows, tmp_path
):
    loading.copy_dataset(spark, odd_dir, tmp_path, by_date=True)

    copy = Dataset(spark, tmp_path)
    for name in STORED_TABLES:
        assert normalize_rows(copy.read(name)) == normalize_rows(odd_rows[name])
        assert all(str(tmp_path) in part for part in copy.parts(name))
    assert any(
        "/date=2023-10-10/" in file for file in copy.read("time_tracking").inputFiles()
    )


def test_compacting_small_parts_preserves_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dataset_module, "_PARTS_PER_MERGE", 2)
    dataset = Dataset(spark, tmp_path)
    for step in range(6):
        df = spark.range(step, step + 2, numPartitions=1).selectExpr(
            "id", f"{step} AS step"
        )
        dataset.publish(upsert_change("latest", df, ["id"]), append_change("log", df))

    assert len(dataset.parts("latest")) == len(dataset.parts("log")) == 3
    assert normalize_rows(dataset.read("latest")) == normalize_rows(
        (key, min(key, 5)) for key in range(7)
    )
    assert normalize_rows(dataset.read("log")) == normalize_rows(
        (step + offset, step) for step in range(6) for offset in (0, 1)
    )


def test_append_preserves_earlier_upserts(spark, tmp_path):
    def make_df(start, end, label):
        return spark.range(start, end).selectExpr("id", f"'{label}' AS label")

    dataset = Dataset(spark, tmp_path)
    dataset.publish(replace_change("table", make_df(0, 2, "old")))
    dataset.publish(upsert_change("table", make_df(1, 3, "new"), ["id"]))
    dataset.publish(append_change("table", make_df(3, 4, "added")))

    assert normalize_rows(dataset.read("table")) == [
        (0, "old"),
        (1, "new"),
        (2, "new"),
        (3, "added"),
    ]


def test_draft_parts_are_published_without_copying_and_can_be_superseded(
    spark, tmp_path
):
    dataset = Dataset(spark, tmp_path / "first")
    published_parts = []
    for size in (1, 2):
        draft = Dataset.branch(spark, dataset.folder.path, dataset.draft_folder)
        draft.publish(
            replace_change("numbers", spark.range(size)),
            append_change("log", spark.range(size)),
        )
        assert dataset.superseded() == []
        dataset.publish(*draft.for_adoption())
        published_parts += draft.parts("numbers")
    assert (dataset.superseded(), dataset.parts("numbers")) == (
        published_parts[:1],
        published_parts[1:],
    )
    moved_dataset = Dataset(spark, (tmp_path / "first").rename(tmp_path / "second"))
    assert normalize_rows(moved_dataset.read("log")) == [(0,), (0,), (1,)]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table 'peers'"):
        Dataset(spark, tmp_path).read("peers")


def test_published_reports_match_reference_sql_and_are_replaced_individually(
    spark, odd_dir, tmp_path
):
    reports.publish_reports(spark, odd_dir, tmp_path)
    counts = reports.publish_reports(
        spark, odd_dir, tmp_path, "finished_block", block="no such block"
    )

    assert collect_rows(counts) == [("finished_block", 0)]
    published = Dataset(spark, tmp_path)
    for name in reports.REPORTS.keys() - {"finished_block"}:
        assert normalize_rows(published.read(name)) == normalize_rows(
            query(odd_dir, SQL_STATEMENTS[name])
        ), name
