"""Tests for the command-line interface."""

import datetime as dt
from pathlib import Path

import pytest

from peerloom import Dataset
from peerloom.cli import main, parse_arguments
from peerloom.plans.catalog import JOBS, get_job_summary
from tests.support import SQL_STATEMENTS, normalize_rows, query


def test_docs_list_every_job_with_its_summary():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [
        name
        for name, job in JOBS.items()
        if f"| `{name}` | {get_job_summary(job)} |" not in jobs_doc
    ] == []


def test_options_match_job_signature():
    args = parse_arguments(
        ["frequent_leavers", "school", "--today", "2025-01-31", "--more-than", "5"]
    )
    assert (args["today"], args["more_than"], args["days"]) == (
        dt.date(2025, 1, 31),
        5,
        360,
    )
    assert parse_arguments(["load_dataset", "backup", "--by-date"])["by_date"] is True


def test_rejects_option_from_another_job(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(
            ["publish_reports", "school", "--report", "lucky_days", "--block", "G"]
        )
    assert "--block" in capsys.readouterr().err


def test_prints_result_or_writes_parquet(spark, odd_dir, tmp_path, capsys):
    main(["points_change", odd_dir, "--rows", "2"])
    assert "only showing top 2 rows" in capsys.readouterr().out

    main(["points_change", odd_dir, "--output", str(tmp_path / "result")])
    assert normalize_rows(
        spark.read.parquet(str(tmp_path / "result"))
    ) == normalize_rows(query(odd_dir, SQL_STATEMENTS["points_change"]))


def test_publishes_single_report_with_its_options(spark, odd_dir, tmp_path):
    main(
        [
            "publish_reports",
            odd_dir,
            "--target",
            str(tmp_path),
            "--report",
            "early_arrivals",
            "--at-least",
            "30",
        ]
    )
    expected = query(
        odd_dir, f"FROM ({SQL_STATEMENTS['early_arrivals']}) WHERE arrivals >= 30"
    )
    assert (
        normalize_rows(Dataset(spark, tmp_path).read("early_arrivals"))
        == normalize_rows(expected)
        != []
    )
