"""Tests for reading and writing CSV. The malformed lines and edge-case names are synthetic."""

import csv
import datetime as dt
import gzip
from pathlib import Path

import pytest

from peerloom import Dataset, open_tables
from peerloom.plans import loading
from peerloom.schema import STORED_TABLES
from peerloom.sources.csv_files import find_csv_sources, read_lines, read_records
from peerloom.sources.folders import Folder
from peerloom.sources.records import parse_records
from tests.odd_school import EDGE_CASE_NAMES, BIRTHDAYS, TIMES
from tests.support import (
    SQL_STATEMENTS,
    normalize_rows,
    collect_rows,
    query,
    write_school,
)

DAY = dt.date(2024, 2, 29)

# (table, line, expected), where expected is the parsed cells or, for a malformed line, (reason, column).
PARSE_CASES = [
    ("xp", "007,-0,-2147483648", ["7", "0", "-2147483648"]),
    ("xp", '"1",,"3"', ["1", None, "3"]),
    ("xp", "1,2,2147483648", ("bad_value", "xp_amount")),
    ("xp", "9223372036854775808,x,1", ("bad_value", "id")),
    ("xp", '1,"",3', ("bad_value", "check_id")),
    ("xp", "1, 2,3", ("bad_value", "check_id")),
    ("xp", "+1,2,3", ("bad_value", "id")),
    ("xp", "1,2,3\n", ("bad_value", "xp_amount")),
    ("xp", "1,2", ("field_count", None)),
    ("xp", "1,2,3,", ("field_count", None)),
    ("xp", "", ("field_count", None)),
    ("xp", None, ("unreadable", None)),
    ("XP", "1,2,3", ("unreadable", None)),
    ("friends", '1,"a,""b""", c\\', ["1", 'a,"b"', " c\\"]),
    ("friends", '1,"",', ["1", "", None]),
    ("friends", '1,"' + '""' * 50_000 + '",b', ["1", '"' * 50_000, "b"]),
    ("friends", '1,"a,b', ("bad_quotes", None)),
    ("friends", '1,a"b",c', ("bad_quotes", None)),
    ("friends", '1,"a" ,c', ("bad_quotes", None)),
    ("peers", "a,0001-01-01", ["a", "0001-01-01"]),
    ("peers", "a,0000-12-31", ("bad_value", "birthday")),
    ("peers", "a,1900-02-29", ("bad_value", "birthday")),
    ("peers", "a,2024-2-29", ("bad_value", "birthday")),
    ("verter", "1,1,Start,23:59:59.05", ["1", "1", "Start", "86399050000"]),
    ("verter", "1,1,Start,24:00:00", ("bad_value", "time_us")),
    ("verter", "1,1,Start,10:00:00.1234567", ("bad_value", "time_us")),
]

VALID_SCHOOL = {
    "peers": [(name, BIRTHDAYS[n % 4]) for n, name in enumerate(EDGE_CASE_NAMES)],
    "tasks": [("", None, 0), ("second", "", -1)],
    "checks": [
        (2**63 - 1 - n, name, "", DAY) for n, name in enumerate(EDGE_CASE_NAMES)
    ],
    "p2p": [
        (-(2**63) + n, 2**63 - 1, '"', "Start", time) for n, time in enumerate(TIMES)
    ],
    "xp": [(1, 2**63 - 1, 2**31 - 1)],
    "transferred_points": [(1, "", "#hash", -5), (2, "", "", 2**31)],
    "friends": [(n, name, name) for n, name in enumerate(EDGE_CASE_NAMES)],
    "time_tracking": [(5, "", DAY, 10, 1)],
}


def write_valid_school(folder: Path) -> str:
    return write_school(folder / "school", VALID_SCHOOL)


def test_parses_records_strictly(spark, tmp_path):
    lines = [
        (n, "file", table, ",", n + 2, line)
        for n, (table, line, _) in enumerate(PARSE_CASES)
    ]
    records = parse_records(
        open_tables(spark, write_school(tmp_path, {"import_lines": lines})).import_lines
    )
    parsed_rows = collect_rows(
        records.orderBy("line_id").select("cells", "reason", "bad_column")
    )
    for (cells, *error), (table, line, expected) in zip(
        parsed_rows, PARSE_CASES, strict=True
    ):
        assert (
            cells[: len(STORED_TABLES[table].fields)] if cells else tuple(error)
        ) == expected, line


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    records = [
        f'{n},"two\r\nlines",x' if n % 7 == 0 else f"{n},a,b" for n in range(2, 300)
    ]
    (tmp_path / "a.csv").write_bytes(
        "\r\n".join(['odd "header', *records, ""]).encode()
    )
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"header\n\n\xff\xfe\nlast"))

    lines = read_lines(session, {"friends": str(tmp_path)}, ",", multiline=True)
    assert collect_rows(lines.orderBy("line_id").select("line")) == [
        (line,) for line in ['odd "header', *records, "header", "", None, "last"]
    ]
    assert normalize_rows(lines.where("line_no = 1").select("line")) == normalize_rows(
        [("header",), ('odd "header',)]
    )


@pytest.mark.parametrize("stray", [[], ["id,check_id,xp_amount"]])
def test_only_first_line_is_treated_as_header(stray, spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    records = [*(f"{n},1,1" for n in range(300)), "", *stray]
    (tmp_path / "xp.csv").write_bytes(
        "\r\n".join(["id,check_id,xp_amount", *records, ""]).encode()
    )
    assert normalize_rows(
        read_records(session, {"xp": str(tmp_path)}, ",")
    ) == normalize_rows(("xp", ",", line) for line in records)


@pytest.mark.parametrize(
    "rest", [['1,"a', "2", "3"], ['1,"a', "2", '3,"b', "4"], ['1,a"b', '2,c"d']]
)
def test_unbalanced_quote_does_not_merge_lines(rest, spark, tmp_path):
    records = ["header", '0,"two\nlines",x', *rest]
    (tmp_path / "a.csv").write_text("\n".join(records))
    lines = read_lines(spark, {"friends": str(tmp_path)}, ",", multiline=True)
    assert collect_rows(lines.orderBy("line_no").select("line")) == [
        (record,) for record in records
    ]


def test_field_with_many_newlines_round_trips(spark, tmp_path):
    peers = [("a" + "\n" * 100_005 + "z", DAY)]
    school = write_school(tmp_path / "school", {"peers": peers})
    assert loading.export_dataset(spark, school, tmp_path / "export").count() == 1
    loading.load_dataset(spark, tmp_path / "export", tmp_path / "target", strict=True)
    assert collect_rows(Dataset(spark, tmp_path / "target").read("peers")) == peers


@pytest.mark.parametrize(
    ("separator", "by_date"), [(",", False), (":", True), ("\\", False)]
)
def test_export_and_load_round_trip_is_lossless(separator, by_date, spark, tmp_path):
    loading.export_dataset(
        spark, write_valid_school(tmp_path), tmp_path / "export", separator
    )
    load_result = loading.load_dataset(
        spark, tmp_path / "export", tmp_path / "target", separator, by_date
    )

    summary = {row[0]: row[1:] for row in collect_rows(load_result)}
    restored = {
        name: normalize_rows(Dataset(spark, tmp_path / "target").read(name))
        for name in STORED_TABLES
    }
    assert restored == {
        name: normalize_rows(VALID_SCHOOL.get(name, [])) for name in STORED_TABLES
    }
    assert summary["verter"] == (0, 0, 0, 0, True)
    assert summary["xp"] == (1, 0, 0, 1 + 2**63 - 1 + 2**31 - 1, True)
    assert summary["time_tracking"] == (
        1,
        0,
        0,
        5 + (DAY - dt.date(1970, 1, 1)).days + 10 + 1,
        True,
    )
    assert summary["friends"][2] == 2 * sum(map(len, EDGE_CASE_NAMES))


def test_no_table_is_loaded_if_any_row_is_invalid(spark, tmp_path):
    sources = {
        "peers": ["ann,2000-01-01", "bo,2000-01-01", "bo,2001-01-01"],
        "friends": ["1,ann,nobody", "2,ann,bo", "3,,nobody"],
        "time_tracking": ["1,ann,2024-01-01,10:00:00,3", "not a record"],
        "tasks": ["A1,,many"],
    }
    for name in STORED_TABLES:
        (tmp_path / f"{name}.csv").write_text(
            "\n".join(["header", *sources.get(name, [])])
        )

    summary = loading.load_dataset(spark, tmp_path, tmp_path / "target")
    assert normalize_rows(
        summary.where("rows_read > 0 OR loaded").select(
            "table_name", "rows_read", "bad_rows"
        )
    ) == normalize_rows(
        [("peers", 3, 2), ("friends", 3, 2), ("time_tracking", 2, 2), ("tasks", 1, 1)]
    )
    target = Dataset(spark, tmp_path / "target")
    assert not any(map(target.has, STORED_TABLES))
    assert normalize_rows(target.read(loading.LOAD_VIOLATIONS)) == normalize_rows(
        [
            *[("peers", "bo", "nickname", "repeated_key", "bo", None, None)] * 2,
            ("friends", "1", "peer_2", "missing_parent", "nobody", None, None),
            ("friends", "3", "peer_2", "missing_parent", "nobody", None, None),
            ("friends", "3", "peer_1", "null_value", None, None, None),
            ("time_tracking", "1", "state", "bad_state", "3", None, None),
            (
                "time_tracking",
                None,
                None,
                "field_count",
                "not a record",
                f"file:{tmp_path}/time_tracking.csv",
                3,
            ),
            (
                "tasks",
                None,
                "max_xp",
                "bad_value",
                "A1,,many",
                f"file:{tmp_path}/tasks.csv",
                2,
            ),
        ]
    )


def test_export_overwrites_previous_output_and_is_readable_by_standard_parsers(
    spark, odd_dir, tmp_path
):
    export_dir = tmp_path / "export"
    loading.export_csv(spark, odd_dir, export_dir, "friends", ";")
    loading.export_csv(spark, write_valid_school(tmp_path), export_dir, "friends", ";")

    records = []
    for part in export_dir.glob("*.csv"):
        with part.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file, delimiter=";")
        assert header == ["id", "peer_1", "peer_2"]
        records += [(int(key), *names) for key, *names in rows]
    assert normalize_rows(records) == normalize_rows(VALID_SCHOOL["friends"])
    reader = spark.read.options(
        sep=";",
        header=True,
        multiLine=True,
        lineSep="\n",
        escape='"',
        recursiveFileLookup=True,
    )
    assert reader.csv(str(export_dir)).count() == len(records)


@pytest.mark.parametrize("moves", [3, 14])
def test_rerun_completes_interrupted_export(
    moves, spark, empty_dir, tmp_path, monkeypatch
):
    school = write_school(tmp_path / "school", {"xp": [(1, 2, 3)]})
    export_dir = tmp_path / "export"
    original_move = Folder.move
    loading.export_dataset(spark, empty_dir, export_dir)
    remaining_moves = iter(range(moves))

    def failing_move(folder, *names):
        if next(remaining_moves, None) is None:
            raise OSError("power cut")
        original_move(folder, *names)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Folder, "move", failing_move)
        loading.export_dataset(spark, school, export_dir)
    with pytest.raises(FileNotFoundError, match="stopped"):
        find_csv_sources(spark, export_dir)
    assert collect_rows(loading.export_dataset(spark, school, export_dir)) == [
        ("xp", "1", "1,2,3")
    ]
    assert sorted(path.stem for path in export_dir.glob("*.csv")) == sorted(
        STORED_TABLES
    )


def test_export_does_not_overwrite_unmanaged_files(spark, empty_dir, tmp_path):
    (tmp_path / "xp.csv").write_text("mine")
    with pytest.raises(FileExistsError, match="xp.csv"):
        loading.export_dataset(spark, empty_dir, tmp_path)
    assert (tmp_path / "xp.csv").read_text() == "mine"


def test_files_and_import_lines_are_validated_identically(spark, tmp_path):
    files = {
        "a": [
            "h",
            '"ann,2000-01-01',
            "bo,2000-01-01",
            'cy",2000-01-01',
            "di,2000-01-01",
        ],
        "b": ["h", "bo,2000-01-01"],
    }
    lines = [
        (name, "peers", ",", n, line)
        for name, file_lines in files.items()
        for n, line in enumerate(file_lines, start=1)
    ]
    school = write_school(
        tmp_path / "school",
        {"import_lines": [(n, *line) for n, line in enumerate(lines)]},
    )
    (tmp_path / "peers.csv").mkdir()
    for name, file_lines in files.items():
        (tmp_path / "peers.csv" / name).write_text("\n".join(file_lines))

    def collect_with_basenames(result):
        return normalize_rows(
            (Path(file).name, *rest) for file, _, *rest in collect_rows(result)
        )

    for path in (None, tmp_path / "peers.csv"):
        actual = collect_with_basenames(
            loading.import_csv(spark, school, None, "peers", path)
        )
        assert actual == [("a", 4, 2, "bad_records"), ("b", 1, 1, "bad_records")]
    errors = loading.locate_load_errors(
        spark, tmp_path / "no school yet", path=tmp_path
    ).drop("line_id")
    actual = collect_with_basenames(errors)
    assert actual == [
        ("a", 2, "bad_quotes", None, files["a"][1]),
        ("b", 2, "repeated_key", "nickname", files["b"][1]),
    ]


def test_import_is_atomic_per_file_and_idempotent(spark, tmp_path):
    school = write_valid_school(tmp_path)
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "good.csv").write_text('header\nthird~second~1\n"four\nth"~third~2\n')
    (input_dir / "bad.csv").write_text("header\nfifth~~1\nsixth~~many\n")
    (input_dir / "dependent.csv").write_text("header\nseventh~fifth~1\n")

    def run_import():
        result = loading.import_csv(
            spark,
            school,
            tmp_path / "target",
            "tasks",
            str(input_dir),
            "~",
            multiline=True,
        )
        return {Path(row[0]).stem: row[-1] for row in collect_rows(result)}

    assert run_import() == {
        "good": "loaded",
        "bad": "bad_records",
        "dependent": "missing_parent",
    }
    assert run_import()["good"] == "bad_records"
    assert normalize_rows(
        Dataset(spark, tmp_path / "target").read("tasks")
    ) == normalize_rows(
        [*VALID_SCHOOL["tasks"], ("third", "second", 1), ("four\nth", "third", 2)]
    )


def test_strict_import_with_rejected_file_publishes_nothing(spark, odd_dir, tmp_path):
    with pytest.raises(loading.RejectedDataError):
        loading.import_csv(spark, odd_dir, tmp_path, "peers", strict=True)
    assert Dataset(spark, tmp_path).version == 0


def test_append_is_idempotent_and_quarantines_invalid_rows(
    spark, odd_dir, odd_rows, tmp_path
):
    loading.append_rows(spark, odd_dir, tmp_path)
    assert loading.append_rows(spark, odd_dir, tmp_path).isEmpty()

    target = Dataset(spark, tmp_path)
    new_rows = [
        (key, *rest)
        for key, _, *rest in collect_rows(query(odd_dir, SQL_STATEMENTS["append_rows"]))
    ]
    assert new_rows and normalize_rows(target.read("time_tracking")) == normalize_rows(
        odd_rows["time_tracking"] + new_rows
    )
    quarantined = collect_rows(target.read(loading.QUARANTINE).select("status"))
    assert {("missing_parent",), ("malformed",)} <= set(quarantined)
    records = [
        line
        for line in odd_rows["import_lines"]
        if line[2] == "time_tracking" and line[4] != 1
    ]
    assert len(quarantined) + len(new_rows) == len(records)
