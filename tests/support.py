"""Helpers for writing small school datasets to disk and comparing results."""

import importlib
import pkgutil
from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

import peerloom
from peerloom.functions.scratch import materialize
from peerloom.plans.catalog import JOBS
from peerloom.schema import ALL_TABLES


def _load_sql_statements() -> dict[str, str]:
    modules = pkgutil.walk_packages(peerloom.__path__, "peerloom.")
    return {
        name.lower(): statement
        for module in modules
        if module.name.endswith("_sql")
        for name, statement in vars(importlib.import_module(module.name)).items()
        if name.lower() in JOBS
    }


# Reference DuckDB query for each job, loaded from the constant named after the job in a `*_sql` module.
SQL_STATEMENTS = _load_sql_statements()


def write_table(path: Path, table: str, rows: Iterable[tuple]) -> None:
    table_spec = ALL_TABLES[table]
    records = [dict(zip(table_spec.columns, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(table_spec.schema)), path
    )


def write_school(data_dir: Path, rows_by_table: Mapping[str, list[tuple]]) -> str:
    """Write a school dataset as Parquet, creating empty tables for any that are not provided."""
    for table in ALL_TABLES:
        write_table(data_dir / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(data_dir)


def query(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against a dataset."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for table in ALL_TABLES:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(statement).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def normalize_rows(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Round floats to nine decimal places and sort rows for order-independent comparison."""
    if isinstance(rows, DataFrame | pa.Table):
        rows = collect_rows(rows)
    return sorted(
        (
            tuple(round(v, 9) if isinstance(v, float) else v for v in row)
            for row in rows
        ),
        key=repr,
    )


def count_reads(monkeypatch: pytest.MonkeyPatch, module: ModuleType) -> Counter:
    """Patch `module.materialize` and return a counter of how many subsequent calls read each input file."""
    reads = Counter()

    def materialize_spy(
        rows: DataFrame, replacing: DataFrame | None = None
    ) -> DataFrame:
        reads.update(rows.inputFiles())
        return materialize(rows, replacing)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return reads


def parse_time_us(text: str) -> int:
    """Parse `HH:mm` or `HH:mm:ss` into microseconds since midnight."""
    hours, minutes, seconds = (*map(int, text.split(":")), 0)[:3]
    return ((hours * 60 + minutes) * 60 + seconds) * 1_000_000
