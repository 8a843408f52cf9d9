"""Ingest records from incoming CSV deliveries into typed staging tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from peerloom.functions.columns import exprs, union_all
from peerloom.functions.scratch import materialize
from peerloom.operators.imports import FILE_KEY
from peerloom.schema import FEED_TABLES
from peerloom.sources.dataset import Change, Dataset, append_change
from peerloom.sources.records import parse_records, get_target_tables, to_typed_rows
from peerloom.streaming.sink import Sink

REJECTED_LINES = "rejected_lines"
_FILE_COUNTS = "file_counts"
_COUNT_EXPRESSIONS = {
    "landed": "count_if(line_id IS NOT NULL AND fault IS NULL)",
    "malformed": "count_if(fault = 'malformed')",
    "invalid": "count_if(fault <> 'malformed')",
}


def start_import_files(lines: DataFrame, sink: Sink) -> StreamingQuery:
    """Route a stream with the `import_lines` schema to `staged_NAME` tables and `rejected_lines`.

    Only row-level validation runs here; primary and foreign keys are checked by the import.
    """

    def build_changes(batch: DataFrame) -> list[Change]:
        records = materialize(parse_records(batch))
        valid_records = records.where("fault IS NULL")
        rejected_records = records.where("fault IS NOT NULL").select(
            *FEED_TABLES["import_lines"].columns, "fault", "reason", "bad_column"
        )
        counts = (
            union_all([records, batch.where("line_no = 1").select(*FILE_KEY)])
            .groupBy(*FILE_KEY)
            .agg(
                *exprs(
                    *[f"{expr} AS {name}" for name, expr in _COUNT_EXPRESSIONS.items()]
                )
            )
        )
        staging_changes = [
            append_change(
                f"staged_{table.name}",
                to_typed_rows(valid_records, table, "line_id", "file_name"),
            )
            for table in get_target_tables(valid_records)
        ]
        return [
            append_change(_FILE_COUNTS, counts),
            append_change(REJECTED_LINES, rejected_records),
            *staging_changes,
        ]

    return sink.start(lines, build_changes)


def read_import_files(dataset: Dataset) -> DataFrame:
    """Return each file's cumulative counts of landed, malformed and invalid records."""
    sum_exprs = exprs(*[f"sum({name}) AS {name}" for name in _COUNT_EXPRESSIONS])
    return dataset.read(_FILE_COUNTS).groupBy(*FILE_KEY).agg(*sum_exprs)
