"""Streaming ingestion that updates checks, reviews, tests, XP awards and the points ledger together."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StructField, StructType

from peerloom.functions.columns import exprs, union_all
from peerloom.functions.ordered import number_rows
from peerloom.functions.scratch import materialize
from peerloom.operators.inserts import classify_inserts
from peerloom.operators.ledger import PAIR_KEY, starts_to_ledger_rows, rebuild_ledger
from peerloom.operators.outcomes import checks_by_id
from peerloom.schema import FEED_TABLES, STORED_TABLES
from peerloom.sources.dataset import (
    ShallowClone,
    Change,
    Dataset,
    append_change,
    replace_change,
)
from peerloom.sources.folders import Folder
from peerloom.sources.streams import read_parquet_stream
from peerloom.sources.tables import Tables
from peerloom.streaming.checks import REJECTED_XP, route_awards
from peerloom.streaming.sink import Sink
from peerloom.streaming.totals import ChainedQuery, KeyedTotals

STREAMED_TABLES = ("checks", "p2p", "verter", "xp")
REJECTED_ROWS = "rejected_rows"
_UNSCREENED = STREAMED_TABLES[:3]
_LEDGER = "transferred_points"
# Partition directory value that Spark and Hive use for nulls.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_arrivals(
    spark: SparkSession, input_dir: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the files under `input_dir/NAME` for every streamed table, tagging each row with its `table_name`.

    All tables share one stream ordered by file modification time. Regardless of batch boundaries, a review is
    never processed before its check, nor an award before the reviews written ahead of it. Each table may have its
    own subdirectories; those named `column=value` supply that column, as in any partitioned table.

    `origin` records each row's lineage: the file's modification time, the `file` path relative to `input_dir`
    and the zero-based `row` index within that file.
    """
    fields = {
        field.name: field
        for name in STREAMED_TABLES
        for field in STORED_TABLES[name].schema
    }.values()
    pattern = f"{input_dir}/{{{','.join(STREAMED_TABLES)}}}"
    stream_df = read_parquet_stream(
        spark, StructType(list(fields)), pattern, batch_bytes, recursiveFileLookup=True
    )
    depth = len(re.findall("[^/]+", Folder(spark, input_dir).path))
    relative_path = regexp_replace(
        "_metadata.file_path", rf"\A([^/]+/+){{{depth}}}", ""
    )
    origin = "struct(_metadata.file_modification_time AS modified, place AS file, _metadata.row_index AS row)"
    return stream_df.withColumn("place", relative_path).select(
        *[
            coalesce(field.name, _parse_partition_value(field)).alias(field.name)
            for field in fields
        ],
        substring_index("place", "/", 1).alias("table_name"),
        expr(origin).alias("origin"),
    )


def _parse_partition_value(field: StructField) -> Column:
    """Parse a partition value from the path in `place`, which is escaped twice: as a directory name and as a URI."""
    value = regexp_extract("place", f"/{field.name}=([^/]*)/", 1)
    for _ in range(2):
        value = url_decode(replace(value, lit("+"), lit("%2B")))
    has_partition = col("place").contains(f"/{field.name}=")
    return when(has_partition & (value != _NULL_PARTITION), value.cast(field.dataType))


def start_school(
    history: Tables, stream_df: DataFrame, sink: Sink, validate: bool = False
) -> ChainedQuery:
    """Load the history without validation, rebuild the ledger from it, and then ingest the stream.

    Each incoming Start row for a known check credits its reviewer with one point. Per-pair totals are held in
    keyed state, so no batch reads the ledger. An incoming award is stored only if it passes XP validation;
    otherwise it is written to `rejected_xp` with its status.

    If `validate` is set, each incoming row must first satisfy the constraints described in `classify_inserts`,
    checked against the stored rows, the rows accepted earlier in `origin` order, and the history's peers. Invalid
    rows have no effect and are written to `rejected_rows` with their origin and status. In this mode, a file
    delivered twice is applied only once.
    """
    dataset = sink.dataset
    ledger = KeyedTotals(dataset, _LEDGER, STORED_TABLES[_LEDGER].schema, PAIR_KEY)

    def build_initial_changes() -> list[Change | ShallowClone]:
        return [
            *(
                replace_change(name, history[name])
                for name in ("tasks", *STREAMED_TABLES)
            ),
            *ledger.raised_by(rebuild_ledger(history)),
            replace_change(
                REJECTED_XP, history.xp.limit(0).withColumn("status", lit(""))
            ),
            *(
                [
                    replace_change(
                        REJECTED_ROWS,
                        _create_empty_df(dataset.spark, stream_df.schema, "status"),
                    )
                ]
                if validate
                else []
            ),
        ]

    def build_batch_changes(batch_df: DataFrame) -> list[Change | ShallowClone]:
        if not validate:
            return build_table_changes(materialize(batch_df))
        classified_df = _validate_arrivals(
            dataset.tables().including(peers=history.peers), batch_df
        )
        rejected_change = append_change(
            REJECTED_ROWS, classified_df.where("status <> 'accepted'")
        )
        return [
            *build_table_changes(classified_df.where("status = 'accepted'")),
            rejected_change,
        ]

    def build_table_changes(batch_df: DataFrame) -> list[Change | ShallowClone]:
        table_names = sorted(
            name for (name,) in batch_df.select("table_name").distinct().collect()
        )
        new_rows = {
            name: batch_df.where(col("table_name") == name).select(
                STORED_TABLES[name].columns
            )
            for name in table_names
        }
        changes = [
            append_change(name, new_rows[name])
            for name in table_names
            if name in _UNSCREENED
        ]
        stored = dataset.tables()
        tables = stored.including(
            **{
                change.table: stored[change.table].union(change.rows)
                for change in changes
            }
        )
        if "p2p" in new_rows:
            changes += ledger.raised_by(
                starts_to_ledger_rows(tables, new_rows["p2p"].where("state = 'Start'"))
            )
        if "xp" in new_rows:
            changes += route_awards(tables, new_rows["xp"], "xp")
        return changes

    return ledger.run_behind(
        lambda: sink.start(
            stream_df, build_batch_changes, opening=build_initial_changes
        )
    )


def _validate_arrivals(tables: Tables, batch_df: DataFrame) -> DataFrame:
    """Add an insert `status` to each row. An award's id stays reserved even if XP validation later rejects it."""
    tables = tables.including(xp=union_all([tables.xp, tables[REJECTED_XP]]))
    numbered_df = number_rows(batch_df, ["origin"], "row_id")
    inserts_df = union_all(
        [
            numbered_df,
            _create_empty_df(batch_df.sparkSession, FEED_TABLES["legacy_rows"].schema),
        ]
    )
    return materialize(
        classify_inserts(tables, inserts_df).select(*batch_df.columns, "status")
    )


def _create_empty_df(
    spark: SparkSession, schema: StructType, *string_columns: str
) -> DataFrame:
    return (
        spark.createDataFrame([], schema)
        .limit(0)
        .select("*", *[lit("").alias(name) for name in string_columns])
    )


def read_standings(dataset: Dataset) -> DataFrame:
    """Return attempts, stored XP, rejected awards and net points for each peer in the checks or the ledger."""
    tables = dataset.tables()
    awards_df = (
        union_all([tables.xp, tables[REJECTED_XP].select("check_id", "status")])
        .groupBy("check_id")
        .agg(*exprs("sum(xp_amount) AS xp", "count(status) AS rejected_awards"))
    )
    attempts_df = (
        checks_by_id(tables)
        .join(awards_df, "check_id", "left")
        .withColumn("attempts", lit(1))
    )
    points_df = tables[_LEDGER].selectExpr(
        "stack(2, checking_peer, points_amount, checked_peer, -points_amount) AS (peer, points_change)"
    )
    totals = [
        f"coalesce(sum({name}), 0) AS {name}"
        for name in ("attempts", "xp", "rejected_awards", "points_change")
    ]
    return union_all([attempts_df, points_df]).groupBy("peer").agg(*exprs(*totals))
