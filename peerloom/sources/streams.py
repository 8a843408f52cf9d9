"""Streaming sources for a declared table: new files in an inbox folder, and a historical backfill."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from peerloom.schema import ALL_TABLES
from peerloom.sources.dataset import Dataset
from peerloom.sources.folders import Folder, unique_folder_name

BATCH_BYTES_CONF = "spark.peerloom.streamBatchBytes"
_DEFAULT_BATCH_BYTES = 64 << 30
# Split even a small backfill into several batches, so an interruption does not lose all progress.
_MIN_BACKFILL_BATCHES = 3
# By default Spark skips files over a week older than the newest one seen, which can drop moved or restored files.
_UNLIMITED_FILE_AGE = "365000d"
# The sort column of each table whose row order is significant.
_ORDER_COLUMNS = {"legacy_rows": "row_id"}


def read_parquet_stream(
    spark: SparkSession,
    schema: StructType,
    path: str,
    batch_bytes: int | None = None,
    **options,
) -> DataFrame:
    """Stream existing and new Parquet files at `path`, oldest first and regardless of file age.

    A batch takes whole files up to the configured number of bytes, or `batch_bytes` if that is less.
    """
    max_bytes = int(spark.conf.get(BATCH_BYTES_CONF, str(_DEFAULT_BATCH_BYTES)))
    options |= {
        "maxBytesPerTrigger": min(max_bytes, batch_bytes or max_bytes),
        "maxFileAge": _UNLIMITED_FILE_AGE,
    }
    return spark.readStream.schema(schema).options(**options).parquet(path)


def read_stream(
    spark: SparkSession, table: str, folder: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a table's rows from the files in `folder`, which need not exist yet."""
    if not Folder(spark, folder).has("."):
        # Spark waits for a path to appear only if it is a glob pattern.
        parent, name = str(folder).rsplit("/", 1)
        folder = f"{parent}/{{{name}}}"
    return read_parquet_stream(
        spark, ALL_TABLES[table].schema, folder, batch_bytes
    ).select(ALL_TABLES[table].columns)


def stream_table(
    source: Dataset, table: str, workspace: str, inbox: str | None
) -> DataFrame:
    """Stream a table from `inbox/NAME`, or backfill it from `source` if no inbox is given.

    The stream is always a union of both sources, so one checkpoint covers the backfill and later files.
    A source that no run has requested is empty; requested ones are recorded in a manifest under `workspace`.
    """
    spark = source.spark
    state_dir = Folder(source.spark, f"{workspace}/{table}")
    version, manifest = state_dir.newest_manifest()
    if inbox:
        updates = {"inbox": Folder(spark, inbox).resolve(table)}
        if manifest.get("inbox", updates["inbox"]) != updates["inbox"]:
            raise ValueError(
                f"This target follows {manifest['inbox']}; start a new one for another inbox"
            )
    else:
        updates = (
            {} if "folder" in manifest else _prepare_backfill(source, table, state_dir)
        )
    if manifest | updates != manifest:
        state_dir.add_manifest(version + 1, manifest := manifest | updates)
    history = read_stream(
        spark,
        table,
        manifest.get("folder", state_dir.resolve("no-history")),
        manifest.get("batch_bytes"),
    )
    return history.union(
        read_stream(spark, table, manifest.get("inbox", state_dir.resolve("no-inbox")))
    )


def _prepare_backfill(source: Dataset, table: str, state_dir: Folder) -> dict:
    """Prepare a stored table for backfill and return its source `folder` and `batch_bytes`.

    A table stored in one folder with enough files, partitioned or not, is streamed in place. Other tables and
    order-sensitive ones are first copied into that layout, only once, so a resumed stream finds the same files.
    """
    df, (folder, *other_parts) = source.read(table), source.parts(table)
    if (
        table in _ORDER_COLUMNS
        or other_parts
        or len(df.inputFiles()) < _MIN_BACKFILL_BATCHES
    ):
        folder = state_dir.resolve(unique_folder_name(1))
        rows_per_file = math.ceil(df.count() / _MIN_BACKFILL_BATCHES)
        ordered = df.orderBy(_ORDER_COLUMNS[table]) if table in _ORDER_COLUMNS else df
        ordered.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        if table in _ORDER_COLUMNS:
            Folder(source.spark, folder).date_in_name_order()
    return {
        "folder": folder,
        "batch_bytes": math.ceil(
            Folder(source.spark, folder).size() / _MIN_BACKFILL_BATCHES
        ),
    }
