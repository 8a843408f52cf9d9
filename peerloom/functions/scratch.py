"""Scratch storage for intermediate results that survives executor loss.

Everything is stored under the shared `spark.checkpoint.dir` directory, so losing an executor costs
only its running tasks, no matter how long an iterative job has run. This module only deletes tables
and files that it created in the current process, and does so at process exit at the latest.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SMALL_INPUT_BYTES = "spark.peerloom.smallInputBytes"
_DEFAULT_SMALL_INPUT_BYTES = 16 * 1024 * 1024

# Writer option to skip the _SUCCESS marker for directories that are only exposed to readers once complete.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_folder_of_table: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_tables_in_scope: ContextVar[list[DataFrame]] = ContextVar("tables_in_scope")


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's directory under the shared checkpoint directory.

    `spark.checkpoint.dir` is optional only in local mode, where everything runs on one machine.
    """
    sc = spark.sparkContext
    if checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None):
        return f"{checkpoint_dir.rstrip('/')}/{sc.applicationId}"
    if sc.getCheckpointDir() is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="peerloom-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_scratch_file(spark: SparkSession, filename: str, content: bytes) -> str:
    """Write a file that every executor can fetch until the application ends, and return its path."""
    folder = new_scratch_folder(spark, "file")
    fs, path = _get_fs_and_path(spark, f"{folder}/{filename}")
    stream = fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    fs.deleteOnExit(path.getParent())
    return fs.makeQualified(path).toString()


def materialize(df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
    """Write `df` to a scratch table and read it back, then drop the `replacing` scratch table, if any.

    This truncates the lineage and gives Spark the actual size of the result, so the next join
    broadcasts it only if it is small enough.
    """
    spark = df.sparkSession
    folder = new_scratch_folder(spark, "table")
    df.write.options(**NO_SUCCESS_FILE).parquet(folder)
    table = spark.read.schema(df.schema).parquet(folder)
    fs, path = _get_fs_and_path(spark, folder)
    fs.deleteOnExit(path)
    _folder_of_table[table] = folder
    _tables_in_scope.get([]).append(table)
    drop_table(replacing)
    return table


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Track the scratch tables that this thread creates inside the context and drop them on exit."""
    tables = []
    token = _tables_in_scope.set(tables)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        for table in tables:
            drop_table(table)


def drop_table(table: DataFrame | None) -> None:
    """Delete a scratch table returned by `materialize`. No-op for any other input."""
    if table is not None and (folder := _folder_of_table.pop(table, None)):
        fs, path = _get_fs_and_path(table.sparkSession, folder)
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def is_small(df: DataFrame) -> bool:
    """Return whether the combined inputs of `df` are small enough for one task. Unknown sizes count as large."""
    threshold_bytes = int(
        df.sparkSession.conf.get(SMALL_INPUT_BYTES, str(_DEFAULT_SMALL_INPUT_BYTES))
    )
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return (
        sum(leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size()))
        < threshold_bytes
    )


def shared(df: DataFrame) -> DataFrame:
    """Materialize `df` for reuse, unless it is small enough that recomputing is cheaper."""
    return df if is_small(df) else materialize(df)
