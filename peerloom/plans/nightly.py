"""End-to-end nightly pipeline: import files, apply calls, then publish reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from peerloom.functions.columns import union_all
from peerloom.plans import changes, loading, reports
from peerloom.schema import STORED_TABLES
from peerloom.sources.dataset import Dataset


def nightly_update(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    deliveries: str | None = None,
    call_log: str | None = None,
    separator: str = ",",
) -> DataFrame:
    """Import the delivered files, apply the logged calls, and publish the tables together with all reports.

    `deliveries` is a directory of `NAME.csv` sources and `call_log` is a Parquet table of calls; they default to
    the source's two feeds. The target stores each file's status in `delivered_files`, the lines of rejected
    files in `refused_lines`, and rejected calls in `rejected_calls`. Rejections do not fail the job.

    Each stage writes to a draft dataset inside the target, whose tables are promoted atomically at the end. Until
    then, readers see the previous snapshot, and an interrupted run resumes from the draft when rerun. Returns one
    row per table and report, with its row count and the sum of its non-id integer columns.
    """
    published = Dataset.branch(spark, source, target)
    latest_path = published.folder.path if published.version else source
    draft = Dataset.branch(spark, latest_path, published.draft_folder)
    loading.import_deliveries(draft, source, deliveries, separator)
    changes.apply_calls(draft, changes.read_call_log(call_log, spark, source))
    reports.publish_reports(spark, draft.tables(), draft.folder.path)
    published.publish(*Dataset(spark, draft.folder.path).for_adoption())
    return union_all(
        _summarize_output(kind, name, published.read(name))
        for kind, names in (("table", STORED_TABLES), ("report", reports.REPORTS))
        for name in names
    )


def _summarize_output(kind: str, name: str, rows: DataFrame) -> DataFrame:
    integer_columns = [
        field.name
        for field in rows.drop("id", "check_id").schema
        if isinstance(field.dataType, IntegralType)
    ]
    sum_expr = (
        " + ".join(
            f"coalesce(sum(CAST({column} AS decimal(28))), 0)"
            for column in integer_columns
        )
        or "0"
    )
    return rows.selectExpr(
        f"'{kind}' AS kind",
        f"'{name}' AS name",
        "count(*) AS row_count",
        f"CAST({sum_expr} AS decimal(38)) AS number_sum",
    )
