"""Jobs that import and export a dataset's tables as CSV.

Loading only checks constraints: it does not transfer review points or apply the XP award rules. Each
job publishes all its tables atomically, so an interrupted run leaves the target unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_extract, xxhash64

from peerloom.functions.columns import union_all
from peerloom.functions.scratch import materialize, new_scratch_folder, shared
from peerloom.functions.skew import join_spread
from peerloom.operators import imports
from peerloom.operators.constraints import constraint_violations, count_bad_rows
from peerloom.schema import FEED_TABLES, STORED_TABLES, Table, get_stored_table
from peerloom.sources.csv_files import (
    find_csv_sources,
    fit_on_single_lines,
    publish_export,
    read_lines,
    read_records,
)
from peerloom.sources.dataset import (
    Change,
    Dataset,
    append_change,
    open_tables,
    replace_change,
    upsert_change,
)
from peerloom.sources.records import (
    DELIVERY_SEPARATORS,
    field_pattern,
    parse_records,
    get_target_tables,
    to_typed_rows,
    unquote_sql,
    with_parsed_fields,
)
from peerloom.sources.tables import Tables

LOAD_VIOLATIONS = "load_violations"
QUARANTINE = "quarantine"
DELIVERED_FILES = "delivered_files"
REFUSED_LINES = "refused_lines"
# Per-job logs of processed lines, and the columns that uniquely identify a line.
IMPORT_LOG = "import_log"
APPEND_LOG = "append_log"
_LINE = [*imports.FILE_KEY, "line_no", "digest"]


class RejectedDataError(ValueError):
    """Raised when a job run with `strict` finds a constraint violation."""


def _create_table_change(table: Table, rows: DataFrame, by_date: bool) -> Change:
    if by_date and "date" in table.columns:
        # Rebalance to write few files per date while still splitting skewed dates across tasks.
        return replace_change(
            table.name, rows.hint("rebalance", "date"), partition_by=["date"]
        )
    return replace_change(table.name, rows)


def load_dataset(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    separator: str = ",",
    by_date: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Load all ten tables atomically from a directory of CSV sources.

    `source` contains an export, or a `NAME.csv` file or directory for each table. Returns one row
    per table with checksums and `loaded`. If any row violates a constraint, no table is published and
    the violations are written to the target's `load_violations`, with file and line number for malformed
    lines; `strict` then also raises an error. `by_date` partitions tables by `date` where they have one.
    """
    sources = find_csv_sources(spark, source)
    if missing := [table for table in STORED_TABLES if table not in sources]:
        raise FileNotFoundError(f"{source} has no CSV source for {', '.join(missing)}")
    records = read_records(spark, sources, separator)

    def parse_table(table: Table) -> DataFrame:
        table_records = records.where(f"table_name = '{table.name}'")
        return to_typed_rows(
            with_parsed_fields(table_records, [table.at_stored_width()], [separator]),
            table,
        )

    dataset = Dataset.at(spark, target)
    staged = dataset.stage(
        *(
            _create_table_change(table, parse_table(table), by_date)
            for table in STORED_TABLES.values()
        )
    )
    tables = dataset.tables(staged)
    violations = materialize(constraint_violations(tables))
    is_valid = violations.isEmpty()
    summary = imports.table_checksums(tables)
    if is_valid:
        summary = summary.withColumn("bad_rows", lit(0))
    else:
        staged = {}
        summary = summary.join(count_bad_rows(tables, violations), "table_name", "left")
        # Malformed lines are staged as all-null rows, so only tables with a null key can contain them.
        null_key_tables = (
            violations.where("row_key IS NULL")
            .select("table_name")
            .distinct()
            .collect()
        )
        if null_key_tables:
            violations = _violations_by_line(
                spark,
                tables,
                {name: sources[name] for (name,) in null_key_tables},
                separator,
            )
    empty_locations = spark.sql(
        "SELECT string(NULL) AS file_name, bigint(NULL) AS line_no LIMIT 0"
    )
    dataset.commit(
        staged
        | dataset.stage(
            replace_change(LOAD_VIOLATIONS, union_all([violations, empty_locations]))
        )
    )
    if strict and not is_valid:
        raise RejectedDataError(
            f"Nothing was loaded; see {LOAD_VIOLATIONS} in {dataset.folder.path}"
        )
    return summary.selectExpr(
        "table_name",
        "rows_read",
        "coalesce(bad_rows, 0L) AS bad_rows",
        "text_chars",
        "number_sum",
        f"{is_valid} AS loaded",
    )


def _violations_by_line(
    spark: SparkSession, tables: Tables, sources: dict[str, str], separator: str
) -> DataFrame:
    """Return the malformed lines in `sources`, plus the constraint violations in the remaining rows."""
    lines = read_lines(spark, sources, separator, multiline=True).where("line_no > 1")
    records = materialize(
        with_parsed_fields(
            lines,
            [STORED_TABLES[name].at_stored_width() for name in sources],
            [separator],
        )
    )
    well_formed = {
        name: to_typed_rows(records.where("reason IS NULL"), STORED_TABLES[name])
        for name in sources
    }
    malformed = records.where("reason IS NOT NULL").selectExpr(
        "table_name",
        "bad_column AS column_name",
        "reason AS rule",
        "line AS value",
        "file_name",
        "line_no",
    )
    return union_all(
        [constraint_violations(tables.including(**well_formed)), malformed]
    )


def copy_dataset(
    spark: SparkSession, source: str, target: str | None = None, by_date: bool = False
) -> DataFrame:
    """Deep copy the ten tables so that they share no files with any other dataset.

    If the target is the source, this compacts each table. Returns the table checksums.
    """
    tables = open_tables(spark, source)
    dataset = Dataset.at(spark, target)
    dataset.publish(
        *(
            _create_table_change(table, tables[name], by_date)
            for name, table in STORED_TABLES.items()
        )
    )
    return imports.table_checksums(dataset.tables())


def _read_delivery(
    spark: SparkSession,
    source: str,
    table: str | None,
    path: str | None,
    separator: str,
    multiline: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return the raw lines and materialized records from `path`, defaulting to the `import_lines` feed."""
    if path is None:
        lines = open_tables(spark, source).import_lines
        separators = DELIVERY_SEPARATORS
        if table is not None:
            lines = lines.where(col("table_name") == get_stored_table(table).name)
    else:
        if not (
            sources := {table: str(path)} if table else find_csv_sources(spark, path)
        ):
            raise FileNotFoundError(
                f"{path} has no source NAME.csv; say which table its files are for"
            )
        lines = read_lines(spark, sources, separator, multiline)
        separators = [separator]
    return lines, materialize(parse_records(lines, separators))


def _build_appends(accepted: DataFrame) -> list[Change]:
    return [
        append_change(table.name, to_typed_rows(accepted, table))
        for table in get_target_tables(accepted)
    ]


def _filter_unlogged_records(
    dataset: Dataset, log_table: str, records: DataFrame
) -> DataFrame:
    records = records.withColumn("digest", xxhash64("line"))
    return (
        materialize(records.join(dataset.read(log_table), _LINE, "left_anti"))
        if dataset.has(log_table)
        else records
    )


def _build_log_and_quarantine_changes(
    log_table: str, validated: DataFrame
) -> list[Change]:
    """Build the changes that log the validated records and quarantine the rejected lines."""
    rejected = validated.where("status <> 'accepted'")
    return [
        append_change(
            QUARANTINE,
            rejected.select(
                *FEED_TABLES["import_lines"].columns, "status", "reason", "bad_column"
            ),
        ),
        append_change(log_table, validated.select(*_LINE, "status")),
    ]


def import_csv(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    table: str | None = None,
    path: str | None = None,
    separator: str = ",",
    strict: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Append CSV files to the stored tables, all-or-nothing per file, and return one row per file.

    Files at `path` are loaded into `table`, or matched to tables by name (`NAME.csv`) if it is omitted.
    Without `path`, the `import_lines` feed is used. Each line is a record, unless `multiline` allows quoted
    line breaks. Reimporting a file adds nothing, because its keys already exist. With `strict`, any
    rejected file raises an error and nothing is published.
    """
    dataset = Dataset.branch(spark, source, target)
    lines, records = _read_delivery(spark, source, table, path, separator, multiline)
    files = materialize(imports.validate_files(dataset.tables(), lines, records))
    if strict and (first_rejected := files.where("status <> 'loaded'").first()):
        raise RejectedDataError(
            f"{first_rejected.file_name} was refused for {first_rejected.status}"
        )
    dataset.publish(*_build_loaded_file_appends(records, files))
    return files


def _build_loaded_file_appends(records: DataFrame, files: DataFrame) -> list[Change]:
    loaded_files = files.where("status = 'loaded'")
    accepted = join_spread(records, loaded_files, imports.FILE_KEY, "left_semi").select(
        "table_name", "cells"
    )
    # Sort by table so that each append can skip the other tables' records.
    return _build_appends(materialize(accepted.sortWithinPartitions("table_name")))


def import_deliveries(
    dataset: Dataset, source: str, path: str | None, separator: str
) -> None:
    """Import files as `import_csv` does, and upsert each file's status keyed by name and content hash.

    Files already loaded are skipped. Rejected files are retried whenever a new file arrives, since it
    may contain their missing dependencies. Their lines are only stored on the first attempt.
    """
    lines, records = _read_delivery(
        dataset.spark, source, None, path, separator, multiline=False
    )
    new_files = pending_files = materialize(
        lines.groupBy(*imports.FILE_KEY).agg(
            expr("bit_xor(xxhash64(line_no, line)) AS digest")
        )
    )
    if dataset.has(DELIVERED_FILES):
        known_files = dataset.read(DELIVERED_FILES)
        if (
            new_files := materialize(
                pending_files.join(known_files, pending_files.columns, "left_anti")
            )
        ).isEmpty():
            return
        pending_files = materialize(
            pending_files.join(
                known_files.where("status = 'loaded'"),
                pending_files.columns,
                "left_anti",
            )
        )
        lines, records = (
            join_spread(rows, pending_files, imports.FILE_KEY, "left_semi")
            for rows in (lines, records)
        )
        records = materialize(records)
    files = materialize(
        imports.validate_files(dataset.tables(), lines, records).join(
            pending_files, imports.FILE_KEY
        )
    )
    rejected_files = (
        files.where("status <> 'loaded'")
        .join(new_files, new_files.columns, "left_semi")
        .select(*new_files.columns, "status")
    )
    dataset.publish(
        *_build_loaded_file_appends(records, files),
        upsert_change(DELIVERED_FILES, files, pending_files.columns),
        append_change(
            REFUSED_LINES, join_spread(lines, rejected_files, imports.FILE_KEY)
        ),
    )


def locate_load_errors(
    spark: SparkSession,
    source: str,
    table: str | None = None,
    path: str | None = None,
    separator: str = ",",
    multiline: bool = False,
) -> DataFrame:
    """Return the line, reason and column of the first error in each file that `import_csv` would reject.

    Files are selected as in `import_csv`. This job is read-only, and tables missing from the dataset
    are treated as empty.
    """
    dataset = Dataset(spark, source)

    def read_or_empty(name: str) -> DataFrame:
        return (
            dataset.read(name)
            if dataset.has(name)
            else spark.createDataFrame([], STORED_TABLES[name].schema).limit(0)
        )

    _, records = _read_delivery(spark, source, table, path, separator, multiline)
    return imports.find_first_errors(Tables(open_table=read_or_empty), records)


def import_csv_quarantine(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    table: str | None = None,
    path: str | None = None,
    separator: str = ",",
) -> DataFrame:
    """Append valid CSV records, quarantine the rest, and return one row per new record.

    Files are selected as in `import_csv`. Rejected lines are written unchanged to the `quarantine`
    table. `import_log` tracks all processed lines, so reruns skip them.
    """
    dataset = Dataset.branch(spark, source, target)
    _, records = _read_delivery(spark, source, table, path, separator, multiline=False)
    records = _filter_unlogged_records(dataset, IMPORT_LOG, records)
    validated = materialize(
        imports.validate_records(dataset.tables(), records).sortWithinPartitions(
            "table_name"
        )
    )
    dataset.publish(
        *_build_appends(validated.where("status = 'accepted'")),
        *_build_log_and_quarantine_changes(IMPORT_LOG, validated),
    )
    return validated.select("line_id", "table_name", "status")


def append_rows(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    table: str = "time_tracking",
    path: str | None = None,
    separator: str = ",",
) -> DataFrame:
    """Append a table's valid records with new sequential ids, ignoring the input ids, and return them.

    Files are selected as in `import_csv`. Rejected lines are written to the `quarantine` table.
    `append_log` tracks all processed lines, so reruns do not append duplicates.
    """
    table_def = get_stored_table(table)
    if table_def.key != "id":
        raise ValueError(
            f"The rows of {table} are not numbered; import them with their keys"
        )
    dataset = Dataset.branch(spark, source, target)
    _, records = _read_delivery(spark, source, table, path, separator, multiline=False)
    records = _filter_unlogged_records(dataset, APPEND_LOG, records)
    validated = shared(
        imports.validate_for_append(dataset.tables(), table_def, records)
    )
    accepted = validated.where("status = 'accepted'").select(
        "line_id", *table_def.columns
    )
    new_rows = imports.with_next_ids(dataset.read(table), accepted, "line_id")
    dataset.publish(
        append_change(table, new_rows.select(table_def.columns)),
        *_build_log_and_quarantine_changes(APPEND_LOG, validated),
    )
    return new_rows.select("id", "line_id", *table_def.columns[1:])


def _export(
    spark: SparkSession,
    source: str,
    table: str | None,
    target: str | None,
    separator: str,
) -> DataFrame:
    """Export one or all tables, and read back each record's `table_name`, `row_key` and `line`."""
    tables = open_tables(spark, source)
    table_dfs = {name: tables[name] for name in ([table] if table else STORED_TABLES)}
    export_dirs = publish_export(
        spark,
        table_dfs,
        target or new_scratch_folder(spark, "export"),
        separator,
        flat=bool(table),
    )
    return (
        read_records(
            spark, export_dirs, separator, known_plain=fit_on_single_lines(table_dfs)
        )
        .withColumn("first", regexp_extract("line", field_pattern(separator), 0))
        .selectExpr("table_name", f"{unquote_sql('first')} AS row_key", "line")
    )


def export_csv(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    table: str = "time_tracking",
    separator: str = ";",
) -> DataFrame:
    """Export one table as CSV, overwriting the target's previous export, and return one row per record."""
    key_field = get_stored_table(table).fields[0]
    return _export(spark, source, table, target, separator).select(
        col("row_key").cast(key_field.data_type).alias(key_field.name), "line"
    )


def export_dataset(
    spark: SparkSession, source: str, target: str | None = None, separator: str = ","
) -> DataFrame:
    """Export all ten tables as a backup that `load_dataset` restores without loss."""
    return _export(spark, source, None, target, separator)
