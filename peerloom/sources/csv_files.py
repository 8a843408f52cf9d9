"""CSV file I/O: read files as numbered lines and write tables in the CSV record format."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, map_from_arrays

from peerloom.functions.columns import HOUR_US, MINUTE_US, SECOND_US, exprs, union_all
from peerloom.functions.concurrency import map_concurrently
from peerloom.functions.ordered import SkewedWindow, latest, total
from peerloom.functions.scratch import materialize
from peerloom.functions.skew import join_spread
from peerloom.schema import FEED_TABLES, STORED_TABLES, Table, get_stored_table
from peerloom.sources.folders import Folder, unique_folder_name
from peerloom.sources.records import record_pattern

# File readers ignore paths whose names start with an underscore.
_DRAFTS, _EARLIER = "_drafts", "_earlier"
# Width in bits of the line ID range reserved for each table.
_LINE_ID_BITS = 56

_FILE_KEY = ["table_name", "file_name"]
_SPLIT_KEY = [*_FILE_KEY, "split_start"]
_QUOTE_PARITY = """(octet_length(line) - octet_length(replace(line, '"'))) & 1"""
_STRIP_TRAILING_CR = r"IF(endswith(line, '\r'), left(line, length(line) - 1), line)"

_log = logging.getLogger(__name__)


def _validate_separator(separator: str) -> str:
    if len(separator) != 1 or separator in '"\r\n':
        raise ValueError(
            f"{separator!r} is not one character other than a quote or line end"
        )
    return separator


def read_lines(
    spark: SparkSession,
    sources: Mapping[str, str],
    separator: str,
    multiline: bool = False,
) -> DataFrame:
    """Read each table's file or folder in `sources` into the `import_lines` schema.

    Large files are read in parallel splits. Line numbers are derived from per-split counts to avoid
    sorting the lines. With `multiline`, quoted fields may contain line breaks and each record is
    returned as one row; otherwise an unbalanced quote only corrupts its own line.
    """
    raw_df = materialize(_scan(spark, sources, separator))
    offsets_df = materialize(_compute_split_offsets(raw_df))
    lines_df = raw_df.join(offsets_df, _SPLIT_KEY).selectExpr(
        *_FILE_KEY,
        "sep",
        "line_id_offset + position AS line_id",
        "line_no_offset + position AS line_no",
        "line",
        "odd_quotes",
        "has_open_quote",
    )
    if multiline and not offsets_df.where("has_open_quote").isEmpty():
        needs_merge = expr("(has_open_quote AND line_no > 1) IS TRUE")
        lines_df = union_all(
            [
                lines_df.where(~needs_merge),
                _merge_multiline_records(lines_df.where(needs_merge), separator),
            ]
        )
    return lines_df.withColumn("line", expr(_STRIP_TRAILING_CR)).select(
        FEED_TABLES["import_lines"].columns
    )


def read_records(
    spark: SparkSession,
    sources: Mapping[str, str],
    separator: str,
    known_plain: bool = False,
) -> DataFrame:
    """Read the `table_name`, `sep` and `line` of every record, for jobs that do not need line numbers.

    *Plain* files, which have the expected header followed by one record per line, are read directly.
    Tables with any non-plain file fall back to `read_lines`, which materializes a copy. Detecting
    those files takes one extra scan, which `known_plain` skips.
    """
    headers = {
        name: separator.join(field.header for field in STORED_TABLES[name].fields)
        for name in sources
    }
    expected_header = map_from_arrays(lit(list(headers)), lit(list(headers.values())))[
        col("table_name")
    ]
    lines_df = (
        _scan(spark, sources, separator)
        .withColumn("line", expr(_STRIP_TRAILING_CR))
        .withColumn("is_header", col("line").eqNullSafe(expected_header))
    )
    is_plain_sql = """sum(odd_quotes) = 0 AND IF(split_start = 0,
        count_if(is_header) = 1 AND min_by(is_header, position), NOT bool_or(is_header)) AS is_plain"""
    fallback_tables = []
    if not known_plain:
        non_plain_splits_df = (
            lines_df.groupBy(*_SPLIT_KEY)
            .agg(expr(is_plain_sql))
            .where("is_plain IS NOT TRUE")
        )
        fallback_tables = [
            name
            for (name,) in non_plain_splits_df.select("table_name").distinct().collect()
        ]
    record_dfs = [
        lines_df.where(~col("is_header") & ~col("table_name").isin(fallback_tables))
    ]
    if fallback_tables:
        fallback_df = read_lines(
            spark,
            {name: sources[name] for name in fallback_tables},
            separator,
            multiline=True,
        )
        record_dfs.append(
            fallback_df.where(
                col("table_name").isin(fallback_tables) & (col("line_no") > 1)
            )
        )
    return union_all(df.select("table_name", "sep", "line") for df in record_dfs)


def _scan(spark: SparkSession, sources: Mapping[str, str], separator: str) -> DataFrame:
    """Read raw lines with their input split and a `position` that is consecutive within each split."""
    return union_all(
        spark.read.text(path, lineSep="\n").selectExpr(
            f"'{get_stored_table(table).name}' AS table_name",
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS position",
            "try_validate_utf8(value) AS line",
        )
        for table, path in sources.items()
    ).withColumns(
        {"sep": lit(_validate_separator(separator)), "odd_quotes": expr(_QUOTE_PARITY)}
    )


def _compute_split_offsets(raw_df: DataFrame) -> DataFrame:
    """Compute per-split offsets that convert `position` to a file line number and a global line ID."""
    # These windows process one row per split, roughly one per scan task.
    file_window = Window.partitionBy(*_FILE_KEY)
    table_window = Window.partitionBy("table_name")
    table_offset = expr(
        f"shiftleft(array_position(array{tuple(STORED_TABLES)}, table_name) - 1, {_LINE_ID_BITS})"
    )
    last_line_no = F.sum("lines").over(file_window.orderBy("split_start"))
    last_line_id = (
        F.sum("lines").over(table_window.orderBy("file_name", "split_start"))
        + table_offset
    )
    return (
        raw_df.groupBy(*_SPLIT_KEY)
        .agg(
            *exprs(
                "max(position) AS last_position",
                "count(*) AS lines",
                "sum(odd_quotes) AS odd",
            )
        )
        .select(
            *_SPLIT_KEY,
            (last_line_no - col("last_position")).alias("line_no_offset"),
            (last_line_id - col("last_position")).alias("line_id_offset"),
            (F.sum("odd").over(file_window) > 0).alias("has_open_quote"),
        )
    )


def _merge_multiline_records(lines_df: DataFrame, separator: str) -> DataFrame:
    """Merge records spanning any number of lines. A record starts where all preceding quotes are balanced.

    Merging stops at a file's first record with a misplaced or unclosed quote. That record is then
    reported as malformed instead of consuming every line up to the next unbalanced quote.
    """
    file_window = SkewedWindow(lines_df, _FILE_KEY, ["line_no"])
    start_line_sql = "IF(quotes & 1 = 0, line_no, NULL)"
    tagged_df = file_window.look_back(
        file_window.look_back(lines_df, quotes=total("odd_quotes")),
        began=latest(start_line_sql),
    )
    balanced_sql = f"""repeat('"', int(quotes & 1)) || {_STRIP_TRAILING_CR} || repeat('"', int((quotes + odd_quotes) & 1))"""
    is_valid = expr(balanced_sql).rlike(record_pattern(separator))
    tagged_df = materialize(
        tagged_df.withColumns(
            {"began": expr(f"coalesce({start_line_sql}, began)"), "fits": is_valid}
        )
    )
    first_malformed_df = tagged_df.groupBy(*_FILE_KEY).agg(
        expr(
            "least(min(IF(fits, NULL, began)), IF(sum(odd_quotes) & 1 = 1, max(began), NULL)) AS spoilt_from"
        )
    )
    record_key_sql = "IF(line_no >= spoilt_from, line_no, began)"
    concat_lines_sql = (
        r"array_join(sort_array(collect_list(struct(line_no, line))).line, '\n')"
    )
    return (
        join_spread(tagged_df, first_malformed_df, _FILE_KEY)
        .groupBy(*_FILE_KEY, "sep", expr(f"{record_key_sql} AS record"))
        .agg(
            *exprs(
                "min(line_id) AS line_id",
                f"IF(count(line) = count(*), {concat_lines_sql}, NULL) AS line",
            )
        )
        .withColumnRenamed("record", "line_no")
    )


def _format_time_sql(column: str) -> str:
    """Build SQL that formats a time as `HH:mm:ss` plus any fractional seconds, without trailing zeros."""
    parts = (
        f"{column} div {HOUR_US}",
        f"{column} div {MINUTE_US} % 60",
        f"{column} div {SECOND_US} % 60",
    )
    hms_sql = " || ':' || ".join(f"lpad(string({part}), 2, '0')" for part in parts)
    fraction_sql = (
        f"trim(TRAILING '0' FROM lpad(string({column} % {SECOND_US}), 6, '0'))"
    )
    return f"{hms_sql} || IF({column} % {SECOND_US} = 0, '', '.' || {fraction_sql})"


def fit_on_single_lines(table_dfs: Mapping[str, DataFrame]) -> bool:
    """Return True if no string column contains a line feed. Parquet dictionaries usually avoid a full scan."""
    multiline_dfs = []
    for name, df in table_dfs.items():
        filters = [
            rf"contains({field.name}, '\n')"
            for field in STORED_TABLES[name].fields
            if field.kind == "string"
        ]
        multiline_dfs.append(df.where(" OR ".join(filters) or "false").select())
    return union_all(multiline_dfs).count() == 0


def write_csv(df: DataFrame, table: Table, path: str, separator: str) -> None:
    """Write a table to a new folder of CSV files, each with a header row."""
    columns = [
        f"{_format_time_sql(field.name) if field.kind == 'time' else field.name} AS {field.header}"
        for field in table.fields
    ]
    df.selectExpr(*columns).write.options(
        sep=_validate_separator(separator).replace("\\", "\\\\"),
        header=True,
        lineSep="\n",
        escape='"',
        # The writer quotes a line that starts with the comment character, by default `#`.
        comment='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(path)


def publish_export(
    spark: SparkSession,
    table_dfs: Mapping[str, DataFrame],
    target: str,
    separator: str,
    flat: bool = False,
) -> dict[str, str]:
    """Export tables to `target/NAME.csv` folders, or one table to `target` if `flat`, and return the paths.

    All output is staged before the previous export is archived to `target/_earlier` and the new one is
    moved into place. A rerun completes interrupted moves. Nothing else in `target` is modified.
    """
    folder = Folder(spark, target)
    version, previous = folder.newest_manifest()
    if version and "csv" not in previous:
        raise ValueError(f"{target} holds a data set; export to a folder of its own")
    if version:
        _move_into_place(folder, previous)
    name = unique_folder_name(version + 1)
    paths = {
        table: "." if flat else f"{get_stored_table(table).name}.csv"
        for table in table_dfs
    }
    conflicts = {
        entry
        for entry in _list_visible_entries(folder, ".")
        if flat or entry in paths.values()
    }
    if conflicts := conflicts - set(previous.get("entries", [])):
        raise FileExistsError(
            f"{target} holds {min(conflicts)}, which is not from an export"
        )

    def stage_table(table: str) -> None:
        write_csv(
            table_dfs[table],
            STORED_TABLES[table],
            folder.resolve(f"{_DRAFTS}/{name}/{paths[table]}"),
            separator,
        )

    map_concurrently(spark, stage_table, table_dfs)
    manifest = {
        "csv": paths,
        "separator": separator,
        "name": name,
        "entries": _list_visible_entries(folder, f"{_DRAFTS}/{name}"),
    }
    manifest["replaces"] = {
        entry: f"{_EARLIER}/{previous['name']}/{entry}"
        for entry in previous.get("entries", [])
    }
    folder.add_manifest(version + 1, manifest)
    _move_into_place(folder, manifest)
    _log.info("Exported %s to %s", ", ".join(table_dfs), folder.path)
    return {table: folder.resolve(path) for table, path in paths.items()}


def _list_visible_entries(folder: Folder, subfolder: str) -> list[str]:
    return [
        entry for entry in folder.entries(subfolder) if not entry.startswith(("_", "."))
    ]


def _list_pending_entries(folder: Folder, manifest: dict) -> list[str]:
    """List the entries of a committed export that are still in its staging folder."""
    return _list_visible_entries(folder, f"{_DRAFTS}/{manifest.get('name')}")


def _move_into_place(folder: Folder, manifest: dict) -> None:
    if pending_entries := _list_pending_entries(folder, manifest):
        for entry in _list_visible_entries(folder, "."):
            if (archive_path := manifest["replaces"].get(entry)) and not folder.has(
                archive_path
            ):
                folder.move(entry, archive_path)
        for entry in pending_entries:
            folder.move(f"{_DRAFTS}/{manifest['name']}/{entry}", entry)


def find_csv_sources(spark: SparkSession, path: str) -> dict[str, str]:
    """Return each table's CSV path from the latest export manifest, falling back to `NAME.csv` entries."""
    folder = Folder(spark, path)
    manifest = folder.newest_manifest()[1]
    if _list_pending_entries(folder, manifest):
        raise FileNotFoundError(
            f"The export to {path} was stopped before it was in place; run it again"
        )
    entries = manifest.get("csv") or {table: f"{table}.csv" for table in STORED_TABLES}
    return {
        table: folder.resolve(entry)
        for table, entry in entries.items()
        if folder.has(entry)
    }
