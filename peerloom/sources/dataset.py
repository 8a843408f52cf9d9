"""A folder of Parquet tables with atomic multi-table commits.

A plain folder with one `NAME.parquet` per table is already a valid dataset. Once a job publishes
to a dataset, its manifest lists the Parquet folders, or *parts*, that make up each table. An
append therefore writes only the new rows, regardless of table size.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from peerloom.functions.columns import union_all
from peerloom.functions.concurrency import map_concurrently
from peerloom.functions.scratch import NO_SUCCESS_FILE, new_scratch_folder
from peerloom.schema import ALL_TABLES
from peerloom.sources.folders import Folder, unique_folder_name
from peerloom.sources.tables import Tables

# Input for read-only jobs: a dataset path or an existing `Tables` instance.
Source = str | Tables

# Compact this many similarly sized parts into one to keep reads of streaming tables fast.
_PARTS_PER_MERGE = 16


@dataclass(frozen=True)
class Change:
    """A pending write to one table. Create it with `replace_change`, `append_change` or `upsert_change`."""

    table: str
    rows: DataFrame
    keeps_rows: bool
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    withdrawing: DataFrame | None = None


def replace_change(
    table: str, rows: DataFrame, partition_by: Sequence[str] = ()
) -> Change:
    """Build a change that overwrites the table with `rows`."""
    return Change(table, rows, keeps_rows=False, partition_by=partition_by)


def append_change(
    table: str, rows: DataFrame, withdrawing: DataFrame | None = None
) -> Change:
    """Build a change that appends `rows` and deletes previously appended rows matching `withdrawing`."""
    return Change(table, rows, keeps_rows=True, withdrawing=withdrawing)


def upsert_change(table: str, rows: DataFrame, key: Sequence[str]) -> Change:
    """Build a change that upserts `rows`, replacing existing rows with the same key."""
    return Change(table, rows, keeps_rows=True, key=key)


@dataclass(frozen=True)
class Listing:
    """A table's entry in the manifest.

    `parts` maps each folder, oldest first, to the number of changes compacted into it. The table's
    base part has a count of 0 and is never compacted.
    """

    schema: dict
    parts: dict[str, int]
    key: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class ShallowClone:
    """A change that adds a table from another dataset without copying its data files."""

    table: str
    listing: Listing


class Dataset:
    """The latest committed snapshot of a dataset folder. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.version, manifest = self.folder.newest_manifest()
        if self.version and "tables" not in manifest:
            raise ValueError(
                f"{self.folder.path} holds something other than a data set, such as an export"
            )
        self.marks: dict = manifest.get("marks", {})
        self._plain_folder: str = manifest.get("plain_folder", ".")
        self._listings = {
            name: Listing(**entry) for name, entry in manifest.get("tables", {}).items()
        }

    @classmethod
    def at(cls, spark: SparkSession, target: str | None) -> "Dataset":
        """Open the dataset at `target`, defaulting to a new one in the scratch folder."""
        return cls(spark, target or new_scratch_folder(spark, "output"))

    @classmethod
    def branch(cls, spark: SparkSession, source: str, target: str | None) -> "Dataset":
        """Create a writable shallow clone of `source` at `target`.

        The clone shares the source's files without modifying the source. If the target already has
        commits, it is resumed instead, so a rerun sees the results of previous runs.
        """
        target_dataset = cls.at(spark, target)
        source_dataset = cls(spark, source)
        if (
            not target_dataset.version
            and target_dataset.folder.path != source_dataset.folder.path
        ):
            target_dataset._plain_folder = source_dataset.folder.resolve(
                source_dataset._plain_folder
            )
            target_dataset.marks = source_dataset.marks
            target_dataset._listings = {
                clone.table: clone.listing for clone in source_dataset.for_adoption()
            }
        return target_dataset

    @property
    def draft_folder(self) -> str:
        """The staging path where a multi-stage job builds the next snapshot and resumes after a restart."""
        return self.folder.resolve(f"drafts/after-{self.version}")

    def has(self, table: str) -> bool:
        return self._listing(table, self._listings) is not None

    def parts(self, table: str) -> list[str]:
        """Return the full paths of a table's parts, oldest first."""
        return [
            self.folder.resolve(part)
            for part in self._required(table, self._listings).parts
        ]

    def read(self, table: str) -> DataFrame:
        return self.tables()[table]

    def for_adoption(self) -> list[ShallowClone]:
        """Return shallow clones of the committed tables, for publishing to another dataset."""
        return [
            ShallowClone(
                name,
                replace(
                    entry,
                    parts={
                        self.folder.resolve(part): n for part, n in entry.parts.items()
                    },
                ),
            )
            for name, entry in self._listings.items()
        ]

    def keep_only(self, tables: Collection[str]) -> None:
        """Retain only `tables` and this folder's own plain Parquet tables, persisted by the next commit."""
        self._listings = {
            name: entry for name, entry in self._listings.items() if name in tables
        }
        self._plain_folder = "."

    def tables(self, staged: Mapping[str, Listing] | None = None) -> Tables:
        """Return the current tables with any `staged` changes applied."""
        entries = {**self._listings, **(staged or {})}
        return Tables(
            open_table=lambda table: self._scan(self._required(table, entries))
        )

    def publish(self, *changes: Change | ShallowClone, **marks) -> None:
        """Stage and atomically commit the changes, recording `marks` as progress metadata."""
        self.commit(self.stage(*changes), **marks)

    def stage(self, *changes: Change | ShallowClone) -> dict[str, Listing]:
        """Write the changes, at most one per table, without making them visible to readers."""
        entries = map_concurrently(self.spark, self._write_change, changes)
        return {change.table: entry for change, entry in zip(changes, entries)}

    def commit(self, staged: Mapping[str, Listing], **marks) -> None:
        entries = {**self._listings, **staged}
        marks = self.marks | marks
        manifest = {
            "plain_folder": self._plain_folder,
            "tables": {name: asdict(entry) for name, entry in entries.items()},
            "marks": marks,
        }
        self.folder.add_manifest(self.version + 1, manifest)
        self.version, self._listings, self.marks = self.version + 1, entries, marks

    def superseded(self) -> list[str]:
        """List parts that the latest snapshot does not reference, for cleanup by a retention policy."""
        active_parts = {part for name in self._listings for part in self.parts(name)}
        staging_paths = [
            self.folder.resolve(f"drafts/{name}")
            for name in self.folder.entries("drafts")
        ]
        written_parts = (
            f"{root}/parts/{table}/{name}"
            for root in [self.folder.path, *staging_paths]
            if root != self.draft_folder
            for table in self.folder.entries(f"{root}/parts")
            for name in self.folder.entries(f"{root}/parts/{table}")
        )
        return [part for part in written_parts if part not in active_parts]

    def _listing(self, table: str, entries: Mapping[str, Listing]) -> Listing | None:
        if table in entries:
            return entries[table]
        parquet_path = f"{self._plain_folder}/{table}.parquet"
        if table in ALL_TABLES and self.folder.has(parquet_path):
            return Listing(ALL_TABLES[table].schema.jsonValue(), {parquet_path: 0})
        return None

    def _required(self, table: str, entries: Mapping[str, Listing]) -> Listing:
        entry = self._listing(table, entries)
        if entry is None:
            raise FileNotFoundError(f"{self.folder.path} has no table {table!r}")
        return entry

    def _scan(self, entry: Listing) -> DataFrame:
        schema = StructType.fromJson(entry.schema)
        base_df, *delta_dfs = (
            self.spark.read.schema(schema).parquet(self.folder.resolve(part))
            for part in entry.parts
        )
        df = (
            _get_latest_versions(base_df, delta_dfs, entry.key)
            if entry.key and delta_dfs
            else union_all([base_df, *delta_dfs])
        )
        return df.to(schema)

    def _write_change(self, change: Change | ShallowClone) -> Listing:
        if isinstance(change, ShallowClone):
            parts = {
                part.removeprefix(f"{self.folder.path}/"): n
                for part, n in change.listing.parts.items()
            }
            return replace(change.listing, parts=parts)
        previous_entry = (
            self._listing(change.table, self._listings) if change.keeps_rows else None
        )
        df = change.rows
        if previous_entry and change.withdrawing is not None:
            previous_entry, df = self._withdraw(previous_entry, change.withdrawing, df)
        part = self._write_part(change.table, df, change.partition_by)
        if previous_entry is None:
            schema = change.rows.schema.toNullable().jsonValue()
            return Listing(schema, {part: 0}, list(change.key))
        entry = Listing(
            previous_entry.schema,
            previous_entry.parts | {part: 1},
            list(change.key or previous_entry.key),
        )
        return self._merge_small_parts(change.table, entry)

    def _withdraw(
        self, entry: Listing, keys: DataFrame, rows: DataFrame
    ) -> tuple[Listing, DataFrame]:
        """Return `entry` without the parts containing any of `keys`, and `rows` plus those parts' unmatched rows."""
        stored_df = union_all(
            self._scan(replace(entry, parts={part: 0})).withColumn("_part", lit(part))
            for part in entry.parts
        )
        matched_df = stored_df.join(keys, keys.columns, "left_semi")
        affected_parts = [
            part for (part,) in matched_df.select("_part").distinct().collect()
        ]
        retained_df = (
            stored_df.where(col("_part").isin(affected_parts))
            .join(keys, keys.columns, "left_anti")
            .drop("_part")
        )
        unaffected_parts = {
            part: n for part, n in entry.parts.items() if part not in affected_parts
        }
        return replace(entry, parts=unaffected_parts), rows.unionByName(retained_df)

    def _merge_small_parts(self, table: str, entry: Listing) -> Listing:
        parts = list(entry.parts.items())
        older_parts = dict(parts[:-_PARTS_PER_MERGE])
        recent_parts = dict(parts[-_PARTS_PER_MERGE:])
        if len(recent_parts) < _PARTS_PER_MERGE or len(set(recent_parts.values())) > 1:
            return entry
        compacted_part = self._write_part(
            table, self._scan(replace(entry, parts=recent_parts))
        )
        entry = replace(
            entry, parts=older_parts | {compacted_part: sum(recent_parts.values())}
        )
        return self._merge_small_parts(table, entry)

    def _write_part(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        part = f"parts/{table}/{unique_folder_name(self.version + 1)}"
        rows.write.options(**NO_SUCCESS_FILE).partitionBy(*partition_by).parquet(
            self.folder.resolve(part)
        )
        return part


def _get_latest_versions(
    first: DataFrame, delta_dfs: list[DataFrame], key: list[str]
) -> DataFrame:
    """Return the latest row per key across parts. The base part, usually the largest, is only anti-joined."""
    updates_df = union_all(
        df.withColumn("_part", lit(index)) for index, df in enumerate(delta_dfs)
    )
    unchanged_df = first.join(updates_df, key, "left_anti")
    if len(delta_dfs) > 1:
        # Keys are unique within each part, so the window partitions are small.
        latest_first = Window.partitionBy(*key).orderBy(desc("_part"))
        updates_df = updates_df.withColumn(
            "_rank", row_number().over(latest_first)
        ).where("_rank = 1")
    return union_all([unchanged_df, updates_df])


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open the tables of the dataset at `source`. An existing `Tables` instance is returned unchanged."""
    return source if isinstance(source, Tables) else Dataset(spark, source).tables()
