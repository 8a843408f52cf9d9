"""Running totals per key, updated incrementally without reading the totals table.

A micro-batch can first do work that a streaming plan cannot, such as looking up only its own checks, and then
pass the resulting increments to a second stream. That stream sums them per key in Spark's state store, which
supports lookups by key, and upserts the totals that changed. The cost of a batch therefore depends on the keys
it touches rather than on the size of the table. State only has to be loaded at startup.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from peerloom.functions.scratch import NO_SUCCESS_FILE
from peerloom.sources.dataset import ShallowClone, Dataset, upsert_change
from peerloom.sources.folders import Folder, unique_folder_name
from peerloom.sources.streams import read_parquet_stream
from peerloom.streaming.sink import Sink


class ChainedQuery:
    """A `StreamingQuery` wrapper that stops the downstream query when the upstream query terminates."""

    def __init__(self, upstream: StreamingQuery, downstream: StreamingQuery):
        self._leading = upstream
        self.following = downstream

    def __getattr__(self, name: str):
        return getattr(self._leading, name)

    def awaitTermination(self, timeout: int | None = None) -> bool | None:
        try:
            return self._leading.awaitTermination(timeout)
        finally:
            if not self._leading.isActive:
                self.following.stop()

    def stop(self) -> None:
        self._leading.stop()
        self.following.stop()


class KeyedTotals:
    """Maintains a stream's `table` with one row per `key`, summing every non-key column except `id`.

    If the schema has an `id`, each key keeps the lowest one from the first batch of increments it appeared in.
    The aggregation stream writes to its own dataset inside the target. The target shallow-clones that table in
    the same commit as the batch's other changes, so readers never see totals that are ahead of those changes.
    """

    def __init__(
        self, target: Dataset, table: str, schema: StructType, key: Sequence[str]
    ):
        self._target = target
        self._table = table
        self._schema = schema
        self._key = list(key)
        self._ids = ["id"] if "id" in schema.names else []
        self._sums = [
            F.sum(name).alias(name) for name in schema.names if name not in (*key, "id")
        ]

        root = target.folder.resolve(f"totals/{table}")
        dataset_dirs = (
            {part.rpartition("/parts/")[0] for part in target.parts(table)}
            if target.has(table)
            else set()
        )
        self._was_changed_by_others = len(dataset_dirs) > 1 or any(
            not dataset_dir.startswith(root) for dataset_dir in dataset_dirs
        )
        dataset_dir = (
            dataset_dirs.pop()
            if dataset_dirs and not self._was_changed_by_others
            else f"{root}/from-{target.version}"
        )
        self._own = Dataset(target.spark, dataset_dir)
        self._steps = Folder(target.spark, f"{dataset_dir}/steps")
        self._summing: StreamingQuery | None = None

    def run_behind(self, start_upstream: Callable[[], StreamingQuery]) -> ChainedQuery:
        """Start the aggregation query, then the upstream query whose initial load and batches call `raised_by`.

        If another job has modified the table since the last run, the totals are reinitialized from its contents.
        """
        schema = StructType([*self._schema, StructField("step", LongType())])
        archive_options = {
            "cleanSource": "archive",
            "sourceArchiveDir": self._steps.resolve("done"),
        }
        totals_df = (
            read_parquet_stream(
                self._target.spark,
                schema,
                f"{self._steps.path}/{{waiting}}",
                **archive_options,
            )
            .groupBy(*self._key)
            .agg(*self._sums, *[min_by(name, "step").alias(name) for name in self._ids])
            .select(self._schema.names)
        )
        self._summing = Sink(self._own, every="0 seconds").start(
            totals_df,
            lambda updates_df: [
                upsert_change(self._table, updates_df, self._ids or self._key)
            ],
            "update",
            opening=list,
        )
        try:
            if self._was_changed_by_others:
                self._target.publish(
                    *self._advance("opening", self._target.read(self._table))
                )
            return ChainedQuery(start_upstream(), self._summing)
        except BaseException:
            self._summing.stop()
            raise

    def raised_by(self, increments_df: DataFrame) -> list[ShallowClone]:
        """Return the change that adds the increments from the initial load or current batch to the per-key totals.

        After a restart, the batch is replayed with the same increments, which are applied only once.
        """
        markers = self._target.marks
        return self._advance(
            (
                f"batch {markers.get('batch', -1) + 1}"
                if "opened" in markers
                else "opening"
            ),
            increments_df,
        )

    def _advance(
        self, idempotency_key: str, increments_df: DataFrame
    ) -> list[ShallowClone]:
        step, manifest = self._steps.newest_manifest()
        if manifest.get("occasion") != idempotency_key:
            manifest = {
                "occasion": idempotency_key,
                "draft": f"drafts/{unique_folder_name(step + 1)}",
            }
            aggregated_df = increments_df.groupBy(*self._key).agg(
                *self._sums, *[F.min(name).alias(name) for name in self._ids]
            )
            staged_df = aggregated_df.withColumn("step", lit(step + 1).cast("long"))
            staged_df.write.options(**NO_SUCCESS_FILE).parquet(
                self._steps.resolve(manifest["draft"])
            )
            self._steps.add_manifest(step + 1, manifest)
        for name in self._steps.entries(manifest["draft"]):
            self._steps.move(f"{manifest['draft']}/{name}", f"waiting/{name}")
        self._summing.processAllAvailable()
        if not self._summing.isActive:
            raise RuntimeError(
                f"The stream that keeps the totals of {self._table} was stopped"
            )
        return self._own.for_adoption()
