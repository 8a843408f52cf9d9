"""Exactly-once sink that writes a stream's micro-batches to a dataset."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from peerloom.functions.scratch import temporary_tables
from peerloom.sources.dataset import ShallowClone, Change, Dataset

# State is retained for a key's lifetime, so store it on disk rather than on the executor heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# By default, an idle stream with no trigger interval lists its source directory 100 times per second.
_POLLING_SETTINGS = {"spark.sql.streaming.pollingDelay": "100ms"}

_CHECKPOINT_DIR = "_checkpoint"
_settings_lock = threading.Lock()


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    with _settings_lock:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


@dataclass(frozen=True)
class Sink:
    """A target dataset owned by a single stream, together with its trigger interval.

    `every` is an interval such as "1 minute". If omitted, the stream stops after processing all available data.
    State is stored in RocksDB, using the session's shuffle partition count from when the stream first starts.
    The checkpoint is stored in the dataset's directory so that the two stay in sync.
    """

    dataset: Dataset
    every: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        build_changes: Callable[[DataFrame], Sequence[Change | ShallowClone]],
        output_mode: str = "append",
        opening: Callable[[], Sequence[Change | ShallowClone]] | None = None,
    ) -> StreamingQuery:
        """Start the query, committing each batch's changes with its batch ID so that no batch is applied twice.

        The initial changes from `opening` (by default, those for an empty batch) are committed before
        the first batch, so the tables are readable before any data arrives.
        """
        if "batch" in self.dataset.marks and not self.dataset.folder.has(
            _CHECKPOINT_DIR
        ):
            raise FileNotFoundError(
                f"{self.dataset.folder.path} has lost its checkpoint; start a new target"
            )
        if not self.dataset.marks.keys() & {"opened", "batch"}:
            empty_df = stream_df.sparkSession.range(0).select(
                *[
                    lit(None).cast(field.dataType).alias(field.name)
                    for field in stream_df.schema
                ]
            )
            with temporary_tables():
                self.dataset.publish(
                    *(opening() if opening else build_changes(empty_df.limit(0))),
                    opened=True,
                )

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > self.dataset.marks.get("batch", -1):
                with temporary_tables():
                    self.dataset.publish(*build_changes(batch_df), batch=batch_id)
            else:
                # The stream stopped right after committing this batch. Run it anyway to update the state store.
                batch_df.write.format("noop").mode("append").save()

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self.dataset.folder.resolve(_CHECKPOINT_DIR))
            .trigger(**trigger)
            .foreachBatch(commit_batch)
        )
        # A streaming query copies the session's settings when it starts.
        with _override_settings(
            stream_df.sparkSession, _STATE_STORE_SETTINGS | _POLLING_SETTINGS
        ):
            return writer.start()
