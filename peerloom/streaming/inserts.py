"""Streaming inserts into the ten stored tables, validated against the constraints on arrival."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from peerloom.functions.scratch import materialize
from peerloom.operators.inserts import classify_inserts
from peerloom.operators.merging import dumped_tables
from peerloom.schema import STORED_TABLES
from peerloom.sources.dataset import Change, Dataset, append_change
from peerloom.streaming.sink import Sink

INSERT_LOG = "insert_log"
REJECTED_INSERTS = "rejected_inserts"


def start_checked_inserts(inserts: DataFrame, sink: Sink) -> StreamingQuery:
    """Append valid `inserts` (in the `legacy_rows` schema) to their tables and quarantine the rest unchanged.

    `classify_inserts` validates each row against the sink's entire dataset, including any pre-existing tables,
    so constraints that hold before a batch still hold after it. Results are independent of batch size as long
    as files arrive in `row_id` order; a late row is validated when it arrives.
    """
    dataset = sink.dataset

    def route_inserts(classified: DataFrame, table_names: list[str]) -> list[Change]:
        accepted = dumped_tables(classified.where("status = 'accepted'"))
        return [
            *(
                append_change(name, accepted[name].to(STORED_TABLES[name].schema))
                for name in table_names
            ),
            append_change(REJECTED_INSERTS, classified.where("status <> 'accepted'")),
            append_change(
                INSERT_LOG, classified.select("row_id", "table_name", "status")
            ),
        ]

    def build_initial_changes() -> list[Change]:
        empty_df = (
            dataset.spark.createDataFrame([], inserts.schema)
            .limit(0)
            .withColumn("status", lit(""))
        )
        return route_inserts(
            empty_df, [name for name in STORED_TABLES if not dataset.has(name)]
        )

    def build_changes(batch: DataFrame) -> list[Change]:
        # Cluster rows by table so each append can skip the other tables' rows.
        classified = materialize(
            classify_inserts(dataset.tables(), batch).sortWithinPartitions("table_name")
        )
        return route_inserts(
            classified,
            [name for (name,) in classified.select("table_name").distinct().collect()],
        )

    return sink.start(inserts, build_changes, opening=build_initial_changes)


def read_checked_inserts(dataset: Dataset) -> DataFrame:
    return dataset.read(INSERT_LOG)
