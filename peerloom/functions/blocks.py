"""Block partitioning for large tables that are read on every iteration without being reshuffled.

The table is partitioned into cached blocks of bounded size. Each iteration sends every block the values it
needs and cogroups them with it. Both sides use `MESSAGE_SCHEMA`, where each row holds a serialized Arrow table.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from peerloom.functions.shipping import ship_package
from peerloom.functions.skew import rows_per_slice

MESSAGE_SCHEMA = "block int, topic string, sender int, content binary"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "topic": pa.string(),
        "sender": pa.int32(),
        "content": pa.binary(),
    }
)
_SLICES_PER_BLOCK = 30
# Block ids are stored alongside many values, so limit them to 16 bits.
_MAX_BLOCKS = 2**15 - 1

TablesByTopic = dict[str, pa.Table]


def rows_per_block(spark: SparkSession) -> int:
    return _SLICES_PER_BLOCK * rows_per_slice(spark)


class BlockPartitioner:
    """Partitions the given number of `rows` into `count` blocks. Unpersists its cached data on context exit."""

    def __init__(self, spark: SparkSession, rows: int):
        ship_package(spark)
        parallelism = min(
            spark.sparkContext.defaultParallelism,
            math.ceil(rows / rows_per_slice(spark)),
        )
        self.count = min(
            max(math.ceil(rows / rows_per_block(spark)), parallelism, 1), _MAX_BLOCKS
        )
        self._cached: list[DataFrame] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        while self._cached:
            self._cached.pop().unpersist()

    def prepare(
        self, build_tables: Callable[..., TablesByTopic], *dfs: DataFrame
    ) -> DataFrame:
        """Apply `build_tables` to each `block` of one or two DataFrames and cache the results as messages.

        Lost blocks are recomputed, so anything that other blocks rely on must be independent of row order.
        """

        def build_messages(block: int, *rows: pa.Table) -> pa.Table:
            return serialize_messages(
                block,
                ((block, topic, table) for topic, table in build_tables(*rows).items()),
            )

        prepared = self._by_block(
            _apply(build_messages, map(self._by_block, dfs), MESSAGE_SCHEMA)
        ).persist()
        self._cached.append(prepared)
        # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
        prepared.count()
        return prepared

    def visit(
        self,
        func: Callable[[int, TablesByTopic], pa.Table],
        prepared: DataFrame,
        incoming: DataFrame | None = None,
        schema: StructType | str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Apply `func` to each block's `prepared` tables and `incoming` messages, and return the resulting rows."""
        dfs = [prepared] if incoming is None else [prepared, self._by_block(incoming)]
        return _apply(
            lambda block, *batches: func(block, deserialize_messages(*batches)),
            dfs,
            schema,
        )

    def _by_block(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self.count, "block")


def _apply(
    func: Callable[..., pa.Table], dfs: Iterable[DataFrame], schema: StructType | str
) -> DataFrame:
    first, *rest = (df.groupBy("block") for df in dfs)
    if rest:
        return first.cogroup(*rest).applyInArrow(
            lambda key, left, right: func(key[0].as_py(), left, right), schema
        )
    return first.applyInArrow(lambda key, rows: func(key[0].as_py(), rows), schema)


def serialize_messages(
    sender: int, tables: Iterable[tuple[int, str, pa.Table]]
) -> pa.Table:
    """Serialize each (block, topic, table) tuple into one message row."""
    messages = []
    for block, topic, table in tables:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table.combine_chunks())
        messages.append(
            {
                "block": block,
                "topic": topic,
                "sender": sender,
                "content": sink.getvalue().to_pybytes(),
            }
        )
    return pa.Table.from_pylist(messages, _MESSAGE_ARROW_SCHEMA)


def route_rows(
    sender: int, topic: str, rows: pa.Table, block_ids: np.ndarray
) -> pa.Table:
    """Build one message per destination block, preserving row order. Rows with a negative block id are skipped."""
    order = np.argsort(block_ids, kind="stable")
    rows, runs = rows.take(order), zip(
        *np.unique(block_ids[order], return_index=True, return_counts=True)
    )
    return serialize_messages(
        sender,
        (
            (int(block), topic, rows.slice(start, size))
            for block, start, size in runs
            if block >= 0
        ),
    )


def deserialize_messages(*batches: pa.Table) -> TablesByTopic:
    """Deserialize messages into one table per topic, concatenated in sender order within each batch."""
    tables = defaultdict(list)
    for batch in batches:
        for i in np.argsort(batch["sender"].to_numpy()).tolist():
            tables[batch["topic"][i].as_py()].append(
                pa.ipc.open_stream(batch["content"][i].as_buffer()).read_all()
            )
    return {topic: pa.concat_tables(parts) for topic, parts in tables.items()}


def to_numpy_arrays(table: pa.Table, *columns: str) -> list[np.ndarray]:
    return [table[column].to_numpy() for column in columns]
