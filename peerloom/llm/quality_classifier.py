"""Score document quality with a byte-level convolutional network trained on labelled documents."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, xxhash64

from peerloom.functions.scratch import materialize
from peerloom.llm.batches import (
    to_list_array,
    ship_package,
    iter_text_slices,
    with_computed_columns,
)
from peerloom.llm.byte_network import ByteNetwork, chunk_texts
from peerloom.llm.selection import bounded_sample

# Each task in a training pass returns one 256 KB gradient to the driver.
_MAX_TRAINING_TASKS = 128


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 10_000,
    steps: int = 10,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network on the full `text` of documents whose `doc_id` is labelled 0 or 1 in `label_col`.

    The training set is a materialized sample of at most `max_examples` documents, selected by hashing the id.
    Each of the `steps` makes two passes over it on the executors, covering every chunk of every text. One returns
    65 values per example and the other a summed gradient per task, so no text is collected to the driver.

    Null ids, other label values and ids with conflicting labels are skipped. Documents sharing an id are
    deduplicated by keeping the minimum text. Null text is treated as empty. With no training examples, every
    text scores 0.5.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).where("label IN (0, 1)")
    labelled_ids = (
        valid_labels.groupBy("doc_id")
        .agg(expr("avg(label) AS label"))
        .where("label IN (0, 1)")
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_ids = bounded_sample(
        labelled_ids, xxhash64("doc_id", lit(seed)), max_examples
    )
    examples = materialize(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_ids), "doc_id")
        .groupBy("doc_id", "label")
        .agg(expr("min(coalesce(string(text), '')) AS text"))
        .repartition(
            min(docs.sparkSession.sparkContext.defaultParallelism, _MAX_TRAINING_TASKS)
        )
    )
    ship_package(docs.sparkSession)

    def map_and_collect(
        partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
        width: int,
    ) -> np.ndarray:
        def map_and_flatten(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch({"row": to_list_array(rows.ravel(), [0, rows.size])})
                for rows in partition_fn(batches)
            )

        collected = (
            examples.select("label", "text")
            .mapInArrow(map_and_flatten, "row array<double>")
            .toArrow()
        )
        return pc.list_flatten(collected["row"]).to_numpy().reshape(-1, width)

    def extract_features(network: ByteNetwork) -> tuple[np.ndarray, np.ndarray]:
        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            return (
                np.column_stack([network.features(*chunks), targets])
                for *chunks, targets in _iter_chunked_examples(batches)
            )

        rows = map_and_collect(process_partition, len(network.output) + 1)
        # Sort the examples so that the trained network does not depend on how they were partitioned.
        rows = rows[np.lexsort(rows.T)]
        return rows[:, :-1], rows[:, -1]

    def compute_gradient(network: ByteNetwork) -> np.ndarray:
        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            yield sum(
                (
                    network.filter_gradient(*inputs)
                    for inputs in _iter_chunked_examples(batches)
                ),
                np.zeros(network.filters.shape),
            )

        return (
            map_and_collect(process_partition, network.filters.size)
            .sum(axis=0)
            .reshape(network.filters.shape)
        )

    return ByteNetwork.fit(extract_features, compute_gradient, steps, seed)


def _iter_chunked_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the output of `chunk_texts` and the matching labels for each slice of examples."""
    for batch in batches:
        labels = batch["label"].to_numpy()
        for texts in iter_text_slices(batch["text"]):
            slice_labels = labels[: len(texts)]
            labels = labels[len(texts) :]
            yield *chunk_texts(texts), slice_labels


def score_documents(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add a `score` column with the probability of label 1, computed solely from each row's full `text`.

    Identical texts get identical scores regardless of length, and null text is treated as empty. Empty input
    yields empty output. An existing `score` column is overwritten.
    """
    return with_computed_columns(
        docs,
        "text",
        lambda texts: {"score": network.predict(*chunk_texts(texts))},
        "score double",
    )
