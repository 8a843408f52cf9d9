"""PCA whitening: project embeddings onto their leading principal components and scale to unit variance.

A few directions dominate most embedding spaces, making all vectors appear similar. After whitening,
distances weight every retained direction equally, which suits clustering and document similarity search.

A vector is *valid* if it has the fitted number of dimensions and all its entries are finite. Null vectors,
empty vectors and vectors with a null entry are invalid.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, forall, size

from peerloom.functions.scratch import materialize
from peerloom.llm.batches import to_list_array, lengths_to_offsets, ship_package
from peerloom.llm.eigen import EPSILON, leading_eigenpairs

# Maximum bytes of partial aggregates merged by a single task or the driver.
_MERGE_BYTES = 64 << 20
_SUMMARY_SCHEMA = "count long, mean array<double>, scatter array<double>"
_MODEL_SCHEMA = "count long, mean array<double>, components array<double>, variances array<double>, total double"


@dataclass(frozen=True)
class Moments:
    """The `mean` and `scatter` matrix (summed outer products of deviations from the mean) of `count` vectors."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Moments":
        """Compute the moments, centring first to avoid precision loss from a large common offset."""
        origin = vectors[:1].sum(axis=0)
        deviations = vectors - origin
        offset = deviations.sum(axis=0) / max(len(vectors), 1)
        deviations -= offset
        return cls(len(vectors), origin + offset, deviations.T @ deviations)

    def merged(self, other: "Moments") -> "Moments":
        """Return the combined moments of both groups (Chan, Golub and LeVeque, 1979)."""
        if not self.count or not other.count:
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.count * other.count / count)
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            self.scatter + other.scatter + between_scatter,
        )

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix (normalized by `count`)."""
        return self.scatter / max(self.count, 1)


@dataclass(frozen=True)
class Whitening:
    """A model fitted to `count` vectors: their `mean`, leading `components` as unit rows, and their `variances`."""

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.components.T / np.sqrt(self.variances)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model losslessly as a single row in a new Parquet directory.

        Coordinates from different fits are not comparable, so later embeddings must use the same model.
        """
        arrays = (
            values.ravel().tolist()
            for values in (self.mean, self.components, self.variances)
        )
        spark.createDataFrame(
            [(self.count, *arrays, self.total_variance)], _MODEL_SCHEMA
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        count, mean, components, variances, total_variance = (
            spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        )
        component_matrix = np.reshape(components, (len(variances), len(mean)))
        return cls(
            count, np.array(mean), component_matrix, np.array(variances), total_variance
        )


def fit_whitening(
    df: DataFrame,
    column: str = "embedding",
    components: int = 16,
    dimensions: int | None = None,
) -> Whitening:
    """Fit a whitening model to all valid vectors in a numeric array column, including duplicates.

    If `dimensions` is omitted, an extra pass infers it as the most common length of the non-empty, finite vectors,
    preferring the larger in a tie. Zero-variance directions cannot be scaled and are dropped, so there may be
    fewer `components` than requested, and none for empty input or identical vectors. Components with equal
    variance form an arbitrary orthonormal basis of their subspace.
    """
    moments = compute_moments(
        df,
        column,
        _most_common_length(df, column) if dimensions is None else dimensions,
    )
    covariance = moments.covariance
    variances, eigenvectors = leading_eigenpairs(covariance, components)
    total_variance = float(covariance.trace())
    has_variance = variances > 4 * EPSILON * len(covariance) * total_variance
    return Whitening(
        moments.count,
        moments.mean,
        eigenvectors[has_variance],
        variances[has_variance],
        total_variance,
    )


def whiten(
    df: DataFrame, model: Whitening, column: str = "embedding", output: str = "whitened"
) -> DataFrame:
    """Add the whitened vectors as the array column `output`, with null for invalid vectors.

    The model is broadcast, as its size depends only on the number of dimensions. There is no shuffle, all rows
    are preserved, and empty input returns no rows. An existing `output` column is overwritten.
    """
    ship_package(df.sparkSession)
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def project(vectors: pa.Array) -> pa.Array:
        matrix, is_valid = _filter_valid_vectors(
            vectors, len(broadcast_model.value.mean)
        )
        offsets = pa.array(
            lengths_to_offsets(is_valid * len(broadcast_model.value.variances)),
            pa.int32(),
        )
        return pa.ListArray.from_arrays(
            offsets,
            broadcast_model.value.apply(matrix).ravel(),
            mask=pa.array(~is_valid),
        )

    # Mark the UDF as nondeterministic so Spark does not evaluate it again for a filter on its result.
    project_udf = arrow_udf(project, "array<double>").asNondeterministic()
    return df.withColumn(output, project_udf(col(column).cast("array<double>")))


def identity_error(df: DataFrame, model: Whitening, column: str = "embedding") -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix.

    This validates the fit on training data and measures drift on other data. It is 0 if there are no components.
    """
    num_components = len(model.variances)
    moments = compute_moments(
        whiten(df.select(column), model, column), "whitened", num_components
    )
    return float(np.abs(moments.covariance - np.eye(num_components)).max(initial=0))


def compute_moments(
    df: DataFrame, column: str, dimensions: int, merge_bytes: int = _MERGE_BYTES
) -> Moments:
    """Compute the moments of the valid vectors in a single pass, without shuffling the vectors.

    Each partition is aggregated to one summary row. These rows are tree-reduced, about `merge_bytes` at a time.
    """
    ship_package(df.sparkSession)
    empty_matrix = np.empty((0, dimensions))

    def aggregate_partitions(
        source: DataFrame, read: Callable[[pa.RecordBatch], Iterator[Moments]]
    ) -> DataFrame:
        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = reduce(
                Moments.merged,
                (part for batch in batches for part in read(batch)),
                Moments.of(empty_matrix),
            )
            if total.count:
                mean, scatter = (
                    to_list_array(values.ravel(), [0, values.size])
                    for values in (total.mean, total.scatter)
                )
                yield pa.record_batch(
                    {"count": [total.count], "mean": mean, "scatter": scatter}
                )

        return source.mapInArrow(merge, _SUMMARY_SCHEMA)

    def from_vectors(batch: pa.RecordBatch) -> Iterator[Moments]:
        yield Moments.of(_filter_valid_vectors(batch[0], dimensions)[0])

    def from_summaries(batch: pa.RecordBatch | pa.Table) -> Iterator[Moments]:
        for count, mean, scatter in zip(*batch.columns):
            scatter_matrix = scatter.values.to_numpy().reshape(dimensions, dimensions)
            yield Moments(count.as_py(), mean.values.to_numpy(), scatter_matrix)

    fan_in = max(2, merge_bytes // (8 * (dimensions + 1) ** 2))
    summaries = materialize(
        aggregate_partitions(df.select(col(column).cast("array<double>")), from_vectors)
    )
    while (num_summaries := summaries.count()) > fan_in:
        reduced = aggregate_partitions(
            summaries.repartition(math.ceil(num_summaries / fan_in)), from_summaries
        )
        summaries = materialize(reduced, replacing=summaries)
    return reduce(
        Moments.merged, from_summaries(summaries.toArrow()), Moments.of(empty_matrix)
    )


def _most_common_length(df: DataFrame, column: str) -> int:
    is_finite = forall(
        col(column).cast("array<double>"), lambda entry: F.abs(entry) < math.inf
    )
    lengths = (
        df.where(is_finite).select(size(column).alias("length")).where("length > 0")
    )
    return (
        lengths.groupBy("length")
        .count()
        .selectExpr("coalesce(max(struct(count, length)).length, 0)")
        .first()[0]
    )


def _filter_valid_vectors(
    vectors: pa.Array, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the valid vectors as the rows of a matrix, and a validity mask over the input."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    is_valid = (lengths == dimensions) & (lengths > 0)
    entries = vectors.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
    matrix = entries.reshape(is_valid.sum(), dimensions)
    is_finite = np.isfinite(matrix).all(axis=1)
    is_valid[is_valid] = is_finite
    return matrix[is_finite], is_valid
