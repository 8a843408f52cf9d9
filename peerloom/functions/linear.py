"""Tall-and-skinny linear algebra: Spark aggregates the inner products, and the driver solves the small system."""

from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame


def weighted_sum_sql(weights: Iterable[float], terms: Sequence[str]) -> str:
    """Build the SQL for a weighted sum of the SQL expressions in `terms`."""
    return " + ".join(
        f"{float(weight)}D * ({term})"
        for weight, term in zip(weights, terms, strict=True)
    )


def gram_matrix(df: DataFrame, terms: Sequence[str], weight: str = "1") -> np.ndarray:
    """Compute the weighted Gram matrix, where entry (i, j) sums `weight * terms[i] * terms[j]` over all rows."""
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = (
        df.selectExpr(
            f"{weight} AS weight",
            *[f"{term} AS term{i}" for i, term in enumerate(terms)],
        )
        .selectExpr(*[f"sum(weight * term{i} * term{j})" for i, j in index_pairs])
        .first()
    )
    matrix = np.zeros((len(terms), len(terms)))
    for (i, j), value in zip(index_pairs, sums):
        matrix[i, j] = matrix[j, i] = value or 0.0
    return matrix


def solve(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a `gram_matrix` system by least squares, tolerating badly scaled, duplicate or all-zero terms."""
    scale = np.sqrt(np.diag(matrix))
    scale[scale == 0] = 1
    return np.linalg.lstsq(matrix / np.outer(scale, scale), rhs / scale)[0] / scale
