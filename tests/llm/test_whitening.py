import math

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from peerloom.llm.eigen import Tridiagonal, leading_eigenpairs, tridiagonalise
from peerloom.llm.whitening import (
    Whitening,
    fit_whitening,
    identity_error,
    compute_moments,
    whiten,
)
from tests.llm.support import in_order, get_physical_plan


def make_matrix_with_eigenvalues(values) -> np.ndarray:
    basis = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(values), len(values)))
    )[0]
    return basis * values @ basis.T


def make_tridiagonal_matrix(diagonal, off_diagonal) -> np.ndarray:
    return np.diag(diagonal) + np.diag(off_diagonal, 1) + np.diag(off_diagonal, -1)


def embeddings(spark, vectors):
    rows = [
        (vec_id, None if vector is None else list(vector))
        for vec_id, vector in enumerate(vectors)
    ]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def generate_correlated_vectors(
    count: int, dimensions: int, offset: float = 0.0
) -> np.ndarray:
    rng = np.random.default_rng(2)
    return (
        rng.standard_normal((count, dimensions))
        @ rng.standard_normal((dimensions, dimensions))
        + offset
    )


MATRICES = {
    "spread": make_matrix_with_eigenvalues(np.linspace(-3, 9, 40)),
    "repeated": make_matrix_with_eigenvalues([5.0] * 12 + [2.0] * 6 + [0.0] * 6),
    "nearly repeated": make_matrix_with_eigenvalues(1 + 1e-13 * np.arange(30)),
    "graded": make_matrix_with_eigenvalues(10.0 ** -np.arange(20)),
    "close pairs": make_tridiagonal_matrix(np.abs(np.arange(-10.0, 11)), np.ones(20)),
    "equal blocks": np.kron(
        np.eye(6), make_tridiagonal_matrix([2.0, 1.0, 3.0], [1.0, 1.0])
    ),
    "identity": np.eye(20),
    "diagonal": np.diag([1.0, 3.0, 3.0, 0.0, 2.0]),
    "rank one": np.ones((9, 9)),
    "huge": 1e200 * make_matrix_with_eigenvalues([3.0, 2.0, 1.0]),
    "tiny": 1e-200 * make_matrix_with_eigenvalues([3.0, 2.0, 1.0]),
    "two": make_tridiagonal_matrix([1.0, 1.0], [2.0]),
    "one": np.array([[4.0]]),
    "zero": np.zeros((3, 3)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_leading_eigenpairs_match_full_decomposition(name):
    matrix = MATRICES[name]
    values, vectors = leading_eigenpairs(matrix, 16)
    tolerance = 1e-12 * np.abs(matrix).max()
    assert np.abs(values - np.linalg.eigvalsh(matrix)[::-1][:16]).max() <= tolerance
    assert np.abs(vectors @ matrix - values[:, None] * vectors).max() <= tolerance
    assert np.abs(vectors @ vectors.T - np.eye(len(values))).max() < 1e-12


def test_tridiagonalise_preserves_eigenvalues_and_sturm_counts_locate_them():
    matrix = MATRICES["spread"]
    tridiagonal, _ = tridiagonalise(matrix)
    expected = np.linalg.eigvalsh(matrix)
    points = np.linspace(-4.01, 10.01, 57)
    assert np.allclose(
        np.linalg.eigvalsh(
            make_tridiagonal_matrix(tridiagonal.diagonal, tridiagonal.beside)
        ),
        expected,
    )
    assert (
        tridiagonal.count_below(points).tolist()
        == np.searchsorted(expected, points).tolist()
    )
    assert Tridiagonal(np.zeros(2), np.ones(1)).count_below(np.zeros(1)).tolist() == [1]


def test_whitened_vectors_match_brute_force_with_large_offset(spark):
    vectors = generate_correlated_vectors(600, 24, offset=1e8)
    df = embeddings(spark, vectors.tolist()).repartition(7)
    model = fit_whitening(df, components=10)
    actual = np.array([row.whitened for row in in_order(whiten(df, model), "vec_id")])

    centred = vectors - 1e8 - (vectors - 1e8).mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(vectors))
    expected = (centred @ eigenvectors / np.sqrt(eigenvalues))[:, ::-1][:, :10]
    assert np.allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-6
    )
    assert np.allclose(model.explained, eigenvalues[::-1][:10] / eigenvalues.sum())
    assert model.count == 600 and identity_error(df, model) < 1e-7
    assert identity_error(
        embeddings(spark, (2 * vectors).tolist()), model
    ) == pytest.approx(3)


def test_tree_aggregated_moments_match_numpy(spark):
    vectors = generate_correlated_vectors(200, 5) + np.arange(200)[:, None]
    df = embeddings(spark, vectors.tolist()).repartitionByRange(9, "vec_id")
    moments = compute_moments(df, "embedding", 5, merge_bytes=1)
    assert moments.count == 200 and np.allclose(moments.mean, vectors.mean(axis=0))
    assert np.allclose(moments.covariance, np.cov(vectors.T, bias=True))


def test_invalid_vectors_are_excluded_from_fit_and_become_null(spark):
    valid = [[1.0, 0.0], [-1.0, 0.0], [0.0, 2.0], [0.0, -2.0]]
    invalid = [
        None,
        [],
        [1.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [0.5] * 50_000,
    ]
    df = embeddings(spark, valid + invalid)
    model = fit_whitening(df)
    actual = [row.whitened for row in in_order(whiten(df, model), "vec_id")]
    assert np.allclose(
        actual[:4], math.sqrt(2) * np.array([[0, 1], [0, -1], [1, 0], [-1, 0]])
    )
    assert actual[4:] == [None] * len(invalid) and np.allclose(
        model.variances, [2, 0.5]
    )


def test_handles_tied_variances_and_counts_duplicate_vectors(spark):
    unit_vectors = np.vstack([np.eye(6), -np.eye(6)]).tolist()
    tied_df = embeddings(spark, unit_vectors)
    assert identity_error(tied_df, fit_whitening(tied_df)) < 1e-12
    model = fit_whitening(embeddings(spark, unit_vectors + unit_vectors[:1] * 12))
    assert model.count == 24 and np.allclose(model.mean, [0.5, 0, 0, 0, 0, 0])


@pytest.mark.parametrize(
    ("vectors", "kept"),
    [
        ([], 0),
        ([None, []], 0),
        ([[0.1, 0.7]] * 30, 0),
        ([[step, 2.0 * step, 7.0] for step in (0.1, 0.2, 0.7)], 1),
    ],
)
def test_drops_zero_variance_components(vectors, kept, spark):
    df = embeddings(spark, vectors)
    model = fit_whitening(df)
    assert (
        len(model.variances) == len(model.explained) == kept
        and identity_error(df, model) < 1e-12
    )
    sizes = [
        None if row.whitened is None else len(row.whitened)
        for row in in_order(whiten(df, model), "vec_id")
    ]
    assert sizes == [kept if vector else None for vector in vectors]


def test_other_columns_pass_through_without_a_shuffle(spark):
    df = spark.createDataFrame(
        [(None, [1, 5], "a", 3, "old"), (1, [3, 5], None, 4, "old")],
        "vec_id long, length array<int>, mean string, count int, whitened string",
    )
    result = whiten(df, fit_whitening(df, "length"), "length")
    assert "Exchange" not in get_physical_plan(result)
    assert [tuple(row) for row in result.collect()] == [
        (None, [1, 5], "a", 3, [-1.0]),
        (1, [3, 5], None, 4, [1.0]),
    ]


@pytest.mark.parametrize("count", [0, 1, 40])
def test_loaded_model_matches_fitted_model_on_holdout_rows(count, spark, tmp_path):
    vectors = list(
        enumerate(np.random.default_rng(7).normal(1e6, 3, (count + 5, 6)).tolist())
    )
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    path = str(tmp_path / "model")
    fitted = fit_whitening(df.where(df.vec_id < count), components=4)
    holdout_df = df.where(df.vec_id >= count)
    fitted.save(spark, path)
    loaded = Whitening.load(spark, path)
    assert all(
        np.array_equal(value, getattr(loaded, name))
        for name, value in vars(fitted).items()
    )
    assert whiten(holdout_df, loaded).collect() == whiten(holdout_df, fitted).collect()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        fitted.save(spark, path)
