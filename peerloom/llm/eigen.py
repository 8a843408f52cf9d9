"""Compute the leading eigenpairs of a symmetric matrix without a full eigendecomposition.

Householder reflections reduce the matrix to tridiagonal form. Bisection on Sturm counts then isolates each requested
eigenvalue, and inverse iteration finds its eigenvector (Golub and Van Loan, Matrix Computations, chapter 8).
"""

from dataclasses import dataclass

import numpy as np

EPSILON = np.finfo(np.float64).eps
# Enough bisection steps to narrow any starting interval to the rounding error of the matrix.
_BISECTIONS = 64
_INVERSE_ITERATIONS = 4
# Eigenvalues closer than this fraction of the matrix norm need their eigenvectors explicitly reorthogonalised.
_CLUSTER_GAP = 1e-3


@dataclass(frozen=True)
class Tridiagonal:
    """A symmetric tridiagonal matrix, stored as its `diagonal` and off-diagonal (`beside`) entries."""

    diagonal: np.ndarray
    beside: np.ndarray

    @property
    def norm(self) -> float:
        """The infinity norm (largest absolute row sum), an upper bound on the magnitude of any eigenvalue."""
        off_diagonal = np.pad(np.abs(self.beside), 1)
        return float(
            (np.abs(self.diagonal) + off_diagonal[:-1] + off_diagonal[1:]).max()
        )

    def count_below(self, shifts: np.ndarray) -> np.ndarray:
        """Count the eigenvalues below each shift by counting the shifted matrix's negative pivots (Sturm count)."""
        min_pivot = EPSILON**2 * self.norm
        pivots = np.ones_like(shifts)
        counts = np.zeros(len(shifts), np.int64)
        for entry, off_diagonal_sq in zip(
            self.diagonal, np.pad(self.beside**2, (1, 0))
        ):
            pivots = entry - shifts - off_diagonal_sq / pivots
            pivots[np.abs(pivots) < min_pivot] = min_pivot
            counts += pivots < 0
        return counts

    def largest_eigenvalues(self, count: int) -> np.ndarray:
        """Return the `count` largest eigenvalues in descending order, with multiplicity, by vectorised bisection."""
        ranks = len(self.diagonal) - 1 - np.arange(count)
        low = np.full(count, -2 * self.norm)
        high = np.full(count, 2 * self.norm)
        for _ in range(_BISECTIONS):
            middle = (low + high) / 2
            is_too_high = self.count_below(middle) > ranks
            low = np.where(is_too_high, low, middle)
            high = np.where(is_too_high, middle, high)
        return (low + high) / 2

    def eigenvectors(self, eigenvalues: np.ndarray) -> np.ndarray:
        """Return unit eigenvectors as rows for descending `eigenvalues`, reorthogonalised within each cluster."""
        vectors = np.random.default_rng(0).standard_normal(
            (len(eigenvalues), len(self.diagonal))
        )
        cluster_start, shift = 0, np.inf
        for index, value in enumerate(eigenvalues):
            if shift - value > _CLUSTER_GAP * self.norm:
                cluster_start = index
            # Keep shifts distinct: equal ones amplify the same direction, leaving only noise after orthogonalisation.
            shift = min(value, shift - 4 * EPSILON * self.norm)
            cluster = vectors[cluster_start:index]
            vector = vectors[index]
            for _ in range(_INVERSE_ITERATIONS):
                vector = self._solve_shifted(shift, vector)
                for _ in range(2):
                    vector -= cluster.T @ (cluster @ vector)
                vector /= np.linalg.norm(vector)
            vectors[index] = vector
        return vectors

    def _solve_shifted(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve `(self - shift * I) x = rhs` by Gaussian elimination with partial pivoting.

        Near-zero pivots are replaced with a small positive value.
        """
        min_pivot = EPSILON * self.norm
        diagonal = (self.diagonal - shift).tolist()
        off_diagonal = [*self.beside.tolist(), 0.0]
        rhs = rhs.tolist()

        def clamp_pivot(pivot: float) -> float:
            return pivot if abs(pivot) >= min_pivot else min_pivot

        # Each row holds three coefficients starting at the diagonal, followed by its right-hand side.
        row = (clamp_pivot(diagonal[0]), off_diagonal[0], 0.0, rhs[0])
        upper = []
        for next_row in zip(off_diagonal, diagonal[1:], off_diagonal[1:], rhs[1:]):
            pivot_row, other_row = (
                (row, next_row) if abs(row[0]) >= abs(next_row[0]) else (next_row, row)
            )
            first, second, value = (
                x - other_row[0] / pivot_row[0] * y
                for x, y in zip(other_row[1:], pivot_row[1:])
            )
            upper.append(pivot_row)
            row = (clamp_pivot(first), second, 0.0, value)
        reversed_solution = [0.0, 0.0]
        for pivot, second, third, value in reversed([*upper, row]):
            reversed_solution.append(
                (value - second * reversed_solution[-1] - third * reversed_solution[-2])
                / pivot
            )
        return np.array(reversed_solution[:1:-1])


def tridiagonalise(matrix: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return a tridiagonal matrix with the same eigenvalues, and the Householder vectors used to reduce it.

    Each vector covers only the trailing coordinates, and is zero if its column was already zero.
    """
    work = np.array(matrix, np.float64)
    reflectors = []
    for step in range(1, len(work) - 1):
        column = work[step:, step - 1]
        submatrix = work[step:, step:]
        signed_norm = np.copysign(np.linalg.norm(column), column[0])
        reflector = np.zeros(len(column))
        if signed_norm:
            reflector = column / signed_norm
            reflector[0] += 1
            reflector /= np.linalg.norm(reflector)
            update = submatrix @ reflector
            update = 2 * (update - (reflector @ update) * reflector)
            submatrix -= np.stack([reflector, update], axis=1) @ np.stack(
                [update, reflector]
            )
        column[0] = -signed_norm
        reflectors.append(reflector)
    return Tridiagonal(work.diagonal().copy(), work.diagonal(-1).copy()), reflectors


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `count` of the largest eigenvalues in descending order, and their unit eigenvectors as rows.

    Signs are chosen so that each eigenvector's largest-magnitude entry is positive.
    """
    count = min(count, len(matrix))
    scale = np.abs(matrix).max(initial=0)
    if not count or not scale:
        return np.zeros(count), np.eye(count, len(matrix))
    tridiagonal, reflectors = tridiagonalise(matrix / scale)
    values = tridiagonal.largest_eigenvalues(count)
    vectors = tridiagonal.eigenvectors(values)
    for reflector in reversed(reflectors):
        trailing = vectors[:, -len(reflector) :]
        trailing -= 2 * np.outer(trailing @ reflector, reflector)
    signs = np.sign(vectors[np.arange(count), np.abs(vectors).argmax(axis=1)])
    return values * scale, vectors * signs[:, None]
