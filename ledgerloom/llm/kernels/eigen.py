"""Leading eigenpairs of a symmetric matrix (Golub and Van Loan, Matrix Computations, ch. 8).

Householder reflections reduce the matrix to tridiagonal form. Bisection on Sturm counts then finds
only the requested eigenvalues, and inverse iteration computes their eigenvectors.
"""

from typing import NamedTuple

import numpy as np

_EPSILON = np.finfo(float).eps
_HALVINGS, _INVERSE_STEPS = 110, 5
# Eigenvalues closer than this fraction of the norm form a cluster. Inverse iteration alone does
# not produce orthogonal eigenvectors within a cluster.
_CLUSTER_GAP = 1e-3


class Tridiagonal(NamedTuple):
    """A symmetric tridiagonal matrix, stored as its diagonal and off-diagonal (`beside`)."""

    diagonal: np.ndarray
    beside: np.ndarray

    @property
    def norm(self) -> float:
        """Upper bound on the eigenvalue magnitudes, from the Gershgorin circle theorem."""
        return np.abs(self.diagonal).max() + 2 * np.abs(self.beside).max(initial=0)


def tridiagonalize(matrix: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return a similar tridiagonal matrix and the unit Householder vectors of the reduction."""
    reduced, reflectors = matrix.astype(float), []
    for column in range(len(reduced) - 2):
        subcolumn = reduced[column + 1 :, column]
        submatrix = reduced[column + 1 :, column + 1 :]
        signed_norm = np.copysign(np.linalg.norm(subcolumn), subcolumn[0])
        if signed_norm == 0:
            continue
        reflector = subcolumn / signed_norm
        reflector[0] += 1
        reflector /= np.linalg.norm(reflector)
        update = 2 * submatrix @ reflector
        update -= (reflector @ update) * reflector
        submatrix -= np.outer(reflector, update) + np.outer(update, reflector)
        subcolumn[0] = -signed_norm
        reflectors.append(reflector)
    return (
        Tridiagonal(reduced.diagonal().copy(), reduced.diagonal(-1).copy()),
        reflectors,
    )


def count_eigenvalues_below(matrix: Tridiagonal, shifts: np.ndarray) -> np.ndarray:
    """Count the eigenvalues below each shift from the negative terms of its Sturm sequence."""
    min_pivot = np.finfo(float).tiny * max(1.0, matrix.norm**2)
    pivots = np.ones(len(shifts))
    counts = np.zeros(len(shifts), int)
    for diag, off_diag_squared in zip(matrix.diagonal, np.append(0, matrix.beside**2)):
        pivots = diag - shifts - off_diag_squared / pivots
        pivots[np.abs(pivots) < min_pivot] = -min_pivot
        counts += pivots < 0
    return counts


def leading_eigenvalues(matrix: Tridiagonal, count: int) -> np.ndarray:
    """Return the `count` largest eigenvalues in descending order, using vectorized bisection."""
    n_smaller = len(matrix.diagonal) - 1 - np.arange(count)
    low = np.full(count, -2 * matrix.norm)
    high = np.full(count, 2 * matrix.norm)
    for _ in range(_HALVINGS):
        mid = (low + high) / 2
        is_too_high = count_eigenvalues_below(matrix, mid) > n_smaller
        low = np.where(is_too_high, low, mid)
        high = np.where(is_too_high, mid, high)
    return (low + high) / 2


def _solve_shifted(matrix: Tridiagonal, shift: float, rhs: np.ndarray) -> np.ndarray:
    """Solve `(matrix - shift * I) x = rhs` by Gaussian elimination with partial pivoting.

    The system is intentionally singular, so near-zero pivots are clamped to the rounding error level.
    """
    min_pivot, size = _EPSILON * matrix.norm, len(rhs)
    diagonal = matrix.diagonal - shift
    off_diagonal = np.append(matrix.beside, 0)
    # Each row holds three entries starting at the current column, followed by its right-hand side.
    lower_rows = np.column_stack(
        [off_diagonal[:-1], diagonal[1:], off_diagonal[1:], rhs[1:]]
    )
    row = np.array([diagonal[0], off_diagonal[0], 0, rhs[0]])
    upper_rows = []
    for next_row in (*lower_rows, np.zeros(4)):
        if abs(next_row[0]) > max(abs(row[0]), min_pivot):
            row, next_row = next_row, row
        if abs(row[0]) < min_pivot:
            row[0] = np.copysign(min_pivot, row[0])
        upper_rows.append(row)
        _, first, second, value = next_row - next_row[0] / row[0] * row
        row = np.array([first, second, 0, value])
    solution = np.zeros(size + 2)
    for i in reversed(range(size)):
        pivot, first, second, value = upper_rows[i]
        solution[i] = (
            value - first * solution[i + 1] - second * solution[i + 2]
        ) / pivot
    return solution[:size]


def eigenvectors(matrix: Tridiagonal, eigenvalues: np.ndarray) -> np.ndarray:
    """Return orthonormal eigenvectors as columns, given descending and possibly repeated eigenvalues."""
    vectors = np.random.default_rng(0).uniform(
        -1, 1, (len(matrix.diagonal), len(eigenvalues))
    )
    cluster_start = 0
    for i, eigenvalue in enumerate(eigenvalues):
        if i and eigenvalues[i - 1] - eigenvalue > _CLUSTER_GAP * matrix.norm:
            cluster_start = i
        vector = vectors[:, i]
        cluster = vectors[:, cluster_start:i]
        # Perturb the shift so all directions in a repeated eigenvalue's eigenspace are amplified equally.
        shift = eigenvalue + 4 * _EPSILON * matrix.norm
        for _ in range(_INVERSE_STEPS):
            vector = _solve_shifted(matrix, shift, vector)
            for _ in range(2):
                vector -= cluster @ (cluster.T @ vector)
            vector /= np.linalg.norm(vector)
        vectors[:, i] = vector
    return vectors


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `count` eigenvalues in descending order and their unit eigenvectors as columns.

    Signs are chosen so that the largest-magnitude entry of each eigenvector is positive.
    """
    count = min(count, len(matrix))
    scale = np.abs(matrix).max(initial=0)
    if scale == 0:
        return np.zeros(count), np.eye(len(matrix), count)
    tridiagonal, reflectors = tridiagonalize(matrix / scale)
    eigenvalues = leading_eigenvalues(tridiagonal, count)
    vectors = eigenvectors(tridiagonal, eigenvalues)
    for reflector in reversed(reflectors):
        tail = vectors[-len(reflector) :]
        tail -= 2 * np.outer(reflector, reflector @ tail)
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(count)])
    return eigenvalues * scale, vectors * signs
