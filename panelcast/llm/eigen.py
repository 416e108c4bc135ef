"""Leading eigenvectors of a symmetric matrix.

The matrix is brought to tridiagonal form by Householder reflections, its leading
eigenvalues are found by bisection on Sturm counts, and their vectors by inverse
iteration.  The matrix is as wide as a vector has entries, however many rows the
data have.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues closer than this share of the matrix norm form a cluster, whose
#: vectors are made orthogonal to each other.
CLUSTER_GAP = 1e-3
_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The diagonal and off-diagonal of a similar tridiagonal matrix, and the
    orthogonal matrix that leads back: ``matrix = q @ t @ q.T``."""
    a, n = np.array(matrix, float), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each value of ``at``: the negative pivots
    of the matrix shifted by it."""
    least = _EPS * max(1e-300, np.abs(off).max(initial=0), np.abs(diagonal).max(initial=0))
    count, pivot = np.zeros(len(at), int), np.ones(len(at))
    for k, d in enumerate(diagonal):
        pivot = d - at - (off[k - 1] ** 2 / pivot if k else 0)
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        count += pivot < 0
    return count


def leading_values(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, by bisection."""
    n = len(diagonal)
    reach = np.concatenate([[0], np.abs(off)]) + np.concatenate([np.abs(off), [0]])
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    width = max(abs(low[0]), abs(high[0]))
    low, high = low - width * 1e-12, high + width * 1e-12
    below = n - 1 - np.arange(count)  # eigenvalues that each one has below it
    for _ in range(110):
        middle = (low + high) / 2
        over = count_below(diagonal, off, middle) > below
        high, low = np.where(over, middle, high), np.where(over, low, middle)
        if (high - low <= 2 * _EPS * np.maximum(np.abs(low), np.abs(high))).all():
            break
    return (low + high) / 2


def _solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray,
                   least: float) -> np.ndarray:
    """Solve (t - shift) x = right by elimination with row exchanges."""
    n = len(diagonal)
    # each row holds its pivot and the two entries to its right
    rows, x = np.zeros((n, 3)), right.copy()
    current = np.array([diagonal[0] - shift, off[0] if n > 1 else 0.0, 0.0])
    for k in range(n - 1):
        after = np.array([off[k], diagonal[k + 1] - shift, off[k + 1] if k + 2 < n else 0.0])
        if abs(after[0]) > abs(current[0]):
            current, after = after, current
            x[k], x[k + 1] = x[k + 1], x[k]
        if abs(current[0]) < least:
            current[0] = least
        factor = after[0] / current[0]
        rows[k] = current
        x[k + 1] -= factor * x[k]
        current = np.array([after[1] - factor * current[1], after[2] - factor * current[2], 0.0])
    if abs(current[0]) < least:
        current[0] = least
    rows[n - 1] = current
    for k in range(n - 1, -1, -1):
        x[k] -= rows[k, 1] * (x[k + 1] if k + 1 < n else 0) + rows[k, 2] * (x[k + 2] if k + 2 < n else 0)
        x[k] /= rows[k, 0]
    return x


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit vectors as columns."""
    count = min(count, len(matrix))
    scale = np.abs(matrix).max(initial=0)
    if scale == 0:
        return np.zeros(count), np.eye(len(matrix))[:, :count]
    diagonal, off, back = tridiagonal(matrix / scale)
    values = leading_values(diagonal, off, count)
    norm = np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0)
    rng, vectors, cluster = np.random.default_rng(0), np.zeros((len(matrix), count)), 0
    shift = np.inf
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER_GAP * norm:
            cluster = k
        shift = min(value, shift - 10 * _EPS * norm)  # equal values get shifts of their own
        near, x = vectors[:, cluster:k], rng.standard_normal(len(matrix))
        for _ in range(4):
            x = _solve_shifted(diagonal, off, shift, x / np.linalg.norm(x), _EPS * norm)
            x /= np.abs(x).max()
            for _ in range(2):
                x -= near @ (near.T @ x)
        vectors[:, k] = x / np.linalg.norm(x)
    return values * scale, back @ vectors
