"""Leading eigenpairs of a symmetric matrix of bounded size, such as a covariance of embeddings.

Householder reflections bring the matrix to tridiagonal form.  Sturm counts, the
number of eigenvalues below a value, locate the leading eigenvalues by bisection
without computing the others.  Inverse iteration finds their vectors; those of
neighbouring eigenvalues are made orthogonal to each other as they form.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues closer than this share of the matrix's size are treated as a cluster.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(diagonal, beside, basis)`` with ``matrix = basis @ T @ basis.T``."""
    a, basis = np.array(matrix, float), np.eye(len(matrix))
    for k in range(len(a) - 2):
        column = a[k + 1 :, k].copy()
        if not column[1:].any():
            continue
        size = np.copysign(np.linalg.norm(column), column[0])
        mirror = column
        mirror[0] += size
        mirror /= np.linalg.norm(mirror)
        half = a[k + 1 :, k + 1 :] @ mirror
        half -= (mirror @ half) * mirror
        a[k + 1 :, k + 1 :] -= 2 * (np.outer(mirror, half) + np.outer(half, mirror))
        a[k + 1, k] = -size
        basis[:, k + 1 :] -= 2 * np.outer(basis[:, k + 1 :] @ mirror, mirror)
    return a.diagonal().copy(), a.diagonal(-1).copy(), basis


def count_below(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each of ``values``."""
    least = np.finfo(float).tiny / np.finfo(float).eps
    below, pivot = np.zeros(len(values), int), np.ones(len(values))
    for centre, side in zip(diagonal, np.r_[0, beside], strict=True):
        pivot = centre - values - side * side / pivot
        # A vanishing pivot stands for one just below zero.
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        below += pivot < 0
    return below


def leading_values(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` greatest eigenvalues, falling, by bisection on the Sturm counts."""
    reach = np.abs(np.r_[beside, 0]) + np.abs(np.r_[0, beside])
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    wanted = len(diagonal) - np.arange(1, count + 1)
    # Each step halves the brackets; 128 steps take any of them down to neighbouring numbers.
    for _ in range(128):
        middle = low + (high - low) / 2
        above = count_below(diagonal, beside, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return low + (high - low) / 2


def solve_shifted(diagonal: np.ndarray, beside: np.ndarray, value: float, right: np.ndarray) -> np.ndarray:
    """Solve ``(T - value) x = right`` by elimination with row exchanges."""
    least = np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0), np.finfo(float).tiny)
    size, x = len(diagonal), right.astype(float).copy()
    rows = np.zeros((size, 3))
    now = [diagonal[0] - value, beside[0] if size > 1 else 0.0, 0.0]
    for i in range(size - 1):
        below = [beside[i], diagonal[i + 1] - value, beside[i + 1] if i + 2 < size else 0.0]
        if abs(below[0]) > abs(now[0]):
            now, below = below, now
            x[i], x[i + 1] = x[i + 1], x[i]
        now[0] = now[0] or least
        rows[i] = now
        factor = below[0] / now[0]
        x[i + 1] -= factor * x[i]
        now = [below[1] - factor * now[1], below[2] - factor * now[2], 0.0]
    rows[-1] = now
    if abs(rows[-1, 0]) < least:
        rows[-1, 0] = least
    for i in range(size - 1, -1, -1):
        after = rows[i, 1] * x[i + 1] if i + 1 < size else 0.0
        after += rows[i, 2] * x[i + 2] if i + 2 < size else 0.0
        x[i] = (x[i] - after) / rows[i, 0]
    return x


def leading_pairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """``(values, vectors)``: the ``count`` greatest eigenvalues, falling, and their unit vectors as columns.

    Each vector's sign makes its entry of greatest size positive.  With fewer
    dimensions than ``count``, all pairs are returned.
    """
    count = min(count, len(matrix))
    scale = np.abs(matrix).max(initial=0)
    if not count or not scale:
        return np.zeros(count), np.eye(len(matrix))[:, :count]
    diagonal, beside, basis = tridiagonal(np.asarray(matrix, float) / scale)
    values = leading_values(diagonal, beside, count)
    start = np.random.default_rng(0)
    found = np.zeros((len(diagonal), count))
    first = 0
    for k in range(count):
        if k and values[k - 1] - values[k] > CLUSTER * np.abs(values).max():
            first = k
        cluster, vector = found[:, first:k], start.standard_normal(len(diagonal))
        for _ in range(5):
            vector = solve_shifted(diagonal, beside, values[k], vector / np.linalg.norm(vector))
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                vector -= cluster @ (cluster.T @ vector)
        found[:, k] = vector / np.linalg.norm(vector)
    vectors = basis @ found
    greatest = np.abs(vectors).argmax(0)
    return values * scale, vectors * np.sign(vectors[greatest, np.arange(count)])
