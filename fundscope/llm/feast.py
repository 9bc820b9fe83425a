"""The largest eigenvalues of a symmetric matrix by contour integration (FEAST).

Solving with the matrix shifted to points of a circle in the complex plane, and adding
the solutions up, keeps the parts of any vector that belong to eigenvalues inside the
circle.  Rayleigh-Ritz takes the eigenvectors out of what is left.  Signs in block
elimination count the eigenvalues above a number, which shows where to draw the circle
and that none inside it was missed.
"""

from __future__ import annotations

import numpy as np

# Points on the upper half of the circle, and rounds before giving up.
NODES, ROUNDS = 8, 60


def above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues are greater than ``bound``."""
    def positive(a: np.ndarray) -> int:
        if len(a) == 1:
            return int(a[0, 0] > 0)
        half = len(a) // 2
        first = a[:half, :half]
        return positive(first) + positive(a[half:, half:] - a[half:, :half] @ np.linalg.solve(first, a[:half, half:]))
    step = 1e-15 * max(abs(bound), np.abs(matrix).max(initial=0.0), 1e-300)
    while True:
        try:
            return positive(matrix - bound * np.eye(len(matrix)))
        except np.linalg.LinAlgError:  # a block has no inverse at just this number
            bound, step = bound + step, 2 * step


def _boundary(matrix: np.ndarray, rank: int, low: float, high: float) -> float:
    """The eigenvalue of that rank (1 for the largest) to about nine digits of the range."""
    for _ in range(30):
        middle = (low + high) / 2
        low, high = (middle, high) if above(matrix, middle) >= rank else (low, middle)
    return (low + high) / 2


def largest(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues in falling order, and their unit vectors as columns."""
    size = len(matrix)
    count = min(count, size)
    radius = np.abs(matrix).sum(1).max(initial=0.0)
    if not count or not radius:
        return np.zeros(count), np.eye(size, count)
    top = 1.01 * radius
    last = _boundary(matrix, count, -top, top)
    after = _boundary(matrix, count + 1, -top, top) if count < size else -top
    # Equal eigenvalues at the border all go inside.
    wanted = count
    while last - after < 1e-6 * top and wanted < size:
        wanted += 1
        after = _boundary(matrix, wanted + 1, -top, top) if wanted < size else -top
    low = (last + after) / 2
    inside = above(matrix, low)
    # Nothing lies above the first, so the circle may go a little further there.
    first = _boundary(matrix, 1, -top, top)
    width = 0.6 * (first - low)
    centre = low + width
    points, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (points + 1))
    vectors = np.random.default_rng(0).normal(size=(size, min(size, inside + inside // 2 + 2)))
    values = np.zeros(0)
    for _ in range(ROUNDS):
        kept = sum((w / 2 * width * t * np.linalg.solve((centre + width * t) * np.eye(size) - matrix, vectors)).real
                   for t, w in zip(turns, weights))
        basis = np.linalg.qr(kept)[0]
        values, small = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ small
        found = values > low
        miss = np.abs(matrix @ vectors[:, found] - vectors[:, found] * values[found]).max(initial=0.0)
        if found.sum() == inside and miss < 1e-14 * size * radius:
            order = np.argsort(-values)[:count]
            return values[order], vectors[:, order]
    raise ArithmeticError(f"{found.sum()} of {inside} eigenvalues above {low} found, with an error of {miss}")
