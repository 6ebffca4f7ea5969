"""The largest eigenpairs of a symmetric matrix by contour integration.

An integral of shifted solves around an interval of the real line projects
any vectors onto the eigenvectors whose eigenvalues lie inside it.  A few
quadrature points do, as the projection is repeated and the components are
extracted from the small projected problem each time.  The signs of pivots
tell how many eigenvalues lie above any point: that places each interval in
the gaps around one eigenvalue, or around a few nearly equal ones, and shows
that none is missed.
"""

from __future__ import annotations

import numpy as np

QUADRATURE_POINTS = 8
MOST_ROUNDS = 30

# Eigenvalues closer than this, relative to the largest possible one, share an interval.
CLOSE = 1e-5


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: by Sylvester's law of inertia, the positive pivots of the shifted matrix."""
    rest = matrix - shift * np.eye(len(matrix))
    tiny = np.finfo(float).eps * max(np.abs(matrix).max(), abs(shift), np.finfo(float).tiny)
    positive = 0
    for k in range(len(rest)):
        # The largest remaining diagonal entry as pivot keeps the elimination stable.
        p = k + int(np.abs(np.diag(rest)[k:]).argmax())
        rest[[k, p]] = rest[[p, k]]
        rest[:, [k, p]] = rest[:, [p, k]]
        pivot = rest[k, k] if abs(rest[k, k]) > tiny else tiny
        positive += pivot > 0
        rest[k + 1 :, k + 1 :] -= np.outer(rest[k + 1 :, k], rest[k, k + 1 :]) / pivot
    return positive


def _intervals(matrix: np.ndarray, wanted: int, top: float) -> list[tuple[float, float, int]]:
    """Intervals that hold the ``wanted`` largest eigenvalues, from the top, and how many each holds.

    The ends lie midway between neighbouring eigenvalues.  Those nearly equal
    to the last one wanted are taken in as well.
    """

    def place(number: int) -> float:
        """Where the eigenvalue of this number from the top lies."""
        low, high = -1e-9 * top, top
        while high - low > 1e-9 * top:
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(matrix, middle) >= number else (low, middle)
        return (low + high) / 2

    found: list[tuple[float, float, int]] = []
    first = place(1)
    high, last, inside, number = first + 0.1 * top, first, 1, 1
    while number < len(matrix) and len(matrix) > 1:
        number += 1
        following = place(number)
        if last - following > CLOSE * top:
            low = (last + following) / 2
            found.append((low, high, inside))
            if number > wanted:
                return found
            high, inside = low, 0
        last, inside = following, inside + 1
    return [*found, (last - 0.1 * top, high, inside)]


def _project(matrix: np.ndarray, low: float, high: float, inside: int) -> np.ndarray:
    """Orthonormal eigenvectors of the ``inside`` eigenvalues between two points."""
    size = len(matrix)
    nodes, weights = np.polynomial.legendre.leggauss(QUADRATURE_POINTS)
    turns = np.exp(1j * np.pi * (nodes + 1) / 2)  # the upper half circle; the lower one mirrors it
    center, radius = (low + high) / 2, (high - low) / 2
    basis = np.random.default_rng(0).standard_normal((size, min(size, inside + 4)))
    best, vectors, chosen = np.inf, basis, []
    for _ in range(MOST_ROUNDS):
        projected = np.zeros_like(basis)
        for turn, weight in zip(turns, weights):
            solved = np.linalg.solve((center + radius * turn) * np.eye(size) - matrix, basis.astype(complex))
            projected += weight / 2 * (radius * turn * solved).real
        basis, _ = np.linalg.qr(projected)
        values, small = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ small
        chosen = np.flatnonzero((values > low) & (values < high))
        if len(chosen) == inside:
            error = np.abs(matrix @ basis[:, chosen] - basis[:, chosen] * values[chosen]).max()
            if error >= best:
                break  # rounding errors are all that is left
            best, vectors = error, basis[:, chosen]
    if best > 1e-10 * np.abs(matrix).sum():
        raise ArithmeticError(f"found {len(chosen)} of {inside} eigenvalues between {low} and {high}")
    return vectors


def largest_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a positive semidefinite matrix, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero up to rounding are left out, so fewer may come back.
    """
    top = float(np.abs(matrix).sum(axis=1).max(initial=0.0))  # no eigenvalue is larger
    wanted = min(wanted, count_above(matrix, 1e-12 * top)) if top > 0 else 0
    if wanted == 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    found = [_project(matrix, *interval) for interval in _intervals(matrix, wanted, top)]
    basis, _ = np.linalg.qr(np.hstack(found))
    values, small = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:wanted], (basis @ small)[:, ::-1][:, :wanted]
