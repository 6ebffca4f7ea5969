"""Whitening against numpy's own eigenvectors and exact whole numbers, on vectors made up for the test."""

from __future__ import annotations

from math import floor

import numpy as np
import pytest

from matchlens.llm import contour_eigen, jobs, whitening
from tests.conftest import data_folder


def _matrix(values: list[float], seed: int = 0) -> np.ndarray:
    axes, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values),) * 2))
    matrix = axes * np.array(values) @ axes.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize(
    "values",
    [
        [9, 7, 5, 3, 1, 0.5, 0.1], [1e6, 1.0, 0.999, 0.99, 0.98, 1e-3], [5, 5, 5, 5, 5, 1], [2, 1, 0, 0, 0, 0], [3.0],
        list(np.linspace(1, 2, 60)), [1e-9, 2e-9, 3e-9, 4e-9, 5e-9], [4, 3, 2 + 1e-12, 2, 2, 1],
    ],
)
def test_largest_eigenpairs(values):
    matrix = _matrix(values)
    found, vectors = contour_eigen.largest_eigenpairs(matrix, 4)
    expected = sorted((v for v in values if v > 0), reverse=True)[:4]
    assert found == pytest.approx(expected, rel=1e-9, abs=1e-12 * max(values))
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * max(values)


def test_counting_eigenvalues():
    matrix = _matrix([4, 3, 2, 1])
    assert [contour_eigen.count_above(matrix, s) for s in (0.5, 1.5, 2.5, 3.5, 4.5)] == [4, 3, 2, 1, 0]
    assert contour_eigen.count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


def test_no_variance():
    assert contour_eigen.largest_eigenpairs(np.zeros((3, 3)), 4)[0].size == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_components_of_a_table(spark, scale):
    folder = data_folder(scale)
    rows = [r for r in jobs.table(spark, folder, "embeddings").collect() if r.embedding and np.isfinite(np.array(r.embedding, float)).all()]
    grid = {r.vec_id: tuple(floor(256 * c) for c in r.embedding) for r in rows}
    distinct = np.array(sorted(set(grid.values())))
    n, sums = len(distinct), [int(s) for s in distinct.sum(axis=0)]
    covariance = np.cov(distinct.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    found = jobs.whitened_embeddings(spark, folder).collect()
    assert len(found) == 4 * len(rows)
    white = {(r.vec_id, r.component): r.whitened for r in found}
    for k in range(1, 5):
        expected = (np.array([grid[r.vec_id] for r in rows]) - distinct.mean(axis=0)) @ vectors[:, -k] / np.sqrt(values[-k])
        got = np.array([white[r.vec_id, k] for r in rows])
        assert np.abs(np.sign(expected @ got) * got - expected).max() < 1e-8
    for r in found:
        assert r.n == n and r.deviation == sum((n * x - s) ** 2 for x, s in zip(grid[r.vec_id], sums))
        assert r.explained == pytest.approx(values[-r.component] / np.trace(covariance), rel=1e-9)
        assert r.identity_error < 1e-9


def test_odd_vectors(spark):
    """Null, empty, short and infinite vectors, copies, and a column of the result's name."""
    nan, inf = float("nan"), float("inf")
    vectors = [[1.0, 2.0], [1.0, 2.0], [3.0, 1.0], [0.5, -0.001], None, [], [1.0], [None, 1.0], [nan, 1.0], [1.0, -inf], [4e16, 1.0]]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "id int, embedding array<double>, whitening string")
    usual = table.filter("id < 10")
    fitted = whitening.fit_whitening(usual)
    assert (fitted.n, fitted.sums) == (3, [256 * 4 + 128, 256 * 3 - 1])
    rows = {r.id: r.whitening for r in whitening.with_whitened(usual, fitted).collect()}
    assert set(rows) == {0, 1, 2, 3} and all(len(w.components) == 2 for w in rows.values())
    assert rows[0] == rows[1]
    far = whitening.with_whitened(table, fitted).filter("id = 10").first().whitening
    assert far.deviation is None
    single = whitening.fit_whitening(table.filter("id < 2"))
    assert [r.whitening.components for r in whitening.with_whitened(table.filter("id < 2"), single).collect()] == [[], []]
    nothing = table.limit(0)
    assert whitening.with_whitened(nothing, whitening.fit_whitening(nothing)).collect() == []
