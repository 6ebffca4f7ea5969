"""Whitening embeddings: their strongest components, each with unit variance.

Entries are turned into whole numbers first, so that counts, sums and
deviations are exact and equal vectors are equal.  Each distinct vector
counts once, so copies do not pull the components towards themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.contour_eigen import largest_eigenpairs
from matchlens.llm.texts import without
from matchlens.session import run_folder
from matchlens.sources.sinks import write_table

# An entry becomes the whole number of these steps in it.
STEPS = 256

COMPONENTS = 4

GRID = "_grid"

WHITENED_FIELDS = "n: long, deviation: long, components: array<struct<component: int, whitened: double, explained: double>>"


@dataclass(frozen=True)
class Whitening:
    """What whitening needs of the distinct vectors: their number, sums, components and eigenvalues."""

    n: int
    sums: list[int]
    eigenvalues: np.ndarray
    components: np.ndarray
    trace: float
    identity_error: float


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame, column: str, steps: int = STEPS) -> DataFrame:
    """Rows whose vector is finite throughout, with its whole numbers in ``_grid``."""
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    grid = F.transform(column, lambda c: F.floor(c.cast("double") * steps).cast("long"))
    return vectors.filter(F.col(column).isNotNull() & (F.size(column) > 0) & finite).withColumn(GRID, grid)


def _summed(distinct: DataFrame, make, kind: str) -> dict[int, object]:
    """Add up numbers by position over all vectors; each task adds its own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                values = make(_matrix(batch.column(0)))
                total = values if total is None else total + values
        if total is not None:
            yield pa.record_batch({"position": np.arange(total.size), "value": total.ravel()})

    sums = distinct.mapInArrow(run, f"position long, value {kind}").groupBy("position")
    exact = F.col("value").cast("decimal(38, 0)") if kind == "long" else F.col("value")
    return {row.position: row.total for row in sums.agg(F.sum(exact).alias("total")).collect()}


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS, steps: int = STEPS) -> Whitening | None:
    """Learn the whitening from all distinct vectors; null without any.

    The driver sees sums per dimension and per pair of dimensions, whatever
    the number of vectors.  All vectors should have one length; of several,
    the commonest is learned from (the longest of equally common ones).
    """
    grids = usable_vectors(vectors, column, steps).select(GRID).distinct()
    distinct = write_table(grids, run_folder(vectors.sparkSession, "whitening"))
    lengths = distinct.groupBy(F.size(GRID).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return None
    size, n = lengths["length"], lengths["count"]
    distinct = distinct.filter(F.size(GRID) == size)
    by_dimension = _summed(distinct, lambda x: x.sum(axis=0), "long")
    sums = [int(by_dimension[d]) for d in range(size)]
    mean = np.array([total / n for total in sums])

    def spread(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    by_pair = _summed(distinct, spread, "double")
    covariance = np.array([by_pair[p] for p in range(size * size)]).reshape(size, size) / n
    values, found = largest_eigenpairs((covariance + covariance.T) / 2, components)
    # Signs are free; the largest entry is made positive, so that runs agree.
    found = found * np.sign(found[np.abs(found).argmax(axis=0), np.arange(len(values))]) if len(values) else found

    def whitened_moments(x: np.ndarray) -> np.ndarray:
        white = np.column_stack([(x - mean) @ found / np.sqrt(values), np.ones(len(x))])
        return white.T @ white

    error = 0.0
    if len(values):
        moments = _summed(distinct, whitened_moments, "double")
        side = len(values) + 1
        moments = np.array([moments[p] for p in range(side * side)]).reshape(side, side) / n
        measured = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
        error = float(np.abs(measured - np.eye(len(values))).max())
    return Whitening(n, sums, values, found, float(np.trace(covariance)), error)


def with_whitened(
    vectors: DataFrame, fitted: Whitening | None, column: str = "embedding", name: str = "whitening", steps: int = STEPS
) -> DataFrame:
    """Add a struct with each vector's exact squared deviation from the mean and its whitened components.

    ``deviation`` is the sum over dimensions of (n * x - S) squared, null
    beyond the range of a long.  Rows whose vector is null, empty, not
    finite throughout or of another length than those learned from are left
    out; repeated rows stay.  There are fewer components where the vectors
    vary in fewer directions.  An existing column ``name`` is replaced.
    """
    rows = usable_vectors(without(vectors, name), column, steps)
    if fitted is None:
        return rows.limit(0).withColumn(name, F.expr("null").cast(f"struct<{WHITENED_FIELDS}>")).drop(GRID)
    explained = (fitted.eigenvalues / fitted.trace).tolist() if fitted.trace else []
    mean = np.array([total / fitted.n for total in fitted.sums])
    sums = np.array(fitted.sums, dtype=object)
    small = max(map(abs, fitted.sums)) < 2**62
    kind = pa.struct(
        [
            ("n", pa.int64()),
            ("deviation", pa.int64()),
            ("components", pa.list_(pa.struct([("component", pa.int32()), ("whitened", pa.float64()), ("explained", pa.float64())]))),
        ]
    )

    def deviations(x: np.ndarray) -> list[int | None]:
        rough = ((fitted.n * x.astype(float) - sums.astype(float)) ** 2).sum(axis=1)
        if small and rough.max(initial=0) < 2**62:
            return ((fitted.n * x - sums.astype(np.int64)) ** 2).sum(axis=1).tolist()
        exact = ((fitted.n * x.astype(object) - sums) ** 2).sum(axis=1)
        return [int(d) if d < 2**63 else None for d in exact]

    @F.arrow_udf(f"struct<{WHITENED_FIELDS}>")
    def whiten(grids: pa.Array) -> pa.Array:
        if not len(grids):
            return pa.array([], kind)
        x = _matrix(grids)
        white = (x - mean) @ fitted.components / np.sqrt(fitted.eigenvalues)
        return pa.array(
            [
                {
                    "n": fitted.n,
                    "deviation": deviation,
                    "components": [
                        {"component": k, "whitened": value, "explained": share}
                        for k, (value, share) in enumerate(zip(values, explained), 1)
                    ],
                }
                for deviation, values in zip(deviations(x), white.tolist())
            ],
            kind,
        )

    return rows.filter(F.size(GRID) == len(fitted.sums)).withColumn(name, whiten(GRID)).drop(GRID)
