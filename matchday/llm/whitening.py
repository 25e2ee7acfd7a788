"""Whitening of embeddings: uncorrelated components of unit variance.

Tasks add up the covariance of all different vectors, and Spark's driver finds
its leading eigenvectors: Householder reflections make the matrix tridiagonal,
counts of sign changes bracket each eigenvalue, and inverse iteration gives its
vector. Only matrices of the size of one vector squared leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.scratch import written

#: Grid on which vectors are rounded down, in steps per unit.
STEPS = 256
#: Components with less than this share of the largest eigenvalue have no variance but rounding errors.
LEAST_SHARE = 1e-12
LONGEST = 2 ** 63 - 1


class Components(NamedTuple):
    """Leading components of a set of vectors on the grid."""

    count: int
    sums: list[int]  # of each dimension
    values: np.ndarray  # eigenvalues, falling
    vectors: np.ndarray  # a column for each component
    trace: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.count for total in self.sums])


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and basis ``q`` with ``matrix = q @ t @ q.T``, by Householder reflections."""
    a, size = matrix.astype(np.float64).copy(), len(matrix)
    basis = np.eye(size)
    for k in range(size - 2):
        column = a[k + 1:, k]
        length = np.linalg.norm(column)
        if length == 0:
            continue
        v = column.copy()
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        a[k + 1:, :] -= 2 * np.outer(v, v @ a[k + 1:, :])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        basis[:, k + 1:] -= 2 * np.outer(basis[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), basis


def count_below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each ``x``: negative terms of the Sturm sequence."""
    tiny = np.finfo(float).tiny ** 0.5
    term, below = diagonal[0] - x, np.zeros(len(x), int)
    below += term < 0
    for d, e in zip(diagonal[1:], off):
        term = d - x - e * e / np.where(np.abs(term) < tiny, -tiny, term)
        below += term < 0
    return below


def leading_values(diagonal: np.ndarray, off: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` largest eigenvalues, falling, each halved down to the last bit."""
    reach = np.abs(np.concatenate(([0], off))) + np.abs(np.concatenate((off, [0])))
    wanted = len(diagonal) - np.arange(1, most + 1)  # eigenvalues below each of them
    low, high = np.full(most, (diagonal - reach).min()), np.full(most, (diagonal + reach).max())
    for _ in range(200):
        middle = (low + high) / 2
        if ((middle == low) | (middle == high)).all():
            break
        under = count_below(diagonal, off, middle) <= wanted
        low, high = np.where(under, middle, low), np.where(under, high, middle)
    return (low + high) / 2


def leading_vectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """An eigenvector column for each of ``values``, by inverse iteration.

    Each step takes off the vectors of eigenvalues that are close, so that a
    cluster gets vectors at right angles.
    """
    size, scale = len(diagonal), max(np.abs(diagonal).max(), np.abs(off).max(initial=0), 1e-300)
    matrix = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    found, draw = np.zeros((size, 0)), np.random.default_rng(1)
    for k, value in enumerate(values):
        near = found[:, np.abs(values[:k] - value) < 1e-3 * scale]
        shifted = matrix - (value + scale * 1e-15 * (k + 1)) * np.eye(size)
        vector = draw.normal(size=size)
        for _ in range(6):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            for _ in range(2):
                vector /= np.linalg.norm(vector)
                vector -= near @ (near.T @ vector)
        found = np.column_stack([found, vector / np.linalg.norm(vector)])
    return found


def leading(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues above zero of a covariance matrix, and their unit vectors."""
    most = min(most, len(matrix))
    if not most or not matrix.any():
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal, off, basis = tridiagonal(matrix)
    values = leading_values(diagonal, off, most)
    values = values[values > LEAST_SHARE * values[0]]
    vectors = basis @ leading_vectors(diagonal, off, values)
    return values, vectors / np.linalg.norm(vectors, axis=0)


def on_grid(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vectors`` with ``x``, each entry rounded down to a whole number of steps.

    Rows go whose vector is null or empty, or has null, NaN or infinite entries.
    """
    usable = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return vectors.where(usable & (F.size(column) > 0)).withColumn(
        "x", F.transform(column, lambda c: F.floor(c.cast("double") * STEPS)))


def _matrix(batch: pa.RecordBatch, at: int = 0) -> np.ndarray:
    column = batch.column(at)
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(parts: DataFrame, size: int) -> np.ndarray:
    """The sum of matrices that tasks emit by rows, as (line, entries).

    Each line is added up in one task, which holds its running sums only.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, entries in zip(batch.column(0).to_pylist(), _matrix(batch, 1)):
                total[line] = total.get(line, 0) + entries
        if total:
            yield pa.RecordBatch.from_pydict({"line": pa.array(total.keys(), pa.int32()), "entries": list(total.values())})

    rows = parts.repartition("line").mapInArrow(add, "line int, entries array<double>").collect()
    out = np.zeros((size, size))
    for row in rows:  # one for each dimension
        out[row["line"]] = row["entries"]
    return out


def covariance(vectors: DataFrame, mean: np.ndarray, count: int, onto: np.ndarray | None = None) -> np.ndarray:
    """Covariance of all ``vectors`` (x), centred before multiplying, after projection ``onto`` columns if given."""
    mean_of, project = vectors.sparkSession.sparkContext.broadcast(mean), onto

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                rows = _matrix(batch) - mean_of.value
                rows = rows if project is None else rows @ project
                total = rows.T @ rows if total is None else total + rows.T @ rows
        if total is not None:
            yield pa.RecordBatch.from_pydict({"line": pa.array(range(len(total)), pa.int32()), "entries": list(total)})

    size = len(mean) if onto is None else onto.shape[1]
    return _summed(vectors.select("x").mapInArrow(multiply, "line int, entries array<double>"), size) / count


def fit(vectors: DataFrame, most: int) -> tuple[Components, float]:
    """Components of the different ``x`` of ``vectors``, and how far whitening them is from the identity.

    Copies of a vector count once. Fewer than ``most`` components come back
    where the vectors vary in fewer directions.
    """
    distinct = written(vectors.select("x").distinct(), "vectors")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                totals = _matrix(batch).astype(object).sum(axis=0)  # whole numbers of any size
                yield pa.RecordBatch.from_pydict({
                    "dimension": pa.array(range(len(totals)), pa.int32()), "n": pa.array([len(batch)] * len(totals), pa.int64()),
                    "total": pa.array([str(t) for t in totals], pa.string())})

    sums = (distinct.mapInArrow(add, "dimension int, n bigint, total string").groupBy("dimension")
            .agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("dimension").collect())
    if not sums:
        return Components(0, [], np.zeros(0), np.zeros((0, 0)), 0.0), 0.0
    count, totals = sums[0]["n"], [int(row["total"]) for row in sums]
    mean = np.array([total / count for total in totals])
    matrix = covariance(distinct, mean, count)
    values, columns = leading(matrix, most)
    found = Components(count, totals, values, columns, float(np.trace(matrix)))
    white = covariance(distinct, mean, count, columns / np.sqrt(values))
    return found, float(np.abs(white - np.eye(len(values))).max(initial=0))


def _deviations(rows: np.ndarray, count: int, sums: list[int]) -> list[int | None]:
    """Squared distance of ``count`` times each row from ``sums``; None where it needs more than 64 bits."""
    largest = float(np.abs(rows).max(initial=0)) * count + max(map(abs, sums))
    exact = largest * largest * rows.shape[1] < 2.0 ** 62
    away = rows.astype(np.int64 if exact else object) * count - np.array(sums, np.int64 if exact else object)
    return [value if value <= LONGEST else None for value in (away * away).sum(axis=1).tolist()]


def whiten(vectors: DataFrame, most: int = 4) -> DataFrame:
    """The leading whitened components of every row of ``vectors`` (vec_id of any type, embedding).

    A row for each vector and component (from 1, by falling variance): the
    number ``n`` of different vectors that the fit used, ``deviation`` (squared
    distance from the mean, times n squared; null where that needs more than 64
    bits), ``whitened``, ``explained`` (the component's share of all variance)
    and ``identity_error`` (how far the covariance of the whitened fit is from
    the identity).

    Vectors that are null or empty, or hold null, NaN or infinite entries, get
    no rows; repeated rows get equal ones. All others must have one length, or
    the job fails. Where they vary in fewer than ``most`` directions, only these
    have rows, so a table of copies of one vector gives none.
    """
    usable = on_grid(vectors)
    found, error = fit(usable, most)
    shared = vectors.sparkSession.sparkContext.broadcast(found)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        width = len(own.values)
        onto = own.vectors / np.sqrt(own.values)
        for batch in batches if width else ():
            if not len(batch):
                continue
            rows, each = _matrix(batch, 1), np.repeat(np.arange(len(batch)), width)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(batch))),
                pa.array([own.count] * len(each), pa.int64()),
                pa.array(_deviations(rows, own.count, own.sums), pa.int64()).take(pa.array(each)),
                pa.array(((rows - own.mean) @ onto).ravel()), pa.array(np.tile(own.values / own.trace, len(batch))),
                pa.array([error] * len(each), pa.float64()),
            ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    rows = usable.select("vec_id", "x")
    return rows.mapInArrow(project, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, component int, n bigint, "
                                    "deviation bigint, whitened double, explained double, identity_error double")
