"""Whiten vectors: centre them, turn them to their principal components and
scale each component to unit variance.

The tasks add up the products of centred vectors; only a matrix of the size of
one vector squared reaches the driver. There a Cholesky factorisation with
pivoting gives a triangular factor of the covariance, and one-sided Jacobi
rotations make the columns of that factor orthogonal. Their squared lengths are
the variances of the components, their directions the components. Working on
the factor instead of the covariance keeps small variances accurate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from litscreen.workspace import staged

#: Rotations stop once all columns are orthogonal to this precision.
ORTHOGONAL = 1e-15
SWEEPS = 60


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor ``L`` with ``L @ L.T`` equal to a positive semi-definite
    matrix. It has a column per step, and as many as the matrix has rank; its
    rows are triangular in the order of the pivots."""
    left = matrix.astype(np.float64).copy()
    columns: list[np.ndarray] = []
    smallest = len(left) * np.finfo(np.float64).eps * left.diagonal().max(initial=0.0)
    for _ in range(len(left)):
        pivot = int(left.diagonal().argmax())
        if left[pivot, pivot] <= smallest:
            break
        column = left[:, pivot] / np.sqrt(left[pivot, pivot])
        left -= np.outer(column, column)
        left[pivot, :] = left[:, pivot] = 0.0
        columns.append(column)
    return np.stack(columns, 1) if columns else np.zeros((len(left), 0))


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate the columns of a factor in pairs until all are orthogonal. Each
    round turns pairs that share no column, and each sweep meets every pair."""
    columns, n = factor.copy(), factor.shape[1]
    seats = np.arange(n + n % 2)  # the last one may be empty
    for _ in range(SWEEPS):
        turned = False
        for _ in range(len(seats) - 1):
            a, b = seats[: len(seats) // 2], seats[len(seats) // 2 :][::-1]
            a, b = a[(a < n) & (b < n)], b[(a < n) & (b < n)]
            first, second = columns[:, a], columns[:, b]
            size_a, size_b, shared = (first**2).sum(0), (second**2).sum(0), (first * second).sum(0)
            open_ = np.abs(shared) > ORTHOGONAL * np.sqrt(size_a * size_b)
            if open_.any():
                turned = True
                ratio = (size_b - size_a) / (2 * np.where(open_, shared, 1.0))
                tangent = np.where(open_, np.copysign(1.0, ratio) / (np.abs(ratio) + np.hypot(1.0, ratio)), 0.0)
                cosine = 1 / np.hypot(1.0, tangent)
                columns[:, a], columns[:, b] = cosine * (first - tangent * second), cosine * (second + tangent * first)
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if not turned:
            break
    return columns


@dataclass
class Whitening:
    """``mean`` of ``count`` vectors, their total ``variance``, and of each
    component its direction (a column of ``components``) and variance, largest
    first."""

    count: int
    mean: np.ndarray
    variance: float
    components: np.ndarray
    variances: np.ndarray

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ (self.components / np.sqrt(self.variances))


def usable(vector: Column | str) -> Column:
    """Whether a vector exists and holds only finite numbers."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(column), -1)


def _scatter(rows: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Sums over all vectors ``v`` of the products of the entries of
    ``(v - centre, 1)``. Tasks send one matrix each, by rows, and the rows of one
    number are added up in one task."""
    size = len(centre) + 1

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                centred = np.hstack([_matrix(batch.column(0)) - centre, np.ones((len(batch), 1))])
                total += centred.T @ centred
        yield packed(dict(enumerate(total)))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[i] = total.get(i, 0) + np.frombuffer(data)
        yield packed(total)

    def packed(total: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(total.keys(), pa.int32()), pa.array([r.tobytes() for r in total.values()], pa.binary())], ["i", "sums"])

    parts = rows.mapInArrow(multiplied, "i int, sums binary").repartition("i")
    found = parts.mapInArrow(added, "i int, sums binary").collect()
    scatter = np.zeros((size, size))
    for row in found:
        scatter[row["i"]] = np.frombuffer(row["sums"])
    return scatter


def fit(vectors: DataFrame, *, vector: str = "embedding", components: int = 8) -> Whitening | None:
    """Find the first ``components`` principal components of all vectors that
    are :func:`usable`. Components without variance are left out. Without a
    vector there is none (None); vectors of several lengths are an error."""
    rows = vectors.where(usable(vector)).select(F.col(vector).cast("array<double>").alias("v"))
    shape = rows.agg(F.min(F.size("v")).alias("low"), F.max(F.size("v")).alias("high")).first()
    if shape["low"] is None:
        return None
    if shape["low"] != shape["high"]:
        raise ValueError(f"vectors have from {shape['low']} to {shape['high']} entries")
    centre = np.zeros(shape["low"])
    for _ in range(2):  # products are taken about the mean, which the first pass finds
        scatter = _scatter(rows, centre)
        count = scatter[-1, -1]
        off = scatter[-1, :-1] / count
        centre = centre + off
    covariance = scatter[:-1, :-1] / count - np.outer(off, off)
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    variances = (columns**2).sum(0)
    first = np.argsort(-variances, kind="stable")[:components]
    return Whitening(int(count), centre, float(covariance.trace()), columns[:, first] / np.sqrt(variances[first]), variances[first])


def whitened(model: Whitening, vector: Column | str) -> Column:
    """Component values of a column of :func:`usable` vectors."""

    @F.pandas_udf("array<double>")
    def turned(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            values = model.apply(np.stack(batch.to_list()).astype(np.float64)) if len(batch) else []
            yield pd.Series(list(values), dtype=object)

    return turned.asNondeterministic()(vector)


def whiten(
    vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding", components: int = 8, keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per :func:`usable` vector and component: ``key``, the columns
    ``keep``, ``component`` (from 1, by falling variance), ``whitened``,
    ``explained`` (the component's share of the variance), ``n`` (vectors), and
    ``identity_error``, the largest difference between the covariance of the
    whitened vectors, measured on all of them, and the identity.

    Keys may be null or repeated. Components without variance have no rows, so
    equal vectors, a single one or none at all give an empty table.
    """
    model = fit(vectors, vector=vector, components=components)
    kept = vectors.where(usable(vector))
    if model is None or not len(model.variances):
        none = F.lit(None)
        return kept.limit(0).select(
            key, *keep, none.cast("int").alias("component"), none.cast("double").alias("whitened"),
            none.cast("double").alias("explained"), none.cast("long").alias("n"), none.cast("double").alias("identity_error"))
    rows = staged(kept.select(key, *keep, whitened(model, vector).alias("whitened")), "whitened")
    size = len(model.variances)
    covariance = _scatter(rows.select("whitened"), np.zeros(size))[:-1, :-1] / model.count
    error = float(np.abs(covariance - np.eye(size)).max())
    explained = F.array(*(F.lit(float(v)) for v in model.variances / model.variance))
    return rows.select(key, *keep, F.posexplode("whitened").alias("i", "value")).select(
        key, *keep, (F.col("i") + 1).alias("component"), F.col("value").alias("whitened"), F.get(explained, F.col("i")).alias("explained"),
        F.lit(model.count).cast("long").alias("n"), F.lit(error).alias("identity_error"))
