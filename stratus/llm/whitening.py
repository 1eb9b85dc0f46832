"""Whitening: vectors centred, turned onto their main axes and scaled to unit variance along each.

The scatter matrix of the centred vectors is summed over all tasks.  A Cholesky
factorisation with pivoting splits it into a triangular factor and its
transpose; one-sided Jacobi rotations then make the factor's columns
orthogonal.  The squared lengths of the columns are the eigenvalues, and the
columns scaled to unit length are the components.  The scatter matrix is never
multiplied with itself, so small eigenvalues keep their digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.vectors import as_matrix

DEPENDENT = 1e-10  # a dimension counts as a mix of others when so little of its variance is left


class Whitening(NamedTuple):
    """What was learned from ``n`` vectors: the sums of their dimensions, and
    components (as columns) with their variances and shares of the whole variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor of as many columns as the matrix has rank, whose product with its transpose is the matrix.

    With its rows in the order in which they were chosen, the factor is triangular.
    """
    given, left = np.diag(matrix).copy(), np.diag(matrix).copy()
    factor = np.zeros((len(matrix), 0))
    while (open_ := left > DEPENDENT * given).any():
        pivot = np.where(open_, left, 0).argmax()
        column = (matrix[:, pivot] - factor @ factor[pivot]) / np.sqrt(left[pivot])
        factor = np.column_stack([factor, column])
        left -= column ** 2
        left[pivot] = 0
    return factor


def jacobi(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The factor's columns rotated in pairs until all are orthogonal, longest first."""
    columns = np.column_stack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    half = columns.shape[1] // 2
    ring = np.arange(2 * half)
    for _ in range(sweeps):
        turned = False
        for _ in range(2 * half - 1):  # every column meets every other one once
            p, q = ring[:half], ring[:half - 1:-1]
            a, b = columns[:, p], columns[:, q]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            skew = np.abs(ab) > 1e-15 * np.sqrt(aa * bb)
            turned |= bool(skew.any())
            slope = (bb - aa) / (2 * np.where(skew, ab, 1))
            tangent = np.where(skew, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, p], columns[:, q] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            ring[1:] = np.roll(ring[1:], 1)
        if not turned:
            break
    lengths = (columns ** 2).sum(0)
    return columns[:, np.argsort(-lengths, kind="stable")[:factor.shape[1]]]


def fit(vectors: DataFrame, vector: str = "vector", components: int = 8, parts: int = 8) -> Whitening | None:
    """Learn the first ``components`` components of a column of whole-number vectors.

    All vectors of the most frequent length count (the greater of two equally
    frequent ones), repeated rows each time.  There are fewer components where
    the vectors span fewer dimensions, and None without vectors.
    """
    values = vectors.select(F.size(vector).alias("size"), F.posexplode(vector).alias("at", "value"))
    totals = values.groupBy("size", "at").agg(F.count("value").alias("n"), F.sum("value").alias("total")).collect()
    if not totals:
        return None
    n, size = max((row.n, row.size) for row in totals)
    sums = np.array([row.total for row in sorted((r for r in totals if r.size == size), key=lambda r: r.at)], np.int64)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                centred = (n * as_matrix(batch.column(0)) - sums) / n
                total += centred.T @ centred
        yield pa.record_batch({"matrix": pa.array([total.tobytes()])})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size)
        for batch in batches:
            for matrix in batch.column(0):
                total += np.frombuffer(matrix.as_py())
        yield pa.record_batch({"matrix": pa.array([total.tobytes()])})

    partial = vectors.where(F.size(vector) == size).select(vector).mapInArrow(scatter, "matrix binary")
    matrices = partial.repartition(parts).mapInArrow(add, "matrix binary").collect()
    covariance = sum(np.frombuffer(row.matrix) for row in matrices).reshape(size, size) / n
    axes = jacobi(pivoted_cholesky(covariance))[:, :components]
    variances = (axes ** 2).sum(0)
    return Whitening(n, sums, axes / np.sqrt(variances), variances, variances / max(np.trace(covariance), 1e-300))


def whiten(vectors: DataFrame, fitted: Whitening, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Each vector's key, ``whitened`` coordinates and exact ``deviation``.

    The deviation is the squared distance from the mean times n squared, which
    keeps it whole; it is null where it does not fit 64 bits.  Vectors of
    another length than the fitted ones are left out.
    """
    n, sums, scaled = fitted.n, fitted.sums, fitted.components / np.sqrt(fitted.variances)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apart = n * as_matrix(batch.column(1)) - sums
                fits = (apart.astype(np.float64) ** 2).sum(1) < 2.0 ** 62
                yield pa.record_batch({
                    key: batch.column(0), "deviation": pa.array((apart ** 2).sum(1), pa.int64(), mask=~fits),
                    "whitened": pa.array(list(apart / n @ scaled), pa.list_(pa.float64()))})

    kind = vectors.schema[key].dataType.simpleString()
    same = vectors.where(F.size(vector) == len(sums)).select(key, vector)
    return same.mapInArrow(turn, f"`{key}` {kind}, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest entry by which the covariance of ``whitened`` coordinates differs from the identity."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    apart = [F.abs(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) - int(i == j)) for i, j in pairs]
    return max(whitened.agg(*apart).first(), default=0.0) if pairs else 0.0
