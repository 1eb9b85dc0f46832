"""Helpers for tables of vectors: which rows can be used, and their lists as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """Whether a vector is not null and has only finite components."""
    every = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & every


def fixed_point(vector: str, steps: int, shift: int = 0) -> Column:
    """Components as whole numbers: rounded down to ``steps`` a unit, then moved by ``shift`` (null beyond 64 bits)."""
    return F.transform(vector, lambda x: F.try_add(F.floor(x.cast("double") * steps), F.lit(shift).cast("long")))


def as_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The lists of a column, all of the same length, as rows."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1) if len(flat) else np.zeros((0, 0))


def one_per_id(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids in rising order with their vectors; of rows with the same id, that with the greatest vector."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    last = np.diff(ids, append=ids[-1:] + 1) != 0
    if not last.all():
        order = np.lexsort((*vectors.T[::-1], ids))
        vectors = vectors[order]
    return ids[last], vectors[last]


def shares(df: DataFrame, by: str, rows: int) -> int:
    """How many parts of about ``rows`` rows the table makes."""
    return max(1, -(-df.select(by).count() // rows))
