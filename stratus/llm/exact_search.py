"""Exact search for the largest inner products by columnar branch and bound.

Vectors are held upright: one row per dimension, the dimensions of greatest mass
first.  Scores grow block of dimensions by block.  After each block, what the
remaining dimensions can still add is at most the product of the remaining
lengths of query and vector; vectors that cannot reach the query's best complete
scores any more are dropped, and the survivors move together for the next block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.vectors import as_matrix, one_per_id, shares

FOUND = "query_id long, vec_id long, score long"
SLACK = 1e-9  # covers the rounding of lengths, so that no vector is dropped that ties


def best_products(query: np.ndarray, upright: np.ndarray, rests: np.ndarray, own: int, k: int, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the vectors that may be among the ``k`` best for a query.

    ``upright`` holds a row per dimension, and ``rests`` a row per block with the
    length that each vector has from that block on.  ``own`` is a position to
    leave out, -1 if there is none.
    """
    alive, score = np.arange(upright.shape[1]), query[:block] @ upright[:block]
    if own >= 0:
        alive, score = np.delete(alive, own), np.delete(score, own)
    least = -np.inf
    for number, at in enumerate(range(block, len(query), block), 1):
        if len(alive) > k:
            # The k vectors that lead so far are scored to the end: the worst of them bounds the result from below.
            lead = alive[np.argpartition(score, len(score) - k)[-k:]]
            least = max(least, min(query @ upright[:, lead]))
            length = float((query[at:].astype(np.float64) ** 2).sum()) ** 0.5
            stays = score + length * rests[number][alive] * (1 + SLACK) >= least - SLACK * abs(least)
            alive, score = alive[stays], score[stays]
        score = score + query[at:at + block] @ upright[at:at + block, alive]
    return alive, score


def search(vectors: DataFrame, queries: DataFrame, k: int, vector: str = "vector", vector_rows: int = 1 << 15,
           query_rows: int = 1 << 12, block: int = 8) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query but itself: query_id, rank, vec_id, score.

    Both tables have a vec_id and a column of whole-number vectors, and ties go
    to the smaller vec_id.  Parts of about ``vector_rows`` vectors meet parts of
    about ``query_rows`` queries, each pair in a task of its own.  Only vectors
    of equal length are compared.  Rows without an id or vector take no part; of
    rows with the same id, that with the greatest vector counts.
    """
    sides = [df.where(F.col("vec_id").isNotNull() & F.col(vector).isNotNull()).select("vec_id", F.col(vector).alias("vector"))
             for df in (vectors, queries)]
    many, few = shares(sides[0], "vec_id", vector_rows), shares(sides[1], "vec_id", query_rows)

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        """Every row in its own part, once for each part of the other side."""
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
                .withColumn("size", F.size("vector")).groupBy("part", "asked", "size"))

    def find(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if left.num_rows and right.num_rows:
            (ids, given), (query_ids, wanted) = (one_per_id(t["vec_id"].to_numpy(), as_matrix(t["vector"])) for t in (left, right))
            reach = [np.sqrt((m.astype(np.float64) ** 2).sum(1).max()) for m in (given, wanted)]
            # Doubles add whole numbers exactly up to 2 ** 53; beyond, Python's numbers take over.
            kind = np.float64 if reach[0] * reach[1] < 2.0 ** 52 else object
            order = np.argsort(-(given.astype(np.float64) ** 2).sum(0), kind="stable")
            upright = np.ascontiguousarray(given[:, order].T.astype(kind))
            squares = np.add.reduceat(upright.astype(np.float64) ** 2, np.arange(0, len(upright), block), axis=0) if len(upright) else np.zeros((1, len(ids)))
            rests = np.sqrt(squares[::-1].cumsum(0)[::-1])
            place = np.searchsorted(ids, query_ids)
            known = ids[np.minimum(place, len(ids) - 1)] == query_ids
            for own, at, query in zip(query_ids, np.where(known, place, -1), wanted[:, order].astype(kind)):
                alive, score = best_products(query, upright, rests, at, k, block)
                first = np.lexsort((alive, -score))[:k]
                out.append((np.full(len(first), own), ids[alive[first]], score[first]))
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = dealt(sides[0], "part", many, "asked", few).cogroup(dealt(sides[1], "asked", few, "part", many)).applyInArrow(find, FOUND)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
