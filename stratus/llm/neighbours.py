"""Approximate nearest neighbours by largest inner product, on robust-pruned graphs.

The vectors are spread over shards of bounded size, and each shard gets a
directed graph.  Vectors are inserted in batches: a greedy search of the graph
so far proposes neighbours for each, and relaxed distance pruning keeps those
that lie in different directions, so that few edges lead everywhere.  A query
runs a beam search in every shard, and the shards' finds are merged.

Inner products are turned into distances by one extra component that gives all
vectors of a shard the same length.  Equal vectors share one node.  Besides its
chosen edges, each node leads to the next one, so that every node can be reached.

Rows without an id, and vectors that are null, zero or not finite, take no part.
Of rows with the same id, that with the greatest vector counts.  Only vectors of
equal length are compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.vectors import as_matrix, finite, one_per_id
from stratus.session import new_work_dir

INDEX = "shard int, size int, node int, vector array<float>, edges array<int>, ids array<long>"
FOUND = "query_id long, vec_id long, score double"


def beam_search(queries: np.ndarray, nodes: np.ndarray, edges: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes found for each query, nearest first, and their inner products.

    Unused places hold node -1.  All queries advance together: each step expands
    the best node of every query that has not been expanded.
    """
    rows = np.arange(len(queries))
    best = np.full((len(queries), beam), -1)
    score = np.full((len(queries), beam), -np.inf, np.float32)
    done = np.ones((len(queries), beam), bool)
    best[:, 0], score[:, 0], done[:, 0] = 0, queries @ nodes[0], False
    while len(rows):
        place = np.argmax(~done[rows], axis=1)
        rows, place = rows[open_ := ~done[rows, place]], place[open_]
        done[rows, place] = True
        near = edges[best[rows, place]]
        # A node that has been in the beam and fallen out scores too low to come back, so only the beam is compared.
        fresh = (near >= 0) & ~(near[:, :, None] == best[rows][:, None, :]).any(2)
        gained = np.where(fresh, np.einsum("qd,qed->qe", queries[rows], nodes[near]), -np.inf)
        every = np.concatenate([score[rows], gained], axis=1)
        order = np.argsort(-every, axis=1, kind="stable")[:, :beam]
        score[rows] = np.take_along_axis(every, order, 1)
        best[rows] = np.take_along_axis(np.concatenate([best[rows], np.where(fresh, near, -1)], axis=1), order, 1)
        done[rows] = np.take_along_axis(np.concatenate([done[rows], ~fresh], axis=1), order, 1)
    return best, score


def prune(own: np.ndarray, candidates: np.ndarray, nodes: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """Edges for each node of ``own`` out of its candidates (-1 if missing).

    The nearest candidate is kept, and those that lie nearer to it than to the
    node, even when that distance is stretched by ``relax``, are dropped; repeat.
    """
    kept = np.full((len(own), degree), -1)
    length = float(nodes[0] @ nodes[0])
    for at in range(0, len(own), 512):
        part = slice(at, at + 512)
        near = nodes[candidates[part]]
        distance = 2 * (length - np.einsum("nd,ncd->nc", nodes[own[part]], near))
        distance[(candidates[part] < 0) | (candidates[part] == own[part, None])] = np.inf
        order = np.argsort(distance, axis=1, kind="stable")
        distance, near = np.take_along_axis(distance, order, 1), np.take_along_axis(near, order[:, :, None], 1)
        ids = np.take_along_axis(candidates[part], order, 1)
        between = 2 * (length - near @ near.transpose(0, 2, 1))
        alive, rows = np.isfinite(distance), np.arange(len(ids))
        for k in range(degree):
            first = alive.argmax(1)
            some = alive[rows, first]
            if not some.any():
                break
            kept[part][some, k] = ids[rows, first][some]
            alive &= relax * relax * between[rows, first] > distance
            alive[rows, first] = False
    return kept


def build_graph(nodes: np.ndarray, degree: int, beam: int, relax: float) -> np.ndarray:
    """Edges of every node, -1 where there are fewer than ``degree``, and in the last place the next node."""
    edges = np.full((len(nodes), degree), -1, np.int32)
    ready = min(len(nodes), degree + 1)
    edges[:ready] = prune(np.arange(ready), np.tile(np.arange(ready), (ready, 1)), nodes, degree, relax)
    while ready < len(nodes):
        new = np.arange(ready, min(len(nodes), 2 * ready, ready + 1024))
        found, _ = beam_search(nodes[new], nodes[:ready], with_next(edges[:ready]), beam)
        edges[new] = prune(new, found, nodes, degree, relax)
        # Edges back: each chosen neighbour weighs its new admirers against the edges it has.
        source, target = np.repeat(new, degree), edges[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.lexsort((-np.einsum("nd,nd->n", nodes[source], nodes[target]), target))
        source, target = source[order], target[order]
        targets, start, count = np.unique(target, return_index=True, return_counts=True)
        rank = np.arange(len(target)) - np.repeat(start, count)
        back = np.full((len(targets), min(int(count.max()), 2 * degree)), -1)
        close = rank < back.shape[1]
        back[np.repeat(np.arange(len(targets)), count)[close], rank[close]] = source[close]
        edges[targets] = prune(targets, np.concatenate([edges[targets], back], axis=1), nodes, degree, relax)
        ready = int(new[-1]) + 1
    return with_next(edges)


def with_next(edges: np.ndarray) -> np.ndarray:
    """The edges and one more from each node to the next, unless it has that already."""
    following = (np.arange(len(edges), dtype=edges.dtype) + 1) % len(edges)
    return np.column_stack([edges, np.where((edges == following[:, None]).any(1), -1, following)])


def same_length(vectors: np.ndarray) -> np.ndarray:
    """The vectors with one more component, which gives all the length of the longest."""
    squares = (vectors.astype(np.float64) ** 2).sum(1)
    return np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))]).astype(np.float32)


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is not null or zero and has only finite components."""
    return vectors.where(F.col("vec_id").isNotNull() & finite(vector) & F.exists(vector, lambda x: x != 0))


def build_index(vectors: DataFrame, k: int, shard_rows: int = 1 << 18, least_shards: int = 16, degree: int = 32,
                beam: int = 64, relax: float = 1.2) -> DataFrame:
    """One graph per shard of ``vectors`` (vec_id, embedding), a row per distinct vector.

    ``ids`` holds the smallest ``k`` + 1 ids of equal vectors, which is all that a
    search for ``k`` neighbours can return.  The index is kept in the work folder.
    A query visits every shard, so shards are as large as a task can hold; tables
    of fewer than ``least_shards`` full ones are split further, down to some
    thousand rows a shard, to keep all tasks busy.
    """
    spark, rows = vectors.sparkSession, usable(vectors).select("vec_id", "embedding")
    count = rows.count()
    shards = max(1, math.ceil(count / shard_rows), min(least_shards, math.ceil(count / 8192)))

    def build(key: tuple, table: pa.Table) -> pa.Table:
        ids, given = one_per_id(table.column("vec_id").to_numpy(), as_matrix(table.column("embedding")))
        unique, group = np.unique(given, axis=0, return_inverse=True)
        shuffled = np.random.default_rng(0).permutation(len(unique))
        holders: list[list[int]] = [[] for _ in unique]
        for i, g in zip(ids.tolist(), group.ravel().tolist()):
            if len(holders[g]) <= k:
                holders[g].append(i)
        unique = unique[shuffled]
        edges = build_graph(same_length(unique), degree, beam, relax)
        return pa.table({
            "shard": pa.array(np.full(len(unique), key[0].as_py()), pa.int32()),
            "size": pa.array(np.full(len(unique), unique.shape[1]), pa.int32()), "node": pa.array(range(len(unique)), pa.int32()),
            "vector": pa.array(list(unique), pa.list_(pa.float32())), "edges": pa.array(list(edges), pa.list_(pa.int32())),
            "ids": pa.array([holders[g] for g in shuffled], pa.list_(pa.int64()))})

    path = new_work_dir(spark, "neighbours") + "/index"
    (rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).repartition(shards, "shard")
     .groupBy("shard", F.size("embedding")).applyInArrow(build, INDEX).write.parquet(path))
    return spark.read.parquet(path)


def search(index: DataFrame, queries: DataFrame, k: int, beam: int = 128, block_queries: int = 1 << 15) -> DataFrame:
    """The ``k`` nearest indexed vectors found for each query but itself: query_id, rank, vec_id, score.

    Nearness is the inner product in double precision; ties go to the smaller
    vec_id.  Queries reach each shard in blocks of about ``block_queries``.
    """
    asked = usable(queries).select(F.col("vec_id").alias("query_id"), "embedding", F.size("embedding").alias("size"))
    blocks = max(1, math.ceil(asked.count() / block_queries))
    numbers = F.sequence(F.lit(0), F.lit(blocks - 1))
    last = index.agg(F.max("shard")).first()[0]
    if last is None:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    asked = (asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(last)))))

    def find(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if left.num_rows and right.num_rows:
            left = left.sort_by("node")
            given, edges, ids = as_matrix(left.column("vector")), as_matrix(left.column("edges")), left.column("ids").to_pylist()
            held = np.array([i + [-1] * (k + 1 - len(i)) for i in ids])
            nodes = same_length(given)
            query_ids, wanted = one_per_id(right.column("query_id").to_numpy(), as_matrix(right.column("embedding")))
            for at in range(0, len(wanted), 1024):
                part, own = wanted[at:at + 1024], query_ids[at:at + 1024]
                best, _ = beam_search(np.column_stack([part, np.zeros(len(part), part.dtype)]), nodes, edges, beam)
                score = np.einsum("qd,qnd->qn", part.astype(np.float64), given[best].astype(np.float64))
                score[best < 0] = -np.inf
                found = held[best].reshape(len(part), -1)
                score = np.repeat(score, k + 1, axis=1)
                score[(found < 0) | (found == own[:, None])] = -np.inf
                order = np.lexsort((found, -score), axis=1)[:, :k]
                found, score = np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1)
                real = np.isfinite(score)
                out.append((np.repeat(own, real.sum(1)), found[real], score[real]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [[], [], []]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "vec_id", "score"), columns,
                                                              (pa.int64(), pa.int64(), pa.float64()))})

    found = (index.withColumn("block", F.explode(numbers)).groupBy("shard", "block", "size")
             .cogroup(asked.groupBy("shard", "block", "size")).applyInArrow(find, FOUND))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
