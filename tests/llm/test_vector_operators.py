"""Whitening and the vector searches on small tables with odd rows, against plain computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.llm import exact_search, jobs, neighbours, whitening
from stratus.llm.vectors import as_matrix, fixed_point, one_per_id

KIND = "vec_id long, embedding array<float>, score int"


def embeddings(spark, vectors: list, ids=None):
    """A table of vectors with a column whose name clashes with one of the results."""
    return spark.createDataFrame([(i, v, 1) for i, v in zip(ids or range(len(vectors)), vectors)], KIND)


@pytest.fixture
def folder_of(spark, tmp_path):
    def write(vectors: list) -> str:
        embeddings(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
        return str(tmp_path)
    return write


def clusters(rows: int, size: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(5, size))[rng.integers(0, 5, rows)] + rng.normal(size=(rows, size)) * rng.uniform(0.1, 2, size)).astype("float32")


def test_triangular_factor_and_rotations_give_eigenvectors():
    given = np.random.default_rng(2).normal(size=(40, 9)) * 10.0 ** np.arange(0, -9, -1)
    given[:, 8] = given[:, 0] - 2 * given[:, 1]  # depends on the others
    matrix = given.T @ given
    factor = whitening.pivoted_cholesky(matrix)
    assert factor.shape == (9, 8) and np.allclose(factor @ factor.T, matrix, rtol=1e-12, atol=1e-14 * matrix.max())
    axes = whitening.jacobi(factor)
    assert np.allclose(np.sqrt((axes ** 2).sum(0)), np.linalg.svd(given)[1][:8], rtol=1e-8)
    assert np.abs(np.triu((axes / np.linalg.norm(axes, axis=0)).T @ (axes / np.linalg.norm(axes, axis=0)), 1)).max() < 1e-12


def test_whitened_rows_match_a_plain_eigendecomposition(spark, folder_of):
    given = clusters(400, 12, 3)
    odd = [None, [float("nan")] * 12, [float("inf")] * 12, [None] * 12, [1.0], []]
    rows = jobs.whitened_vectors(spark, folder_of([*given.tolist(), *odd])).collect()
    assert len(rows) == 400 * 8
    whole = np.floor(given.astype(float) * 1024).astype(np.int64) + 100_000
    apart = 400 * whole - whole.sum(0)
    value, vector = np.linalg.eigh(apart.T @ (apart / 400 ** 3))
    expected = apart / 400 @ vector[:, ::-1][:, :8] / np.sqrt(value[::-1][:8])
    mine = np.zeros((400, 8))
    for r in rows:
        mine[r.vec_id, r.component - 1] = r.whitened
        assert r.deviation == (apart[r.vec_id] ** 2).sum() and r.n == 400 and r.identity_error < 1e-9
        assert r.explained == pytest.approx(value[-r.component] / value.sum(), rel=1e-9)
    assert np.allclose(mine * np.sign((mine * expected).sum(0)), expected, atol=1e-8)


@pytest.mark.parametrize(("vectors", "rows"), [([], 0), ([None, None], 0), ([[1.0, 2.0]] * 5, 0), ([[1.0, 1.0], [2.0, 2.0], [3.0, 3.0]], 3)])
def test_whitening_of_few_or_equal_vectors(spark, folder_of, vectors, rows):
    assert jobs.whitened_vectors(spark, folder_of(vectors)).count() == rows


@pytest.mark.parametrize("scale", [1.0, 2.0 ** 20])
def test_exact_search_matches_brute_force(spark, scale):
    given = np.floor(clusters(900, 21, 4) * scale * 256).astype(np.int64)
    given[200:260] = given[200]  # equal vectors: ties go to the smallest ids
    given[300] = 0
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(given)] + [(5000, None), (None, [1] * 21), (5001, [7])],
                                  "vec_id long, vector array<long>")
    found = exact_search.search(table, table.where("vec_id % 50 = 0"), k=5, vector_rows=200, query_rows=7).collect()
    mine = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        mine.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact = given.astype(object) @ given.T.astype(object) if scale > 1 else given @ given.T
    for query in range(0, 900, 50):
        order = sorted((i for i in range(900) if i != query), key=lambda i: (-exact[query, i], i))[:5]
        assert mine.pop(query) == [(i, exact[query, i]) for i in order]
    assert not mine


def test_pruning_drops_most_vectors_and_none_of_the_best():
    given = np.floor(clusters(3000, 64, 5) * 100)
    upright = given.T.copy()
    rests = np.sqrt(np.add.reduceat(upright ** 2, np.arange(0, 64, 8), axis=0)[::-1].cumsum(0)[::-1])
    alive, score = exact_search.best_products(given[7], upright, rests, 7, 5, 8)
    exact = given @ given[7]
    exact[7] = -np.inf
    assert len(alive) < 1500 and set(np.argsort(-exact)[:5]) <= set(alive) and (score == exact[alive]).all()


def test_searches_of_few_and_repeated_rows(spark):
    rows = embeddings(spark, [[1.0, 0.0], [1.0, 1.0], [0.5, 1.0], [1.0, 1.0], [1.0]], ids=[0, 1, 1, 2, 3])
    found = neighbours.search(neighbours.build_index(rows, k=5), rows, k=5)
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found.collect()) == [
        (0, 1, 1), (0, 2, 2), (1, 1, 2), (1, 2, 0), (2, 1, 1), (2, 2, 0)]
    whole = rows.select("vec_id", fixed_point("embedding", 2).alias("vector"))
    found = exact_search.search(whole, whole, k=5).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == [
        (0, 1, 1, 4), (0, 2, 2, 4), (1, 1, 2, 8), (1, 2, 0, 4), (2, 1, 1, 8), (2, 2, 0, 4)]
    assert exact_search.search(whole.limit(0), whole.limit(0), k=5).count() == 0
    assert [a.tolist() for a in one_per_id(np.array([4, 2, 4]), np.array([[1, 9], [3, 3], [2, 0]]))] == [[2, 4], [[3, 3], [2, 0]]]


def test_graph_search_over_several_shards_finds_the_nearest(spark):
    given = clusters(6000, 24, 6)
    rows = embeddings(spark, given.tolist())
    index = neighbours.build_index(rows, k=20, shard_rows=1000)
    assert index.select("shard").distinct().count() == 6
    found = neighbours.search(index, rows.where(F.col("vec_id") % 20 == 0), k=20).collect()
    exact = given.astype(float) @ given.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    best = {(q, v) for q in range(0, 6000, 20) for v in np.argsort(-exact[q])[:20].tolist()}
    assert len(found) == 6000 and len(best & {(r.query_id, r.vec_id) for r in found}) / 6000 >= 0.95
