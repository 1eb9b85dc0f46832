"""Operators on small hand-built frames, including odd rows (nulls, ties, boundaries)."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

from pyspark.sql import functions as F

from stratus.operators.graph import connected_components, pagerank
from stratus.operators.joins import asof_join, interval_join, range_lookup
from stratus.operators.quantiles import exact_quantiles
from stratus.operators.text import similar_pairs
from stratus.operators.windows import sessionize, trailing_sums

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def ts(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_sessionize_gap_boundaries(spark):
    rows = [("a", ts(0)), ("a", ts(30)), ("a", ts(60.01)), ("a", ts(60.01)), ("b", ts(5)),
            ("a", ts(59)), ("b", ts(200))]
    df = spark.createDataFrame(rows, "k STRING, ts TIMESTAMP")
    out = sorted(tuple(r) for r in sessionize(df, ["k"], "ts", 1800)
                 .select("k", "session_no", "requests").collect())
    # A pause of exactly 30 minutes continues a session; one just over starts another.
    assert out == [("a", 1, 5), ("b", 1, 1), ("b", 2, 1)]


def test_trailing_counts_ties_and_both_ends(spark):
    rows = [(1, "a", ts(0), 1), (2, "a", ts(60), 2), (3, "a", ts(60), 4), (4, "a", ts(121), 8), (5, "b", ts(1), 16)]
    # Row 4 looks back to minute 61, so the two rows at minute 60 fall outside its hour.
    df = spark.createDataFrame(rows, "id INT, k STRING, ts TIMESTAMP, v INT")
    out = {r.id: (r.n, r.s) for r in trailing_sums(df, ["k"], "ts", 3600, {"n": F.lit(1), "s": F.col("v")}).collect()}
    assert out == {1: (1, 1), 2: (3, 7), 3: (3, 7), 4: (1, 8), 5: (1, 16)}


def test_exact_quantiles_match_linear_interpolation(spark):
    rnd = random.Random(7)
    vals = [round(rnd.random() * 10, 2) for _ in range(501)] + [None]
    df = spark.createDataFrame([("g", v) for v in vals], "g STRING, v DOUBLE")
    got = exact_quantiles(df, ["g"], "v", {"p10": 0.1, "p50": 0.5, "p99": 0.99}).first()
    xs = sorted(v for v in vals if v is not None)

    def q(p):
        pos = (len(xs) - 1) * p
        lo, hi = math.floor(pos), math.ceil(pos)
        return xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)
    assert got.n == 501
    for name, p in [("p10", 0.1), ("p50", 0.5), ("p99", 0.99)]:
        assert math.isclose(getattr(got, name), q(p), rel_tol=1e-12)


def test_range_lookup_inclusive_and_unmatched(spark):
    ranges = spark.createDataFrame([(10, 20, "x"), (70000, 140000, "y")], "lo BIGINT, hi BIGINT, c STRING")
    pts = spark.createDataFrame([(1, 10), (2, 20), (3, 21), (4, 131072), (5, None)], "id INT, p BIGINT")
    out = {r.id: r.c for r in range_lookup(pts, F.col("p"), ranges, "lo", "hi").collect()}
    assert out == {1: "x", 2: "x", 3: None, 4: "y", 5: None}


def test_asof_join_latest_within_tolerance(spark):
    left = spark.createDataFrame([("r1", "t", ts(10)), ("r2", "t", ts(25)), ("r3", "u", ts(5)), ("r4", "t", ts(9))],
                                 "id STRING, k STRING, ts TIMESTAMP")
    right = spark.createDataFrame([("t", ts(9), 1.0), ("t", ts(10), 2.0), ("u", ts(6), 3.0)],
                                  "rk STRING, rts TIMESTAMP, v DOUBLE")
    out = {r.id: r.v for r in asof_join(left, right, [("k", "rk")], "ts", "rts", 600, ["v"]).collect()}
    # r2 is more than 10 minutes after t's last reading; r3 precedes u's only reading.
    assert out == {"r1": 2.0, "r2": None, "r3": None, "r4": 1.0}


def test_interval_join_half_open(spark):
    left = spark.createDataFrame([("c1", 1, ts(0)), ("c2", 2, ts(0))], "lid STRING, lk INT, lts TIMESTAMP")
    right = spark.createDataFrame([("p1", 1, ts(0)), ("p2", 1, ts(29.99)), ("p3", 1, ts(30)), ("p4", 2, ts(-1))],
                                  "rid STRING, rk INT, rts TIMESTAMP")
    out = sorted((r.lid, r.rid) for r in interval_join(left, right, [("lk", "rk")], "lts", "rts", 1800).collect())
    assert out == [("c1", "p1"), ("c1", "p2")]


def test_connected_components_and_pagerank(spark):
    edges = spark.createDataFrame([("b", "a"), ("c", "b"), ("x", "y"), ("z", "z")], "src STRING, dst STRING")
    cc = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert cc == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x", "z": "z"}
    pr = {r.vertex: r.rank for r in pagerank(edges).collect()}
    # Brute-force power iteration of the same definition.
    verts = ["a", "b", "c", "x", "y"]
    out = {"b": ["a"], "c": ["b"], "x": ["y"]}
    r = {v: 1 / 5 for v in verts}
    for _ in range(500):
        dang = sum(r[v] for v in verts if v not in out)
        r = {v: 0.15 / 5 + 0.85 * dang / 5 + 0.85 * sum(r[u] / len(out[u]) for u in out if v in out[u])
             for v in verts}
    assert set(pr) == set(verts)
    for v in verts:
        assert math.isclose(pr[v], r[v], abs_tol=1e-8)
    assert math.isclose(sum(pr.values()), 1.0, abs_tol=1e-9)


def test_nearest_neighbours_many_blocks_match_brute_force(spark):
    from stratus.operators.vectors import nearest_neighbours
    rnd = random.Random(11)
    rows = [(i, [rnd.uniform(-1, 1) for _ in range(4)]) for i in range(40)]
    rows += [(100, [0.0, 0.0, 0.0, 0.0]), (101, [1.0, None, 0.0, 0.0]), (102, None), (103, [])]
    rows += [(200, [1.0, 2.0, 3.0]), (201, [2.0, 4.0, 6.0]), (202, [3.0, 6.0, 9.0]), (203, [-1.0, 0.0, 1.0])]
    rows += [(300, [1.0, 1.0, 0.0, 0.0]), (301, [2.0, 2.0, 0.0, 0.0])]  # exact ties with each other
    df = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    got = {(r.vec_id, r.rank): (r.neighbor_id, r.similarity)
           for r in nearest_neighbours(df, "vec_id", "embedding", 3, block_rows=7).collect()}
    valid = {i: v for i, v in rows if v and all(e is not None for e in v) and any(e != 0 for e in v)}

    def cos(a, b):
        return sum(x * y for x, y in zip(a, b)) / (math.sqrt(sum(x * x for x in a)) * math.sqrt(sum(y * y for y in b)))
    expected = {}
    for i, v in valid.items():
        others = sorted(((-cos(v, w), j) for j, w in valid.items() if j != i and len(w) == len(v)))
        for r, (s, j) in enumerate(others[:3], start=1):
            expected[(i, r)] = (j, -s)
    assert set(got) == set(expected)
    for key, (j, s) in expected.items():
        gj, gs = got[key]
        assert math.isclose(gs, s, abs_tol=1e-12)
        if gj != j:  # only an exact tie in similarity may swap neighbours
            assert math.isclose(cos(valid[key[0]], valid[gj]), s, abs_tol=1e-12)


def test_similar_pairs_of_many_copies(spark):
    long = " ".join(f"w{i}" for i in range(60))
    texts = [long] * 40 + [long.upper().replace(" ", ", ")] * 2 + [long + " end"] * 3 + ["too short"] * 5 + [None, "a b c d e", "A-b c d e"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = {(r.a, r.b): (r.common, r.union) for r in similar_pairs(df, "id", "text", 5, 4, 5).collect()}
    expected = {(i, j): (56, 57 if (i < 42) != (j < 42) else 56 + (i >= 42)) for j in range(45) for i in range(j)}
    expected |= {(i, j): (57, 57) for j in range(42, 45) for i in range(42, j)} | {(51, 52): (1, 1)}
    assert found == expected


def test_texts_of_similar_pairs_are_not_shuffled_as_ngrams(spark):
    rnd = random.Random(5)
    texts = [" ".join(f"w{rnd.randrange(10**6)}" for _ in range(100)) for _ in range(20)]
    df = spark.createDataFrame(list(enumerate(texts + [t + " end" for t in texts])), "id long, text string")
    pairs = similar_pairs(df, "id", "text", 5, 4, 5)
    assert {(r.a, r.b, r.common, r.union) for r in pairs.collect()} == {(i, i + 20, 96, 97) for i in range(20)}
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    kinds = re.findall(r"hashpartitioning\(\w*gram#\d+(L?),", plan)
    assert kinds and all(kinds), "n-grams are shuffled as numbers, not as words"


def test_ngram_sets_and_shuffled_texts_of_similar_pairs_are_made_once(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(0, long), (1, long), (2, long + " end"), (3, "a b c d e f"), (3, "a b c d e f"), (3, "v w x y z"), (4, "one two"), (5, ""), (6, None), (None, long)]
    pairs = similar_pairs(spark.createDataFrame(rows, "id long, text string"), "id", "text", 5, 4, 5)
    # The text without an id is paired too, and the pair then names the other text twice.
    assert sorted(tuple(r) for r in pairs.collect()) == [(0, 1, 56, 56), (0, 2, 56, 57), (1, 2, 56, 57), (2, 2, 56, 57)]
    plan = pairs._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].splitlines()
    assert not [line for line in plan if " Filter " in line and "regexp_extract_all" in line]
    # The texts are read to hash their n-grams, and once more for a shuffle that all joins with them share.
    assert len([line for line in plan if "FileScan" in line and "texts:array" in line]) == 2


def test_copies_of_vectors_grow_with_their_number():
    from stratus.operators.vectors import block_count
    few, many = (block_count(n, 64, 12, 4096) for n in (50_000, 600_000))
    assert 45 <= few * (few + 1) / 2 and many <= few + 1


def test_trailing_sums_of_a_hot_key(spark):
    rnd = random.Random(4)
    rows = [(i, k, rnd.randrange(600), rnd.choice([1, 2, None])) for i, k in enumerate(["hot"] * 500 + ["cold"] * 3 + [None] * 9)]
    df = spark.createDataFrame(rows, "id int, k string, second int, v int").withColumn("at", F.timestamp_seconds("second"))
    out = {r.id: r.total for r in trailing_sums(df, ["k"], "at", 60, {"total": F.col("v")}).collect()}
    assert out == {i: sum(v or 0 for _, o, s, v in rows if o == k and at - 60 <= s <= at) for i, k, at, _ in rows}
