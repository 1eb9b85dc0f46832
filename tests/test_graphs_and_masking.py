"""Graph jobs against brute-force union-find and power iteration; masking laws."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from oracle import duckdb_rows

from stratus.functions import web
from stratus.operators.graph import pagerank
from stratus.plans.audit import principal_ip_linking


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: (min(vs), len(vs)) for vs in groups.values() for v in vs}


def test_principal_groups_match_union_find(spark, sf_small):
    _, rows = duckdb_rows(sf_small, """
        SELECT DISTINCT 'p:' || coalesce(identity.user_name, identity.principal_id, 'service:' || event_source),
               'ip:' || source_ip
        FROM audit_events WHERE error_code IS NULL
          AND (regexp_matches(source_ip, '^[0-9.]+$') OR contains(source_ip, ':'))""")
    comp = _components(rows)
    groups = {}
    for v, (root, _) in comp.items():
        groups.setdefault(root, []).append(v)
    expected = {}
    for root, vs in groups.items():
        p = sum(v.startswith("p:") for v in vs)
        a = sum(v.startswith("ip:") for v in vs)
        for v in vs:
            if v.startswith("p:"):
                expected[v[2:]] = (root, p, a)
    got = {r.principal: (r.group_id, r.principals, r.addresses) for r in principal_ip_linking(spark, sf_small).collect()}
    assert got == expected


def _power_iteration(edges):
    verts = sorted({v for e in edges for v in e})
    out = {}
    for s, d in edges:
        out.setdefault(s, []).append(d)
    n = len(verts)
    rank = {v: 1.0 / n for v in verts}
    for _ in range(1000):
        dang = sum(rank[v] for v in verts if v not in out)
        new = {v: 0.15 / n + 0.85 * dang / n for v in verts}
        for s, ds in out.items():
            share = 0.85 * rank[s] / len(ds)
            for d in ds:
                new[d] += share
        delta = sum(abs(new[v] - rank[v]) for v in verts)
        rank = new
        if delta < 1e-14:
            break
    return rank, {v: len(out.get(v, [])) for v in verts}


def test_pagerank_splits_hubs_without_changing_ranks(spark):
    # A hub with most of the edges, a dangling sink, a cycle, and rows the
    # graph ignores: repeats, a self-loop and null endpoints.
    edges = [("hub", f"t{i}") for i in range(12)] + [("t0", "hub"), ("t1", "t2"), ("t2", "t1"),
                                                     ("t3", "sink"), ("a", "hub"), ("hub", "a")]
    rows = edges + [("hub", "t0"), ("t5", "t5"), (None, "t1"), ("t1", None)]
    df = spark.createDataFrame(rows, "src STRING, dst STRING")
    rank, degree = _power_iteration(sorted(set(edges)))
    for split in (1, 2, 1 << 16):
        got = {r.vertex: (r.rank, r.out_degree) for r in pagerank(df, split_degree=split).collect()}
        assert set(got) == set(rank)
        for v in rank:
            assert math.isclose(got[v][0], rank[v], rel_tol=1e-6, abs_tol=1e-9), (split, v)
            assert got[v][1] == degree[v]


def test_pagerank_of_empty_graph(spark):
    df = spark.createDataFrame([("a", "a"), (None, "b")], "src STRING, dst STRING")
    assert pagerank(df).count() == 0


def test_masking_is_idempotent_and_keeps_dashes(spark):
    # Made-up URLs for the test, including e-mail-like text that must stay.
    urls = ["-", "https://h:443/v1/user?email=jo.e%40mail.example&x=1", "https://h:443/a?u=A@B.CO,b@c.d1",
            "https://h:443/a?x=a%2540b.com", "https://h:443/p/%40x.com", None]
    df = spark.createDataFrame([(u,) for u in urls], "url STRING")
    once = df.select(web.mask_emails("url").alias("m"), web.count_emails("url").alias("n"))
    twice = once.select("m", web.mask_emails("m").alias("m2"), web.count_emails("m").alias("n2"), "n")
    rows = twice.collect()
    for r in rows:
        assert r.m == r.m2 and (r.n2 or 0) == 0
    got = [r.m for r in rows]
    assert got[0] == "-"
    assert got[1] == "https://h:443/v1/user?email=<email>&x=1"
    assert got[2] == "https://h:443/a?u=<email>,b@c.d1"
    assert got[3] == "https://h:443/a?x=a%2540b.com"
    assert twice.where(F.col("m").isNull()).count() == 1
