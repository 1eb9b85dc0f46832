"""Approximate jobs checked against exact brute-force answers within their stated error."""

from __future__ import annotations

import bisect

from oracle import duckdb_rows

from stratus.plans.access import approx_latency_quantiles, approx_unique_clients
from stratus.plans.traffic import heavy_hitter_ips

DISTINCT_REQUESTS = "(SELECT DISTINCT * FROM access_log)"


def test_heavy_hitters_bounds(spark, sf_small):
    got = {(str(r.day), r.client_ip): r.requests for r in heavy_hitter_ips(spark, sf_small).collect()}
    _, rows = duckdb_rows(sf_small, f"""
        WITH r AS (SELECT CAST(ts AS DATE) AS d, client_ip FROM {DISTINCT_REQUESTS}),
        t AS (SELECT d, count(*) AS n FROM r GROUP BY d)
        SELECT CAST(r.d AS VARCHAR), client_ip, count(*), any_value(t.n) FROM r JOIN t USING (d) GROUP BY 1, 2""")
    seen = 0
    for d, ip, c, n in rows:
        share = c / n
        if share >= 0.01:
            assert (d, ip) in got
            seen += 1
        if share < 0.009:
            assert (d, ip) not in got
        if (d, ip) in got:
            assert abs(got[(d, ip)] - c) <= 0.001 * n
    assert seen > 0


def test_approx_unique_clients_within_five_percent(spark, sf_small):
    got = {str(r.day): (r.clients, r.requests) for r in approx_unique_clients(spark, sf_small).collect()}
    _, rows = duckdb_rows(sf_small, f"""SELECT CAST(CAST(ts AS DATE) AS VARCHAR), count(DISTINCT client_ip), count(*)
                                        FROM {DISTINCT_REQUESTS} GROUP BY 1""")
    assert len(rows) == len(got)
    for d, exact, n in rows:
        est, req = got[d]
        assert req == n
        assert abs(est - exact) <= 0.05 * exact


def test_approx_quantiles_rank_rule(spark, sf_small):
    got = approx_latency_quantiles(spark, sf_small).collect()
    _, rows = duckdb_rows(sf_small, f"""
        SELECT substr(target_group, 4), CAST(date_trunc('hour', ts) AS VARCHAR), list(target_time ORDER BY target_time)
        FROM {DISTINCT_REQUESTS} WHERE target_group IS NOT NULL AND target_time >= 0 GROUP BY 1, 2""")
    values = {(s, h[:19]): v for s, h, v in rows}
    assert len(values) == len(got)
    for r in got:
        vs = values[(r.service, r.hour.strftime("%Y-%m-%d %H:%M:%S"))]
        assert r.n == len(vs)
        for q, est in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
            # The value's rank range, from the share strictly below it to the share at
            # or below it, must meet q +- 0.01 (ties make single shares jump).
            below = bisect.bisect_left(vs, est) / len(vs)
            upto = bisect.bisect_right(vs, est) / len(vs)
            assert est in vs and below <= q + 0.01 and upto >= q - 0.01
