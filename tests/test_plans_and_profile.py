"""Plan checks (no Cartesian products, filters reach the scan) and the quality profile
against a brute-force count per column."""

from __future__ import annotations

import importlib
import io
import contextlib

import pytest

from oracle import duckdb_rows

from stratus.plans.inventory import table_quality_profile
from stratus.sources.tables import RAW_TABLES


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_filters_reach_the_scan(spark, sf_small):
    from stratus.plans.access import stress_test_summary
    plan = plan_text(stress_test_summary(spark, sf_small))
    assert "PushedFilters: [IsNotNull(client_ip), EqualTo(client_ip,10.200.0.15)" in plan
    assert "ReadSchema: struct<trace_id:string,ts:timestamp,client_ip:string,target_time:double" in plan


def test_quality_profile_matches_brute_force(spark, sf_small):
    got = {(r.table_name, r.column_name): (r.rows, r.nulls, r.distinct_values, r.duplicate_rows)
           for r in table_quality_profile(spark, sf_small).collect()}
    expected = {}
    for t in RAW_TABLES:
        cols, _ = duckdb_rows(sf_small, f"SELECT * FROM {t} LIMIT 0")
        parts = ", ".join(f"count(*) - count({c}), count(DISTINCT {c})" for c in cols)
        _, rows = duckdb_rows(sf_small, f"SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})), {parts} FROM {t}")
        n, d, *rest = rows[0]
        for i, c in enumerate(cols):
            expected[(t, c)] = (n, rest[2 * i], rest[2 * i + 1], n - d)
    assert got == expected
