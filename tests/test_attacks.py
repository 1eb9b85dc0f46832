"""The search for attacks against a plain decoder."""

from __future__ import annotations

import re
from urllib.parse import quote, unquote_to_bytes

import duckdb
import pytest
from pyspark.sql import functions as F

from stratus.functions.web import fully_decoded
from stratus.plans.security import attack_request_scan


def decoded(target: str) -> bytes:
    before, after = b"", target.encode()
    while before != after:
        before, after = after, unquote_to_bytes(after)
    return after.lower()


def kinds(target: str) -> set[str]:
    text = decoded(target)
    found = set()
    if re.search(rb"(^|[/\\?&=])\.\.([/\\?&=]|\Z)", text):
        found.add("traversal")
    if re.search(rb"'[ \t\n\v\f\r+]*(;|--|(or|and|union)(?![a-z0-9_]))", text):
        found.add("injection")
    if any(p.startswith(b".") and p not in (b".", b"..", b".well-known") for p in text.split(b"?")[0].split(b"/")):
        found.add("hidden_file")
    return found


# Made-up targets, most of them attacks.
TARGETS = ["/a/../b", "/a/..b", "/..%2f..%252fetc", "/x?f=..", "/x?f=..\\y", "/q?a=1'%20OR%201=1", "/q?a=1'orange", "/q?a='+--", "/.ENV", "/.Well-Known/x",
           "/a/.git/config", "/a?b=/.env", "/%252525252e%2e/", "/%%32%65%2e/", "/%zz/%", "/%2", "/a%0A..", "/%c3%28/.x", "/100%25%32%65%25%32%65", "", "/%3f/.a",
           "/.%ff", "/a'%2bunion_x", "/a'%0bunion(", "/./..", "/%25%25%32%35%32%65./"]


def test_scan_of_encoded_targets(spark, tmp_path):
    given = [(f"{layer}-{i}", t) for i, t in enumerate(TARGETS) for layer in range(3)]
    for n, (key, target) in enumerate(given):
        for _ in range(int(key[0])):
            target = "/".join(quote(p, safe="?") for p in target.split("/")) if target else target
        given[n] = (key, target)
    rows = spark.createDataFrame([(k, f"http://h.example:80{t}", "1.2.3.4", 404) for k, t in given] + [("-", "-", "1.2.3.4", 200)],
                                 "trace_id string, url string, client_ip string, status int").withColumn("ts", F.lit("2026-03-01").cast("timestamp"))
    rows.write.parquet(f"{tmp_path}/access_log.parquet")
    found: dict[str, set] = {}
    for r in attack_request_scan(spark, str(tmp_path)).collect():
        assert not r.answered
        found.setdefault(r.trace_id, set()).add(r.kind)
    assert found == {k: kinds(t) for k, t in given if kinds(t)}
    assert {k for k, _ in given if k.endswith("-0")} <= set(found)


def test_encoding_once_more_changes_nothing(spark):
    rows = spark.createDataFrame([(t, "".join(f"%{b:02X}" for b in t.encode())) for t in TARGETS], "a string, b string")
    assert rows.where(~fully_decoded(F.col("a")).eqNullSafe(fully_decoded(F.col("b")))).count() == 0


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_scan_of_all_requests(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = duckdb.sql(f"SELECT DISTINCT trace_id, url, status FROM '{folder}/access_log.parquet' WHERE url <> '-'").fetchall()
    expected = {(t, kind, 200 <= status <= 399) for t, url, status in rows for kind in kinds(re.sub("^[^:/?#]+://[^/?#]*", "", url))}
    assert {(r.trace_id, r.kind, r.answered) for r in attack_request_scan(spark, folder).collect()} == expected and expected
