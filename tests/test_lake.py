"""Publishing, loading, merging and erasing of landed tables."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from stratus.plans import landing, lake_jobs
from stratus.plans.base import table
from stratus.plans.curate import backfill_day
from stratus.sources.lake import Lake


def data_files(root: str) -> dict[str, float]:
    return {f: os.path.getmtime(f) for f in glob.glob(f"{root}/**/part-*", recursive=True)}


def contents(lake: Lake) -> dict[str, list]:
    """Every table's rows, in an order of their own."""
    return {name: sorted(map(str, lake.read(name).collect())) for name in sorted(lake.tables())}


def test_tables_change_together_or_not_at_all(spark, tmp_path, sf_tiny, monkeypatch):
    lake = Lake(spark, str(tmp_path))
    sources = {name: table(spark, sf_tiny, name) for name in ("order_stream", "metric_points", "flow_logs")}
    first = landing.load_lake(lake, sources).collect()
    before = contents(lake)
    assert set(before) == {"order_events", "metric_values", "flows", "order_events_set_aside", "metric_values_set_aside", "flows_set_aside"}
    assert landing.load_lake(lake, sources).collect() == first and contents(lake) == before
    leaking = landing.LANDINGS["flow_logs"]._replace(rows=lambda rows: landing.flows(rows).where("protocol != 6"))
    monkeypatch.setitem(landing.LANDINGS, "flow_logs", leaking)
    files = data_files(str(tmp_path))
    with pytest.raises(RuntimeError, match="flow_logs"):
        landing.load_lake(lake, sources)
    assert contents(lake) == before and data_files(str(tmp_path)) == files


def test_empty_sources_land_as_empty_tables(spark, tmp_path, sf_tiny):
    lake = Lake(spark, str(tmp_path))
    counts = landing.load_lake(lake, {name: table(spark, sf_tiny, name).limit(0) for name in landing.LANDINGS}).collect()
    assert all(tuple(r)[1:] == (0, 0, 0, 0, 0) for r in counts)
    assert lake.read("requests").count() == 0 and "path" in lake.read("requests").columns


@pytest.mark.parametrize("target", [20_000, 128 << 20])
def test_merged_files_keep_their_rows_and_sizes(spark, tmp_path, sf_small, target):
    got = lake_jobs.compact_request_table(spark, sf_small, target, lake_dir=str(tmp_path)).collect()
    assert all(r.files_before == 4 and (r.files_after == 1 or target == 20_000) for r in got)
    lake = Lake(spark, str(tmp_path))
    assert all(lake_jobs.is_compact(sizes, target) for sizes in lake.file_sizes(lake.tables()["requests"]).values())
    expected = landing.requests(table(spark, sf_small, "access_log").distinct().withColumn("delivered", F.lit(1))).where("kept")
    rows = lake.read("requests")
    assert rows.exceptAll(expected.select(rows.columns)).count() == 0 and rows.count() == expected.count() == sum(r.n_rows for r in got)
    files = data_files(str(tmp_path))
    lake_jobs.compact(lake, "requests", "day", target)
    assert data_files(str(tmp_path)) == files


def test_failed_merge_leaves_the_table(spark, tmp_path, sf_tiny, monkeypatch):
    lake = Lake(spark, str(tmp_path))
    for _ in range(2):
        lake_jobs.append_delivery(lake, "access_log", table(spark, sf_tiny, "access_log"))
    before = contents(lake)
    checks = iter([{"a": 1}, {"a": 2}])
    monkeypatch.setattr(lake_jobs, "fingerprint", lambda rows, by: next(checks))
    with pytest.raises(RuntimeError, match="other rows"):
        lake_jobs.compact(lake, "requests", "day")
    assert contents(lake) == before


def test_erased_users_are_gone_from_all_files(spark, tmp_path, sf_small):
    lake = Lake(spark, str(tmp_path))
    for source in ("order_stream", "access_log"):
        lake.publish(landing.published(source, landing.stage_source(lake, table(spark, sf_small, source), source)))
    users = tuple(r[0] for r in lake.read("order_events").groupBy("user_id").count().orderBy("count", "user_id").limit(2).collect())
    orders = {r[0] for r in lake.read("order_events").where(F.col("user_id").isin(*users)).select("order_id").collect()}
    before, rows = data_files(str(tmp_path)), lake.read("order_events").count()
    gone = lake.read("order_events").where(F.col("order_id").isin(*orders)).count()
    lake_jobs.erase_users(lake, users)
    after = data_files(str(tmp_path))
    assert set(before) & set(after) and set(before) - set(after)  # other days keep their files
    assert all(before[f] == after[f] for f in set(before) & set(after))
    everything = spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_path}/order_events")
    assert everything.where(F.col("order_id").isin(*orders)).count() == 0
    assert lake.read("order_events").count() == rows - gone
    lake_jobs.erase_users(lake, users)
    assert data_files(str(tmp_path)) == after


def test_backfill_replaces_one_day(spark, tmp_path, sf_tiny):
    lake, raw = Lake(spark, str(tmp_path)), table(spark, sf_tiny, "access_log")
    lake.publish(landing.published("access_log", landing.stage_source(lake, raw, "access_log")))
    before, rows = data_files(str(tmp_path)), contents(lake)
    backfill_day(lake, raw, "2026-03-05")
    after = data_files(str(tmp_path))
    assert contents(lake) == rows and before != after
    assert {f for f in before if "day=2026-03-05" not in f} <= set(after)
    backfill_day(lake, raw.where("false"), "2026-03-05")
    assert lake.read("requests").where("day = '2026-03-05'").count() == 0


def test_replay_recovers_once_or_not_at_all(spark, tmp_path, odd_dir, monkeypatch):
    lake = Lake(spark, str(tmp_path))
    lake.publish(landing.published("order_stream", landing.stage_source(lake, table(spark, odd_dir, "order_stream"), "order_stream")))
    before = contents(lake)
    with monkeypatch.context() as patch:
        patch.setattr(lake_jobs, "without_rows", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            lake_jobs.replay_rejected_orders(lake)
    assert contents(lake) == before
    lake_jobs.replay_rejected_orders(lake)
    after = contents(lake)
    outcomes = {r.outcome: r["count"] for r in lake.read("order_replay").groupBy("outcome").count().collect()}
    assert outcomes["recovered"] and set(before["order_events"]) <= set(after["order_events"])
    assert len(after["order_events"]) == len(before["order_events"]) + outcomes["recovered"]
    assert len(after["order_events_set_aside"]) == outcomes["unreadable"]
    lake_jobs.replay_rejected_orders(lake)
    again = contents(lake)
    assert all(again[name] == after[name] for name in ("order_events", "order_events_set_aside"))
