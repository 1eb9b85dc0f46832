"""Request forecasts, and the autoscaling replay on minutes with a known answer."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import duckdb_rows
from stratus.plans.base import REQUESTS_SQL, SERVICE_SQL
from stratus.plans.capacity import autoscaling_replay, request_forecast

HOURLY_SQL = f"""SELECT {SERVICE_SQL} AS service, date_trunc('hour', ts) AS hour, count(*) FROM {REQUESTS_SQL}
WHERE target_group IS NOT NULL GROUP BY ALL"""


def naive(when: dt.datetime) -> dt.datetime:
    return when.astimezone(dt.timezone.utc).replace(tzinfo=None) if when.tzinfo else when


@pytest.mark.parametrize("folder", ["sf_tiny", "sf_small", "sf_large", "odd_dir"])
def test_forecast_beats_the_day_before(spark, request, folder):
    folder = request.getfixturevalue(folder)
    known = {(s, naive(h)): n for s, h, n in duckdb_rows(folder, HOURLY_SQL)[1]}
    last = max(h for _, h in known).replace(hour=0)
    day = dt.timedelta(days=1)
    rows = request_forecast(spark, folder).withColumn("hour", F.col("hour").cast("timestamp_ntz")).collect()
    services = {s for s, h in known if h < last}
    assert sorted((r.service, r.hour) for r in rows) == sorted((s, last + dt.timedelta(hours=h)) for s in services for h in range(48))
    assert all(r.forecast >= 0 for r in rows)
    assert all(r.actual == (known.get((r.service, r.hour), 0) if r.hour < last + day else None) for r in rows)
    proof = [r for r in rows if r.hour < last + day]
    assert sum(abs(r.forecast - r.actual) for r in proof) <= sum(abs(known.get((r.service, r.hour - day), 0) - r.actual) for r in proof)


def log(spark, folder, rows: list[tuple[str, str, str]]) -> str:
    """A made-up request log of (trace_id, time, service)."""
    table = spark.createDataFrame([(t, f"2026-03-{ts}", f"tg-{s}", "app/main/1") for t, ts, s in rows],
                                  "trace_id string, ts string, target_group string, lb_name string")
    table.withColumn("ts", F.col("ts").cast("timestamp")).write.parquet(f"{folder}/access_log.parquet")
    return str(folder)


def test_last_day_does_not_change_its_own_forecast(spark, tmp_path):
    before = [(f"{d}-{h}-{i}", f"{d:02} {h:02}:10:00", "a") for d in range(1, 5) for h in (3, 9) for i in range(d + h)]
    one = log(spark, tmp_path / "one", [*before, ("x", "05 00:00:00", "a")])
    many = log(spark, tmp_path / "many", [*before, *[(f"y{i}", "05 09:30:00", s) for i, s in enumerate("ab" * 50)]])
    first, second = ({(r.service, r.hour): r.forecast for r in request_forecast(spark, f).where("day(hour) = 5").collect()} for f in (one, many))
    assert first == second and len(first) == 24 and max(first.values()) > 0


def test_plan_holds_over_midnight(spark, tmp_path):
    folder = log(spark, tmp_path, [*[(f"r{i}", "01 23:58:30", "a") for i in range(7)], ("r0", "01 23:58:30", "a"),
                                   ("s", "02 00:00:00", "a"), *[(f"u{i}", "02 12:00:00", "unknown") for i in range(9)]])
    # One task runs from 23:58 of the first day until just after 00:01 of the second.
    spark.sql("""SELECT 'main/a/1' AS task_id, 'main' AS cluster, 'a' AS service, TIMESTAMP '2026-03-01 23:57:00.000001' AS started_at,
              TIMESTAMP '2026-03-02 00:01:00.000001' AS stopped_at""").write.parquet(f"{folder}/tasks.parquet")
    got = [tuple(r) for r in autoscaling_replay(spark, folder).orderBy("day").collect()]
    # Seven requests need three tasks: too many for their own minute, then planned for a quarter of an hour.
    assert got == [("main", "a", dt.date(2026, 3, 1), 1440 + 2 * 1, 2, 1, 1439, 3), ("main", "a", dt.date(2026, 3, 2), 1440 + 2 * 14, 2, 0, 1438, 1)]
