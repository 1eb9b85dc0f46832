"""What the streaming jobs have written after each batch."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import functions as F

from stratus.sources.lake import Lake
from stratus.streaming import jobs, replay


def order(spark, rows: list[tuple]):
    """Order records of (event, arrival minute, amount), all created at ten."""
    data = [json.dumps({"event_id": e, "type": "ORDER_CREATED", "order_id": 1, "event_time": "2026-03-01T10:00:00Z", "amount": a}) for e, _, a in rows]
    return spark.createDataFrame([(f"{e}{m}", "s", "1", d, m) for (e, m, _), d in zip(rows, data)],
                                 "sequence_number string, shard_id string, partition_key string, data string, m int").select(
        "sequence_number", "shard_id", "partition_key",
        F.timestamp_seconds(F.lit(1772359200) + F.col("m") * 60).alias("arrival_ts"), "data")


def test_an_earlier_copy_in_a_later_batch_sets_the_first_arrival(spark, tmp_path):
    land = jobs._ingest_batch(str(tmp_path))
    for number, rows in enumerate([[("a", 5, 1), ("b", 6, 1)], [("a", 2, 1), ("b", 9, 1)], [("a", 3, 1)]]):
        for _ in range(2):  # a batch may be run again
            land(order(spark, rows), number)
    found = {r.event_id: r.first_arrival.minute for r in jobs.landed_orders(spark, str(tmp_path)).collect()}
    assert found == {"a": 2, "b": 6}


def test_revenue_table_is_current_after_every_batch(spark, tmp_path):
    lake = Lake(spark, f"{tmp_path}/lake")
    total = jobs._revenue_batch(str(tmp_path), lake)
    seen = []
    for number, rows in enumerate([[("a", 5, 10)], [("a", 6, 10), ("b", 6, 1)], [("b", 2, 1)], [("c", 481, 100)]]):
        for _ in range(2):
            total(order(spark, rows), number)
        seen.append([(r.orders, r.revenue) for r in lake.read("revenue").collect()])
    assert seen == [[(1, 10)], [(2, 11)], [(2, 11)], [(2, 11)]]


def test_new_rows_of_a_batch_are_worked_out_once(spark, tmp_path):
    found = []

    def after(new_rows, number):
        # Rows worked out a second time would look for those of earlier batches here.
        (tmp_path / "rows").rename(tmp_path / "elsewhere")
        found.append(sorted((r.id or "", r.v) for r in new_rows.collect()))
        (tmp_path / "elsewhere").rename(tmp_path / "rows")

    land = jobs._dedup_batch(str(tmp_path), "id", ["v", "at"], "at", after=after)
    for number, rows in enumerate([[("a", 1), ("a", 1), ("b", 1), (None, 1)], [("a", 1), ("c", 2), ("c", 3), (None, 1)], []]):
        for _ in range(2):  # a batch may be run again
            land(spark.createDataFrame(rows, "id string, v int").withColumn("at", F.timestamp_seconds(F.lit(0))), number)
    first, second = [("", 1), ("a", 1), ("b", 1)], [("", 1), ("c", 2), ("c", 3)]
    assert found == [first, first, second, second, [], []]
    landed = spark.read.parquet(f"{tmp_path}/rows").groupBy("batch").count().collect()
    assert {r["batch"]: r["count"] for r in landed} == {0: 3, 1: 3}


def test_waves_hold_every_row_once_in_order(spark, tmp_path):
    rows = spark.range(1000).withColumn("_file_order", F.monotonically_increasing_id())
    landed = [sorted(r.id for r in spark.read.parquet(f"{tmp_path}/landing/wave-{wave:05d}").collect())
              for wave in replay.land_in_waves(rows, f"{tmp_path}/landing", "_file_order", 3)]
    assert [i for wave in landed for i in wave] == list(range(1000))


class KeptState:
    """State of one group between calls, with a watermark that the test sets."""

    def __init__(self):
        self.get, self.exists, self.hasTimedOut, self.watermark = None, False, False, 0

    def update(self, value):
        self.get, self.exists = value, True

    def remove(self):
        self.get, self.exists = None, False

    def getCurrentWatermarkMs(self):
        return self.watermark

    def setTimeoutTimestamp(self, time):
        assert time > self.watermark


def test_orders_of_one_state_group_are_tracked_in_one_call():
    track, state = jobs._track_orders(idle_us=1_000_000), KeptState()

    def batch(*events):
        frame = pd.DataFrame(events, columns=["order_id", "event_id", "event_type", "time"])
        rows = [r for out in track((0,), iter([frame]), state) for r in out.itertuples(index=False)]
        return {r.order_id: (r.status, r.events_seen, r.version) for r in rows}

    first = [(1, "a", "ORDER_CREATED", 1000), (2, "b", "ORDER_CREATED", 2000), (1, "a", "ORDER_CREATED", 1000)]
    assert batch(*first) == {1: ("CREATED", 1, 1), 2: ("CREATED", 1, 1)}
    assert batch((2, "c", "PAYMENT_COMPLETED", 900_000), first[0]) == {2: ("PAID", 2, 2)}
    state.watermark, state.hasTimedOut = 1500, True
    assert batch() == {} and state.get[0] == [2]
    state.watermark = 2500
    assert batch() == {} and not state.exists


def test_clients_of_one_state_group_keep_their_own_sessions():
    grow, state = jobs._grow_sessions(gap_us=1_000_000), KeptState()

    def batch(*segments):
        frame = pd.DataFrame(segments, columns=["client_ip", "start", "end", "requests"])
        return sorted(tuple(r)[:4] for out in grow((0,), iter([frame]), state) for r in out.itertuples(index=False))

    assert batch(("x", 0, 10, 2), ("y", 5, 5, 1), ("x", 2_000_000, 2_000_000, 1)) == [
        ("x", 0, 10, 2), ("x", 2_000_000, 2_000_000, 1), ("y", 5, 5, 1)]
    assert batch(("x", 1_000_000, 1_000_000, 1)) == [("x", 0, 2_000_000, 4)]
    state.watermark, state.hasTimedOut = 1500, True
    assert batch() == [] and state.get[0] == ["x"]


def test_requests_are_read_in_the_order_of_their_files(spark, sf_small, tmp_path):
    log = spark.read.parquet(f"{sf_small}/access_log.parquet").orderBy("ts").limit(900).toPandas()
    (tmp_path / "access_log.parquet").mkdir()
    for number, rows in enumerate([log[:50], log[50:300], log[300:]]):  # later files are larger
        spark.createDataFrame(rows, spark.read.parquet(f"{sf_small}/access_log.parquet").schema).coalesce(1).write.parquet(f"{tmp_path}/{number}")
        next((tmp_path / str(number)).glob("part-*")).rename(tmp_path / "access_log.parquet" / f"{number}.parquet")
    seen = []
    jobs._replay(spark, str(tmp_path), "access_log", "_file_order", lambda stream, root: seen.append(
        spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/landing").agg(F.min("ts")).first()[0]), f"{tmp_path}/run")
    assert len(seen) == jobs.WAVES and len(set(seen)) == 1, "the earliest requests come first"
