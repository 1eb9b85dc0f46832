"""Legal but unusual input: constant groups, cut-off JSON, outer spaces, hot keys, unfinished iterations."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stratus.functions import web
from stratus.functions.records import parse_order_events
from stratus.operators.graph import connected_components
from stratus.operators.vectors import nearest_neighbours
from stratus.operators.windows import sessionize, trailing_sums
from stratus.plans.access import latency_bytes_stats
from stratus.plans.metrics import metric_ingest
from stratus.plans.traffic import heavy_hitter_ips
from stratus.session import new_work_dir
from stratus.sources.files import read_csv, write_csv
from stratus.sources.tables import SCHEMAS
from stratus.streaming.jobs import stream_order_dedup, stream_order_revenue_tumbling


def access_log(spark, clients: list[str]) -> str:
    """A made-up request log of one day with a request per client entry."""
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(clients)], "i long, client_ip string")
    known = {"trace_id": F.col("i").cast("string"), "ts": F.timestamp_seconds(1772366400 + F.col("i")), "client_ip": F.col("client_ip"),
             "target_time": F.lit(0.5), "sent_bytes": F.lit(10), "target_group": F.lit("tg-user"), "url": F.lit("http://a:80/x?")}
    fields = [part.strip().split(" ") for part in SCHEMAS["access_log"].split(",")]
    folder = new_work_dir(spark, "made-up")
    rows.select(*[known.get(n, F.lit(None)).cast(t).alias(n) for n, t in fields]).write.parquet(f"{folder}/access_log.parquet")
    return folder


def test_heavy_hitter_among_many_small_clients(spark):
    folder = access_log(spark, ["heavy"] * 100 + [f"c{i % 2475}" for i in range(9900)])
    assert "heavy" in [r.client_ip for r in heavy_hitter_ips(spark, folder).collect()]


def test_correlation_of_constant_latency_is_null(spark):
    row = latency_bytes_stats(spark, access_log(spark, ["a", "b", "c"])).first()
    assert row.corr is None and row["mean"] == 0.5


def test_csv_keeps_empty_text_and_outer_spaces(spark):
    rows = [(1, ""), (2, None), (3, " a "), (4, 'q"u,o\nte'), (5, '""'), (6, "\\N"), (7, "\\\\N"), (8, "\\")]
    path = new_work_dir(spark, "csv") + "/t"
    write_csv(spark.createDataFrame(rows, "i int, t string"), path)
    assert sorted(tuple(r) for r in read_csv(spark, path, "i int, t string").collect()) == rows


def test_order_record_cut_anywhere_is_invalid(spark):
    data = json.dumps({"event_id": "e", "type": "ORDER_CREATED", "order_id": 1, "user_id": 2, "event_time": "2026-03-01T00:00:00Z",
                       "amount": 5, "currency": "KRW", "items": [{"product_id": "P1", "qty": 1, "unit_price": 5}]})
    rows = spark.createDataFrame([(str(i), data[:i]) for i in range(len(data) + 1)], "sequence_number string, data string")
    raw = rows.select("sequence_number", F.lit("s").alias("shard_id"), F.lit("k").alias("partition_key"),
                      F.current_timestamp().alias("arrival_ts"), "data")
    assert [r.sequence_number for r in parse_order_events(raw).where("valid").collect()] == [str(len(data))]


def test_a_filter_on_order_events_shares_one_parse(spark):
    good = '{"event_id": "e", "type": "ORDER_CREATED", "order_id": "7", "event_time": "2026-03-01T10:00:00Z"}'
    # Made up for the test: one good record, then null, empty, cut off, not an object and incomplete ones.
    data = [good, None, "", good[:-1], f"[{good}]", "null", good.replace('"7"', "null"), good.replace("event_id", "id")]
    events = parse_order_events(spark.createDataFrame(list(enumerate(data)), "sequence_number int, data string"))
    fields = {r.sequence_number: (r.event_id, r.event_type, r.order_id, r.valid) for r in events.collect()}
    kind, nothing = "ORDER_CREATED", (None, None, None, False)
    assert fields == {**dict.fromkeys(range(1, 6), nothing), 0: ("e", kind, 7, True), 6: ("e", kind, None, False), 7: (None, kind, 7, False)}
    plan = events.where("valid")._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" in plan and "THEN isnotnull(from_json" not in plan, "Spark shares no expression that only a branch of a condition holds"


def test_balancer_name_without_cluster(spark):
    names = spark.createDataFrame([("plain",), ("app/main/1",)], "lb_name string")
    assert [r.c for r in names.select(web.lb_cluster().alias("c")).collect()] == [None, "main"]


def test_unfinished_components_are_an_error(spark):
    path = spark.range(40).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    with pytest.raises(RuntimeError):
        connected_components(path, max_rounds=1)


def test_running_totals_equal_range_windows(spark):
    events = spark.range(3000).select(F.pmod(F.xxhash64("id"), F.lit(3)).alias("k"), "id", F.timestamp_micros(
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(20_000)) * 1_000_000 + F.pmod("id", F.lit(2))).alias("ts"))
    fast = trailing_sums(events, ["k"], "ts", 3600, {"n": F.lit(1), "s": F.col("id")}).select("id", "n", "s")
    hour = Window.partitionBy("k").orderBy(F.unix_micros("ts")).rangeBetween(-3_600_000_000, 0)
    slow = events.select("id", F.count(F.lit(1)).over(hour).alias("n"), F.sum("id").over(hour).alias("s"))
    assert fast.count() == 3000 and fast.exceptAll(slow).count() == 0


def test_busy_key_is_one_session(spark):
    busy = spark.range(20_000).select(F.lit("k").alias("k"), F.timestamp_micros(F.col("id") * 300_000).alias("ts"))
    assert [r.requests for r in sessionize(busy, ["k"], "ts", 1800).collect()] == [20_000]


def test_equal_vectors_are_neighbours_by_id(spark):
    rows = [(i, [1.0, 2.0]) for i in range(60)] + [(60, [2.0, 4.0]), (61, [-1.0, 0.5]), (62, None)]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id", "embedding", 5, 16)
    near: dict[int, list[int]] = {}
    for r in found.orderBy("vec_id", "rank").collect():
        near.setdefault(r.vec_id, []).append(r.neighbor_id)
    assert near[30] == [0, 1, 2, 3, 4] and near[2] == [0, 1, 3, 4, 5] and len(near) == 62


def test_versions_of_a_metric_add_up_over_deliveries(spark):
    table, kind = new_work_dir(spark, "metrics") + "/t", "resource_id string, metric string, ts timestamp, value double, unit string, received_ts timestamp"
    for minute in (2, 1, 2):
        folder = new_work_dir(spark, "made-up")
        spark.range(1).selectExpr("'r' resource_id", "'m' metric", "timestamp'2026-03-01' ts", f"{minute}.0D value", "'u' unit",
                                  f"timestamp'2026-03-01 00:0{minute}:00' received_ts").to(
            spark.createDataFrame([], kind).schema).write.parquet(f"{folder}/metric_points.parquet")
        row = metric_ingest(spark, folder, table).first()
    assert (row["value"], row["n_versions"]) == (2.0, 2)


def test_streams_take_the_first_arrival_among_copies(spark):
    """Made-up orders of which every copy lies in another file than the first arrival."""
    data = F.to_json(F.struct(F.concat(F.lit("e"), "id").alias("event_id"), F.lit("ORDER_CREATED").alias("type"), F.col("id").alias("order_id"),
                              F.lit("2026-03-01T00:00:00Z").alias("event_time"), F.lit(5).alias("amount")))
    # Orders from number 150 first arrive 8 hours and 1 second after the start of their hour or later.
    first = F.lit(1772323200) + F.when(F.col("id") < 150, F.col("id")).otherwise(F.lit(8 * 3600 + 1))
    rows = [spark.range(200).select(F.format_string(f"%03d-{copy}", "id").alias("sequence_number"), F.lit("s").alias("shard_id"),
                                    F.lit("k").alias("partition_key"), F.timestamp_seconds(first + copy * 20).alias("arrival_ts"),
                                    data.alias("data")) for copy in (2, 0, 1)]
    folder = new_work_dir(spark, "made-up")
    rows[0].unionByName(rows[1]).unionByName(rows[2]).write.parquet(f"{folder}/order_stream.parquet")
    kept = stream_order_dedup(spark, folder).collect()
    assert len(kept) == 200 and all(r.sequence_number.endswith("-0") for r in kept)
    assert [(r.orders, r.revenue) for r in stream_order_revenue_tumbling(spark, folder).collect()] == [(150, 750)]
