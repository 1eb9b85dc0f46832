"""Structured Streaming jobs over landed file streams.

Every job reads its landing folder with a declared schema, keeps its state and
progress in a checkpoint under the shared work folder, and can be stopped and
restarted without changing its final result.  Each job replays the given table
through the stream in several runs, each of which resumes where the last one
stopped, and returns the sink's final contents as a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions import web
from stratus.functions.records import parse_app_lines, parse_order_events
from stratus.plans.base import PATH_SQL as _PATH
from stratus.plans.base import REQUESTS_SQL as _REQ
from stratus.plans.base import SERVICE_SQL as _SVC
from stratus.plans.applog import APP_LOG_INGEST_SQL as _APP_SQL
from stratus.plans.base import table
from stratus.plans.curate import ACCESS_LOG_CURATE_SQL as _CURATE_SQL
from stratus.plans.orders import EVENT_COLUMNS, EVENT_FIELDS
from stratus.plans.orders import ORDER_EVENTS_SQL as _EV
from stratus.plans.orders import ORDER_PAYMENT_WITHIN_WINDOW_SQL
from stratus.sources.lake import Lake
from stratus.sources.sinks import job_folder
from stratus.sources.tables import SCHEMAS
from stratus.streaming.replay import (BatchLog, file_stream, keep_current, land_in_waves, latest_per_key, log_batch,
                                      read_log, run_available)

WAVES = 4


def _replay(spark: SparkSession, base_dir: str, name: str, order: str, start_query, root: str) -> str:
    """Land the table in waves below ``root`` and run ``start_query(stream, root)`` after each.

    ``order`` is the delivery order: a time column, or "_file_order" for the
    order of rows in the delivered table itself.
    """
    landing = f"{root}/landing"
    src = table(spark, base_dir, name)
    if order == "_file_order":
        # Spark reads large files first, so places are taken from the files themselves.
        src = src.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
        files = sorted(r[0] for r in src.select("_file").distinct().collect())
        places = spark.createDataFrame(list(enumerate(files)), "_place LONG, _file STRING")
        src = src.join(F.broadcast(places), "_file").withColumn("_file_order", F.col("_place") * F.lit(1 << 33) + F.col("_row"))
        src = src.drop("_file", "_row", "_place")
    for _ in land_in_waves(src, landing, order, WAVES):
        start_query(file_stream(spark, landing, SCHEMAS[name]), root)
    return root


# ---------------------------------------------------------------- order stream


def _ingest_batch(root: str):
    """foreachBatch body of the order ingest: quarantine, dedupe, land by event date.

    Within the batch, copies of an event collapse to the earliest arrival; events
    already landed by earlier batches (looked up only in the event dates this
    batch touches) are skipped, but an arrival earlier than the landed one is
    noted.  Output of batch k is written under batch=k with overwrite, so a
    replayed batch cannot duplicate events.
    """
    def body(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_order_events(batch).persist()
        parsed.where(~F.col("valid")).select("sequence_number", "shard_id", "partition_key", "arrival_ts", "data") \
              .write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
        v = parsed.where(F.col("valid"))
        first = F.min(F.struct("arrival_ts", "sequence_number", *EVENT_FIELDS))
        ev = v.groupBy("event_id").agg(first.alias("_f")).select(
            "event_id", *[F.col(f"_f.{c}").alias(c) for c in EVENT_FIELDS],
            F.col("_f.arrival_ts").alias("first_arrival"))
        ev = ev.withColumn("event_date", F.to_date("event_time")).drop("items").persist()
        events_path = f"{root}/events"
        dates = [r[0] for r in ev.select("event_date").distinct().collect()]
        try:
            prior = (spark.read.parquet(events_path)
                          .where(F.col("event_date").isin(dates) & (F.col("batch") < batch_id))
                          .select("event_id", F.col("first_arrival").alias("known_arrival")))
            known = ev.join(prior, "event_id", "left")
        except Exception as exc:  # first batch: the table does not exist yet
            if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc) \
                    and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
            known = ev.withColumn("known_arrival", F.lit(None).cast("timestamp"))
        new = known.where(F.col("known_arrival").isNull()).drop("known_arrival")
        (known.where(F.col("first_arrival") < F.col("known_arrival")).select("event_id", "first_arrival")
              .write.mode("overwrite").parquet(f"{root}/earlier_arrivals/batch={batch_id}"))
        (new.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic").partitionBy("event_date", "batch").parquet(events_path))
        parsed.unpersist()
        ev.unpersist()
    return body


def order_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exactly-once ingestion of the order stream, landed by event date."""
    def start(stream, root):
        run_available(stream.writeStream.foreachBatch(_ingest_batch(root)), f"{root}/checkpoint")
    return landed_orders(spark, _replay(spark, base_dir, "order_stream", "arrival_ts", start, job_folder(spark, "order_stream_ingest")))


def landed_orders(spark: SparkSession, root: str) -> DataFrame:
    """The landed events with their earliest arrival in any batch."""
    earlier = (spark.read.schema("event_id STRING, first_arrival TIMESTAMP").option("recursiveFileLookup", "true")
                    .parquet(f"{root}/earlier_arrivals").groupBy("event_id").agg(F.min("first_arrival").alias("earlier")))
    return (spark.read.parquet(f"{root}/events").join(earlier, "event_id", "left")
                 .withColumn("first_arrival", F.least("first_arrival", "earlier")).select(*EVENT_COLUMNS))


def _valid_events(stream: DataFrame) -> DataFrame:
    return parse_order_events(stream).where(F.col("valid"))


def first_arrivals(stream: DataFrame) -> DataFrame:
    """The earliest record of each event id in each ten minutes of arrival, kept until ten minutes later."""
    p = parse_order_events(stream).where(F.col("event_id").isNotNull()).withWatermark("arrival_ts", "10 minutes")
    first = F.min(F.struct("arrival_ts", "sequence_number"))
    return p.groupBy("event_id", F.window("arrival_ts", "10 minutes")).agg(first.alias("first")).select("event_id", "first")


def stream_order_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """First arrival of each event id; seen ids expire ten minutes after first arrival."""
    def start(stream, root):
        run_available(first_arrivals(stream).writeStream.outputMode("update").foreachBatch(BatchLog(f"{root}/out")),
                      f"{root}/checkpoint")
    root = _replay(spark, base_dir, "order_stream", "arrival_ts", start, job_folder(spark, "stream_order_dedup"))
    # Copies that arrive just before and just after full ten minutes meet here.
    first = read_log(spark, f"{root}/out").groupBy("event_id").agg(F.min("first").alias("first"))
    return first.select("event_id", "first.sequence_number", "first.arrival_ts")


def order_late_tagging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each delivered record tagged on time or late (over 300 s after its event time)."""
    def prepare(batch, batch_id):
        return batch

    def start(stream, root):
        p = _valid_events(stream)
        t = (p.withWatermark("arrival_ts", "24 hours").dropDuplicatesWithinWatermark(["sequence_number"])
              .select("sequence_number", "event_id", "event_time", "arrival_ts",
                      ((F.unix_micros("arrival_ts") - F.unix_micros("event_time")) / F.lit(1e6)).alias("delay_s")))
        t = t.withColumn("late", F.col("delay_s") > 300)

        def body(batch, batch_id):
            batch.persist()
            batch.where(~F.col("late")).write.mode("overwrite").parquet(f"{root}/on_time/_batch={batch_id}")
            batch.where(F.col("late")).write.mode("overwrite").parquet(f"{root}/late/_batch={batch_id}")
            batch.unpersist()
        run_available(t.writeStream.foreachBatch(body), f"{root}/checkpoint")
    root = _replay(spark, base_dir, "order_stream", "arrival_ts", start, job_folder(spark, "order_late_tagging"))
    return read_log(spark, f"{root}/on_time").unionByName(read_log(spark, f"{root}/late")).drop("_batch")


def _revenue_batch(root: str, lake: Lake):
    """foreachBatch body of the hourly revenue.

    The batch's created orders are logged under its id.  Every day that it
    touches is then totalled anew from all batches so far, each event by its
    earliest arrival, so neither copies nor their order change a total.
    """
    def body(batch: DataFrame, batch_id: int) -> None:
        first = F.min(F.struct("arrival_ts", "sequence_number", "event_time", "amount")).alias("_f")
        events = (_valid_events(batch).where(F.col("event_type") == "ORDER_CREATED").groupBy("event_id").agg(first)
                  .select("event_id", "_f.*").withColumn("day", F.to_date("event_time")))
        log, days = log_batch(events, f"{root}/events", batch_id)
        current = log.groupBy("event_id").agg(first).select("_f.*").withColumn("window_start", F.date_trunc("hour", "event_time"))
        counted = current.where(F.col("arrival_ts") <= F.col("window_start") + F.expr("INTERVAL 8 HOURS"))
        totals = counted.groupBy("window_start").agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("bigint").alias("revenue"))
        keep_current(lake, "revenue", totals.withColumn("day", F.to_date("window_start")), days)
    return body


def stream_order_revenue_tumbling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly created-order counts and revenue by event time, in a table that every batch brings up to date.

    An event counts unless its first arrival is more than 7 hours after its
    window's end.
    """
    root = job_folder(spark, "stream_order_revenue")
    lake = Lake(spark, f"{root}/lake")

    def start(stream, root):
        run_available(stream.writeStream.foreachBatch(_revenue_batch(root, lake)), f"{root}/checkpoint")
    _replay(spark, base_dir, "order_stream", "arrival_ts", start, root)
    return lake.read("revenue").select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "orders", "revenue")


def stream_order_payment_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream-stream join of order creations with payments within 30 minutes of event time."""
    def start(stream, root):
        e = _valid_events(stream).withWatermark("event_time", "7 hours").dropDuplicatesWithinWatermark(["event_id"])
        c = e.where(F.col("event_type") == "ORDER_CREATED").select(
            F.col("order_id").alias("_co"), F.col("event_id").alias("created_event"),
            F.col("event_time").alias("created_at"))
        p = e.where(F.col("event_type") == "PAYMENT_COMPLETED").select(
            F.col("order_id").alias("_po"), F.col("event_id").alias("payment_event"),
            F.col("event_time").alias("paid_at"))
        cond = ((F.col("_co") == F.col("_po")) & (F.col("paid_at") >= F.col("created_at"))
                & (F.col("paid_at") < F.col("created_at") + F.expr("INTERVAL 30 MINUTES")))
        j = c.join(p, cond).select(
            F.col("_co").alias("order_id"), "created_event", "payment_event", "created_at", "paid_at",
            ((F.unix_micros("paid_at") - F.unix_micros("created_at")) / F.lit(1e6)).alias("seconds_to_pay"))
        run_available(j.writeStream.format("parquet").option("path", f"{root}/out").outputMode("append"),
                      f"{root}/checkpoint")
    root = _replay(spark, base_dir, "order_stream", "arrival_ts", start, job_folder(spark, "stream_order_payment_join"))
    return spark.read.parquet(f"{root}/out")


# Keys with state of their own share groups: calling Python costs far more than one key's events do.
STATE_GROUPS = 256


def state_group(key: str) -> Column:
    """The group that holds a key's state; it never changes, so that checkpoints stay valid."""
    return F.pmod(F.xxhash64(key), F.lit(STATE_GROUPS)).alias("state_group")


MILESTONES = {"ORDER_CREATED": "created_at", "PAYMENT_COMPLETED": "paid_at",
              "ORDER_SHIPPED": "shipped_at", "ORDER_CANCELLED": "cancelled_at"}
# Times are microseconds.  The state holds one entry per order in each of its arrays.
ORDER_STATE_SCHEMA = ("order_id LONG, status STRING, created_at LONG, paid_at LONG, "
                      "shipped_at LONG, cancelled_at LONG, events_seen INT, version LONG")
ORDER_STATE_STORE = ("order_id ARRAY<LONG>, created_at ARRAY<LONG>, paid_at ARRAY<LONG>, shipped_at ARRAY<LONG>, "
                     "cancelled_at ARRAY<LONG>, seen ARRAY<ARRAY<STRING>>, version ARRAY<LONG>, last_event ARRAY<LONG>")


def _track_orders(idle_us: int):
    """applyInPandasWithState body: fold new events into the milestones of their orders.

    An order leaves the state once the watermark is ``idle_us`` past its last event.
    """
    milestones = dict(MILESTONES)

    def track(key, frames, state):
        import pandas as pd

        orders, changed = {}, set()
        if state.exists:
            for order_id, *times, seen, version, last in zip(*state.get):
                orders[order_id] = dict(zip(milestones.values(), times), seen=set(seen), version=version, last=last)
        for pdf in () if state.hasTimedOut else frames:
            for order_id, event_id, kind, time in zip(pdf["order_id"], pdf["event_id"], pdf["event_type"], pdf["time"]):
                order = orders.get(order_id)
                if order is None:
                    order = orders[order_id] = dict.fromkeys(milestones.values()) | {"seen": set(), "version": 0, "last": time}
                if event_id in order["seen"]:
                    continue
                order["seen"].add(event_id)
                changed.add(order_id)
                name = milestones.get(kind)
                if name is not None and (order[name] is None or time < order[name]):
                    order[name] = time
                order["last"] = max(order["last"], time)
        for order_id in changed:
            orders[order_id]["version"] += 1
        watermark = state.getCurrentWatermarkMs() * 1000
        live = {i: o for i, o in orders.items() if o["last"] + idle_us > watermark}
        if live:
            state.update((list(live), *([o[name] for o in live.values()] for name in milestones.values()),
                          [list(o["seen"]) for o in live.values()], [o["version"] for o in live.values()],
                          [o["last"] for o in live.values()]))
            state.setTimeoutTimestamp((max(o["last"] for o in live.values()) + idle_us) // 1000 + 1)
        elif state.exists:
            state.remove()
        if changed:
            rows = [orders[i] for i in changed]
            status = ["CANCELLED" if o["cancelled_at"] is not None else "SHIPPED" if o["shipped_at"] is not None else
                      "PAID" if o["paid_at"] is not None else "CREATED" if o["created_at"] is not None else "UNKNOWN" for o in rows]
            yield pd.DataFrame({"order_id": list(changed), "status": status,
                                **{name: pd.array([o[name] for o in rows], "Int64") for name in milestones.values()},
                                "events_seen": [len(o["seen"]) for o in rows], "version": [o["version"] for o in rows]})
    return track


def stream_order_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-order lifecycle state kept in streaming state, expiring 72 hours after an order's last event."""
    from pyspark.sql.streaming.state import GroupStateTimeout

    def start(stream, root):
        e = _valid_events(stream).withWatermark("event_time", "72 hours").select(
            state_group("order_id"), "order_id", "event_id", "event_type", "event_time", F.unix_micros("event_time").alias("time"))
        out = e.groupBy("state_group").applyInPandasWithState(
            _track_orders(72 * 3600 * 1_000_000), ORDER_STATE_SCHEMA, ORDER_STATE_STORE, "update", GroupStateTimeout.EventTimeTimeout)
        run_available(out.writeStream.outputMode("update").foreachBatch(BatchLog(f"{root}/out")),
                      f"{root}/checkpoint")
    root = _replay(spark, base_dir, "order_stream", "arrival_ts", start, job_folder(spark, "stream_order_state"))
    log = read_log(spark, f"{root}/out")
    best = F.max(F.struct("version", "status", *MILESTONES.values(), "events_seen"))
    g = log.groupBy("order_id").agg(best.alias("_b"))
    return g.select("order_id", "_b.status", *[F.timestamp_micros(f"_b.{c}").alias(c) for c in MILESTONES.values()], "_b.events_seen")


# ------------------------------------------------------------ request stream


def _count_per_window(root: str, lake: Lake, name: str, length: str, slide: str):
    """Logs how many newly landed rows (service, ts) a batch adds to each service and window,
    and brings the totals of the days that it touches up to date."""
    def count(new_rows: DataFrame, batch_id: int) -> None:
        added = new_rows.groupBy("service", F.window("ts", length, slide).alias("_w")).agg(F.count(F.lit(1)).alias("n"))
        log, days = log_batch(added.select("service", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                                           "n", F.to_date("_w.start").alias("day")), f"{root}/counts", batch_id)
        totals = log.groupBy("service", "window_start", "window_end", "day").agg(F.sum("n").alias(name))
        keep_current(lake, "totals", totals, days)
    return count


def stream_request_rate_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per service in one-hour windows sliding every 15 minutes, however late they are read.

    Every batch brings the table of totals up to date.
    """
    root = job_folder(spark, "stream_request_rate")
    lake = Lake(spark, f"{root}/lake")

    def start(stream, root):
        r = stream.select("trace_id", "ts", web.service_of("target_group").alias("service"))
        count = _count_per_window(root, lake, "requests", "1 hour", "15 minutes")
        run_available(r.writeStream.foreachBatch(_dedup_batch(root, "trace_id", ["service", "ts"], "ts", after=count)), f"{root}/checkpoint")
    _replay(spark, base_dir, "access_log", "_file_order", start, root)
    return lake.read("totals").select("window_start", "window_end", "service", "requests")


CURATED_SCHEMA = ("trace_id STRING, ts TIMESTAMP, client_ip STRING, service STRING, host STRING, "
                  "path STRING, query STRING, method STRING, status INT, target_status INT, "
                  "latency_s DOUBLE, sent_bytes BIGINT")


def _curate_batch(root: str):
    """foreachBatch body of the request ingest: quarantine, dedupe, land by day.

    Copies within the batch collapse to one row; trace ids already landed by
    earlier batches (looked up only in this batch's days) are skipped.  Batch k
    writes under batch=k with overwrite, so a replayed batch cannot duplicate.
    """
    from stratus.plans.curate import curate_requests

    def body(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cur, bad = curate_requests(batch)
        bad.write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
        cur = cur.persist()
        path = f"{root}/requests"
        days = [r[0] for r in cur.select("day").distinct().collect()]
        try:
            prior = (spark.read.parquet(path).where(F.col("day").isin(days) & (F.col("batch") < batch_id))
                          .select("trace_id"))
            new = cur.join(prior, "trace_id", "left_anti")
        except Exception as exc:  # first batch: the table does not exist yet
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
            new = cur
        (new.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(path))
        cur.unpersist()
    return body


def _dedup_batch(root: str, key: str, cols: list[str], time_col: str, after=None):
    """foreachBatch body that lands each key once: rows of keys landed by earlier
    batches (looked up only in the days this batch touches) are skipped, and batch
    k writes under batch=k with overwrite.  ``after(new_rows, batch_id)`` may
    derive further idempotent outputs from the newly landed rows."""
    def body(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = (batch.select(key, *cols).distinct()
                     .withColumn("day", F.to_date(time_col)).persist())
        path = f"{root}/rows"
        days = [r[0] for r in rows.select("day").distinct().collect()]
        try:
            prior = (spark.read.parquet(path).where(F.col("day").isin(days) & (F.col("batch") < batch_id))
                          .select(key))
            rows_new = rows.join(prior, key, "left_anti")
        except Exception as exc:  # first batch: the table does not exist yet
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
            rows_new = rows
        rows_new = rows_new.persist()
        # Writing to the folder that ``prior`` was read from would empty this cache; the batch's own folder does not.
        rows_new.write.mode("overwrite").partitionBy("day").parquet(f"{path}/batch={batch_id}")
        if after is not None:
            after(rows_new, batch_id)
        rows_new.unpersist()
        rows.unpersist()
    return body


def ingest_requests(spark: SparkSession, base_dir: str, job: str) -> str:
    def start(stream, root):
        run_available(stream.writeStream.foreachBatch(_curate_batch(root)), f"{root}/checkpoint")
    return _replay(spark, base_dir, "access_log", "_file_order", start, job_folder(spark, job))


def access_log_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incremental, exactly-once maintenance of the curated request table from landed log files."""
    root = ingest_requests(spark, base_dir, "access_log_stream_ingest")
    return spark.read.parquet(f"{root}/requests").select(*web.REQUEST_COLUMNS)


# Times are microseconds.  The state holds one entry per open session in each of its arrays.
SESSION_OUT = "client_ip STRING, session_start LONG, session_end LONG, requests LONG, version LONG"
SESSION_STATE = "clients ARRAY<STRING>, starts ARRAY<LONG>, ends ARRAY<LONG>, counts ARRAY<LONG>, version LONG"


def _grow_sessions(gap_us: int):
    """applyInPandasWithState body: merge new activity segments into the open sessions of their clients.

    Segments (start, end, requests) come pre-aggregated per micro-batch, so a busy
    client contributes a few rows per batch, not every request.  State holds only
    sessions that activity within the lateness bound could still extend; each
    changed session is emitted with a new version.
    """
    def grow(key, frames, state):
        import pandas as pd

        clients, version = {}, 0
        if state.exists:
            *columns, version = state.get
            for client, *session in zip(*columns):
                clients.setdefault(client, []).append((*session, False))
        for f in () if state.hasTimedOut else frames:
            for client, *segment in zip(f["client_ip"], f["start"], f["end"], f["requests"]):
                clients.setdefault(client, []).append((*segment, True))
        version += 1
        merged = []
        for client, items in clients.items():
            last = None
            for s0, e0, c0, fresh in sorted(items):
                if last is not None and s0 - last[2] <= gap_us:
                    last[2:] = max(last[2], e0), last[3] + c0, last[4] or fresh
                else:
                    last = [client, s0, e0, c0, fresh]
                    merged.append(last)
        watermark = state.getCurrentWatermarkMs() * 1000
        live = [m for m in merged if m[2] + gap_us > watermark]
        state.update((*([m[i] for m in live] for i in range(4)), version))
        if live:
            state.setTimeoutTimestamp((max(m[2] for m in live) + gap_us) // 1000 + 1)
        out = [m[:4] + [version] for m in merged if m[4]]
        if out:
            yield pd.DataFrame(out, columns=["client_ip", "session_start", "session_end", "requests", "version"])
    return grow


def stream_web_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions per client address with a 30-minute inactivity gap, from the request stream.

    Two hops: a landing stream writes each request once and cuts the batch's new
    requests into activity segments per client (bucketed, skew-safe); a second
    stream merges segments into sessions per client in streaming state.
    Every change is emitted, so sessions still open when the stream pauses are
    already in the sink; when a late request bridges two sessions the merged
    session covers the superseded row, which is dropped when the sink is read.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    gap_s = 30 * 60
    root = job_folder(spark, "stream_web_sessions")

    def segments(new_rows: DataFrame, batch_id: int) -> None:
        from stratus.operators.windows import sessionize
        seg = sessionize(new_rows.where(~web.is_health_check("url")), ["client_ip"], "ts", gap_s)
        (seg.select("client_ip", F.col("session_start").alias("seg_start"), F.col("session_end").alias("seg_end"),
                    "requests")
            .write.mode("overwrite").parquet(f"{root}/segments/_batch={batch_id}"))

    def run(stream, folder):
        land = _dedup_batch(folder, "trace_id", ["client_ip", "ts", "url"], "ts", after=segments)
        run_available(stream.writeStream.foreachBatch(land), f"{folder}/checkpoint")
        # Segments of one landing batch are read together, so the watermark never passes
        # activity that another file of the same batch holds.
        new = (spark.readStream.schema("client_ip STRING, seg_start TIMESTAMP, seg_end TIMESTAMP, requests BIGINT")
                    .option("recursiveFileLookup", "true").parquet(f"{folder}/segments"))
        new = new.withWatermark("seg_end", "7 hours").select(
            state_group("client_ip"), "client_ip", "seg_end", F.unix_micros("seg_start").alias("start"),
            F.unix_micros("seg_end").alias("end"), "requests")
        sessions = new.groupBy("state_group").applyInPandasWithState(
            _grow_sessions(gap_s * 1_000_000), SESSION_OUT, SESSION_STATE, "update", GroupStateTimeout.EventTimeTimeout)
        run_available(sessions.writeStream.outputMode("update").foreachBatch(BatchLog(f"{folder}/sessions")),
                      f"{folder}/sessions_checkpoint")
    _replay(spark, base_dir, "access_log", "_file_order", run, root)
    log = read_log(spark, f"{root}/sessions")
    best = F.max(F.struct("version", "session_end", "requests"))
    rows = log.groupBy("client_ip", "session_start").agg(best.alias("_b")).select(
        "client_ip", F.timestamp_micros("session_start").alias("session_start"),
        F.timestamp_micros("_b.session_end").alias("session_end"), F.col("_b.requests").alias("requests"))
    return drop_covered(rows, ["client_ip"], "session_start", "session_end").select(
        "client_ip", "session_start", "session_end", "requests")


def drop_covered(rows: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Drop intervals that lie inside an earlier-starting interval of the same key."""
    from pyspark.sql import Window
    w = Window.partitionBy(*keys).orderBy(F.col(start), F.col(end).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    return rows.withColumn("_reach", F.max(end).over(w)).where(
        F.col("_reach").isNull() | (F.col(start) > F.col("_reach"))).drop("_reach")


# --------------------------------------------------------------- other streams


def stream_app_error_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Application error records per service in five-minute windows, in a table that every batch brings up to date."""
    root = job_folder(spark, "stream_app_error_rate")
    lake = Lake(spark, f"{root}/lake")

    def start(stream, root):
        err = parse_app_lines(stream).where(F.col("kind").isin("json", "text") & (F.col("level") == "ERROR"))
        err = err.select("event_id", "ts", F.regexp_replace("log_group", "^/shop/", "").alias("service"))
        count = _count_per_window(root, lake, "errors", "5 minutes", "5 minutes")
        run_available(err.writeStream.foreachBatch(_dedup_batch(root, "event_id", ["service", "ts"], "ts", after=count)), f"{root}/checkpoint")
    _replay(spark, base_dir, "app_log", "ingest_ts", start, root)
    return lake.read("totals").select("service", "window_start", "errors")


def stream_flow_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted flows joined to the receiving task's service, totalled per service and hour."""
    tasks = table(spark, base_dir, "tasks").select(F.col("private_ip").alias("dstaddr"), "service")

    def start(stream, root):
        f = (stream.where((F.col("log_status") == "OK") & (F.col("action") == "ACCEPT"))
                   .withWatermark("start_ts", "24 hours").dropDuplicatesWithinWatermark())
        j = f.join(tasks, "dstaddr")
        agg = j.groupBy("service", F.window("start_ts", "1 hour").start.alias("hour")).agg(
            F.count(F.lit(1)).alias("flows"), F.sum("bytes").alias("bytes"), F.sum("packets").alias("packets"))
        run_available(agg.writeStream.outputMode("update").foreachBatch(BatchLog(f"{root}/out")),
                      f"{root}/checkpoint")
    root = _replay(spark, base_dir, "flow_logs", "start_ts", start, job_folder(spark, "stream_flow_enrich"))
    return latest_per_key(read_log(spark, f"{root}/out"), ["service", "hour"]).select(
        "service", "hour", "flows", "bytes", "packets")


# Reference SQL (DuckDB) for the final results of the streaming jobs.

ORDER_STREAM_INGEST_SQL = f"SELECT * FROM {_EV}"

_PARSED_SQL = """(SELECT sequence_number, arrival_ts, json_extract_string(try(json(data)), '$.event_id') AS event_id
  FROM order_stream WHERE starts_with(trim(data), '{') AND try(json(data)) IS NOT NULL
    AND json_type(try(json(data))) = 'OBJECT')"""
STREAM_ORDER_DEDUP_SQL = f"""
SELECT event_id, arg_min(sequence_number, (arrival_ts, sequence_number)) AS sequence_number, min(arrival_ts) AS arrival_ts
FROM {_PARSED_SQL} WHERE event_id IS NOT NULL GROUP BY event_id
"""

STREAM_ORDER_PAYMENT_JOIN_SQL = ORDER_PAYMENT_WITHIN_WINDOW_SQL

STREAM_REQUEST_RATE_SLIDING_SQL = f"""
WITH r AS (SELECT ts, {_SVC} AS service FROM {_REQ}),
w AS (SELECT time_bucket(INTERVAL 15 minute, ts) - INTERVAL (15 * k) minute AS window_start, service
      FROM r, range(0, 4) t(k))
SELECT window_start, window_start + INTERVAL 1 hour AS window_end, service, count(*) AS requests FROM w GROUP BY ALL
"""

STREAM_FLOW_ENRICH_SQL = """
WITH f AS (SELECT DISTINCT * FROM flow_logs WHERE log_status = 'OK' AND action = 'ACCEPT')
SELECT t.service, time_bucket(INTERVAL 1 hour, f.start_ts) AS hour, count(*) AS flows,
  CAST(sum(f.bytes) AS BIGINT) AS bytes, CAST(sum(f.packets) AS BIGINT) AS packets
FROM f JOIN tasks t ON f.dstaddr = t.private_ip GROUP BY ALL
"""

STREAM_ORDER_REVENUE_TUMBLING_SQL = f"""
WITH e AS {_EV}, w AS (SELECT time_bucket(INTERVAL 1 hour, event_time) AS window_start, * FROM e
                       WHERE event_type = 'ORDER_CREATED')
SELECT window_start, window_start + INTERVAL 1 hour AS window_end, count(*) AS orders, CAST(sum(amount) AS BIGINT) AS revenue
FROM w WHERE first_arrival <= window_start + INTERVAL 8 hour GROUP BY window_start
"""

STREAM_WEB_SESSIONS_SQL = f"""
WITH r AS (SELECT client_ip, ts FROM {_REQ} WHERE {_PATH} IS DISTINCT FROM '/healthcheck'),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 minute THEN 1 ELSE 0 END AS brk
      FROM r WINDOW w AS (PARTITION BY client_ip ORDER BY ts)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY client_ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sn FROM g)
SELECT client_ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests FROM s GROUP BY client_ip, sn
"""

ACCESS_LOG_STREAM_INGEST_SQL = _CURATE_SQL

STREAM_APP_ERROR_RATE_SQL = f"""
SELECT service, time_bucket(INTERVAL 5 minute, ts) AS window_start, count(*) AS errors
FROM ({_APP_SQL}) WHERE level = 'ERROR' GROUP BY ALL
"""

STREAM_ORDER_STATE_SQL = f"""
WITH e AS {_EV},
m AS (SELECT order_id, CAST(count(*) AS INTEGER) AS events_seen,
        min(event_time) FILTER (WHERE event_type = 'ORDER_CREATED') AS created_at,
        min(event_time) FILTER (WHERE event_type = 'PAYMENT_COMPLETED') AS paid_at,
        min(event_time) FILTER (WHERE event_type = 'ORDER_SHIPPED') AS shipped_at,
        min(event_time) FILTER (WHERE event_type = 'ORDER_CANCELLED') AS cancelled_at FROM e GROUP BY order_id)
SELECT order_id, CASE WHEN cancelled_at IS NOT NULL THEN 'CANCELLED' WHEN shipped_at IS NOT NULL THEN 'SHIPPED'
  WHEN paid_at IS NOT NULL THEN 'PAID' WHEN created_at IS NOT NULL THEN 'CREATED' ELSE 'UNKNOWN' END AS status,
  created_at, paid_at, shipped_at, cancelled_at, events_seen FROM m
"""

ORDER_LATE_TAGGING_SQL = f"""
WITH v AS (SELECT DISTINCT ON (sequence_number) sequence_number, arrival_ts,
             json_extract_string(try(json(data)), '$.event_id') AS event_id,
             json_extract_string(try(json(data)), '$.event_time') AS et_text,
             json_extract_string(try(json(data)), '$.type') AS t,
             TRY_CAST(json_extract_string(try(json(data)), '$.order_id') AS BIGINT) AS o
           FROM order_stream WHERE starts_with(trim(data), '{{') AND try(json(data)) IS NOT NULL),
p AS (SELECT *, CASE WHEN regexp_matches(et_text, '^\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?Z?$')
        THEN timezone('UTC', TRY_CAST(regexp_replace(replace(et_text, 'T', ' '), 'Z$', '') AS TIMESTAMP)) END AS event_time FROM v)
SELECT sequence_number, event_id, event_time, arrival_ts, (epoch_us(arrival_ts) - epoch_us(event_time)) / 1e6 AS delay_s,
  (epoch_us(arrival_ts) - epoch_us(event_time)) / 1e6 > 300 AS late
FROM p WHERE event_id IS NOT NULL AND t IS NOT NULL AND o IS NOT NULL AND event_time IS NOT NULL
"""


ERROR_LIMIT = 20.0


def _alarm_batch(root: str, lake: Lake, tasks: DataFrame, metric: str, limit: float):
    """foreachBatch body of the error alarm.

    The batch's points (latest received per series and minute within the batch)
    are logged under their batch id; then the alerts of every day that the batch
    touches are worked out anew from the points of all batches so far.
    """
    def body(batch: DataFrame, batch_id: int) -> None:
        pts = batch.where((F.col("metric") == metric) & F.col("value").isNotNull())
        best = F.max(F.struct("received_ts", "value")).alias("_b")
        log, days = log_batch(pts.groupBy("resource_id", "ts").agg(best).select("resource_id", "ts", "_b.*", F.to_date("ts").alias("day")),
                              f"{root}/points", batch_id)
        current = log.groupBy("resource_id", "ts", "day").agg(best)
        sums = current.join(tasks, "resource_id").groupBy("service", F.col("ts").alias("minute"), "day").agg(F.sum("_b.value").alias("errors"))
        keep_current(lake, "alerts", sums.where(F.col("errors") > limit), days)
    return body


def stream_error_alarm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-minute alerts where a service's summed task error count exceeds 20, in a table kept current
    as corrected metric points arrive (a correction to 20 or below removes the alert)."""
    tasks = table(spark, base_dir, "tasks").select(F.col("task_id").alias("resource_id"), "service")
    root = job_folder(spark, "stream_error_alarm")
    lake = Lake(spark, f"{root}/lake")

    def start(stream, root):
        run_available(stream.writeStream.foreachBatch(_alarm_batch(root, lake, tasks, "ErrorCount", ERROR_LIMIT)), f"{root}/checkpoint")
    _replay(spark, base_dir, "metric_points", "received_ts", start, root)
    return lake.read("alerts").select("service", "minute", "errors")


STREAM_ERROR_ALARM_SQL = """
WITH p AS (SELECT resource_id, ts, arg_max(value, (received_ts, value)) AS value FROM metric_points
           WHERE metric = 'ErrorCount' AND value IS NOT NULL GROUP BY resource_id, ts)
SELECT t.service, p.ts AS minute, sum(p.value) AS errors FROM p JOIN tasks t ON t.task_id = p.resource_id
GROUP BY ALL HAVING sum(p.value) > 20
"""
