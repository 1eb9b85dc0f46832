"""Incident analysis: a merged per-cluster timeline and ranked causes of 5xx bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions import web
from stratus.operators.joins import interval_join
from stratus.plans.base import requests, table
from stratus.plans.traffic import deployments

ERROR_BURST_LINES = 5          # error log records per service and 5 minutes
REJECT_BURST_FLOWS = 20        # rejected flows towards one task per 10 minutes
BURST_GAP_S = 300              # a pause longer than this between 5xx responses ends a burst
BURST_MIN_ERRORS = 2           # 5xx responses in a burst
CAUSE_LOOKBACK_MIN = 30
CAUSE_WEIGHTS = {"deployment": 1.0, "task_stop": 0.8, "metric_spike": 0.6}
CAUSE_DECAY_S = 600.0

TIMELINE_COLUMNS = ["cluster", "ts", "kind", "subject", "detail", "count"]


def _task_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    t = table(spark, base_dir, "tasks")
    return t.select("task_id", "cluster", "service", "private_ip",
                    F.element_at(F.split("task_id", "/"), -1).alias("task_hex"))


def incident_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deployments, alarm transitions, error-log bursts and rejected-traffic bursts per cluster.

    Order a cluster's timeline by (ts, kind, subject).  Columns: cluster, ts, kind
    ('deployment', 'alarm', 'error_burst', 'rejected_traffic'), subject (service or
    task), detail and count (events behind the entry).
    """
    from stratus.plans.applog import app_lines
    from stratus.plans.metrics import alarm_evaluation

    tasks = _task_keys(spark, base_dir)
    dep = deployments(spark, base_dir).select(
        "cluster", F.col("event_time").alias("ts"), F.lit("deployment").alias("kind"),
        F.col("service").alias("subject"), F.concat(F.lit("UpdateService "), F.col("event_id")).alias("detail"),
        F.lit(1).cast("bigint").alias("count"))
    alarms = alarm_evaluation(spark, base_dir).join(tasks.withColumnRenamed("task_id", "resource_id"), "resource_id")
    alarm = alarms.select("cluster", "ts", F.lit("alarm").alias("kind"), F.col("resource_id").alias("subject"),
                          F.concat(F.lit("CPU alarm "), F.col("state")).alias("detail"),
                          F.col("breaching").cast("bigint").alias("count"))
    lines = app_lines(spark, base_dir).where(F.col("kind").isin("json", "text") & (F.col("level") == "ERROR"))
    lines = lines.withColumn("task_hex", F.element_at(F.split("log_stream", "/"), -1)).join(
        tasks.select("task_hex", "cluster"), "task_hex")
    bursts = (lines.groupBy("cluster", "service", F.window("ts", "5 minutes").start.alias("ts"))
                   .agg(F.count(F.lit(1)).alias("count")).where(F.col("count") >= ERROR_BURST_LINES))
    err = bursts.select("cluster", "ts", F.lit("error_burst").alias("kind"), F.col("service").alias("subject"),
                        F.concat(F.col("count").cast("string"), F.lit(" error records in 5 minutes")).alias("detail"),
                        "count")
    flows = (table(spark, base_dir, "flow_logs").where((F.col("log_status") == "OK") & (F.col("action") == "REJECT"))
             .distinct().join(tasks.select(F.col("private_ip").alias("dstaddr"), "cluster", "task_id"), "dstaddr"))
    rej = (flows.groupBy("cluster", "task_id", F.window("start_ts", "10 minutes").start.alias("ts"))
                .agg(F.count(F.lit(1)).alias("count"), F.count_distinct("srcaddr").alias("_src"))
                .where(F.col("count") >= REJECT_BURST_FLOWS))
    rejected = rej.select("cluster", "ts", F.lit("rejected_traffic").alias("kind"), F.col("task_id").alias("subject"),
                          F.concat(F.col("count").cast("string"), F.lit(" rejected flows from "),
                                   F.col("_src").cast("string"), F.lit(" sources")).alias("detail"), "count")
    return dep.unionByName(alarm).unionByName(err).unionByName(rejected).select(*TIMELINE_COLUMNS).orderBy(
        "cluster", "ts", "kind", "subject")


def error_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bursts of 5xx responses per service: runs of errors with no pause over 5 minutes
    and at least 2 errors.  Columns: service, burst_start, burst_end, errors."""
    from stratus.operators.windows import sessionize
    r = requests(spark, base_dir, "ts", "target_group", "status").where(
        F.col("target_group").isNotNull() & F.col("status").between(500, 599))
    r = r.withColumn("service", web.service_of("target_group"))
    runs = sessionize(r, ["service"], "ts", BURST_GAP_S)
    return (runs.where(F.col("requests") >= BURST_MIN_ERRORS)
                .select("service", F.col("session_start").alias("burst_start"),
                        F.col("session_end").alias("burst_end"), F.col("requests").alias("errors")))


def candidate_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deployments, task stops and metric spikes, each with its service and time."""
    from stratus.plans.metrics import metric_spike_detection

    tasks = _task_keys(spark, base_dir)
    dep = deployments(spark, base_dir).select(
        "service", F.col("event_time").alias("cause_ts"), F.lit("deployment").alias("cause_kind"),
        F.concat(F.lit("UpdateService "), F.col("cluster"), F.lit("/"), F.col("service")).alias("cause_detail"))
    stops = table(spark, base_dir, "tasks").where(F.col("stopped_at").isNotNull()).select(
        "service", F.col("stopped_at").alias("cause_ts"), F.lit("task_stop").alias("cause_kind"),
        F.concat(F.col("task_id"), F.lit(": "), F.coalesce(F.col("stop_reason"), F.lit("unknown"))).alias("cause_detail"))
    spikes = metric_spike_detection(spark, base_dir).join(tasks.withColumnRenamed("task_id", "resource_id"),
                                                          "resource_id")
    spk = spikes.select("service", F.col("ts").alias("cause_ts"), F.lit("metric_spike").alias("cause_kind"),
                        F.concat(F.col("resource_id"), F.lit(" "), F.col("metric"), F.lit(" z="),
                                 F.format_number("z", 1)).alias("cause_detail"))
    return dep.unionByName(stops).unionByName(spk)


def incident_root_cause_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank the likely causes of each 5xx burst.

    Candidates are the service's deployments, task stops and metric spikes from
    30 minutes before the burst until its end.  score = weight(kind) *
    exp(-lead / 600 s), where lead is the time from the cause to the burst start
    (0 for causes inside the burst); weights: deployment 1.0, task stop 0.8,
    metric spike 0.6.  Bursts without candidates are listed once with rank 0.
    Columns: service, burst_start, burst_end, errors, rank, cause_kind, cause_ts,
    cause_detail, score.
    """
    bursts = error_bursts(spark, base_dir)
    causes = candidate_causes(spark, base_dir)
    lead = CAUSE_LOOKBACK_MIN * 60
    b = bursts.select(F.col("service").alias("_bs"), "burst_start", "burst_end", "errors",
                      (F.col("burst_start") - F.expr(f"INTERVAL {CAUSE_LOOKBACK_MIN} MINUTES")).alias("_from"))
    c = causes.select(F.col("service").alias("_cs"), "cause_ts", "cause_kind", "cause_detail")
    # Candidates fall in [burst_start - 30 min, burst_end]; bursts are joined on the
    # lookback span and the part inside the burst is checked exactly.
    pairs = interval_join(b, c, [("_bs", "_cs")], "_from", "cause_ts", lead)
    def hour(ts: str) -> F.Column:
        return F.floor(F.unix_seconds(ts) / 3600)

    inside = (b.withColumn("_hour", F.explode(F.sequence(hour("burst_start"), hour("burst_end"))))
               .join(c.withColumn("_cause_hour", hour("cause_ts")),
                     (F.col("_bs") == F.col("_cs")) & (F.col("_hour") == F.col("_cause_hour"))
                     & (F.col("cause_ts") >= F.col("burst_start")) & (F.col("cause_ts") <= F.col("burst_end"))))
    pairs = pairs.unionByName(inside.select(*pairs.columns))
    weight = F.coalesce(*[F.when(F.col("cause_kind") == k, F.lit(v)) for k, v in CAUSE_WEIGHTS.items()])
    secs = F.greatest(F.lit(0.0), (F.unix_micros("burst_start") - F.unix_micros("cause_ts")) / F.lit(1e6))
    pairs = pairs.withColumn("score", weight * F.exp(-secs / F.lit(CAUSE_DECAY_S)))
    w = Window.partitionBy("_bs", "burst_start").orderBy(F.desc("score"), F.asc("cause_ts"), F.asc("cause_detail"))
    ranked = pairs.withColumn("rank", F.row_number().over(w).cast("int"))
    ranked = ranked.select(F.col("_bs").alias("service"), "burst_start", "burst_end", "errors", "rank",
                           "cause_kind", "cause_ts", "cause_detail", "score")
    lone = (bursts.join(ranked.select("service", "burst_start").distinct(), ["service", "burst_start"], "left_anti")
                  .select("service", "burst_start", "burst_end", "errors", F.lit(0).alias("rank"),
                          F.lit(None).cast("string").alias("cause_kind"), F.lit(None).cast("timestamp").alias("cause_ts"),
                          F.lit(None).cast("string").alias("cause_detail"), F.lit(None).cast("double").alias("score")))
    return ranked.unionByName(lone)
