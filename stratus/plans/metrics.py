"""Task metric jobs: current points, rollups, alarms, spikes, trends and gap filling.

Metric points may be republished (corrections) and arrive late.  The current
value of a (series, minute) is the one received last, ties broken by the
larger value; it is chosen with a mergeable max over a struct, so resolving
corrections is one partial/final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.operators.dedup import latest_by
from stratus.operators.quantiles import exact_quantiles
from stratus.plans.base import table

SERIES = ["resource_id", "metric", "ts"]


def resolve_points(points: DataFrame) -> DataFrame:
    """One row per (resource_id, metric, ts) with its current value, unit and versions."""
    v = points.where(F.col("value").isNotNull())
    best = F.max(F.struct("received_ts", "value", "unit"))
    versions = F.count_distinct("value", "received_ts").cast("int")
    out = v.groupBy(*SERIES).agg(best.alias("_b"), versions.alias("n_versions"))
    return out.select(*SERIES, F.col("_b.value").alias("value"), F.col("_b.unit").alias("unit"),
                      "n_versions")


def current_points(spark: SparkSession, base_dir: str, metric: str | None = None) -> DataFrame:
    mp = table(spark, base_dir, "metric_points").select(*SERIES, "value", "unit", "received_ts")
    if metric is not None:
        mp = mp.where(F.col("metric") == metric)
    return resolve_points(mp)


CURRENT_POINTS_SQL = """
SELECT resource_id, metric, ts, arg_max(value, (received_ts, value)) AS value,
  arg_max(unit, (received_ts, value)) AS unit,
  CAST(count(DISTINCT (value, received_ts)) AS INTEGER) AS n_versions
FROM metric_points WHERE value IS NOT NULL GROUP BY resource_id, metric, ts
"""


def metric_ingest(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert the current value of each series and minute into a keyed metric table.

    A point received later replaces the stored one; the table is returned as read
    back after the merge.
    """
    from stratus.sources.sinks import job_folder, merge_keyed
    mp = table(spark, base_dir, "metric_points").select(*SERIES, "value", "unit", "received_ts")
    v = mp.where(F.col("value").isNotNull())
    best = F.max(F.struct("received_ts", "value", "unit"))
    versions = F.collect_set(F.struct("received_ts", "value"))
    batch = v.groupBy(*SERIES).agg(best.alias("_b"), versions.alias("versions")).select(*SERIES, "_b.*", "versions")
    path = table_path or f"{job_folder(spark, 'metric_ingest')}/metric_current"
    merged = merge_keyed(spark, path, batch, SERIES, ["received_ts", "value"], united="versions")
    return merged.select(*SERIES, "value", "unit", F.size("versions").alias("n_versions"))


METRIC_INGEST_SQL = f"""
SELECT resource_id, metric, ts, value, unit, n_versions FROM ({CURRENT_POINTS_SQL})
"""


def metric_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-minute n/min/max/avg/sum of current points per series."""
    p = current_points(spark, base_dir)
    return p.groupBy("resource_id", "metric", F.window("ts", "5 minutes").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.avg("value").alias("avg"), F.sum("value").alias("sum"))


METRIC_ROLLUP_SQL = f"""
SELECT resource_id, metric, time_bucket(INTERVAL 5 minute, ts) AS window_start, count(*) AS n,
  min(value) AS min, max(value) AS max, avg(value) AS avg, sum(value) AS sum
FROM ({CURRENT_POINTS_SQL}) GROUP BY ALL
"""


def metric_spike_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points more than 4 sample standard deviations from their trailing hour's mean.

    The baseline is the same series' points in [ts - 60 min, ts), at least 10 of
    them.  Each series has at most one current point per minute, so a range
    window per series holds at most 60 rows in its frame.
    """
    p = current_points(spark, base_dir).withColumn("_s", F.unix_seconds("ts"))
    w = Window.partitionBy("resource_id", "metric").orderBy("_s").rangeBetween(-3600, -1)
    stats = p.select("resource_id", "metric", "ts", "value",
                     F.count("value").over(w).alias("_n"), F.avg("value").over(w).alias("mean"),
                     F.stddev_samp("value").over(w).alias("sd"))
    spikes = stats.where((F.col("_n") >= 10) & (F.col("sd") > 0)
                         & (F.abs(F.col("value") - F.col("mean")) > F.col("sd") * 4))
    return spikes.select("resource_id", "metric", "ts", "value", "mean", "sd",
                         ((F.col("value") - F.col("mean")) / F.col("sd")).alias("z"))


METRIC_SPIKE_DETECTION_SQL = f"""
WITH p AS ({CURRENT_POINTS_SQL}),
s AS (SELECT resource_id, metric, ts, value, count(value) OVER w AS n, avg(value) OVER w AS mean,
        stddev_samp(value) OVER w AS sd
      FROM p WINDOW w AS (PARTITION BY resource_id, metric ORDER BY ts
                          RANGE BETWEEN INTERVAL 60 minute PRECEDING AND INTERVAL 1 microsecond PRECEDING))
SELECT resource_id, metric, ts, value, mean, sd, (value - mean) / sd AS z FROM s
WHERE n >= 10 AND sd > 0 AND abs(value - mean) > 4 * sd
"""


def metric_trend_per_task(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares memory growth per task (percent per hour) and a leak flag."""
    p = current_points(spark, base_dir, "MemoryUtilization")
    first = p.groupBy("resource_id").agg(F.min("ts").alias("_t0"))
    x = (p.join(first, "resource_id")
          .withColumn("x", (F.unix_micros("ts") - F.unix_micros("_t0")) / F.lit(3.6e9)))
    fit = x.groupBy("resource_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("value", "x").alias("slope_per_hour"),
        F.regr_intercept("value", "x").alias("intercept"),
        F.var_pop("x").alias("_vx"))
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0)
    slope = F.when(ok, F.col("slope_per_hour"))
    return fit.select("resource_id", "n", slope.alias("slope_per_hour"),
                      F.when(ok, F.col("intercept")).alias("intercept"),
                      F.coalesce(slope > 0.2, F.lit(False)).alias("leaking"))


METRIC_TREND_PER_TASK_SQL = f"""
WITH p AS (SELECT * FROM ({CURRENT_POINTS_SQL}) WHERE metric = 'MemoryUtilization'),
x AS (SELECT resource_id, value,
        (epoch_us(ts) - epoch_us(min(ts) OVER (PARTITION BY resource_id))) / 3.6e9 AS x FROM p)
SELECT resource_id, count(*) AS n,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(value, x) END AS slope_per_hour,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(value, x) END AS intercept,
  coalesce(CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(value, x) END > 0.2, false) AS leaking
FROM x GROUP BY resource_id
"""


def task_metric_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-free per-minute request counts per task; missing minutes are 0 and flagged."""
    p = current_points(spark, base_dir, "RequestCount").select("resource_id", "ts", "value")
    span = p.groupBy("resource_id").agg(F.min("ts").alias("_a"), F.max("ts").alias("_b"))
    # One row per minute of each task's span; the span grows with the data, and the
    # sequence is expanded inside each task's row, not on the driver.
    grid = span.select("resource_id", F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 MINUTE"))).alias("ts"))
    j = grid.join(p, ["resource_id", "ts"], "left")
    return j.select("resource_id", "ts", F.coalesce(F.col("value"), F.lit(0.0)).alias("requests"),
                    F.col("value").isNull().alias("filled"))


TASK_METRIC_FILL_SQL = f"""
WITH p AS (SELECT resource_id, ts, value FROM ({CURRENT_POINTS_SQL}) WHERE metric = 'RequestCount'),
s AS (SELECT resource_id, min(ts) AS a, max(ts) AS b FROM p GROUP BY resource_id),
g AS (SELECT resource_id, unnest(generate_series(a, b, INTERVAL 1 minute)) AS ts FROM s)
SELECT g.resource_id, g.ts, coalesce(p.value, 0.0) AS requests, p.value IS NULL AS filled
FROM g LEFT JOIN p USING (resource_id, ts)
"""


def alarm_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """State changes of a '3 of 5 minutes above 80% CPU' alarm per task.

    Breaching minutes are counted with a range window over minute numbers, so
    minutes without a point simply do not count; the state is then evaluated at
    every minute of the series' span and only changes are kept.
    """
    p = current_points(spark, base_dir, "CPUUtilization").select("resource_id", "ts", "value")
    p = p.withColumn("_m", F.floor(F.unix_seconds("ts") / 60)).withColumn(
        "_br", (F.col("value") > 80).cast("int"))
    span = p.groupBy("resource_id").agg(F.min("_m").alias("_a"), F.max("_m").alias("_b"))
    grid = span.select("resource_id", F.explode(F.sequence("_a", "_b")).alias("_m"))
    g = grid.join(p.select("resource_id", "_m", "_br"), ["resource_id", "_m"], "left").fillna(0, ["_br"])
    w = Window.partitionBy("resource_id").orderBy("_m")
    g = g.withColumn("breaching", F.sum("_br").over(w.rangeBetween(-4, 0)).cast("int"))
    g = g.withColumn("state", F.when(F.col("breaching") >= 3, "ALARM").otherwise("OK"))
    g = g.withColumn("_prev", F.coalesce(F.lag("state").over(w), F.lit("OK")))
    return g.where(F.col("state") != F.col("_prev")).select(
        "resource_id", F.timestamp_seconds(F.col("_m") * 60).alias("ts"), "state", "breaching")


ALARM_EVALUATION_SQL = f"""
WITH p AS (SELECT resource_id, epoch(ts)::BIGINT // 60 AS m, CASE WHEN value > 80 THEN 1 ELSE 0 END AS br
           FROM ({CURRENT_POINTS_SQL}) WHERE metric = 'CPUUtilization'),
s AS (SELECT resource_id, min(m) AS a, max(m) AS b FROM p GROUP BY resource_id),
g AS (SELECT resource_id, unnest(generate_series(a, b)) AS m FROM s),
j AS (SELECT g.resource_id, g.m, coalesce(p.br, 0) AS br FROM g LEFT JOIN p USING (resource_id, m)),
b AS (SELECT resource_id, m, CAST(sum(br) OVER (PARTITION BY resource_id ORDER BY m RANGE BETWEEN 4 PRECEDING AND CURRENT ROW) AS INTEGER) AS breaching FROM j),
st AS (SELECT *, CASE WHEN breaching >= 3 THEN 'ALARM' ELSE 'OK' END AS state FROM b),
c AS (SELECT *, coalesce(lag(state) OVER (PARTITION BY resource_id ORDER BY m), 'OK') AS prev FROM st)
SELECT resource_id, to_timestamp(m * 60) AS ts, state, breaching FROM c WHERE state <> prev
"""


def service_rightsizing(spark: SparkSession, base_dir: str) -> DataFrame:
    """CPU and memory that each service's tasks use, and the smallest task sizes that fit.

    Use is the 95th percentile of CPU and the peak of memory; a size fits when
    at most 80% of it is used.  Sizes double from 256 CPU units and 512 MB.
    """
    size = ["cluster", "service", "cpu_units", "memory_mb"]
    tasks = table(spark, base_dir, "tasks").select("task_id", *size)
    points = current_points(spark, base_dir).where(F.col("metric").isin("CPUUtilization", "MemoryUtilization"))
    points = points.join(tasks.withColumnRenamed("task_id", "resource_id"), "resource_id")

    def used(metric: str, reserved: str) -> F.Column:
        return F.when(F.col("metric") == metric, F.col("value") / 100 * F.col(reserved))

    def fitting(smallest: int, amount: str) -> F.Column:
        sizes = F.array(*[F.lit(smallest << i) for i in range(20)])
        return F.when(F.col(amount).isNotNull(), F.get(F.filter(sizes, lambda s: F.col(amount) <= s * 0.8), F.lit(0)))

    cpu = exact_quantiles(points.withColumn("cpu", used("CPUUtilization", "cpu_units")), size, "cpu", {"cpu_used": 0.95})
    memory = points.groupBy(*size).agg(F.max(used("MemoryUtilization", "memory_mb")).alias("memory_used"))
    return tasks.groupBy(*size).agg(F.count(F.lit(1)).alias("tasks")).join(cpu, size, "left").join(memory, size, "left").select(
        *size, "tasks", "cpu_used", "memory_used", fitting(256, "cpu_used").alias("suggested_cpu"),
        fitting(512, "memory_used").alias("suggested_memory"))


SERVICE_RIGHTSIZING_SQL = f"""
WITH u AS (SELECT t.cluster, t.service, t.cpu_units, t.memory_mb, count(DISTINCT t.task_id) AS tasks,
    quantile_cont(p.value / 100 * t.cpu_units, 0.95) FILTER (WHERE p.metric = 'CPUUtilization') AS cpu_used,
    max(p.value / 100 * t.memory_mb) FILTER (WHERE p.metric = 'MemoryUtilization') AS memory_used
  FROM tasks t LEFT JOIN ({CURRENT_POINTS_SQL}) p ON p.resource_id = t.task_id GROUP BY ALL)
SELECT *, (SELECT CAST(min(256 * (1 << i)) AS INTEGER) FROM range(20) r(i) WHERE cpu_used <= 0.8 * 256 * (1 << i)) AS suggested_cpu,
  (SELECT CAST(min(512 * (1 << i)) AS INTEGER) FROM range(20) r(i) WHERE memory_used <= 0.8 * 512 * (1 << i)) AS suggested_memory
FROM u
"""
