"""Capacity planning from the request log: autoscaling replay and request forecast."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions import web
from stratus.plans.base import REQUESTS_SQL, SERVICE_SQL, requests, table

REQUESTS_PER_TASK = 3
HOLD_MINUTES = 15


def autoscaling_replay(spark: SparkSession, base_dir: str, per_task: int = REQUESTS_PER_TASK, hold: int = HOLD_MINUTES) -> DataFrame:
    """Tasks that scaling by requests would have run each day, against those that did run.

    One task serves ``per_task`` requests a minute, at least one always runs, and
    the plan for a minute covers the highest need of the ``hold`` minutes before.
    Each busy minute sends its need to the minutes that it holds for, so the plan
    is one aggregation by service and minute instead of a window over all time.
    """
    minute = F.expr("INTERVAL 1 MINUTE")
    r = requests(spark, base_dir, "ts", "lb_name", "target_group")
    tasks = table(spark, base_dir, "tasks")
    services = tasks.select("cluster", "service").distinct()
    ends = table(spark, base_dir, "access_log").agg(
        F.date_trunc("day", F.min("ts")).alias("first"), (F.date_trunc("day", F.max("ts")) + F.expr("INTERVAL 1439 MINUTES")).alias("last"))
    first, last = ends.select("first").scalar(), ends.select("last").scalar()

    busy = r.groupBy(web.lb_cluster().alias("cluster"), web.service_of().alias("service"), F.date_trunc("minute", "ts").alias("minute")).agg(
        F.ceil(F.count(F.lit(1)) / per_task).alias("needed")).join(services, ["cluster", "service"], "left_semi")
    held = F.explode(F.sequence(F.col("minute") + minute, F.col("minute") + F.make_interval(mins=F.lit(hold)), minute))
    begin = F.greatest(F.date_trunc("minute", F.col("started_at") + F.expr("INTERVAL 59.999999 SECONDS")), first)
    end = F.least(F.coalesce(F.date_trunc("minute", F.col("stopped_at") - F.expr("INTERVAL 0.000001 SECONDS")), last), last)
    parts = [
        services.select("cluster", "service", F.explode(F.sequence(first, last, minute)).alias("minute")),
        busy,
        busy.select("cluster", "service", held.alias("minute"), F.col("needed").alias("planned")).where(F.col("minute") <= last),
        tasks.select("cluster", "service", begin.alias("begin"), end.alias("end")).where("begin <= end").select(
            "cluster", "service", F.explode(F.sequence("begin", "end", minute)).alias("minute"), F.lit(1).alias("running")),
    ]
    minutes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("cluster", "service", "minute").agg(
        F.coalesce(F.max("needed"), F.lit(1)).alias("needed"), F.coalesce(F.max("planned"), F.lit(1)).alias("planned"),
        F.coalesce(F.sum("running"), F.lit(0)).alias("running"))
    return minutes.groupBy("cluster", "service", F.to_date("minute").alias("day")).agg(
        F.sum("planned").alias("planned_task_minutes"), F.sum("running").alias("running_task_minutes"),
        F.count_if(F.col("needed") > F.col("planned")).alias("planned_short"),
        F.count_if(F.col("needed") > F.col("running")).alias("running_short"), F.max("needed").alias("peak_needed"))


AUTOSCALING_REPLAY_SQL = f"""
WITH r AS (SELECT split_part(lb_name, '/', 2) AS cluster, {SERVICE_SQL} AS service, date_trunc('minute', ts) AS minute, count(*) AS n
           FROM {REQUESTS_SQL} GROUP BY ALL),
m AS (SELECT unnest(generate_series(date_trunc('day', min(ts)), date_trunc('day', max(ts)) + INTERVAL 1439 minute, INTERVAL 1 minute)) AS minute FROM access_log),
g AS (SELECT * FROM (SELECT DISTINCT cluster, service FROM tasks) CROSS JOIN m),
k AS (SELECT g.*, greatest(1, CAST(ceil(coalesce(n, 0) / {REQUESTS_PER_TASK}) AS BIGINT)) AS needed FROM g LEFT JOIN r USING (cluster, service, minute)),
p AS (SELECT *, coalesce(max(needed) OVER (PARTITION BY cluster, service ORDER BY minute ROWS BETWEEN {HOLD_MINUTES} PRECEDING AND 1 PRECEDING), 1) AS planned FROM k),
t AS (SELECT g.cluster, g.service, g.minute, count(*) AS running FROM g JOIN tasks t ON t.cluster = g.cluster AND t.service = g.service
        AND started_at <= minute AND (stopped_at IS NULL OR stopped_at > minute) GROUP BY ALL),
a AS (SELECT p.*, coalesce(running, 0) AS running FROM p LEFT JOIN t USING (cluster, service, minute))
SELECT cluster, service, CAST(minute AS DATE) AS day, CAST(sum(planned) AS BIGINT) AS planned_task_minutes,
  CAST(sum(running) AS BIGINT) AS running_task_minutes, count(*) FILTER (WHERE needed > planned) AS planned_short,
  count(*) FILTER (WHERE needed > running) AS running_short, max(needed) AS peak_needed FROM a GROUP BY ALL
"""


# ---------------------------------------------------------------- forecast

LOOK_BACK_DAYS = 14


def request_forecast(spark: SparkSession, base_dir: str, days: int = LOOK_BACK_DAYS) -> DataFrame:
    """Expected requests of each service for every hour of the last known day and of the day after it.

    An hour is expected to be like the median of the same hour on the ``days`` days
    before, so single bursts do not mislead it.  Each day is forecast from earlier
    days alone: the forecast of the last day, beside its actual requests, shows how
    far the one for the next day can be trusted.
    """
    r = requests(spark, base_dir, "ts", "target_group").where("target_group IS NOT NULL")
    counts = r.groupBy(web.service_of().alias("service"), F.date_trunc("hour", "ts").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    last_day = counts.agg(F.date_trunc("day", F.max("hour"))).scalar()
    known = counts.groupBy("service").agg(F.date_trunc("day", F.min("hour")).alias("first")).where(F.col("first") < last_day)
    grid = known.select("service", F.explode(F.sequence("first", last_day + F.expr("INTERVAL 47 HOURS"), F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    past = F.col("hour") < last_day + F.expr("INTERVAL 1 DAY")
    hours = grid.join(counts, ["service", "hour"], "left").select("service", "hour", F.when(past, F.coalesce("n", F.lit(0))).alias("actual"))
    same_hour = Window.partitionBy("service", F.hour("hour")).orderBy("hour").rowsBetween(-days, -1)
    return hours.withColumn("forecast", F.percentile("actual", F.lit(0.5)).over(same_hour)).where(F.col("hour") >= last_day).select(
        "service", "hour", "forecast", "actual")
