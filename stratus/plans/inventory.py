"""Task inventory reports and the raw-table quality gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.plans.base import table
from stratus.sources.tables import NEVER_NULL, RAW_TABLES


def deploy_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each service's image versions with task counts, first start, last stop and stop reasons."""
    t = table(spark, base_dir, "tasks")
    return t.groupBy("cluster", "service", "image_tag").agg(
        F.count(F.lit(1)).alias("tasks"), F.min("started_at").alias("first_start"),
        F.when(F.count_if(F.col("stopped_at").isNull()) == 0, F.max("stopped_at")).alias("last_stop"),
        F.array_sort(F.collect_set("stop_reason")).alias("stop_reasons"))


DEPLOY_HISTORY_SQL = """
SELECT cluster, service, image_tag, count(*) AS tasks, min(started_at) AS first_start,
  CASE WHEN count(*) FILTER (WHERE stopped_at IS NULL) = 0 THEN max(stopped_at) END AS last_stop,
  coalesce(list_sort(list_distinct(list(stop_reason) FILTER (WHERE stop_reason IS NOT NULL))), []) AS stop_reasons
FROM tasks GROUP BY ALL
"""

CAPACITY_FROM = "2026-03-01 00:00:00"
CAPACITY_TO = "2026-03-14 23:00:00"


def task_capacity_hourly(spark: SparkSession, base_dir: str, first_hour: str = CAPACITY_FROM,
                         last_hour: str = CAPACITY_TO) -> DataFrame:
    """Running tasks and reserved CPU per cluster and service at every hour of the range.

    Each task expands to the hours it was running; the grid of all hours per
    (cluster, service) supplies the zero rows.
    """
    t = table(spark, base_dir, "tasks")
    lo, hi = F.lit(first_hour).cast("timestamp"), F.lit(last_hour).cast("timestamp")
    first = F.greatest(F.timestamp_seconds(F.ceil(F.unix_micros("started_at") / F.lit(3.6e9)) * 3600), lo)
    stop_hour = F.timestamp_seconds(F.floor((F.unix_micros("stopped_at") - 1) / F.lit(3.6e9)) * 3600)
    last = F.least(F.coalesce(stop_hour, hi), hi)
    run = (t.where(first <= last)
            .select("cluster", "service", "cpu_units",
                    F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("hour"))
            .groupBy("cluster", "service", "hour")
            .agg(F.count(F.lit(1)).alias("tasks"), F.sum("cpu_units").cast("bigint").alias("cpu_units")))
    grid = (t.select("cluster", "service").distinct()
             .select("cluster", "service", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))).alias("hour")))
    return grid.join(run, ["cluster", "service", "hour"], "left").select(
        "cluster", "service", "hour", F.coalesce("tasks", F.lit(0)).cast("bigint").alias("tasks"),
        F.coalesce("cpu_units", F.lit(0)).cast("bigint").alias("cpu_units"))


TASK_CAPACITY_HOURLY_SQL = f"""
WITH g AS (SELECT DISTINCT cluster, service FROM tasks),
h AS (SELECT unnest(generate_series(TIMESTAMPTZ '{CAPACITY_FROM}+00', TIMESTAMPTZ '{CAPACITY_TO}+00', INTERVAL 1 hour)) AS hour)
SELECT g.cluster, g.service, h.hour, count(t.task_id) AS tasks, CAST(coalesce(sum(t.cpu_units), 0) AS BIGINT) AS cpu_units
FROM g CROSS JOIN h LEFT JOIN tasks t ON t.cluster = g.cluster AND t.service = g.service
  AND t.started_at <= h.hour AND (t.stopped_at IS NULL OR h.hour < t.stopped_at)
GROUP BY ALL
"""


class QualityGateError(RuntimeError):
    """A promised never-null column holds nulls."""


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """Rows, nulls, distinct values and duplicate rows of every top-level column.

    Distinct values of all columns are counted in one shuffle: each value is
    tagged with its column and rendered as text (structs and arrays as JSON, so
    they compare whole), and distinct (column, value) pairs are counted.
    """
    cols = df.columns
    base = df.agg(F.count(F.lit(1)).alias("rows"),
                  *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(cols)])
    dtypes = dict(df.dtypes)

    def as_text(c):
        if dtypes[c].startswith(("struct", "array", "map")):
            return F.to_json(F.col(c))
        return F.col(c).cast("string")
    pairs = df.select(F.explode(F.array(*[F.struct(F.lit(i).alias("i"), as_text(c).alias("v"))
                                          for i, c in enumerate(cols)])).alias("p"))
    distinct = (pairs.where(F.col("p.v").isNotNull()).select("p.i", "p.v").distinct()
                     .groupBy("i").agg(F.count(F.lit(1)).alias("distinct_values")))
    distinct_rows = df.distinct().agg(F.count(F.lit(1))).scalar()
    names = spark_names(df, cols)
    long = base.select("rows", F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"n_{i}").alias("nulls"))
                                                   for i in range(len(cols))])).alias("n"))
    long = long.select("rows", "n.i", "n.nulls")
    out = long.join(distinct, "i", "left").join(names, "i")
    return out.select(F.lit(name).alias("table_name"), "column_name", "rows", F.col("nulls").cast("bigint"),
                      F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
                      (F.col("rows") - distinct_rows).alias("duplicate_rows"))


def spark_names(df: DataFrame, cols: list[str]) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([(i, c) for i, c in enumerate(cols)], "i INT, column_name STRING")


def table_quality_profile(spark: SparkSession, base_dir: str, enforce: bool = True) -> DataFrame:
    """Column profile of every raw table; fails when a promised never-null column has nulls."""
    profile = None
    for name in RAW_TABLES:
        p = profile_table(table(spark, base_dir, name), name)
        profile = p if profile is None else profile.unionByName(p)
    profile = profile.checkpoint(eager=True)
    if enforce:
        promised = [(t, c) for t, cs in NEVER_NULL.items() for c in cs]
        bad = (profile.where(F.col("nulls") > 0)
                      .where(F.struct("table_name", "column_name").isin(
                          *[F.struct(F.lit(t), F.lit(c)) for t, c in promised]))
                      .select("table_name", "column_name", "nulls").collect())
        if bad:
            raise QualityGateError(f"never-null columns hold nulls: {[tuple(r) for r in bad]}")
    return profile
