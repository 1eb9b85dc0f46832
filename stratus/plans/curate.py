"""Curation of the raw load balancer log into a typed, deduplicated table
partitioned by day, with malformed requests set aside, one-day backfills and
an e-mail-masked copy for sharing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions import web
from stratus.plans.base import REQUESTS_SQL, SERVICE_SQL, table
from stratus.plans.landing import published, stage_source
from stratus.sources.lake import Lake
from stratus.sources.sinks import job_folder

def curate_requests(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(curated rows, malformed rows) of raw load balancer records, one per trace_id."""
    d = raw.distinct()  # rows with equal trace_id are exact copies
    return d.where(~web.is_malformed()).select(*web.request_columns()), d.where(web.is_malformed())


def access_log_curate(spark: SparkSession, base_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Write the curated request table by day (malformed rows to quarantine) and read it back."""
    lake = Lake(spark, lake_dir or job_folder(spark, "access_log_curate"))
    lake.publish(published("access_log", stage_source(lake, table(spark, base_dir, "access_log"), "access_log")))
    return lake.read("requests")


_URL = web.URL_PATTERN
ACCESS_LOG_CURATE_SQL = f"""
SELECT trace_id, ts, CAST(ts AS DATE) AS day, client_ip, {SERVICE_SQL} AS service,
  CASE WHEN regexp_matches(url, '{_URL}') THEN lower(regexp_extract(url, '{_URL}', 2)) END AS host,
  CASE WHEN regexp_matches(url, '{_URL}') THEN regexp_extract(url, '{_URL}', 4) END AS path,
  CASE WHEN regexp_matches(url, '{_URL}') AND regexp_extract(url, '{_URL}', 5) <> '' THEN regexp_extract(url, '{_URL}', 6) END AS query,
  method, status, target_status,
  CASE WHEN target_time >= 0 THEN request_time + target_time + response_time END AS latency_s, sent_bytes
FROM {REQUESTS_SQL} WHERE url <> '-' AND method <> '-'
"""

BACKFILL_DAY = "2026-03-05"


def backfill_day(lake: Lake, raw: DataFrame, day: str) -> None:
    """Recompute one day of the curated table; its old rows stay until the new ones replace them."""
    staged = stage_source(lake, raw.where(F.to_date("ts") == F.lit(day).cast("date")), "access_log")
    old, new = lake.tables(), published("access_log", staged)
    day_parts = {f"kept=true/day={day}", f"kept=false/day={day}"}
    lake.publish({name: old[name].swapped(day_parts, new[name]) for name in new})
    lake.drop_replaced()


def access_log_backfill_day(spark: SparkSession, base_dir: str, day: str = BACKFILL_DAY,
                            lake_dir: str | None = None) -> DataFrame:
    """Write all days, re-run one day twice, and summarise the table as read back."""
    lake = Lake(spark, lake_dir or job_folder(spark, "access_log_backfill"))
    raw = table(spark, base_dir, "access_log")
    lake.publish(published("access_log", stage_source(lake, raw, "access_log")))
    backfill_day(lake, raw, day)
    backfill_day(lake, raw, day)
    return lake.read("requests").groupBy("day").agg(F.count(F.lit(1)).alias("n_rows"),
                                                    F.count_if(F.col("status") >= 500).alias("n_errors"))


ACCESS_LOG_BACKFILL_DAY_SQL = f"""
SELECT CAST(ts AS DATE) AS day, count(*) AS n_rows, count(*) FILTER (WHERE status >= 500) AS n_errors
FROM {REQUESTS_SQL} WHERE url <> '-' AND method <> '-' GROUP BY ALL
"""


def access_log_pii_mask(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the request table with e-mail addresses in URLs masked; return masked URLs per request."""
    path = f"{out_dir or job_folder(spark, 'access_log_masked')}/access_log_masked"
    raw = table(spark, base_dir, "access_log").distinct()  # equal trace_id rows are copies
    masked = raw.withColumn("n_masked", web.count_emails("url")).withColumn("url", web.mask_emails("url"))
    masked.write.parquet(path)
    back = spark.read.parquet(path)
    return back.select("trace_id", F.col("url").alias("masked_url"), "n_masked")


_EMAIL = web.EMAIL_PATTERN
ACCESS_LOG_PII_MASK_SQL = f"""
SELECT trace_id, regexp_replace(url, '{_EMAIL}', '<email>', 'g') AS masked_url,
  CAST(len(regexp_extract_all(url, '{_EMAIL}')) AS INTEGER) AS n_masked
FROM {REQUESTS_SQL}
"""
