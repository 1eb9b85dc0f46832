"""Shared inputs of the reports: the deduplicated request table and its fields,
plus the matching SQL fragments used by the reference queries in tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions import web
from stratus.operators.dedup import distinct_by
from stratus.session import configure
from stratus.sources.tables import load_table


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    configure(spark)
    return load_table(spark, base_dir, name)


def requests(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    """Distinct requests of the load balancer log with the listed columns.

    Repeated deliveries share a trace_id and are exact copies, so one row per
    trace_id is kept.  Only the listed columns are scanned and shuffled.
    """
    return distinct_by(table(spark, base_dir, "access_log"), "trace_id", list(cols))


def with_request_fields(df: DataFrame) -> DataFrame:
    """Add day, service and path to a request frame that has ts, target_group and url."""
    out = df
    if "ts" in df.columns:
        out = out.withColumn("day", F.to_date("ts"))
    if "target_group" in df.columns:
        out = out.withColumn("service", web.service_of("target_group"))
    if "url" in df.columns:
        out = out.withColumn("path", web.url_path("url"))
    return out


# SQL fragments (DuckDB dialect) for the reference queries.
SERVICE_SQL = ("CASE WHEN starts_with(target_group, 'tg-') THEN substr(target_group, 4) "
               "ELSE target_group END")
URL_RE_SQL = web.URL_PATTERN
PATH_SQL = f"CASE WHEN regexp_matches(url, '{URL_RE_SQL}') THEN regexp_extract(url, '{URL_RE_SQL}', 4) END"
DAY_SQL = "CAST(ts AS DATE)"
REQUESTS_SQL = "(SELECT DISTINCT * FROM access_log)"
