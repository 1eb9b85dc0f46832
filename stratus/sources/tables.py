"""Declared schemas of the raw tables and a loader that reads them lazily.

Reading with a declared schema (instead of inferring it) keeps every job's
types stable, lets Parquet prune columns and push filters into the scan, and
fails fast when a delivery changes shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

IMAGE = (
    "STRUCT<name: STRING, category: STRING, price: BIGINT, stock: BIGINT, "
    "tags: ARRAY<STRING>, updated_by: STRING>"
)

# Spark DDL of each raw table, as delivered.
SCHEMAS = {
    "access_log": (
        "trace_id STRING, ts TIMESTAMP, lb_name STRING, client_ip STRING, client_port INT, "
        "target_ip STRING, target_port INT, request_time DOUBLE, target_time DOUBLE, "
        "response_time DOUBLE, status INT, target_status INT, received_bytes BIGINT, "
        "sent_bytes BIGINT, method STRING, url STRING, protocol STRING, user_agent STRING, "
        "target_group STRING"
    ),
    "app_log": (
        "event_id STRING, log_group STRING, log_stream STRING, event_ts TIMESTAMP, "
        "ingest_ts TIMESTAMP, message STRING"
    ),
    "order_stream": (
        "sequence_number STRING, shard_id STRING, partition_key STRING, arrival_ts TIMESTAMP, "
        "data STRING"
    ),
    "catalog_changes": (
        f"event_id STRING, seq BIGINT, event_name STRING, change_ts TIMESTAMP, product_id STRING, "
        f"old_image {IMAGE}, new_image {IMAGE}"
    ),
    "flow_logs": (
        "version INT, account_id STRING, interface_id STRING, srcaddr STRING, dstaddr STRING, "
        "srcport INT, dstport INT, protocol INT, packets BIGINT, bytes BIGINT, "
        "start_ts TIMESTAMP, end_ts TIMESTAMP, action STRING, log_status STRING"
    ),
    "audit_events": (
        "event_id STRING, event_time TIMESTAMP, event_source STRING, event_name STRING, "
        "region STRING, source_ip STRING, user_agent STRING, "
        "identity STRUCT<type: STRING, principal_id: STRING, user_name: STRING, "
        "account_id: STRING, mfa_used: BOOLEAN>, error_code STRING, read_only BOOLEAN, "
        "request_params STRING, resources ARRAY<STRUCT<arn: STRING, rtype: STRING>>"
    ),
    "metric_points": (
        "resource_id STRING, namespace STRING, metric STRING, ts TIMESTAMP, value DOUBLE, "
        "unit STRING, received_ts TIMESTAMP"
    ),
    "tasks": (
        "task_id STRING, cluster STRING, service STRING, image_tag STRING, private_ip STRING, "
        "az STRING, cpu_units INT, memory_mb INT, started_at TIMESTAMP, stopped_at TIMESTAMP, "
        "stop_reason STRING"
    ),
    "usage_costs": (
        "line_item_id STRING, line_item_type STRING, usage_start TIMESTAMP, usage_end TIMESTAMP, "
        "account_id STRING, product_code STRING, usage_type STRING, operation STRING, "
        "resource_id STRING, usage_amount DOUBLE, unblended_rate DOUBLE, "
        "unblended_cost DECIMAL(18,8), currency STRING, "
        "tags ARRAY<STRUCT<key: STRING, value: STRING>>"
    ),
    "ip_ranges": (
        "range_id BIGINT, cidr STRING, ip_from BIGINT, ip_to BIGINT, country STRING, asn BIGINT, "
        "org STRING, is_hosting BOOLEAN"
    ),
    "bot_labels": "client_ip STRING, is_bot INT, source STRING, labeled_at TIMESTAMP",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "benchmark": "item_id BIGINT, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}

# Columns each table promises never to hold nulls; a quality gate checks them.
NEVER_NULL = {
    "access_log": [
        "client_ip", "client_port", "lb_name", "method", "protocol", "received_bytes",
        "request_time", "response_time", "sent_bytes", "status", "target_time", "trace_id",
        "ts", "url", "user_agent",
    ],
    "app_log": ["event_id", "event_ts", "ingest_ts", "log_group", "log_stream", "message"],
    "order_stream": ["arrival_ts", "data", "partition_key", "sequence_number", "shard_id"],
    "catalog_changes": ["change_ts", "event_id", "event_name", "product_id", "seq"],
    "flow_logs": ["account_id", "end_ts", "interface_id", "log_status", "start_ts", "version"],
    "audit_events": [
        "event_id", "event_name", "event_source", "event_time", "identity", "region",
        "source_ip", "user_agent",
    ],
    "metric_points": ["metric", "namespace", "received_ts", "resource_id", "ts", "unit"],
    "tasks": [
        "az", "cluster", "cpu_units", "image_tag", "memory_mb", "private_ip", "service",
        "started_at", "task_id",
    ],
    "usage_costs": [
        "account_id", "currency", "line_item_id", "line_item_type", "operation", "product_code",
        "unblended_cost", "usage_amount", "usage_end", "usage_start", "usage_type",
    ],
    "ip_ranges": ["asn", "cidr", "ip_from", "ip_to", "is_hosting", "range_id"],
    "bot_labels": ["client_ip", "is_bot", "labeled_at", "source"],
}

# The raw operational tables, in landing order.
RAW_TABLES = [
    "access_log", "app_log", "order_stream", "catalog_changes", "flow_logs", "audit_events",
    "metric_points", "tasks", "usage_costs", "ip_ranges", "bot_labels",
]


def schema_of(name: str) -> T.StructType:
    """The declared schema of a raw table as a StructType."""
    return T._parse_datatype_string(SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazy Parquet scan of one table with its declared schema.

    Nothing is read until an action runs; Catalyst prunes unused columns and
    pushes filters into the scan.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
