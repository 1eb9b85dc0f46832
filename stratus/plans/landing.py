"""Landing of the raw operational tables, with every delivered row accounted for.

Each source is read and deduplicated once and written once: usable rows with their
typed columns, and all others set aside as JSON beside them.  Every written row
says how many delivered rows (``delivered``) and how many different ones
(``versions``) it stands for.  A source balances when the delivered rows of
everything written add up to the rows of the source.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.records import first_tag, parse_app_lines, parse_order_events
from stratus.functions.web import is_malformed, request_columns
from stratus.plans.applog import RECORD_COLUMNS
from stratus.plans.audit import flat_audit_columns
from stratus.plans.metrics import SERIES
from stratus.plans.network import FLOW_COLUMNS
from stratus.plans.orders import EVENT_FIELDS
from stratus.sources.files import JSON_OPTIONS
from stratus.sources.lake import Lake, Table
from stratus.sources.tables import schema_of

COUNTED = ["delivered", "versions"]


def as_record(source: str) -> Column:
    """A source row as JSON that gives back every value, with times to the microsecond."""
    return F.to_json(F.struct(*schema_of(source).names), {"timestampFormat": JSON_OPTIONS["timestampFormat"]})


def marked(rows: DataFrame, source: str, kept: Column, *columns: Column | str) -> DataFrame:
    """The given columns of usable rows; of the others only the source row, as JSON."""
    return rows.select(*columns, kept.alias("kept"), F.when(~kept, as_record(source)).alias("record"),
                       "delivered", F.lit(1).cast("long").alias("versions"))


def merged(rows: DataFrame, source: str, kept: Column, keys: dict[str, Column], *values: Column) -> DataFrame:
    """One row for each key of the usable rows and for each other row."""
    record = F.when(~kept, as_record(source))
    groups = rows.groupBy(*[F.when(kept, key).alias(name) for name, key in keys.items()], record.alias("record"))
    totals = groups.agg(*values, F.sum("delivered").alias("delivered"), F.count(F.lit(1)).alias("versions"))
    return totals.withColumn("kept", F.col("record").isNull())


def requests(rows: DataFrame) -> DataFrame:
    return marked(rows, "access_log", ~is_malformed(), *request_columns())


def app_records(rows: DataFrame) -> DataFrame:
    lines = parse_app_lines(rows).withColumn("service", F.regexp_replace("log_group", "^/shop/", ""))
    return marked(lines, "app_log", F.col("kind").isin("json", "text"), *RECORD_COLUMNS, F.to_date("ts").alias("day"))


def order_events(rows: DataFrame) -> DataFrame:
    first = F.min(F.struct("arrival_ts", "sequence_number", *EVENT_FIELDS)).alias("first")
    events = merged(parse_order_events(rows), "order_stream", F.col("valid"), {"event_id": F.col("event_id")}, first)
    return events.select("event_id", *[f"first.{c}" for c in EVENT_FIELDS], F.col("first.arrival_ts").alias("first_arrival"),
                         F.to_date("first.event_time").alias("event_date"), "kept", "record", *COUNTED)


def flows(rows: DataFrame) -> DataFrame:
    return marked(rows, "flow_logs", F.col("log_status") == "OK", *FLOW_COLUMNS, F.to_date("start_ts").alias("day"))


def audit_events(rows: DataFrame) -> DataFrame:
    return marked(rows, "audit_events", F.lit(True), *flat_audit_columns(), F.to_date("event_time").alias("day"))


def metric_values(rows: DataFrame) -> DataFrame:
    latest = F.max(F.struct("received_ts", "value", "unit")).alias("latest")
    versions = F.count_distinct("value", "received_ts").cast("int").alias("n_versions")
    points = merged(rows, "metric_points", F.col("value").isNotNull(), {c: F.col(c) for c in SERIES}, latest, versions)
    return points.select(*SERIES, "latest.value", "latest.unit", "n_versions", F.to_date("ts").alias("day"), "kept", "record", *COUNTED)


def cost_items(rows: DataFrame) -> DataFrame:
    return marked(rows, "usage_costs", F.lit(True), "line_item_id", "line_item_type", F.to_date("usage_start").alias("usage_day"),
                  "account_id", "product_code", "usage_type", "resource_id", "usage_amount", F.col("unblended_cost").alias("cost"),
                  first_tag(F.col("tags"), "service").alias("service_tag"), first_tag(F.col("tags"), "env").alias("env_tag"),
                  F.date_format("usage_start", "yyyy-MM").alias("usage_month"))


class Landing(NamedTuple):
    """Where a source lands, how its rows are made, and the columns that partition them."""

    table: str
    rows: Callable[[DataFrame], DataFrame]
    by: list[str]


LANDINGS = {
    "access_log": Landing("requests", requests, ["day"]),
    "app_log": Landing("app_records", app_records, ["service", "day"]),
    "order_stream": Landing("order_events", order_events, ["event_date"]),
    "flow_logs": Landing("flows", flows, ["day"]),
    "audit_events": Landing("audit_events", audit_events, ["day", "event_source"]),
    "metric_points": Landing("metric_values", metric_values, ["day"]),
    "usage_costs": Landing("cost_items", cost_items, ["usage_month"]),
}


def stage_source(lake: Lake, raw: DataFrame, source: str) -> Table:
    """Write what a source's rows become, usable ones below ``kept=true``; nothing is published."""
    landing = LANDINGS[source]
    distinct = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("delivered"))
    return lake.stage(landing.table, landing.rows(distinct), ["kept", *landing.by])


def published(source: str, staged: Table) -> dict[str, Table]:
    """The landed table and the rows set aside, as two tables of the lake."""
    columns = [f["name"] for f in staged.schema["fields"] if f["name"] not in ("kept", "record", *COUNTED)]
    name = LANDINGS[source].table
    return {name: staged.only("kept=true", columns), f"{name}_set_aside": staged.only("kept=false", ["record", "delivered", *LANDINGS[source].by])}


def accounts(lake: Lake, source: str, staged: Table, rows_read: int) -> DataFrame:
    """How the rows of a source divide, as read back from what was written."""
    kept, back = F.col("kept"), lake.read(staged)
    total = back.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTED], F.count_if(kept).alias("written"),
                     F.count_if(~kept).alias("set_aside"))
    return total.select(
        F.lit(source).alias("source_table"), F.lit(rows_read).cast("long").alias("rows_read"),
        (F.col("delivered") - F.col("versions")).alias("repeats"), "set_aside",
        (F.col("versions") - F.col("set_aside") - F.col("written")).alias("merged"), "written")


def load_lake(lake: Lake, sources: dict[str, DataFrame]) -> DataFrame:
    """Land all sources and publish them together, or nothing if one does not balance.

    Returns one row of counts per source.  Loading the same sources again gives
    the same tables.
    """
    changes: dict[str, Table] = {}
    rows = []
    for source, raw in sources.items():
        staged = stage_source(lake, raw, source)
        counts = accounts(lake, source, staged, raw.count()).first()
        rows.append(counts)
        changes |= published(source, staged)
    lost = [r.source_table for r in rows if r.rows_read != r.repeats + r.set_aside + r.merged + r.written]
    if lost:
        lake.drop_replaced()
        raise RuntimeError(f"nothing was published, as rows are missing or doubled in {', '.join(lost)}")
    lake.publish(changes)
    lake.drop_replaced()
    return lake.spark.createDataFrame(rows, "source_table string, rows_read long, repeats long, set_aside long, merged long, written long")
