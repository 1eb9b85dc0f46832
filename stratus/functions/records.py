"""Parsing of semi-structured records: order events, application log lines,
audit request parameters and cost tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON payload of an order event.  Scalars are read as text so that a number
# sent as a JSON string ("amount": "116000") is still recovered.
ORDER_EVENT_SCHEMA = (
    "event_id STRING, type STRING, order_id STRING, user_id STRING, event_time STRING, "
    "amount STRING, currency STRING, "
    "items ARRAY<STRUCT<product_id: STRING, qty: STRING, unit_price: STRING>>"
)

# ISO-8601 date-time, with or without 'T' and a trailing 'Z'; read as UTC.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$"

# One text log line: 'yyyy-MM-dd HH:mm:ss,SSS LEVEL [name] text'.
TEXT_LINE_PATTERN = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}),(\d{3}) ([A-Za-z]+) \[([^\]]*)\] ?(.*)$"

APP_JSON_SCHEMA = (
    "time STRING, level STRING, service STRING, trace_id STRING, status STRING, "
    "latency_ms STRING, msg STRING"
)

# A stack frame line of a Python trace: '  File "<file>", line <n>, in <function>'.
FRAME_PATTERN = r'^  File "(.*)", line ([0-9]+), in (.*)$'
# Last line of a trace: '<Type>: <text>'.
EXCEPTION_PATTERN = r"^([A-Za-z_][A-Za-z0-9_.]*): (.*)$"


def whole_number(text: Column) -> Column:
    """A JSON number or numeric string as a whole number (null when not numeric)."""
    return text.try_cast("decimal(38,9)").cast("decimal(38,0)").try_cast("bigint")


def iso_timestamp(text: Column) -> Column:
    """ISO-8601 text with or without 'T'/'Z' as a UTC timestamp; null when malformed."""
    return F.when(text.rlike(EVENT_TIME_PATTERN),
                  F.regexp_replace(F.regexp_replace(text, "T", " "), "Z$", "").try_cast("timestamp"))


def parse_order_events(raw: DataFrame) -> DataFrame:
    """Parse order_stream records into typed events, flagging the invalid ones.

    Returns one row per delivered record, with all its columns and with ``valid``
    true when the data is a JSON object with event_id, type, order_id and a
    parseable event_time.
    """
    # from_json accepts some objects that are cut off inside an array; a whole-document parse does not.
    is_object = F.coalesce(F.trim(F.col("data")).startswith("{"), F.lit(False)) & F.try_parse_json("data").isNotNull()
    # The condition stands inside from_json, so that a filter on several fields parses a record once, not once a field.
    parsed = raw.withColumn("_p", F.from_json(F.when(is_object, F.col("data")), ORDER_EVENT_SCHEMA, {"mode": "PERMISSIVE"}))
    items = F.col("_p.items")
    out = parsed.select(
        *raw.columns,
        F.col("_p.event_id").alias("event_id"),
        F.col("_p.type").alias("event_type"),
        F.col("_p.order_id").try_cast("bigint").alias("order_id"),
        F.col("_p.user_id").try_cast("bigint").alias("user_id"),
        iso_timestamp(F.col("_p.event_time")).alias("event_time"),
        whole_number(F.col("_p.amount")).alias("amount"),
        F.upper(F.trim(F.col("_p.currency"))).alias("currency"),
        F.when(items.isNotNull(), F.size(items)).cast("int").alias("n_items"),
        F.transform(items, lambda it: F.struct(
            it["product_id"].alias("product_id"),
            whole_number(it["qty"]).alias("qty"),
            whole_number(it["unit_price"]).alias("unit_price"),
        )).alias("items"),
    )
    valid = (F.col("event_id").isNotNull() & F.col("event_type").isNotNull()
             & F.col("order_id").isNotNull() & F.col("event_time").isNotNull())
    return out.withColumn("valid", F.coalesce(valid, F.lit(False)))


def json_object_ok(text: Column, parsed: Column) -> Column:
    """A line parses as a JSON object: it starts with '{' and from_json succeeded."""
    return F.coalesce(text.startswith("{") & parsed.isNotNull(), F.lit(False))


def parse_app_lines(lines: DataFrame) -> DataFrame:
    """Classify application log lines and extract their fields.

    kind is 'json' for a JSON object, 'bad_json' for a line starting with '{'
    that is not valid JSON, 'text' for a stamped text line and 'continuation'
    for anything else (trace lines that belong to the previous text line).
    """
    msg = F.col("message")
    starts_json = F.coalesce(msg.startswith("{"), F.lit(False))
    # Parsing to a map of raw JSON values keeps the object check independent of
    # which fields are present; failed parses give null in PERMISSIVE mode.
    as_map = F.from_json(msg, "MAP<STRING, STRING>", {"mode": "PERMISSIVE"})
    j = F.from_json(msg, APP_JSON_SCHEMA, {"mode": "PERMISSIVE"})
    text_ok = F.coalesce(msg.rlike(TEXT_LINE_PATTERN), F.lit(False))
    df = lines.withColumn("_m", F.when(starts_json, as_map)).withColumn("_j", F.when(starts_json, j))
    kind = (F.when(starts_json & F.col("_m").isNotNull(), F.lit("json"))
            .when(starts_json, F.lit("bad_json"))
            .when(text_ok, F.lit("text"))
            .otherwise(F.lit("continuation")))
    stamp = F.concat(F.regexp_extract(msg, TEXT_LINE_PATTERN, 1), F.lit("."),
                     F.regexp_extract(msg, TEXT_LINE_PATTERN, 2))
    df = df.withColumn("kind", kind)
    is_json = F.col("kind") == "json"
    is_text = F.col("kind") == "text"
    return df.select(
        *[c for c in lines.columns],
        "kind",
        F.when(is_json, iso_timestamp(F.col("_j.time")))
         .when(is_text, stamp.try_cast("timestamp")).alias("ts"),
        F.upper(F.when(is_json, F.col("_j.level"))
                .when(is_text, F.regexp_extract(msg, TEXT_LINE_PATTERN, 3))).alias("level"),
        F.when(is_json, F.col("_j.trace_id")).alias("trace_id"),
        F.when(is_json, whole_number(F.col("_j.status"))).cast("int").alias("status"),
        F.when(is_json, F.col("_j.latency_ms").try_cast("double")).alias("latency_ms"),
        F.when(is_json, F.col("_j.msg"))
         .when(is_text, F.regexp_extract(msg, TEXT_LINE_PATTERN, 5)).alias("msg"),
    )


def first_tag(tags: Column, key: str) -> Column:
    """Value of the first tag, in list order, whose key trimmed and lower-cased is ``key``."""
    hits = F.filter(tags, lambda t: F.lower(F.trim(t["key"])) == F.lit(key))
    return F.when(F.size(hits) > 0, F.element_at(hits, 1)["value"])
