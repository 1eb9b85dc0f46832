"""Jobs that load and look after the lake of landed tables: the nightly load,
merging of small files, erasure of users and the order star schema."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.records import parse_order_events
from stratus.operators.dedup import distinct_by
from stratus.plans.applog import APP_LOG_INGEST_SQL
from stratus.plans.audit import AUDIT_LOG_INGEST_SQL
from stratus.plans.base import table
from stratus.plans.catalog import CATALOG_HISTORY_SQL, CHANGES_SQL, catalog_history
from stratus.plans.costs import COST_REPORT_INGEST_SQL
from stratus.plans.curate import ACCESS_LOG_CURATE_SQL
from stratus.plans.landing import LANDINGS, load_lake, published, stage_source
from stratus.plans.metrics import CURRENT_POINTS_SQL
from stratus.plans.network import FLOW_LOG_INGEST_SQL
from stratus.plans.orders import EVENT_FIELDS, ORDER_EVENTS_SQL, dedupe_events
from stratus.sources.lake import Lake, Table
from stratus.sources.sinks import job_folder
from stratus.sources.tables import SCHEMAS


def nightly_lake_load(spark: SparkSession, base_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Land the seven operational tables in one run and account for every row read."""
    lake = Lake(spark, lake_dir or job_folder(spark, "lake"))
    return load_lake(lake, {source: table(spark, base_dir, source) for source in LANDINGS})


def _accounts_sql(source: str, set_aside: str, landed: str) -> str:
    return f"""
SELECT '{source}' AS source_table, (SELECT count(*) FROM {source}) AS rows_read,
  (SELECT count(*) FROM {source}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {source})) AS repeats,
  {set_aside} AS set_aside,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {source})) - {set_aside} - (SELECT count(*) FROM ({landed})) AS merged,
  (SELECT count(*) FROM ({landed})) AS written"""


def _distinct_sql(source: str, condition: str) -> str:
    return f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {source} WHERE {condition}))"


_ORDERS = f"SELECT * FROM {ORDER_EVENTS_SQL}"
_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$"
_BAD_ORDER = f"""NOT coalesce(starts_with(trim(data), '{{') AND json_type(try(json(data))) = 'OBJECT'
  AND try(json(data)) ->> '$.event_id' IS NOT NULL AND try(json(data)) ->> '$.type' IS NOT NULL
  AND TRY_CAST(try(json(data)) ->> '$.order_id' AS BIGINT) IS NOT NULL
  AND regexp_matches(try(json(data)) ->> '$.event_time', '{_TIME}'), false)"""
NIGHTLY_LAKE_LOAD_SQL = "\nUNION ALL".join([
    _accounts_sql("access_log", _distinct_sql("access_log", "url = '-' OR method = '-'"), ACCESS_LOG_CURATE_SQL),
    _accounts_sql("app_log", f"(SELECT count(*) FROM (SELECT DISTINCT * FROM app_log) WHERE event_id NOT IN (SELECT event_id FROM ({APP_LOG_INGEST_SQL})))",
                  APP_LOG_INGEST_SQL),
    _accounts_sql("order_stream", _distinct_sql("order_stream", _BAD_ORDER), _ORDERS),
    _accounts_sql("flow_logs", _distinct_sql("flow_logs", "log_status <> 'OK'"), FLOW_LOG_INGEST_SQL),
    _accounts_sql("audit_events", "0", AUDIT_LOG_INGEST_SQL),
    _accounts_sql("metric_points", _distinct_sql("metric_points", "value IS NULL"), CURRENT_POINTS_SQL),
    _accounts_sql("usage_costs", "0", COST_REPORT_INGEST_SQL),
])


# ---------------------------------------------------------------- small files

TARGET_BYTES = 128 << 20


def is_compact(sizes: list[int], target: int) -> bool:
    """No file is over twice the target and at most one is smaller than a third of it."""
    return max(sizes) <= 2 * target and sum(3 * size < target for size in sizes) <= 1


def day_of(part: str) -> str:
    """The value of the last partition column in a partition's path."""
    return part.rsplit("=", 1)[1]


def fingerprint(rows: DataFrame, by: str) -> dict:
    """Count and order-free checksum of the rows of each partition."""
    check = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("check")
    return {r[by]: (r.n, r.check) for r in rows.groupBy(by).agg(F.count(F.lit(1)).alias("n"), check).collect()}


def compact(lake: Lake, name: str, by: str, target: int = TARGET_BYTES) -> None:
    """Merge the small files of a table into files near the target size.

    Partitions that are compact keep their files.  The others are written anew,
    each file by one task, and take the old files' place in one step once their
    rows are proven to be the same.
    """
    table_ = lake.tables()[name]
    sizes = {part: found for part, found in lake.file_sizes(table_).items() if found and not is_compact(found, target)}
    if not sizes:
        return
    # Merged files shrink, so a size just over the target still makes one file.
    files = {part: max(1, int(sum(found) / target + 1 / 3)) for part, found in sizes.items()}
    first, numbers = 0, []
    for part, count in files.items():
        numbers += [F.lit(day_of(part)), F.struct(F.lit(first).alias("first"), F.lit(count).alias("count"))]
        first += count
    own = F.element_at(F.create_map(*numbers), F.col(by).cast("string"))
    old = lake.read(table_._replace(parts={part: table_.parts[part] for part in files}))
    constants = dict(level.split("=") for level in next(iter(files)).split("/")[:-1])
    spread = old.repartitionById(first, (own["first"] + F.pmod(F.xxhash64(*old.columns), own["count"])).cast("int"))
    new = lake.stage(table_.base, spread.withColumns({c: F.lit(v) for c, v in constants.items()}), [*constants, by], gather=False)
    if fingerprint(old, by) != fingerprint(lake.read(new._replace(schema=table_.schema)), by):
        raise RuntimeError(f"merged files of {name} hold other rows than before; the table was left as it was")
    lake.publish({name: table_.swapped(set(files), new)})
    lake.drop_replaced()


def append_delivery(lake: Lake, source: str, raw: DataFrame) -> None:
    """Add a delivery's rows to the landed tables of a source, as files of its own."""
    old, new = lake.tables(), published(source, stage_source(lake, raw, source))
    lake.publish({name: old[name].plus(more) if name in old else more for name, more in new.items()})


def compact_request_table(spark: SparkSession, base_dir: str, target: int = TARGET_BYTES, deliveries: int = 4,
                          lake_dir: str | None = None) -> DataFrame:
    """Land the request table in several deliveries and merge each day's small files.

    A delivery holds every fourth hour of all days.  Returns the rows of each day
    and its number of files before and after.
    """
    lake = Lake(spark, lake_dir or job_folder(spark, "compaction"))
    raw = table(spark, base_dir, "access_log")
    for number in range(deliveries):
        append_delivery(lake, "access_log", raw.where(F.hour("ts") % deliveries == number))
    before = lake.file_sizes(lake.tables()["requests"])
    compact(lake, "requests", "day", target)
    after = lake.file_sizes(lake.tables()["requests"])
    files = spark.createDataFrame([(day_of(part), len(before[part]), len(found)) for part, found in after.items()],
                                  "day string, files_before long, files_after long")
    days = lake.read("requests").groupBy("day").agg(F.count(F.lit(1)).alias("n_rows"))
    return days.join(files.withColumn("day", F.to_date("day")), "day").select("day", "n_rows", "files_before", "files_after")


# ---------------------------------------------------------------- erasure

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def without_rows(lake: Lake, name: str, by: str, mark: Callable[[DataFrame], DataFrame]) -> Table:
    """The table without the rows that ``mark`` gives a true column ``doomed``.

    Only partitions with such rows are written anew.
    """
    old = lake.tables()[name]
    days = mark(lake.read(old)).where("doomed").select(by).distinct().collect()
    gone = {NO_VALUE if r[0] is None else str(r[0]) for r in days}
    parts = {part for part in old.parts if day_of(part) in gone}
    if not parts:
        return old
    rows = lake.read(old._replace(parts={part: old.parts[part] for part in parts}))
    constants = dict(level.split("=") for level in next(iter(parts)).split("/")[:-1])
    stays = mark(rows).where("doomed IS NOT TRUE").select(*rows.columns, *[F.lit(v).alias(c) for c, v in constants.items()])
    return old.swapped(parts, lake.stage(old.base, stays, [*constants, by]))


def erase_users(lake: Lake, user_ids: tuple[int, ...]) -> None:
    """Erase everything that the landed orders and requests hold about some users.

    All orders with an event of a listed user go, with their records among the
    rejected ones, and the requests for a listed user's page.  The tables change
    together.  Files that this run wrote are deleted once replaced; those of
    earlier runs must be removed by the storage's own clean-up.
    """
    named = F.coalesce(F.col("user_id").isin(*user_ids), F.lit(False))
    orders = lake.read("order_events").where(named).select("order_id").distinct().withColumn("listed", F.lit(True))

    def mark_events(events: DataFrame) -> DataFrame:
        return events.join(orders, "order_id", "left").withColumn("doomed", F.col("listed"))

    def mark_rejected(rows: DataFrame) -> DataFrame:
        given = rows.select("*", F.from_json("record", SCHEMAS["order_stream"]).alias("given")).select("given.*", *rows.columns)
        keys = orders.select(F.col("order_id").cast("string").alias("partition_key"), "listed")
        return parse_order_events(given).join(keys, "partition_key", "left").withColumn("doomed", named | F.col("listed").isNotNull())

    def mark_requests(requests: DataFrame) -> DataFrame:
        return requests.withColumn("doomed", F.col("path").isin(*[f"/v1/user/{user}" for user in user_ids]))

    lake.publish({
        "order_events": without_rows(lake, "order_events", "event_date", mark_events),
        "order_events_set_aside": without_rows(lake, "order_events_set_aside", "event_date", mark_rejected),
        "requests": without_rows(lake, "requests", "day", mark_requests),
    })
    lake.drop_replaced()


def user_data_erasure(spark: SparkSession, base_dir: str, user_ids: tuple[int, ...] = (2, 3), lake_dir: str | None = None) -> DataFrame:
    """Land orders and requests, erase some users from them, and count each day's rows before and after."""
    lake = Lake(spark, lake_dir or job_folder(spark, "erasure"))
    for source in ("order_stream", "access_log"):
        lake.publish(published(source, stage_source(lake, table(spark, base_dir, source), source)))

    def counts() -> dict:
        sets = {"orders": ("order_events", "event_date"), "requests": ("requests", "day")}
        return {(name, r[0]): r[1] for name, (table_, by) in sets.items() for r in lake.read(table_).groupBy(by).count().collect()}

    before = counts()
    erase_users(lake, user_ids)
    after = counts()
    return spark.createDataFrame([(*key, rows, after.get(key, 0)) for key, rows in before.items()],
                                 "dataset string, day date, rows_before long, rows_after long")


USER_DATA_ERASURE_SQL = f"""
WITH e AS (SELECT order_id, CAST(event_time AS DATE) AS day, order_id IN (SELECT order_id FROM {ORDER_EVENTS_SQL} WHERE user_id IN (2, 3)) AS gone
           FROM {ORDER_EVENTS_SQL}),
r AS (SELECT day, path IN ('/v1/user/2', '/v1/user/3') AS gone FROM ({ACCESS_LOG_CURATE_SQL}))
SELECT 'orders' AS dataset, day, count(*) AS rows_before, count(*) FILTER (WHERE NOT gone) AS rows_after FROM e GROUP BY ALL
UNION ALL SELECT 'requests', day, count(*), count(*) FILTER (WHERE gone IS NOT TRUE) FROM r GROUP BY ALL
"""


# ---------------------------------------------------------------- replay of rejected orders

def replay_rejected_orders(lake: Lake) -> None:
    """Recover rejected order records that only lack a usable event time.

    The first such record of an event that the order table does not hold enters it
    with its arrival as event time; further ones are duplicates.  Both leave the
    rejected records.  What became of each record is kept in ``order_replay``.  The
    three tables change together, so a failed replay changes nothing, and another
    replay finds nothing more to recover.
    """
    old = lake.tables()
    given = lake.read("order_events_set_aside").select(F.from_json("record", SCHEMAS["order_stream"]).alias("given"))
    readable = F.col("event_id").isNotNull() & F.col("event_type").isNotNull() & F.col("order_id").isNotNull()
    rejected = parse_order_events(given.select("given.*")).withColumns({"event_time": F.col("arrival_ts"), "readable": readable})
    values = [c for c in EVENT_FIELDS if c != "event_time"]
    firsts = rejected.where("readable").groupBy("event_id").agg(F.min(F.struct("arrival_ts", "sequence_number")).alias("first"))
    new = firsts.join(lake.read("order_events").select("event_id"), "event_id", "left_anti").select(
        F.col("first.sequence_number").alias("sequence_number"), F.lit(True).alias("new"))
    outcome = F.when(~F.col("readable"), "unreadable").when(F.col("new"), "recovered").otherwise("duplicate")
    judged = rejected.join(new, "sequence_number", "left").withColumn("outcome", outcome)
    replay = lake.stage("order_replay", judged.select(
        "sequence_number", F.when(F.col("readable"), F.col("event_id")).alias("event_id"),
        F.when(F.col("new"), F.col("event_time")).alias("event_time"), *values, "outcome"), ["outcome"])

    def mark(rows: DataFrame) -> DataFrame:
        done = lake.read(replay).where("outcome <> 'unreadable'").select("sequence_number", F.lit(True).alias("doomed"))
        number = F.get_json_object("record", "$.sequence_number")
        return rows.withColumn("sequence_number", number).join(done, "sequence_number", "left")

    recovered = lake.read(replay).where("outcome = 'recovered'").select(
        "event_id", *EVENT_FIELDS, F.col("event_time").alias("first_arrival"), F.to_date("event_time").alias("event_date"), F.lit(True).alias("kept"))
    events = lake.stage(old["order_events"].base, recovered, ["kept", "event_date"])
    lake.publish({
        "order_events": old["order_events"].plus(events),
        "order_events_set_aside": without_rows(lake, "order_events_set_aside", "event_date", mark),
        "order_replay": replay,
    })
    lake.drop_replaced()


def order_quarantine_replay(spark: SparkSession, base_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Land the order stream, replay its rejected records and tell what became of each."""
    lake = Lake(spark, lake_dir or job_folder(spark, "order_replay"))
    lake.publish(published("order_stream", stage_source(lake, table(spark, base_dir, "order_stream"), "order_stream")))
    replay_rejected_orders(lake)
    return lake.read("order_replay").select("sequence_number", "outcome", "event_id", "event_time")


ORDER_QUARANTINE_REPLAY_SQL = f"""
WITH r AS (SELECT DISTINCT sequence_number, arrival_ts, CASE WHEN starts_with(trim(data), '{{') THEN try(json(data)) END AS j
           FROM order_stream WHERE {_BAD_ORDER}),
k AS (SELECT *, j ->> '$.event_id' AS event_id, coalesce(json_type(j) = 'OBJECT' AND j ->> '$.event_id' IS NOT NULL AND j ->> '$.type' IS NOT NULL
        AND TRY_CAST(j ->> '$.order_id' AS BIGINT) IS NOT NULL, false) AS readable FROM r),
n AS (SELECT *, row_number() OVER (PARTITION BY readable, event_id ORDER BY arrival_ts, sequence_number) AS n FROM k),
o AS (SELECT *, CASE WHEN NOT readable THEN 'unreadable' WHEN n > 1 OR event_id IN (SELECT event_id FROM {ORDER_EVENTS_SQL}) THEN 'duplicate'
        ELSE 'recovered' END AS outcome FROM n)
SELECT sequence_number, outcome, CASE WHEN readable THEN event_id END AS event_id, CASE WHEN outcome = 'recovered' THEN arrival_ts END AS event_time FROM o
"""


# ---------------------------------------------------------------- order star schema

VERSION_FIELDS = ["name", "category", "price"]


def product_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every product with the time it was valid.

    Products that existed before their first change have a version 0, taken from
    that change's old image, without a start.
    """
    changes = distinct_by(table(spark, base_dir, "catalog_changes"), "event_id", ["seq", "change_ts", "product_id", "old_image"])
    first = changes.groupBy("product_id").agg(F.min(F.struct("seq", "change_ts", "old_image")).alias("first"))
    earlier = first.where(F.col("first.old_image").isNotNull()).select(
        "product_id", F.lit(0).alias("version"), F.lit(None).cast("timestamp").alias("valid_from"),
        F.col("first.change_ts").alias("valid_to"), *[f"first.old_image.{c}" for c in VERSION_FIELDS])
    return catalog_history(spark, base_dir).select(*earlier.columns).unionByName(earlier)


def order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row for each element of the items of every order created."""
    events = dedupe_events(parse_order_events(table(spark, base_dir, "order_stream")), ["event_type", "order_id", "user_id", "event_time", "items"])
    lines = events.where(F.col("event_type") == "ORDER_CREATED").select(
        "event_id", "order_id", "user_id", "event_time", F.posexplode("items").alias("at", "item"))
    return lines.select("event_id", (F.col("at") + 1).alias("line_no"), "order_id", "user_id", "event_time", "item.*")


def order_fact_load(spark: SparkSession, base_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Write ordered items as facts and product versions as their dimension.

    Each item refers to the version that was valid when the order was placed, the
    highest if there are several; an item without one stays.  Both tables are
    published together, after a check that every version in the facts exists.
    """
    lake = Lake(spark, lake_dir or job_folder(spark, "order_facts"))
    versions = lake.stage("product_versions", product_versions(spark, base_dir).withColumn("current", F.isnull("valid_to")), ["current"])
    v = lake.read(versions).withColumnRenamed("price", "list_price").withColumnRenamed("product_id", "versioned")
    items = order_items(spark, base_dir)
    valid = ((F.col("product_id") == F.col("versioned")) & F.coalesce(F.col("valid_from") <= F.col("event_time"), F.lit(True))
             & F.coalesce(F.col("event_time") < F.col("valid_to"), F.lit(True)))
    best = F.max(F.when(F.col("version").isNotNull(), F.struct("version", "name", "category", "list_price"))).alias("best")
    facts = items.join(v, valid, "left").groupBy(*items.columns).agg(best).select(
        "event_id", "line_no", "order_id", "user_id", F.to_date("event_time").alias("order_day"), "product_id", "best.version",
        "best.name", "best.category", "qty", "unit_price", "best.list_price")
    staged = lake.stage("order_items", facts, ["order_day"])
    unknown = lake.read(staged).where("version IS NOT NULL").join(lake.read(versions), ["product_id", "version"], "left_anti").count()
    if unknown:
        raise RuntimeError(f"{unknown} ordered items refer to product versions that do not exist; nothing was published")
    lake.publish({"order_items": staged, "product_versions": versions})
    return lake.read("order_items")


ORDER_FACT_LOAD_SQL = f"""
WITH v AS (SELECT product_id, version, valid_from, valid_to, name, category, price FROM ({CATALOG_HISTORY_SQL})
  UNION ALL SELECT product_id, 0, NULL, change_ts, old_image.name, old_image.category, old_image.price FROM
    (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY seq) AS n FROM {CHANGES_SQL}) WHERE n = 1 AND old_image IS NOT NULL),
o AS (SELECT * FROM {ORDER_EVENTS_SQL} WHERE event_type = 'ORDER_CREATED'),
d AS (SELECT json_extract_string(j, '$.event_id') AS event_id, arg_min(j, (arrival_ts, sequence_number)) AS j
      FROM (SELECT sequence_number, arrival_ts, try(json(data)) AS j FROM order_stream WHERE starts_with(trim(data), '{{')) WHERE j IS NOT NULL GROUP BY 1),
i AS (SELECT o.*, unnest(range(1, CAST(json_array_length(j, '$.items') AS BIGINT) + 1)) AS line_no, j FROM o JOIN d USING (event_id)),
l AS (SELECT *, json_extract(j, '$.items[' || (line_no - 1) || ']') AS item FROM i),
m AS (SELECT l.*, item ->> '$.product_id' AS product_id, v.version, v.name, v.category, v.price,
        row_number() OVER (PARTITION BY event_id, line_no ORDER BY v.version DESC NULLS LAST) AS n
      FROM l LEFT JOIN v ON v.product_id = (item ->> '$.product_id') AND (valid_from IS NULL OR valid_from <= event_time)
        AND (valid_to IS NULL OR event_time < valid_to))
SELECT event_id, CAST(line_no AS INTEGER) AS line_no, order_id, user_id, CAST(event_time AS DATE) AS order_day, product_id,
  CAST(version AS INTEGER) AS version, name, category, TRY_CAST(item ->> '$.qty' AS BIGINT) AS qty,
  TRY_CAST(item ->> '$.unit_price' AS BIGINT) AS unit_price, price AS list_price FROM m WHERE n = 1
"""
