"""Order event jobs built on the parsed, deduplicated order stream.

An event is kept once per event_id (redeliveries share a sequence_number,
producer retries share the payload under a new one); its first_arrival is the
earliest arrival of any copy.  Choosing the first copy is a mergeable min over
a struct, so deduplication is a single partial/final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.records import parse_order_events
from stratus.operators.joins import interval_join
from stratus.plans.base import table

EVENT_FIELDS = ["event_type", "order_id", "user_id", "event_time", "amount", "currency", "n_items", "items"]
EVENT_COLUMNS = ["event_id", "event_type", "order_id", "user_id", "event_time", "amount", "currency",
                 "n_items", "first_arrival"]


def dedupe_events(parsed: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per event_id of valid parsed records, with the earliest arrival.

    ``fields`` limits the carried columns; the aggregate keeps whole structs, so
    naming only what a report needs keeps wide fields (items) out of the shuffle.
    """
    fields = EVENT_FIELDS if fields is None else fields
    v = parsed.where(F.col("valid"))
    first = F.min(F.struct("arrival_ts", "sequence_number", *fields))
    g = v.groupBy("event_id").agg(first.alias("_f"))
    return g.select("event_id", *[F.col(f"_f.{c}").alias(c) for c in fields],
                    F.col("_f.arrival_ts").alias("first_arrival"))


SLIM_FIELDS = ["event_type", "order_id", "user_id", "event_time", "amount"]


def order_events(spark: SparkSession, base_dir: str, fields: list[str] | None = SLIM_FIELDS) -> DataFrame:
    """Valid, deduplicated order events (batch view of the order stream)."""
    return dedupe_events(parse_order_events(table(spark, base_dir, "order_stream")), fields)


_TS_RE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$"
ORDER_EVENTS_SQL = f"""
(WITH p AS (SELECT sequence_number, arrival_ts, try(json(data)) AS j FROM order_stream WHERE starts_with(trim(data), '{{')),
q AS (SELECT sequence_number, arrival_ts, json_extract_string(j, '$.event_id') AS event_id,
        json_extract_string(j, '$.type') AS event_type,
        TRY_CAST(json_extract_string(j, '$.order_id') AS BIGINT) AS order_id,
        TRY_CAST(json_extract_string(j, '$.user_id') AS BIGINT) AS user_id,
        CASE WHEN regexp_matches(json_extract_string(j, '$.event_time'), '{_TS_RE}')
             THEN TRY_CAST(regexp_replace(replace(json_extract_string(j, '$.event_time'), 'T', ' '), 'Z$', '') AS TIMESTAMP) END AS et,
        TRY_CAST(TRY_CAST(json_extract_string(j, '$.amount') AS DECIMAL(38,9)) AS DECIMAL(38,0)) AS amt,
        upper(trim(json_extract_string(j, '$.currency'))) AS currency,
        CAST(json_array_length(j, '$.items') AS INTEGER) AS n_items
      FROM p WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'),
v AS (SELECT * FROM q WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND order_id IS NOT NULL AND et IS NOT NULL)
SELECT event_id, arg_min(event_type, (arrival_ts, sequence_number)) AS event_type,
  arg_min(order_id, (arrival_ts, sequence_number)) AS order_id, arg_min(user_id, (arrival_ts, sequence_number)) AS user_id,
  timezone('UTC', arg_min(et, (arrival_ts, sequence_number))) AS event_time,
  CAST(arg_min(amt, (arrival_ts, sequence_number)) AS BIGINT) AS amount,
  arg_min(currency, (arrival_ts, sequence_number)) AS currency, arg_min(n_items, (arrival_ts, sequence_number)) AS n_items,
  min(arrival_ts) AS first_arrival
FROM v GROUP BY event_id)
"""


def order_events_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The deduplicated order events as a table (batch counterpart of the stream ingest)."""
    return order_events(spark, base_dir, EVENT_FIELDS).select(*EVENT_COLUMNS)


ORDER_EVENTS_BATCH_SQL = f"SELECT * FROM {ORDER_EVENTS_SQL}"

MILESTONES = {"created_at": "ORDER_CREATED", "paid_at": "PAYMENT_COMPLETED",
              "shipped_at": "ORDER_SHIPPED", "cancelled_at": "ORDER_CANCELLED"}


def order_milestones(events: DataFrame) -> DataFrame:
    """Per order: user, created amount, earliest time of each milestone and status."""
    aggs = [F.min(F.when(F.col("event_type") == t, F.col("event_time"))).alias(c) for c, t in MILESTONES.items()]
    created_amount = F.min_by(F.when(F.col("event_type") == "ORDER_CREATED", F.col("amount")),
                              F.when(F.col("event_type") == "ORDER_CREATED", F.col("event_time")))
    g = events.groupBy("order_id").agg(F.max("user_id").alias("user_id"), created_amount.alias("amount"),
                                       F.count(F.lit(1)).cast("int").alias("events_seen"), *aggs)
    status = (F.when(F.col("cancelled_at").isNotNull(), "CANCELLED").when(F.col("shipped_at").isNotNull(), "SHIPPED")
               .when(F.col("paid_at").isNotNull(), "PAID").when(F.col("created_at").isNotNull(), "CREATED")
               .otherwise("UNKNOWN"))
    return g.withColumn("status", status)


def order_current_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current lifecycle state of every order with its milestone times."""
    m = order_milestones(order_events(spark, base_dir))
    return m.select("order_id", "user_id", "status", "amount", *MILESTONES)


ORDER_CURRENT_STATUS_SQL = f"""
WITH e AS {ORDER_EVENTS_SQL},
m AS (SELECT order_id, max(user_id) AS user_id,
        arg_min(amount, event_time) FILTER (WHERE event_type = 'ORDER_CREATED') AS amount,
        min(event_time) FILTER (WHERE event_type = 'ORDER_CREATED') AS created_at,
        min(event_time) FILTER (WHERE event_type = 'PAYMENT_COMPLETED') AS paid_at,
        min(event_time) FILTER (WHERE event_type = 'ORDER_SHIPPED') AS shipped_at,
        min(event_time) FILTER (WHERE event_type = 'ORDER_CANCELLED') AS cancelled_at
      FROM e GROUP BY order_id)
SELECT order_id, user_id, CASE WHEN cancelled_at IS NOT NULL THEN 'CANCELLED' WHEN shipped_at IS NOT NULL THEN 'SHIPPED'
  WHEN paid_at IS NOT NULL THEN 'PAID' WHEN created_at IS NOT NULL THEN 'CREATED' ELSE 'UNKNOWN' END AS status,
  amount, created_at, paid_at, shipped_at, cancelled_at FROM m
"""


def order_event_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order, its event types and times in time order (ties by event_id).

    An order holds a handful of events, so its list is a bounded group.
    """
    e = order_events(spark, base_dir)
    g = e.groupBy("order_id").agg(F.array_sort(F.collect_list(F.struct("event_time", "event_id", "event_type"))).alias("_l"))
    return g.select("order_id", F.size("_l").cast("int").alias("n"),
                    F.transform("_l", lambda x: x["event_type"]).alias("types"),
                    F.transform("_l", lambda x: x["event_time"]).alias("times"))


ORDER_EVENT_TIMELINE_SQL = f"""
WITH e AS {ORDER_EVENTS_SQL}
SELECT order_id, CAST(count(*) AS INTEGER) AS n, list(event_type ORDER BY event_time, event_id) AS types,
  list(event_time ORDER BY event_time, event_id) AS times FROM e GROUP BY order_id
"""


def order_status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event with its order's previous and next event and the gap to the previous."""
    e = order_events(spark, base_dir)
    w = Window.partitionBy("order_id").orderBy("event_time", "event_id")
    prev_t = F.lag("event_time").over(w)
    return e.select(
        "event_id", "order_id", F.row_number().over(w).cast("int").alias("seq_no"), "event_type", "event_time",
        F.lag("event_type").over(w).alias("prev_type"), F.lead("event_type").over(w).alias("next_type"),
        ((F.unix_micros("event_time") - F.unix_micros(prev_t)) / F.lit(1e6)).alias("gap_s"))


ORDER_STATUS_TRANSITIONS_SQL = f"""
WITH e AS {ORDER_EVENTS_SQL}
SELECT event_id, order_id, CAST(row_number() OVER w AS INTEGER) AS seq_no, event_type, event_time,
  lag(event_type) OVER w AS prev_type, lead(event_type) OVER w AS next_type,
  (epoch_us(event_time) - epoch_us(lag(event_time) OVER w)) / 1e6 AS gap_s
FROM e WINDOW w AS (PARTITION BY order_id ORDER BY event_time, event_id)
"""


def order_funnel_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders created per day and how many of them were paid, shipped or cancelled."""
    m = order_milestones(order_events(spark, base_dir)).where(F.col("created_at").isNotNull())
    g = m.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("created"), F.count("paid_at").alias("paid"),
        F.count("shipped_at").alias("shipped"), F.count("cancelled_at").alias("cancelled"))
    return g.withColumn("paid_rate", F.col("paid") / F.col("created"))


ORDER_FUNNEL_DAILY_SQL = f"""
WITH e AS {ORDER_EVENTS_SQL},
m AS (SELECT order_id, min(event_time) FILTER (WHERE event_type = 'ORDER_CREATED') AS c,
        bool_or(event_type = 'PAYMENT_COMPLETED') AS p, bool_or(event_type = 'ORDER_SHIPPED') AS s,
        bool_or(event_type = 'ORDER_CANCELLED') AS x FROM e GROUP BY order_id)
SELECT CAST(c AS DATE) AS day, count(*) AS created, count(*) FILTER (WHERE p) AS paid,
  count(*) FILTER (WHERE s) AS shipped, count(*) FILTER (WHERE x) AS cancelled,
  count(*) FILTER (WHERE p) / count(*) AS paid_rate FROM m WHERE c IS NOT NULL GROUP BY ALL
"""

PAYMENT_WINDOW_SECONDS = 30 * 60


def payment_pairs(created: DataFrame, paid: DataFrame) -> DataFrame:
    """Creation/payment pairs of one order with the payment within 30 minutes."""
    c = created.select(F.col("order_id").alias("_co"), F.col("event_id").alias("created_event"),
                       F.col("event_time").alias("created_at"))
    p = paid.select(F.col("order_id").alias("_po"), F.col("event_id").alias("payment_event"),
                    F.col("event_time").alias("paid_at"))
    j = interval_join(c, p, [("_co", "_po")], "created_at", "paid_at", PAYMENT_WINDOW_SECONDS)
    return j.select(F.col("_co").alias("order_id"), "created_event", "payment_event", "created_at", "paid_at",
                    ((F.unix_micros("paid_at") - F.unix_micros("created_at")) / F.lit(1e6)).alias("seconds_to_pay"))


def order_payment_within_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order creation paired with payments that follow within thirty minutes."""
    e = order_events(spark, base_dir)
    return payment_pairs(e.where(F.col("event_type") == "ORDER_CREATED"),
                         e.where(F.col("event_type") == "PAYMENT_COMPLETED"))


ORDER_PAYMENT_WITHIN_WINDOW_SQL = f"""
WITH e AS {ORDER_EVENTS_SQL}
SELECT c.order_id, c.event_id AS created_event, p.event_id AS payment_event, c.event_time AS created_at,
  p.event_time AS paid_at, (epoch_us(p.event_time) - epoch_us(c.event_time)) / 1e6 AS seconds_to_pay
FROM e c JOIN e p ON c.order_id = p.order_id AND c.event_type = 'ORDER_CREATED' AND p.event_type = 'PAYMENT_COMPLETED'
  AND p.event_time >= c.event_time AND p.event_time < c.event_time + INTERVAL 30 minute
"""


def user_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: orders not cancelled, their spend and first and last order times."""
    e = order_events(spark, base_dir)
    cancelled = e.where(F.col("event_type") == "ORDER_CANCELLED").select("order_id").distinct()
    created = e.where(F.col("event_type") == "ORDER_CREATED").join(cancelled, "order_id", "left_anti")
    return created.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("spend"),
        F.min("event_time").alias("first_order"), F.max("event_time").alias("last_order"))


USER_ORDER_SUMMARY_SQL = f"""
WITH e AS {ORDER_EVENTS_SQL}
SELECT user_id, count(*) AS orders, CAST(coalesce(sum(amount), 0) AS BIGINT) AS spend, min(event_time) AS first_order,
  max(event_time) AS last_order
FROM e WHERE event_type = 'ORDER_CREATED'
  AND order_id NOT IN (SELECT order_id FROM e WHERE event_type = 'ORDER_CANCELLED') GROUP BY user_id
"""


def product_sales_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily units, revenue and orders per product from created orders, named from the catalog."""
    from stratus.plans.catalog import current_catalog
    e = order_events(spark, base_dir, ["event_type", "order_id", "event_time", "items"]).where(
        F.col("event_type") == "ORDER_CREATED")
    lines = e.select("order_id", "event_time", F.explode("items").alias("it")).where(F.col("it.qty") > 0)
    g = lines.groupBy(F.to_date("event_time").alias("day"), F.col("it.product_id").alias("product_id")).agg(
        F.sum("it.qty").cast("bigint").alias("units"),
        F.sum(F.col("it.qty") * F.col("it.unit_price")).cast("bigint").alias("revenue"),
        F.count_distinct("order_id").alias("orders"))
    names = current_catalog(spark, base_dir).select("product_id", "name")
    return g.join(names, "product_id", "left").select("day", "product_id", "name", "units", "revenue", "orders")


PRODUCT_SALES_DAILY_SQL = f"""
WITH e AS {ORDER_EVENTS_SQL},
raw AS (SELECT DISTINCT ON (json_extract_string(try(json(data)), '$.event_id')) json_extract_string(try(json(data)), '$.event_id') AS event_id,
          json_extract(try(json(data)), '$.items') AS items
        FROM order_stream WHERE starts_with(trim(data), '{{') AND try(json(data)) IS NOT NULL ORDER BY event_id, arrival_ts),
l AS (SELECT e.event_id, e.order_id, CAST(e.event_time AS DATE) AS day, unnest(from_json(raw.items, '[{{"product_id":"VARCHAR","qty":"VARCHAR","unit_price":"VARCHAR"}}]')) AS it
      FROM e JOIN raw USING (event_id) WHERE e.event_type = 'ORDER_CREATED'),
m AS (SELECT day, it.product_id AS product_id, CAST(it.qty AS BIGINT) AS qty, CAST(it.unit_price AS BIGINT) AS price, order_id FROM l),
c AS (SELECT product_id, new_image.name AS name, event_name FROM
        (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY seq DESC) AS rn FROM (SELECT DISTINCT ON (event_id) * FROM catalog_changes)) WHERE rn = 1)
SELECT m.day, m.product_id, CASE WHEN c.event_name <> 'REMOVE' THEN c.name END AS name, CAST(sum(qty) AS BIGINT) AS units,
  CAST(sum(qty * price) AS BIGINT) AS revenue, count(DISTINCT order_id) AS orders
FROM m LEFT JOIN c USING (product_id) WHERE qty > 0 GROUP BY m.day, m.product_id, c.name, c.event_name
"""


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products that orders hold together, with the lift of each pair.

    ``lift`` compares the orders with both products to those expected if the two
    were bought independently; above 1 they attract each other.
    """
    e = order_events(spark, base_dir, ["event_type", "order_id", "items"]).where(F.col("event_type") == "ORDER_CREATED")
    held = e.select("order_id", F.explode("items").alias("it")).where((F.col("it.qty") > 0) & F.col("it.product_id").isNotNull())
    baskets = held.groupBy("order_id").agg(F.array_sort(F.collect_set("it.product_id")).alias("products"))
    one = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    later = baskets.select("products", F.posexplode("products").alias("place", "product_a")).select(
        "product_a", F.explode(F.slice("products", F.col("place") + 2, F.size("products"))).alias("product_b"))
    pairs = later.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    pairs = (pairs.join(one.select(F.col("product").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
                  .join(one.select(F.col("product").alias("product_b"), F.col("n").alias("orders_b")), "product_b"))
    total = baskets.agg(F.count(F.lit(1))).scalar()
    lift = F.col("orders").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH e AS {ORDER_EVENTS_SQL},
raw AS (SELECT DISTINCT ON (json_extract_string(try(json(data)), '$.event_id')) json_extract_string(try(json(data)), '$.event_id') AS event_id,
          json_extract(try(json(data)), '$.items') AS items
        FROM order_stream WHERE starts_with(trim(data), '{{') AND try(json(data)) IS NOT NULL ORDER BY event_id, arrival_ts),
l AS (SELECT e.order_id, unnest(from_json(raw.items, '[{{"product_id":"VARCHAR","qty":"VARCHAR"}}]')) AS it
      FROM e JOIN raw USING (event_id) WHERE e.event_type = 'ORDER_CREATED'),
p AS (SELECT DISTINCT order_id, it.product_id AS product FROM l WHERE it.product_id IS NOT NULL AND CAST(it.qty AS BIGINT) > 0),
c AS (SELECT product, count(*) AS n FROM p GROUP BY product),
j AS (SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders
      FROM p a JOIN p b ON a.order_id = b.order_id AND a.product < b.product GROUP BY ALL)
SELECT product_a, product_b, orders, ca.n AS orders_a, cb.n AS orders_b,
  orders * (SELECT count(DISTINCT order_id) FROM p) / (ca.n * cb.n) AS lift
FROM j JOIN c ca ON ca.product = product_a JOIN c cb ON cb.product = product_b
"""


def order_payment_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose items, amount, payments, shipment and cancellation contradict each other.

    Each order adds up what was ordered, what its items are worth and what was
    paid; an order without a contradiction is left out.
    """
    e = order_events(spark, base_dir, ["event_type", "order_id", "amount", "items"])
    worth = F.aggregate("items", F.lit(None).cast("bigint"), lambda total, it: F.coalesce(
        total + it["qty"] * it["unit_price"], total, it["qty"] * it["unit_price"]))
    is_a = {name: F.col("event_type") == kind for name, kind in MILESTONES.items()}
    totals = e.groupBy("order_id").agg(
        F.sum(F.when(is_a["created_at"], F.col("amount"))).alias("ordered"),
        F.sum(F.when(is_a["created_at"], worth)).alias("items_total"),
        F.sum(F.when(is_a["paid_at"], F.col("amount"))).alias("paid"),
        *[F.coalesce(F.bool_or(found), F.lit(False)).alias(name) for name, found in is_a.items()])
    checks = {
        "cancelled_paid": F.col("cancelled_at") & F.col("paid_at"),
        "items_differ": F.col("ordered") != F.col("items_total"),
        "not_created": ~F.col("created_at"),
        "payment_differs": F.col("ordered") != F.col("paid"),
        "shipped_unpaid": F.col("shipped_at") & ~F.col("paid_at"),
    }
    problems = F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks.items()]))
    return totals.select("order_id", problems.alias("problems"), "ordered", "items_total", "paid").where(F.size("problems") > 0)


ORDER_PAYMENT_RECONCILE_SQL = f"""
WITH e AS {ORDER_EVENTS_SQL},
d AS (SELECT j ->> '$.event_id' AS event_id, arg_min(j, (arrival_ts, sequence_number)) AS j
      FROM (SELECT sequence_number, arrival_ts, try(json(data)) AS j FROM order_stream WHERE starts_with(trim(data), '{{')) WHERE j IS NOT NULL GROUP BY 1),
i AS (SELECT event_id, unnest(from_json(json_extract(j, '$.items'), '[{{"qty":"VARCHAR","unit_price":"VARCHAR"}}]')) AS it FROM d),
w AS (SELECT event_id, sum(TRY_CAST(it.qty AS BIGINT) * TRY_CAST(it.unit_price AS BIGINT)) AS worth FROM i GROUP BY event_id),
t AS (SELECT order_id, CAST(sum(amount) FILTER (WHERE event_type = 'ORDER_CREATED') AS BIGINT) AS ordered,
        CAST(sum(worth) FILTER (WHERE event_type = 'ORDER_CREATED') AS BIGINT) AS items_total,
        CAST(sum(amount) FILTER (WHERE event_type = 'PAYMENT_COMPLETED') AS BIGINT) AS paid, list(event_type) AS kinds
      FROM e LEFT JOIN w USING (event_id) GROUP BY order_id),
p AS (SELECT order_id, list_filter([
        CASE WHEN list_contains(kinds, 'ORDER_CANCELLED') AND list_contains(kinds, 'PAYMENT_COMPLETED') THEN 'cancelled_paid' END,
        CASE WHEN ordered <> items_total THEN 'items_differ' END,
        CASE WHEN NOT list_contains(kinds, 'ORDER_CREATED') THEN 'not_created' END,
        CASE WHEN ordered <> paid THEN 'payment_differs' END,
        CASE WHEN list_contains(kinds, 'ORDER_SHIPPED') AND NOT list_contains(kinds, 'PAYMENT_COMPLETED') THEN 'shipped_unpaid' END],
        lambda x: x IS NOT NULL) AS problems, ordered, items_total, paid FROM t)
SELECT * FROM p WHERE len(problems) > 0
"""
