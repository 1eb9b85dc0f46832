"""Cost and usage reports.

Costs stay exact decimals from the line items to the final sums.  Line items
are deduplicated by line_item_id (reissued reports repeat whole rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.records import first_tag
from stratus.operators.dedup import distinct_by
from stratus.plans.base import REQUESTS_SQL, SERVICE_SQL, requests, table, with_request_fields

COST = "decimal(28,8)"


def line_items(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    """Distinct cost line items with usage_day and the listed columns."""
    li = distinct_by(table(spark, base_dir, "usage_costs"), "line_item_id", ["usage_start", *cols])
    return li.withColumn("usage_day", F.to_date("usage_start"))


ITEMS_SQL = "(SELECT DISTINCT *, CAST(usage_start AS DATE) AS usage_day FROM usage_costs)"


def cost_daily_by_service(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily exact cost and line items per account and product code."""
    li = line_items(spark, base_dir, "account_id", "product_code", "unblended_cost")
    return li.groupBy("usage_day", "account_id", "product_code").agg(
        F.sum("unblended_cost").cast(COST).alias("cost"), F.count(F.lit(1)).alias("items"))


COST_DAILY_BY_SERVICE_SQL = f"""
SELECT usage_day, account_id, product_code, CAST(sum(unblended_cost) AS DECIMAL(28,8)) AS cost,
  count(*) AS items FROM {ITEMS_SQL} GROUP BY ALL
"""


def cost_by_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily cost per normalised service tag; untagged spend stays as a null tag."""
    li = line_items(spark, base_dir, "tags", "unblended_cost")
    return li.groupBy("usage_day", first_tag(F.col("tags"), "service").alias("service_tag")).agg(
        F.sum("unblended_cost").cast(COST).alias("cost"))


def _first_tag_sql(key: str) -> str:
    return (f"list_filter(tags, lambda t: lower(trim(t.key)) = '{key}')[1].value")


COST_BY_TAG_SQL = f"""
SELECT usage_day, {_first_tag_sql('service')} AS service_tag,
  CAST(sum(unblended_cost) AS DECIMAL(28,8)) AS cost FROM {ITEMS_SQL} GROUP BY ALL
"""


def cost_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost at (product, usage type) grain with product subtotals and a grand total."""
    li = line_items(spark, base_dir, "product_code", "usage_type", "unblended_cost")
    r = li.rollup("product_code", "usage_type").agg(
        F.grouping_id().alias("level"), F.sum("unblended_cost").cast(COST).alias("cost"),
        F.count(F.lit(1)).alias("items"))
    return r.select(F.col("level").cast("int").alias("level"), "product_code", "usage_type", "cost", "items")


COST_ROLLUP_SQL = f"""
SELECT CAST(grouping(product_code, usage_type) AS INTEGER) AS level, product_code, usage_type,
  CAST(sum(unblended_cost) AS DECIMAL(28,8)) AS cost, count(*) AS items
FROM {ITEMS_SQL} GROUP BY ROLLUP (product_code, usage_type)
"""


def cost_running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily cost and month-to-date running cost per account."""
    li = line_items(spark, base_dir, "account_id", "unblended_cost")
    daily = li.groupBy("account_id", "usage_day").agg(F.sum("unblended_cost").cast(COST).alias("day_cost"))
    w = (Window.partitionBy("account_id", F.trunc("usage_day", "month")).orderBy("usage_day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("mtd_cost", F.sum("day_cost").over(w).cast(COST))


COST_RUNNING_TOTAL_SQL = f"""
WITH d AS (SELECT account_id, usage_day, CAST(sum(unblended_cost) AS DECIMAL(28,8)) AS day_cost
           FROM {ITEMS_SQL} GROUP BY ALL)
SELECT account_id, usage_day, day_cost,
  CAST(sum(day_cost) OVER (PARTITION BY account_id, date_trunc('month', usage_day) ORDER BY usage_day
       ROWS UNBOUNDED PRECEDING) AS DECIMAL(28,8)) AS mtd_cost
FROM d
"""


def cost_rank_by_service(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product codes ranked by total spend within each account, with their share."""
    li = line_items(spark, base_dir, "account_id", "product_code", "unblended_cost")
    tot = li.groupBy("account_id", "product_code").agg(F.sum("unblended_cost").cast(COST).alias("cost"))
    w = Window.partitionBy("account_id").orderBy(F.desc("cost"))
    acct = F.sum("cost").over(Window.partitionBy("account_id"))
    return tot.select(
        "account_id", "product_code", "cost", F.rank().over(w).cast("int").alias("rank"),
        F.dense_rank().over(w).cast("int").alias("dense_rank"),
        F.when(acct != 0, F.col("cost").cast("double") / acct.cast("double")).alias("share"))


COST_RANK_BY_SERVICE_SQL = f"""
WITH t AS (SELECT account_id, product_code, CAST(sum(unblended_cost) AS DECIMAL(28,8)) AS cost
           FROM {ITEMS_SQL} GROUP BY ALL)
SELECT account_id, product_code, cost,
  CAST(rank() OVER (PARTITION BY account_id ORDER BY cost DESC) AS INTEGER) AS rank,
  CAST(dense_rank() OVER (PARTITION BY account_id ORDER BY cost DESC) AS INTEGER) AS dense_rank,
  CASE WHEN sum(cost) OVER (PARTITION BY account_id) <> 0
       THEN CAST(cost AS DOUBLE) / CAST(sum(cost) OVER (PARTITION BY account_id) AS DOUBLE) END AS share
FROM t
"""


def cost_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar attributes of each line item's usage day."""
    li = line_items(spark, base_dir)
    d = F.col("usage_day")
    return li.select(
        "line_item_id", "usage_day", F.year(d).alias("year"), F.quarter(d).alias("quarter"),
        F.month(d).alias("month"), F.dayofmonth(d).alias("day_of_month"),
        F.weekofyear(d).alias("iso_week"),
        (((F.dayofweek(d) + 5) % 7) + 1).alias("day_of_week"),
        F.trunc(d, "month").alias("month_start"), F.last_day(d).alias("month_end"),
        F.datediff(F.last_day(d), d).alias("days_to_month_end"),
        F.add_months(d, -1).alias("prev_month_same_day"))


COST_CALENDAR_SQL = f"""
SELECT line_item_id, usage_day, CAST(year(usage_day) AS INTEGER) AS year,
  CAST(quarter(usage_day) AS INTEGER) AS quarter, CAST(month(usage_day) AS INTEGER) AS month,
  CAST(day(usage_day) AS INTEGER) AS day_of_month, CAST(weekofyear(usage_day) AS INTEGER) AS iso_week,
  CAST(isodow(usage_day) AS INTEGER) AS day_of_week, CAST(date_trunc('month', usage_day) AS DATE) AS month_start,
  CAST(last_day(usage_day) AS DATE) AS month_end,
  CAST(last_day(usage_day) - usage_day AS INTEGER) AS days_to_month_end,
  CAST(usage_day - INTERVAL 1 month AS DATE) AS prev_month_same_day
FROM {ITEMS_SQL}
"""


def cost_tags_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line item's tags as a map from normalised key to value; first key wins."""
    li = distinct_by(table(spark, base_dir, "usage_costs"), "line_item_id", ["tags"])
    clean = F.filter(F.coalesce(F.col("tags"), F.array()),
                     lambda t: t["key"].isNotNull() & t["value"].isNotNull())
    entries = F.transform(clean, lambda t: F.struct(F.lower(F.trim(t["key"])).alias("key"), t["value"].alias("value")))
    # Keep the first entry of each key: an entry survives when no earlier entry has its key.
    firsts = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, 1, i), lambda p: p["key"] == e["key"]))
    m = F.map_from_entries(firsts)
    return li.select("line_item_id", m.alias("tag_map"), F.size(m).cast("int").alias("n_tags"))


COST_TAGS_MAP_SQL = """
WITH e AS (SELECT line_item_id, list_filter(coalesce(tags, []), lambda t: t.key IS NOT NULL AND t.value IS NOT NULL) AS c
           FROM (SELECT DISTINCT * FROM usage_costs)),
k AS (SELECT line_item_id, list_transform(c, lambda t: {'key': lower(trim(t.key)), 'value': t.value}) AS kv FROM e),
f AS (SELECT line_item_id, list_filter(kv, lambda x, i: list_position(list_transform(kv, lambda y: y.key), x.key) = i) AS firsts
      FROM k)
SELECT line_item_id, map_from_entries(firsts) AS tag_map, CAST(len(firsts) AS INTEGER) AS n_tags FROM f
"""


def cost_report_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One normalised row per line item, written as Parquet partitioned by usage month."""
    from stratus.sources.sinks import job_folder, write_partitioned
    li = line_items(spark, base_dir, "line_item_type", "account_id", "product_code", "usage_type",
                    "resource_id", "usage_amount", "unblended_cost", "tags")
    out = li.select("line_item_id", "line_item_type", "usage_day", "account_id", "product_code",
                    "usage_type", "resource_id", "usage_amount",
                    F.col("unblended_cost").cast("decimal(18,8)").alias("cost"),
                    first_tag(F.col("tags"), "service").alias("service_tag"),
                    first_tag(F.col("tags"), "env").alias("env_tag"))
    path = out_dir or f"{job_folder(spark, 'cost_report_ingest')}/cost_items"
    write_partitioned(out.withColumn("usage_month", F.date_format("usage_day", "yyyy-MM")), path,
                      ["usage_month"])
    back = spark.read.parquet(path)
    return back.select(*out.columns)


COST_REPORT_INGEST_SQL = f"""
SELECT line_item_id, line_item_type, usage_day, account_id, product_code, usage_type, resource_id,
  usage_amount, CAST(unblended_cost AS DECIMAL(18,8)) AS cost, {_first_tag_sql('service')} AS service_tag,
  {_first_tag_sql('env')} AS env_tag
FROM {ITEMS_SQL}
"""


def cost_report_csv_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily cost report per resource written as CSV with a header and read back losslessly.

    Null is written as an unquoted empty field and empty text as a quoted empty
    string, so both survive the round trip; quotes, commas and newlines are
    quoted and escaped.
    """
    from stratus.sources.files import read_csv, write_csv
    from stratus.sources.sinks import job_folder
    li = line_items(spark, base_dir, "account_id", "product_code", "resource_id", "unblended_cost")
    report = li.groupBy("usage_day", "account_id", "product_code", "resource_id").agg(
        F.sum("unblended_cost").cast(COST).alias("cost"))
    path = out_dir or f"{job_folder(spark, 'cost_report_csv')}/report"
    write_csv(report, path)
    return read_csv(spark, path, "usage_day DATE, account_id STRING, product_code STRING, "
                                 "resource_id STRING, cost DECIMAL(28,8)")


COST_REPORT_CSV_EXPORT_SQL = f"""
SELECT usage_day, account_id, product_code, resource_id, CAST(sum(unblended_cost) AS DECIMAL(28,8)) AS cost
FROM {ITEMS_SQL} GROUP BY ALL
"""


def resource_cost_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full outer match of task inventory and container cost lines by resource id."""
    li = line_items(spark, base_dir, "product_code", "resource_id", "unblended_cost")
    costs = (li.where((F.col("product_code") == "Container") & F.col("resource_id").isNotNull())
               .groupBy("resource_id").agg(F.sum("unblended_cost").cast(COST).alias("cost")))
    tasks = table(spark, base_dir, "tasks").select(F.col("task_id").alias("resource_id"), "service")
    j = tasks.withColumn("_t", F.lit(True)).join(costs.withColumn("_c", F.lit(True)), "resource_id", "full")
    return j.select("resource_id", F.coalesce("_t", F.lit(False)).alias("in_inventory"),
                    F.coalesce("_c", F.lit(False)).alias("in_costs"), "service", "cost")


RESOURCE_COST_RECONCILE_SQL = f"""
WITH c AS (SELECT resource_id, CAST(sum(unblended_cost) AS DECIMAL(28,8)) AS cost FROM {ITEMS_SQL}
           WHERE product_code = 'Container' AND resource_id IS NOT NULL GROUP BY resource_id)
SELECT coalesce(t.task_id, c.resource_id) AS resource_id, t.task_id IS NOT NULL AS in_inventory,
  c.resource_id IS NOT NULL AS in_costs, t.service, c.cost
FROM tasks t FULL OUTER JOIN c ON t.task_id = c.resource_id
"""


def cost_per_request(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily container cost per thousand served requests of each service."""
    li = line_items(spark, base_dir, "product_code", "resource_id", "unblended_cost")
    tasks = table(spark, base_dir, "tasks").select(F.col("task_id").alias("resource_id"), "service")
    costs = (li.where(F.col("product_code") == "Container").join(tasks, "resource_id")
               .groupBy(F.col("usage_day").alias("day"), "service")
               .agg(F.sum("unblended_cost").cast(COST).alias("cost")))
    r = with_request_fields(requests(spark, base_dir, "ts", "target_group"))
    reqs = (r.where(F.col("target_group").startswith("tg-")).groupBy("day", "service")
             .agg(F.count(F.lit(1)).alias("requests")))
    j = costs.join(reqs, ["day", "service"], "full")
    cost = F.coalesce(F.col("cost"), F.lit(0).cast(COST))
    n = F.coalesce(F.col("requests"), F.lit(0).cast("bigint"))
    return j.select("day", "service", cost.alias("cost"), n.alias("requests"),
                    F.when(n > 0, cost.cast("double") * 1000 / n).alias("cost_per_1k"))


COST_PER_REQUEST_SQL = f"""
WITH c AS (SELECT i.usage_day AS day, t.service, CAST(sum(i.unblended_cost) AS DECIMAL(28,8)) AS cost
           FROM {ITEMS_SQL} i JOIN tasks t ON i.resource_id = t.task_id
           WHERE i.product_code = 'Container' GROUP BY ALL),
r AS (SELECT CAST(ts AS DATE) AS day, {SERVICE_SQL} AS service, count(*) AS requests
      FROM {REQUESTS_SQL} WHERE starts_with(target_group, 'tg-') GROUP BY ALL)
SELECT coalesce(c.day, r.day) AS day, coalesce(c.service, r.service) AS service,
  coalesce(c.cost, CAST(0 AS DECIMAL(28,8))) AS cost, coalesce(r.requests, 0) AS requests,
  CASE WHEN coalesce(r.requests, 0) > 0 THEN CAST(coalesce(c.cost, 0) AS DOUBLE) * 1000 / r.requests END AS cost_per_1k
FROM c FULL OUTER JOIN r ON c.day = r.day AND c.service = r.service
"""


def shared_cost_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's load balancer cost split over services by their share of its requests."""
    li = line_items(spark, base_dir, "product_code", "resource_id", "unblended_cost")
    shared = (li.where(F.col("product_code") == "LoadBalancer")
                .groupBy(F.col("resource_id").alias("_lb"), F.col("usage_day").alias("day"))
                .agg(F.sum("unblended_cost").cast(COST).alias("_cost")))
    r = with_request_fields(requests(spark, base_dir, "ts", "lb_name", "target_group"))
    r = r.where(F.col("target_group").isNotNull()).withColumn("cluster", F.get(F.split("lb_name", "/"), F.lit(1)))
    per = r.groupBy("cluster", "day", "service").agg(F.count(F.lit(1)).alias("requests"))
    per = per.withColumn("_tot", F.sum("requests").over(Window.partitionBy("cluster", "day")))
    j = per.join(shared, (F.concat(F.col("cluster"), F.lit("-lb")) == F.col("_lb")) & (per.day == shared.day))
    share = F.col("requests") / F.col("_tot")
    return j.select("cluster", per.day.alias("day"), "service", "requests", share.alias("share"),
                    (F.col("_cost").cast("double") * share).alias("allocated"))


SHARED_COST_ALLOCATION_SQL = f"""
WITH s AS (SELECT resource_id, usage_day AS day, sum(unblended_cost) AS cost FROM {ITEMS_SQL}
           WHERE product_code = 'LoadBalancer' GROUP BY ALL),
r AS (SELECT split_part(lb_name, '/', 2) AS cluster, CAST(ts AS DATE) AS day, {SERVICE_SQL} AS service,
        count(*) AS requests FROM {REQUESTS_SQL} WHERE target_group IS NOT NULL GROUP BY ALL),
t AS (SELECT *, requests / sum(requests) OVER (PARTITION BY cluster, day) AS share FROM r)
SELECT t.cluster, t.day, t.service, t.requests, t.share, CAST(s.cost AS DOUBLE) * t.share AS allocated
FROM t JOIN s ON s.resource_id = t.cluster || '-lb' AND s.day = t.day
"""


def cost_anomaly_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days whose product cost departs more than 3 sd from the previous 7 days present."""
    li = line_items(spark, base_dir, "product_code", "unblended_cost")
    daily = li.groupBy("product_code", "usage_day").agg(
        F.sum("unblended_cost").cast("double").alias("cost"))
    daily = daily.withColumn("_d", F.datediff("usage_day", F.lit("1970-01-01").cast("date")))
    w = Window.partitionBy("product_code").orderBy("_d").rangeBetween(-7, -1)
    s = daily.select("product_code", "usage_day", "cost", F.count("cost").over(w).alias("_n"),
                     F.avg("cost").over(w).alias("mean"), F.stddev_samp("cost").over(w).alias("sd"))
    return s.where((F.col("_n") >= 5) & (F.col("sd") > 0)
                   & (F.abs(F.col("cost") - F.col("mean")) > F.col("sd") * 3)).select(
        "product_code", "usage_day", "cost", "mean", "sd")


COST_ANOMALY_DAYS_SQL = f"""
WITH d AS (SELECT product_code, usage_day, CAST(sum(unblended_cost) AS DOUBLE) AS cost FROM {ITEMS_SQL} GROUP BY ALL),
s AS (SELECT *, count(cost) OVER w AS n, avg(cost) OVER w AS mean, stddev_samp(cost) OVER w AS sd FROM d
      WINDOW w AS (PARTITION BY product_code ORDER BY usage_day RANGE BETWEEN INTERVAL 7 day PRECEDING AND INTERVAL 1 day PRECEDING))
SELECT product_code, usage_day, cost, mean, sd FROM s WHERE n >= 5 AND sd > 0 AND abs(cost - mean) > 3 * sd
"""


def cost_forecast(spark: SparkSession, base_dir: str, horizon_days: int = 7) -> DataFrame:
    """Seven-day daily cost forecast per product code.

    Model per product: least-squares linear trend over the observed daily costs
    plus a day-of-week adjustment (mean residual per weekday), fitted with
    grouped aggregates only.  Columns: product_code, forecast_day, cost_forecast,
    lower, upper (trend +- 2 residual standard deviations), n_days.
    """
    li = line_items(spark, base_dir, "product_code", "unblended_cost")
    daily = li.groupBy("product_code", "usage_day").agg(F.sum("unblended_cost").cast("double").alias("cost"))
    daily = daily.withColumn("x", F.datediff("usage_day", F.lit("1970-01-01").cast("date")).cast("double"))
    fit = daily.groupBy("product_code").agg(
        F.regr_slope("cost", "x").alias("_b"), F.regr_intercept("cost", "x").alias("_a"),
        F.avg("cost").alias("_mean"), F.max("x").alias("_last"), F.count(F.lit(1)).alias("n_days"))
    fit = fit.withColumn("_b", F.coalesce("_b", F.lit(0.0))).withColumn("_a", F.coalesce("_a", F.col("_mean")))
    res = daily.join(fit, "product_code").withColumn("_r", F.col("cost") - (F.col("_a") + F.col("_b") * F.col("x")))
    res = res.withColumn("_dow", F.dayofweek("usage_day"))
    dow = res.groupBy("product_code", "_dow").agg(F.avg("_r").alias("_adj"))
    sd = res.groupBy("product_code").agg(F.coalesce(F.stddev_samp("_r"), F.lit(0.0)).alias("_sd"))
    days = fit.select("product_code", "_a", "_b", "n_days",
                      F.explode(F.sequence(F.col("_last").cast("int") + 1,
                                           F.col("_last").cast("int") + horizon_days)).alias("_x"))
    days = days.withColumn("forecast_day", F.date_add(F.lit("1970-01-01").cast("date"), F.col("_x")))
    days = days.withColumn("_dow", F.dayofweek("forecast_day"))
    f = days.join(dow, ["product_code", "_dow"], "left").join(sd, "product_code")
    point = F.col("_a") + F.col("_b") * F.col("_x") + F.coalesce(F.col("_adj"), F.lit(0.0))
    return f.select("product_code", "forecast_day", point.alias("cost_forecast"),
                    (point - 2 * F.col("_sd")).alias("lower"), (point + 2 * F.col("_sd")).alias("upper"),
                    "n_days")
