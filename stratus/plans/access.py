"""Reports over the load balancer request log.

Every report starts from the distinct requests (one row per trace_id).  Most
are a single partial/final hash aggregation after that dedup shuffle; windows
are partitioned so that no task holds a whole hot client.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions import web
from stratus.operators.quantiles import exact_quantiles, median_absolute_deviation
from stratus.operators.ranking import top_k_per_group
from stratus.operators.windows import sessionize, trailing_sums
from stratus.plans.base import (DAY_SQL, PATH_SQL, REQUESTS_SQL, SERVICE_SQL, requests,
                                with_request_fields)


def status_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per UTC hour, service and load balancer status."""
    r = with_request_fields(requests(spark, base_dir, "ts", "target_group", "status"))
    return (r.groupBy(F.date_trunc("hour", "ts").alias("hour"), "service", "status")
             .agg(F.count(F.lit(1)).alias("requests")))


STATUS_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', ts) AS hour, {SERVICE_SQL} AS service, status, count(*) AS requests
FROM {REQUESTS_SQL} GROUP BY ALL
"""


def status_class_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily requests per service with one column per status class."""
    r = with_request_fields(requests(spark, base_dir, "ts", "target_group", "status"))
    s = F.col("status")
    cls = (F.when(s.between(200, 299), "c2xx").when(s.between(300, 399), "c3xx")
            .when(s.between(400, 499), "c4xx").when(s.between(500, 599), "c5xx")
            .otherwise("other"))
    classes = ["c2xx", "c3xx", "c4xx", "c5xx", "other"]
    wide = (r.withColumn("cls", cls).groupBy("day", "service")
             .pivot("cls", classes).agg(F.count(F.lit(1))))
    return wide.select("day", "service",
                       *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in classes])


STATUS_CLASS_PIVOT_SQL = f"""
SELECT {DAY_SQL} AS day, {SERVICE_SQL} AS service,
  count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS c2xx,
  count(*) FILTER (WHERE status BETWEEN 300 AND 399) AS c3xx,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS c4xx,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS c5xx,
  count(*) FILTER (WHERE status IS NULL OR status < 200 OR status > 599) AS other
FROM {REQUESTS_SQL} GROUP BY ALL
"""


def unique_clients_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct client addresses and requests per day and service."""
    r = with_request_fields(requests(spark, base_dir, "ts", "target_group", "client_ip"))
    return r.groupBy("day", "service").agg(
        F.count_distinct("client_ip").alias("clients"), F.count(F.lit(1)).alias("requests"))


UNIQUE_CLIENTS_DAILY_SQL = f"""
SELECT {DAY_SQL} AS day, {SERVICE_SQL} AS service, count(DISTINCT client_ip) AS clients,
  count(*) AS requests
FROM {REQUESTS_SQL} GROUP BY ALL
"""


def approx_unique_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily distinct clients estimated with HyperLogLog++ (1% relative std. error)."""
    r = with_request_fields(requests(spark, base_dir, "ts", "client_ip"))
    return r.groupBy("day").agg(
        F.approx_count_distinct("client_ip", rsd=0.01).cast("bigint").alias("clients"),
        F.count(F.lit(1)).alias("requests"))


def approx_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly p50/p95/p99 target latency per service from mergeable quantile sketches."""
    r = with_request_fields(requests(spark, base_dir, "ts", "target_group", "target_time"))
    r = r.where(F.col("target_group").isNotNull() & (F.col("target_time") >= 0))
    q = F.percentile_approx("target_time", [0.5, 0.95, 0.99], 10000)
    out = r.groupBy("service", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("service", "hour", "n", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def latency_percentiles_by_service(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact daily p50/p90/p99 and mean target latency per service."""
    r = with_request_fields(requests(spark, base_dir, "ts", "target_group", "target_time"))
    r = r.where(F.col("service").isNotNull() & (F.col("target_time") >= 0))
    q = exact_quantiles(r, ["day", "service"], "target_time", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    mean = r.groupBy("day", "service").agg(F.avg("target_time").alias("mean"))
    return q.join(mean, ["day", "service"]).select("day", "service", "n", "mean", "p50", "p90", "p99")


LATENCY_PERCENTILES_BY_SERVICE_SQL = f"""
SELECT {DAY_SQL} AS day, {SERVICE_SQL} AS service, count(*) AS n, avg(target_time) AS mean,
  quantile_cont(target_time, 0.5) AS p50, quantile_cont(target_time, 0.9) AS p90,
  quantile_cont(target_time, 0.99) AS p99
FROM {REQUESTS_SQL} WHERE target_group IS NOT NULL AND target_time >= 0 GROUP BY ALL
"""


def latency_bytes_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per service: mean, sample stddev, latency/size correlation and exact quartiles."""
    r = with_request_fields(requests(spark, base_dir, "target_group", "target_time", "sent_bytes"))
    r = r.where(F.col("target_group").isNotNull() & (F.col("target_time") >= 0))
    sent = F.col("sent_bytes").cast("double")
    stats = r.groupBy("service").agg(
        F.avg("target_time").alias("mean"), F.stddev_samp("target_time").alias("stddev"),
        # Null for constant values, where the built-in correlation divides by zero.
        F.try_divide(F.covar_pop("target_time", sent), F.stddev_pop("target_time") * F.stddev_pop(sent)).alias("corr"))
    q = exact_quantiles(r, ["service"], "target_time", {"q25": 0.25, "q75": 0.75})
    return q.join(stats, "service").select("service", "n", "mean", "stddev", "corr", "q25", "q75")


LATENCY_BYTES_STATS_SQL = f"""
SELECT {SERVICE_SQL} AS service, count(*) AS n, avg(target_time) AS mean,
  stddev_samp(target_time) AS stddev, corr(target_time, CAST(sent_bytes AS DOUBLE)) AS corr,
  quantile_cont(target_time, 0.25) AS q25, quantile_cont(target_time, 0.75) AS q75
FROM {REQUESTS_SQL} WHERE target_group IS NOT NULL AND target_time >= 0 GROUP BY ALL
"""


def latency_mad_per_service(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and median absolute deviation of target latency per service."""
    r = with_request_fields(requests(spark, base_dir, "target_group", "target_time"))
    r = r.where(F.col("target_group").isNotNull() & (F.col("target_time") >= 0))
    return median_absolute_deviation(r.select("service", "target_time"), ["service"], "target_time")


LATENCY_MAD_PER_SERVICE_SQL = f"""
WITH r AS (SELECT {SERVICE_SQL} AS service, target_time FROM {REQUESTS_SQL}
           WHERE target_group IS NOT NULL AND target_time >= 0),
m AS (SELECT service, count(*) AS n, median(target_time) AS median FROM r GROUP BY service)
SELECT m.service, m.n, m.median, median(abs(r.target_time - m.median)) AS mad
FROM r JOIN m USING (service) GROUP BY m.service, m.n, m.median
"""


def _ranked_top(df: DataFrame, order: list, k: int) -> DataFrame:
    """First k rows of a total order, numbered 1..k.

    sort + limit plans as a per-partition top-k followed by a merge of k rows
    per partition (no full sort); numbering runs over those k rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most requested paths (query string excluded), ties by path."""
    r = with_request_fields(requests(spark, base_dir, "url"))
    counts = (r.where(F.col("path").isNotNull()).groupBy("path")
               .agg(F.count(F.lit(1)).alias("requests")))
    return _ranked_top(counts, [F.desc("requests"), F.asc("path")], 20).select("rank", "path", "requests")


TOP_PATHS_SQL = f"""
WITH p AS (SELECT {PATH_SQL} AS path FROM {REQUESTS_SQL}),
c AS (SELECT path, count(*) AS requests FROM p WHERE path IS NOT NULL GROUP BY path)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, path) AS INTEGER) AS rank, path, requests
FROM c ORDER BY requests DESC, path LIMIT 20
"""


def top_paths_per_service(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most requested paths of each service."""
    r = with_request_fields(requests(spark, base_dir, "url", "target_group"))
    counts = (r.where(F.col("path").isNotNull() & F.col("service").isNotNull())
               .groupBy("service", "path").agg(F.count(F.lit(1)).alias("requests")))
    top = top_k_per_group(counts, ["service"], [F.desc("requests"), F.asc("path")], 5, ["path"])
    return top.select("service", "rank", "path", "requests")


TOP_PATHS_PER_SERVICE_SQL = f"""
WITH p AS (SELECT {SERVICE_SQL} AS service, {PATH_SQL} AS path FROM {REQUESTS_SQL}),
c AS (SELECT service, path, count(*) AS requests FROM p
      WHERE path IS NOT NULL AND service IS NOT NULL GROUP BY service, path),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY service ORDER BY requests DESC, path) AS INTEGER) AS rank FROM c)
SELECT service, rank, path, requests FROM r WHERE rank <= 5
"""


def slow_requests_top(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hundred slowest requests by target time, ties by trace_id."""
    r = with_request_fields(requests(spark, base_dir, "ts", "target_group", "url", "status", "target_time"))
    top = _ranked_top(r, [F.desc("target_time"), F.asc("trace_id")], 100)
    return top.select("rank", "trace_id", "ts", "service", "path", "status", "target_time")


SLOW_REQUESTS_TOP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY target_time DESC, trace_id) AS INTEGER) AS rank, trace_id, ts,
  {SERVICE_SQL} AS service, {PATH_SQL} AS path, status, target_time
FROM {REQUESTS_SQL} ORDER BY target_time DESC, trace_id LIMIT 100
"""


def timing_unpivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three rows per request: request, target and response seconds."""
    r = requests(spark, base_dir, "request_time", "target_time", "response_time")
    r = r.select("trace_id", F.col("request_time").alias("request"),
                 F.col("target_time").alias("target"), F.col("response_time").alias("response"))
    return r.unpivot("trace_id", ["request", "target", "response"], "phase", "seconds")


TIMING_UNPIVOT_SQL = f"""
SELECT trace_id, 'request' AS phase, request_time AS seconds FROM {REQUESTS_SQL}
UNION ALL SELECT trace_id, 'target', target_time FROM {REQUESTS_SQL}
UNION ALL SELECT trace_id, 'response', response_time FROM {REQUESTS_SQL}
"""


def bytes_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log, root, ratio, size bucket and kilobytes of each request's sizes."""
    r = requests(spark, base_dir, "sent_bytes", "received_bytes")
    sent = F.col("sent_bytes")
    bucket = F.floor(F.log10(F.lit(1) + sent))
    kb = F.round(sent.cast("decimal(38,6)") / F.lit(1024), 2).cast("double")
    return r.select(
        "trace_id",
        F.log1p(sent).alias("log_sent"),
        F.sqrt(sent).alias("sqrt_sent"),
        F.when(F.col("received_bytes") != 0, sent / F.col("received_bytes")).alias("ratio"),
        F.least(F.greatest(bucket, F.lit(0)), F.lit(8)).cast("int").alias("size_bucket"),
        kb.alias("kb"),
    )


BYTES_FEATURES_SQL = f"""
SELECT trace_id, ln(1 + sent_bytes) AS log_sent, sqrt(sent_bytes) AS sqrt_sent,
  CASE WHEN received_bytes <> 0 THEN sent_bytes / received_bytes END AS ratio,
  CAST(least(greatest(floor(log10(1 + sent_bytes)), 0), 8) AS INTEGER) AS size_bucket,
  CAST(round(CAST(sent_bytes AS DECIMAL(38,6)) / 1024, 2) AS DOUBLE) AS kb
FROM {REQUESTS_SQL}
"""


def url_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scheme, host, port, path and query of each distinct URL."""
    from stratus.plans.base import table
    u = table(spark, base_dir, "access_log").select("url").distinct()
    return u.select("url", web.url_valid("url").alias("valid"), web.url_scheme("url").alias("scheme"),
                    web.url_host("url").alias("host"), web.url_port("url").alias("port"),
                    web.url_path("url").alias("path"), web.url_query("url").alias("query"))


_URL = web.URL_PATTERN
URL_PARTS_SQL = f"""
SELECT url, coalesce(regexp_matches(url, '{_URL}'), false) AS valid,
  CASE WHEN regexp_matches(url, '{_URL}') THEN lower(regexp_extract(url, '{_URL}', 1)) END AS scheme,
  CASE WHEN regexp_matches(url, '{_URL}') THEN lower(regexp_extract(url, '{_URL}', 2)) END AS host,
  CASE WHEN regexp_matches(url, '{_URL}') THEN CAST(regexp_extract(url, '{_URL}', 3) AS INTEGER) END AS port,
  CASE WHEN regexp_matches(url, '{_URL}') THEN regexp_extract(url, '{_URL}', 4) END AS path,
  CASE WHEN regexp_matches(url, '{_URL}') AND regexp_extract(url, '{_URL}', 5) <> ''
       THEN regexp_extract(url, '{_URL}', 6) END AS query
FROM (SELECT DISTINCT url FROM access_log)
"""


def user_agent_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised form, length, 40-character preview and emptiness of each user agent."""
    from stratus.plans.base import table
    u = table(spark, base_dir, "access_log").select("user_agent").distinct()
    norm = web.normalize_ws("user_agent")
    return (u.withColumn("norm", norm)
             .select("user_agent", "norm", F.char_length("norm").alias("length"),
                     F.substring("norm", 1, 40).alias("preview"),
                     F.col("norm").isin("", "-").alias("empty")))


USER_AGENT_NORMALIZE_SQL = r"""
WITH u AS (SELECT DISTINCT user_agent FROM access_log),
n AS (SELECT user_agent, regexp_replace(regexp_replace(lower(user_agent), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS norm FROM u)
SELECT user_agent, norm, CAST(length(norm) AS INTEGER) AS length, substr(norm, 1, 40) AS preview,
  norm IN ('', '-') AS empty
FROM n
"""


def ua_family(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client family of each distinct user agent by ordered substring rules."""
    r = requests(spark, base_dir, "user_agent")
    return (r.groupBy("user_agent").agg(F.count(F.lit(1)).alias("requests"))
             .select("user_agent", web.ua_family("user_agent").alias("family"), "requests"))


def _ua_family_sql() -> str:
    arms = []
    for family, needles in web.UA_FAMILY_RULES:
        cond = " OR ".join(f"contains(lower(user_agent), '{n}')" for n in needles)
        arms.append(f"WHEN {cond} THEN '{family}'")
    arms.append(r"WHEN regexp_replace(user_agent, '^\s+|\s+$', '', 'g') IN ('', '-') THEN 'empty'")
    return "CASE " + " ".join(arms) + " ELSE 'other' END"


UA_FAMILY_SQL = f"""
SELECT user_agent, {_ua_family_sql()} AS family, count(*) AS requests
FROM {REQUESTS_SQL} GROUP BY user_agent
"""


def sample_requests_by_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """A reproducible 1% sample: MD5 prefix of the trace id below 1% of 2^32."""
    r = requests(spark, base_dir, "ts", "status")
    prefix = F.conv(F.substring(F.md5(F.col("trace_id")), 1, 8), 16, 10).cast("bigint")
    return r.where(prefix < F.lit(42949673)).select("trace_id", "ts", "status")


SAMPLE_REQUESTS_BY_TRACE_SQL = f"""
SELECT trace_id, ts, status FROM {REQUESTS_SQL}
WHERE CAST(('0x' || substr(md5(trace_id), 1, 8)) AS UBIGINT) < 42949673
"""


def waf_rate_limit_ips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients with more than 50 requests in an epoch-aligned five-minute window."""
    r = requests(spark, base_dir, "ts", "client_ip")
    c = r.groupBy(F.window("ts", "5 minutes").start.alias("window_start"), "client_ip").agg(
        F.count(F.lit(1)).alias("requests"))
    return c.where(F.col("requests") > 50)


WAF_RATE_LIMIT_IPS_SQL = f"""
SELECT time_bucket(INTERVAL 5 minute, ts) AS window_start, client_ip, count(*) AS requests
FROM {REQUESTS_SQL} GROUP BY ALL HAVING count(*) > 50
"""


def availability_slo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily availability per service against a 99.9% objective, health checks excluded."""
    r = with_request_fields(requests(spark, base_dir, "ts", "target_group", "url", "status"))
    r = r.where(F.col("service").isNotNull() & ~F.coalesce(F.col("path") == web.HEALTH_CHECK_PATH, F.lit(False)))
    out = r.groupBy("day", "service").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("status") < 500).alias("good"))
    avail = F.col("good") / F.col("total")
    return out.select("day", "service", "total", "good", avail.alias("availability"),
                      (avail >= F.lit(0.999)).alias("met"))


AVAILABILITY_SLO_SQL = f"""
WITH r AS (SELECT {DAY_SQL} AS day, {SERVICE_SQL} AS service, {PATH_SQL} AS path, status FROM {REQUESTS_SQL})
SELECT day, service, count(*) AS total, count(*) FILTER (WHERE status < 500) AS good,
  count(*) FILTER (WHERE status < 500) / count(*) AS availability,
  count(*) FILTER (WHERE status < 500) / count(*) >= 0.999 AS met
FROM r WHERE service IS NOT NULL AND (path IS NULL OR path <> '/healthcheck') GROUP BY ALL
"""


STRESS_CLIENT = "10.200.0.15"


def stress_test_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-minute load, errors, exact p95 latency and megabytes of the load generator."""
    r = requests(spark, base_dir, "ts", "client_ip", "status", "target_time", "sent_bytes")
    r = r.where(F.col("client_ip") == STRESS_CLIENT).withColumn("minute", F.date_trunc("minute", "ts"))
    base = r.groupBy("minute").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") >= 500).alias("errors"),
        (F.sum("sent_bytes") / F.lit(1e6)).alias("sent_mb"))
    p95 = exact_quantiles(r.where(F.col("target_time") >= 0), ["minute"], "target_time", {"p95": 0.95})
    return (base.join(p95.select("minute", "p95"), "minute", "left")
                .select("minute", "requests", "errors", "p95", "sent_mb"))


STRESS_TEST_SUMMARY_SQL = f"""
SELECT date_trunc('minute', ts) AS minute, count(*) AS requests,
  count(*) FILTER (WHERE status >= 500) AS errors,
  quantile_cont(target_time, 0.95) FILTER (WHERE target_time >= 0) AS p95,
  sum(sent_bytes) / 1e6 AS sent_mb
FROM {REQUESTS_SQL} WHERE client_ip = '{STRESS_CLIENT}' GROUP BY ALL
"""


def client_trailing_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each non-health-check request, its client's requests and bytes in the hour up to it."""
    r = requests(spark, base_dir, "client_ip", "ts", "url", "sent_bytes")
    r = r.where(~web.is_health_check("url")).drop("url")
    return trailing_sums(r, ["client_ip"], "ts", 3600, {
        "n_last_hour": F.lit(1),
        "bytes_last_hour": F.col("sent_bytes"),
    }).select("trace_id", "client_ip", "ts", "n_last_hour", F.col("bytes_last_hour").cast("bigint"))


CLIENT_TRAILING_HOUR_SQL = f"""
WITH r AS (SELECT trace_id, client_ip, ts, sent_bytes FROM {REQUESTS_SQL}
           WHERE {PATH_SQL} IS DISTINCT FROM '/healthcheck')
SELECT trace_id, client_ip, ts,
  count(*) OVER w AS n_last_hour, CAST(sum(sent_bytes) OVER w AS BIGINT) AS bytes_last_hour
FROM r WINDOW w AS (PARTITION BY client_ip ORDER BY ts RANGE BETWEEN INTERVAL 1 hour PRECEDING AND CURRENT ROW)
"""


def web_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions of each visitor (client address and user agent) split by 30-minute pauses."""
    r = requests(spark, base_dir, "client_ip", "user_agent", "ts", "url")
    r = r.where(~web.is_health_check("url"))
    return sessionize(r, ["client_ip", "user_agent"], "ts", 30 * 60).select(
        "client_ip", "user_agent", "session_no", "session_start", "session_end", "requests")


WEB_SESSIONS_SQL = f"""
WITH r AS (SELECT client_ip, user_agent, ts FROM {REQUESTS_SQL}
           WHERE {PATH_SQL} IS DISTINCT FROM '/healthcheck'),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 minute THEN 1 ELSE 0 END AS brk
      FROM r WINDOW w AS (PARTITION BY client_ip, user_agent ORDER BY ts)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY client_ip, user_agent ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sn FROM g)
SELECT client_ip, user_agent, CAST(sn AS INTEGER) AS session_no, min(ts) AS session_start,
  max(ts) AS session_end, count(*) AS requests
FROM s GROUP BY client_ip, user_agent, sn
"""
