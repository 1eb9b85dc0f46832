"""Reports that join requests with tasks, address ranges, labels, metrics,
application logs, network flows and the audit trail.

Small dimension tables (tasks, address ranges) are joined with plain equi-joins
or bucketed range joins, so Spark broadcasts them only when its size-checked
threshold allows and otherwise shuffles; large facts are aggregated before
they are joined whenever the report allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions import web
from stratus.functions.records import parse_app_lines
from stratus.operators.dedup import distinct_by
from stratus.operators.joins import asof_join, interval_join, range_lookup
from stratus.plans.base import (DAY_SQL, REQUESTS_SQL, SERVICE_SQL, requests, table,
                                with_request_fields)
from stratus.plans.metrics import CURRENT_POINTS_SQL, current_points

_V4 = web.IPV4_PATTERN
IPV4_NUMBER_SQL = (
    f"CASE WHEN regexp_matches(client_ip, '{_V4}') "
    + "".join(f"AND CAST(regexp_extract(client_ip, '{_V4}', {i}) AS BIGINT) <= 255 " for i in range(1, 5))
    + "THEN " + " + ".join(f"CAST(regexp_extract(client_ip, '{_V4}', {i}) AS BIGINT) * {1 << (8 * (4 - i))}"
                          for i in range(1, 5)) + " END"
)


def with_country(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add the country of each client_ip from non-overlapping IPv4 ranges (null if none)."""
    r = ranges.select("ip_from", "ip_to", "country")
    return range_lookup(df, web.ipv4_number("client_ip"), r, "ip_from", "ip_to").drop("ip_from", "ip_to")


def client_geo_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests and distinct clients per country of the client address."""
    r = requests(spark, base_dir, "client_ip")
    j = with_country(r, table(spark, base_dir, "ip_ranges"))
    return j.groupBy("country").agg(F.count(F.lit(1)).alias("requests"),
                                    F.count_distinct("client_ip").alias("clients"))


CLIENT_GEO_LOOKUP_SQL = f"""
WITH r AS (SELECT client_ip, {IPV4_NUMBER_SQL} AS n FROM {REQUESTS_SQL})
SELECT g.country, count(*) AS requests, count(DISTINCT r.client_ip) AS clients
FROM r LEFT JOIN ip_ranges g ON r.n BETWEEN g.ip_from AND g.ip_to GROUP BY g.country
"""


def access_enrich_star(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per serving task's service and image version and client country."""
    r = requests(spark, base_dir, "target_ip", "client_ip", "status", "target_time")
    tasks = table(spark, base_dir, "tasks").select(
        F.col("private_ip").alias("target_ip"), "service", "image_tag")
    j = with_country(r.join(tasks, "target_ip"), table(spark, base_dir, "ip_ranges"))
    return j.groupBy("service", "image_tag", "country").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") >= 500).alias("errors"),
        F.avg(F.when(F.col("target_time") >= 0, F.col("target_time"))).alias("mean_target_s"))


ACCESS_ENRICH_STAR_SQL = f"""
WITH r AS (SELECT *, {IPV4_NUMBER_SQL} AS n FROM {REQUESTS_SQL})
SELECT t.service, t.image_tag, g.country, count(*) AS requests,
  count(*) FILTER (WHERE r.status >= 500) AS errors,
  avg(CASE WHEN r.target_time >= 0 THEN r.target_time END) AS mean_target_s
FROM r JOIN tasks t ON r.target_ip = t.private_ip
LEFT JOIN ip_ranges g ON r.n BETWEEN g.ip_from AND g.ip_to
GROUP BY ALL
"""


def labeled_access_semi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests from addresses labelled as bots, each request once."""
    r = requests(spark, base_dir, "client_ip", "ts", "status")
    bots = table(spark, base_dir, "bot_labels").where(F.col("is_bot") == 1).select("client_ip")
    return r.join(bots, "client_ip", "left_semi").select("trace_id", "client_ip", "ts", "status")


LABELED_ACCESS_SEMI_SQL = f"""
SELECT trace_id, client_ip, ts, status FROM {REQUESTS_SQL} r
WHERE EXISTS (SELECT 1 FROM bot_labels b WHERE b.is_bot = 1 AND b.client_ip = r.client_ip)
"""


def unlabeled_clients_anti(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client addresses with traffic but no analyst label, with their request counts."""
    r = requests(spark, base_dir, "client_ip")
    counts = r.groupBy("client_ip").agg(F.count(F.lit(1)).alias("requests"))
    labels = table(spark, base_dir, "bot_labels").select("client_ip")
    return counts.join(labels, "client_ip", "left_anti")


UNLABELED_CLIENTS_ANTI_SQL = f"""
SELECT client_ip, count(*) AS requests FROM {REQUESTS_SQL} r
WHERE NOT EXISTS (SELECT 1 FROM bot_labels b WHERE b.client_ip = r.client_ip)
GROUP BY client_ip
"""


def error_rate_by_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily 5xx rate of each serving address with its task, service and image tag."""
    r = with_request_fields(requests(spark, base_dir, "ts", "target_ip", "target_status"))
    daily = (r.where(F.col("target_ip").isNotNull()).groupBy("day", "target_ip")
              .agg(F.count(F.lit(1)).alias("requests"),
                   F.count_if(F.col("target_status").between(500, 599)).alias("errors")))
    tasks = table(spark, base_dir, "tasks").select(
        F.col("private_ip").alias("target_ip"), "task_id", "service", "image_tag")
    return daily.join(tasks, "target_ip", "left").select(
        "day", "target_ip", "task_id", "service", "image_tag", "requests", "errors",
        (F.col("errors") / F.col("requests")).alias("error_rate"))


ERROR_RATE_BY_TARGET_SQL = f"""
WITH d AS (SELECT {DAY_SQL} AS day, target_ip, count(*) AS requests,
             count(*) FILTER (WHERE target_status BETWEEN 500 AND 599) AS errors
           FROM {REQUESTS_SQL} WHERE target_ip IS NOT NULL GROUP BY ALL)
SELECT d.day, d.target_ip, t.task_id, t.service, t.image_tag, d.requests, d.errors,
  d.errors / d.requests AS error_rate
FROM d LEFT JOIN tasks t ON d.target_ip = t.private_ip
"""


def idle_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tasks that never served a request while they were running."""
    tasks = table(spark, base_dir, "tasks")
    acc = table(spark, base_dir, "access_log").select("target_ip", "ts").where(F.col("target_ip").isNotNull())
    t = tasks.select("task_id", "private_ip", "started_at", "stopped_at")
    during = ((F.col("target_ip") == F.col("private_ip")) & (F.col("ts") >= F.col("started_at"))
              & (F.col("stopped_at").isNull() | (F.col("ts") < F.col("stopped_at"))))
    served = acc.join(t, during).select("task_id").distinct()
    return (tasks.join(served, "task_id", "left_anti")
                 .select("task_id", "service", "private_ip", "started_at", "stopped_at"))


IDLE_TASKS_SQL = """
SELECT task_id, service, private_ip, started_at, stopped_at FROM tasks t
WHERE NOT EXISTS (SELECT 1 FROM access_log a WHERE a.target_ip = t.private_ip
                  AND a.ts >= t.started_at AND (t.stopped_at IS NULL OR a.ts < t.stopped_at))
"""


def heavy_hitter_ips(spark: SparkSession, base_dir: str, share: float = 0.01, counters: int = 10_000) -> DataFrame:
    """Clients above 1% of a day's requests, from one mergeable frequency sketch a day.

    A sketch with ``counters`` counters is off by less than 3.5 / ``counters`` of
    the day's requests.  Listing estimates from twice that below ``share``
    finds every client at or above it and none that is clearly below.
    """
    r = with_request_fields(requests(spark, base_dir, "ts", "client_ip"))
    least = share - 7 / counters
    top = F.expr(f"approx_top_k(client_ip, {int(1 / least) + 1}, {counters})")
    days = r.groupBy("day").agg(F.count(F.lit(1)).alias("total"), top.alias("top"))
    return days.select("day", "total", F.inline("top").alias("client_ip", "requests")).where(
        F.col("requests") >= F.col("total") * least).select("day", "client_ip", "requests")


def request_asof_cpu(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each served request with its task's latest CPU reading from the 10 minutes up to it."""
    r = requests(spark, base_dir, "ts", "target_ip").where(F.col("target_ip").isNotNull())
    tasks = table(spark, base_dir, "tasks").select(F.col("private_ip").alias("target_ip"), "task_id")
    r = r.join(tasks, "target_ip", "left").drop("target_ip")
    cpu = current_points(spark, base_dir, "CPUUtilization").select(
        F.col("resource_id").alias("task_id"), F.col("ts").alias("cpu_ts"), F.col("value").alias("cpu"))
    j = asof_join(r, cpu, [("task_id", "task_id")], "ts", "cpu_ts", 600, ["cpu"])
    return j.select("trace_id", "task_id", "cpu_ts", "cpu")


REQUEST_ASOF_CPU_SQL = f"""
WITH r AS (SELECT DISTINCT trace_id, ts, target_ip FROM access_log WHERE target_ip IS NOT NULL),
rt AS (SELECT r.trace_id, r.ts, t.task_id FROM r LEFT JOIN tasks t ON r.target_ip = t.private_ip),
c AS (SELECT resource_id, ts, value FROM ({CURRENT_POINTS_SQL}) WHERE metric = 'CPUUtilization'),
m AS (SELECT rt.trace_id, arg_max(c.ts, c.ts) AS cpu_ts, arg_max(c.value, c.ts) AS cpu
      FROM rt JOIN c ON c.resource_id = rt.task_id AND c.ts <= rt.ts AND rt.ts - c.ts < INTERVAL 10 minute
      GROUP BY rt.trace_id)
SELECT rt.trace_id, rt.task_id, m.cpu_ts, m.cpu FROM rt LEFT JOIN m USING (trace_id)
"""


def request_log_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and service: requests, those logged by the application, and those with an app error."""
    r = with_request_fields(requests(spark, base_dir, "ts", "target_group"))
    r = r.where(F.col("target_group").isNotNull())
    # Repeated lines cannot change whether a request was logged or had an error.
    lines = parse_app_lines(table(spark, base_dir, "app_log").select("event_id", "message")
                            .where(F.col("message").startswith("{")))
    per_trace = (lines.where((F.col("kind") == "json") & F.col("trace_id").isNotNull())
                      .groupBy("trace_id")
                      .agg(F.max(F.coalesce(F.col("level") == "ERROR", F.lit(False))).alias("_err")))
    j = r.join(per_trace, "trace_id", "left")
    return j.groupBy("day", "service").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("_err").isNotNull()).alias("logged"),
        F.count_if(F.coalesce(F.col("_err"), F.lit(False))).alias("app_errors"))


REQUEST_LOG_JOIN_SQL = f"""
WITH a AS (SELECT DISTINCT event_id, message FROM app_log),
v AS (SELECT try(json(message)) AS js FROM a WHERE starts_with(message, '{{')),
j AS (SELECT json_extract_string(js, '$.trace_id') AS trace_id,
             upper(json_extract_string(js, '$.level')) AS level
      FROM v WHERE js IS NOT NULL AND json_type(js) = 'OBJECT'),
t AS (SELECT trace_id, bool_or(coalesce(level = 'ERROR', false)) AS err FROM j
      WHERE trace_id IS NOT NULL GROUP BY trace_id)
SELECT {DAY_SQL} AS day, {SERVICE_SQL} AS service, count(*) AS requests,
  count(*) FILTER (WHERE t.err IS NOT NULL) AS logged, count(*) FILTER (WHERE t.err) AS app_errors
FROM {REQUESTS_SQL} r LEFT JOIN t USING (trace_id) WHERE r.target_group IS NOT NULL GROUP BY ALL
"""


def _flows_ok(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "flow_logs").where(F.col("log_status") == "OK").distinct()


def ips_in_access_and_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Addresses that reached the load balancer and were also rejected by network rules."""
    rejects = _flows_ok(spark, base_dir).where(F.col("action") == "REJECT")
    counts = rejects.groupBy(F.col("srcaddr").alias("ip")).agg(F.count(F.lit(1)).alias("rejected_flows"))
    clients = table(spark, base_dir, "access_log").select(F.col("client_ip").alias("ip"))
    both = clients.intersect(rejects.select(F.col("srcaddr").alias("ip")))
    return both.join(counts, "ip")


IPS_IN_ACCESS_AND_REJECTS_SQL = """
WITH f AS (SELECT DISTINCT * FROM flow_logs WHERE log_status = 'OK' AND action = 'REJECT'),
c AS (SELECT srcaddr AS ip, count(*) AS rejected_flows FROM f GROUP BY srcaddr)
SELECT ip, rejected_flows FROM c WHERE ip IN (SELECT client_ip FROM access_log)
"""


def ip_sets_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every address seen by the load balancer, the network or the audit trail, with where."""
    acc = table(spark, base_dir, "access_log").select(F.col("client_ip").alias("ip"), F.lit("a").alias("src"))
    fl = table(spark, base_dir, "flow_logs")
    flows = (fl.select(F.col("srcaddr").alias("ip"), F.lit("f").alias("src"))
               .unionByName(fl.select(F.col("dstaddr").alias("ip"), F.lit("f").alias("src"))))
    aud = (table(spark, base_dir, "audit_events").where(web.is_address("source_ip"))
           .select(F.col("source_ip").alias("ip"), F.lit("u").alias("src")))
    allrows = acc.unionByName(flows).unionByName(aud).where(F.col("ip").isNotNull()).distinct()
    return allrows.groupBy("ip").agg(
        F.max(F.col("src") == "a").alias("in_access"), F.max(F.col("src") == "f").alias("in_flows"),
        F.max(F.col("src") == "u").alias("in_audit"))


IP_SETS_UNION_SQL = r"""
WITH u AS (SELECT client_ip AS ip, 'a' AS src FROM access_log
           UNION SELECT srcaddr, 'f' FROM flow_logs UNION SELECT dstaddr, 'f' FROM flow_logs
           UNION SELECT source_ip, 'u' FROM audit_events
             WHERE regexp_matches(source_ip, '^[0-9.]+$') OR contains(source_ip, ':'))
SELECT ip, bool_or(src = 'a') AS in_access, bool_or(src = 'f') AS in_flows, bool_or(src = 'u') AS in_audit
FROM u WHERE ip IS NOT NULL GROUP BY ip
"""


def deployments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful UpdateService calls with the cluster and service they deployed."""
    a = distinct_by(table(spark, base_dir, "audit_events"), "event_id",
                    ["event_time", "event_name", "error_code", "request_params"])
    p = F.from_json("request_params", "cluster STRING, service STRING")
    d = (a.where((F.col("event_name") == "UpdateService") & F.col("error_code").isNull())
          .withColumn("_p", p)
          .select("event_id", "event_time", F.col("_p.cluster").alias("cluster"),
                  F.col("_p.service").alias("service")))
    return d.where(F.col("cluster").isNotNull() & F.col("service").isNotNull())


def deploy_error_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """5xx rate of each deployed service in the half hour before and after the deployment."""
    dep = deployments(spark, base_dir)
    win = dep.select("event_id", "event_time", F.col("cluster").alias("_dc"), F.col("service").alias("_ds"),
                     (F.col("event_time") - F.expr("INTERVAL 30 MINUTES")).alias("_from"))
    r = table(spark, base_dir, "access_log")
    r = r.select("trace_id", F.col("ts").alias("_ts"), web.lb_cluster("lb_name").alias("_rc"),
                 web.service_of("target_group").alias("_rs"), F.col("status").alias("_st"))
    # Repeated log rows are dropped after the join, which leaves few requests.
    pairs = interval_join(win, r, [("_dc", "_rc"), ("_ds", "_rs")], "_from", "_ts", 3600).distinct()
    after = F.col("_ts") >= F.col("event_time")
    five = F.col("_st").between(500, 599)
    agg = pairs.groupBy("event_id").agg(
        F.count_if(~after).alias("before_requests"), F.count_if(~after & five).alias("_b5"),
        F.count_if(after).alias("after_requests"), F.count_if(after & five).alias("_a5"))
    out = dep.join(agg, "event_id", "left").fillna(0, ["before_requests", "after_requests", "_b5", "_a5"])
    def rate(n, e):
        return F.when(F.col(n) > 0, F.col(e) / F.col(n))
    return out.select("event_id", "event_time", "cluster", "service", "before_requests",
                      rate("before_requests", "_b5").alias("before_rate"), "after_requests",
                      rate("after_requests", "_a5").alias("after_rate"))


DEPLOY_ERROR_IMPACT_SQL = f"""
WITH d AS (SELECT DISTINCT event_id, event_time, json_extract_string(request_params, '$.cluster') AS cluster,
             json_extract_string(request_params, '$.service') AS service
           FROM audit_events WHERE event_name = 'UpdateService' AND error_code IS NULL),
d2 AS (SELECT * FROM d WHERE cluster IS NOT NULL AND service IS NOT NULL),
r AS (SELECT ts, split_part(lb_name, '/', 2) AS cluster, {SERVICE_SQL} AS service, status FROM {REQUESTS_SQL}),
j AS (SELECT d2.event_id,
        count(r.ts) FILTER (WHERE r.ts < d2.event_time) AS br,
        count(r.ts) FILTER (WHERE r.ts < d2.event_time AND r.status BETWEEN 500 AND 599) AS b5,
        count(r.ts) FILTER (WHERE r.ts >= d2.event_time) AS ar,
        count(r.ts) FILTER (WHERE r.ts >= d2.event_time AND r.status BETWEEN 500 AND 599) AS a5
      FROM d2 LEFT JOIN r ON r.cluster = d2.cluster AND r.service = d2.service
        AND r.ts >= d2.event_time - INTERVAL 30 minute AND r.ts < d2.event_time + INTERVAL 30 minute
      GROUP BY d2.event_id)
SELECT d2.event_id, d2.event_time, d2.cluster, d2.service, j.br AS before_requests,
  CASE WHEN j.br > 0 THEN j.b5 / j.br END AS before_rate, j.ar AS after_requests,
  CASE WHEN j.ar > 0 THEN j.a5 / j.ar END AS after_rate
FROM d2 JOIN j USING (event_id)
"""
