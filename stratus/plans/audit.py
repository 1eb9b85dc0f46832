"""Audit trail jobs: flattening, export, principals, sign-in bursts and identity links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions import web
from stratus.operators.dedup import distinct_by
from stratus.operators.graph import connected_components
from stratus.plans.base import table

EVENTS_SQL = "(SELECT DISTINCT ON (event_id) * FROM audit_events)"
PRINCIPAL_SQL = "coalesce(identity.user_name, identity.principal_id, 'service:' || event_source)"


def audit(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    """Distinct audit events (repeated deliveries share an event_id)."""
    return distinct_by(table(spark, base_dir, "audit_events"), "event_id", list(cols))


def principal() -> F.Column:
    """The acting principal: user name, else principal id, else 'service:' + source."""
    return F.coalesce(F.col("identity.user_name"), F.col("identity.principal_id"),
                      F.concat(F.lit("service:"), F.col("event_source")))


INGEST_COLUMNS = ["event_id", "event_time", "event_source", "event_name", "principal_type", "principal",
                  "account_id", "source_ip", "failed", "error_code", "read_only", "n_resources"]
INGEST_SCHEMA = ("event_id STRING, event_time TIMESTAMP, event_source STRING, event_name STRING, "
                 "principal_type STRING, principal STRING, account_id STRING, source_ip STRING, "
                 "failed BOOLEAN, error_code STRING, read_only BOOLEAN, n_resources INT")


def flat_audit_columns() -> list[F.Column | str]:
    """The columns of a typed row, from those of an audit event."""
    return ["event_id", "event_time", "event_source", "event_name",
            F.col("identity.type").alias("principal_type"), principal().alias("principal"),
            F.col("identity.account_id").alias("account_id"), "source_ip",
            F.col("error_code").isNotNull().alias("failed"), "error_code", "read_only",
            F.coalesce(F.size("resources"), F.lit(0)).cast("int").alias("n_resources")]


def flatten_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    a = audit(spark, base_dir, "event_time", "event_source", "event_name", "identity", "source_ip",
              "error_code", "read_only", "resources")
    return a.select(*flat_audit_columns())


def audit_log_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One typed row per audit event, landed as Parquet by day and event source."""
    from stratus.sources.sinks import job_folder, write_partitioned
    flat = flatten_audit(spark, base_dir)
    path = out_dir or f"{job_folder(spark, 'audit_log_ingest')}/audit"
    write_partitioned(flat.withColumn("day", F.to_date("event_time")), path, ["day", "event_source"])
    return spark.read.parquet(path).select(*INGEST_COLUMNS)


AUDIT_LOG_INGEST_SQL = f"""
SELECT event_id, event_time, event_source, event_name, identity.type AS principal_type, {PRINCIPAL_SQL} AS principal,
  identity.account_id AS account_id, source_ip, error_code IS NOT NULL AS failed, error_code, read_only,
  CAST(coalesce(len(resources), 0) AS INTEGER) AS n_resources
FROM {EVENTS_SQL}
"""


def audit_jsonl_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flattened audit events written as JSON lines and read back with a declared schema."""
    from stratus.sources.files import read_jsonl, write_jsonl
    from stratus.sources.sinks import job_folder
    path = out_dir or f"{job_folder(spark, 'audit_jsonl')}/audit_jsonl"
    write_jsonl(flatten_audit(spark, base_dir), path)
    return read_jsonl(spark, path, INGEST_SCHEMA)


AUDIT_JSONL_EXPORT_SQL = AUDIT_LOG_INGEST_SQL


def api_calls_by_principal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily calls, writes and errors per acting principal."""
    a = audit(spark, base_dir, "event_time", "event_source", "identity", "read_only", "error_code")
    return a.groupBy(F.to_date("event_time").alias("day"), principal().alias("principal")).agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("read_only") == F.lit(False)).alias("writes"),
        F.count_if(F.col("error_code").isNotNull()).alias("errors"))


API_CALLS_BY_PRINCIPAL_SQL = f"""
SELECT CAST(event_time AS DATE) AS day, {PRINCIPAL_SQL} AS principal, count(*) AS calls,
  count(*) FILTER (WHERE read_only = false) AS writes, count(*) FILTER (WHERE error_code IS NOT NULL) AS errors
FROM {EVENTS_SQL} GROUP BY ALL
"""


def root_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every action taken with the account root identity."""
    a = audit(spark, base_dir, "event_time", "event_source", "event_name", "source_ip", "identity", "error_code")
    return a.where(F.col("identity.type") == "Root").select(
        "event_id", "event_time", "event_source", "event_name", "source_ip",
        F.col("identity.mfa_used").alias("mfa_used"), "error_code")


ROOT_ACTIVITY_SQL = f"""
SELECT event_id, event_time, event_source, event_name, source_ip, identity.mfa_used AS mfa_used, error_code
FROM {EVENTS_SQL} WHERE identity.type = 'Root'
"""


def brute_force_logins(spark: SparkSession, base_dir: str, threshold: int = 5) -> DataFrame:
    """Source addresses with at least 5 failed sign-ins in an epoch-aligned ten-minute window."""
    a = audit(spark, base_dir, "event_time", "event_name", "error_code", "source_ip", "identity")
    f = a.where((F.col("event_name") == "Login") & F.col("error_code").isNotNull())
    g = f.groupBy("source_ip", F.window("event_time", "10 minutes").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("identity.user_name").alias("users"))
    return g.where(F.col("failures") >= threshold)


BRUTE_FORCE_LOGINS_SQL = f"""
SELECT source_ip, time_bucket(INTERVAL 10 minute, event_time) AS window_start, count(*) AS failures,
  count(DISTINCT identity.user_name) AS users
FROM {EVENTS_SQL} WHERE event_name = 'Login' AND error_code IS NOT NULL GROUP BY ALL HAVING count(*) >= 5
"""


def new_source_ips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source addresses active on the latest day that were never seen on an earlier day.

    The latest day is a scalar subquery (computed once, no join); the new
    addresses are a set difference of that day's addresses minus earlier ones.
    """
    a = audit(spark, base_dir, "event_time", "source_ip").withColumn("day", F.to_date("event_time"))
    last_day = a.agg(F.max("day")).scalar()
    on_last = a.where(F.col("day") == last_day)
    before = a.where(F.col("day") < last_day)
    fresh = on_last.select("source_ip").subtract(before.select("source_ip"))
    counts = on_last.groupBy("source_ip").agg(F.count(F.lit(1)).alias("events"))
    return counts.join(fresh, "source_ip", "left_semi")


NEW_SOURCE_IPS_SQL = f"""
WITH e AS (SELECT source_ip, CAST(event_time AS DATE) AS day FROM {EVENTS_SQL}),
l AS (SELECT max(day) AS d FROM e)
SELECT source_ip, count(*) FILTER (WHERE day = (SELECT d FROM l)) AS events FROM e GROUP BY source_ip
HAVING min(day) = (SELECT d FROM l)
"""


PARAMS_SCHEMA = ("bucketName STRING, key STRING, cluster STRING, service STRING, userName STRING, "
                 "forceNewDeployment BOOLEAN, instancesSet STRUCT<items: ARRAY<STRING>>")


def audit_params_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed fields extracted from the JSON request parameters of audit events."""
    a = audit(spark, base_dir, "request_params").where(F.col("request_params").isNotNull())
    p = F.from_json("request_params", PARAMS_SCHEMA)
    return a.withColumn("_p", p).select(
        "event_id", F.col("_p.bucketName").alias("bucket_name"), F.col("_p.key").alias("object_key"),
        F.col("_p.cluster").alias("cluster"), F.col("_p.service").alias("service"),
        F.col("_p.userName").alias("user_name"), F.col("_p.forceNewDeployment").alias("force_deploy"),
        F.size(F.col("_p.instancesSet.items")).cast("int").alias("instance_count"))


AUDIT_PARAMS_FLATTEN_SQL = f"""
WITH e AS (SELECT event_id, try(json(request_params)) AS j FROM {EVENTS_SQL} WHERE request_params IS NOT NULL)
SELECT event_id, json_extract_string(j, '$.bucketName') AS bucket_name, json_extract_string(j, '$.key') AS object_key,
  json_extract_string(j, '$.cluster') AS cluster, json_extract_string(j, '$.service') AS service,
  json_extract_string(j, '$.userName') AS user_name,
  CAST(json_extract(j, '$.forceNewDeployment') AS BOOLEAN) AS force_deploy,
  CAST(json_array_length(j, '$.instancesSet.items') AS INTEGER) AS instance_count
FROM e
"""


def audit_resources_unnest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per touched resource with its position; events without resources kept once."""
    a = audit(spark, base_dir, "event_name", "resources")
    x = a.select("event_id", "event_name", F.posexplode_outer("resources").alias("pos", "r"))
    return x.select("event_id", "event_name", F.col("pos").cast("int").alias("pos"),
                    F.col("r.arn").alias("arn"), F.col("r.rtype").alias("rtype"))


AUDIT_RESOURCES_UNNEST_SQL = f"""
WITH e AS (SELECT event_id, event_name, resources FROM {EVENTS_SQL})
SELECT event_id, event_name, CAST(i - 1 AS INTEGER) AS pos, resources[i].arn AS arn, resources[i].rtype AS rtype
FROM e, range(1, len(resources) + 1) t(i) WHERE len(resources) > 0
UNION ALL
SELECT event_id, event_name, NULL, NULL, NULL FROM e WHERE resources IS NULL OR len(resources) = 0
"""


def audit_resource_arrays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event: resource count, sorted distinct types, instance ids and a bucket flag."""
    a = audit(spark, base_dir, "resources")
    res = F.coalesce(F.col("resources"), F.array())
    types = F.array_sort(F.array_distinct(F.filter(F.transform(res, lambda r: r["rtype"]), lambda t: t.isNotNull())))
    inst = F.transform(F.filter(res, lambda r: r["rtype"] == "Instance"),
                       lambda r: F.element_at(F.split(r["arn"], "/"), -1))
    return a.select("event_id", F.size(res).cast("int").alias("n"), types.alias("rtypes"),
                    inst.alias("instance_ids"),
                    F.exists(res, lambda r: F.coalesce(r["rtype"] == "Bucket", F.lit(False))).alias("has_bucket"))


AUDIT_RESOURCE_ARRAYS_SQL = f"""
WITH e AS (SELECT event_id, coalesce(resources, []) AS res FROM {EVENTS_SQL})
SELECT event_id, CAST(len(res) AS INTEGER) AS n,
  list_sort(list_distinct(list_filter(list_transform(res, lambda r: r.rtype), lambda t: t IS NOT NULL))) AS rtypes,
  list_transform(list_filter(res, lambda r: r.rtype = 'Instance'), lambda r: regexp_extract(r.arn, '[^/]*$')) AS instance_ids,
  coalesce(list_bool_or(list_transform(res, lambda r: coalesce(r.rtype = 'Bucket', false))), false) AS has_bucket
FROM e
"""


def principal_ip_linking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identity groups: principals linked through shared source addresses."""
    a = audit(spark, base_dir, "error_code", "source_ip", "identity", "event_source")
    ok = a.where(F.col("error_code").isNull() & web.is_address("source_ip"))
    edges = ok.select(F.concat(F.lit("p:"), principal()).alias("src"),
                      F.concat(F.lit("ip:"), F.col("source_ip")).alias("dst")).distinct()
    cc = connected_components(edges)
    kinds = cc.groupBy("component").agg(
        F.count_if(F.col("vertex").startswith("p:")).alias("principals"),
        F.count_if(F.col("vertex").startswith("ip:")).alias("addresses"))
    p = cc.where(F.col("vertex").startswith("p:"))
    return p.join(kinds, "component").select(
        F.substring("vertex", 3, 1 << 30).alias("principal"), F.col("component").alias("group_id"),
        "principals", "addresses")


POLICY_SCHEMA = "principal STRING, policy STRUCT<Statement: ARRAY<STRUCT<Effect: STRING, Action: STRING, Resource: ARRAY<STRING>>>>"


def successful_uses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each resource a principal used an action on with success; null stands for calls that name none.

    The root identity is left out, as no policy can restrict it.
    """
    a = audit(spark, base_dir, "event_time", "event_source", "event_name", "identity", "resources", "error_code")
    a = a.where(F.col("error_code").isNull() & ~F.col("identity.type").eqNullSafe("Root"))
    arns = F.explode_outer(F.array_compact("resources.arn"))
    uses = a.select(principal().alias("principal"), F.concat_ws(":", "event_source", "event_name").alias("action"), arns.alias("arn"), "event_time")
    return uses.groupBy("principal", "action", "arn").agg(F.max("event_time").alias("last_used"))


def forbidden_uses(uses: DataFrame, policies: DataFrame) -> DataFrame:
    """The uses that policies, one document per principal, do not allow."""
    statements = policies.select("principal", F.explode("policy.Statement").alias("s")).where("s.Effect = 'Allow'")
    allowed = statements.select("principal", F.col("s.Action").alias("action"), F.explode("s.Resource").alias("arn"))
    everything = allowed.where("arn = '*'").drop("arn")
    return uses.join(allowed, ["principal", "action", "arn"], "left_anti").join(everything, ["principal", "action"], "left_anti")


def least_privilege_policies(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The smallest policy that still allows each principal all it did with success.

    Writes one JSON policy document per principal (below ``policies``) and the
    same grants as a table (below ``grants``), which is returned.  Every successful
    call is checked against the written documents.
    """
    from stratus.sources.files import read_jsonl, write_jsonl
    from stratus.sources.sinks import job_folder
    root = out_dir or job_folder(spark, "least_privilege_policies")
    uses = successful_uses(spark, base_dir)
    unnamed = F.bool_or(F.col("arn").isNull())
    resources = F.when(unnamed, F.array(F.lit("*"))).otherwise(F.array_sort(F.collect_list("arn")))
    grants = uses.groupBy("principal", "action").agg(resources.alias("resources"), F.max("last_used").alias("last_used"))
    grants.write.parquet(f"{root}/grants")
    grants = spark.read.parquet(f"{root}/grants")
    statement = F.struct(F.lit("Allow").alias("Effect"), F.col("action").alias("Action"), F.col("resources").alias("Resource"))
    documents = grants.groupBy("principal").agg(F.struct(F.array_sort(F.collect_list(statement)).alias("Statement")).alias("policy"))
    write_jsonl(documents, f"{root}/policies")
    forbidden = forbidden_uses(uses, read_jsonl(spark, f"{root}/policies", POLICY_SCHEMA)).count()
    if forbidden:
        raise RuntimeError(f"the written policies forbid {forbidden} uses that succeeded")
    return grants


LEAST_PRIVILEGE_POLICIES_SQL = f"""
WITH e AS (SELECT {PRINCIPAL_SQL} AS principal, event_source || ':' || event_name AS action, event_time,
             list_filter(list_transform(coalesce(resources, []), lambda r: r.arn), lambda x: x IS NOT NULL) AS arns
           FROM {EVENTS_SQL} WHERE error_code IS NULL AND identity.type IS DISTINCT FROM 'Root')
SELECT principal, action, CASE WHEN min(len(arns)) = 0 THEN ['*'] ELSE list_sort(list_distinct(flatten(list(arns)))) END AS resources,
  max(event_time) AS last_used FROM e GROUP BY ALL
"""
