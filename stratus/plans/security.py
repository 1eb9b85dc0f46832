"""Requests that look like attacks, and the addresses behind them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.web import fully_decoded, ipv4_number
from stratus.plans.access import waf_rate_limit_ips
from stratus.plans.audit import audit, brute_force_logins
from stratus.plans.base import requests
from stratus.plans.network import ok_flows, port_scan_sources

# What each kind of attack looks like in a decoded request target; case never matters.
# A path step of two dots, with a separator or an end of the target on either side.
TRAVERSAL = r"(^|[/\\?&=])\.\.([/\\?&=]|\z)"
# A quote that ends a text value, followed by a new statement, a comment or a further condition.
INJECTION = r"(?i)'[ \t\n\x0B\f\r+]*(;|--|(or|and|union)(?![A-Za-z0-9_]))"
# A path part that starts with a dot, but for the current and parent folder and /.well-known/.
HIDDEN_FILE = r"(?i)^[^?]*?(?<![^/])\.(?!(\.|well-known)?([/?]|\z))[^/?]*"


def attack_request_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests that try path traversal, SQL injection or hidden files, and whether they were answered.

    Targets are decoded until no escape is left, so wrapping an attack in more
    layers of encoding does not hide it.
    """
    rows = requests(spark, base_dir, "url", "client_ip", "ts", "status").where(F.col("url") != "-")
    target = fully_decoded(F.regexp_replace("url", "^[^:/?#]+://[^/?#]*", ""))
    kinds = {"traversal": TRAVERSAL, "injection": INJECTION, "hidden_file": HIDDEN_FILE}
    found = F.array_compact(F.array(*[F.when(F.col("target").rlike(pattern), F.lit(kind)) for kind, pattern in kinds.items()]))
    return rows.withColumn("target", target).select(
        "trace_id", F.explode(found).alias("kind"), "client_ip", "ts", "status", F.col("status").between(200, 399).alias("answered"))


# Private IPv4 networks: first address and number of leading bits that count.
PRIVATE_NETWORKS = {"10.0.0.0": 8, "172.16.0.0": 12, "192.168.0.0": 16}


def is_private(address: str) -> Column:
    """The address lies in a private IPv4 network; false for any other text."""
    found = [F.shiftright(ipv4_number(address), 32 - bits) == F.shiftright(ipv4_number(F.lit(first)), 32 - bits)
             for first, bits in PRIVATE_NETWORKS.items()]
    return F.coalesce(reduce(Column.__or__, found), F.lit(False))


def threat_source_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every address that attacks the web, network or sign-in side, with what it still got through.

    Signals and activity are one set of rows, added up by address in a single
    shuffle, so an address with very much traffic is combined before it moves.
    """
    def signal(name: str, rows: DataFrame, address: str) -> DataFrame:
        return rows.select(F.col(address).alias("address"), F.lit(name).alias("signal"))

    def activity(rows: DataFrame, address: str, when: str, passed: dict[str, Column]) -> DataFrame:
        return rows.select(F.col(address).alias("address"), F.col(when).alias("at"), *[c.alias(name) for name, c in passed.items()])

    parts = [
        signal("attack", attack_request_scan(spark, base_dir), "client_ip"),
        signal("login", brute_force_logins(spark, base_dir), "source_ip"),
        signal("rate", waf_rate_limit_ips(spark, base_dir), "client_ip"),
        signal("scan", port_scan_sources(spark, base_dir), "srcaddr"),
        activity(requests(spark, base_dir, "client_ip", "ts", "status"), "client_ip", "ts",
                 {"answered_requests": F.col("status").between(200, 399)}),
        activity(ok_flows(spark, base_dir), "srcaddr", "start_ts", {"accepted_flows": F.col("action") == "ACCEPT"}),
        activity(audit(spark, base_dir, "source_ip", "event_time", "error_code"), "source_ip", "event_time",
                 {"successful_calls": F.col("error_code").isNull()}),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).where(F.col("address").isNotNull())
    totals = rows.groupBy("address").agg(
        F.array_sort(F.collect_set("signal")).alias("signals"),
        *[F.count_if(F.col(c)).alias(c) for c in ("answered_requests", "accepted_flows", "successful_calls")],
        F.min("at").alias("first_seen"), F.max("at").alias("last_seen"))
    return totals.where(F.size("signals") > 0).select(
        "address", "signals", is_private("address").alias("internal"), "answered_requests", "accepted_flows", "successful_calls",
        "first_seen", "last_seen")
