"""URL filter: rules by host and path, and a path-template tree for all other URLs.

The paths of a host form a tree of segments.  Segments that vary (numbers,
hashes, rare names) become wildcards.  A branch stays on its own only if its
labelled URLs are blocked significantly more or less often than those of its
parent; all others are merged into the wildcard branch.  A template is rejected
if the blocked share of its labelled URLs is high.  The share is smoothed towards
that of the parent, and a host's towards one half, so a few labels are not
enough, and a template without labels is judged like its nearest labelled ancestor.
Segments that all paths of a template share are one step, however many they are.
Repeated rows count, and are judged, each time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.session import work_root

# Host and path rules: the longest rule that fits decides.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
AUTHORITY = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
VARIES = r"^(?:[0-9]+|[0-9a-fA-F-]{8,}|.*[0-9]{3,}.*|.{40,})$"


def host_of(url: Column) -> Column:
    """Lower-case host (A-Z) of a URL; empty for null and without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, AUTHORITY, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, AUTHORITY, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for the host or a parent domain whose path starts the URL's path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def segments_of(path: Column) -> Column:
    """The segments of a path, variable ones as wildcards."""
    return F.transform(F.split(F.regexp_replace(path, "^/", ""), "/"), lambda part: F.regexp_replace(part, VARIES, "*"))


def may_split(labelled: Column, blocked: Column, z: float) -> Column:
    """Whether any branch could differ significantly: the clearest would hold all blocked or all allowed URLs."""
    share = F.try_divide(blocked, labelled)
    spread = F.greatest(share * (1 - share), F.lit(0.01))
    return F.coalesce(F.greatest((1 - share) * (1 - share) * blocked, share * share * (labelled - blocked)) > z * z * spread, F.lit(False))


def shared_segments(tree: DataFrame) -> DataFrame:
    """How many further segments the paths of each template share, as far as they reach."""
    keys = ["host", "template"]
    rest = F.slice("segments", F.col("level") + 1, F.size("segments")).alias("rest")
    paths = tree.select(*keys, rest)
    last = paths.groupBy(*keys).agg(F.max("rest").alias("last"))  # no path goes on where this one ends
    differs = F.array_position(F.zip_with("rest", "last", lambda a, b: F.coalesce(a != b, F.lit(False))), True)
    shared = F.coalesce(F.min(F.when(differs > 0, differs - 1)), F.max(F.size("rest"))).cast("int").alias("shared")
    return paths.join(last, keys).groupBy(*keys).agg(shared)


def rejected_paths(counts: DataFrame, z: float, weight: float, reject: float) -> DataFrame:
    """The path patterns to reject (host, segments), from ``counts`` (host, segments, labelled, blocked).

    The tree of a host grows as long as a template may still split and has longer paths.
    """
    totals = [F.sum(c).alias(c) for c in ("labelled", "blocked")]

    def smoothed(parent: Column) -> Column:
        return (F.col("blocked") + weight * parent) / (F.col("labelled") + weight)

    hosts = counts.groupBy("host").agg(*totals).where("labelled > 0").select(
        "host", smoothed(F.lit(0.5)).alias("purity"), may_split(F.col("labelled"), F.col("blocked"), z).alias("open"))
    tree = counts.join(hosts, "host").withColumns({"template": F.array().cast("array<string>"), "level": F.lit(0)}).checkpoint()
    done = []
    while True:
        tree = tree.join(shared_segments(tree), ["host", "template"]).withColumn("level", F.col("level") + F.col("shared")).drop("shared")
        growing = F.col("open") & (F.size("segments") > F.col("level"))
        done.append(tree.where(~growing & (F.col("purity") >= reject)).select("host", "segments"))
        tree = tree.where(growing)
        if tree.isEmpty():
            return reduce(DataFrame.unionByName, done)
        tree = tree.withColumn("segment", F.get("segments", "level"))
        branches = tree.groupBy("host", "template", "segment", "purity").agg(*totals)
        parents = branches.groupBy("host", "template").agg(F.sum("labelled").alias("all"), F.sum("blocked").alias("bad"))
        share = F.try_divide("bad", "all")
        error = F.sqrt(F.greatest(share * (1 - share), F.lit(0.01)) / F.nullif("labelled", F.lit(0)))
        differs = F.coalesce(F.abs(F.try_divide("blocked", "labelled") - share) > z * error, F.lit(False))
        named = branches.join(parents, ["host", "template"]).withColumn(
            "grown", F.concat("template", F.array(F.when(differs, F.col("segment")).otherwise("*"))))
        grown = named.groupBy("host", "grown").agg(F.first("purity").alias("parent"), *totals).select(
            "host", "grown", smoothed(F.col("parent")).alias("purity"), may_split(F.col("labelled"), F.col("blocked"), z).alias("open"))
        found = named.select("host", "template", "segment", "grown").join(grown, ["host", "grown"])
        tree = (tree.drop("purity", "open").join(found, ["host", "template", "segment"])
                .select("host", "segments", "labelled", "blocked", "purity", "open", F.col("grown").alias("template"),
                        (F.col("level") + 1).alias("level")).checkpoint())


def judge(pages: DataFrame, rules: dict[str, str] = RULES, z: float = 3.0, weight: float = 5.0,
          reject: float = 0.8) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) for each row of ``pages`` (page_id, url).

    URLs that a rule fits get its verdict and serve as the labelled ones; the
    others are blocked if their template is rejected.  Null URLs and those
    without a host are allowed.
    """
    work_root(pages.sparkSession)  # checkpoints need a folder
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    named = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = named.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    given = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        given = F.when(F.col("rule") == rule, verdict).otherwise(given)
    urls = ruled.withColumn("given", given).withColumn("segments", segments_of(F.col("path")))
    counts = urls.groupBy("host", "segments").agg(
        F.count("given").alias("labelled"), F.count_if(F.col("given") == "block").alias("blocked")).checkpoint()
    rejected = rejected_paths(counts, z, weight, reject).withColumn("rejected", F.lit(True))
    return urls.join(rejected, ["host", "segments"], "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("given", F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict"))
