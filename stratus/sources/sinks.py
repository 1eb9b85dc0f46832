"""Sinks: day-partitioned Parquet tables, quarantine folders and keyed tables.

Partitioned writes use dynamic partition overwrite, so a run replaces only the
partitions present in its output and leaves every other partition's files in
place.  Keyed tables are kept as immutable snapshots: a merge reads the current
snapshot, combines it with the incoming rows (latest version per key wins,
deletions kept as tombstones so replays cannot resurrect a key) and writes the
next snapshot.  A reader never sees a half-written table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.session import new_work_dir


def write_partitioned(df: DataFrame, path: str, by: list[str], fmt: str = "parquet", gather: bool = True) -> None:
    """Write ``df`` partitioned by ``by``, replacing only the partitions it contains.

    Rows are gathered by partition first, in files of a sensible size, instead
    of one file per task and partition; without ``gather`` they stay where they are.
    """
    ((df.hint("rebalance", *by) if gather else df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*by).format(fmt).save(path))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _snapshots(spark: SparkSession, table: str) -> list[int]:
    fs, p = _fs(spark, table)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("snapshot=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_keyed(spark: SparkSession, table: str) -> DataFrame | None:
    """Live rows of the latest snapshot of a keyed table (None when there is none)."""
    snaps = _snapshots(spark, table)
    if not snaps:
        return None
    df = spark.read.parquet(f"{table.rstrip('/')}/snapshot={snaps[-1]}")
    return df.where(~F.col("_deleted")).drop("_deleted")


def merge_keyed(spark: SparkSession, table: str, incoming: DataFrame, keys: list[str],
                order: list[str], deleted: Column | None = None, united: str | None = None) -> DataFrame:
    """Merge ``incoming`` into the keyed table at ``table`` and return its live rows.

    Per key the row greatest by ``order`` wins, whether it is already stored or
    incoming; ``deleted`` marks incoming rows that delete their key.  Applying
    the same rows again, or in any split ordered by ``order``, yields the same
    table.  ``united`` names an array column that holds the distinct elements
    of all rows of a key instead of those of the winner.
    """
    snaps = _snapshots(spark, table)
    inc = incoming.withColumn("_deleted", F.coalesce(deleted, F.lit(False)) if deleted is not None
                              else F.lit(False))
    inc = inc.drop(*[c for c in inc.columns if c.startswith("_") and c != "_deleted"])
    if snaps:
        cur = spark.read.parquet(f"{table.rstrip('/')}/snapshot={snaps[-1]}")
        both = cur.unionByName(inc.select(*cur.columns))
    else:
        both = inc
    cols = [c for c in both.columns if c not in keys]
    best = F.max(F.struct(*[F.col(c) for c in order],
                          *[F.col(c).alias(f"_v_{c}") for c in cols]))
    parts = [F.array_sort(F.array_distinct(F.flatten(F.collect_list(united)))).alias("_u")] if united else []
    merged = both.groupBy(*keys).agg(best.alias("_b"), *parts).select(
        *keys, *[F.col("_u" if c == united else f"_b._v_{c}").alias(c) for c in cols])
    nxt = (snaps[-1] + 1) if snaps else 0
    merged.select(*both.columns).write.mode("errorifexists").parquet(
        f"{table.rstrip('/')}/snapshot={nxt}")
    return read_keyed(spark, table)


def quarantine(df: DataFrame, path: str) -> None:
    """Set a run's rejected rows aside in their own folder, unchanged, for inspection."""
    df.write.mode("overwrite").parquet(path)


def job_folder(spark: SparkSession, job: str) -> str:
    return new_work_dir(spark, job)
