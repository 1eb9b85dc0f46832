"""Time-ordered window operators that stay balanced when one key is hot.

A plain window partitioned by a key sends all rows of that key to one task; a
load generator holding a tenth of all requests would then run on one core.
These operators add a time bucket to the window partition so that every task
sees at most one bucket of one key, and repair the bucket edges exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def sessionize(df: DataFrame, keys: list[str], ts: str, gap_seconds: int) -> DataFrame:
    """Split each key's events into sessions; a pause longer than the gap starts one.

    Returns one row per session: keys, session_no (1-based in time order),
    session_start, session_end and requests (events in the session).  A pause of
    exactly the gap continues the session.

    Plan: two events in the same gap-wide time cell always share a session, so
    one hash aggregation reduces the events to cells before anything is
    shuffled; the cells are then chained per key.
    """
    gap = int(gap_seconds * MICROS)
    cells = (df.select(*keys, F.unix_micros(F.col(ts)).alias("_us")).where(F.col("_us").isNotNull())
               .groupBy(*keys, F.floor(F.col("_us") / F.lit(gap)).alias("_b"))
               .agg(F.min("_us").alias("_s"), F.max("_us").alias("_e"), F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy(*keys).orderBy("_b")
    new = F.coalesce(((F.col("_s") - F.lag("_e").over(w)) > gap).cast("int"), F.lit(1))
    cells = cells.withColumn("_new", new).withColumn(
        "session_no",
        F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    return cells.groupBy(*keys, "session_no").agg(
        F.timestamp_micros(F.min("_s")).alias("session_start"),
        F.timestamp_micros(F.max("_e")).alias("session_end"),
        F.sum("_n").cast("bigint").alias("requests"),
    )


def trailing_sums(df: DataFrame, keys: list[str], ts: str, width_seconds: int,
                  measures: dict[str, Column]) -> DataFrame:
    """Sum, for every row, each measure over the rows of its key with time in [ts - width, ts].

    Both ends are included; null measures count as 0.  A row is added at its time
    and taken off again once it is older than the width, so each answer is a
    running total: the cost grows with the rows, not with the rows per window.
    Totals run in two levels, over the sums of short cells (a sixtieth of the
    width) and within each cell, so a task holds no more than one cell of a key.
    """
    width = int(width_seconds * MICROS)
    cell = F.floor(F.col("_us") / F.lit(max(1, width // 60))).alias("_b")
    steps = {f"_d_{name}": F.coalesce(value, F.lit(0)) for name, value in measures.items()}
    own = df.withColumns(steps).withColumn("_us", F.unix_micros(F.col(ts))).withColumn("_own", F.lit(True))
    added = own.groupBy(*keys, "_us").agg(*[F.sum(c).alias(c) for c in steps])
    taken = added.select(*keys, (F.col("_us") + width + 1).alias("_us"), *[(-F.col(c)).alias(c) for c in steps])
    cells = added.unionByName(taken).groupBy(*keys, cell).agg(*[F.sum(c).alias(c) for c in steps])
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    # What the cells before add up to enters each cell ahead of its rows.
    carried = cells.select(*keys, "_b", F.lit(None).cast("long").alias("_us"), *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in steps])
    every = own.select("*", cell).unionByName(taken.select("*", cell).unionByName(carried), allowMissingColumns=True)
    w = Window.partitionBy(*keys, "_b").orderBy(F.asc_nulls_first("_us")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = every.select("*", *[F.sum(f"_d_{name}").over(w).alias(name) for name in measures])
    return totals.where(F.col("_own")).drop("_us", "_b", "_own", *steps)
