"""Joins Spark has no dedicated operator for, built from equi-joins on buckets.

Range lookups, as-of joins and time-interval joins all become an equi-join on
(key, bucket) plus an exact filter, so Spark can pick a broadcast hash join for
a small side (by its own size-checked threshold) or a shuffle join with
adaptive skew splitting for a large one.  None of them compares all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def range_lookup(points: DataFrame, point: Column, ranges: DataFrame, lo: str, hi: str,
                 bucket_bits: int = 16, how: str = "left") -> DataFrame:
    """Attach to each point the range with lo <= point <= hi (ranges must not overlap).

    Ranges are expanded into the 2^bucket_bits-wide blocks they cover, so a
    point only meets the few ranges of its block.  With 16 bits, a range spans
    at most 2^(32-16) blocks of an IPv4 address space.
    """
    r = ranges.withColumn(
        "_blk", F.explode(F.sequence(F.shiftright(F.col(lo), bucket_bits),
                                     F.shiftright(F.col(hi), bucket_bits))))
    p = points.withColumn("_pt", point).withColumn("_pblk", F.shiftright(F.col("_pt"), bucket_bits))
    cond = (F.col("_pblk") == F.col("_blk")) & (F.col("_pt") >= F.col(lo)) & (F.col("_pt") <= F.col(hi))
    return p.join(r, cond, how).drop("_blk", "_pblk", "_pt")


def asof_join(left: DataFrame, right: DataFrame, by: list[tuple[str, str]], left_ts: str, right_ts: str,
              tolerance_seconds: int, right_cols: list[str]) -> DataFrame:
    """For each left row, the right row of the same key with the greatest time
    t <= left time and left time - t < tolerance; null columns when none.  Of
    right rows with equal key and time, that with the greatest columns counts.

    ``by`` pairs (left column, right column).  A right row holds from its time
    until the next one of its key or the end of the tolerance, so a left row
    matches at most one.  The right side is copied into the tolerance-wide
    bucket of its time and the next one, and the join runs on (key, bucket).
    """
    tol = int(tolerance_seconds * MICROS)
    keys = [f"_r_{lc}" for lc, _ in by]
    r = right.select(*[F.col(rc).alias(key) for key, (_, rc) in zip(keys, by)], F.col(right_ts).alias("_rts"),
                     F.unix_micros(right_ts).alias("_from"), *[F.col(c).alias(f"_rc_{c}") for c in right_cols])
    following = Window.partitionBy(*keys).orderBy("_from", *[f"_rc_{c}" for c in right_cols])
    r = r.where(F.col("_from").isNotNull()).withColumn(
        "_until", F.least(F.lead("_from").over(following), F.col("_from") + tol))
    base = F.floor(F.col("_from") / F.lit(tol))
    r = r.where(F.col("_from") < F.col("_until")).withColumn("_rb", F.explode(F.array(base, base + 1)))
    at = F.unix_micros(left_ts)
    cond = (F.floor(at / F.lit(tol)) == F.col("_rb")) & (at >= F.col("_from")) & (at < F.col("_until"))
    for key, (lc, _) in zip(keys, by):
        cond = cond & (F.col(lc) == F.col(key))
    return left.join(r, cond, "left").select(*left.columns, F.col("_rts").alias(right_ts),
                                             *[F.col(f"_rc_{c}").alias(c) for c in right_cols])


def interval_join(left: DataFrame, right: DataFrame, by: list[tuple[str, str]],
                  left_ts: str, right_ts: str, width_seconds: int, how: str = "inner") -> DataFrame:
    """Pairs with equal keys and left_ts <= right_ts < left_ts + width.

    Time is cut into width-sized buckets.  A left interval covers at most two
    buckets, so each left row is copied to both and the join runs on
    (key, bucket): right rows are neither copied nor compared with rows of
    other buckets, and a hot key spreads over many buckets.
    Column names of the two sides must not overlap.
    """
    width = int(width_seconds * MICROS)
    lb = F.floor(F.unix_micros(F.col(left_ts)) / F.lit(width))
    l = left.withColumn("_lb", F.explode(F.array(lb, lb + 1)))
    r = right.withColumn("_rb", F.floor(F.unix_micros(F.col(right_ts)) / F.lit(width)))
    cond = F.col("_lb") == F.col("_rb")
    for lc, rc in by:
        cond = cond & (F.col(lc) == F.col(rc))
    cond = cond & (F.col(right_ts) >= F.col(left_ts)) & (
        F.unix_micros(F.col(right_ts)) < F.unix_micros(F.col(left_ts)) + width)
    if how == "inner":
        return l.join(r, cond, "inner").drop("_lb", "_rb")
    # An outer variant must not emit the copy of a left row whose bucket found nothing
    # when the other copy matched; keep matched pairs, then add unmatched left rows.
    pairs = l.join(r, cond, "inner").drop("_lb", "_rb")
    lone = left.join(pairs.select(*left.columns).distinct(), left.columns, "left_anti")
    return pairs.unionByName(lone, allowMissingColumns=True)
