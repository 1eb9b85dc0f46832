"""Top-k rows per group without ranking a whole group in one task.

Rows of each group are first spread over hash buckets and the top k of every
(group, bucket) are kept; the group's overall top k must be among them, so the
final ranking per group runs over at most k * buckets rows.  The result is the
same as ranking each group in one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int, spread_by: list[str],
                    buckets: int = 64, rank_name: str = "rank") -> DataFrame:
    """First k rows of each group under ``order`` (a total order), numbered 1..k.

    ``spread_by`` are columns that vary within a group (e.g. the ranked item);
    they pick a row's bucket in the first stage.
    """
    b = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(buckets))
    staged = df.withColumn("_bk", b)
    local = Window.partitionBy(*keys, "_bk").orderBy(*order)
    pre = staged.withColumn("_lr", F.row_number().over(local)).where(F.col("_lr") <= k).drop("_lr", "_bk")
    final = Window.partitionBy(*keys).orderBy(*order)
    return pre.withColumn(rank_name, F.row_number().over(final).cast("int")).where(F.col(rank_name) <= k)
