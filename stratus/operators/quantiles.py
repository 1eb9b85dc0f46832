"""Exact order statistics per group without collecting a group's values.

Values are first compressed to a (group, value, count) histogram with a partial
aggregation before the shuffle, so each group only carries its distinct values.
Ranks come from a running count over that histogram, and each quantile is read
with plain aggregates.  Interpolation follows the usual 'linear between closest
ranks' rule: the value at 0-based position q*(n-1) of the ascending list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, keys: list[str], value: str,
                    quantiles: dict[str, float], count_name: str = "n") -> DataFrame:
    """One row per group with its count and the requested exact quantiles."""
    v = F.col(value)
    hist = df.where(v.isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    part = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    running = part.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = (hist.withColumn("_cum", F.sum("_c").over(running))
                .withColumn("_n", F.sum("_c").over(part)))
    aggs = [F.max("_n").alias(count_name)]
    for name, q in quantiles.items():
        pos = (F.col("_n") - 1) * F.lit(float(q))
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [
            F.min(F.when(F.col("_cum") > lo, v)).alias(f"_{name}_lo"),
            F.min(F.when(F.col("_cum") > hi, v)).alias(f"_{name}_hi"),
            F.max(pos - lo).alias(f"_{name}_f"),
        ]
    out = hist.groupBy(*keys).agg(*aggs)
    cols = [*keys, count_name]
    for name in quantiles:
        lo, hi, f = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
        cols.append((lo + (hi - lo) * f).alias(name))
    return out.select(*cols)


def median_absolute_deviation(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group: n, median and the median of absolute deviations from it."""
    med = exact_quantiles(df, keys, value, {"median": 0.5})
    dev = (df.where(F.col(value).isNotNull())
             .join(med.select(*keys, "median"), keys)
             .withColumn("_dev", F.abs(F.col(value) - F.col("median"))))
    mad = exact_quantiles(dev, keys, "_dev", {"mad": 0.5}, count_name="_n2")
    return med.join(mad.select(*keys, "mad"), keys).select(*keys, "n", "median", "mad")
