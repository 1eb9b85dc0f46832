"""Deduplication and latest-version selection.

Both are single hash aggregations with map-side partial aggregation, so each
key's duplicates are combined before the shuffle and no group is ever sorted
or collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_by(df: DataFrame, key: str, cols: list[str] | None = None) -> DataFrame:
    """One row per key for inputs whose rows with equal keys are exact copies.

    Because copies are whole-row equal, a plain DISTINCT over the projected
    columns keeps one row per key.  It plans as a hash aggregation with map-side
    combining, and filters written after it are pushed below it into the scan
    (a key-only dedup would block that); projecting first prunes the scan.
    """
    if cols is not None:
        df = df.select(key, *[c for c in cols if c != key])
    return df.distinct()


def latest_by(df: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """Per key, the row that is greatest by ``order`` (compared left to right).

    ``cols`` are carried from that row.  Uses max over a struct, which is a
    mergeable aggregate: no window, no sort.
    """
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in cols]))
    out = df.groupBy(*keys).agg(best.alias("_best"))
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order if c not in cols],
                      *[F.col(f"_best._v_{c}").alias(c) for c in cols])
