"""Catalog change-data jobs: current state by keyed merge and full version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.operators.dedup import distinct_by
from stratus.plans.base import table

IMAGE_FIELDS = ["name", "category", "price", "stock", "tags"]
CHANGES_SQL = "(SELECT DISTINCT ON (event_id) * FROM catalog_changes)"


def changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_by(table(spark, base_dir, "catalog_changes"), "event_id",
                       ["seq", "event_name", "change_ts", "product_id", "new_image"])


def _as_rows(ch: DataFrame) -> DataFrame:
    """Change records shaped as table rows (a REMOVE is a deleting row)."""
    return ch.select("product_id", *[F.col(f"new_image.{c}").alias(c) for c in IMAGE_FIELDS],
                     F.col("seq").alias("last_seq"), F.col("change_ts").alias("last_change"),
                     (F.col("event_name") == "REMOVE").alias("_remove"))


def current_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current product rows: per product the change with the highest seq, unless a REMOVE."""
    rows = _as_rows(changes(spark, base_dir))
    best = F.max(F.struct("last_seq", "last_change", "_remove", *IMAGE_FIELDS))
    g = rows.groupBy("product_id").agg(best.alias("_b"))
    out = g.select("product_id", *[F.col(f"_b.{c}").alias(c) for c in IMAGE_FIELDS],
                   F.col("_b.last_seq").alias("last_seq"), F.col("_b.last_change").alias("last_change"),
                   F.col("_b._remove").alias("_remove"))
    return out.where(~F.col("_remove")).drop("_remove")


def catalog_upsert(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the change records into a keyed product table (insert, update, delete).

    The merge keeps per product the change with the highest seq; removals stay
    as tombstones, so applying the same changes again, or any seq-ordered split
    of them, leaves the table unchanged.
    """
    from stratus.sources.sinks import job_folder, merge_keyed
    rows = _as_rows(changes(spark, base_dir))
    path = table_path or f"{job_folder(spark, 'catalog_upsert')}/products"
    merged = merge_keyed(spark, path, rows, ["product_id"], ["last_seq"], deleted=F.col("_remove"))
    return merged.select("product_id", *IMAGE_FIELDS, "last_seq", "last_change")


CATALOG_UPSERT_SQL = f"""
SELECT product_id, new_image.name AS name, new_image.category AS category, new_image.price AS price,
  new_image.stock AS stock, new_image.tags AS tags, seq AS last_seq, change_ts AS last_change
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY seq DESC) AS rn FROM {CHANGES_SQL})
WHERE rn = 1 AND event_name <> 'REMOVE'
"""


def catalog_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Version history of every product with validity intervals.

    Each product's changes are few and ordered by seq; a REMOVE closes the
    version before it.
    """
    ch = changes(spark, base_dir)
    w = Window.partitionBy("product_id").orderBy("seq")
    x = ch.withColumn("valid_to", F.lead("change_ts").over(w))
    v = x.where(F.col("event_name").isin("INSERT", "MODIFY"))
    wv = Window.partitionBy("product_id").orderBy("seq")
    return v.select("product_id", F.row_number().over(wv).cast("int").alias("version"), "seq",
                    F.col("change_ts").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current"),
                    *[F.col(f"new_image.{c}").alias(c) for c in ["name", "category", "price", "stock"]])


CATALOG_HISTORY_SQL = f"""
WITH x AS (SELECT *, lead(change_ts) OVER (PARTITION BY product_id ORDER BY seq) AS valid_to FROM {CHANGES_SQL})
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY seq) AS INTEGER) AS version, seq,
  change_ts AS valid_from, valid_to, valid_to IS NULL AS is_current, new_image.name AS name,
  new_image.category AS category, new_image.price AS price, new_image.stock AS stock
FROM x WHERE event_name IN ('INSERT', 'MODIFY')
"""
