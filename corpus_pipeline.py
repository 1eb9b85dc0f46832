"""Training corpus from raw documents: clean, deduplicate and pack.

Each stage takes the session, the documents kept so far and the folder of the
source tables.  ``run`` writes the result of every stage to the shared work
folder and hands it to the next as a table, so a lost executor repeats at most
one stage.

Documents are rows with a doc_id, text and lang and any further columns, which
all stages but the last hand on whatever their names are.  Null and empty texts
are not toxic but too short to be kept.  Rows without or with repeated doc_ids
are judged one by one.  Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import jaccard, jobs
from stratus.session import configure, new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    configure(spark)
    score = jobs.toxicity_score(docs, jobs.table(spark, base_dir, "labels"))
    return docs.where(score("text") < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the word and tokeniser rules of their language."""
    configure(spark)
    rows = docs.select("doc_id", "lang", "text", F.struct(*docs.columns).alias("row"))
    return jobs.judged_documents(rows, jobs.table(spark, base_dir, "labels"), ["doc_id", "lang", "row"]).where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row, that with the smallest id, of each group of near copies: five-word shingles, similarity 0.8.

    Ids may be null or repeated, so rows are told apart by a key of their own.
    It is written once, since a repeated task could number its rows anew.
    """
    configure(spark)
    rows = jobs.written(docs.select(F.struct(*docs.columns).alias("row"), F.monotonically_increasing_id().alias("row_key")), "rows")
    groups = jaccard.similar_components(rows.select(F.col("row_key").alias("doc_id"), "row.text"), words=5, percent=80, exact=False)
    members = jobs.written(rows.select("row_key", "row.doc_id").join(
        groups.select(F.col("doc_id").alias("row_key"), "component_id"), "row_key"), "members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key")).alias("first"))
    # Copies are fewer than the rows that stay.  Written first, so that Spark knows their size, they leave texts unshuffled while small.
    copies = jobs.written(members.join(first.select("first.row_key"), "row_key", "left_anti").select("row_key"), "copies")
    return rows.join(copies, "row_key", "left_anti").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents as pieces of training sequences."""
    configure(spark)
    return jobs.sequences_of(docs)


STAGES = [("toxicity", drop_toxic), ("quality", drop_low_quality), ("near copies", drop_near_copies), ("packing", pack)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed sequences."""
    docs, folder = jobs.table(spark, base_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
