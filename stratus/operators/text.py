"""Word n-grams and set-similarity joins on text.

Words are maximal runs of Unicode letters and digits in the lower-cased text;
an n-gram is n consecutive words, and each text's n-grams are a set.  Joins
run on n-grams as equi-join keys, so no pair of texts is compared unless it
shares an n-gram.  The similarity join additionally uses prefix filtering
(Vernica, Carey and Li, SIGMOD 2010): with n-grams ordered rarest first, two
sets with Jaccard >= t must share one of the first |s| - ceil(t*|s|) + 1 of
each set, so only those prefix n-grams are joined and common boilerplate
n-grams never generate candidate pairs.  It moves 64-bit hashes of the n-grams,
and only the texts of candidate pairs are compared word by word.

N-gram tables are many times larger than the texts they come from, and Spark
cannot see that from the input size, so their joins are pinned to sort-merge
joins (spill-safe, with adaptive splitting of hot n-grams) instead of risking a
broadcast chosen from an underestimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.session import new_work_dir

WORD_PATTERN = r"[\p{L}\p{N}]+"


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def spread(df: DataFrame, id_col: str) -> DataFrame:
    """Hash-partition texts over at least the cluster's default parallelism.

    A few large files (or one row group) would otherwise leave tokenising to a
    handful of tasks.
    """
    n = max(df.sparkSession.sparkContext.defaultParallelism * 2, df.rdd.getNumPartitions())
    return df.repartition(n, id_col)


def all_ngrams(df: DataFrame, id_col: str, text_col: str, n: int) -> DataFrame:
    """(id, ngram) for every place of a text; a text with fewer than n words has none."""
    # The word array is computed once per text as its own column; referring to the
    # splitting expression inside the lambda would re-run it for every position.
    df = df.select(id_col, words(F.col(text_col)).alias("_w"))
    w = F.col("_w")
    grams = F.when(F.size(w) >= n, F.transform(
        F.sequence(F.lit(1), F.size(w) - n + 1), lambda i: F.array_join(F.slice(w, i, n), " ")))
    return df.select(id_col, F.explode(grams).alias("ngram"))


def ngrams(df: DataFrame, id_col: str, text_col: str, n: int) -> DataFrame:
    """Distinct (id, ngram) rows."""
    return all_ngrams(spread(df, id_col), id_col, text_col, n).distinct()


def shared_ngrams(left: DataFrame, right: DataFrame, left_id: str, right_id: str, text: str, n: int) -> DataFrame:
    """(left_id, right_id, shared) for text pairs sharing at least one n-gram.

    The n-grams of ``right``, the smaller table, are written first, so that Spark
    knows their size: if they fit its broadcast limit, the texts of ``left`` are
    looked up where they are read, and only n-grams with a hit are shuffled.
    """
    path = f"{new_work_dir(left.sparkSession, 'ngrams')}/right"
    ngrams(right, right_id, text, n).write.parquet(path)
    found = all_ngrams(left, left_id, text, n).join(left.sparkSession.read.parquet(path), "ngram")
    return found.distinct().groupBy(left_id, right_id).agg(F.count(F.lit(1)).alias("shared"))


def similar_pairs(df: DataFrame, id_col: str, text_col: str, n: int, num: int, den: int) -> DataFrame:
    """Pairs a < b whose n-gram sets have Jaccard >= num/den, compared in integers.

    Returns (a, b, common, union).  Texts of the same words are compared once, and
    their pairs are made at the end.
    """
    spark, folder = df.sparkSession, new_work_dir(df.sparkSession, "texts")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    # Splitting texts into words is the dearest step, so its results are kept.
    digest = F.when(F.size("w") >= n, F.unhex(F.sha2(F.array_join("w", " "), 256)))
    digests = written(df.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("w")).select("id", digest.alias("same")), "digests")
    digests = digests.where(F.col("same").isNotNull())
    members = written(digests.join(digests.groupBy("same").agg(F.min("id").alias("first")), "same").select("id", "first"), "members")
    # The words of an id that is there more than once make one set.
    firsts = members.where("id = first").select(F.col("id").alias(id_col))
    different = written(df.join(firsts.hint("merge"), id_col, "left_semi").groupBy(F.col(id_col).alias("id"))
                          .agg(F.collect_set(text_col).alias("texts")), "different")
    pairs = _similar_sets(different, n, num, den)
    size = F.size(ngram_set(F.col("_ta"), n)).cast("long")
    copied = members.where("id <> first").select(F.col("first").alias("a")).distinct()
    # An inner join, as a semi join would move below the new column names and shuffle the texts once more.
    itself = _side(different, "a").join(copied.hint("merge"), "a").select(
        "a", F.col("a").alias("b"), size.alias("common"), size.alias("union"))
    a, b = (members.select(F.col("id").alias(f"id_{side}"), F.col("first").alias(side)) for side in "ab")
    every = pairs.unionByName(itself).join(a, "a").join(b, "b").where("a <> b OR id_a < id_b")
    return every.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"), "common", "union")


def ngram_set(texts: Column, n: int) -> Column:
    """The distinct n-grams of some texts, as an array."""
    grams = F.transform(F.transform(texts, words), lambda w: F.when(F.size(w) >= n, F.transform(
        F.sequence(F.lit(1), F.size(w) - n + 1), lambda i: F.array_join(F.slice(w, i, n), " "))).otherwise(F.array().cast("array<string>")))
    return F.array_distinct(F.flatten(grams))


def _side(texts: DataFrame, side: str) -> DataFrame:
    """The texts as one side of a pair; joins that take them from here share one shuffle of them."""
    return texts.select(F.col("id").alias(side), F.col("texts").alias(f"_t{side}"))


def _similar_sets(texts: DataFrame, n: int, num: int, den: int) -> DataFrame:
    """Similar pairs of the n-gram sets of ``texts`` (id, texts).

    Candidates are found by hashes of the n-grams, of which only those in more than
    one set go on; the sets of a candidate pair are then compared themselves.
    """
    g = texts.select("id", F.transform(ngram_set(F.col("texts"), n), lambda gram: F.xxhash64(gram)).alias("_grams"))
    # For a plain explode, Spark first filters out empty sets, and would make every set again for that filter.
    g = g.select("id", F.size("_grams").alias("_size"), F.explode_outer("_grams").alias("gram")).where(F.col("gram").isNotNull())
    g = g.withColumn("_df", F.count(F.lit(1)).over(Window.partitionBy("gram"))).where(F.col("_df") > 1)
    # The n-grams of one set only are the rarest, so they come first in its order.
    order = Window.partitionBy("id").orderBy("_df", "gram")
    alone = F.col("_size") - F.count(F.lit(1)).over(Window.partitionBy("id"))
    g = g.withColumn("_pos", alone + F.row_number().over(order))
    # Prefix length |s| - ceil(t*|s|) + 1 with t = num/den, in integers.
    prefix_len = F.col("_size") - F.floor((F.col("_size") * num + den - 1) / den) + 1
    pre = g.where(F.col("_pos") <= prefix_len)
    l = pre.select(F.col("id").alias("a"), "gram", F.col("_size").alias("_sa"), F.col("_pos").alias("_pa"))
    r = pre.select(F.col("id").alias("b"), "gram", F.col("_size").alias("_sb"), F.col("_pos").alias("_pb"))
    # Position filter: from their first common n-gram on, two sets share at most what the shorter rest holds.
    most = 1 + F.least(F.col("_sa") - F.col("_pa"), F.col("_sb") - F.col("_pb"))
    # Length filter: |B| * den >= |A| * num and vice versa for Jaccard >= num/den.
    cand = (l.join(r.hint("merge"), "gram").where((F.col("a") < F.col("b"))
                                     & (F.col("_sb") * den >= F.col("_sa") * num)
                                     & (F.col("_sa") * den >= F.col("_sb") * num)
                                     & (most * (num + den) >= (F.col("_sa") + F.col("_sb")) * num))
             .select("a", "b", "_sa", "_sb").distinct())
    # Exact verification: the texts of a pair travel, not their n-grams, which are many times larger.
    shared = F.size(F.array_intersect(ngram_set(F.col("_ta"), n), ngram_set(F.col("_tb"), n))).cast("long")
    common = (cand.join(_side(texts, "a").hint("merge"), "a").join(_side(texts, "b").hint("merge"), "b")
                  .select("a", "b", "_sa", "_sb", shared.alias("common")))
    union = F.col("_sa") + F.col("_sb") - F.col("common")
    return (common.withColumn("union", union).where(F.col("common") * den >= F.col("union") * num)
                  .select("a", "b", "common", "union"))
