"""Jobs over the text, page and vector tables: each takes the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import (bpe, exact_search, fertility, html_text, jaccard, licences, neighbours, packing, toxicity,
                         url_templates, warc, whitening)
from stratus.llm.vectors import finite, fixed_point
from stratus.session import configure, new_work_dir
from stratus.sources.tables import table_path


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(table_path(base_dir, name))


def vocabulary(name: str) -> str:
    """A file of the folder with public tokenizers, which TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every web page, without navigation, adverts and other side matter."""
    pages = table(spark, base_dir, "pages")
    text = html_text.extract(html_text.learn_weights(pages))
    return pages.select("page_id", "url", text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector by inner product."""
    vectors = table(spark, base_dir, "embeddings")
    index = neighbours.build_index(vectors, k=20)
    return neighbours.search(index, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def written(df: DataFrame, name: str) -> DataFrame:
    """A result that is used more than once, kept in the work folder; its size is then known to Spark."""
    path = f"{new_work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def judged_documents(docs: DataFrame, labels: DataFrame, columns: list[str]) -> DataFrame:
    """Each row of ``docs`` with the given columns (doc_id and lang among them),
    its quality measures ``m`` and whether it is ``kept``, as learned from four fifths of the labels.
    """
    measure = fertility.measure([vocabulary("byte_bpe_50k.tiktoken"), vocabulary("byte_bpe_multi_50k.tiktoken")])
    group = F.coalesce("lang", "m.script")
    measured = written(docs.select(*columns, measure("text").alias("m")), "quality")
    bands = written(fertility.fit_bands(measured, group), "bands")
    widths = fertility.learn_widths(measured, bands, group, labels.where(~toxicity.held_out(F.col("doc_id"))))
    return fertility.judge(measured, bands, group, widths=widths)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word statistics and tokeniser fertility of every document, and whether it is worth keeping."""
    judged = judged_documents(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"), ["doc_id", "lang"])
    return judged.select("doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
                         fertility.base_failed(F.col("m")).alias("base_failed"), "kept",
                         *(f"m.{name}" for name in fertility.measures(judged, "m")))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of every document encoded as byte-level BPE and decoded again."""
    encode = bpe.round_trip(vocabulary("byte_bpe_50k.tiktoken"))
    encoded = table(spark, base_dir, "documents").select("doc_id", encode("text").alias("text"))
    return encoded.select("doc_id", (F.octet_length("text.ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("text.ids", 256).alias("ids_sha256"), F.sha2("text.decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents cut and packed into training sequences of 1024 tokens."""
    return sequences_of(table(spark, base_dir, "documents"))


def sequences_of(docs: DataFrame) -> DataFrame:
    packed = packing.pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"))
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every web page written to WARC archives and read back, with repeated payloads stored once."""
    folder = new_work_dir(spark, "warc")
    warc.write_archives(table(spark, base_dir, "pages"), folder)
    return warc.read_archives(spark, f"{folder}/archives").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that each document names or quotes."""
    found = table(spark, base_dir, "documents").select("doc_id", licences.scan()("text").alias("found"))
    return found.select("doc_id", "found.*")


def document_link_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return jaccard.similar_components(table(spark, base_dir, "documents"), words=3, percent=90)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    docs = table(spark, base_dir, "documents")
    held_out = toxicity.held_out(F.col("doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(docs, table(spark, base_dir, "labels"))("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_score(docs: DataFrame, labels: DataFrame):
    """The scoring function learned from the labels of documents that are not held out."""
    rows = toxicity.training_rows(docs, labels.where(~toxicity.held_out(F.col("doc_id"))))
    return toxicity.score(*toxicity.learn(written(rows, "toxicity")))


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether to crawl each page's URL, by host and path rules and by the templates of its host's paths."""
    return url_templates.judge(table(spark, base_dir, "pages"))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's first eight whitened coordinates, a row for each.

    Vectors are taken as whole numbers of 1024 steps a unit, shifted to be
    positive, so that sums and deviations are exact.  A table without vectors
    gives no rows, and one whose vectors are all equal has no components.
    """
    rows = table(spark, base_dir, "embeddings").where(finite("embedding"))
    vectors = rows.select("vec_id", fixed_point("embedding", 1024, 100_000).alias("vector"))
    fitted = whitening.fit(vectors)
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    whitened = written(whitening.whiten(vectors, fitted), "whitened")
    error = whitening.identity_error(whitened, len(fitted.variances))
    explained = F.array(*[F.lit(float(share)) for share in fitted.explained])
    return (whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error")))


def largest_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others, exact in steps of 1/256."""
    rows = table(spark, base_dir, "embeddings").where(finite("embedding"))
    vectors = rows.select("vec_id", fixed_point("embedding", 256).alias("vector"))
    return exact_search.search(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)
