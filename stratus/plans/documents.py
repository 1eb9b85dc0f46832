"""Text jobs: benchmark contamination and near-duplicate documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators.text import shared_ngrams, similar_pairs
from stratus.plans.base import table


def document_benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Document and benchmark item pairs sharing a word 8-gram, with the shared count."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    bench = table(spark, base_dir, "benchmark").select("item_id", "text")
    return shared_ngrams(docs, bench, "doc_id", "item_id", "text", 8)


def _ngrams_sql(table_name: str, id_col: str, n: int) -> str:
    return f"""(SELECT DISTINCT {id_col}, array_to_string(w[i:i + {n - 1}], ' ') AS g
  FROM (SELECT {id_col}, regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}]+') AS w FROM {table_name}) x,
       range(1, len(w) - {n - 2}) t(i) WHERE len(w) >= {n})"""


DOCUMENT_BENCHMARK_OVERLAP_SQL = f"""
SELECT d.doc_id, b.item_id, count(*) AS shared
FROM {_ngrams_sql('documents', 'doc_id', 8)} d JOIN {_ngrams_sql('benchmark', 'item_id', 8)} b ON d.g = b.g
GROUP BY ALL
"""


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Document pairs whose word 5-gram sets have Jaccard similarity of at least 0.8."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    p = similar_pairs(docs, "doc_id", "text", 5, 4, 5)
    return p.select(F.col("a").alias("doc_a"), F.col("b").alias("doc_b"),
                    (F.col("common") / F.col("union")).alias("jaccard"))


NEAR_DUPLICATE_DOCUMENTS_SQL = f"""
WITH g AS {_ngrams_sql('documents', 'doc_id', 5)},
s AS (SELECT doc_id, count(*) AS n FROM g GROUP BY doc_id),
c AS (SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, count(*) AS common FROM g a JOIN g b ON a.g = b.g AND a.doc_id < b.doc_id
      GROUP BY ALL)
SELECT doc_a, doc_b, common / (sa.n + sb.n - common) AS jaccard
FROM c JOIN s sa ON sa.doc_id = doc_a JOIN s sb ON sb.doc_id = doc_b
WHERE 5 * common >= 4 * (sa.n + sb.n - common)
"""


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most similar vectors of every valid vector, by exact cosine similarity."""
    from stratus.operators.vectors import nearest_neighbours
    emb = table(spark, base_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(emb, "vec_id", "embedding", 5)


NEAREST_EMBEDDINGS_SQL = """
WITH v AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
           WHERE embedding IS NOT NULL AND len(embedding) > 0 AND list_count(embedding) = len(embedding)),
n AS (SELECT vec_id, e, sqrt(list_sum(list_transform(e, lambda t: t * t))) AS nr FROM v),
g AS (SELECT * FROM n WHERE nr > 0),
p AS (SELECT a.vec_id, b.vec_id AS neighbor_id,
        list_dot_product(a.e, b.e) / (a.nr * b.nr) AS similarity
      FROM g a JOIN g b ON a.vec_id <> b.vec_id AND len(a.e) = len(b.e)),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY vec_id ORDER BY similarity DESC, neighbor_id) AS INTEGER) AS rank FROM p)
SELECT vec_id, rank, neighbor_id, similarity FROM r WHERE rank <= 5
"""
