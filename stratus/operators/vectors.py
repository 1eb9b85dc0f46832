"""Exact k-nearest-neighbour search by cosine similarity, as blocked matrix products.

Exact top-k in tens of dimensions has to score every pair: distances
concentrate, so metric pruning (pivots, balls, trees) rules out almost nothing.
The work is therefore organised so that no task and no row ever holds more than
two bounded blocks: vectors are hashed into blocks, every pair of blocks becomes
one group, and each vector is copied once per block, not once per vector.  Blocks
are as large as a task's memory allows, since the copies grow with their number.
Each group is scored in both directions with BLAS matrix products of at most
``block_rows`` rows that keep each query's best
candidates and all that equal them within rounding.  The finalists' similarities are then recomputed in the
JVM with the plain formula dot(a, b) / (|a| |b|) in double precision and ranked
by (similarity desc, id asc).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

# Numbers in the vectors of one block: 32 MB as doubles.
BLOCK_VALUES = 1 << 22
# More than the products of unit vectors can differ from the plain formula.
ROUNDING = 1e-9


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, t: acc + t)


def valid_vectors(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """Non-null, non-empty vectors without null elements and with non-zero norm, as doubles."""
    v = F.col(vec_col)
    ok = v.isNotNull() & (F.size(v) > 0) & ~F.exists(v, lambda e: e.isNull())
    x = df.where(ok).select(F.col(id_col).alias("_id"), F.transform(v, lambda e: e.cast("double")).alias("_v"))
    x = x.withColumn("_norm", F.sqrt(F.aggregate("_v", F.lit(0.0), lambda acc, e: acc + e * e)))
    x = x.where(F.col("_norm") > 0)
    return x.select("_id", "_v")


def block_count(vectors: int, length: int, cores: int, block_rows: int) -> int:
    """Blocks for vectors of one length: as few as fit in memory and give every core some pairs of blocks."""
    return max(math.ceil(vectors * length / BLOCK_VALUES), min(math.ceil(math.sqrt(6 * cores)), math.ceil(vectors / block_rows)))


def nearest_neighbours(df: DataFrame, id_col: str, vec_col: str, k: int, block_rows: int = 4096) -> DataFrame:
    """(vec_id, rank, neighbor_id, similarity): the k most similar other vectors of equal
    length, by cosine similarity descending, ties by neighbour id ascending.

    Equal vectors are searched once.  Of each group of them only the k + 1
    smallest ids can be among anyone's neighbours.
    """
    members = valid_vectors(df, id_col, vec_col).checkpoint(eager=True)
    lead = members.groupBy("_v").agg(F.min("_id").alias("_id"))
    x = lead.select("_id", "_v", F.sqrt(F.aggregate("_v", F.lit(0.0), lambda acc, e: acc + e * e)).alias("_norm"))
    x = x.select("*", F.size("_v").alias("_dim")).checkpoint(eager=True)
    group = members.select("_id", "_v").join(x.select(F.col("_id").alias("_lead"), "_v"), "_v").select("_lead", "_id").distinct()
    counts = {r[0]: r[1] for r in x.groupBy("_dim").count().collect()}
    if not counts:
        return df.sparkSession.createDataFrame([], "vec_id BIGINT, rank INT, neighbor_id BIGINT, similarity DOUBLE")
    cores = df.sparkSession.sparkContext.defaultParallelism
    nblocks = None
    for d, n in counts.items():
        b = F.lit(block_count(n, d, cores, block_rows))
        nblocks = F.when(F.col("_dim") == d, b) if nblocks is None else nblocks.when(F.col("_dim") == d, b)
    xb = x.withColumn("_nb", nblocks).withColumn("_b", F.pmod(F.xxhash64("_id"), F.col("_nb")))
    # Single-precision input travels as such; it loses nothing.
    single = isinstance(df.schema[vec_col].dataType.elementType, FloatType)
    sent = F.col("_v").cast("array<float>" if single else "array<double>").alias("_v")
    other = F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_o")
    pairs = xb.select("_dim", "_b", other, "_id", sent).select(
        "_dim", F.least("_b", "_o").alias("_low"), F.greatest("_b", "_o").alias("_high"), (F.col("_b") > F.col("_o")).alias("_upper"), "_id", "_v")
    rounding = ROUNDING

    def best(queries, corpus):
        # All that may belong to the k + 1 best: the query's own vector may be among them.
        import numpy as np

        for at in range(0, len(queries), block_rows):
            rows, bar, found = queries[at:at + block_rows], None, []
            for start in range(0, len(corpus), block_rows):
                sims = rows @ corpus[start:start + block_rows].T
                if bar is None:
                    last = sims.shape[1] - k - 1
                    bar = np.partition(sims, last, axis=1)[:, last] - rounding if last >= 0 else np.full(len(rows), -np.inf)
                row, column = np.nonzero(sims >= bar[:, None])
                found.append((row, column + start, sims[row, column]))
            row, column, sim = map(np.concatenate, zip(*found))
            order = np.lexsort((-sim, row))
            row, column, sim = row[order], column[order], sim[order]
            ends = np.searchsorted(row, np.arange(len(rows)), "right")
            begins = np.append(0, ends[:-1])
            keep = sim >= sim[np.minimum(begins + k, ends - 1)][row] - rounding
            yield row[keep] + at, column[keep], sim[keep]

    def score(table):
        import numpy as np
        import pyarrow as pa

        ids, upper = table.column("_id").to_numpy(), table.column("_upper").to_numpy()
        units = table.column("_v").combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype("float64")
        units /= np.sqrt((units * units).sum(1))[:, None]
        same = table.column("_low")[0] == table.column("_high")[0]
        sides = [(~upper, ~upper)] if same else [(~upper, upper), (upper, ~upper)]
        found = [(ids[q][row], ids[c][column], sim) for q, c in sides if q.any() and c.any()
                 for row, column, sim in best(units[q], units[c])]
        columns = map(np.concatenate, zip(*found)) if found else (np.zeros(0, "int64"), np.zeros(0, "int64"), np.zeros(0))
        return pa.table(dict(zip(["_id", "_nid", "_s"], columns)))

    cands = pairs.groupBy("_dim", "_low", "_high").applyInArrow(score, "_id LONG, _nid LONG, _s DOUBLE")
    place = F.row_number().over(Window.partitionBy("_id").orderBy(F.desc("_s")))
    bar = F.min(F.when(F.col("_place") <= k + 1, F.col("_s"))).over(Window.partitionBy("_id"))
    finalists = (cands.withColumn("_place", place).withColumn("_bar", bar - rounding)
                      .where(F.col("_s") >= F.col("_bar")).select("_id", "_nid"))
    va = x.select("_id", F.col("_v").alias("_va"), F.col("_norm").alias("_na"))
    vb = x.select(F.col("_id").alias("_nid"), F.col("_v").alias("_vb"), F.col("_norm").alias("_nb2"))
    exact = (finalists.join(va, "_id").join(vb, "_nid")
             .select("_id", "_nid", (_dot(F.col("_va"), F.col("_vb")) / (F.col("_na") * F.col("_nb2")))
                     .alias("similarity")))
    smallest = F.row_number().over(Window.partitionBy("_lead").orderBy("_id"))
    found = group.withColumn("_place", smallest).where(F.col("_place") <= k + 1).select(
        F.col("_lead").alias("_nid"), F.col("_id").alias("neighbor_id"))
    best = F.row_number().over(Window.partitionBy("_lead").orderBy(F.desc("similarity"), F.asc("neighbor_id")))
    per_group = (exact.join(found, "_nid").select(F.col("_id").alias("_lead"), "neighbor_id", "similarity")
                      .withColumn("_place", best).where(F.col("_place") <= k + 1).drop("_place"))
    own = Window.partitionBy("vec_id").orderBy(F.desc("similarity"), F.asc("neighbor_id"))
    out = (group.select("_lead", F.col("_id").alias("vec_id")).join(per_group, "_lead")
                .where(F.col("vec_id") != F.col("neighbor_id")).withColumn("rank", F.row_number().over(own).cast("int")))
    return out.where(F.col("rank") <= k).select("vec_id", "rank", "neighbor_id", "similarity")
