"""Iterative graph algorithms on edge DataFrames.

Each round is a join of the edge list with the current vertex values and a
grouped aggregation.  Vertex tables are checkpointed into the session's
checkpoint folder (every round for component labels, every few rounds for
ranks) so lineage and plans stay short and a lost executor only recomputes
rounds since the last checkpoint.  Only scalars (a change count, a rank mass)
reach the driver: component rounds are pinned to sort-merge joins, since every
broadcast passes through the driver and those of many rounds would pile up there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cut(df: DataFrame) -> DataFrame:
    # Reliable checkpoint into the session's checkpoint folder (never a local one).
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 200) -> DataFrame:
    """Label every vertex with the smallest vertex of its undirected component.

    Min-label propagation with pointer jumping: each round a vertex takes the
    smallest label among itself and its neighbours, then the label of its
    label.  Returns (vertex, component).
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    und = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    und = _cut(und)
    labels = _cut(und.select(F.col("a").alias("v")).distinct().withColumn("c", F.col("v")))
    for _ in range(max_rounds):
        nbr = (und.join(labels.hint("merge"), und.a == labels.v).groupBy(F.col("b").alias("v"))
                  .agg(F.min("c").alias("m")))
        step = labels.join(nbr.hint("merge"), "v", "left").select("v", F.least("c", F.coalesce("m", "c")).alias("c"))
        hop = step.select(F.col("v").alias("_l"), F.col("c").alias("_lc"))
        jumped = step.join(hop.hint("merge"), step.c == hop._l, "left").select(
            "v", F.least("c", F.coalesce("_lc", "c")).alias("c"))
        jumped = _cut(jumped)
        changed = jumped.join(labels.withColumnRenamed("c", "_old").hint("merge"), "v").where(
            F.col("c") != F.col("_old")).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components not final after {max_rounds} rounds")
    return labels.select(F.col("v").alias("vertex"), F.col("c").alias("component"))


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", damping: float = 0.85,
             tol: float = 1e-10, max_rounds: int = 400, check_every: int = 10,
             split_degree: int = 1 << 16) -> DataFrame:
    """PageRank of a directed graph with uniform teleport; ranks sum to 1.

    The rank of vertices without out-edges is spread uniformly over all
    vertices.  That redistribution only rescales the solution: PageRank is
    x / sum(x) for the fixed point of x = (1 - d)/n + d * A x, where A moves
    each vertex's value evenly along its out-edges (Langville and Meyer,
    "Deeper inside PageRank", 2004).  Iterating that map needs no per-round
    scalar, so a round is one join of the edges with the current values and
    one shuffle of per-target partial sums.
    Every ``check_every`` rounds the values are checkpointed and compared with
    the previous checkpoint; the map contracts by d per round, so the distance
    to the fixed point is at most d^k / (1 - d^k) times that change, and the
    iteration stops once this bound, relative to sum(x), is below ``tol``.

    Edges stay partitioned by (source, salt) across rounds and never move.  A
    source with more than ``split_degree`` out-edges spreads them over
    ceil(out_degree / split_degree) salts by a hash of the target, and its
    value is copied to each salt, so a hub holding most edges is split over
    many tasks; only vertex-sized data is shuffled per round.
    Returns (vertex, rank, out_degree).
    """
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    e = (edges.select(F.col(src).alias("s"), F.col(dst).alias("d"))
              .where(F.col("s").isNotNull() & F.col("d").isNotNull() & (F.col("s") != F.col("d")))
              .distinct())
    deg = e.groupBy(F.col("s").alias("v")).agg(F.count(F.lit(1)).alias("out_degree"))
    verts = e.select(F.col("s").alias("v")).union(e.select(F.col("d").alias("v"))).distinct()
    verts = (verts.join(deg, "v", "left").fillna(0, ["out_degree"])
                  .withColumn("salts", F.greatest(F.lit(1), F.ceil(F.col("out_degree") / F.lit(split_degree)))
                              .cast("int")))
    verts = _cut(verts.repartition(parts, "v"))
    n = verts.count()
    if n == 0:
        return verts.select(F.col("v").alias("vertex"), F.lit(0.0).alias("rank"), "out_degree")
    # Each edge carries its share 1/out_degree.
    ew = _cut(e.join(deg.withColumnRenamed("v", "s"), "s")
               .select("s", "d", (F.lit(1.0) / F.col("out_degree")).alias("w"),
                       F.pmod(F.xxhash64("d"), F.ceil(F.col("out_degree") / F.lit(split_degree)))
                        .cast("int").alias("salt"))
               .repartition(parts, "s", "salt"))
    teleport = F.lit((1.0 - damping) / n)
    x = verts.select("v", "out_degree", "salts", F.lit(1.0 / n).alias("x"))
    snap = x
    contraction = damping ** check_every / (1.0 - damping ** check_every)
    for r in range(1, max_rounds + 1):
        xs = x.where(F.col("out_degree") > 0).select(
            F.col("v").alias("s"), F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"), "x")
        inflow = (ew.join(xs, ["s", "salt"])
                    .groupBy(F.col("d").alias("v")).agg(F.sum(F.col("x") * F.col("w")).alias("_in")))
        x = verts.join(inflow, "v", "left").select(
            "v", "out_degree", "salts", (teleport + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("x"))
        if r % check_every == 0:
            # Cuts lineage to at most check_every rounds and bounds the error.
            x = _cut(x)
            change, total = (x.join(snap.select("v", F.col("x").alias("_old")), "v")
                              .agg(F.sum(F.abs(F.col("x") - F.col("_old"))), F.sum("x")).first())
            snap = x
            if change * contraction < tol * total:
                break
    else:
        raise RuntimeError(f"ranks not within {tol} after {max_rounds} rounds")
    x = _cut(x)
    total = x.agg(F.sum("x")).first()[0]
    return x.select(F.col("v").alias("vertex"), (F.col("x") / F.lit(total)).alias("rank"), "out_degree")
