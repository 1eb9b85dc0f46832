"""Exact Jaccard self-join of documents on word shingles, as link components.

1. Sketch: each document's shingle set is cut into buckets by hash range.  If
   two sets are similar enough, so few shingles differ that at least one bucket
   must be equal (pigeonhole).  The number of buckets depends on the size band
   of the pair, so a document near the border of a band also takes part in the
   next one.  Equal sets are collapsed to their smallest document first.
2. Candidates: documents with an equal bucket fall into one candidate cluster.
3. Tiles: the members of a cluster are compared in tiles of bounded size; a
   large cluster is split by size band into many tiles.  Hashed bitmaps bound
   the overlap of two sets from above, and only pairs that could still pass are
   intersected as sorted arrays.
4. The verified links are joined to components.

All work on shingles stays in tasks; nothing grows with the square of a group
but the bitmap tests inside tiles.  Joins are pinned to sort-merge joins: a
broadcast passes through the driver, whose memory must not grow with the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.shingles import mix, shingle_sets
from stratus.operators.graph import connected_components
from stratus.session import new_work_dir

TILE_SHINGLES = 1 << 20
SPREAD = 16  # tasks over which the copies of one text are spread


@cache
def size_bands(percent: int, largest: int) -> list[tuple[int, int, int]]:
    """Bands of set sizes: lowest size, size of the next band, and number of buckets.

    Of two sets of s shingles together with a similarity of at least t, at most
    (1 - t) / (1 + t) * s shingles lie in one of them only, and so at most as
    many buckets differ.  The spare buckets make up for empty ones.
    """
    bands, low = [], 1
    while low <= largest:
        high = max(low + 1, low * 3 // 2)
        differing = (100 - percent) * 2 * (high - 1) // (100 + percent)
        bands.append((low, high, 1 + differing + differing * (100 - percent) // 55))
        low = high
    return bands


def bucket_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which any two sets with the given similarity share at least one.

    A key covers the content of one bucket.  Empty buckets have none unless so
    many are empty that the equal ones might all be; then they take part too.
    """
    size, keys = len(shingles), []
    if not size:
        return np.zeros(0, np.int64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles))])
    for number, (low, high, buckets) in enumerate(size_bands(percent, 1 << (size * 100 // percent + 1).bit_length())):
        if not low * percent <= size * 100 or size >= high:
            continue
        bounds = np.searchsorted(shingles >> np.uint64(32), (np.arange(buckets + 1) << 32) // buckets)
        bounds[-1] = size
        content = mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.arange(buckets, dtype=np.uint64)
                      + np.uint64(number << 32))
        filled = bounds[1:] > bounds[:-1]
        differing = (100 - percent) * 2 * (high - 1) // (100 + percent)
        keys.append(content[filled] if filled.sum() > differing else content)
    return np.concatenate(keys).view(np.int64)


def minhash_keys(shingles: np.ndarray, bands: int = 50, rows: int = 6) -> np.ndarray:
    """Keys of which two similar sets share one almost surely, however large they are.

    Each key covers ``rows`` minimum hashes.  Sets with a similarity of 0.8 have
    no key in common in one of four million cases, more similar ones less often;
    sets that only share a passage hardly ever have one.
    """
    if not len(shingles):
        return np.zeros(0, np.int64)
    factors = mix(np.arange(1, bands * rows + 1)) | np.uint64(1)
    least = np.full(bands * rows, np.uint64(2**64 - 1))
    for at in range(0, len(shingles), 1024):
        np.minimum(least, np.multiply.outer(shingles[at:at + 1024], factors).min(0), out=least)
    key = np.arange(bands, dtype=np.uint64)
    for column in least.reshape(bands, rows).T:
        key = mix(key + column)
    return key.view(np.int64)


def sketch(docs: DataFrame, words: int, percent: int, exact: bool = True) -> DataFrame:
    """Per document: size of its shingle set, a digest of the set (null if empty) and its bucket keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = list(shingle_sets(part.column(1).to_pylist(), words))
                keys = [bucket_keys(s, percent) if exact else minhash_keys(s) for s in sets]
                ends = np.cumsum([0] + [len(k) for k in keys], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys)))],
                    ["doc_id", "n_shingles", "digest", "keys"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, keys array<long>")


def links_in_tile(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the similar sets of one tile: as many as it takes to join each component."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets, ids = [sets[i] for i in order], ids[order]
    sizes = np.array([len(s) for s in sets])
    width = max(64, 1 << int(4 * np.median(sizes)).bit_length())
    bitmaps = np.zeros((len(sets), width // 64), np.uint64)
    for row, shingles in zip(bitmaps, sets):
        bit = shingles & np.uint64(width - 1)
        np.bitwise_or.at(row, (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    component, links = np.arange(len(sets)), []
    for i, own in enumerate(sets):
        upto = int(np.searchsorted(sizes, len(own) * 100 // percent, "right"))
        others = i + 1 + np.flatnonzero(component[i + 1:upto] != component[i])
        if not len(others):
            continue
        # A bit set in only one bitmap stands for at least one shingle in only that set.
        most = np.minimum(len(own) - np.bitwise_count(bitmaps[i] & ~bitmaps[others]).sum(1, dtype=np.int64),
                          sizes[others] - np.bitwise_count(bitmaps[others] & ~bitmaps[i]).sum(1, dtype=np.int64))
        for j in others[most * (100 + percent) >= percent * (len(own) + sizes[others])].tolist():
            if component[j] == component[i]:
                continue
            other = sets[j]
            place = np.minimum(np.searchsorted(other, own), len(other) - 1)
            common = int((other[place] == own).sum())
            if 100 * common >= percent * (len(own) + len(other) - common):
                links.append((int(ids[i]), int(ids[j])))
                component[component == component[j]] = component[i]
    return links


def similar_components(docs: DataFrame, words: int = 5, percent: int = 80, exact: bool = True,
                       tile_shingles: int = TILE_SHINGLES) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    Two documents link when their shingle sets have a Jaccard similarity of at
    least ``percent`` / 100; ``component_id`` is the smallest doc_id that links
    reach.  Documents without words link with nothing.  Rows that repeat a
    doc_id are returned as often and share a component; a null doc_id has none.

    Bucket keys find every link.  Their number grows with the sets and with the
    difference allowed, and small buckets also match in texts that only share a
    passage.  Below a similarity of about 0.9, ``exact=False`` is far cheaper: it
    takes a fixed number of minimum-hash keys per document instead.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "jaccard")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    sketches = written(sketch(docs, words, percent, exact), "sketches")
    usable = sketches.where(F.col("digest").isNotNull() & F.col("doc_id").isNotNull())
    # Equal sets: all but the smallest document follow that one.
    groups = (usable.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where(F.col("first") < F.col("last")).select("digest", "first"))
    # A group of any size is spread over many tasks: each holds the group's first document.
    groups = groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    members = usable.select("doc_id", "digest", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int").alias("part"))
    copies = written(members.join(groups.hint("merge"), ["digest", "part"]).where(F.col("doc_id") > F.col("first"))
                     .groupBy("doc_id").agg(F.min("first").alias("first")), "copies")
    keys = usable.join(copies.hint("merge"), "doc_id", "left_anti").select("doc_id", F.explode("keys").alias("key"))
    # Every document with a key follows the smallest one that has it.
    first = F.min("doc_id").over(Window.partitionBy("key"))
    pairs = keys.withColumn("first", first).where("first < doc_id").select("first", "doc_id").distinct()
    # A document that follows several others links to the smallest, and so do those: as connected, with far fewer links.
    least = F.min("first").over(Window.partitionBy("doc_id"))
    candidates = (pairs.withColumn("least", least)
                  .select("least", F.explode(F.array("doc_id", "first")).alias("doc_id")).where("least < doc_id").distinct())
    clusters = connected_components(candidates, "least", "doc_id")
    placed = written(place(sketches, clusters, percent, tile_shingles), "tiles")
    links = written(verify(docs, placed, words, percent), "links")
    found = connected_components(links, "src", "dst")

    followed = copies.join(found.hint("merge"), F.col("first") == F.col("vertex"), "left").select(
        "doc_id", F.coalesce("component", "first").alias("component"))
    reached = followed.unionByName(found.select(F.col("vertex").alias("doc_id"), "component"))
    reached = reached.groupBy("doc_id").agg(F.min("component").alias("component"))
    return sketches.join(reached.hint("merge"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def place(sketches: DataFrame, clusters: DataFrame, percent: int, tile_shingles: int) -> DataFrame:
    """The tiles in which each member of a candidate cluster is compared: vertex, component and tile."""
    # Similar sets lie in the same or neighbouring size classes.
    size_class = F.floor(F.log("n_shingles") / float(np.log(100 / percent)) + 1e-9)
    sizes = sketches.groupBy(F.col("doc_id").alias("vertex")).agg(F.max("n_shingles").alias("n_shingles"))
    members = clusters.join(sizes.hint("merge"), "vertex").withColumn("class", size_class)
    classes = members.groupBy("component", "class").agg(F.sum("n_shingles").alias("held"))
    small = classes.groupBy("component").agg(F.sum("held").alias("total")).where(F.col("total") <= tile_shingles)
    blocks = F.ceil(F.col("held") / tile_shingles).cast("int")
    classes = classes.select("component", "class", blocks.alias("blocks"))
    above = classes.select("component", (F.col("class") - 1).alias("class"), F.col("blocks").alias("above"))
    below = classes.select("component", (F.col("class") + 1).alias("class"), F.col("blocks").alias("below"))
    plan = (classes.join(above.hint("merge"), ["component", "class"], "left")
            .join(below.hint("merge"), ["component", "class"], "left").join(small.hint("merge"), "component", "left").na.fill(0, ["above", "below"]))

    def tiles(count: str, lower: F.Column, upper: F.Column) -> F.Column:
        return F.transform(F.when(F.col(count) > 0, F.sequence(F.lit(0), F.col(count) - 1)).otherwise(F.array().cast("array<int>")),
                           lambda other: F.struct(lower(other).alias("lower"), upper(other).alias("upper")))

    def block(size_class: F.Column, number: F.Column) -> F.Column:
        return F.struct(size_class.cast("long").alias("class"), number.cast("int").alias("number"))

    own = block(F.col("class"), F.col("number"))
    spread = F.concat(
        tiles("blocks", lambda o: block(F.col("class"), F.least(o, F.col("number"))),
              lambda o: block(F.col("class"), F.greatest(o, F.col("number")))),
        tiles("above", lambda o: own, lambda o: block(F.col("class") + 1, o)),
        tiles("below", lambda o: block(F.col("class") - 1, o), lambda o: own))
    whole = F.array(F.struct(block(F.lit(-1), F.lit(0)).alias("lower"), block(F.lit(-1), F.lit(0)).alias("upper")))
    return (members.join(plan.hint("merge"), ["component", "class"])
            .withColumn("number", F.pmod(F.xxhash64("vertex"), F.col("blocks")).cast("int"))
            .select("vertex", "component", F.explode(F.when(F.col("total").isNotNull(), whole).otherwise(spread)).alias("tile")))


def verify(docs: DataFrame, placed: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between the documents of each tile."""
    texts = docs.select(F.col("doc_id").cast("long").alias("vertex"), F.col("text").cast("string").alias("text"))

    def compare(table: pa.Table) -> pa.Table:
        sets = list(shingle_sets(table.column("text").to_pylist(), words))
        links = links_in_tile(table.column("vertex").to_numpy(), sets, percent)
        return pa.table({"src": pa.array([a for a, _ in links], pa.int64()), "dst": pa.array([b for _, b in links], pa.int64())})

    return texts.join(placed.hint("merge"), "vertex").groupBy("component", "tile").applyInArrow(compare, "src long, dst long")
