"""File-stream plumbing: replaying a table as a sequence of landed files, and
idempotent micro-batch sinks.

``land_in_waves`` writes a table into a landing folder in delivery order, one
folder per wave.  The stream runs after each wave and stops again, so every wave
is one batch and every run but the first resumes from the checkpoint.

``BatchLog`` is a sink for ``foreachBatch``: every micro-batch writes its rows
under its own batch id with overwrite, so a batch replayed after a failure
replaces its own output and nothing is written twice.  Readers resolve the
latest row per key across batches, or ``keep_current`` does so after every batch.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.sources.lake import Lake


def land_in_waves(df: DataFrame, landing: str, order: str, waves: int) -> Iterator[int]:
    """Land ``df`` as ``waves`` folders of files, cut into equal spans of ``order``.

    All waves are written in one pass beside the landing folder, so that every
    row gets its place once.  Each then moves into it, and its number is handed
    out, so a stream can be run in between.
    """
    spark, landing = df.sparkSession, landing.rstrip("/")
    key = F.unix_micros(order) if dict(df.dtypes).get(order, "").startswith("timestamp") else F.col(order)
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    if lo is None:
        return
    wave = F.least(F.lit(waves - 1), F.floor((key - lo) / max(1, (hi - lo + waves) // waves))).cast("int")
    (df.withColumn("_wave", wave).repartitionByRange("_wave", order).sortWithinPartitions("_wave", order)
       .drop(*[c for c in [order] if c.startswith("_")]).write.partitionBy("_wave").parquet(f"{landing}-waiting"))
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(landing).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path(landing))
    for number in range(waves):
        if fs.exists(path(f"{landing}-waiting/_wave={number}")):
            fs.rename(path(f"{landing}-waiting/_wave={number}"), path(f"{landing}/wave-{number:05d}"))
        yield number


def file_stream(spark: SparkSession, landing: str, schema: str) -> DataFrame:
    """A file-source stream over a landing folder with a declared schema."""
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)


class BatchLog:
    """Idempotent micro-batch sink: rows of batch k live under ``<path>/_batch=k``."""

    def __init__(self, path: str, prepare=None):
        self.path = path.rstrip("/")
        self.prepare = prepare

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = self.prepare(batch, batch_id) if self.prepare else batch
        out.write.mode("overwrite").parquet(f"{self.path}/_batch={batch_id}")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("basePath", path).parquet(f"{path.rstrip('/')}/_batch=*")


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """Latest row of each key across micro-batches (highest batch id wins)."""
    cols = [c for c in log.columns if c not in keys and c != "_batch"]
    best = F.max(F.struct(F.col("_batch"), *[F.col(c).alias(f"_v_{c}") for c in cols]))
    g = log.groupBy(*keys).agg(best.alias("_b"))
    return g.select(*keys, *[F.col(f"_b._v_{c}").alias(c) for c in cols])


def run_available(query_builder, checkpoint: str) -> None:
    """Start a query with trigger(availableNow) on ``checkpoint`` and wait for it to finish."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def log_batch(rows: DataFrame, path: str, batch_id: int) -> tuple[DataFrame, list]:
    """Log a batch's rows under its id, by their ``day``.

    Returns the days that it touches, after all rows logged for them so far.
    Batches that are run again see no later ones, so they give the same rows.
    """
    rows.write.mode("overwrite").partitionBy("day").parquet(f"{path}/_batch={batch_id}")
    log = (rows.sparkSession.read.schema(rows.withColumn("_batch", F.lit(batch_id)).schema).parquet(path)
               .where(F.col("_batch") <= batch_id))
    days = [r[0] for r in log.where(F.col("_batch") == batch_id).select("day").distinct().collect()]
    return log.where(F.col("day").isin(days)), days


def keep_current(lake: Lake, name: str, rows: DataFrame, days: list) -> None:
    """Make ``rows`` the content of a table on the given days; other days stay as they are.

    Readers see the change at once.  A batch that is run again puts the same rows
    in the same place.
    """
    new = lake.stage(name, rows, ["day"])
    old = lake.tables().get(name, new)
    lake.publish({name: old.swapped({f"day={day}" for day in days}, new)})
    lake.drop_replaced()
