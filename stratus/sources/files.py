"""File-format round trips: CSV, JSON lines and ORC, written and read with
declared schemas so that a read-back equals what was written.  A folder that
already exists is never replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# CSV options that keep null apart from empty text and keep embedded quotes,
# commas, newlines and outer spaces intact.  Null is written as \\N; a text that
# looks like it gets one more backslash, which reading takes away again.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
    "multiLine": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


def _texts(df: DataFrame) -> list[str]:
    return [name for name, kind in df.dtypes if kind == "string"]


def write_csv(df: DataFrame, path: str) -> None:
    marked = {c: F.when(F.col(f"`{c}`").rlike(r"^\\+N$"), F.concat(F.lit("\\"), f"`{c}`")).otherwise(F.col(f"`{c}`")) for c in _texts(df)}
    df.withColumns(marked).write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    opts = CSV_OPTIONS | {"mode": "FAILFAST", "emptyValue": ""}
    df = spark.read.schema(schema).options(**opts).csv(path)
    return df.withColumns({c: F.regexp_replace(f"`{c}`", r"^\\(\\+N)$", "$1") for c in _texts(df)})


JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}


def write_jsonl(df: DataFrame, path: str) -> None:
    """One JSON object per line; nulls written explicitly, Unicode kept as is."""
    df.write.options(**JSON_OPTIONS).json(path)


def read_jsonl(spark: SparkSession, path: str, schema: str) -> DataFrame:
    opts = dict(JSON_OPTIONS)
    opts["mode"] = "FAILFAST"
    return spark.read.schema(schema).options(**opts).json(path)


def write_orc(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    if partition_by:
        df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).orc(path)
    else:
        df.write.orc(path)


def read_orc(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.orc(path)
