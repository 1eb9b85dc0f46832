"""A folder of tables whose changes become visible in one step.

New files are first written where no reader looks (``stage``).  ``publish`` then
puts a small list of the folders that make up each table beside the older lists;
readers follow the newest one.  So several tables change together, and a run that
fails before that step leaves every table as it was.  Tables are partitioned, and
a change may replace single partitions while all others keep their files.  One
writer may work on a lake at a time.
"""

from __future__ import annotations

import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stratus.sources.sinks import write_partitioned


class Table(NamedTuple):
    """The folders below ``base`` that hold each partition, such as ``day=2026-03-05``, and the schema."""

    base: str
    schema: dict
    parts: dict[str, list[str]]

    def plus(self, more: Table) -> Table:
        """With the files of ``more`` beside its own."""
        parts = {part: self.parts.get(part, []) + more.parts.get(part, []) for part in {**self.parts, **more.parts}}
        return self._replace(parts=parts)

    def swapped(self, parts: set[str], new: Table) -> Table:
        """With the given partitions replaced by those of ``new``; they go where ``new`` has none."""
        return self._replace(parts={p: f for p, f in self.parts.items() if p not in parts} | new.parts)

    def only(self, part: str, columns: list[str]) -> Table:
        """The partitions that begin with ``part``, with some of the columns."""
        fields = {f["name"]: f for f in self.schema["fields"]}
        return self._replace(schema=self.schema | {"fields": [fields[c] for c in columns]},
                             parts={p: f for p, f in self.parts.items() if p.startswith(part)})


class Lake:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self.made: set[str] = set()
        jvm = spark.sparkContext._jvm
        self._path, self._text = jvm.org.apache.hadoop.fs.Path, jvm.org.apache.commons.io.IOUtils
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        path = self._path(f"{self.root}/{folder}")
        return sorted(s.getPath().getName() for s in self._fs.listStatus(path)) if self._fs.exists(path) else []

    def tables(self) -> dict[str, Table]:
        """All tables as last published."""
        versions = [n for n in self._names("versions") if n.endswith(".json")]
        if not versions:
            return {}
        stream = self._fs.open(self._path(f"{self.root}/versions/{versions[-1]}"))
        try:
            return {name: Table(*table) for name, table in json.loads(self._text.toString(stream, "UTF-8")).items()}
        finally:
            stream.close()

    def stage(self, base: str, df: DataFrame, by: list[str], gather: bool = True) -> Table:
        """Write a table's new files, partitioned by ``by``; readers do not see them yet.

        Without ``gather``, each task writes its own file for every partition it holds.
        """
        write = f"write=w{uuid.uuid4().hex}"
        write_partitioned(df, f"{self.root}/{base}/{write}", by, gather=gather)
        parts = [""]
        for column in by:
            parts = [f"{part}/{name}".lstrip("/") for part in parts for name in self._names(f"{base}/{write}/{part}")
                     if name.startswith(f"{column}=")]
        folders = {part: [f"{write}/{part}"] for part in parts}
        self.made.update(f"{base}/{folder}" for [folder] in folders.values())
        return Table(base, json.loads(df.schema.json()), folders)

    def publish(self, changes: dict[str, Table]) -> None:
        """Make the changed tables visible, all at once."""
        versions = [n for n in self._names("versions") if n.endswith(".json")]
        name = f"{int(versions[-1].split('.')[0]) + 1 if versions else 0:012d}"
        text = json.dumps({**self.tables(), **changes}).encode()
        draft, final = (self._path(f"{self.root}/versions/{name}.{end}") for end in ("draft", "json"))
        out = self._fs.create(draft, True)
        out.write(text)
        out.close()
        if not self._fs.rename(draft, final):
            raise RuntimeError(f"another writer published {final} at the same time")

    def read(self, table: str | Table) -> DataFrame:
        """A table by name as last published, or one that is only staged."""
        table = self.tables()[table] if isinstance(table, str) else table
        schema = T.StructType.fromJson(table.schema)
        folders = [f"{self.root}/{table.base}/{folder}" for part in table.parts.values() for folder in part]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{table.base}").parquet(*folders).select(schema.names)

    def file_sizes(self, table: Table) -> dict[str, list[int]]:
        """Bytes of each data file by partition."""
        sizes = {}
        for part, folders in table.parts.items():
            found = [s for f in folders for s in self._fs.listStatus(self._path(f"{self.root}/{table.base}/{f}"))]
            sizes[part] = [s.getLen() for s in found if not s.getPath().getName().startswith(("_", "."))]
        return sizes

    def drop_replaced(self) -> None:
        """Delete files that this object wrote and no table uses any more.

        Replaced files of earlier runs are left to the storage's own clean-up.
        """
        used = {f"{t.base}/{folder}" for t in self.tables().values() for part in t.parts.values() for folder in part}
        for folder in sorted(self.made - used):
            self._fs.delete(self._path(f"{self.root}/{folder}"), True)
        self.made &= used
