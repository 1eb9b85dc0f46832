"""Web archives: writing pages as WARC records and reading archives in parallel.

Every record is a gzip member of its own, as archives on the web are stored, so
a large file can be read from any place.  Reading tasks get byte ranges.  A task
looks for the gzip magic number in its range, decodes the start of each
candidate to see whether a record header follows, and owns the records that
begin inside the range, also if they end beyond it.

Archives are opened through Arrow's file systems: local and mounted folders,
HDFS and object stores.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 16
RECORD = ("page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, "
          "refers_to long")


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    path = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record; a revisit has the response's headers but no payload."""
    digest = hashlib.sha1(payload).hexdigest()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", len(block))]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)))
    if refers_to is not None:
        fields.append(("WARC-Refers-To", f"<urn:page:{refers_to}>"))
    header = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(header.encode() + block + b"\r\n\r\n") + packer.flush()


def parse(content: bytes) -> tuple:
    """The fields of a record, in the order of ``RECORD``."""
    header, _, block = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    head, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")

    def page(name: str) -> int | None:
        number = fields.get(name, "").strip("<>").rpartition(":")[2]
        return int(number) if number else None

    if fields["WARC-Type"] == "response":
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    else:
        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return (page("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], payload, size, digest,
            page("WARC-Refers-To"))


def records_in(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Contents of the records that begin in a byte range."""
    file.seek(start)
    data = file.read(end - start + len(MAGIC) - 1)

    def pieces(at: int) -> Iterator[bytes]:
        for i in range(at, len(data), CHUNK):
            yield data[i:i + CHUNK]
        file.seek(start + len(data))
        while piece := file.read(CHUNK):
            yield piece

    at = 0
    while 0 <= (at := data.find(MAGIC, at)) < end - start:
        unpacker, content, used, known = zlib.decompressobj(31), [], 0, b""
        try:
            for piece in pieces(at):
                content.append(unpacker.decompress(piece))
                used += len(piece)
                if len(known) < 5:
                    known = (known + content[-1])[:5]
                    if known != b"WARC/"[:len(known)]:
                        break
                if unpacker.eof:
                    break
        except zlib.error:
            pass
        if unpacker.eof and known == b"WARC/":
            yield b"".join(content)
            at += used - len(unpacker.unused_data)
        else:
            at += 1


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000, date: str = "2026-01-01T00:00:00Z") -> None:
    """Writes a record per row of ``pages`` (page_id, url, html), one archive per task, into a new folder.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest page_id is stored and the others refer to it.  A null html is an
    empty payload.  A null page_id is kept, and its page is always stored, as are
    all pages that repeat the stored one's page_id.  A task that runs again
    replaces its archive.
    """
    spark = pages.sparkSession
    pages = pages.select("page_id", "url", F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload"))
    pages = pages.withColumn("digest", F.when(F.octet_length("payload") >= least_bytes, F.sha2("payload", 256)))
    long = pages.where(F.col("digest").isNotNull()).select("page_id", "digest")
    stored = (long.groupBy("digest").agg(F.max("page_id").alias("stored"), F.min("page_id").alias("other"))
              .where(F.col("other") < F.col("stored")).select("digest", "stored"))
    (long.join(stored, "digest").where(F.col("page_id") < F.col("stored")).groupBy("page_id", "digest")
     .agg(F.max("stored").alias("refers_to")).write.parquet(f"{folder}/revisits"))
    revisits = spark.read.parquet(f"{folder}/revisits")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        system, path = locate(f"{folder}/archives")
        name, written = f"{path}/part-{task.partitionId():06d}.warc.gz", 0
        draft = f"{name}.{task.taskAttemptId()}"
        system.create_dir(path)
        with system.open_output_stream(draft, compression=None) as file:
            for batch in batches:
                for row in zip(*(column.to_pylist() for column in batch.columns)):
                    written += file.write(record(*row, date))
        system.move(draft, name)
        yield pa.RecordBatch.from_pydict({"name": [name], "bytes": [written]})

    (pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "refers_to")
     .mapInArrow(write, "name string, bytes long").write.parquet(f"{folder}/written"))


def read_archives(spark: SparkSession, folder: str, range_bytes: int = 32 << 20) -> DataFrame:
    """All records of the ``*.warc.gz`` files in a folder, read in byte ranges of the given size."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
             .where(F.col("length") > 0).select("path", "length"))
    ranges = files.select("path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.int64()]
        names = [field.split()[0] for field in RECORD.split(", ")]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        rows: list[tuple] = []
        for ranges in batches:
            for path, length, start in zip(*(column.to_pylist() for column in ranges.columns)):
                system, name = locate(path)
                with system.open_input_file(name) as file:
                    for content in records_in(file, start, min(length, start + range_bytes)):
                        rows.append(parse(content))
                        if len(rows) == 500:
                            yield batch(rows)
                            rows = []
        if rows:
            yield batch(rows)

    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, RECORD)
