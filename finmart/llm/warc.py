"""Web archives: write pages as WARC records in sharded files, and read them.

Files come out the same on every run: records are dealt to shards by ranges of
their id that hold equally many bytes, sorted, and written in order, each as a gzip member of its own; a new
file begins once the last one has reached its size. Tasks write under temporary
names and rename what is complete, and only files that the manifest lists count,
so a task that ran twice or an executor that was lost leaves no trace.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finmart.llm.storage import written

SHARD_BYTES = 32 << 20
FILE_BYTES = 16 << 20
DATE = "1970-01-01T00:00:00Z"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The store behind a folder's URI, and the path there."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One WARC record: a response with the payload, or a revisit without it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    target = quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else f"urn:page:{page_id}"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date, "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block))}
    if refers_to is not None:
        fields |= {"WARC-Profile": IDENTICAL, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    return "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items()), "", ""]).encode() + block + b"\r\n\r\n"


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an uncompressed stream."""
    while line := stream.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        if f"sha1:{digest(block)}" != fields["WARC-Block-Digest"]:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        stream.read(4)
        yield fields, block


class _Writer:
    """Writes one shard's records, file after file."""

    def __init__(self, folder: str, shard: int, file_bytes: int) -> None:
        self.store, self.folder = file_system(folder)
        self.shard, self.file_bytes, self.number = shard, file_bytes, 0
        self.stream = None

    def add(self, data: bytes) -> dict | None:
        if self.stream is None:
            self.store.create_dir(self.folder, recursive=True)
            self.name = f"pages-{self.shard:06d}-{self.number:04d}.warc.gz"
            self.temporary = f"{self.folder}/_{self.name}.{uuid.uuid4().hex}"
            self.stream, self.records, self.size = self.store.open_output_stream(self.temporary, compression=None), 0, 0
        self.records += 1
        self.size += self.stream.write(gzip.compress(data, 6, mtime=0))
        return self.close() if self.size >= self.file_bytes else None

    def close(self) -> dict | None:
        if self.stream is None:
            return None
        self.stream.close()
        self.store.move(self.temporary, f"{self.folder}/{self.name}")
        self.stream, self.number = None, self.number + 1
        return {"file": self.name, "records": self.records, "bytes": self.size}


def shard_starts(sizes: DataFrame, shard_bytes: int) -> np.ndarray:
    """The first page of each shard when pages, by id, fill one after the other.

    ``sizes`` has a row (page, size) per record. Bytes are summed within ranges
    of ids and the ranges' totals put before them, so however ids are spread, no
    task sums them all, and the places of the ranges do not change the result.
    """
    ranges = written(sizes.repartitionByRange("page").withColumn("part", F.spark_partition_id()), "archive-order")
    totals = ranges.groupBy("part").agg(F.sum("size").alias("total"))  # one row per task
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    upto = F.sum("size").over(Window.partitionBy("part").orderBy("page"))
    filled = ranges.withColumn("upto", upto).join(F.broadcast(before), "part")
    shard = F.floor((F.col("before") + F.col("upto")) / shard_bytes)
    starts = filled.groupBy(shard.alias("shard")).agg(F.min("page").alias("page"))
    return np.unique(starts.select("page").toArrow()["page"].to_numpy())  # one row per shard


def write_archive(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                  shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write every page to ``folder`` and return the manifest: file, records, bytes.

    A null page is an empty payload. Of pages with equal payloads the smallest id
    is a response and the others revisit it. Ids are whole numbers; rows without
    one are left out, as no record could name them, and a repeated id gives a
    record each time.
    """
    html = F.coalesce(F.col(html_column), F.lit(""))
    pages = pages.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("page"), F.col(url_column).alias("url"), html.alias("html"))
    thin = written(pages.select("page", F.octet_length("html").alias("size"), F.sha1("html").alias("sha1")), "archive-plan")
    starts = shard_starts(thin.select("page", "size"), shard_bytes)

    @F.pandas_udf("int")
    def shard_of(page: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, page.to_numpy(), "right") - 1)

    first = thin.groupBy("sha1").agg(F.min("page").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = thin.join(first, "sha1").where("page > first").select("page", F.lit(None).cast("string").alias("url"), F.col("sha1").alias("html"), "first")
    rows = (revisits.distinct().unionByName(pages.withColumn("first", F.lit(None).cast("long")))
            .select(shard_of("page").alias("shard"), "page", "first", "url", "html"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, revisits, done = None, {}, []  # revisits by page and digest
        for batch in batches:
            for shard, page, first, url, html in zip(*(c for c in batch.columns)):
                shard, page, first = shard.as_py(), page.as_py(), first.as_py()
                if first is not None:  # goes before the page it is about, with the payload's digest
                    revisits = {k: v for k, v in revisits.items() if k[0] == page} | {(page, html.as_py()): first}
                    continue
                payload = html.as_py().encode()
                refers_to = revisits.get((page, hashlib.sha1(payload).hexdigest())) if revisits else None
                if writer is None or writer.shard != shard:
                    done.append(writer and writer.close())
                    writer = _Writer(folder, shard, file_bytes)
                done.append(writer.add(record(page, url.as_py(), payload, refers_to)))
        done.append(writer and writer.close())
        yield pa.RecordBatch.from_pylist([d for d in done if d], pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    manifest = (rows.repartitionById(max(1, len(starts)), "shard").sortWithinPartitions("shard", "page", F.col("first").desc_nulls_last(), "url", "html")
                .mapInArrow(write, "file string, records long, bytes long"))
    manifest.write.json(f"{folder}/manifest")
    return read_manifest(pages.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("file string, records long, bytes long").json(f"{folder}/manifest")


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all files that the manifest lists.

    Returns page_id, url, record_type, refers_to, payload_bytes, payload_digest
    (of the full payload, also for revisits) and, if asked for, the payload.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def number(urn: str | None) -> int | None:
        return int(urn.strip("<>").rpartition(":")[2]) if urn else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_system(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for fields, block in read_records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        length = int(http.rpartition(b": ")[2])
                        is_response = fields["WARC-Type"] == "response"
                        if is_response and (len(payload) != length or f"sha1:{digest(payload)}" != fields["WARC-Payload-Digest"]):
                            raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
                        rows.append({
                            "page_id": number(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
                            "refers_to": number(fields.get("WARC-Refers-To")), "payload_bytes": length,
                            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                            "payload": payload if payloads and is_response else None})
                        size += len(payload)
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = read_manifest(spark, folder).select("file")
    return files.repartition(spark.sparkContext.defaultParallelism, "file").mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")
