"""WARC archives of web pages: written with repeats as revisit records, read back record by record.

Every record is a gzip member of its own.  The reader takes an archive in small blocks, decompresses each member as it
comes, frames records by their content length and verifies their digests, so it holds one record at a time.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, InputPartition, WriterCommitMessage

from shelfwise.session import scratch_path

BLOCK = 1 << 20
SCHEMA = "record_id string, record_type string, refers_to string, target_uri string, payload_bytes long, payload_digest string, payload binary"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "manifest.json"


def labelled(digest: str) -> str:
    """A hexadecimal SHA-1 as WARC headers have it."""
    return "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()


def bare(value: str | None) -> str | None:
    """The hexadecimal form of a WARC header's SHA-1."""
    return base64.b32decode(value.partition(":")[2]).hex() if value else None


def record(row, date: str) -> bytes:
    """One record as a gzip member.  A revisit has the HTTP header of its page, with the full length, but no payload."""
    payload = row.payload or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.payload_bytes}\r\n\r\n".encode()
    block = http if row.record_type == "revisit" else http + payload
    headers = {
        "WARC-Type": row.record_type, "WARC-Record-ID": f"<{row.record_id}>", "WARC-Date": date,
        "WARC-Target-URI": row.target_uri and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row.target_uri),
        "WARC-Payload-Digest": labelled(row.payload_digest), "WARC-Block-Digest": labelled(hashlib.sha1(block).hexdigest()),
        "WARC-Refers-To": row.refers_to and f"<{row.refers_to}>", "WARC-Profile": SAME_PAYLOAD if row.refers_to else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=4, mtime=0)


def members(stream) -> Iterator[Iterator[bytes]]:
    """The gzip members of a stream, each as the blocks it decompresses to.  Raises EOFError if the last one is cut off."""
    held = stream.read(BLOCK)

    def one() -> Iterator[bytes]:
        nonlocal held
        unzip = zlib.decompressobj(wbits=31)
        while not unzip.eof:
            if not held and not (held := stream.read(BLOCK)):
                raise EOFError("the archive ends within a record")
            yield unzip.decompress(held, BLOCK)
            held = unzip.unused_data if unzip.eof else unzip.unconsumed_tail

    while held or (held := stream.read(BLOCK)):
        yield one()


def head_of(blocks: Iterator[bytes], read: bytes) -> tuple[str, dict[str, str], bytes]:
    """The first line and the headers up to an empty line, and what has been read beyond it."""
    while b"\r\n\r\n" not in read:
        read += next(blocks)
    head, _, rest = read.partition(b"\r\n\r\n")
    first, *lines = head.decode().split("\r\n")
    return first, {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}, rest


def read_records(stream, with_payload: bool = True) -> Iterator[tuple]:
    """The archive's records as tuples of SCHEMA.  Without payloads, one block is held at a time however long a record is.

    Raises ValueError for a record whose length or digests are not those that its headers state.
    """
    for blocks in members(stream):
        version, head, rest = head_of(blocks, b"")
        if not version.startswith("WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        left = length = int(head["content-length"])
        whole, body, size, kept, http = hashlib.sha1(), hashlib.sha1(), 0, [], None
        pending, tail = b"", b""
        while True:
            part, tail = rest[:left], tail + rest[left:]
            left -= len(part)
            whole.update(part)
            if http is None:
                pending += part
                if b"\r\n\r\n" in pending:
                    _, http, part = head_of(iter(()), pending)
            if http is not None:
                body.update(part)
                size += len(part)
                if with_payload:
                    kept.append(part)
            if (rest := next(blocks, None)) is None:
                break
        digest, is_revisit = bare(head["warc-payload-digest"]), head["warc-type"] == "revisit"
        if left or tail != b"\r\n\r\n":
            raise ValueError(f"{head['warc-record-id']}: not framed by its length of {length} bytes")
        if whole.hexdigest() != bare(head["warc-block-digest"]) or not is_revisit and body.hexdigest() != digest:
            raise ValueError(f"{head['warc-record-id']}: its digest differs")
        refers_to = head["warc-refers-to"].strip("<>") if is_revisit else None
        yield head["warc-record-id"].strip("<>"), head["warc-type"], refers_to, head.get("warc-target-uri"), int(http["content-length"]) if is_revisit else size, digest, None if is_revisit or not with_payload else b"".join(kept)


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    return fs.FileSystem.from_uri(path) if urlsplit(path).scheme else (fs.LocalFileSystem(), path)


@dataclass
class Written(WriterCommitMessage):
    """The archives that a task wrote."""

    names: list[str]


class WarcWriter(DataSourceWriter):
    """Each task writes archives of its own; those of the tasks that counted are named in the folder's manifest."""

    def __init__(self, options: dict[str, str]):
        self.path, self.date = options["path"], options.get("date", "1970-01-01T00:00:00Z")
        self.largest = int(options.get("archivebytes", 1 << 28))

    def write(self, rows) -> Written:
        store, folder = opened(self.path)
        store.create_dir(folder, recursive=True)
        names, archive = [], None
        try:
            for row in rows:
                if archive is None:
                    names.append(f"pages-{uuid.uuid4().hex}.warc.gz")
                    archive = store.open_output_stream(f"{folder}/{names[-1]}", compression=None)
                archive.write(record(row, self.date))
                if archive.tell() >= self.largest:
                    archive.close()
                    archive = None
        finally:
            if archive is not None:
                archive.close()
        return Written(names)

    def commit(self, messages) -> None:
        store, folder = opened(self.path)
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/{MANIFEST}") as file:
            file.write(json.dumps([name for m in messages if m for name in m.names]).encode())


class WarcReader(DataSourceReader):
    """One task per archive."""

    def __init__(self, options: dict[str, str]):
        self.path, self.with_payload = options["path"], options.get("payload", "true") == "true"

    def partitions(self) -> list[InputPartition]:
        store, folder = opened(self.path)
        with store.open_input_stream(f"{folder}/{MANIFEST}") as file:
            return [InputPartition(name) for name in json.loads(file.read())] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        if partition.value is not None:
            store, folder = opened(self.path)
            with store.open_input_stream(f"{folder}/{partition.value}", compression=None) as stream:
                yield from read_records(stream, self.with_payload)


class Warc(DataSource):
    """``format("warc")``: a folder of archives.

    Options: `path`; for writing `date`, the records' date, and `archiveBytes`, after which a task begins a new archive;
    for reading `payload`, false to leave payloads out.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def page_records(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """The record of each page: of pages with equal payloads of at least `least_bytes`, the last is a response, the others revisit it.

    A null html is an empty payload, a null url no target.  Rows that repeat a page_id are records of their own; among equal
    payloads they are responses if that page_id is the largest.  Other columns are not read.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    read = pages.select("page_id", "url", payload.alias("payload")).withColumn("payload_digest", F.sha1("payload"))
    read = read.withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    long_ones = read.where(F.col("payload_bytes") >= least_bytes)
    repeated = long_ones.groupBy("payload_digest").agg(F.max("page_id").alias("last"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    joined = read.join(repeated.drop("copies"), "payload_digest", "left").withColumn("revisits", F.coalesce(F.col("page_id") < F.col("last"), F.lit(False)))
    name = lambda key: F.concat(F.lit("urn:page:"), F.col(key))
    return joined.select(
        F.coalesce(name("page_id"), F.lit("urn:page:")).alias("record_id"), F.when(F.col("revisits"), "revisit").otherwise("response").alias("record_type"),
        F.when(F.col("revisits"), name("last")).alias("refers_to"), F.col("url").alias("target_uri"), "payload_bytes", "payload_digest",
        F.when(~F.col("revisits"), F.col("payload")).alias("payload"),
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder, and list their records as the archives have them."""
    spark.dataSource.register(Warc)
    folder = scratch_path(spark, "archives")
    page_records(spark.read.parquet(f"{sf_dir}/pages.parquet")).write.format("warc").mode("append").save(folder)
    records = spark.read.format("warc").option("payload", "false").load(folder)
    page = lambda column: F.substring_index(column, ":", -1).try_cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "target_uri")
