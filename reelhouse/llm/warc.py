"""A Spark data source for WARC archives, and archiving of captured pages.

Reading plans one partition per file. A record's headers are parsed first; filters on the
record type, the target address and the other header columns are pushed down to this point,
and the payload of a record that they reject is skipped, as is every payload if the option
`payload` is `false`. Records are compressed one by one, and each tells its length in the
`sl` field of its gzip header, so a skipped record costs one seek. Archives of other writers
lack the field; there, a record is decompressed to find its end. In archives without compression
the content length leads to the next record.

`archive_pages` writes one record per page. Pages with equal payloads of some size are
stored once; the others become `revisit` records that refer to it.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage,
)

SCHEMA = (
    "record_id string, record_type string, target_uri string, payload_digest string, "
    "payload_bytes long, refers_to string, payload binary"
)
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "X-Payload-Bytes",  # a revisit record has no other place for it
    "refers_to": "WARC-Refers-To",
}
BATCH_BYTES = 8_000_000


def compressed_record(headers: dict[str, str], payload: bytes | None, level: int = 6) -> bytes:
    """One WARC record as a gzip member that tells its own length."""
    http = b"" if payload is None else b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload or b"")
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items()), f"Content-Length: {len(block)}"]
    record = "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    deflate = zlib.compressobj(level, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = deflate.compress(record) + deflate.flush()
    extra = struct.pack("<2sHII", b"sl", 8, 24 + len(body) + 8, len(record))
    start = b"\x1f\x8b\x08\x04" + bytes(4) + b"\x00\xff" + struct.pack("<H", len(extra)) + extra
    return start + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def _member_length(start: bytes) -> int | None:
    """The length that the `sl` field of a gzip header gives, if it has one."""
    if len(start) < 24 or start[3] & 4 == 0 or start[12:16] != b"sl\x08\x00":
        return None
    return struct.unpack("<I", start[16:20])[0]


def _parsed(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _columns(found: dict[str, str]) -> dict:
    row = {column: found.get(name.lower()) for column, name in HEADERS.items()}
    return row | {"payload_bytes": int(row["payload_bytes"]) if row["payload_bytes"] else None}


def _without_http_headers(block: bytes) -> bytes:
    return block.partition(b"\r\n\r\n")[2] if block.startswith(b"HTTP/") else block


def read_plain_records(file, wanted, with_payload: bool) -> Iterator[tuple]:
    """Like `read_records`, for an archive that is not compressed."""
    position, size = 0, file.size()
    while position < size:
        file.seek(position)
        start = file.read(4096)
        while b"\r\n\r\n" not in start and (more := file.read(1 << 16)):
            start += more
        head, _, _ = start.partition(b"\r\n\r\n")
        found = _parsed(head)
        row, block_start, length = _columns(found), position + len(head) + 4, int(found["content-length"])
        if wanted(row):
            payload = None
            if with_payload and row["record_type"] != "revisit":
                file.seek(block_start)
                payload = _without_http_headers(file.read(length))
            yield (*row.values(), payload)
        position = block_start + length + 4


def read_records(file, wanted, with_payload: bool) -> Iterator[tuple]:
    """The records of an open archive whose header columns `wanted` accepts, as rows of `SCHEMA`."""
    position, size = 0, file.size()
    while position < size:
        file.seek(position)
        chunk = file.read(4096)
        length, inflate, record, taken = _member_length(chunk), zlib.decompressobj(zlib.MAX_WBITS | 16), b"", 0

        def more(until) -> None:
            nonlocal chunk, record, taken
            parts = [record]
            while chunk and not inflate.eof and not until(parts):
                parts.append(inflate.decompress(chunk))
                taken += len(chunk)
                chunk = b"" if inflate.eof else file.read(1 << 16)
            record = b"".join(parts)

        more(lambda parts: b"\r\n\r\n" in parts[-1] or b"\r\n\r\n" in b"".join(parts[-2:]))
        head, _, _ = record.partition(b"\r\n\r\n")
        found = _parsed(head)
        row = _columns(found)
        accepted = wanted(row)
        if length is None or (accepted and with_payload):
            more(lambda parts: False)
        if accepted:
            payload = None
            if with_payload and row["record_type"] != "revisit":
                start = len(head) + 4
                payload = _without_http_headers(record[start : start + int(found["content-length"])])
            yield (*row.values(), payload)
        position += length or taken - len(inflate.unused_data)


@dataclass
class _Archive(InputPartition):
    path: str


class _Reader(DataSourceReader):
    def __init__(self, path: str, with_payload: bool):
        self._path, self._with_payload, self._accepted = path, with_payload, {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In)) else None
            if column in HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self._accepted[column] = self._accepted.get(column, values) & values
            else:
                yield f

    def partitions(self) -> list[_Archive]:
        system, folder = fs.FileSystem.from_uri(self._path)
        found = system.get_file_info(fs.FileSelector(folder, recursive=True))
        return [_Archive(f.path) for f in found if f.is_file and f.path.endswith((".warc", ".warc.gz"))]

    def read(self, partition: _Archive) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c, pa.string()) for c in HEADERS if c != "payload_bytes"])
        schema = schema.insert(4, pa.field("payload_bytes", pa.int64())).append(pa.field("payload", pa.binary()))
        system, _ = fs.FileSystem.from_uri(self._path)
        accepted = self._accepted
        with system.open_input_file(partition.path) as file:
            rows, size = [], 0
            records = read_records if partition.path.endswith(".gz") else read_plain_records
            for row in records(file, lambda r: all(r[c] in v for c, v in accepted.items()), self._with_payload):
                rows.append(row)
                size += 500 + len(row[-1] or b"")
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


@dataclass
class _Written(WriterCommitMessage):
    path: str


class _Writer(DataSourceArrowWriter):
    """Each task writes one file under a name of its own; files of failed tasks are removed."""

    def __init__(self, path: str):
        self._path = path

    def write(self, batches: Iterator[pa.RecordBatch]) -> _Written:
        system, folder = fs.FileSystem.from_uri(self._path)
        system.create_dir(folder, recursive=True)
        path = f"{folder}/part-{uuid.uuid4().hex}"
        with system.open_output_stream(path) as file:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                    headers = {name: row[c] for c, name in HEADERS.items() if row.get(c) is not None}
                    file.write(compressed_record(headers, row["payload"]))
        return _Written(path)

    def commit(self, messages: list[_Written | None]) -> None:
        system, _ = fs.FileSystem.from_uri(self._path)
        for message in filter(None, messages):
            system.move(message.path, f"{message.path}.warc.gz")  # readers see whole files of finished jobs only

    def abort(self, messages: list[_Written | None]) -> None:
        system, _ = fs.FileSystem.from_uri(self._path)
        for message in filter(None, messages):
            system.delete_file(message.path)


class WarcSource(DataSource):
    """`spark.read.format("warc").load(folder)`; options: `payload` (`true`)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> _Reader:
        return _Reader(self.options["path"], self.options.get("payload", "true").lower() == "true")

    def writer(self, schema, overwrite: bool) -> _Writer:
        return _Writer(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format `warc` known. Spark needs a setting to push filters down to Python sources."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def record_id(page_id):
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def archive_pages(pages: DataFrame, folder: str, work_folder: str, least_bytes: int = 1000) -> None:
    """Write the pages (page_id, url, html) as WARC records into `folder`.

    Among equal payloads of at least `least_bytes`, the page with the largest id is stored
    and the others revisit it. A null page has an empty payload. The table of repeated
    payloads goes to `work_folder`, so that Spark knows its size when it plans the join.
    """
    hashed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn(
        "digest", F.sha1("payload")
    )
    repeated = hashed.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("n")
    )
    repeated.where("n > 1").select("digest", "original").write.parquet(work_folder)
    originals = pages.sparkSession.read.parquet(work_folder)

    revisits = F.coalesce(F.col("original") != F.col("page_id"), F.lit(False))
    records = hashed.join(originals, "digest", "left").select(
        record_id(F.col("page_id")).alias("record_id"),
        F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        F.regexp_replace("url", r"[\r\n]+", " ").alias("target_uri"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(revisits, record_id(F.col("original"))).alias("refers_to"),
        F.when(~revisits, F.col("payload")).alias("payload"),
    )
    records.write.format("warc").mode("append").save(folder)
