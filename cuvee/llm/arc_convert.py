"""Conversion of legacy ARC archives into WARC archives, and a reader for the latter.

An ARC file opens with a version block; its version decides which fields a record's header
line has, the last of them the record's length. Each record becomes a WARC record with an
identifier made from its place in the archive, an ISO timestamp, a type and SHA-1 digests. Of
records with equal payloads the one with the largest key keeps its payload; the others become
``revisit`` records that name it.

Archives are written by Spark's text writer with the WARC record terminator as line separator,
which takes any bytes, so they can go wherever Spark can write.

Defined results for odd input: an archive without content has no records; lines that are no
record header are skipped; a record whose declared length exceeds the archive is cut there;
records without an HTTP header are ``resource`` records; a record without a key ranks below all
others; copies of a record are converted each.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Fields after the URL in a record's header line, by the version of the archive.
HEADER_FIELDS = {b"1": 4, b"2": 9}
END = "\r\n\r\n"
RECORDS_PER_FILE = 5_000

ARC_RECORD = pa.schema([
    ("record_id", pa.string()), ("key", pa.int64()), ("kind", pa.string()), ("uri", pa.string()), ("ip", pa.string()),
    ("date", pa.string()), ("http", pa.binary()), ("payload", pa.binary()), ("digest", pa.string())])
WARC_RECORD = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()), ("date", pa.string()),
    ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("http", pa.binary()),
    ("payload", pa.binary())])


class ArcRecord(NamedTuple):
    offset: int
    uri: str
    ip: str
    date: str
    body: bytes


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def arc_records(content: bytes) -> Iterator[ArcRecord]:
    """The records of an ARC file after its version block."""
    at, fields = 0, HEADER_FIELDS[b"1"]
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        parts = content[at:end].rstrip(b"\r").rsplit(b" ", 4 if content.startswith(b"filedesc://", at) else fields)
        start, offset = end + 1, at
        if len(parts) < 5 or not parts[-1].isdigit() or not re.fullmatch(rb"\d{12,14}", parts[2]):
            at = start
            continue
        at = start + int(parts[-1])
        if parts[0].startswith(b"filedesc://"):
            fields = HEADER_FIELDS.get(content[start:start + 1], fields)
            continue
        digits = parts[2].decode().ljust(14, "0")
        date = "{}-{}-{}T{}:{}:{}Z".format(digits[:4], *(digits[i:i + 2] for i in range(4, 14, 2)))
        yield ArcRecord(offset, parts[0].decode("utf-8", "replace"), parts[1].decode("latin-1"), date, content[start:at])


def split_http(body: bytes) -> tuple[bytes, bytes]:
    """The HTTP header with its closing blank line, and the payload."""
    if not body.startswith(b"HTTP/"):
        return b"", body
    m = re.search(rb"\r?\n\r?\n", body)
    return (body[:m.end()], body[m.end():]) if m else (body, b"")


def header_value(http: bytes, name: str) -> str | None:
    m = re.search(rb"(?im)^%s:[ \t]*([^\r\n]*)" % re.escape(name.encode()), http)
    return m[1].decode("latin-1").strip() if m else None


def parse_archives(archives: DataFrame, key_header: str) -> DataFrame:
    """A row per record of the archives (``path``, ``content``); ``key_header`` names the HTTP
    header field with the record's integer key."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*(batch.column(i) for i in (0, 1))):
                rows = []
                for r in arc_records(content.as_py() or b""):
                    http, payload = split_http(r.body)
                    place = hashlib.md5(f"{path.as_py()}:{r.offset}".encode()).hexdigest()
                    key = header_value(http, key_header) or ""
                    rows.append({"record_id": "-".join((place[:8], place[8:12], place[12:16], place[16:20], place[20:])),
                                 "key": int(key) if re.fullmatch(r"-?\d{1,18}", key) else None,
                                 "kind": "response" if http else "resource", "uri": r.uri, "ip": r.ip, "date": r.date,
                                 "http": http, "payload": payload, "digest": sha1(payload)})
                yield pa.RecordBatch.from_pylist(rows, ARC_RECORD)

    return archives.select("path", "content").mapInArrow(
        parse, "record_id string, key bigint, kind string, uri string, ip string, date string, http binary, payload binary, digest string")


def convert_archives(archives: DataFrame, folder: str, key_header: str = "X-Record-Key") -> None:
    """Write the records of ARC archives as WARC archives into ``folder``."""
    records = parse_archives(archives, key_header)
    rank = F.struct(F.col("key"), F.col("record_id"))  # nulls compare lowest
    first = records.groupBy("digest").agg(F.max(rank).alias("first")).select("digest", F.col("first.record_id").alias("first_id"))
    paired = records.join(first, "digest")
    revisit = F.col("record_id") != F.col("first_id")
    field = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    body = F.when(revisit, F.col("http")).otherwise(F.concat("http", "payload"))
    header = F.concat(
        F.lit("WARC/1.0"), field("WARC-Type", F.when(revisit, "revisit").otherwise(F.col("kind"))),
        field("WARC-Record-ID", F.format_string("<urn:uuid:%s>", "record_id")), field("WARC-Date", F.col("date")),
        field("WARC-Target-URI", F.col("uri")), field("WARC-IP-Address", F.col("ip")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        field("X-Payload-Length", F.octet_length("payload").cast("string")),
        F.when(revisit, F.concat(
            field("WARC-Refers-To", F.format_string("<urn:uuid:%s>", "first_id")),
            field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")))).otherwise(""),
        field("Content-Type", F.when(F.col("kind") == "response", "application/http; msgtype=response")
              .otherwise("application/octet-stream")),
        field("Content-Length", F.octet_length(body).cast("string")), F.lit(END))
    (paired.select(F.concat(header.cast("binary"), body).cast("string").alias("value")).write
     .option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def warc_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of an uncompressed WARC stream, one at a time."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.partition(b":")
            fields[name.decode().lower()] = value.strip().decode("utf-8", "replace")
        http, payload = split_http(stream.read(int(fields["content-length"])))
        digest, revisit = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"] == "revisit"
        if not revisit and sha1(payload) != digest:
            raise ValueError(f"payload of {fields['warc-record-id']} does not match its digest")
        name = lambda field: fields[field].removeprefix("<urn:uuid:").removesuffix(">") if field in fields else None
        yield {"record_id": name("warc-record-id"), "record_type": fields["warc-type"], "uri": fields["warc-target-uri"],
               "date": fields["warc-date"], "refers_to": name("warc-refers-to"), "payload_digest": digest,
               "payload_bytes": int(fields["x-payload-length"]), "http": http, "payload": None if revisit else payload}


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of gzipped WARC archives; a revisit has no payload but knows its length."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for row in warc_records(gzip.GzipFile(fileobj=pa.BufferReader(content.as_buffer()))):
                    rows.append(row)
                    size += len(row["payload"] or b"")
                    if size > 1 << 22:
                        yield pa.RecordBatch.from_pylist(rows, WARC_RECORD)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, WARC_RECORD)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(
        parse, "record_id string, record_type string, uri string, date string, refers_to string, payload_digest string, "
        "payload_bytes bigint, http binary, payload binary")
