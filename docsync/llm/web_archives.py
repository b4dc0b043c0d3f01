"""Conversion of legacy ARC archives to WARC, written and read through Spark.

An ARC file says in its version block which fields the header lines have; each header line
ends with the length of what follows.  A WARC record is text followed by two line breaks, so
Spark's own text writer can store it on any file system, with these breaks as separator.
"""

from __future__ import annotations

import gzip
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.llm.storage import stored

#: Payloads from this size on are stored once; later copies refer to the first.
REVISIT_BYTES = 100
#: Records in one archive, which a task reads as a whole.
RECORDS_PER_FILE = 2000

#: Names of the header fields by version, where the version block does not list them.
ARC_FIELDS = {
    "1": ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    "2": ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename", "Archive-length"],
}
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The header of an HTTP message, with the blank line, and its payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, gap, body = block.partition(b"\r\n\r\n")
    return head + gap, body


def parse_arc(data: bytes) -> Iterator[dict]:
    """The records of an ARC file, which may be compressed or several files in a row."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    names, at = ARC_FIELDS["1"], 0
    while at < len(data):
        if data[at] in b"\r\n":
            at += 1
            continue
        end = data.find(b"\n", at)
        # Only the URL, at the front, may itself hold spaces.
        values = data[at : end if end >= 0 else len(data)].decode("utf-8", "replace").rstrip("\r").rsplit(" ", len(names) - 1)
        if values[0].startswith("filedesc://"):
            values = " ".join(values).rsplit(" ", 1)
        if end < 0 or not values[-1].isdigit():
            raise ValueError(f"no ARC header line at byte {at}")
        length = int(values[-1])
        block = data[end + 1 : end + 1 + length]
        if values[0].startswith("filedesc://"):
            version, fields = (block.decode("utf-8", "replace").split("\n") + [""])[:2]
            names = fields.split() or ARC_FIELDS[version.split()[0]]
        else:
            header, payload = split_http(block)
            record = dict(zip(names, values))
            yield {
                "position": at,
                "uri": record["URL"],
                "ip": record.get("IP-address"),
                "archived": record.get("Archive-date"),
                "content_type": record.get("Content-type"),
                "http": header,
                "payload": payload,
                "truncated": len(block) < length,
            }
        at = end + 1 + length


def parse_warc(data: bytes) -> Iterator[dict]:
    """The records of a WARC file, of any type and compressed or not."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        named = (line.partition(":") for line in data[at:end].decode("utf-8", "replace").split("\r\n")[1:])
        headers = {name.lower(): value.strip() for name, _, value in named}
        at = end + 4 + int(headers["content-length"])
        header, payload = split_http(data[end + 4 : at])
        yield {
            "record_id": headers.get("warc-record-id"),
            "record_type": headers.get("warc-type"),
            "uri": headers.get("warc-target-uri"),
            "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha256:") or None,
            "refers_to": headers.get("warc-refers-to"),
            "http": header,
            "payload": payload,
        }
        at += 4


def _read(spark: SparkSession, path: str, parse: Callable[[bytes], Iterator[dict]], schema: pa.Schema, kind: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, data in zip(*batch.columns):
                rows = []
                for row in parse(data.as_py()):
                    rows.append({"archive": archive.as_py()} | row)
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, kind)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """``(archive, position, uri, ip, archived, content_type, http, payload, truncated)`` of all records under ``path``."""
    text, binary = pa.string(), pa.binary()
    schema = pa.schema({"archive": text, "position": pa.int64(), "uri": text, "ip": text, "archived": text, "content_type": text, "http": binary, "payload": binary, "truncated": pa.bool_()}.items())
    return _read(spark, path, parse_arc, schema, "archive string, position long, uri string, ip string, archived string, content_type string, http binary, payload binary, truncated boolean")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """``(archive, record_id, record_type, uri, payload_digest, refers_to, http, payload)`` of all records."""
    names = ["archive", "record_id", "record_type", "uri", "payload_digest", "refers_to"]
    schema = pa.schema([*((n, pa.string()) for n in names), ("http", pa.binary()), ("payload", pa.binary())])
    return _read(spark, path, parse_warc, schema, ", ".join(f"{n} string" for n in names) + ", http binary, payload binary")


def write_warc(records: DataFrame, path: str, order: list[Column] | None = None) -> None:
    """Writes the ``records`` of :func:`read_arc` as WARC files to a new folder.

    Ids follow from the archive and the position, so converting again gives the same ones.
    Of equal payloads of ``REVISIT_BYTES`` or more, the first in ``order`` (default: by date)
    is a response and the others refer to it.  Dates with missing digits are filled up with
    the earliest that they allow.  A record without an HTTP header, as those of name servers, is a
    resource with its own content type.  Files are compressed.  No records give an empty folder.
    """
    order = order or [F.col("archived")]
    md5 = F.md5(F.concat_ws("|", "archive", F.col("position").cast("string")))
    uuid = F.concat_ws("-", *(F.substring(md5, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))))
    records = records.withColumn("id", F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))).withColumn("digest", F.sha2("payload", 256))
    place = F.struct(*(c.alias(f"order_{i}") for i, c in enumerate(order)), "id")
    # Payloads are read again when they are written; only what tells copies apart is stored.
    large = stored(records.where(F.octet_length("payload") >= REVISIT_BYTES).select("digest", "id", place.alias("place")), "captures")
    first = large.groupBy("digest").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", F.col("first.id").alias("refers_to"))
    # Only ids meet by digest; payloads move by their own id, so copies spread evenly.
    revisits = stored(large.join(stored(first, "first"), "digest").where("id <> refers_to").select("id", "refers_to"), "revisits")

    lines = lambda *parts: F.concat_ws("\r\n", *parts)
    named = lambda name, value: F.concat(F.lit(f"{name}: "), value)  # null without a value, and left out
    date = F.concat("archived", F.substring(F.lit("00000101000000"), F.length("archived") + 1, F.lit(14)))
    iso = F.regexp_replace(date, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    revisit, http = F.col("refers_to").isNotNull(), F.octet_length("http") > 0
    block = F.when(revisit, F.col("http")).otherwise(F.concat("http", "payload"))
    head = lines(
        F.lit("WARC/1.0"),
        named("WARC-Type", F.when(revisit, "revisit").when(http, "response").otherwise("resource")),
        named("WARC-Record-ID", F.col("id")),
        named("WARC-Date", iso),
        named("WARC-Target-URI", F.col("uri")),
        named("WARC-IP-Address", F.col("ip")),
        named("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        named("WARC-Refers-To", F.col("refers_to")),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.when(F.col("truncated"), F.lit("WARC-Truncated: unspecified")),
        named("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.coalesce("content_type", F.lit("application/octet-stream")))),
        named("Content-Length", F.octet_length(block).cast("string")),
    )
    record = F.concat(F.encode(F.concat(head, F.lit("\r\n\r\n")), "UTF-8"), block).cast("string")  # the same bytes
    records.join(revisits, "id", "left").select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(path)
