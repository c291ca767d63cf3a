"""Web archives: writing pages as WARC records, and reading archives one record at a time.

Each record is a gzip member of its own, so a reader needs no more memory than one record.
Pages with equal payloads are stored once: the one with the largest page_id is a response,
and the others are revisit records that refer to it and carry only the HTTP header.

A NULL html is an empty payload.  A NULL url leaves the target out, and a page without a
page_id is always a response unless another page has its payload.  Rows that repeat the
largest page_id of a payload are all responses.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from branchwise.llm.store import stored

RECORDS_PER_FILE = 2000
CHUNK = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
EMPTY_MEMBER = zlib.compress(b"", wbits=31)

RECORDS = ("page_id bigint, record_type string, url string, refers_to bigint, payload_bytes bigint, "
           "payload_digest string, intact boolean, payload binary")


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as WARC headers have it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def member(page_id: int | None, url: str | None, refers_to: int | None, date: str, payload: bytes) -> bytes:
    """One record as a gzip member, a revisit if it refers to a page."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest(payload)}", f"WARC-Block-Digest: sha1:{digest(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    record = "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    # A member ends with its length, so with a zero byte below 16 MiB; a longer one gets an empty member behind it.
    return zlib.compress(record, 6, wbits=31) + (EMPTY_MEMBER if len(record) >> 24 else b"")


def write_archives(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z", min_bytes: int = 0) -> None:
    """Writes ``pages`` (page_id, url, html) as archives into the new folder ``path``.

    Equal payloads of at least ``min_bytes`` are stored once.  Spark's text writer commits
    the files, so a repeated task leaves no second copy: a record is a line, and the zero
    byte that every member ends with is the line's end.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.unhex(F.sha1(html)).alias("payload_key"))
    shared = stored(rows.where(F.octet_length("html") >= min_bytes).groupBy("payload_key").agg(
        F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1 and kept is not null").select("payload_key", "kept"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept"))

    @F.arrow_udf(BinaryType())
    def members(page_id: pa.Array, url: pa.Array, refers: pa.Array, text: pa.Array) -> pa.Array:
        fields = zip(page_id, url, refers, text.cast(pa.large_binary()))
        return pa.array((member(p.as_py(), u.as_py(), r.as_py(), date, t.as_py())[:-1] for p, u, r, t in fields), pa.binary())

    records = rows.join(shared, "payload_key", "left").select(members("page_id", "url", refers_to, "html").cast("string").alias("value"))
    records.write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def records(archive: memoryview) -> Iterator[bytes]:
    """The records of an archive, each decompressed bit by bit."""
    at = 0
    while at < len(archive):
        unzip, parts = zlib.decompressobj(wbits=31), []
        while not unzip.eof:
            if at >= len(archive):
                raise ValueError("the archive ends within a record")
            piece = archive[at:at + CHUNK]
            parts.append(unzip.decompress(piece))
            at += len(piece) - len(unzip.unused_data)
        if record := b"".join(parts):
            yield record


def _fields(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, v in (x.split(":", 1) for x in head.decode().split("\r\n")[1:])}


def _page(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parsed(record: bytes) -> dict:
    """A record's fields; ``intact`` tells whether its lengths and digests hold."""
    head, rest = record.split(b"\r\n\r\n", 1)
    warc = _fields(head)
    block = rest[:int(warc["content-length"])]
    http, payload = block.split(b"\r\n\r\n", 1)
    size, revisit = int(_fields(http)["content-length"]), warc["warc-type"] == "revisit"
    named = warc["warc-payload-digest"].removeprefix("sha1:")
    intact = (rest[len(block):] == b"\r\n\r\n" and warc["warc-block-digest"] == f"sha1:{digest(block)}"
              and (revisit or (len(payload) == size and digest(payload) == named)))
    return {"page_id": _page(warc["warc-record-id"]), "record_type": warc["warc-type"], "url": warc.get("warc-target-uri"),
            "refers_to": _page(warc.get("warc-refers-to")), "payload_bytes": size, "payload_digest": named, "intact": intact,
            "payload": None if revisit else payload}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``; see ``RECORDS`` for the columns."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, held = [], 0
                for record in records(memoryview(archive.as_buffer())):
                    rows.append(parsed(record))
                    held += len(record)
                    if held > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"bigint": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in RECORDS.split(", "))])
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, RECORDS)
