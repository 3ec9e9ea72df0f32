"""Web pages written as WARC files and read back, with payloads in chunked framing and long records in segments."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edflow.plans.workspace import new_run_folder

# Largest block of one record; longer ones continue in further records.
SEGMENT_BYTES = 32_768
# Records of a file, so that a task that reads one needs at most about 128 MB.
FILE_RECORDS = 4_096
CHUNK_BYTES = 8_192
END = "\r\n\r\n"

_ARCHIVE_BATCH_BYTES = 8_000_000
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PARSED = "record string, kind string, uri string, refers_to string, digest string, segment int, total long, block binary, payload_bytes long"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The payload in HTTP's chunked transfer coding."""
    chunks = [payload[a : a + size] for a in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """Undo chunked transfer coding; raises ValueError where the framing is broken."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size
        if len(out[-1]) != size or body[at : at + 2] != b"\r\n":
            raise ValueError("a chunk is cut short")
        at += 2


def http_payload(block: bytes) -> bytes:
    """Payload of an HTTP response, its transfer coding undone."""
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if re.search(rb"(?im)^transfer-encoding:[^\r\n]*chunked", head) else body


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def page_records(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str) -> Iterator[bytes]:
    """The page's WARC records without their closing line breaks: a revisit, or a response in as many segments as needed."""
    payload = (html or "").encode()
    # The fragment keeps the records of repeated rows apart.
    name = f"urn:page:{'' if page_id is None else page_id}"
    record = f"<{name}#{uuid.uuid4().hex}>"
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else None
    common = {"WARC-Date": date, "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http;msgtype=response"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        fields = {"WARC-Type": "revisit", "WARC-Record-ID": record, "WARC-Profile": _REVISIT, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
        yield _record(fields | common, head + b"\r\n")
        return
    block = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    pieces = [block[a : a + SEGMENT_BYTES] for a in range(0, len(block), SEGMENT_BYTES)]
    first = {"WARC-Type": "response", "WARC-Record-ID": record, "WARC-Segment-Number": 1 if len(pieces) > 1 else None}
    yield _record(first | common, pieces[0])
    for number, piece in enumerate(pieces[1:], 2):
        fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"<{name}#{uuid.uuid4().hex}>", "WARC-Segment-Origin-ID": record, "WARC-Segment-Number": number}
        total = {"WARC-Segment-Total-Length": len(block)} if number == len(pieces) else {}
        yield _record(fields | {"WARC-Date": date} | total, piece)


def write_archive(pages: DataFrame, folder: str, revisit_from_bytes: int = 0, date: str | None = None) -> None:
    """Write each row of ``pages`` (page_id, url, html) as a WARC record into gzipped files under ``folder``.

    The payload is ``html`` in UTF-8, empty for null.  Of pages with equal payloads of at least ``revisit_from_bytes``
    bytes the one with the largest id is written as a response, the others as revisits that refer to it.  Rows that
    repeat the largest id are responses too, and so are rows with a null id.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    keyed = pages.withColumn("digest", F.sha1("html"))
    copies = keyed.where(F.octet_length("html") >= revisit_from_bytes).groupBy("digest").agg(F.max("page_id").alias("newest"))
    told = keyed.join(copies, "digest", "left").select("page_id", "url", "html", F.when(F.col("newest") != F.col("page_id"), F.col("newest")).alias("refers_to"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for start in range(0, len(rows), 500):
                part = rows.slice(start, 500)
                records = [x for page in zip(*(c.to_pylist() for c in part.columns), strict=True) for x in page_records(*page, date)]
                yield pa.RecordBatch.from_pydict({"record": pa.array(records, pa.binary())})

    # Each record is one "line" of the text writer, which closes it with WARC's two line breaks.
    lines = told.mapInArrow(build, "record binary").select(F.col("record").cast("string"))
    lines.write.option("lineSep", END).option("maxRecordsPerFile", FILE_RECORDS).option("compression", "gzip").text(folder)


def _parse(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Records of one archive: header fields by lower-case name, and the block."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record starts with {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_archive(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Responses and revisits of the WARC files under ``folder``: record, kind, uri, refers_to, digest, payload_bytes, payload.

    Continuation records are grouped by the record they continue and put in order of their segment number.  A record
    with a missing segment, a wrong total length, broken chunk framing or a payload that its SHA-1 digest doesn't fit has
    a null ``payload_bytes`` and payload; revisits have none of their own.  Without ``with_payload`` only sizes are returned.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = ["record", "kind", "uri", "refers_to", "digest", "segment", "total", "block", "payload_bytes"]
        kinds = [pa.string()] * 5 + [pa.int32(), pa.int64(), pa.binary(), pa.int64()]

        def out(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), kinds, strict=True)], names=schema)

        for rows in batches:
            for content in rows.column("content"):
                found, size = [], 0
                raw = pa.BufferReader(content.as_buffer())
                for fields, block in _parse(gzip.open(raw) if content.as_buffer()[:2].to_pybytes() == b"\x1f\x8b" else io.BufferedReader(raw)):
                    get = fields.get
                    segment, n_bytes = get("warc-segment-number"), None
                    if get("warc-type") not in ("response", "revisit", "continuation"):
                        continue
                    if segment is None:
                        payload = None if get("warc-type") == "revisit" else _whole([(1, block)], len(block), get("warc-payload-digest"))
                        n_bytes = None if payload is None else len(payload)
                        block = payload if with_payload else None
                    found.append((
                        get("warc-segment-origin-id") or get("warc-record-id"), get("warc-type"), get("warc-target-uri"), get("warc-refers-to"),
                        get("warc-payload-digest"), segment and int(segment), int(get("warc-segment-total-length") or 0) or None, block, n_bytes,
                    ))
                    size += len(block or b"")
                    if size > _ARCHIVE_BATCH_BYTES:
                        yield out(found)
                        found, size = [], 0
                if found:
                    yield out(found)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            sizes, payloads = [], []
            for segments, total, size, block, digest in zip(*(rows.column(c).to_pylist() for c in ("segments", "total", "payload_bytes", "block", "digest")), strict=True):
                payload = _whole([(s["segment"], s["block"]) for s in segments], total, digest) if segments else block
                sizes.append(len(payload) if segments and payload is not None else size)
                payloads.append(payload if with_payload else None)
            keep = rows.select(["record", "kind", "uri", "refers_to", "digest"])
            yield pa.RecordBatch.from_arrays([*keep.columns, pa.array(sizes, pa.int64()), pa.array(payloads, pa.binary())], names=[*keep.schema.names, "payload_bytes", "payload"])

    files = spark.read.format("binaryFile").load(folder).select("content")
    parsed = files.mapInArrow(parse, _PARSED)
    main = F.col("kind") != "continuation"
    part = F.when(F.col("segment").isNotNull(), F.struct("segment", "block"))
    records = parsed.groupBy("record").agg(
        *[F.max(F.when(main, F.col(c))).alias(c) for c in ("kind", "uri", "refers_to", "digest", "payload_bytes")],
        F.max("total").alias("total"), F.max(F.when(F.col("segment").isNull(), F.col("block"))).alias("block"), F.collect_list(part).alias("segments"),
    )
    schema = "record string, kind string, uri string, refers_to string, digest string, payload_bytes long, payload binary"
    return records.where("kind is not null").mapInArrow(assemble, schema)


def _whole(segments: list[tuple[int, bytes]], total: int | None, digest: str | None = None) -> bytes | None:
    """Payload of a record given by its segments, or None if they don't make up the whole record or fit its digest."""
    segments = sorted(segments)
    block = b"".join(x for _, x in segments)
    if [n for n, _ in segments] != list(range(1, len(segments) + 1)) or len(block) != total:
        return None
    try:
        payload = http_payload(block)
    except ValueError:
        return None
    # Digests by other algorithms than SHA-1 are left unchecked.
    told = (digest or "").partition("sha1:")[2]
    return payload if not told or told.upper() == payload_digest(payload) else None


def page_payloads(records: DataFrame) -> DataFrame:
    """Facts on each archived page (page_id, payload_bytes, payload_digest, record_type, refers_to); revisits take the
    size and digest of the response they refer to."""
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)", 1).try_cast("long")
    own = records.select(page("record").alias("page_id"), "payload_bytes", F.regexp_replace("digest", "^sha1:", "").alias("payload_digest"), F.col("kind").alias("record_type"), page("refers_to").alias("refers_to"))
    told = own.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to")).agg(F.first("payload_bytes").alias("size"), F.first("payload_digest").alias("digest"))
    revisits = own.where("record_type = 'revisit'").join(told, "refers_to", "left")
    return own.where("record_type = 'response'").unionByName(
        revisits.select("page_id", F.col("size").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to")
    )


def archived_pages(spark, folder: str) -> DataFrame:
    """Archive all pages as WARC files in the shared checkpoint folder and report what reading them back gives."""
    archive = new_run_folder(spark, "warc")
    write_archive(spark.read.parquet(f"{folder}/pages.parquet"), archive)
    return page_payloads(read_archive(spark, archive, with_payload=False))
