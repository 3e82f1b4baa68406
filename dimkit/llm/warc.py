"""Web archives (WARC): writing pages with revisit records, and reading that survives damage."""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.functions.sizing import broadcast_if_small
from dimkit.llm.frames import column, spread_join

#: A gzip member without content. It stands between the records' members, as readers allow.
EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000ff03000000000000000000")
GZIP_START, VERSION = b"\x1f\x8b\x08", b"WARC/1."
ID_PREFIX = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "archive string, offset long, length long, intact boolean, record_type string, record_id string, "
    "refers_to string, target_uri string, payload_bytes long, payload_digest string, payload binary"
)


def warc_record(page: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One uncompressed record: a response, or a revisit of page ``refers_to`` with HTTP headers
    only. The headers keep the payload's length, the record its SHA-256."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{ID_PREFIX}{quote(page, safe='')}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "WARC-Refers-To": None if refers_to is None else f"<{ID_PREFIX}{quote(refers_to, safe='')}>",
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, id_col: str, url_col: str, html_col: str, folder: str, date: str, least_bytes: int = 100) -> None:
    """Write a record per page to gzipped archives in the new folder ``folder``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the smallest id is
    stored and the others refer to it. A null text is an empty payload, a null URL is left out.
    Rows that repeat an id and its payload are stored again each. A page without an id is stored
    under an empty one, and never referred to. Each archive is written by Spark's own writer, so
    a lost task leaves no partial file.
    """
    rows = pages.select(
        column(id_col).alias("id"), column(url_col).cast("string").alias("url"),
        F.encode(F.coalesce(column(html_col), F.lit("")), "UTF-8").alias("payload"),
    )
    keys = rows.where(F.length("payload") >= least_bytes).select("id", F.sha2("payload", 256).alias("digest"))
    stored = keys.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = spread_join(keys, stored, "digest", F.col("id"), "inner").where("first is not null and not first <=> id").distinct()
    revisits = broadcast_if_small(revisits.select(F.col("id").alias("_id"), "digest", "first"))
    same = rows.id.eqNullSafe(revisits._id) & (F.sha2("payload", 256) == revisits.digest)
    records = rows.join(revisits, same, "left").select(F.col("id").cast("string").alias("id"), "url", "payload", F.col("first").cast("string").alias("first"))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c) for c in ("id", "url", "payload", "first")))
            values = ((i.as_py() or "", u.as_py(), p.as_py(), f.as_py()) for i, u, p, f in rows)
            yield pa.record_batch([pa.array([gzip.compress(warc_record(*v, date), 6, mtime=0) for v in values], pa.binary())], ["record"])

    (
        records.mapInArrow(members, "record binary").select(F.col("record").cast("string").alias("value"))
        .write.option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1"))
        .option("maxRecordsPerFile", 10_000).text(folder)
    )


class Found(NamedTuple):
    """A record at ``offset``, or a gap of ``length`` bytes if ``fields`` is None."""

    offset: int
    length: int
    fields: dict[str, str] | None = None
    block: bytes = b""


def salvage(data: bytes) -> Iterator[Found]:
    """The records of an archive, gzipped by member or plain, and the byte gaps between them.

    A record counts if its member's checksum, its length, its end mark and its SHA-256 payload
    digest (where it has one) are right. After a failed check the search goes on at the next
    gzip member or version line that starts a valid record.
    """
    at, gap = 0, None
    while at < len(data):
        found = _member(data, at) if data.startswith(GZIP_START, at) else _record(data, at)
        if found is None:
            gap = at if gap is None else gap
            starts = [p for p in (data.find(GZIP_START, at + 1), data.find(VERSION, at + 1)) if p >= 0]
            at = min(starts, default=len(data))
            continue
        if gap is not None:
            yield Found(gap, at - gap)
            gap = None
        end, records = found
        yield from records
        at = end
    if gap is not None:
        yield Found(gap, len(data) - gap)


def _member(data: bytes, at: int) -> tuple[int, list[Found]] | None:
    """The end of the gzip member at ``at`` and what it holds; None if it is damaged."""
    unzip, parts, end, view = zlib.decompressobj(31), [], at, memoryview(data)
    try:
        while not unzip.eof and end < len(data):
            parts.append(unzip.decompress(view[end : end + 65536]))
            end += min(65536, len(data) - end)
    except zlib.error:
        return None
    if not unzip.eof:
        return None
    end -= len(unzip.unused_data)
    inside = list(salvage(b"".join(parts)))
    if inside and not any(x.fields for x in inside):
        return None
    return end, [x._replace(offset=at, length=end - at) for x in inside]


def _record(data: bytes, at: int) -> tuple[int, list[Found]] | None:
    """The end of the plain record at ``at`` and the record; None if a check fails."""
    head = data.find(b"\r\n\r\n", at)
    if head < 0 or not data.startswith(VERSION, at):
        return None
    later = data.find(VERSION, at + 1, head)
    if later >= 0 and data[later + 8 : later + 10] == b"\r\n" and _record(data, later):
        return None  # cut off within its fields, where another record starts
    lines = data[at:head].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    size = fields.get("content-length", "")
    if not (size.isascii() and size.isdigit()):
        return None
    start, end = head + 4, head + 4 + int(size)
    if data[end : end + 4] != b"\r\n\r\n":
        return None
    block = data[start:end]
    kind, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if fields.get("warc-type") == "response" and kind == "sha256" and hashlib.sha256(_http(block)[1]).hexdigest() != digest:
        return None
    return end + 4, [Found(at, end + 4 - at, fields, block)]


def _http(block: bytes) -> tuple[bytes, bytes]:
    head, _, payload = block.partition(b"\r\n\r\n")
    return head, payload


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, and with ``intact`` false every damaged gap.

    A gap has its archive, offset and length only. A revisit has no payload, but the length and
    the digest of the one it refers to. Each archive is read whole by one task, so archives should
    stay well below the memory of an executor.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                rows = []
                for found in salvage(content.as_py()):
                    rows.append(_row(path.as_py(), found))
                    if len(rows) == 1000:
                        yield _batch(rows)
                        rows = []
                yield _batch(rows)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(read, RECORD_SCHEMA)


_NAMES = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
_TYPES = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
_ARROW = pa.schema([(name, _TYPES[field.split()[1]]) for name, field in zip(_NAMES, RECORD_SCHEMA.split(", "))])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(_NAMES, row)) for row in rows], schema=_ARROW)


def _row(path: str, found: Found) -> tuple:
    if found.fields is None:
        return path, found.offset, found.length, False, None, None, None, None, None, None, None
    fields, (head, payload) = found.fields, _http(found.block)
    revisit = fields.get("warc-type") == "revisit"
    size = next((int(line[15:]) for line in head.split(b"\r\n") if revisit and line.lower().startswith(b"content-length:")), len(payload))
    return (
        path, found.offset, found.length, True, fields.get("warc-type"), _page(fields.get("warc-record-id")), _page(fields.get("warc-refers-to")),
        fields.get("warc-target-uri"), size, fields.get("warc-payload-digest", "").rpartition(":")[2] or None, None if revisit else payload,
    )


def _page(urn: str | None) -> str | None:
    """A record id without its brackets and prefix; null where there is none."""
    return unquote(urn.strip("<>").removeprefix(ID_PREFIX)) or None if urn else None
