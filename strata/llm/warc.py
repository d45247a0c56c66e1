"""Web archives (WARC 1.1, a gzip member for each record): writing pages and splittable reading.

Pages with the same payload are stored once: the smallest id is a ``response``
with the payload, the others are ``revisit`` records that refer to it and hold
the HTTP header only.

A reading task has a range of bytes.  It looks for gzip's magic number, takes a
candidate for a record if it decodes to a WARC header, and owns the records that
start inside its range, so an archive of any size is read in parallel and
a damaged part costs only the records that it holds.

Null pages have an empty payload.  A page without an id is never referred to.
Repeated rows of one page are stored a record each, none referring to another.
No pages give no archives, and no archives no records.
"""

from __future__ import annotations

import datetime as dt
import gzip
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import run_dir
from strata.sources.tables import read_table

#: Payloads of fewer bytes are stored again rather than referred to.
LEAST_SHARED = 100
SPLIT_BYTES = 64 << 20
#: Archives with more ranges than this are read by as many tasks, several ranges each.
MOST_TASKS = 100_000

_MAGIC = b"\x1f\x8b\x08"
_CHUNK = 1 << 20
_PAGE = "urn:page:"


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path on it."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _record(page: dict, date: str) -> bytes:
    payload, first = page["payload"], page["refers_to"]
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    body = http if first is not None else http + payload
    name = f"{_PAGE}{'' if page['page_id'] is None else page['page_id']}"
    # White space and control characters would break the header.
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"] or name)
    header = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Target-URI": url,
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    if first is not None:
        header["WARC-Refers-To"] = f"<{_PAGE}{first}>"
        header["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
    lines = "".join(f"{key}: {value}\r\n" for key, value in header.items())
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "replace") + b"\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: dt.datetime | None = None) -> DataFrame:
    """Write (page_id, url, html) to archives under ``folder``; return their paths and sizes.

    Each attempt at a task writes a file of its own, and only files of
    completed tasks are returned.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    stored = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "digest", F.sha2("payload", 256)
    )
    shared = (
        stored.where(F.octet_length("payload") >= LEAST_SHARED)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    later = ~F.col("page_id").eqNullSafe(F.col("first"))
    rows = stored.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(later, F.col("first")).alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = _store(folder)
        store.create_dir(top, recursive=True)
        name, size, file = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for i in range(batch.num_rows):
                file = file or store.open_output_stream(f"{top}/{name}", compression=None)
                page = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                size += file.write(gzip.compress(_record(page, stamp), 6, mtime=0))
        if file:
            file.close()
            yield pa.RecordBatch.from_pydict({"path": [posixpath.join(folder, name)], "size": [size]})

    listing = f"{folder}/_archives"
    rows.mapInArrow(write, "path string, size long").write.parquet(listing)
    return pages.sparkSession.read.parquet(listing)


def _starts_record(file, at: int) -> bool:
    """Whether a gzip member that decodes to a WARC header starts at ``at``."""
    file.seek(at)
    try:
        return zlib.decompressobj(31).decompress(file.read(4096), 16).startswith(b"WARC/")
    except zlib.error:
        return False


def _find_record(file, at: int, end: int) -> int:
    """The first record's start in [at, end), or ``end``."""
    while at < end:
        file.seek(at)
        chunk = file.read(min(_CHUNK, end - at + len(_MAGIC) - 1))
        place = chunk.find(_MAGIC)
        while place >= 0 and at + place < end:
            if _starts_record(file, at + place):
                return at + place
            place = chunk.find(_MAGIC, place + 1)
        if len(chunk) < len(_MAGIC):
            break
        at += len(chunk) - len(_MAGIC) + 1
    return end


def records(file, start: int, end: int) -> Iterator[bytes]:
    """The decoded records of an archive that start in [start, end)."""
    at = _find_record(file, start, end)
    while at < end:
        file.seek(at)
        member, parts, read = zlib.decompressobj(31), [], 0
        try:
            while not member.eof and (chunk := file.read(_CHUNK if read else 1 << 14)):
                read += len(chunk)
                parts.append(member.decompress(chunk))
        except zlib.error:
            pass
        if member.eof:
            yield b"".join(parts)
            at += read - len(member.unused_data)
            if at < end and not _starts_record(file, at):
                at = _find_record(file, at, end)
        else:  # damaged or cut off
            at = _find_record(file, at + 1, end)


def parse_record(record: bytes) -> dict:
    """A record's main header fields, the payload, and the length that its HTTP header states."""
    head, _, body = record.partition(b"\r\n\r\n")
    fields = dict(
        line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line
    )
    block = body[: int(fields.get("Content-Length", 0))]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    kind = fields.get("WARC-Type")
    return {
        "record_id": fields.get("WARC-Record-ID", "").strip("<>"),
        "record_type": kind,
        "url": fields.get("WARC-Target-URI"),
        "refers_to": fields["WARC-Refers-To"].strip("<>") if "WARC-Refers-To" in fields else None,
        "digest": fields.get("WARC-Payload-Digest"),
        "http_length": int(length[1]) if length else None,
        "payload": None if kind == "revisit" else payload,
    }


_PARSED = pa.schema(
    [(c, pa.string()) for c in ("record_id", "record_type", "url", "refers_to", "digest")]
    + [("http_length", pa.int64()), ("payload", pa.binary())]
)


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of archives, given their paths and sizes; each range of bytes is read by a task."""
    starts = F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split_bytes).cast("long"))
    ranges = archives.where("size > 0").select("path", "size", F.explode(starts).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = _store(row["path"])
                with store.open_input_file(path) as file:
                    end = min(row["start"] + split_bytes, row["size"])
                    rows, held = [], 0
                    for record in records(file, row["start"], end):
                        rows.append(parse_record(record))
                        held += len(record)
                        if held > 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, _PARSED)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, _PARSED)

    # With a number given, adaptive execution doesn't merge the few bytes that name the ranges.
    tasks = min(max(ranges.count(), 1), MOST_TASKS)
    return ranges.repartitionByRange(tasks, "path", "start").mapInArrow(
        read,
        "record_id string, record_type string, url string, refers_to string, digest string, "
        "http_length long, payload binary",
    )


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, then list what the archives hold, one row for each page."""
    pages = read_table(spark, root, "pages")
    archived = read_archives(write_archives(pages, f"{run_dir(spark, 'warc')}/pages"))
    number = lambda c: F.regexp_extract(c, r"(-?\d+)$", 1).try_cast("long")
    return archived.select(
        number("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), F.col("http_length")).alias(
            "payload_bytes"
        ),
        F.coalesce(
            F.sha2("payload", 256), F.regexp_replace("digest", "^sha256:", "")
        ).alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )
