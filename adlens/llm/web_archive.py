"""Web pages as WARC archives, and a reader that salvages damaged ones.

Every record is compressed by itself, so an archive is a row of gzip members.
Spark's text writer stores them, which makes a write safe against lost tasks
on any file system: a member ends in the highest byte of its length, which is
zero below 16 MiB, and that zero is written as the line separator.  Longer
records are spread over several members, which gzip allows.

The reader checks each member and record.  After a failed check it looks for
the next member or version line that holds a valid record, goes on from there
and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MEMBER_BYTES = 8 << 20
READ_BYTES = 16 << 10
PAGES_PER_FILE = 20_000
_VERSION = b"WARC/1."
_MEMBER = b"\x1f\x8b\x08"
_NEXT = re.compile(re.escape(_MEMBER) + b"|" + re.escape(_VERSION))
_ID = "<urn:page:{}>"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(headers: dict[str, object], block: bytes) -> bytes:
    headers |= {"WARC-Block-Digest": f"sha1:{payload_digest(block)}", "Content-Length": len(block)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _members(record: bytes) -> Iterator[bytes]:
    for at in range(0, len(record), MEMBER_BYTES):
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        yield packer.compress(record[at : at + MEMBER_BYTES]) + packer.flush()


def _written(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for page in batch.to_pylist():
            payload = page["payload"]
            again = page["page_id"] != page["first_id"]
            headers = {
                "WARC-Type": "revisit" if again else "response",
                "WARC-Record-ID": _ID.format(page["page_id"]),
                "WARC-Date": date,
                "WARC-Target-URI": page["url"] and re.sub(r"\s+", "%20", page["url"]),
                "WARC-Profile": _PROFILE if again else None,
                "WARC-Refers-To": _ID.format(page["first_id"]) if again else None,
                "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
                "WARC-Payload-Length": len(payload),
            }
            out += [member[:-1] for member in _members(_record(headers, b"" if again else payload))]
        yield pa.record_batch([pa.array(out, pa.binary())], names=["member"])


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per page to new archives in the folder ``path``.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null html is an empty
    payload.  Of pages with equal payloads, the one with the smallest id is
    stored as a response and the others as revisits of it.  Pages that repeat
    that smallest id are responses too.  Pages without an id can't be referred
    to and are left out.  All records carry the time of this call as their date.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.where("page_id is not null").select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8").alias("payload"),
    )
    first = pages.groupBy(F.sha1("payload").alias("digest")).agg(F.min("page_id").alias("first_id"))
    (
        pages.withColumn("digest", F.sha1("payload"))
        .join(first, "digest")
        .select("page_id", "first_id", "url", "payload")
        .mapInArrow(partial(_written, date=date), "member binary")
        .select(F.col("member").cast("string"))
        .write.option("lineSep", "\0")
        .option("maxRecordsPerFile", PAGES_PER_FILE)
        .text(path)
    )


class Found(NamedTuple):
    """A record with its headers and block, or a gap with the reason for it."""

    start: int
    end: int
    headers: dict[str, str] | None
    block: bytes | None
    problem: str | None = None


class _Damaged(ValueError):
    pass


def _unpack(data: bytes, at: int) -> tuple[bytes, int]:
    """One gzip member's content and end."""
    reader, parts = zlib.decompressobj(31), []
    while not reader.eof and at < len(data):
        piece = data[at : at + READ_BYTES]
        at += len(piece)
        try:
            parts.append(reader.decompress(piece))
        except zlib.error as e:
            raise _Damaged(str(e)) from e
    if not reader.eof:
        raise _Damaged("member is cut short")
    return b"".join(parts), at - len(reader.unused_data)


def _parse(data: bytes, at: int) -> Found:
    """The record at ``at``, packed or plain, if it passes all checks."""
    start, packed = at, data.startswith(_MEMBER, at)
    content, at = _unpack(data, at) if packed else (data, at)
    head = 0 if packed else at
    if not content.startswith(_VERSION, head):
        raise _Damaged("no version line")
    body = content.find(b"\r\n\r\n", head) + 4
    if body < 4:
        raise _Damaged("headers have no end")
    lines = content[head : body - 4].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = headers.get("content-length", "")
    if not length.isascii() or not length.isdigit():
        raise _Damaged("no content length")
    end = body + int(length)
    parts = [content]
    have = len(content)
    while packed and have < end + 4 and data.startswith(_MEMBER, at):
        more, at = _unpack(data, at)
        parts.append(more)
        have += len(more)
    content = b"".join(parts) if len(parts) > 1 else content
    if content[end : end + 4] != b"\r\n\r\n":
        raise _Damaged("record has no end")
    block = content[body:end]
    digest = headers.get("warc-block-digest", "")
    if digest.startswith("sha1:") and digest != f"sha1:{payload_digest(block)}":
        raise _Damaged("block digest differs")
    return Found(start, at if packed else end + 4, headers, block)


def salvage(data: bytes) -> Iterator[Found]:
    """The valid records of an archive in order, and the gaps between them."""
    at, gap, problem = 0, None, None
    while at < len(data):
        try:
            found = _parse(data, at)
        except _Damaged as e:
            gap, problem = (at, str(e)) if gap is None else (gap, problem)
            later = _NEXT.search(data, at + 1)
            at = later.start() if later else len(data)
            continue
        if gap is not None:
            yield Found(gap, at, None, None, problem)
            gap = None
        yield found
        at = found.end
    if gap is not None:
        yield Found(gap, len(data), None, None, problem)


_READ_SCHEMA = "path string, start long, end long, problem string, headers map<string,string>, block binary"


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.map_(pa.string(), pa.string())
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
            path, rows, held = path.as_py(), [], 0
            found = salvage(content.as_py())
            while True:
                row = next(found, None)
                if rows and (row is None or held >= MEMBER_BYTES):
                    start, end, headers, block, problem = zip(*rows, strict=True)
                    headers = pa.array([x and list(x.items()) for x in headers], kind)
                    columns = [[path] * len(rows), start, end, pa.array(problem, pa.string()), headers]
                    yield pa.record_batch(
                        [*map(pa.array, columns), pa.array(block, pa.binary())],
                        names=["path", "start", "end", "problem", "headers", "block"],
                    )
                    rows, held = [], 0
                if row is None:
                    break
                rows.append(row)
                held += len(row.block or b"")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archives in the folder ``path``, gzipped or plain.

    A record has its ``headers`` (names in lower case) and ``block``.  A gap
    has neither, but the ``problem`` that began it; ``start`` and ``end`` are
    byte positions in the file.  An archive must fit into a task's memory.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    return files.select("path", "content").mapInArrow(_read, _READ_SCHEMA)
