"""Write pages to WARC archives, store equal payloads once, and read archives in splits.

Each record is a gzip member of its own. A reader can therefore start anywhere: a
task looks for the first member in its range of bytes, makes sure that it is one
by decoding its start, and reads all records that begin within the range. Large
archives are shared out over many tasks in this way.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import NativeFile
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netreach.llm.storage import create, new_file, new_folder, open_file
from netreach.session import join_groups, save_table

ARCHIVE_BYTES = 1 << 30
SPLIT_BYTES = 16 << 20

GZIP = b"\x1f\x8b\x08"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = 1 << 16
_CONTROL = re.compile(r"[\x00-\x20\x7f]")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _id(page: str | None) -> str:
    return f"<urn:page:{_CONTROL.sub('_', page) if page is not None else ''}>"


def record(page: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One gzip member: a response, or a revisit if ``refers_to`` names the page with the payload.

    A revisit keeps the HTTP header, and with it the payload's length, but not the
    payload.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    kind = ["WARC-Type: response"] if refers_to is None else [
        "WARC-Type: revisit", f"WARC-Refers-To: {_id(refers_to)}", f"WARC-Profile: {SAME_PAYLOAD}"]
    head = ["WARC/1.1", *kind, f"WARC-Record-ID: {_id(page)}", f"WARC-Date: {date}",
            f"WARC-Target-URI: {_CONTROL.sub('_', url or 'about:blank')}", f"WARC-Payload-Digest: sha1:{digest(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    gzip = zlib.compressobj(6, zlib.DEFLATED, 31)
    return gzip.compress("\r\n".join(head).encode() + block + b"\r\n\r\n") + gzip.flush()


def write_pages(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html",
                least_bytes: int = 0, date: datetime | None = None) -> DataFrame:
    """Archive each row of ``pages``; returns the archives, saved in the shared store: path and bytes.

    Of pages with equal payloads of at least ``least_bytes`` the one with the least
    id is a response and the others revisit it; smaller payloads are always stored.
    A null page counts as empty. A page without an id is never referred to, unless
    by none: pages that all lack ids are all responses. A repeated row repeats its
    record.
    """
    rows = pages.select(F.col(f"`{id}`").alias("id"), F.col(f"`{url}`").cast("string").alias("url"),
                        F.coalesce(F.col(f"`{html}`"), F.lit("")).alias("html")).withColumn("payload", F.sha1("html"))
    # Only digests are grouped, and only those of several pages are joined, mostly few
    # enough to be broadcast, so that the pages themselves stay where they are.
    firsts = (rows.where(F.octet_length("html") >= least_bytes).groupBy("payload")
              .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("pages")).where("pages > 1").drop("pages"))
    refers = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).cast("string")
    ready = join_groups(rows, firsts, ["payload"], "left").select(
        F.col("id").cast("string").alias("id"), "url", "html", refers.alias("refers_to"))
    folder = new_folder(pages.sparkSession, "warc")
    now = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, size = "", None, 0
        for batch in batches:
            for page, address, body, refers_to in zip(*(batch[c] for c in ("id", "url", "html", "refers_to"))):
                if out is None:
                    path, size = new_file(folder, ".warc.gz"), 0
                    out = create(path)
                member = record(page.as_py(), address.as_py(), body.as_py().encode(), refers_to.as_py(), now)
                out.write(member)
                size += len(member)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pylist([{"path": path, "bytes": size}])
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "bytes": size}])

    return save_table(ready.mapInArrow(write, "path string, bytes long"), "archives")


def _starts(file: NativeFile, start: int, end: int) -> int | None:
    """Where the first record in [start, end) begins, if one does."""
    while start < end:
        part = file.read_at(min(_READ, end - start) + len(GZIP) - 1, start)
        at = part.find(GZIP)
        while at >= 0:
            try:
                head = zlib.decompressobj(31).decompress(file.read_at(4096, start + at), 5)
            except zlib.error:
                head = b""
            if head == b"WARC/":
                return start + at
            at = part.find(GZIP, at + 1)
        start += _READ
    return None


def records(file: NativeFile, start: int, end: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, block) of the records that begin in [start, end) of an archive.

    The last one is read to its end beyond the range.
    """
    at = _starts(file, start, end)
    held = b""  # read already, from ``at`` on
    while at is not None and at < end:
        gzip, parts, size = zlib.decompressobj(31), [], 0
        while not gzip.eof:
            held = held or file.read_at(_READ, at + size)
            if not held:
                raise ValueError(f"the record at byte {at} is cut off")
            parts.append(gzip.decompress(held))
            size += len(held)
            held = gzip.unused_data
        at += size - len(held)
        head, _, block = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        fields = {name.lower(): value for name, value in fields.items()}
        yield fields, block[:int(fields["content-length"])]


def read_archives(archives: DataFrame, payloads: bool = False, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Every response and revisit record in ``archives`` (path and bytes).

    Returns page_id and refers_to (strings), url, record_type, payload_bytes,
    payload_digest and, if ``payloads``, payload (null for revisits). A stored
    payload that doesn't fit its digest raises an error.
    """
    columns = "page_id string, refers_to string, url string, record_type string, payload_bytes long, payload_digest string"
    names = [c.split()[0] for c in columns.split(", ")]
    types = [pa.string()] * 4 + [pa.int64(), pa.string()]
    if payloads:
        columns, names, types = columns + ", payload binary", [*names, "payload"], [*types, pa.binary()]

    def rows(path: str, start: int, end: int) -> Iterator[tuple]:
        with open_file(path) as file:
            for fields, block in records(file, start, end):
                if fields["warc-type"] not in ("response", "revisit"):
                    continue
                http, _, payload = block.partition(b"\r\n\r\n")
                length = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
                stored = fields["warc-payload-digest"].removeprefix("sha1:")
                whole = fields["warc-type"] == "response"
                if whole and digest(payload) != stored:
                    raise ValueError(f"damaged payload of {fields['warc-record-id']} in {path}")
                page, refers_to = (fields.get(f, "").removeprefix("<urn:page:").removesuffix(">") or None
                                   for f in ("warc-record-id", "warc-refers-to"))
                yield (page, refers_to, fields["warc-target-uri"], fields["warc-type"], length, stored,
                       *([payload if whole else None] if payloads else []))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                held, size = [], 0
                for row in rows(split["path"], split["start"], min(split["start"] + split_bytes, split["bytes"])):
                    held.append(row)
                    size += row[4] if payloads else 1
                    if len(held) == 10_000 or size >= SPLIT_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)

    splits = archives.select("path", "bytes", F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(split_bytes)))
                             .alias("start"))
    return splits.repartition(max(splits.count(), 1)).mapInArrow(read, columns)
