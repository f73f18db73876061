"""Web pages as WARC archives, written and read one record at a time.

Every record is a gzip member of its own.  Of pages with equal payloads, the one
with the smallest id is stored as a response; the others are revisit records
that name it.  The reader decompresses in small steps, takes each block by its
content length and verifies its digest, so it holds one record at most.

Archives lie in the shared folder.  Each attempt of a task writes files of its
own, and only those that its output names are read.

Defined results: a null payload is empty; pages that share an id and a payload
are all responses if theirs is the smallest id; a null id or address leaves its
header out.  A damaged archive raises ``ValueError`` with its name.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.shared import create, map_batches, open_stream, run_folder, store

ARCHIVE_BYTES = 1 << 28
MIN_REVISIT_BYTES = 0
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 16


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, date: str) -> bytes:
    """One compressed record; a revisit of ``first_id`` if that is another page."""
    revisit = first_id is not None and first_id != page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    head = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Date", date),
            ("WARC-Record-ID", None if page_id is None else f"<urn:page:{page_id}>"),
            ("WARC-Target-URI", None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=%~")),
            ("WARC-Payload-Digest", f"sha1:{base32_sha1(payload)}"), ("WARC-Block-Digest", f"sha1:{base32_sha1(block)}"),
            ("WARC-Profile", IDENTICAL if revisit else None),
            ("WARC-Refers-To", f"<urn:page:{first_id}>" if revisit else None),
            ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    lines = "".join(f"{k}: {v}\r\n" for k, v in head if v is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


class _Members:
    """The bytes of a gzip file, member after member."""

    def __init__(self, file: BinaryIO):
        self.file, self.rest = file, b""
        self.open()

    def open(self) -> None:
        self.unpacker, self.ready = zlib.decompressobj(31), b""

    def more(self) -> bool:
        """Decompresses a step further; false at the end of the member."""
        if self.unpacker.eof:
            return False
        data = self.unpacker.unconsumed_tail or self.rest or self.file.read(CHUNK)
        self.rest = b""
        if not data:
            raise ValueError("a record is cut off")
        self.ready += self.unpacker.decompress(data, CHUNK)
        if self.unpacker.eof:
            self.rest = self.unpacker.unused_data
        return True

    def next(self) -> bool:
        """Starts the next member, if there is one."""
        self.rest = self.rest or self.file.read(CHUNK)
        self.open()
        return bool(self.rest)

    def until(self, end: bytes) -> bytes:
        seen = 0
        while (at := self.ready.find(end, max(0, seen - len(end)))) < 0:
            seen = len(self.ready)
            if not self.more():
                raise ValueError("a record has no end of its header")
        out, self.ready = self.ready[:at], self.ready[at + len(end):]
        return out

    def take(self, size: int) -> bytes:
        parts, have = [self.ready], len(self.ready)
        while have < size:
            self.ready = b""
            if not self.more():
                raise ValueError("a record is shorter than its content length")
            parts.append(self.ready)
            have += len(self.ready)
        data = b"".join(parts)
        self.ready = data[size:]
        return data[:size]


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and verified block of each record."""
    members = _Members(file)
    while members.next():
        version, *lines = members.until(b"\r\n\r\n").decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError("a record does not begin with a WARC version")
        head = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        block = members.take(int(head["content-length"]))
        if head.get("warc-block-digest", "") != f"sha1:{base32_sha1(block)}":
            raise ValueError("a block does not match its digest")
        if members.take(4) != b"\r\n\r\n" or members.ready or members.more() and members.ready:
            raise ValueError("a record is longer than its content length")
        yield head, block


def write_archives(pages: DataFrame, date: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Writes all pages (page_id, url, html) and returns the archives' names and
    numbers of records."""
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                         F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.unhex(F.sha1("payload")))
    long_enough = F.octet_length("payload") >= min_revisit_bytes
    firsts = pages.filter(long_enough).groupBy("digest").agg(F.min("page_id").alias("first_id"))
    folder = run_folder(pages.sparkSession, "warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        address, file, count, size = "", None, 0, 0
        done = []
        for batch in batches:
            for page in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if file is None:
                    address, file = create(folder, "pages.warc.gz")
                    count = size = 0
                data = record(*page, date)
                file.write(data)
                count, size = count + 1, size + len(data)
                if size >= ARCHIVE_BYTES:
                    file.close()
                    file = None
                    done.append((address, count))
        if file is not None:
            file.close()
            done.append((address, count))
        yield pa.record_batch([pa.array([a for a, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())],
                              ["archive", "records"])

    joined = pages.join(firsts, "digest", "left").select("page_id", "url", "payload",
                                                         F.when(long_enough, F.col("first_id")).alias("first_id"))
    return store(map_batches(joined, write, "archive string, records long"), "warc-index")


def read_archives(archives: DataFrame) -> DataFrame:
    """What each record of the archives says, one task to an archive."""
    names = [r["archive"] for r in archives.select("archive").collect()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch.column(0).to_pylist():
                rows = []
                try:
                    with open_stream(names[i]) as file:
                        for head, block in read_records(file):
                            rows.append(_described(head, block))
                            if len(rows) == 10_000:
                                yield _table(rows)
                                rows = []
                except (ValueError, zlib.error) as damage:
                    raise ValueError(f"{names[i]}: {damage}") from damage
                yield _table(rows)

    files = archives.sparkSession.range(0, len(names), 1, max(1, len(names)))
    return map_batches(files, read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                                    "refers_to long, url string")


def _described(head: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    digest = head["warc-payload-digest"].removeprefix("sha1:")
    if head["warc-type"] == "response" and (len(payload) != length or base32_sha1(payload) != digest):
        raise ValueError("a payload does not match its digest")
    page = lambda name: int(head[name][len("<urn:page:"):-1]) if name in head else None
    return page("warc-record-id"), length, digest, head["warc-type"], page("warc-refers-to"), head.get("warc-target-uri")


def _table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
    cols = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.record_batch([pa.array(c, k) for c, k in zip(cols, kinds, strict=True)], names)
