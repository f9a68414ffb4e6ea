"""Writing and reading web archives (WARC 1.1, one gzip member for each record).

The reader splits archives of any size: a task gets a byte range, searches it for the bytes
that begin a gzip member, and accepts a candidate only if it unpacks to a WARC header.  A
record belongs to the range in which it starts; the task that owns it reads on past the
range's end.  So every record is read once, wherever the ranges are cut.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstat.llm.batches import slices
from shelfstat.llm.storage import create, new_folder, open_input, spread, written

# How a gzip member with deflated content begins.
GZIP_MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 32 << 20
READ_BYTES = 1 << 20
# Payloads below this size are always stored: a reference would hardly be smaller.
REVISIT_BYTES = 1000
# A revisit of a record with the same payload, as WARC 1.1 names that profile.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:record:"


def mark_revisits(pages: DataFrame, key: str, content: str, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """``key``, ``digest`` and ``refers_to`` of the rows whose payload another one stores.

    Of equal payloads of at least ``least_bytes`` bytes, the row with the largest key stores
    it.  Only digests and keys move, and copies are counted in every task first."""
    payload = F.coalesce(F.col(content), F.lit("")).cast("binary")
    digests = pages.select(F.col(key).alias("_key"), F.sha1(payload).alias("digest"), F.octet_length(payload).alias("n")).where(
        F.col("n") >= least_bytes
    ).select("_key", "digest")
    stored = digests.groupBy("digest").agg(F.max("_key").alias("refers_to"), F.min("_key").alias("low")).where("low < refers_to")
    return digests.join(stored, "digest").where("_key < refers_to").select(F.col("_key").alias(key), "digest", "refers_to").distinct()


def record(key: int | None, uri: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member.  A revisit keeps the HTTP header, with the payload's
    length, and leaves the payload out."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    header = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{RECORD_ID}{'' if key is None else key}>"]
    if uri:
        header.append("WARC-Target-URI: " + " ".join(uri.split()))
    header += ["WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        header += [f"WARC-Refers-To: <{RECORD_ID}{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    header += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    whole = "\r\n".join(header).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"
    return packer.compress(whole) + packer.flush()


def write_archives(pages: DataFrame, key: str = "page_id", uri: str = "url", content: str = "html") -> DataFrame:
    """Write a record for every row, one archive for each task, and list the archives.

    ``key`` must be a whole number; the identifier of a row without one ends early, and such
    a row always stores its payload.  Rows with the same key may differ in their payloads.
    Payloads are the texts in UTF-8; a null one is empty.
    Returns ``path`` and ``bytes``; archives of lost or repeated attempts are not listed."""
    folder = new_folder(pages.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{uuid.uuid4().hex}.warc.gz"
        system, path = create(folder, name)
        size = 0
        with system.open_output_stream(path, compression=None) as out:
            for batch in slices(batches):
                for k, u, text, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    member = record(k, u, (text or "").encode("utf-8", "surrogatepass"), first)
                    out.write(member)
                    size += len(member)
        if size:
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([size], pa.int64())], names=["path", "bytes"])

    own = pages.select(key, uri, content, F.sha1(F.coalesce(F.col(content), F.lit("")).cast("binary")).alias("digest"))
    rows = own.join(mark_revisits(pages, key, content), [key, "digest"], "left").select(key, uri, content, "refers_to")
    return written(rows.mapInArrow(write, "path string, bytes long"), "archive-list")


class ArchiveWindow:
    """The bytes of an archive from a position on, read as they are needed."""

    def __init__(self, file, start: int):
        self.file, self.start, self.data = file, start, bytearray()

    def more(self) -> bool:
        part = self.file.read_at(READ_BYTES, self.start + len(self.data)) if self.start + len(self.data) < self.file.size() else b""
        self.data += part
        return bool(part)

    def skip(self, n: int) -> None:
        del self.data[:n]
        self.start += n

    def unpack(self) -> tuple[bytes, int] | None:
        """The member that begins here and its packed size, or None if it is no record."""
        unpacker = zlib.decompressobj(31)
        parts: list[bytes] = []
        used = 0
        while not unpacker.eof:
            if used == len(self.data) and not self.more():
                return None
            try:
                parts.append(unpacker.decompress(self.data[used:]))
            except zlib.error:
                return None
            used = len(self.data) - len(unpacker.unused_data)
            if len(parts[0]) >= 5 and not parts[0].startswith(b"WARC/"):
                return None
        whole = b"".join(parts)
        return (whole, used) if whole.startswith(b"WARC/") else None


def records(file, start: int, end: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of the records that start in a range."""
    window = ArchiveWindow(file, start)
    while window.start < end:
        at = window.data.find(GZIP_MAGIC)
        if at < 0:
            window.skip(max(0, len(window.data) - len(GZIP_MAGIC) + 1))
            if not window.more():
                return
            continue
        window.skip(at)
        if window.start >= end:
            return
        found = window.unpack()
        if found is None:
            window.skip(1)
            continue
        head, _, rest = found[0].partition(b"\r\n\r\n")
        lines = head.decode("utf-8", "surrogatepass").split("\r\n")[1:]
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        yield fields, rest[: int(fields.get("content-length", 0))]
        window.skip(found[1])


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of gzipped archives, given as ``path`` and ``bytes``.

    Returns ``record_id``, ``record_type``, ``uri``, ``payload_digest`` (SHA-1, lower-case
    hexadecimal, of the payload that was read or, for a revisit, as its header has it),
    ``payload_bytes``, ``refers_to`` and ``payload`` (null for a revisit)."""
    names = ["record_id", "record_type", "uri", "payload_digest", "payload_bytes", "refers_to", "payload"]
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]

    def describe(fields: dict[str, str], block: bytes) -> tuple:
        http, _, payload = block.partition(b"\r\n\r\n")
        kind = fields.get("warc-type")
        if kind == "revisit":
            digest = base64.b32decode(fields["warc-payload-digest"].partition(":")[2]).hex()
            sizes = [line.partition(b":")[2] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
            size, payload = int(sizes[0]), None
        else:
            digest, size = hashlib.sha1(payload).hexdigest(), len(payload)
        refers_to = fields.get("warc-refers-to", "").strip("<>") or None
        return fields.get("warc-record-id", "").strip("<>"), kind, fields.get("warc-target-uri"), digest, size, refers_to, payload

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            path, start, end = (c[0].as_py() for c in batch.columns)
            with open_input(path) as file:
                rows, held = [], 0
                for fields, block in records(file, start, end):
                    rows.append(describe(fields, block))
                    held += len(block)
                    if held > SPLIT_BYTES:
                        yield table(rows)
                        rows, held = [], 0
                yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))).alias("start")
    ranges = archives.where("bytes > 0").select("path", "bytes", start).select("path", "start", F.least("bytes", F.col("start") + split_bytes).alias("end"))
    schema = "record_id string, record_type string, uri string, payload_digest string, payload_bytes long, refers_to string, payload binary"
    return spread(ranges, "path", "start").mapInArrow(read, schema)
