"""Web archives: writing WARC files from a DataFrame and reading them in parallel.

Every record is a gzip member of its own, as usual for WARC. The writer turns
each partition into one archive and returns a manifest with the path and size of
the archives that succeeded; an archive left by a lost task isn't in it.

The reader cuts archives into byte ranges, one row each, so one large archive is
read by many tasks. A task looks for the gzip magic number in its range, accepts
a place only if a member with a WARC header decodes there, and owns the records
that start inside its range; it reads the last one past the end of the range.
A compressed archive that is itself a payload and was stored without further
compression can't be told from outer records.

Paths may be local or any file system that ``pyarrow.fs`` knows.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.files import stage
from ..sources.tables import read_table

MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 18
#: Ranges are read by at most this many tasks; each task then reads several.
MOST_TASKS = 20_000
#: Payloads below this many bytes are always written in full.
LEAST_REVISIT_BYTES = 100
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI and the path within it."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def qualified(spark: SparkSession, folder: str) -> str:
    """``folder`` as a URI. Without a scheme it lies in Spark's default file system, which need not be the local one."""
    if ":/" in folder:
        return folder
    marker = stage(spark.range(1), f"{folder.rstrip('/')}/place")
    return marker.inputFiles()[0].rsplit("/place/", 1)[0]


def _fields(pairs: dict[str, str]) -> bytes:
    """Header lines; line breaks inside a value would end it, so they become spaces."""
    return "".join(f"{k}: {' '.join(v.splitlines())}\r\n" for k, v in pairs.items()).encode()


def record_bytes(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One response, or a revisit without its payload if ``refers_to`` is given."""
    http = b"HTTP/1.1 200 OK\r\n" + _fields({"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))}) + b"\r\n"
    block = http if refers_to else http + payload
    head = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date}
    if url is not None:
        head["WARC-Target-URI"] = url
    if refers_to:
        head |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": IDENTICAL}
    head |= {"WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + _fields(head) + b"\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str, level: int = 3) -> DataFrame:
    """Write ``records`` (record_id, url, payload binary, digest, refers_to) into ``folder``.

    Returns the manifest (path, bytes, records), already stored. Null payloads are
    written as empty ones; a null ``url`` leaves its header out. Rows are not reordered.
    """
    folder = qualified(records.sparkSession, folder)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        system.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        count = 0
        with system.open_output_stream(posixpath.join(root, name), compression=None) as out:
            for batch in batches:
                for record_id, url, payload, digest, refers_to in zip(*(c for c in batch.columns)):
                    data = record_bytes(record_id.as_py(), url.as_py(), payload.as_py() or b"", digest.as_py(), refers_to.as_py(), date)
                    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
                    out.write(packer.compress(data) + packer.flush())
                    count += 1
            size = out.tell()
        yield pa.RecordBatch.from_pydict({"path": [posixpath.join(folder, name)], "bytes": [size], "records": [count]})

    columns = records.select("record_id", "url", "payload", "digest", "refers_to")
    return stage(columns.mapInArrow(write, "path string, bytes long, records long"), scratch_path(records.sparkSession, "archive-manifest"))


class _Member:
    """A gzip member that is read in pieces from ``start``; ``end`` is known after ``rest``."""

    def __init__(self, file, start: int):
        self.file, self.at, self.unpacker = file, start, zlib.decompressobj(31)

    def _more(self) -> bytes:
        piece = self.file.read_at(READ_BYTES, self.at)
        if not piece:
            raise EOFError("the archive ends inside a record")
        self.at += len(piece)
        return self.unpacker.decompress(piece)

    def head(self) -> bytes | None:
        """The first bytes if this is a member with a WARC header."""
        try:
            self.data = b""
            while len(self.data) < 5 and not self.unpacker.eof:
                self.data += self._more()
        except (zlib.error, EOFError):
            return None
        return self.data if self.data.startswith(b"WARC/") else None

    def rest(self) -> bytes:
        parts = [self.data]
        while not self.unpacker.eof:
            parts.append(self._more())
        self.end = self.at - len(self.unpacker.unused_data)
        return b"".join(parts)


def records_in(file, size: int, start: int, end: int) -> Iterator[bytes]:
    """The unpacked records whose first byte lies in ``start`` to ``end`` (exclusive) of an archive."""
    at = start
    while at < end:
        window = file.read_at(min(READ_BYTES, size - at), at)
        found = window.find(MAGIC)
        if found < 0:
            at += max(1, len(window) - len(MAGIC) + 1)
            continue
        at += found
        if at >= end:
            return
        member = _Member(file, at)
        if member.head() is None:
            at += 1
            continue
        yield member.rest()
        at = member.end


def parse_record(data: bytes) -> dict:
    """Header fields and HTTP payload of one unpacked record."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = block[: int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = next((int(v) for k, _, v in (line.partition(b":") for line in http.split(b"\r\n")) if k.lower() == b"content-length"), len(payload))
    full = fields["warc-type"] != "revisit"
    named = fields.get("warc-payload-digest", "").partition(":")[2]
    digest = hashlib.sha256(payload).hexdigest() if full else named
    if full and named and named != digest:
        raise ValueError(f"record {fields['warc-record-id']} doesn't match its payload digest")
    refers_to = fields.get("warc-refers-to")
    return {
        "record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"), "refers_to": refers_to and refers_to.strip("<>"),
        "payload_bytes": len(payload) if full else length, "payload_digest": digest, "payload": payload if full else None,
    }


RECORD = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def read_archives(manifest: DataFrame, range_bytes: int = 16 << 20, payloads: bool = True) -> DataFrame:
    """The records of the archives in ``manifest`` (path, bytes), read by byte ranges.

    ``payloads=False`` checks digests but leaves the payload column null. An empty
    archive has no records.
    """
    ranges = manifest.filter("bytes > 0").select("path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = file_system(row["path"])
                with system.open_input_file(path) as file:
                    rows, held = [], 0
                    for data in records_in(file, row["bytes"], row["start"], min(row["bytes"], row["start"] + range_bytes)):
                        rows.append(parse_record(data) | ({} if payloads else {"payload": None}))
                        held += len(data) if payloads else 200
                        if held > 1 << 22:
                            yield pa.RecordBatch.from_pylist(rows, RECORD)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, RECORD)

    # A set number of tasks, since adaptive execution would join these tiny rows into one.
    spread = ranges.repartition(max(1, min(ranges.count(), MOST_TASKS)))
    return spread.mapInArrow(read, "record_id string, record_type string, url string, refers_to string, payload_bytes long, payload_digest string, payload binary")


def mark_revisits(pages: DataFrame, id_column: str) -> DataFrame:
    """Add ``first_id``: the smallest id with the same ``digest``, null where a page is that one itself.

    Only digests that occur more than once enter the join, which splits a digest that many pages share.
    """
    shared = (pages.filter(F.length("payload") >= LEAST_REVISIT_BYTES).groupBy("digest")
              .agg(F.min(id_column).alias("first_id"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    return pages.join(shared, "digest", "left").withColumn("first_id", F.when(F.col("first_id") < F.col(id_column), F.col("first_id")))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every web page, then read the archives back: one row per record.

    Of pages with equal html of at least ``LEAST_REVISIT_BYTES`` bytes, the one with
    the smallest page_id holds the payload and the others refer to it. Null html is an
    empty payload. Rows that repeat a page_id are archived each.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url", F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload"))
    marked = mark_revisits(pages.withColumn("digest", F.sha2("payload", 256)), "page_id")
    name = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    records = marked.select(name("page_id").alias("record_id"), "url", "payload", "digest", name("first_id").alias("refers_to"))
    manifest = write_archives(records, scratch_path(spark, "archives"))
    number = lambda c: F.substring_index(c, ":", -1).cast("long")
    return read_archives(manifest, payloads=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "url")
