"""WARC archives as seekable Zstandard bundles.

Records are grouped into independent frames, and a seek table at the end of
the file (a skippable frame, which other readers pass over) lists the frames'
sizes. An index maps every record to its file, its frame and its place in the
unpacked frame, so one record costs one frame.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.session import saved, scratch_path
from milepost.tables import load

FRAME_BYTES = 1 << 20
DATE = "1970-01-01T00:00:00Z"
# The Zstandard seekable format: the skippable frame's magic number and the footer's.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1

INDEX = "page_id long, record_id string, file string, frame int, start long, length long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


class BundleWriter:
    """Appends records to a seekable bundle."""

    def __init__(self, out, frame_bytes: int = FRAME_BYTES):
        self.out, self.frame_bytes, self.packer = out, frame_bytes, zstandard.ZstdCompressor(level=3)
        self.held, self.size, self.frames = [], 0, []

    def add(self, record: bytes) -> tuple[int, int]:
        """The frame that the record is in, and where it starts in the unpacked frame."""
        if self.size and self.size + len(record) > self.frame_bytes:
            self._close_frame()
        at = len(self.frames), self.size
        self.held.append(record)
        self.size += len(record)
        return at

    def _close_frame(self) -> None:
        packed = self.packer.compress(b"".join(self.held))
        self.out.write(packed)
        self.frames.append((len(packed), self.size))
        self.held, self.size = [], 0

    def close(self) -> None:
        if self.size:
            self._close_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)


class BundleReader:
    """Unpacks single frames of a seekable bundle."""

    def __init__(self, source, size: int):
        self.source, self.at, self.frame = source, -1, b""
        source.seek(size - 9)
        count, flags, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("not a seekable bundle")
        entry = 12 if flags & 0x80 else 8  # with or without checksums
        source.seek(size - 9 - count * entry)
        table = source.read(count * entry)
        self.places, start = [], 0
        for k in range(count):
            packed, size = struct.unpack_from("<II", table, k * entry)
            self.places.append((start, packed, size))
            start += packed

    def read(self, frame: int, start: int, length: int) -> bytes:
        if frame != self.at:
            begin, packed, size = self.places[frame]
            self.source.seek(begin)
            self.at, self.frame = frame, zstandard.ZstdDecompressor().decompress(self.source.read(packed), max_output_size=size)
        return self.frame[start:start + length]


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page: int | None, digest: str, copy: int = 0) -> str:
    return f"<urn:page:{'' if page is None else page}:{digest}{f':{copy}' if copy else ''}>"


def _page_of(record_id: str) -> int | None:
    page = record_id[1:-1].split(":")[2]
    return int(page) if page else None


def write_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """A ``resource``-style response record, or a revisit that names the record holding its payload."""
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id, "WARC-Date": DATE,
              "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}", "Payload-Length": len(payload)}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    if refers_to is not None:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": refers_to}
        payload = b""
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Type": "text/html", "Content-Length": len(payload)}).items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + payload + b"\r\n\r\n"


def read_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """A record's fields and its payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


def placed_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Every page's payload where its record is written, and the page that it may refer to.

    Equal payloads are found by digests alone, so payloads move once.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    known = rows.where(F.length("payload") >= least_bytes).select("page_id", "digest")
    newest = known.groupBy("digest").agg(F.max("page_id").alias("newest"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    record = F.concat_ws(":", "page_id", "digest")
    copies = known.distinct().join(newest, "digest").select(record.alias("of"), "newest")
    n = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.withColumn("record", record).repartition(n, "record")
    return (placed.join(copies, F.col("record") == F.col("of"), "left").sortWithinPartitions("page_id", "digest", "url")
            .select("page_id", "url", "payload", "newest", F.col("of").isNotNull().alias("shared"), "digest"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Write a record for every row of ``pages(page_id, url, html)`` below ``folder``; returns the index.

    Of the pages with equal payloads of at least ``least_bytes``, the one with
    the largest ``page_id`` is a response and the others revisit it. Of rows
    that repeat this page, one is the response. Null html is an empty payload;
    a null ``page_id`` counts as smaller than any other; other columns are
    ignored. A task writes one file, under a name of its own, and only the
    index that Spark commits names the files that count: a repeated task
    leaves at most a file that nothing refers to. ``folder`` is any place that
    Arrow's file systems reach from the executors.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = before = None
        copy = 0
        for batch in filter(len, batches):
            if store is None:
                files, path = fs.FileSystem.from_uri(folder)
                files.create_dir(path, recursive=True)
                name = f"{path}/{uuid.uuid4().hex}.warc.zst"
                out = files.open_output_stream(name, compression=None)
                store = BundleWriter(out, frame_bytes)
            found = []
            for page, url, data, newest, shared, digest in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                copy = copy + 1 if before == (page, digest) else 0
                before = page, digest
                original = not shared or (page == newest and not copy)
                own = _record_id(page, digest, copy)
                record = write_record(own, url, data, None if original else _record_id(newest, digest))
                found.append((page, own, name, *store.add(record), len(record)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), (
                pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64()), strict=True)],
                ["page_id", "record_id", "file", "frame", "start", "length"])
        if store is not None:
            store.close()
            out.close()

    return saved(placed_records(pages, least_bytes).mapInArrow(write, INDEX), "archive-index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """What the archives hold for every record in ``index``; a task reads whole files, frame by frame."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, opened, bundle = fs.FileSystem.from_uri(folder)[0], None, None
        for batch in filter(len, batches):
            found = []
            for page, name, frame, start, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if name != opened:
                    bundle, opened = BundleReader(files.open_input_file(name), files.get_file_info(name).size), name
                fields, payload = read_record(bundle.read(frame, start, length))
                refers = fields.get("WARC-Refers-To")
                if refers is None:
                    size, digest = len(payload), base32_sha1(payload)
                else:  # the payload is in the record referred to
                    size, digest = int(fields["Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
                found.append((page, size, digest, fields["WARC-Type"], None if refers is None else _page_of(refers)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), (
                pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()), strict=True)],
                ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return (index.repartition("file").sortWithinPartitions("file", "frame", "start")
            .select("page_id", "file", "frame", "start", "length").mapInArrow(read, RECORDS))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and read them back."""
    folder = scratch_path(spark, "archives")
    folder = folder if "://" in folder else f"file://{folder.removeprefix('file:')}"
    return read_archives(write_archives(load(spark, tables_dir, "pages"), folder), folder)
