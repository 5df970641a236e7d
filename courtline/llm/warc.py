"""Web archives as seekable Zstandard bundles.

A bundle is a file of WARC records. Records are grouped into frames that are
compressed independently; a table of all frames' sizes closes the file, in the
layout of the public seekable format, as a frame that plain decompressors skip.
With the index (record, bundle, frame, offset within the frame) one record is
read by decompressing one frame. Pages with equal contents are stored once;
the others become ``revisit`` records that name the stored one.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.files import new_file, open_file, spread
from courtline.llm.rows import read
from courtline.session import new_run_dir, stored

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 26
# Magic numbers of the seekable format: its skippable frame, and the end of the seek table.
SKIPPABLE_FRAME = 0x184D2A5E
SEEKABLE_END = 0x8F92EAB1

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, bundle string, frame int, offset int, length int"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit holds no payload but names its digest, its length and the page that has it."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    body = HTTP_HEAD + payload if refers_to is None else b""
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
              ("WARC-Date", date), ("WARC-Target-URI", "".join((url or "").split())),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("X-Payload-Length", len(payload))]
    if refers_to is not None:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(body))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def parse_record(data: bytes, offset: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Header fields, payload and end of the record at ``offset``."""
    head_end = data.index(b"\r\n\r\n", offset) + 4
    lines = data[offset:head_end].decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines[1:] if line)
    end = head_end + int(fields["Content-Length"])
    return fields, data[head_end:end].partition(b"\r\n\r\n")[2], end + 4


class BundleWriter:
    """Appends records to one bundle; a frame closes once it is large enough."""

    def __init__(self, folder: str):
        self.path, self.out = new_file(folder, ".warc.zst")
        self.packer = zstandard.ZstdCompressor(level=6)
        self.frames: list[tuple[int, int]] = []
        self.frame = bytearray()
        self.written = 0

    def add(self, data: bytes) -> tuple[int, int]:
        """Frame number and offset within it of the added record."""
        at = len(self.frames), len(self.frame)
        self.frame += data
        if len(self.frame) >= FRAME_BYTES:
            self.end_frame()
        return at

    def end_frame(self) -> None:
        if self.frame:
            packed = self.packer.compress(bytes(self.frame))
            self.out.write(packed)
            self.frames.append((len(packed), len(self.frame)))
            self.written += len(packed)
            self.frame.clear()

    def close(self) -> None:
        self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        self.out.write(struct.pack("<II", SKIPPABLE_FRAME, len(table) + 9) + table
                       + struct.pack("<IBI", len(self.frames), 0, SEEKABLE_END))
        self.out.close()


def seek_table(bundle) -> list[tuple[int, int]]:
    """Start and compressed size of every frame of an open bundle."""
    bundle.seek(bundle.size() - 9)
    count, flags, magic = struct.unpack("<IBI", bundle.read(9))
    if magic != SEEKABLE_END:
        raise ValueError("not a seekable Zstandard file")
    entry = 12 if flags & 0x80 else 8
    bundle.seek(bundle.size() - 9 - entry * count)
    sizes = [packed for packed, *_ in struct.iter_unpack("<II" + "I" * (entry == 12), bundle.read(entry * count))]
    starts = [0]
    for packed in sizes:
        starts.append(starts[-1] + packed)
    return list(zip(starts, sizes))


def read_frame(bundle, start: int, size: int) -> bytes:
    bundle.seek(start)
    return zstandard.ZstdDecompressor().decompress(bundle.read(size))


def read_record(path: str, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
    """One record by its index entry, decompressing only its frame."""
    with open_file(path) as bundle:
        return parse_record(read_frame(bundle, *seek_table(bundle)[frame]), offset)[:2]


def _digest() -> Column:
    return F.sha1(F.coalesce("html", F.lit("")))


def first_copies(pages: DataFrame) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of all contents of a page that an earlier page (by id) has.

    Only digests are shuffled, and each group of copies is reduced to its first
    page before; a null page counts as empty.
    """
    marks = stored(pages.select("page_id", _digest().alias("digest")), "page-digests")
    first = marks.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return marks.join(first, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def write_bundles(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Archive ``page_id, url, html`` rows; returns the index, which is stored and names only finished bundles.

    Repeated rows are archived each, and so are different contents under one ``page_id``. Other columns are not read.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    copies = stored(first_copies(pages), "page-revisits")
    rows = pages.select("page_id", "url", "html", _digest().alias("digest")).join(copies, ["page_id", "digest"], "left").select(
        "page_id", "url", "html", "refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            entries = []
            for page_id, url, html, refers_to in zip(*batch.columns):
                bundle = bundle or BundleWriter(folder)
                page = page_id.as_py()
                data = record(page, url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), date)
                entries.append((page, bundle.path, *bundle.add(data), len(data)))
                if bundle.written >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            names = ("page_id", "bundle", "frame", "offset", "length")
            types = (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*entries), types)], names=names) if entries else \
                pa.record_batch([pa.array([], t) for t in types], names=names)
        if bundle:
            bundle.close()

    return stored(rows.mapInArrow(run, INDEX), "warc-index")


def read_bundles(index: DataFrame) -> DataFrame:
    """Header facts and payload of every record in the index's bundles, one task per share of the bundles."""
    def page(reference: str | None) -> int | None:
        number = (reference or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number.lstrip("-").isdigit() else None

    def records(path):
        with open_file(path) as bundle:
            for start, size in seek_table(bundle):
                data, at = read_frame(bundle, start, size), 0
                while at < len(data):
                    fields, payload, at = parse_record(data, at)
                    yield (page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"],
                           page(fields.get("WARC-Refers-To")), fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                           int(fields["X-Payload-Length"]), payload)

    columns = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
               "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                for row in records(path):
                    rows.append(row)
                    if len(rows) == 256:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), columns.values())], names=list(columns))
                        rows = []
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), columns.values())], names=list(columns))

    schema = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
              "payload_bytes long, payload binary")
    return spread(index.select("bundle").distinct(), "bundle").mapInArrow(run, schema)


def archived_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive all web pages, then list what the archives hold: sizes, digests and which pages repeat others."""
    index = write_bundles(read(spark, tables_dir, "pages"), out_dir or new_run_dir(spark, "warc"))
    return read_bundles(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
