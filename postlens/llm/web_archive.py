"""Web pages in WARC files that are compressed and still open at any record.

Records are grouped into Zstandard frames that decompress on their own. A seek table in a skippable frame at
the end of the file gives the frames' sizes, as in the seekable format of the Zstandard project, so any
Zstandard tool reads the file as one WARC. A stored index maps every record's id to its frame and its
place in the frame. A payload that occurs several times is stored once; the other records revisit it.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
import zstandard
from pyarrow import NativeFile
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm import files
from postlens.session import fresh_output_dir, ship_package
from postlens.sources.store import write_and_read

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
LINE = b"\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def format_record(key: object, url: str | None, payload: bytes, digest: str, refers_to: object = None,
                  date: str = "1970-01-01T00:00:00Z") -> bytes:
    """A response record, or a revisit of the record ``refers_to``, which has the payload's headers only."""
    revisit = refers_to is not None
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
             .encode() + (b"" if revisit else payload))
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{'' if key is None else key}>",
            "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest}"}
    if url:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if revisit:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in head.items()), "", ""]
    return "\r\n".join(lines).encode() + block + 2 * LINE


def parse_record(data: bytes, at: int = 0) -> tuple[dict[str, str], dict[str, str], bytes, int]:
    """The WARC headers, HTTP headers and payload of the record at ``at``, and where the next one begins."""
    def headers(start: int) -> tuple[dict[str, str], int]:
        end = data.index(2 * LINE, start)
        lines = data[start:end].decode().split("\r\n")[1:]
        return dict(line.split(": ", 1) for line in lines), end + 4

    head, block = headers(at)
    end = block + int(head["Content-Length"])
    http, payload = headers(block)
    return head, http, data[payload:end], end + 4


class FrameWriter:
    """Writes records into frames of about ``frame_bytes`` before compression, and the seek table."""

    def __init__(self, out: NativeFile, frame_bytes: int, level: int):
        self.out, self.frame_bytes = out, frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=level)
        self.frames: list[tuple[int, int]] = []
        self.buffer = bytearray()

    def write(self, record: bytes) -> tuple[int, int]:
        """The frame that ``record`` goes to and its place there."""
        if self.buffer and len(self.buffer) + len(record) > self.frame_bytes:
            self.flush()
        at = len(self.frames), len(self.buffer)
        self.buffer += record
        return at

    def flush(self) -> None:
        if self.buffer:
            frame = self.compressor.compress(bytes(self.buffer))
            self.out.write(frame)
            self.frames.append((len(frame), len(self.buffer)))
            self.buffer.clear()

    def close(self) -> None:
        self.flush()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table) + len(footer)) + table + footer)
        self.out.close()


class ArchiveFile:
    """An archive opened for reading."""

    def __init__(self, folder: str, name: str):
        self._in = files.open_file(folder, name)
        self._in.seek(self._in.size() - 9)
        count, _, magic = struct.unpack("<IBI", self._in.read(9))
        if magic != SEEKABLE:
            raise ValueError(f"{name} has no seek table")
        self._in.seek(self._in.size() - 9 - 8 * count)
        at, self.frames = 0, []
        for size, _ in struct.iter_unpack("<II", self._in.read(8 * count)):
            self.frames.append((at, size))
            at += size

    def frame(self, i: int) -> bytes:
        at, size = self.frames[i]
        self._in.seek(at)
        return zstandard.ZstdDecompressor().decompress(self._in.read(size))

    def record(self, frame: int, offset: int) -> tuple[dict[str, str], dict[str, str], bytes]:
        """The WARC headers, HTTP headers and payload at a place that the index names."""
        return parse_record(self.frame(frame), offset)[:3]

    def records(self) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
        """All records in order, with one frame in memory at a time."""
        for i in range(len(self.frames)):
            data, at = self.frame(i), 0
            while at < len(data):
                *record, at = parse_record(data, at)
                yield tuple(record)


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", page: str = "html",
                   min_shared_bytes: int = 1000, frame_bytes: int = 1 << 20, level: int = 3) -> DataFrame:
    """Write one record per page and return the stored index: ``key``, ``file``, ``frame``, ``offset``.

    Of pages with an equal payload of ``min_shared_bytes`` or more, the one with the greatest key is stored;
    the others revisit it. Null pages are empty. Rows that repeat the greatest key are all stored.
    """
    spark = pages.sparkSession
    ship_package(spark)
    payload = F.coalesce(F.col(page), F.lit("")).cast("binary")
    hashed = pages.select(key, url, payload.alias("payload"), F.sha1(payload).alias("digest"))
    large = hashed.where(F.octet_length("payload") >= min_shared_bytes)
    copies = (large.groupBy("digest").agg(F.max(key).alias("stored"), F.count("*").alias("n"))
              .where(F.col("n") > 1).select("digest", "stored"))
    revisits = F.when(F.col(key).isNull() | (F.col(key) < F.col("stored")), F.col("stored"))
    records = hashed.join(copies, "digest", "left").select(key, url, "payload", "digest", revisits.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = writer = None
        for batch in batches:
            if writer is None:
                file, out = files.create(folder, f"pages-{TaskContext.get().partitionId():06d}.warc.zst")
                writer = FrameWriter(out, frame_bytes, level)
            places = [writer.write(format_record(*(column[i].as_py() for column in batch.columns)))
                      for i in range(batch.num_rows)]
            frames, offsets = ([place[i] for place in places] for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([file] * len(places), pa.string()), pa.array(frames, pa.int32()),
                 pa.array(offsets, pa.int64())], names=[key, "file", "frame", "offset"])
        if writer:
            writer.close()

    kind = pages.schema[key].dataType.simpleString()
    index = records.mapInArrow(write, f"`{key}` {kind}, file string, frame int, offset long")
    return write_and_read(spark, index, fresh_output_dir(spark, "archive-index"))


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """What the archives of ``index`` say of each page: ``key`` and ``refers_to`` (as strings), ``payload_bytes``,
    ``payload_digest`` and ``record_type``. Stored payloads are checked against their digests."""
    ship_package(index.sparkSession)
    names = index.select("file").distinct()
    names = names.repartition(max(1, names.count()))  # else so short a list would be read by one task

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def page(record_id: str | None) -> str | None:
            return record_id and record_id.removeprefix("<urn:page:").removesuffix(">") or None

        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                for head, http, payload in ArchiveFile(folder, name).records():
                    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                    if head["WARC-Type"] == "response" and sha1(payload).hexdigest() != digest:
                        raise ValueError(f"{head['WARC-Record-ID']} in {name} is damaged")
                    rows.append({"key": page(head["WARC-Record-ID"]), "payload_bytes": int(http["Content-Length"]),
                                 "payload_digest": digest, "record_type": head["WARC-Type"],
                                 "refers_to": page(head.get("WARC-Refers-To"))})
                kinds = pa.schema([("key", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                                   ("record_type", pa.string()), ("refers_to", pa.string())])
                yield from pa.Table.from_pylist(rows, kinds).to_batches()

    return names.mapInArrow(read, "key string, payload_bytes long, payload_digest string, record_type string, refers_to string")
