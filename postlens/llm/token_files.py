"""Token ids of a corpus in binary files, with access to single documents.

Short documents compress badly on their own, so all of them share a Zstandard dictionary that is trained on
id arrays of the corpus. Every document is a frame of its own. A file holds, in this order:

    the bytes ``TOKENS1\\n``, the bytes per id (2 or 4), the SHA-256 of the dictionary
    one Zstandard frame per document, its ids as little-endian unsigned integers
    an Arrow stream with ``key``, ``offset``, ``size`` and ``n_tokens`` of every document
    the position of that stream, as 8 bytes

Files follow each other in the order of the keys. The dictionary lies beside them, named by its hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import NativeFile
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm import files
from postlens.llm.batches import hashed_sample
from postlens.llm.tokens import TextEncoder, shared_encoder, text_slices
from postlens.session import fresh_output_dir, ship_package
from postlens.sources.store import write_and_read

MAGIC = b"TOKENS1\n"


def train_dictionary(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", width: int = 2,
                     max_texts: int = 1_000, max_text_bytes: int = 16_384, size: int = 65_536) -> bytes:
    """A Zstandard dictionary from the id arrays of ``max_texts`` texts at most.

    Texts of more than ``max_text_bytes`` gain nothing from a dictionary and aren't used for it. Too few texts
    give an empty one.
    """
    short = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.octet_length("text") <= max_text_bytes)
    encoder = TextEncoder(tokenizer)
    chosen = [row["text"] for row in hashed_sample(short, "key", max_texts).limit(max_texts).collect()]
    arrays = [ids.astype(f"<u{width}").tobytes() for ids in encoder.encode_batch(pa.array(chosen, pa.string()))]
    try:
        return zstandard.train_dictionary(size, arrays).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text",
                      end_id: int = 2, width: int = 2, level: int = 3) -> DataFrame:
    """Write the ids of every text, and ``end_id``, in ascending order of ``key``.

    Returns the stored list of files: ``part`` (their order), ``file``, ``n_docs`` and ``n_tokens``. Null texts
    are empty; rows without a key come first. ``width`` is the bytes of an id: 2 for vocabularies of up to
    65,536 entries, else 4.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = train_dictionary(docs, tokenizer, key, text, width)
    name = sha256(shared).hexdigest()
    system, at = files.locate(folder)
    system.create_dir(at, recursive=True)
    with system.open_output_stream(f"{at}/{name}.dictionary", compression=None) as out:
        out.write(shared)
    sent = spark.sparkContext.broadcast((tokenizer, shared))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, dictionary = sent.value
        encoder, part = shared_encoder(definition), TaskContext.get().partitionId()
        compressor = zstandard.ZstdCompressor(level=level, dict_data=_dictionary(dictionary))
        file = out = None
        keys, sizes, counts = [], [], []
        for batch in batches:
            if out is None:
                file, out = files.create(folder, f"part-{part:06d}.tokens")
                out.write(MAGIC + bytes([width]) + bytes.fromhex(name))
            keys.append(batch.column(0))
            for few in text_slices(batch, 1):
                for encoded in encoder.encode_batch(few.column(1)):
                    ids = np.append(encoded, np.uint32(end_id)).astype(f"<u{width}")
                    frame = compressor.compress(ids.tobytes())
                    out.write(frame)
                    sizes.append(len(frame))
                    counts.append(len(ids))
        if out is None:
            return
        index_at = out.tell()
        offsets = index_at - np.cumsum(sizes[::-1])[::-1]
        index = pa.table({"key": pa.chunked_array(keys), "offset": offsets, "size": sizes, "n_tokens": counts})
        with pa.ipc.new_stream(out, index.schema) as stream:
            stream.write_table(index)
        out.write(index_at.to_bytes(8, "little"))
        out.close()
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "file": [file],
                                          "n_docs": [len(counts)], "n_tokens": [sum(counts)]})

    ordered = docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key)
    written = ordered.mapInArrow(write, "part int, file string, n_docs long, n_tokens long")
    return write_and_read(spark, written, fresh_output_dir(spark, "token-files"))


class TokenFile:
    """A token file opened for reading."""

    def __init__(self, folder: str, name: str):
        self._in: NativeFile = files.open_file(folder, name)
        head = self._in.read(len(MAGIC) + 33)
        if not head.startswith(MAGIC):
            raise ValueError(f"{name} is not a token file")
        self.width, self.dictionary_sha256 = head[len(MAGIC)], head[len(MAGIC) + 1:].hex()
        with files.open_file(folder, f"{self.dictionary_sha256}.dictionary") as file:
            shared = file.read()
        if sha256(shared).hexdigest() != self.dictionary_sha256:
            raise ValueError(f"the dictionary of {name} has changed")
        self._decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(shared))
        end = self._in.size() - 8
        self._in.seek(end)
        index_at = int.from_bytes(self._in.read(8), "little")
        self._in.seek(index_at)
        self.index: pa.Table = pa.ipc.open_stream(self._in.read(end - index_at)).read_all()

    def ids(self, i: int) -> np.ndarray:
        """The ids of the file's ``i``-th document, its end id included."""
        self._in.seek(self.index["offset"][i].as_py())
        data = self._decompressor.decompress(self._in.read(self.index["size"][i].as_py()))
        return np.frombuffer(data, f"<u{self.width}")


def read_token_files(written: DataFrame, folder: str, key: str = "doc_id", key_type: str = "long") -> DataFrame:
    """``(key, start, n_tokens, ids_crc32)`` of every document in the files that ``written`` lists.

    ``start`` counts the ids of all documents before it; the checksum is that of the ids as little-endian
    unsigned 32-bit integers.
    """
    ship_package(written.sparkSession)
    # One row per file, and a file holds a whole partition of the corpus.
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = written.select("file", F.coalesce(before, F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(folder, row["file"])
                counts = file.index["n_tokens"].to_numpy()
                sums = [crc32(file.ids(i).astype("<u4").tobytes()) for i in range(len(counts))]
                starts = row["start"] + np.cumsum(counts) - counts
                found = pa.table({key: file.index["key"], "start": starts, "n_tokens": counts, "ids_crc32": sums})
                yield from found.combine_chunks().to_batches()

    return placed.repartition(max(1, written.count())).mapInArrow(
        read, f"`{key}` {key_type}, start long, n_tokens long, ids_crc32 long")
