"""Packing documents into training sequences by best-fit decreasing.

Best-fit decreasing takes the longest piece first and puts it into the open sequence with the least
room that still holds it. Pieces of equal length are interchangeable, so the plan depends only on how many
pieces there are of each length: a table no longer than a sequence, however large the corpus. The plan is
made once for the whole corpus, with a segment tree over the remaining capacities that finds the tightest
open sequence in logarithmic time. Executors then look up where each piece goes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.batches import add_columns
from postlens.llm.tokens import shared_encoder, text_slices
from postlens.session import fresh_output_dir, ship_package

ID_BYTES = 4


class Run(NamedTuple):
    """Pieces of one length, from ``rank`` on, that fill consecutive sequences from ``sequence`` on,
    ``each`` to a sequence, starting at ``offset``."""

    length: int
    rank: int
    sequence: int
    each: int
    offset: int


class OpenSequences:
    """Ranges of open sequences by their remaining capacity, in a segment tree."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.open = np.zeros(2 * self.size, np.int64)
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self.size + room
        while node:
            self.open[node] += change
            node //= 2

    def put(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.ranges[room].append((first, count))
            self._count(room, 1)

    def take(self, room: int) -> tuple[int, int]:
        self._count(room, -1)
        return self.ranges[room].pop()

    def tightest(self, length: int) -> int | None:
        """The least remaining capacity of ``length`` or more that an open sequence has."""
        node = self.size + length
        while not self.open[node]:
            while node & 1:  # a right child: go on from the parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.size


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Run]:
    """Best-fit decreasing for ``counts`` pieces of each length (1 to ``capacity``)."""
    runs, opened, open_ = [], 0, OpenSequences(capacity)
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = open_.tightest(length)
            if room is None:
                room, first = capacity, opened
                count = -(-left // (room // length))
                opened += count
            else:
                first, count = open_.take(room)
            # The sequence that took a piece stays the tightest one until no more fit.
            each = room // length
            placed = min(left, count * each)
            runs.append(Run(length, rank, first, each, capacity - room))
            full, rest = divmod(placed, each)
            open_.put(room - each * length, first, full)
            open_.put(room - rest * length, first + full, int(rest > 0))
            touched = full + (rest > 0)
            open_.put(room, first + touched, count - touched)
            rank, left = rank + placed, left - placed
    return runs


def cut_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = 1024,
                  end_id: int = 2) -> DataFrame:
    """A stored table of the pieces of every document: its token ids and ``end_id``.

    Only documents longer than ``capacity`` are cut; their first piece may be shorter than the others.
    Columns: ``key``, ``piece``, ``start`` (ids of the document before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``ids_crc32``, and ``part`` and ``place``, which count the pieces of equal length.
    Null and empty texts are the end id alone. ``tokenizer`` is a definition from ``read_tokenizer``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(tokenizer)
    end = end_id.to_bytes(ID_BYTES, "little")
    names = [key, "piece", "start", "length", "ids", "ids_crc32", "part", "place"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = shared_encoder(definition.value), TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        for batch in batches:
            for few in text_slices(batch, 1):
                rows, owners = [], []
                for owner, encoded in enumerate(encoder.encode_batch(few.column(1))):
                    ids = encoded.astype("<u4").tobytes() + end
                    total = len(ids) // ID_BYTES
                    cuts = [0, *range(total % capacity or capacity, total + 1, capacity)] if total > capacity else [0, total]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        own = ids[a * ID_BYTES:b * ID_BYTES]
                        rows.append((piece, a, b - a, own, crc32(own), part, seen[b - a]))
                        owners.append(owner)
                        seen[b - a] += 1
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.int64()]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([few.column(0).take(pa.array(owners)), *columns], names=names)

    schema = (f"`{key}` {docs.schema[key].dataType.simpleString()}, piece int, start long, length long, ids binary, "
              "ids_crc32 long, part int, place long")
    path = fresh_output_dir(spark, "pieces")
    docs.select(key, text).mapInArrow(cut, schema).write.option("compression", "zstd").parquet(path)
    return spark.read.schema(schema).parquet(path)


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` of ``cut_documents`` with ``sequence_id`` and ``offset``, their place in the packed sequences.

    Sequences have no gaps and hold ``capacity`` ids at most. Columns that aren't needed later, such as ``ids``,
    may be dropped before.
    """
    spark = pieces.sparkSession
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("length", "part", F.coalesce(before, F.lit(0)).alias("_before"))
    # One row for each length, so at most ``capacity`` rows.
    totals = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(sorted(plan_sequences(totals, capacity)), np.int64).reshape(-1, len(Run._fields))
    runs = spark.sparkContext.broadcast(plan)

    def place(batch: pa.RecordBatch) -> list[pa.Array]:
        length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_rank"))
        known = runs.value
        firsts = np.searchsorted(known[:, 0], np.arange(capacity + 2))
        at = np.empty(len(length), np.int64)
        for n in np.unique(length):
            mine = length == n
            at[mine] = firsts[n] + np.searchsorted(known[firsts[n]:firsts[n + 1], 1], rank[mine], "right") - 1
        run = known[at].T
        nth = rank - run[1]
        return [pa.array(run[2] + nth // run[3]), pa.array(run[4] + nth % run[3] * length)]

    ranked = pieces.join(starts, ["length", "part"]).withColumn("_rank", F.col("_before") + F.col("place"))
    return add_columns(ranked, place, "sequence_id long, offset long").drop("_before", "_rank", "part", "place")
