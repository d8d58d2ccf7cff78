"""Finding and removing passages of test sets in training documents.

The test items' word windows form a hash set that every executor holds; each document's windows are
looked up in it whole, so a hit is an exact match of the normalised words. The set is built from blocks
of test items of a bounded size. A larger test collection takes more passes over the documents, not
more memory.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import add_columns, as_bytes
from postlens.llm.columns import among_own_columns
from postlens.session import fresh_output_dir
from postlens.sources.store import write_and_read

#: Lower-cases A-Z, keeps a-z, 0-9 and all bytes of other characters, and makes the rest spaces.
NORMAL = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


def text_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text: runs of ASCII letters and digits and of any other characters beyond ASCII."""
    return text.translate(NORMAL).split()


class TestWindows:
    """The word windows of test items, each with the ids of its items."""

    __test__ = False

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int = 10):
        found: dict[bytes, set[str]] = defaultdict(set)
        lengths = set()
        for item, text in items:
            words = text_words((text or "").encode())
            length = min(window, len(words))
            for i in range(len(words) - length + 1 if words else 0):
                lengths.add(length)
                found[b" ".join(words[i:i + length])].update([item] if item is not None else [])
        self.items = dict(found)
        self.lengths = sorted(lengths)
        self.words = {word for key in found for word in key.split(b" ")}

    def hits(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which of ``words`` lie in a test window, and the items that have such windows."""
        hit, items = np.zeros(len(words), bool), set()
        known = np.concatenate([[0], np.cumsum([word in self.words for word in words])])
        for length in self.lengths:
            # Only windows made of test words can match.
            for i in np.flatnonzero(known[length:] - known[:-length] == length).tolist():
                of = self.items.get(b" ".join(words[i:i + length]))
                if of is not None:
                    hit[i:i + length] = True
                    items |= of
        return hit, items


def _ranges(hit: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]]))).tolist()
    return [{"first": a, "past": b} for a, b in zip(edges[::2], edges[1::2])]


def find_test_passages(docs: DataFrame, tests: DataFrame, text: str = "text", item: str = "item_id",
                       item_text: str = "text", window: int = 10, block_bytes: int = 4 << 20) -> DataFrame:
    """``docs`` with ``n_words``, ``test_words`` (ranges of words inside test windows) and ``test_items``
    (ids, sorted as strings, of the items whose windows occur).

    A window is ``window`` consecutive words of an item; an item of fewer words is one window. Null
    texts have no words. Items without an id are found but not listed. At most ``block_bytes`` of test
    texts are in memory at a time. Columns of ``docs`` with the names of the new ones are replaced.
    """
    spark = docs.sparkSession
    tests = tests.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text"))
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    found = docs
    for block in range(blocks):
        chosen = tests.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        windows = spark.sparkContext.broadcast(TestWindows(chosen, window))
        earlier = block > 0

        def scan(batch: pa.RecordBatch, windows=windows, earlier=earlier) -> list[pa.Array]:
            before = batch.select(["test_words_", "test_items_"]).to_pylist() if earlier else None
            counts, ranges, items = [], [], []
            for row, value in enumerate(as_bytes(batch, text)):
                words = text_words(value)
                hit, of = windows.value.hits(words)
                if before:
                    for r in before[row]["test_words_"]:
                        hit[r["first"]:r["past"]] = True
                    of = of.union(before[row]["test_items_"])
                counts.append(len(words))
                ranges.append(_ranges(hit))
                items.append(sorted(of))
            kind = pa.list_(pa.struct([("first", pa.int64()), ("past", pa.int64())]))
            return [pa.array(counts, pa.int64()), pa.array(ranges, kind), pa.array(items, pa.list_(pa.string()))]

        if earlier:
            found = write_and_read(spark, found, fresh_output_dir(spark, "test-passages")).withColumnsRenamed(
                {"test_words": "test_words_", "test_items": "test_items_"})
        found = add_columns(found, scan, "n_words long, test_words array<struct<first: long, past: long>>, "
                                         "test_items array<string>").drop("test_words_", "test_items_")
    return found


def drop_test_documents(docs: DataFrame, tests: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that hold no test window; ``options`` as for :func:`find_test_passages`.

    All columns keep their values, whatever their names.
    """
    return among_own_columns(docs, lambda own, name: find_test_passages(own, tests, name(text), **options).where(
        F.size("test_words") == 0))


def cut_words(text: str, ranges: list) -> str:
    """``text`` without the given ranges of words, and without what stands between words of a range."""
    data = text.encode()
    spans = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(NORMAL))]
    kept, at = [], 0
    for r in ranges:
        kept.append(data[at:spans[r["first"]][0]])
        at = spans[r["past"] - 1][1]
    return b"".join([*kept, data[at:]]).decode()


def cut_test_passages(docs: DataFrame, tests: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with test passages cut out of the texts; null texts stay null. All other columns keep their values."""
    def work(own: DataFrame, name: Callable[[str], str]) -> DataFrame:
        def cut(batch: pa.RecordBatch) -> list[pa.Array]:
            rows = zip(batch.column(name(text)).to_pylist(), batch.column("test_words").to_pylist())
            return [pa.array([value and cut_words(value, ranges) for value, ranges in rows], pa.string())]

        found = find_test_passages(own, tests, name(text), **options)
        return add_columns(found, cut, "clean string").withColumn(name(text), F.col("clean"))

    return among_own_columns(docs, work)
