"""Which tokens of two tokenizers cover the same parts of a text.

Each tokenization is a sparse matrix of tokens by bytes, held as compressed rows. The product of one with the
transpose of the other has an entry for every two tokens that share bytes. It is built row by row (Gustavson,
1978): a token's row adds up the rows of its bytes. Where tokens of both kinds end together, the text falls into
groups; products of the matrices of tokens by groups link all tokens of one group.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from postlens.llm.batches import add_columns
from postlens.llm.tokens import BYTE_CHARACTERS, TextEncoder, text_slices
from postlens.session import fresh_output_dir
from postlens.sources.store import write_and_read

#: The character that stands for a space in pieces of the second tokenizer.
SPACE_MARK = "▁"

#: Texts are aligned so many bytes at a time; the matrices take over a hundred times as much memory.
SLICE_BYTES = 1 << 18


class Rows(NamedTuple):
    """A sparse matrix of zeros and ones: row i has ones in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    @classmethod
    def stretches(cls, lengths: np.ndarray) -> Rows:
        """Rows that cover ``lengths`` columns each, one after the other."""
        starts = np.concatenate([[0], np.cumsum(lengths)])
        return cls(starts, np.arange(starts[-1]))

    @classmethod
    def single(cls, columns: np.ndarray) -> Rows:
        """Rows with one column each."""
        return cls(np.arange(len(columns) + 1), columns)

    def transposed(self, width: int) -> Rows:
        """The matrix with rows for its ``width`` columns."""
        owner = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        sizes = np.bincount(self.columns, minlength=width)
        return Rows(np.concatenate([[0], np.cumsum(sizes)]), owner[np.argsort(self.columns, kind="stable")])


def product(left: Rows, right: Rows, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries of ``left`` times ``right``, which has ``width`` columns: their rows, columns and values."""
    sizes = np.diff(right.starts)[left.columns]
    row = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), sizes)
    at = np.arange(len(row)) + np.repeat(right.starts[left.columns] - (np.cumsum(sizes) - sizes), sizes)
    cell = np.sort(row * width + right.columns[at], kind="stable")
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    return *np.divmod(cell[first], max(width, 1)), np.diff(first, append=len(cell))


class ByteTokens:
    """The ids of a byte-level tokenizer for a space and a text, and the bytes of each. Special tokens are plain text."""

    def __init__(self, definition: str):
        parts = json.loads(definition) | {"added_tokens": []}
        byte = {chr(BYTE_CHARACTERS.get(b, b)): b for b in range(256)}
        self.bytes = [b""] * (1 + max(parts["model"]["vocab"].values()))
        for token, number in parts["model"]["vocab"].items():
            self.bytes[number] = bytes(byte[c] for c in token) if byte.keys() >= set(token) else token.encode()
        self.encoder = TextEncoder(json.dumps(parts))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return self.encoder.encode_batch(pa.array([" " + text for text in texts], pa.string()))


class PieceTokens:
    """The ids of a sentencepiece model for a text, and the bytes of each. The model puts a space before the text.

    No piece goes on after a space that follows another character. So texts are encoded by the parts that such
    spaces begin, of which up to ``remembered`` are kept at hand.
    """

    def __init__(self, model: bytes, remembered: int = 400_000):
        self.model = SentencePieceProcessor(model_proto=model)
        numbers = range(self.model.get_piece_size())
        pieces = [self.model.id_to_piece(i) for i in numbers]
        self.bytes = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()
                      for i, piece in zip(numbers, pieces)]
        self.by_part = not any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", piece) for piece in pieces)
        self.space = self.model.piece_to_id(SPACE_MARK)
        self.remembered = remembered
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_part:
            return [np.array(ids, np.int32) for ids in self.model.encode(texts, num_threads=1)]
        parts = [text.split(" ") if "  " not in text and text[:1] != " " else re.split("(?<=[^ ]) ", text) for text in texts]
        if len(self.known) >= self.remembered:
            self.known.clear()
        new = list({part for of in parts for part in of if part not in self.known})
        for part, ids in zip(new, self.model.encode(new, num_threads=1)):
            self.known[part] = np.array(ids if part else [self.space], np.int32).tobytes()
        return [np.frombuffer(b"".join([self.known[part] for part in of]), np.int32) for of in parts]


@lru_cache(maxsize=1)
def shared_tokenizers(definition: str, model: bytes) -> tuple[ByteTokens, PieceTokens]:
    """One pair of tokenizers for all tasks of a Python worker."""
    return ByteTokens(definition), PieceTokens(model)


def _lists(values: pa.Array, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), values)


def align(texts: list[str | None], first: ByteTokens, second: PieceTokens, by_group: bool = False) -> list[pa.Array]:
    """``groups``, ``pairs`` and ``links`` of each text, as :func:`align_tokens` describes them."""
    whole = [text or "" for text in texts]
    encoded = []
    for text, a, b in zip(whole, first.encode(whole), second.encode(whole)):
        given = b" " + text.encode()
        fits = text and all(b"".join(map(t.bytes.__getitem__, ids.tolist())) == given for t, ids in ((first, a), (second, b)))
        encoded.append((a, b) if fits else (a[:0], b[:0]))
    ids, starts, rows = [], [], []
    for tokens, arrays in zip((first, second), zip(*encoded) if encoded else ((), ())):
        ids.append(np.concatenate([np.zeros(0, np.int64), *arrays]).astype(np.int64))
        starts.append(np.concatenate([[0], np.cumsum([len(a) for a in arrays], dtype=np.int64)]))
        size = np.array(list(map(len, tokens.bytes)))
        rows.append(Rows.stretches(size[ids[-1]]))

    # A group ends where a token of each kind ends; so does every text.
    ends_here = np.zeros(rows[0].starts[-1] + 1, bool)
    ends_here[rows[0].starts[1:]] = True
    cuts = rows[1].starts[1:][ends_here[rows[1].starts[1:]]]
    of_group = [Rows.single(np.searchsorted(cuts, r.starts[1:])) for r in rows]
    members = [r.transposed(len(cuts)) for r in of_group]
    left, right, width = (of_group[0], members[1], len(ids[1])) if by_group else (
        rows[0], rows[1].transposed(rows[1].starts[-1]), len(ids[1]))
    a, b, shared = product(left, right, width)

    ends = [np.searchsorted(m.columns[m.starts[:-1]], starts[i]) for i, m in enumerate(members)]
    groups = pa.StructArray.from_arrays([_lists(pa.array(ids[i][m.columns], pa.int32()), m.starts)
                                         for i, m in enumerate(members)], ["a", "b"])
    text = np.searchsorted(starts[0], a, "right") - 1
    links = pa.StructArray.from_arrays([pa.array(a - starts[0][text], pa.int32()), pa.array(b - starts[1][text], pa.int32()),
                                        pa.array(shared, pa.int32())], ["a", "b", "shared"])
    # Texts, ids and ids fit into 64 bits: a slice holds far fewer than 2 ** 24 texts.
    found, n = np.unique((text << 40) | (ids[0][a] << 20) | ids[1][b], return_counts=True)
    pairs = pa.StructArray.from_arrays([pa.array(found >> 20 & 0xFFFFF, pa.int32()), pa.array(found & 0xFFFFF, pa.int32()),
                                        pa.array(n, pa.int32())], ["a", "b", "n"])
    every = np.arange(len(texts) + 1)
    return [_lists(groups, ends[0]), _lists(pairs, np.searchsorted(found >> 40, every)), _lists(links, np.searchsorted(text, every))]


def align_tokens(docs: DataFrame, tokenizer: str, piece_model: bytes, text: str = "text", by_group: bool = False,
                 with_links: bool = True) -> DataFrame:
    """``docs`` with ``groups``, ``links`` and ``pairs`` between the tokens of two tokenizers for a space and the text.

    ``groups`` cuts the text where tokens of both kinds end: the ids ``a`` and ``b`` in each group, in order.
    ``links`` has every two tokens that overlap: their places ``a`` and ``b`` in the text's tokens, and how many
    bytes they share. With ``by_group`` it has every two tokens of one group instead, of which a long group has many.
    ``pairs`` says how often two ids are linked in the text. If that is enough, ``with_links`` can leave out ``links``.

    All three are empty for null and empty texts, and for those that a tokenizer doesn't give back byte for byte.
    Columns of ``docs`` with these names are replaced. ``tokenizer`` is a byte-level definition from
    ``read_tokenizer``, ``piece_model`` the bytes of a sentencepiece model.
    """
    sent = docs.sparkSession.sparkContext.broadcast((tokenizer, piece_model))

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        return align(batch.column(text).to_pylist(), *shared_tokenizers(*sent.value), by_group)[:len(names)]

    kinds = {"groups": "array<struct<a: array<int>, b: array<int>>>", "pairs": "array<struct<a: int, b: int, n: int>>",
             "links": "array<struct<a: int, b: int, shared: int>>"}
    names = list(kinds)[:3 if with_links else 2]
    return add_columns(docs, run, ", ".join(f"{name} {kinds[name]}" for name in names),
                       lambda batch: text_slices(batch, batch.schema.get_field_index(text), SLICE_BYTES))


def link_support(aligned: DataFrame, key: str, broadcast_rows: int = 1_000_000) -> DataFrame:
    """``(key, n_best, count_sum)``: how well the corpus supports the links of each row, named by a unique ``key``.

    The count of two ids is the number of rows that link them. ``count_sum`` adds it up over all links of a row;
    ``n_best`` is the number of links whose count no other partner of the first id exceeds. Rows without links
    are left out. The counts are broadcast if there are at most ``broadcast_rows``, else joined by a shuffle.
    """
    spark = aligned.sparkSession
    linked = aligned.select(key, F.explode("pairs").alias("p")).select(key, "p.a", "p.b", "p.n")
    counts = linked.groupBy("a", "b").agg(F.count("*").alias("count"))
    counts = write_and_read(spark, counts, fresh_output_dir(spark, "linked-ids"))
    best = counts.groupBy("a").agg(F.max("count").alias("most"))
    counts = counts.join(best, "a").select("a", "b", "count", (F.col("count") == F.col("most")).alias("is_best"))
    few = counts.count() <= broadcast_rows
    return linked.join(F.broadcast(counts) if few else counts, ["a", "b"]).groupBy(key).agg(
        F.sum(F.when(F.col("is_best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
