"""Phrases that a corpus uses as a unit, found by counting with stripes.

A stripe belongs to the first words of a phrase and counts which word comes next. Tasks count the stripes of
their texts, and stripes of one beginning are merged entry by entry; entries are rows, so a long stripe isn't
held by any one task. Stripes are built from short beginnings to long ones: a phrase can only be frequent if the
phrases inside it are. These are remembered in a bitmap of a fixed size, whose rare mix-ups cost time, not
results. Everything else comes from the finished stripes: how often a phrase occurs, how often its parts do, and
its most frequent extension.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postlens.llm.tokens import text_slices
from postlens.session import fresh_output_dir, ship_package
from postlens.sources.store import write_and_read

#: Byte that stands for the marks that no phrase crosses. UTF-8 never uses it.
STOP = b"\xff"
#: Lower-cases A-Z, makes tabs spaces and marks stops.
NORMAL = bytes(0xFF if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in range(256)).lower()
#: Spark's bitmaps hold this many bits each.
BITMAP_BITS = 32_768
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mix(hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """The hashes of phrases that are longer by a word."""
    mixed = (hashes ^ (hashes >> np.uint64(29))) * FACTOR + word_hashes
    return mixed ^ (mixed >> np.uint64(32))


def _word_hash(word: bytes) -> int:
    return xxh64_intdigest(word)


def phrase_bits(lang: str, words: list[bytes], bits: int) -> int:
    """The number of a phrase's bit among ``2 ** bits``."""
    found = np.array([_word_hash(lang.encode())], np.uint64)
    for word in words:
        found = _mix(found, np.array([_word_hash(word)], np.uint64))
    return int(found[0] >> np.uint64(64 - bits))


def count_stripes(texts: list[bytes], lang: str, length: int, frequent: np.ndarray | None, bits: int) -> Iterator[tuple]:
    """``(beginning, next words, counts)`` for the phrases of ``length`` words in the texts of one language.

    Of longer phrases only those count whose first and last words are ``frequent``. The words of all texts
    together are counted under a null beginning.
    """
    words = (STOP.join(texts).translate(NORMAL).replace(STOP, b" \xff ")).split()
    index = {STOP: 0}
    code = np.fromiter((index.setdefault(word, len(index)) for word in words), np.int64, len(words))
    distinct = list(index)
    starts = np.flatnonzero(code)
    if length == 1:
        yield None, [""], [len(starts)]
    else:
        hashes = np.array([_word_hash(word) for word in distinct], np.uint64)[code]
        inside = code != 0
        found = np.full(len(code), _word_hash(lang.encode()), np.uint64)
        for i in range(length - 1):
            past = len(code) - i
            found = _mix(found[:past], hashes[i:])
            inside = inside[:past] & (code[i:] != 0)
        at = (found >> np.uint64(64 - bits)).astype(np.int64)
        known = inside & (frequent[at >> 3] >> (at & 7) & 1).astype(bool)
        starts = np.flatnonzero(known[:-1] & known[1:])
    # A beginning gets a number of its own with each word.
    beginning, numbers, firsts = np.zeros(len(starts), np.int64), np.zeros(1, np.int64), starts[:1]
    for i in range(length - 1):
        numbers, first, beginning = np.unique(beginning * len(distinct) + code[starts + i], return_index=True, return_inverse=True)
        firsts = starts[first]
    pairs, counts = np.unique(beginning * len(distinct) + code[starts + length - 1], return_counts=True)
    owner, following = np.divmod(pairs, len(distinct))
    edges = np.flatnonzero(np.diff(owner, prepend=-1, append=-1)) if len(owner) else [0]
    decoded = [word.decode() for word in distinct[1:]]
    for a, b in zip(edges[:-1], edges[1:]):
        first = firsts[owner[a]]
        yield (" ".join([decoded[c - 1] for c in code[first:first + length - 1].tolist()]),
               [decoded[c - 1] for c in following[a:b].tolist()], counts[a:b].tolist())


def _bitmap(phrases: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of ``2 ** bits`` bits with those of all ``phrases`` set; Spark puts it together from parts."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("lang").to_pylist(), batch.column("phrase").to_pylist())
            yield pa.RecordBatch.from_pydict({"bit": pa.array([phrase_bits(lang, phrase.encode().split(b" "), bits) + 1
                                                               for lang, phrase in rows], pa.int64())})

    parts = phrases.select("lang", "phrase").mapInArrow(number, "bit long").groupBy(
        F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    whole = np.zeros(max(1 << bits, BITMAP_BITS) // 8, np.uint8)
    for row in parts.collect():  # 2 ** bits bits in all
        start = (row["part"] - 1) * BITMAP_BITS // 8
        whole[start:start + BITMAP_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return whole


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", max_words: int = 4, min_count: int = 30,
                     bits: int = 27) -> tuple[DataFrame, DataFrame]:
    """``(lang, beginning, next, phrase, words, n)`` for all phrases of up to ``max_words`` words that occur
    ``min_count`` times or more in texts of a language, and ``(lang, n)``, the number of words of each language.

    Phrases don't cross ``.,;:!?`` or line ends. Overlapping occurrences all count. Null texts have no words; a null
    language is called ``und``. The bitmap takes ``2 ** bits`` bits of memory.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    levels, totals, bitmap = [], None, None
    for length in range(1, max_words + 1):
        def stripes(batches: Iterator[pa.RecordBatch], length=length, bitmap=bitmap) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for few in text_slices(batch, 1):
                    groups: dict[str, list[bytes]] = {}
                    for name, value in zip(few.column(0).to_pylist(), few.column(1).cast(pa.binary()).to_pylist()):
                        groups.setdefault(name, []).append(value or b"")
                    rows = [(name, *row) for name, texts in groups.items()
                            for row in count_stripes(texts, name, length, bitmap and bitmap.value, bits)]
                    kinds = [pa.string(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64())]
                    columns = zip(*rows) if rows else [[]] * 4
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                     names=["lang", "beginning", "next", "n"])

        counted = docs.mapInArrow(stripes, "lang string, beginning string, next array<string>, n array<long>")
        entries = counted.select("lang", "beginning", F.explode(F.arrays_zip("next", "n")).alias("e")).groupBy(
            "lang", "beginning", F.col("e.next").alias("next")).agg(F.sum("e.n").alias("n"))
        merged = write_and_read(spark, entries.where(F.col("beginning").isNull() | (F.col("n") >= min_count)),
                                fresh_output_dir(spark, "phrase-stripes"))
        if length == 1:
            totals = merged.where(F.col("beginning").isNull()).select("lang", "n")
            merged = merged.where(F.col("beginning").isNotNull())
        phrase = F.col("next") if length == 1 else F.concat_ws(" ", "beginning", "next")
        levels.append(merged.select("lang", "beginning", "next", phrase.alias("phrase"), F.lit(length).alias("words"), "n"))
        if length < max_words:
            bitmap = spark.sparkContext.broadcast(_bitmap(levels[-1], bits))
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionByName(level)
    return phrases, totals


def _exact(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(19,0)")


def find_collocations(docs: DataFrame, text: str = "text", lang: str = "lang", max_words: int = 4, min_count: int = 30,
                      covered_percent: int = 80, bits: int = 27) -> DataFrame:
    """``(lang, phrase, a, l, r, n, score)`` for phrases of two to ``max_words`` words.

    ``a`` is how often the phrase occurs. It can be cut into two parts that occur ``l`` and ``r`` times; its
    ``score`` is the whole part of ``2000000 * a / (l + r)`` for the cut that makes this least, the first such cut.
    Phrases are left out if a longer frequent phrase around them occurs ``covered_percent`` percent as often
    or more. ``n`` is the number of words of the language. See :func:`frequent_phrases` for the rest.
    """
    phrases, totals = frequent_phrases(docs, text, lang, max_words, min_count, bits)
    counts = phrases.select("lang", F.col("phrase").alias("part"), F.col("n").alias("of_part"))
    longer = phrases.where(F.col("words") > 1)
    # The most frequent longer phrase around another one is longer by one word, before or after it.
    after = longer.groupBy("lang", F.col("beginning").alias("phrase")).agg(F.max("n").alias("most"))
    before = longer.groupBy("lang", F.expr("substring(phrase, instr(phrase, ' ') + 1)").alias("phrase")).agg(F.max("n").alias("most"))
    covered = after.unionByName(before).groupBy("lang", "phrase").agg(F.max("most").alias("most"))
    candidates = longer.join(covered, ["lang", "phrase"], "left").where(
        F.col("most").isNull() | (100 * _exact("most") < covered_percent * _exact("n")))

    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), "words",
                             F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.selectExpr("*", "substring_index(phrase, ' ', k) as first", "substring_index(phrase, ' ', k - words) as rest")
    with_left = cuts.join(counts.withColumnsRenamed({"part": "first", "of_part": "l"}), ["lang", "first"])
    with_both = with_left.join(counts.withColumnsRenamed({"part": "rest", "of_part": "r"}), ["lang", "rest"])
    score = F.expr("cast(2000000 * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + r) as bigint)")
    best = with_both.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r")).alias("b"))
    return best.join(totals, "lang").select("lang", "phrase", "b.a", "b.l", "b.r", "n", "b.score")


def rank_collocations(found: DataFrame, top: int = 2_000) -> DataFrame:
    """The ``top`` phrases of each language with their ``rank``: by score, then frequency, then the phrase itself."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
