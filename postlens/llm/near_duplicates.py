"""Near-duplicate groups from SimHash fingerprints, found exactly with vantage-point trees.

Documents with equal fingerprints collapse first, so a text that occurs a million times is one
point. A vantage-point tree, built from a bounded sample of fingerprints, then cuts the space into
shards. Every fingerprint has one home shard, and visits those other shards that the triangle
inequality cannot rule out; each shard links its members and visitors on its own. No pair within the
distance is lost, because of two neighbours one always visits the other's home.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import add_columns, as_bytes, hashed_sample
from postlens.llm.vantage import VantageTree, linked_groups
from postlens.operators.dbscan import connected_components
from postlens.session import fresh_output_dir
from postlens.sources.store import write_and_read

HASH_SEED = 42


def fingerprint(text: bytes, shingle: int = 3, block: int = 1 << 16) -> int:
    """SimHash of the word shingles of a UTF-8 text, A-Z lower-cased; 0 for a text without words.

    A bit is set if it is set in more than half of the shingles' 64-bit hashes. A text of fewer
    words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate([len(word) + 1 for word in words]))
    starts = [0, *ends]
    lasts = ends[shingle - 1:] or ends[-1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(lasts), block):
        spans = zip(starts[at:at + block], lasts[at:at + block])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], HASH_SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(lasts), bitorder="little").view("<u8")[0])


def add_fingerprint(docs: DataFrame, text: str = "text", out: str = "fingerprint", shingle: int = 3) -> DataFrame:
    """``docs`` with the 64 bits of each whole text's fingerprint as a (signed) long; null is empty."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        prints = np.array([fingerprint(value, shingle) for value in as_bytes(batch, text)], np.uint64)
        return [pa.array(prints.view(np.int64))]

    return add_columns(docs, compute, f"`{out}` long")


def link_fingerprints(prints: DataFrame, max_distance: int = 3, sample_size: int = 50_000,
                      shard_size: int = 16_384) -> DataFrame:
    """``(node, label)``: for each distinct value of ``prints`` (one long column) that has another
    within ``max_distance`` bits, the least value it is linked to, directly or through others."""
    spark = prints.sparkSession
    column = prints.columns[0]
    total = prints.count()
    sample = hashed_sample(prints, column, sample_size).collect()
    known = np.array([row[0] for row in sample], np.int64).view(np.uint64)
    tree = VantageTree(known, max(1, shard_size * len(known) // max(1, total)))

    def place(batch: pa.RecordBatch) -> list[pa.Array]:
        points = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        homes = tree.homes(points)
        shards: list[list[int]] = [[home] for home in homes.tolist()]
        for leaf, at in tree.reach(points, max_distance):
            for i in at[homes[at] < leaf].tolist():
                shards[i].append(leaf)
        return [pa.array(shards, pa.list_(pa.int64()))]

    placed = add_columns(prints, place, "shards array<long>").select(
        F.col(column).alias("point"), F.posexplode("shards").alias("visit", "shard"))

    def link(shard: pa.Table) -> pa.Table:
        points = shard.column("point").to_numpy().view(np.uint64)
        at_home = shard.column("visit").to_numpy() == 0
        a, b = linked_groups(points[at_home], points[~at_home], max_distance)
        apart = a != b
        return pa.table({"a": a[apart].view(np.int64), "b": b[apart].view(np.int64)})

    links = write_and_read(spark, placed.groupBy("shard").applyInArrow(link, "a long, b long").distinct(),
                           fresh_output_dir(spark, "fingerprint-links"))
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    return connected_components(nodes, links)


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                          max_distance: int = 3) -> DataFrame:
    """``(key, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the least key among all documents reachable over fingerprints that differ in
    ``max_distance`` bits or fewer. Empty and null texts share fingerprint 0. Repeated rows stay;
    rows without a key belong to groups but never name them.
    """
    spark = docs.sparkSession
    prints = write_and_read(spark, add_fingerprint(docs.select(key, text), text, "fingerprint", shingle)
                            .select(key, "fingerprint"), fresh_output_dir(spark, "fingerprints"))
    distinct = prints.groupBy("fingerprint").agg(F.min(key).alias("_first"))
    linked = link_fingerprints(distinct.select("fingerprint"), max_distance)
    grouped = (distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .select("fingerprint", "_first", F.coalesce("label", "fingerprint").alias("_group")))
    least = grouped.groupBy("_group").agg(F.min("_first").alias("component_id"))
    named = grouped.join(least, "_group").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                         max_distance: int = 3) -> DataFrame:
    """The rows of ``docs`` with the least key of each near-duplicate group.

    Rows that repeat a key and its fingerprint are dropped too. Rows without a key stay if no
    keyed document is in their group, one for each fingerprint.
    """
    groups = near_duplicate_groups(docs, key, text, shingle, max_distance)
    first = groups.where(F.col(key).eqNullSafe(F.col("component_id"))).select(key, "fingerprint").distinct()
    repeated = groups.groupBy(key).count().where((F.col("count") > 1) | F.col(key).isNull()).limit(1).count()
    if not repeated:
        return docs.join(first.select(key), key, "left_semi").select(*docs.columns)
    marked = add_fingerprint(docs, text, "_fingerprint", shingle).dropDuplicates([key, "_fingerprint"]).alias("d")
    same = F.col(f"d.{key}").eqNullSafe(F.col(f"f.{key}")) & (F.col("d._fingerprint") == F.col("f.fingerprint"))
    return marked.join(first.alias("f"), same, "left_semi").select(*docs.columns)
