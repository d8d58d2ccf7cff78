import random

import numpy as np
import xxhash

from odd_rows import LONG, documents
from postlens.llm import near_duplicates as nd
from postlens.llm.vantage import VantageTree, linked_groups


def slow_fingerprint(text, n=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_groups(points, radius):
    group = {p: p for p in points}
    while True:
        merged = {p: min(group[q] for q in points if (p ^ q).bit_count() <= radius) for p in points}
        if merged == group:
            return group
        group = merged


def chained_points(count=300):
    random.seed(4)
    points = [random.getrandbits(64) for _ in range(count)]
    for _ in range(count):  # chains of neighbours
        p = random.choice(points)
        for bit in random.sample(range(64), random.randint(1, 5)):
            p ^= 1 << bit
        points.append(p)
    return sorted(set(points))


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ["", " \n", "One", "one TWO", "a b c", "A b  c\td É a b c d", "x y z\x0bw", LONG[:3000]]:
        assert nd.fingerprint(text.encode()) == slow_fingerprint(text), text[:40]
    assert nd.fingerprint(LONG.encode(), block=100) == nd.fingerprint(LONG.encode())


def test_linked_groups_find_every_link():
    points = chained_points()
    expected = slow_groups(points, 3)
    array = np.array(points, np.uint64)
    found, least = linked_groups(array, array[:0], 3, leaf_size=8, cells=64)
    got = dict(zip(found.tolist(), least.tolist()))
    assert {p: got.get(p, p) for p in points} == expected


def test_tree_with_equal_distances_ends():
    assert VantageTree(np.array([7] * 50, np.uint64), 1).leaves == 1
    assert VantageTree(np.array([], np.uint64), 1).leaves == 1


def test_links_across_shards(spark):
    points = chained_points()
    signed = np.array(points, np.uint64).view(np.int64).tolist()
    prints = spark.createDataFrame([(p,) for p in signed], "p long")
    rows = nd.link_fingerprints(prints, 3, sample_size=60, shard_size=40).collect()
    groups = {}
    for row in rows:
        groups.setdefault(row["label"], set()).add(row["node"] % 2**64)
    expected = {}
    for p, least in slow_groups(points, 3).items():
        expected.setdefault(least, set()).add(p)
    assert sorted(map(sorted, groups.values())) == sorted(sorted(g) for g in expected.values() if len(g) > 1)


def test_odd_documents(spark):
    copy = "one two three four five six seven eight nine ten " * 5
    docs = documents(spark, [copy, copy.upper(), copy + "eleven", "something else entirely here"])
    rows = nd.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    group = {row["doc_id"]: row["component_id"] for row in rows}
    assert group[1] == group[2] == group[3] == 1  # null, empty and blank texts
    assert group[100] == group[101] == 100 and group[103] == 103 and group[6] == 6
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [row["doc_id"] for row in kept.collect()]
    assert ids.count(6) == 1 and ids.count(1) == 1 and None in ids and not {2, 3, 101} & set(ids)
    assert nd.near_duplicate_groups(documents(spark, empty=True)).collect() == []
    assert nd.drop_near_duplicates(documents(spark, empty=True)).collect() == []
