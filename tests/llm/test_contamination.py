import random
import re

from odd_rows import documents
from postlens.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def slow_hits(text, items, n):
    words, hit, found = words_of(text), set(), set()
    for item, own in items:
        own = words_of(own)
        size = min(n, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == own[i:i + size]:
                    hit |= set(range(j, j + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_matches_brute_force_in_one_or_many_blocks(spark):
    random.seed(2)
    vocabulary = ["a", "B", "c2", "é", "x-y", "don't", "漢字"]
    texts = [" ".join(random.choices(vocabulary, k=random.randint(0, 60))) for _ in range(60)]
    items = [(i, " ".join(random.choices(vocabulary, k=k))) for i, k in enumerate([1, 3, 4, 5, 7, 9, 12, 12])]
    items = items[1:] + [(items[2][0], items[2][1]), (50, None), (51, "..."), (10, texts[5])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (4 << 20, 60):
        found = contamination.find_test_passages(docs, tests, window=4, block_bytes=block_bytes)
        for row in found.collect():
            hit = sum(r["past"] - r["first"] for r in row["test_words"])
            assert (row["n_words"], hit, row["test_items"]) == slow_hits(texts[row["doc_id"]], items, 4)


def test_removal(spark):
    tests = spark.createDataFrame([(1, "Which river is the longest one?"), (None, "unnamed item of five words")],
                                  "item_id long, text string")
    leaked = "Before. which river, is THE longest one -- after"
    docs = documents(spark, [leaked, "a clean text", "an unnamed item of five words"])
    clean = contamination.drop_test_documents(docs, tests, window=5)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in docs.collect()} - {r["doc_id"] for r in clean.collect()} == {100, 102}
    assert clean.count() == docs.count() - 2
    cut = {r["doc_id"]: r["text"] for r in contamination.cut_test_passages(docs, tests, window=5).collect()}
    assert cut[100] == "Before.  -- after" and cut[101] == "a clean text" and cut[1] is None
    none = documents(spark, empty=True)
    assert contamination.drop_test_documents(none, tests).collect() == []
    assert contamination.drop_test_documents(docs, tests.limit(0)).count() == docs.count()


def test_own_columns_keep_their_values(spark):
    tests = spark.createDataFrame([(1, "five words of an item")], "item_id long, text string")
    names = ["n_words", "test_words", "test_items", "_text", "clean"]
    docs = spark.createDataFrame([(1, "nothing to see", *range(-5, 0)), (2, "has five words of an item inside", *range(-5, 0))],
                                 ["doc_id", "text", *names])
    assert [tuple(r) for r in contamination.drop_test_documents(docs, tests, window=5).collect()] == [
        (1, "nothing to see", -5, -4, -3, -2, -1)]
    cut = contamination.cut_test_passages(docs, tests, window=5)
    assert cut.columns == docs.columns
    assert sorted(tuple(r) for r in cut.collect()) == [(1, "nothing to see", -5, -4, -3, -2, -1),
                                                       (2, "has  inside", -5, -4, -3, -2, -1)]
