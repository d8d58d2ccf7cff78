import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from odd_rows import documents
from postlens.llm import token_alignment
from postlens.llm.batches import add_columns
from postlens.llm.token_alignment import ByteTokens, PieceTokens, Rows, align_tokens, link_support, product
from postlens.llm.tokens import read_tokenizer


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return read_tokenizer(os.path.join(folder, "byte_bpe_50k.json")), file.read()


def test_product_equals_that_of_dense_matrices():
    random = np.random.default_rng(3)
    dense = [random.random(shape) < 0.3 for shape in ((7, 9), (9, 5))]
    sparse = [Rows(np.concatenate([[0], np.cumsum(m.sum(axis=1))]), np.nonzero(m)[1]) for m in dense]
    expected = dense[0].astype(int) @ dense[1].astype(int)
    row, column, value = product(*sparse, 5)
    assert list(zip(row, column)) == list(zip(*np.nonzero(expected))) and list(value) == list(expected[row, column])
    back = sparse[0].transposed(9)
    assert np.array_equal(np.repeat(np.arange(9), np.diff(back.starts)), np.nonzero(dense[0].T)[0])
    assert np.array_equal(back.columns, np.nonzero(dense[0].T)[1])


def brute_force(text, first, second):
    """Groups, and links by place, from the byte range of every token."""
    ranges = []
    for tokens in (first, second):
        ids, at, found = tokens.encode([text])[0].tolist(), 0, []
        for i in ids:
            found.append((i, at, at + len(tokens.bytes[i])))
            at = found[-1][2]
        if b"".join(tokens.bytes[i] for i in ids) != b" " + text.encode():
            return [], []
        ranges.append(found)
    links = [(i, j, min(p, q) - max(s, t)) for i, (_, s, p) in enumerate(ranges[0]) for j, (_, t, q) in enumerate(ranges[1])
             if max(s, t) < min(p, q)]
    cuts = sorted({p for _, _, p in ranges[0]} & {p for _, _, p in ranges[1]})
    groups = [tuple([i for i, _, p in tokens if before < p <= cut] for tokens in ranges) for before, cut in zip([0, *cuts], cuts)]
    return groups, links


TEXTS = ["unhappily, thheingble  two  spaces", " starts and ends with spaces ", "漢字 🙂 é́ naïve\n\n x\t y", "a ▁ mark",
         "<|endoftext|> <s> <0x41>", "0000000000000001", "one"]


def test_links_groups_and_pairs_on_odd_rows(spark, tokenizers):
    docs = documents(spark, TEXTS).where("doc_id is null or doc_id != 4").withColumn("links", F.lit("replaced"))
    first, second = ByteTokens(tokenizers[0]), PieceTokens(tokenizers[1])
    rows = align_tokens(docs, *tokenizers).collect()
    assert len(rows) == docs.count()
    for row in rows:
        groups, links = brute_force(row["text"], first, second) if row["text"] else ([], [])
        assert [(g["a"], g["b"]) for g in row["groups"]] == groups
        assert [tuple(link) for link in row["links"]] == links
        ids = [[i for g in groups for i in g[side]] for side in (0, 1)]
        assert sum(p["n"] for p in row["pairs"]) == len(links)
        assert {(p["a"], p["b"]) for p in row["pairs"]} == {(ids[0][i], ids[1][j]) for i, j, _ in links}
    assert [row["groups"] for row in rows if row["text"] == "a ▁ mark"] == [[]]
    assert align_tokens(documents(spark, empty=True), *tokenizers).collect() == []


def test_parts_are_encoded_like_whole_texts(tokenizers):
    second = PieceTokens(tokenizers[1])
    assert second.by_part
    for text, ids in zip(TEXTS, second.encode(TEXTS)):
        assert ids.tolist() == second.model.encode(text)


def test_by_group_links_all_tokens_of_a_group(spark, tokenizers):
    row = align_tokens(documents(spark, ["unhappily thheingble"]).where("doc_id = 100"), *tokenizers, by_group=True).first()
    assert len(row["links"]) == sum(len(g["a"]) * len(g["b"]) for g in row["groups"])


@pytest.mark.parametrize("broadcast_rows", [1_000, 0])
def test_support_counts_rows_and_knows_the_best_partner(spark, broadcast_rows):
    rows = [(1, [(5, 7, 2), (5, 8, 1)]), (2, [(5, 7, 1)]), (3, [(5, 8, 1), (6, 8, 4)]), (4, [(5, 9, 3)]), (5, [])]
    aligned = spark.createDataFrame(rows, "key int, pairs array<struct<a: int, b: int, n: int>>")
    found = {row["key"]: (row["n_best"], row["count_sum"]) for row in link_support(aligned, "key", broadcast_rows).collect()}
    # 5 is linked to 7 and to 8 in two rows each, to 9 in one.
    assert found == {1: (3, 6), 2: (1, 2), 3: (5, 6), 4: (0, 3)}


def test_long_batches_are_aligned_in_little_memory(tokenizers):
    pair = ByteTokens(tokenizers[0]), PieceTokens(tokenizers[1])
    tracemalloc.start()
    text = "plain words, and more of them. " * (token_alignment.SLICE_BYTES // 31)
    token_alignment.align([text], *pair)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 << 20


def test_results_of_large_batches_leave_in_slices(spark):
    df = spark.range(5).coalesce(1)
    sliced = add_columns(df, lambda part: [pa.array([part.num_rows] * part.num_rows)], "n long",
                         lambda batch: [batch.slice(0, 3), batch.slice(3)])
    assert [tuple(r) for r in sliced.collect()] == [(0, 3), (1, 3), (2, 3), (3, 2), (4, 2)]
