import os
import random

import pytest
from pyspark.sql import functions as F

from odd_rows import documents
from postlens.llm.token_counts import (PrefixCounter, add_prefix_counts, longest_prefix, token_count, tokens_within)
from postlens.llm.tokens import read_tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_every_prefix_counts_as_the_library_says(tokenizer):
    counter = PrefixCounter(tokenizer, remembered=50)
    pick = random.Random(5)
    texts = ["".join(pick.choice("aàb'sreté \n\t!1<|>́漢 ΣL🙂각") for _ in range(pick.randrange(40))) for _ in range(150)]
    texts += ["don't we'll 're ''s x'", "a<|endoftext|>b !!<|endoftext|>!! <|endoftext|", "counterrevolutionaries " * 3, "", None,
              "가 İstanbul ﬁ Å", "\x1c\x00 a b", "0" * 60, "?!" * 40]
    counts, sizes = counter.count(texts)
    at = places = 0
    for text, size in zip(texts, sizes):
        text = text or ""
        assert size == len(text) + 1
        for i in range(size):
            if counts[at + i] >= 0:
                places += 1
                assert counts[at + i] == len(counter.tokenizer.encode(text[:i], add_special_tokens=False).ids), text[:i]
        assert counts[at + len(text)] >= 0
        at += size
    assert places > 0.9 * len(counts)


def test_counts_and_cuts_on_odd_rows(spark, tokenizer):
    docs = add_prefix_counts(documents(spark, ["strengths of lengthy unhappiness"]), tokenizer, slice_characters=30)
    docs = docs.select("*", token_count(F.col("prefix_tokens")).alias("n"), longest_prefix(F.col("prefix_tokens"), 3).alias("cut"))
    rows = docs.withColumn("n_cut", tokens_within(F.col("prefix_tokens"), F.col("cut"))).collect()
    library = PrefixCounter(tokenizer).tokenizer

    def tokens(text):
        return len(library.encode(text, add_special_tokens=False).ids)

    assert len(rows) == 9
    for row in rows:
        text = row["text"] or ""
        assert row["n"] == tokens(text) and row["n_cut"] == tokens(text[:row["cut"]]) <= 3
        assert all(tokens(text[:i]) > 3 for i in range(row["cut"] + 1, min(len(text), 400) + 1))
    assert add_prefix_counts(documents(spark, empty=True), tokenizer).collect() == []
