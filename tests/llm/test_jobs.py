"""The final columns of ready-made jobs, on a small made-up table of documents."""

import os
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from odd_rows import documents
from postlens.llm import jobs
from postlens.llm.token_alignment import ByteTokens, PieceTokens
from postlens.session import fresh_output_dir

TEXTS = ["unhappily the same words", "The same, <|endoftext|> words again", "a ▁ mark"]


@pytest.fixture(scope="module")
def folder(spark):
    path = fresh_output_dir(spark, "jobs-test")
    documents(spark, TEXTS).where("doc_id is null or doc_id != 4").write.parquet(f"{path}/documents.parquet")
    return path


def rows_of(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()


def test_token_counts(spark, folder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = []
    for key, text in rows_of(spark, folder):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        expected.append((key, len((text or "").encode()), n, n > 2048))
    assert Counter(map(tuple, jobs.token_counts_of_documents(spark, folder).collect())) == Counter(expected)


def test_token_alignment(spark, folder):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        tokenizers = ByteTokens(jobs.default_tokenizer()), PieceTokens(file.read())
    found, counts = [], Counter()
    for key, text in rows_of(spark, folder):
        ids = [t.encode([text])[0].tolist() if text else [] for t in tokenizers]
        owners = [[(at, i) for at, i in enumerate(of) for _ in t.bytes[i]] for t, of in zip(tokenizers, ids)]
        if any(b"".join(t.bytes[i] for i in of) != b" " + (text or "").encode() for t, of in zip(tokenizers, ids)):
            ids, owners = [[], []], [[], []]
        links = [(a[1], b[1]) for a, b in dict.fromkeys(zip(*owners))]
        groups, start = [], 0
        for byte in range(len(owners[0])):
            if byte + 1 == len(owners[0]) or all(of[byte][0] != of[byte + 1][0] for of in owners):
                groups.append("|".join(",".join(str(i) for _, i in dict.fromkeys(of[start:byte + 1])) for of in owners))
                start = byte + 1
        counts.update(set(links))
        found.append((key, ids, groups, links))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    expected = [(key, len(a), len(b), len(groups), len(links), sum(counts[link] == most[link[0]] for link in links),
                 sum(counts[link] for link in links), sha256(";".join(groups).encode()).hexdigest() if a else "")
                for key, (a, b), groups, links in found]
    assert Counter(map(tuple, jobs.aligned_tokens(spark, folder).collect())) == Counter(expected)


def test_phrases_have_their_columns(spark, folder):
    assert jobs.collocations(spark, folder).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
