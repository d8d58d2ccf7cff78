import os
import random
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from odd_rows import documents
from postlens.llm import packing
from postlens.llm.tokens import TextEncoder, read_tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def slow_best_fit(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        at = bisect_left(rooms, length)
        insort(rooms, (rooms.pop(at) if at < len(rooms) else capacity) - length)
    return sorted(rooms)


@pytest.mark.parametrize("capacity, count", [(10, 0), (10, 60), (64, 500), (1024, 3000)])
def test_plan_is_best_fit_decreasing(capacity, count):
    rng = random.Random(capacity)
    lengths = [min(capacity, 1 + int(rng.expovariate(4 / capacity))) for _ in range(count)]
    used = Counter()
    for sequence, length in place_all(lengths, capacity):
        used[sequence] += length
    assert sorted(capacity - n for n in used.values()) == slow_best_fit(lengths, capacity)


def place_all(lengths, capacity):
    runs, placed = packing.plan_sequences(Counter(lengths), capacity), []
    for length, count in Counter(lengths).items():
        own = sorted(r for r in runs if r.length == length)
        for rank in range(count):
            run = [r for r in own if r.rank <= rank][-1]
            placed.append((run.sequence + (rank - run.rank) // run.each, length))
    return placed


def test_pieces_fill_sequences_without_gaps(spark, tokenizer):
    rng = random.Random(1)
    docs = documents(spark, [" ".join(rng.choices(["stone", "river,", "of"], k=rng.randint(1, 90))) for _ in range(80)])
    pieces = packing.cut_documents(docs.repartition(5), tokenizer, capacity=64)
    rows = packing.pack_pieces(pieces, capacity=64).collect()
    sequences, texts, encoder = {}, {}, TextEncoder(tokenizer)
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
        texts.setdefault(row["doc_id"], {})[row["start"]] = np.frombuffer(row["ids"], "<u4")
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    for row in docs.where("doc_id <> 6").collect():
        ids = np.concatenate([part for _, part in sorted(texts[row["doc_id"]].items())])
        assert ids.tolist() == [*encoder.encode(row["text"] or "").tolist(), 2]
        assert all(len(part) == 64 for start, part in texts[row["doc_id"]].items() if start)
    total = sum(row["length"] for row in rows)
    assert len(sequences) == len(slow_best_fit([row["length"] for row in rows], 64)) >= -(-total // 64)
    assert packing.pack_pieces(packing.cut_documents(documents(spark, empty=True), tokenizer)).collect() == []


def test_batches_are_encoded_like_whole_texts(tokenizer):
    encoder = TextEncoder(tokenizer, remembered=20)
    texts = ["", " ", "  a b", "a  b", "a \n b", " a", "it's 'll x's", "a\tb   c", "x <|endoftext|> y<|endoftext|>", None, "a b \n",
             "end ", "\n a", "é à　b", "123 4a5 ,.,. ", "\0 a\0 b", "don't 'tis 're", "a\u00a0 b", "ab\n\nc d", "word, word. word!",
             # letters that newer Unicode versions add
             "ab\u0558cd x\ua7d21", "a \U00010940b, \U000323b0\U000323b1"]
    texts += [" ".join(random.Random(i).choices(["ab", "cd,", "é", "漢字.", "x1"], k=40)) for i in range(30)]
    for _ in range(2):
        for text, ids in zip(texts, encoder.encode_batch(pa.array(texts)), strict=True):
            assert ids.tolist() == encoder.encode(text or "").tolist(), text
    assert encoder.encode_batch(pa.array([], pa.string())) == []
