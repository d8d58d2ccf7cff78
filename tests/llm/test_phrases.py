import re
from collections import Counter, defaultdict

import pytest

from odd_rows import documents, plain
from postlens.llm.phrases import find_collocations, rank_collocations


def brute_force(rows, min_count, top):
    """All phrases of up to four words, counted and compared one by one."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(zip(*[words[i:] for i in range(k)]))
    found = []
    for lang, n in counts.items():
        frequent = {p: a for p, a in n.items() if len(p) > 1 and a >= min_count}

        def covered(p):
            return any(100 * b >= 80 * frequent[p] for q, b in frequent.items() if len(q) > len(p)
                       and any(q[i:i + len(p)] == p for i in range(len(q))))

        kept = []
        for p, a in frequent.items():
            if not covered(p):
                score, k = min((2_000_000 * a // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        found += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1)]
    return found


@pytest.mark.parametrize("bits", [27, 4])
def test_equals_counting_one_by_one(spark, bits):
    texts = ["New York is big. new york\tIS new york; is", "é É new york is big\nbig big big big big", "York is, big new york is big",
             "a b a b a b c d", "A B A B C D! a b c d", "x y z w x y z w v"] * 2
    docs = documents(spark, texts).where("doc_id is null or doc_id != 4")
    rows = [(row["lang"], row["text"]) for row in docs.collect()]
    found = rank_collocations(find_collocations(docs, min_count=2, bits=bits), top=12)
    columns = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert plain(found.select(*columns).collect()) == plain(brute_force(rows, 2, 12))


def test_no_rows_and_no_frequent_phrases(spark):
    assert find_collocations(documents(spark, empty=True)).collect() == []
    assert find_collocations(documents(spark).where("doc_id = 6")).collect() == []
