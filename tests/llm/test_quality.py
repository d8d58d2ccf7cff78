import random
import re

from odd_rows import LONG, documents
from postlens.llm import quality


def slow_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    seen, repeated = {}, set()
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i:i + 8]), []).append(i)
    for at in seen.values():
        if len(at) > 1:
            repeated |= {i + k for i in at for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(repeated), sum(c.isupper() for c in text))


def test_measures_match_brute_force(spark):
    random.seed(3)
    texts = [" ".join(random.choices(["a", "bé", "C#", "|", "x\n", "\t"], k=random.randint(0, 90))) for _ in range(80)]
    texts += ["one " * 8, "one " * 9, "a b c d e f g h " * 2, "a\nb\na\n\n\na ", LONG]
    docs = documents(spark, texts)
    for row in quality.measure(docs).collect():
        assert tuple(row["measures"]) == slow_measures(row["text"]), row["text"]


def prose(rng, letters, n=60):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.choice(letters))) for _ in range(n))


def test_thresholds_adapt_to_language_and_source(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, [4, 5, 6]), "en", "s1") for i in range(300)]
    rows += [(1000 + i, prose(rng, [11, 12, 13]), "de", "s1") for i in range(300)]
    rows += [(2000, prose(rng, [11, 12, 13]), "en", "s1"), (2001, prose(rng, [4, 5, 6]), "de", "s1"),
             (2002, prose(rng, [4, 5, 6]), "en", "new"), (2003, prose(rng, [4, 5, 6]).replace(" ", "## "), "en", None),
             (2004, "too short", "en", "s1"), (2005, "again and again " * 30, "en", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    judged = {row["doc_id"]: (row["base_failed"], row["kept"]) for row in quality.judge(docs).collect()}
    assert len(judged) == len(rows)
    assert all(judged[i] == (False, True) for i in [*range(300), *range(1000, 1300), 2002])
    assert [judged[i] for i in range(2000, 2006)] == [
        (False, False), (False, False), (False, True), (False, False), (True, False), (True, False)]


def test_few_documents_of_a_language_keep_its_word_length(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, [4, 5, 6]), "en", "s1") for i in range(300)]
    rows += [(1000 + i, prose(rng, [11, 12, 13]), "fi", "s1") for i in range(8)] + [(1100, prose(rng, [30]), "th", None)]
    rows += [(2000, prose(rng, [11, 12, 13]).replace(" ", "## "), "fi", "s1"), (2001, prose(rng, [200]), "fi", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    dropped = {row["doc_id"] for row in quality.judge(docs).where("not kept").collect()}
    assert dropped == {2000, 2001}


def test_small_corpora_have_fences_too(spark):
    rng = random.Random(7)
    rows = [(i, prose(rng, [4, 5, 6]), "en", "s1") for i in range(60)] + [(100, prose(rng, [4, 5, 6]).replace(" ", "## "), "en", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert [row["doc_id"] for row in quality.judge(docs).where("not kept").collect()] == [100]


def test_odd_documents(spark):
    docs = documents(spark)
    judged = quality.judge(docs)
    assert judged.count() == docs.count() and judged.columns[:len(docs.columns)] == docs.columns
    assert all(row["base_failed"] and not row["kept"] for row in judged.where("doc_id < 4").collect())
    assert quality.judge(documents(spark, empty=True)).collect() == []


def test_own_columns_keep_their_values(spark):
    good = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(1, good, "en", "s", -1, -2, -3), (2, "short", "en", "s", -1, -2, -3)],
                                 ["doc_id", "text", "lang", "source", "measures", "kept", "base_failed"])
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert [tuple(r) for r in kept.collect()] == [(1, good, "en", "s", -1, -2, -3)]
    assert quality.judge(docs).where("kept").count() == 1


def test_fences_change_smoothly_with_the_size_of_a_group(spark):
    """One more document must not switch a group to other fences."""
    def highest(n):
        rows = [("a", i % 5, 0.0) for i in range(400)] + [("b", 10 + i % 5, 0.0) for i in range(n)]
        measured = spark.createDataFrame(rows, "source string, s int, x double").selectExpr(
            "'en' lang", "source", "named_struct('n_words', 100L, 'word_chars', 500L, 'n_symbols', 5L * s, 'n_lines', 1L, "
            "'n_dup_lines', 0L, 'n_repeat_words', 0L, 'n_capitals', 0L) measures")
        return quality.fences(measured).where("source = 'b'").first()["fences"]["symbol_share"]["high"]

    assert abs(highest(199) - highest(201)) < 0.01
