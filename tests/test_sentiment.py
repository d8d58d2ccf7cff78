import pytest

from postlens.operators.sentiment import score_sentiment

# Toy lexicon and modifiers; expected compound scores derived by hand from the rules.
CASES = [
    (None, 0.0), ("", 0.0), ("table", 0.0), ("good", 0.4588), ("bad", -0.5423), ("good good", 0.7184),
    ("not good", -0.357), ("very good", 0.5095), ("good but bad", -0.5789), ("GOOD day", 0.5766),
    ("good!!", 0.555), ("kind of good", 0.4588), ("never so good", 0.6124), ("at least good", 0.4588),
    ("it is kind of good", 0.4033), ("least good", -0.357), ("isn't good", -0.357), ("good??", 0.5204),
]


@pytest.fixture(scope="module")
def toy_words(spark):
    lex = spark.createDataFrame([("good", 2.0), ("bad", -2.5)], "token string, valence double")
    mods = spark.createDataFrame([("very", "booster", 0.293), ("not", "negation", -0.74)],
                                 "word string, role string, scalar double")
    return lex, mods


def test_rule_cases(spark, toy_words):
    lex, mods = toy_words
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "id long, text string")
    got = {r.id: r.score for r in score_sentiment(df, "id", "text", lex, mods).collect()}
    assert [got[i] for i in range(len(CASES))] == [c[1] for c in CASES]


def test_scoring_shuffles_nothing_and_makes_no_row_per_token(spark, toy_words):
    df = spark.range(3).selectExpr("id", "'not good' AS text")
    plan = score_sentiment(df, "id", "text", *toy_words)._jdf.queryExecution().executedPlan().toString()
    assert not any(step in plan for step in ("Exchange", "Generate", "Window"))


def test_a_large_word_table_gives_the_same_scores(spark, toy_words):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "id long, text string")
    got = {r.id: r.score for r in score_sentiment(df, "id", "text", *toy_words, limit=1).collect()}
    assert [got[i] for i in range(len(CASES))] == [c[1] for c in CASES]


def test_a_filter_on_the_score_does_not_score_again(spark, toy_words):
    df = spark.range(3).selectExpr("id", "'not good' AS text")
    positive = score_sentiment(df, "id", "text", *toy_words).where("score > 0")
    assert positive._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
