from pyspark.sql import functions as F

from postlens.functions import text as T
from postlens.functions.dates import to_day
from postlens.operators.text_ops import token_counts, tokenize

# Made-up post texts (not real posts) and their expected output after the seven cleaning steps,
# with an empty contraction table.
CLEAN_CASES = [
    ("BREAKING: Storm hits https://t.co/Ab1 now!", "breaking storm hits  now"),
    ("<b>Hi</b> @CNN #News", "hi cnn news"),
    ("café 中文 😀", "caf  "),
    ("a b", "ab"),
    ("Q&amp;A at 9:30", "qampa at 930"),
    ('<a href="http://x.y">link</a> end', "a href end"),
    ("snake_case well-known", "snakecase wellknown"),
    ("http://x kept", "kept"),
    ("http httpd", "http "),
    ("1 < 2 and 3 > 2", "1  2"),
    ("<a\nb>x", "a\nbx"),
    ("<a\rb>x", "x"),
    ("https://t.co/x", ""),
    (None, None),
]


def _apply(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("s"))).collect()]


def test_clean_cases(spark):
    got = _apply(spark, [c[0] for c in CLEAN_CASES], lambda c: T.clean_text(c, {}))
    assert got == [c[1] for c in CLEAN_CASES]


def test_contractions_straight_and_curly(spark):
    pairs = {"isn't": "is not", "can't": "cannot"}
    got = _apply(spark, ["It isn't", "It isn’t", "isn'tx", "'cause", "CAN'T stop", None],
                 lambda c: T.clean_text(c, pairs))
    assert got == ["it is not", "it is not", "isntx", "cause", "cannot stop", None]


def test_single_steps(spark):
    s = ["é_ß中!"]
    assert _apply(spark, s, T.strip_decomposable) == ["_ß中!"]
    assert _apply(spark, s, T.strip_special) == [""]
    assert _apply(spark, s, T.strip_punctuation) == ["é_ß中"]
    assert _apply(spark, ["see http://a.b/c and HTTP://x http"], T.strip_urls) == ["see  and HTTP://x http"]


def test_decomposable_class_matches_python(spark):
    import unicodedata
    sample = [chr(c) for c in range(0x80, 0x3100)] + ["😀", "ﬁ", "½", "\u2028"]
    expected = ["".join(ch for ch in s if ch in unicodedata.normalize("NFKD", ch)) for s in sample]
    assert _apply(spark, sample, T.strip_decomposable) == expected


def test_to_day(spark):
    values = ["2020-01-05 10:00:00", "2020-01-05", "2020-01-05T23:59:59Z", "2020-01-05 10:00:00 +0000",
              " 2020-01-05 ", "05/01/2020", "N/A", "", None, "2019-02-30", "2020-1-05", "2020-01-05x"]
    got = _apply(spark, values, to_day)
    d = __import__("datetime").date(2020, 1, 5)
    assert got == [d, d, d, d, d, None, None, None, None, None, None, None]


def test_tokenize_keeps_inner_empties(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(["", "a  b", " a", "a ", "  "])], "tweet_id int, doc string")
    got = [r.words for r in tokenize(df).orderBy("tweet_id").collect()]
    assert got == [[""], ["a", "", "b"], ["", "a"], ["a"], []]


def test_clean_text_joins_what_stays_of_long_texts(spark):
    # Made-up texts of which cleaning leaves nothing, all, or every second character.
    texts = [None, "", "!?…", "plain words 123", "a-" * 50_000]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = {r.id: r.c for r in df.select("id", T.clean_text("text", {}).alias("c")).collect()}
    assert [got[i] for i in range(5)] == [None, "", "", "plain words 123", "a" * 50_000]


def test_only_whole_word_pieces_are_expanded(spark):
    pairs = {"gonna": "going to", "it's": "it is", "&": "and"}
    texts = ["  it’s gonna, 'gonna'  be ", "a&b & c", "it's-gonna it's's", "", "gonnabe", None, "x\nit's\tgonna"]
    want = ["  it is going to, 'going to'  be ", "a&b & c", "it is-going to it's's", "", "gonnabe", None, "x\nit is\tgoing to"]
    many = pairs | {f"form{i}": "x" for i in range(60)}
    assert _apply(spark, texts, lambda c: T.expand_contractions(c, pairs)) == want
    assert _apply(spark, texts, lambda c: T.expand_contractions(c, many)) == want


def test_links_end_at_any_white_space(spark):
    texts = ["http http://a.b/c~é d", "xhttpé y", "http", "https://a\nb"]
    assert _apply(spark, texts, T.strip_urls) == ["http  d", "x y", "http", "\nb"]


def test_tokens_are_counted_without_a_row_for_each_row_and_token(spark):
    docs = spark.createDataFrame([(1, ["a", "b", "a"]), (2, ["a", ""]), (3, []), (4, None)], "id int, words array<string>")
    counts = token_counts(docs, "words")
    assert {tuple(r) for r in counts.collect()} == {("a", 2, 3), ("b", 1, 1), ("", 1, 1)}
    assert "id" not in counts._jdf.queryExecution().optimizedPlan().toString().split("Aggregate")[1].split("\n")[0]
