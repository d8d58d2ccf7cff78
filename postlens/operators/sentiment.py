"""Rule-based compound sentiment scores (Hutto and Gilbert, 2014) as a Spark job.

Each task scores the texts of its rows one by one: the word table (lexicon valence, booster/dampener
scalar, negation flag) is sent to all tasks once its size has been checked, and only lexicon words are
weighed. So scoring needs no shuffle and no row per token. Of a word table too large to send, a join
gives each text the words that occur in it.

The rules, per token i of a post:

* booster/dampener words and the ``kind`` of ``kind of`` score 0; words outside the lexicon score 0;
* an all-capital lexicon word in mixed-case text gains ``CAPS_INCREMENT`` in magnitude;
* each of the three preceding tokens that is not itself a lexicon word may modify the valence:
  a booster/dampener adds its scalar (signed like the valence, scaled 1, 0.95, 0.9 by distance);
  a negation (or a word containing ``n't``) multiplies by ``NEGATION_SCALAR``; ``never so`` /
  ``never this`` amplify instead; at distance three, idioms may override the valence, and a phrase
  such as ``kind of`` before the word lowers it;
* ``least`` before a word negates it unless preceded by ``at`` or ``very``;
* words before the first ``but`` weigh 0.5, words after it 1.5;
* the sum s is widened by exclamation and question marks, and
  ``score = round(s / sqrt(s^2 + 15), 4)``. NULL text scores 0.0.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import WS
from postlens.session import ship_package
from postlens.sources.wordlists import MAX_LITERAL_ENTRIES

# Constants of the published rule set.
CAPS_INCREMENT = 0.733
NEGATION_SCALAR = -0.74
NEVER_SO_NEAR = 1.5
NEVER_SO_FAR = 1.25
BUT_BEFORE = 0.5
BUT_AFTER = 1.5
EXCLAMATION_STEP = 0.292
EXCLAMATION_MAX = 4
QUESTION_STEP = 0.18
QUESTION_MANY = 0.96
NORMALIZE_ALPHA = 15.0
DISTANCE_SCALE = (1.0, 0.95, 0.9)
# Idioms whose valence replaces that of their last word, as published with the rule set.
SPECIAL_IDIOMS = {
    "the shit": 3.0,
    "the bomb": 3.0,
    "bad ass": 1.5,
    "yeah right": -2.0,
    "cut the mustard": 2.0,
    "kiss of death": -1.5,
    "hand to mouth": -2.0,
}

# Phrases of two words that lower the valence of what follows them, and by how much.
DAMPENING_PHRASES = ("just enough", "kind of", "sort of")
PHRASE_DECREMENT = 0.293

_PUNCT = "".join(f"\\x{{{ord(c):X}}}" for c in string.punctuation)
_EDGE_PUNCT = f"^[{_PUNCT}]+|[{_PUNCT}]+$"


def sentiment_tokens(text: Column) -> Column:
    """Whitespace tokens with edge punctuation stripped (unless under three characters would
    remain), one-character tokens dropped."""
    parts = F.filter(F.split(text, f"[{WS}]+"), lambda t: t != "")
    pairs = F.transform(parts, lambda t: F.struct(t.alias("o"), F.regexp_replace(t, _EDGE_PUNCT, "").alias("s")))
    stripped = F.transform(pairs, lambda x: F.when(F.char_length(x["s"]) <= 2, x["o"]).otherwise(x["s"]))
    return F.filter(stripped, lambda t: F.char_length(t) > 1)


def _count_char(text: Column, ch: str) -> Column:
    return F.char_length(text) - F.char_length(F.replace(text, F.lit(ch), F.lit("")))


def punctuation_emphasis(text: Column) -> Column:
    ep = F.least(_count_char(text, "!"), F.lit(EXCLAMATION_MAX))
    qm = _count_char(text, "?")
    q_amp = F.when(qm > 1, F.when(qm <= 3, qm * QUESTION_STEP).otherwise(QUESTION_MANY)).otherwise(0.0)
    return F.coalesce(ep * EXCLAMATION_STEP + q_amp, F.lit(0.0))


def word_table(lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """One row per known word: lexicon valence, booster/dampener scalar, negation flag."""
    lex = lexicon.select(F.col("token").alias("word"), F.col("valence").cast("double"))
    mods = modifiers.select(
        "word",
        F.when(F.col("role").isin("booster", "dampener"), F.col("scalar").cast("double")).alias("boost"),
        (F.col("role") == "negation").alias("negation"),
    )
    return lex.join(mods, "word", "full_outer").select(
        "word", "valence", "boost", F.coalesce("negation", F.lit(False)).alias("negation")
    )


class Token(NamedTuple):
    """A token in lower case, and what the word table and its capitals say about it."""

    word: str
    valence: float | None
    boost: float | None
    negates: bool
    upper: bool


class Tokens(dict):
    """The token that each part of a text between white space stands for; None for those that are dropped."""

    def __init__(self, words: Iterable, remembered: int = 200_000):
        self.words = {word: (valence, boost, negation) for word, valence, boost, negation in words}
        self.remembered = remembered

    def __missing__(self, part: str) -> Token | None:
        stripped = part.strip(string.punctuation)
        token = part if len(stripped) <= 2 else stripped
        word = token.lower()
        valence, boost, negation = self.words.get(word, (None, None, False))
        if len(self) >= self.remembered:
            self.clear()
        self[part] = None if len(token) < 2 else Token(
            word, valence, boost, negation or "n't" in word, token.upper() == token and word != token)
        return self[part]


_SO_THIS = ("so", "this")


def _boosted(v: float, before: Token, mixed_case: bool, distance: int) -> float:
    """``v`` after a booster/dampener at ``distance`` before it, whose scalar is signed like the valence."""
    if before.boost is None:
        return v
    scalar = -before.boost if v < 0 else before.boost
    if before.upper and mixed_case:
        scalar += CAPS_INCREMENT if v > 0 else -CAPS_INCREMENT
    return v + scalar * DISTANCE_SCALE[distance - 1]


def _negated(v: float, distance: int, p1: Token, p2: Token | None, p3: Token | None) -> float:
    if distance == 2 and p2.word == "never" and p1.word in _SO_THIS:
        return v * NEVER_SO_NEAR
    if distance == 3 and (p3.word == "never" and p2.word in _SO_THIS or p1.word in _SO_THIS):
        return v * NEVER_SO_FAR
    return v * NEGATION_SCALAR if (p1, p2, p3)[distance - 1].negates else v


def _in_phrase(v: float, words: list[str], i: int) -> float:
    """``v`` of word ``i``, which three words precede, after idioms and dampening phrases around it."""
    for first, last in ((i, i + 3), (i, i + 2), (i - 1, i + 1), (i - 2, i + 1), (i - 2, i), (i - 3, i), (i - 3, i - 1)):
        idiom = SPECIAL_IDIOMS.get(" ".join(words[first:last])) if last <= len(words) else None
        if idiom is not None:
            v = idiom
            break
    dampened = {" ".join(words[i - 2:i]), " ".join(words[i - 3:i - 1])} & set(DAMPENING_PHRASES)
    return v - PHRASE_DECREMENT if dampened else v


def valence_sum(tokens: list[Token]) -> float:
    """The valences of a text's tokens after all rules, added up."""
    scored = [i for i, t in enumerate(tokens) if t.valence is not None and t.boost is None]
    if not scored:
        return 0.0
    words = [t.word for t in tokens]
    mixed_case = 0 < sum(t.upper for t in tokens) < len(tokens)
    but = words.index("but") if "but" in words else None
    total = 0.0
    for i in scored:
        if words[i:i + 2] == ["kind", "of"]:
            continue
        v = tokens[i].valence
        if tokens[i].upper and mixed_case:
            v += CAPS_INCREMENT if v > 0 else -CAPS_INCREMENT
        p1, p2, p3 = (tokens[i - d] if i >= d else None for d in (1, 2, 3))
        for distance, before in enumerate((p1, p2, p3), 1):
            if before is not None and before.valence is None:
                v = _negated(_boosted(v, before, mixed_case, distance), distance, p1, p2, p3)
                if distance == 3:
                    v = _in_phrase(v, words, i)
        if p1 and p1.valence is None and p1.word == "least" and not (p2 and p2.word in ("at", "very")):
            v *= NEGATION_SCALAR
        total += v * (1.0 if but is None or i == but else BUT_BEFORE if i < but else BUT_AFTER)
    return total


def _sum_of(text: str | None, tokens: Tokens) -> float:
    return valence_sum([t for t in map(tokens.__getitem__, text.split()) if t]) if text else 0.0


def _with_valence_sums(df: DataFrame, text: str, words: DataFrame, limit: int) -> DataFrame:
    """``df`` with ``_s``, the sum of the valences in ``text``.

    The sums are marked as not deterministic, so that a filter on scores doesn't prepare and score all texts again.
    """
    few = words.limit(limit + 1).collect()
    if len(few) <= limit:
        sent = df.sparkSession.sparkContext.broadcast([tuple(row) for row in few])

        @F.pandas_udf("double")
        def sums(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            tokens = Tokens(sent.value)
            for texts in batches:
                yield pd.Series([_sum_of(t, tokens) for t in texts], dtype="float64")

        return df.withColumn("_s", sums.asNondeterministic()(F.col(text)))

    @F.pandas_udf("double")
    def sums_of(texts: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([0.0 if found is None else _sum_of(t, Tokens(tuple(w.values()) for w in found))
                          for t, found in zip(texts, known)], dtype="float64")

    texts = df.select(F.col(text).alias("_text")).distinct()
    tokens = texts.select("_text", F.explode(sentiment_tokens(F.col("_text"))).alias("_t"))
    known = (tokens.select("_text", F.lower("_t").alias("word")).distinct().join(words, "word")
             .groupBy("_text").agg(F.collect_list(F.struct(*words.columns)).alias("_known")))
    return df.join(known, F.col(text) == F.col("_text"), "left").withColumn(
        "_s", sums_of.asNondeterministic()(F.col(text), F.col("_known")))


def score_sentiment(
    df: DataFrame,
    key: str,
    text: str,
    lexicon: DataFrame,
    modifiers: DataFrame,
    out: str = "score",
    carry: list[str] | tuple[str, ...] = (),
    limit: int = MAX_LITERAL_ENTRIES,
) -> DataFrame:
    """``(key, *carry, out)``: the compound score of ``text`` for every row of ``df`` (NULL text scores 0.0).

    ``carry`` columns ride along, which saves joining the scores back. A word table of up to ``limit``
    words is sent to all tasks.
    """
    ship_package(df.sparkSession)
    texts = df.select(F.col(key), *[F.col(c) for c in carry if c != key], F.col(text).alias("_scored"))
    summed = _with_valence_sums(texts, "_scored", word_table(lexicon, modifiers), limit)
    total, amp = F.col("_s"), punctuation_emphasis(F.col("_scored"))
    widened = F.when(total > 0, total + amp).when(total < 0, total - amp).otherwise(total)
    compound = widened / F.sqrt(widened * widened + NORMALIZE_ALPHA)
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), compound))
    return summed.select(key, *carry, F.round(clamped, 4).alias(out))
