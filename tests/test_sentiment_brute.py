"""Spark sentiment scores against a direct Python reading of the same rules, on real posts."""

import math
import string

import pytest

from postlens.operators.sentiment import score_sentiment
from postlens.plans.common import sentiment_inputs
from postlens.sources.tables import current_tweets_table

IDIOMS = {"the shit": 3.0, "the bomb": 3.0, "bad ass": 1.5, "yeah right": -2.0, "cut the mustard": 2.0,
          "kiss of death": -1.5, "hand to mouth": -2.0}


def _tokens(text):
    out = []
    for w in text.split():
        s = w.strip(string.punctuation)
        out.append(w if len(s) <= 2 else s)
    return [w for w in out if len(w) > 1]


def _score(text, lex, boost, neg):
    if not text:
        return 0.0
    words = _tokens(text)
    low = [w.lower() for w in words]
    ups = [w.isupper() for w in words]
    n_up = sum(ups)
    cap = 0 < n_up < len(words)

    def negated(w):
        return w in neg or "n't" in w

    vals = []
    for i, w in enumerate(low):
        if w in boost or (w == "kind" and i + 1 < len(low) and low[i + 1] == "of") or w not in lex:
            vals.append(0.0)
            continue
        v = lex[w]
        if ups[i] and cap:
            v = v + 0.733 if v > 0 else v - 0.733
        for k in range(3):
            j = i - k - 1
            if j >= 0 and low[j] not in lex:
                s = 0.0
                if low[j] in boost:
                    s = boost[low[j]] * (-1 if v < 0 else 1)
                    if ups[j] and cap:
                        s = s + 0.733 if v > 0 else s - 0.733
                    s *= (1.0, 0.95, 0.9)[k]
                v = v + s
                if k == 0 and negated(low[i - 1]):
                    v *= -0.74
                elif k == 1:
                    if low[i - 2] == "never" and low[i - 1] in ("so", "this"):
                        v *= 1.5
                    elif negated(low[i - 2]):
                        v *= -0.74
                elif k == 2:
                    if (low[i - 3] == "never" and low[i - 2] in ("so", "this")) or low[i - 1] in ("so", "this"):
                        v *= 1.25
                    elif negated(low[i - 3]):
                        v *= -0.74
                    seqs = [f"{low[i-1]} {low[i]}", f"{low[i-2]} {low[i-1]} {low[i]}", f"{low[i-2]} {low[i-1]}",
                            f"{low[i-3]} {low[i-2]} {low[i-1]}", f"{low[i-3]} {low[i-2]}"]
                    for q in seqs:
                        if q in IDIOMS:
                            v = IDIOMS[q]
                            break
                    if len(low) - 1 > i and f"{low[i]} {low[i+1]}" in IDIOMS:
                        v = IDIOMS[f"{low[i]} {low[i+1]}"]
                    if len(low) - 1 > i + 1 and f"{low[i]} {low[i+1]} {low[i+2]}" in IDIOMS:
                        v = IDIOMS[f"{low[i]} {low[i+1]} {low[i+2]}"]
                    if {f"{low[i-3]} {low[i-2]}", f"{low[i-2]} {low[i-1]}"} & {"just enough", "kind of", "sort of"}:
                        v -= 0.293
        if i > 1 and low[i - 1] not in lex and low[i - 1] == "least":
            if low[i - 2] not in ("at", "very"):
                v *= -0.74
        elif i > 0 and low[i - 1] not in lex and low[i - 1] == "least":
            v *= -0.74
        vals.append(v)
    if "but" in low:
        b = low.index("but")
        vals = [v * 0.5 if k < b else v * 1.5 if k > b else v for k, v in enumerate(vals)]
    s = sum(vals)
    ep = min(text.count("!"), 4) * 0.292
    qm = text.count("?")
    amp = ep + ((qm * 0.18 if qm <= 3 else 0.96) if qm > 1 else 0.0)
    if s > 0:
        s += amp
    elif s < 0:
        s -= amp
    return round(max(-1.0, min(1.0, s / math.sqrt(s * s + 15))), 4)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_raw_scores_match_direct_rules(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    lexicon, modifiers = sentiment_inputs(spark, sf001)
    lex = {r.token: r.valence for r in lexicon.collect()}
    boost = {r.word: r.scalar for r in modifiers.collect() if r.role in ("booster", "dampener")}
    neg = {r.word for r in modifiers.collect() if r.role == "negation"}
    cur = current_tweets_table(spark, sf001, ["tweet"])
    got = {r.tweet_id: r.score for r in score_sentiment(cur, "tweet_id", "tweet", lexicon, modifiers).collect()}
    texts = {r.tweet_id: r.tweet for r in cur.collect()}
    mismatched = [(t, texts[t], got[t], _score(texts[t], lex, boost, neg))
                  for t in texts if abs(got[t] - _score(texts[t], lex, boost, neg)) > 1e-4]
    assert not mismatched[:5]
