"""Toxicity scores from a counterfactually regularised classifier.

The classifier is a logistic regression on the words of a text and on their first letters (which
catch inflected forms). Labelled data often tie the mere mention of a group to toxicity. To undo
that, each labelled text that names a group is rewritten twice, once with the group's name swapped
for another one and once without it, and the fit penalises every change of the score between a text
and its rewritten forms. Neutral mentions then carry next to no weight.

The fit uses a bounded sample of labelled rows; scoring reads every text as a whole.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import add_columns, hashed_sample
from postlens.session import fresh_output_dir
from postlens.sources.store import write_and_read

WORD = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = (4, 5, 6)

#: Names of groups that may stand for each other in a sentence.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("women", "men"),
    ("woman", "man"),
    ("black", "white", "asian", "latino", "arab"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "blind", "deaf"),
)


def text_features(text: str) -> set[str]:
    """The distinct lower-cased words of ``text`` and the stems (first 4, 5 and 6 letters) of longer ones."""
    words = set(WORD.findall(text.lower()))
    found = set(words)
    for n in STEM_LENGTHS:
        found.update([word[:n] + "-" for word in words if len(word) > n])
    return found


def counterfactuals(text: str, identity_terms=IDENTITY_TERMS) -> list[str]:
    """``text`` with every identity term swapped for the next of its kind, and without the terms.

    A text that names no group has no counterfactuals.
    """
    swaps = {term: kind[(i + 1) % len(kind)] for kind in identity_terms for i, term in enumerate(kind)}
    if swaps.keys().isdisjoint(WORD.findall(text.lower())):
        return []
    return [
        WORD.sub(lambda m: swaps.get(m[0].lower(), m[0]), text),
        WORD.sub(lambda m: "" if m[0].lower() in swaps else m[0], text),
    ]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of features; a score is the logistic function of their sum and the bias."""

    bias: float
    weights: dict[str, float] = field(default_factory=dict)

    def score(self, text: str) -> float:
        total = self.bias + sum(self.weights[f] for f in text_features(text) & self.weights.keys())
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def fit_weights(x: np.ndarray, y: np.ndarray, changes: np.ndarray, pairing: float, ridge: float,
                steps: int = 25) -> np.ndarray:
    """Newton's method for the logistic loss plus ``pairing`` * (change of the logit)^2 / 2 for each
    counterfactual plus a ridge; the last column of ``x`` is the unpenalised constant."""
    penalty = pairing * changes.T @ changes + ridge * np.diag([1.0] * (x.shape[1] - 1) + [1e-6])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - y) + penalty @ w
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty
        step = np.linalg.solve(hessian, gradient)
        w -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          identity_terms=IDENTITY_TERMS, max_rows: int = 10_000, max_features: int = 400, min_rows: int = 4,
          pairing: float = 10.0, ridge: float = 0.03) -> ToxicityModel:
    """Fit a model on the texts of ``docs`` that ``labels`` marks with 0 or 1.

    About ``max_rows`` labelled rows are used, chosen by a hash of their key. Rows without a key
    or label are ignored; a key that is labelled twice counts as toxic if either label says so, and one
    that several texts share stands for the first of them in alphabetical order.
    Features are the ``max_features`` that differ most between the classes, each in ``min_rows``
    texts or more, and all identity terms. Without rows of both classes every score is the smoothed
    share of toxic rows.
    """
    spark = docs.sparkSession
    marked = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
    chosen = hashed_sample(marked.groupBy(key).agg(F.max(F.col(label).cast("int")).alias("_toxic")), key, max_rows)

    def describe(batch: pa.RecordBatch) -> list[pa.Array]:
        present, changed = [], []
        for value in batch.column(text).to_pylist():
            own = text_features(value or "")
            others = [text_features(x) for x in counterfactuals(value or "", identity_terms)]
            present.append(sorted(own))
            changed.append([[sorted(x - own), sorted(own - x)] for x in others])
        return [pa.array(present, pa.list_(pa.string())),
                pa.array(changed, pa.list_(pa.list_(pa.list_(pa.string()))))]

    # The sample has about max_rows rows, whatever the size of the corpus.
    texts = docs.select(key, text).join(F.broadcast(chosen), key).groupBy(key, "_toxic").agg(F.min(text).alias(text))
    sample = add_columns(texts, describe,
                         "_present array<string>, _changed array<array<array<string>>>")
    sample = write_and_read(spark, sample.select("_toxic", "_present", "_changed"),
                            fresh_output_dir(spark, "toxicity-sample"))
    rows, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("_toxic"), F.lit(0))).first()
    if not 0 < toxic < rows:
        share = (toxic + 0.5) / (rows + 1)
        return ToxicityModel(float(np.log(share / (1 - share))))

    in_toxic, in_clean = F.col("k") / toxic, (F.col("n") - F.col("k")) / (rows - toxic)
    overall = F.col("n") / rows
    contrast = F.abs(in_toxic - in_clean) / F.sqrt(overall * (1 - overall) + 1 / rows)
    counted = (sample.select("_toxic", F.explode("_present").alias("feature"))
               .groupBy("feature").agg(F.count("*").alias("n"), F.sum("_toxic").alias("k"))
               .where(F.col("n") >= min_rows))
    best = [r["feature"] for r in counted.orderBy(contrast.desc(), "feature").limit(max_features).collect()]
    vocabulary = sorted({*best, *(term for kind in identity_terms for term in kind)})
    place = {f: i for i, f in enumerate(vocabulary)}

    known = F.array(*[F.lit(f) for f in vocabulary])
    kept = sample.select("_toxic", F.array_intersect("_present", known).alias("present"), F.transform(
        "_changed", lambda two: F.transform(two, lambda fs: F.array_intersect(fs, known))).alias("changed")).collect()
    x = np.zeros((len(kept), len(vocabulary) + 1))
    x[:, -1] = 1
    changes = []
    for i, row in enumerate(kept):
        x[i, [place[f] for f in row["present"]]] = 1
        for added, removed in row["changed"]:
            change = np.zeros(x.shape[1])
            change[[place[f] for f in added]] = 1
            change[[place[f] for f in removed]] = -1
            changes.append(change)
    y = np.array([row["_toxic"] for row in kept], float)
    w = fit_weights(x, y, np.array(changes).reshape(-1, x.shape[1]), pairing, ridge)
    return ToxicityModel(float(w[-1]), {f: float(w[i]) for f, i in place.items() if abs(w[i]) > 1e-9})


def score_texts(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with ``out``, the toxicity of each whole text between 0 and 1; null counts as empty."""

    def score(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([model.score(value or "") for value in batch.column(text).to_pylist()], pa.float64())]

    return add_columns(docs, score, f"`{out}` double")
