"""Hashed TF-IDF features and their two-dimensional projection.

Documents are tokenized (single ASCII whitespace splits, empty tokens kept), counted in 100
MurmurHash3 buckets with MLlib's ``HashingTF`` and weighted with an ``IDF`` fitted over the
whole corpus (``ln((N + 1) / (df + 1))``). Vectors are not normalised. Only the 100-value
document-frequency vector and small model parameters reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.feature import IDF, PCA, HashingTF, IDFModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.text_ops import tokenize

NUM_FEATURES = 100


def hashing_tf(num_features: int = NUM_FEATURES) -> HashingTF:
    return HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features)


def hashed_counts(docs: DataFrame, key: str = "tweet_id", num_features: int = NUM_FEATURES,
                  carry: Sequence[str] = ()) -> DataFrame:
    """``(key, *carry, tf)`` with ``tf`` a sparse count vector over hash buckets."""
    return hashing_tf(num_features).transform(tokenize(docs).select(key, *carry, "words")).select(key, *carry, "tf")


def token_buckets(tokens: DataFrame, token: str = "token", num_features: int = NUM_FEATURES) -> DataFrame:
    """Adds ``bucket``: the hash bucket of each token (the hasher of the document vectors)."""
    one = tokens.withColumn("_one", F.array(F.col(token)))
    hashed = HashingTF(inputCol="_one", outputCol="_v", numFeatures=num_features).transform(one)
    return hashed.withColumn(
        "bucket", (F.array_position(vector_to_array(F.col("_v")), 1.0) - 1).cast("int")
    ).drop("_one", "_v")


@dataclass
class TfidfFit:
    """A fitted TF-IDF: per-document vectors and the corpus statistics."""

    vectors: DataFrame  # key, carried columns, tf (sparse counts), features (sparse tf-idf)
    model: IDFModel
    num_docs: int

    @property
    def idf(self) -> list[float]:
        return list(self.model.idf.toArray())

    @property
    def doc_freq(self) -> list[int]:
        return list(self.model.docFreq)


def fit_tfidf(docs: DataFrame, key: str = "tweet_id", num_features: int = NUM_FEATURES,
              carry: Sequence[str] = ()) -> TfidfFit:
    """Fit IDF over all documents and weight every document's bucket counts.

    The counts are persisted, as they are read for the fit and again for the weights; they take far less
    space than the texts' dense features.
    """
    counts = hashed_counts(docs, key, num_features, carry).persist(StorageLevel.MEMORY_AND_DISK)
    model = IDF(inputCol="tf", outputCol="features").fit(counts)
    return TfidfFit(model.transform(counts), model, int(model.numDocs))


def tfidf_with(docs: DataFrame, idf: list[float], key: str = "tweet_id") -> DataFrame:
    """``(key, features)`` dense arrays weighted by given (frozen) idf values."""
    counts = hashed_counts(docs, key, len(idf))
    weights = F.array(*[F.lit(float(x)) for x in idf])
    dense = F.zip_with(vector_to_array(F.col("tf")), weights, lambda a, b: a * b)
    return counts.select(key, dense.alias("features"))


def dense(vectors: DataFrame, key: str = "tweet_id", col: str = "features", carry: Sequence[str] = ()) -> DataFrame:
    """``(key, features ARRAY<DOUBLE>, *carry)``."""
    return vectors.select(key, vector_to_array(F.col(col)).alias("features"), *carry)


def sparse_rows(vectors: DataFrame, key: str, col: str, value_name: str, keep_zero: bool = True,
                positive_from: str | None = None) -> DataFrame:
    """Explode a vector column into ``(key, bucket, value)`` rows for the non-empty buckets.

    A bucket is kept when ``positive_from`` (another vector column, e.g. the counts) is positive
    there, so that weights that are 0 because idf is 0 are still listed.
    """
    arr = vector_to_array(F.col(col))
    if positive_from is None:
        pairs = F.filter(F.arrays_zip(F.sequence(F.lit(0), F.size(arr) - 1).alias("b"), arr.alias("v")),
                         lambda x: x["v"] != 0)
    else:
        ref = vector_to_array(F.col(positive_from))
        pairs = F.filter(
            F.arrays_zip(F.sequence(F.lit(0), F.size(arr) - 1).alias("b"), arr.alias("v"), ref.alias("r")),
            lambda x: x["r"] > 0,
        )
    return vectors.select(key, F.explode(pairs).alias("_p")).select(
        key, F.col("_p.b").cast("int").alias("bucket"), F.col("_p.v").alias(value_name)
    )


def append_feature(features: DataFrame, value: str, weight: float = 1.0, col: str = "features") -> DataFrame:
    """Append ``weight * value`` to the feature array."""
    return features.withColumn(col, F.array_append(F.col(col), F.col(value) * F.lit(float(weight))))


@dataclass
class Projection:
    mean: np.ndarray
    components: np.ndarray  # shape (2, d), rows u1, u2

    def columns(self, col: str = "features") -> list[Column]:
        cols = []
        for j in range(self.components.shape[0]):
            u = self.components[j]
            offset = float(self.mean @ u)
            w = F.array(*[F.lit(float(x)) for x in u])
            dot = F.aggregate(F.zip_with(F.col(col), w, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
            cols.append((dot - F.lit(offset)).alias(f"pc{j + 1}"))
        return cols


def fit_projection(features: DataFrame, col: str = "features", k: int = 2) -> Projection:
    """First ``k`` centred principal components, each signed so its largest-magnitude entry is positive.

    The covariance is accumulated by MLlib on the executors; only the d x d result and the mean
    reach the driver.
    """
    vec = features.select(array_to_vector(F.col(col)).alias("_v"))
    model = PCA(k=k, inputCol="_v", outputCol="_p").fit(vec)
    comps = model.pc.toArray().T.copy()  # (k, d)
    for j in range(comps.shape[0]):
        if comps[j, np.argmax(np.abs(comps[j]))] < 0:
            comps[j] = -comps[j]
    mean = np.asarray(vec.select(Summarizer.mean(F.col("_v")).alias("m")).first()["m"].toArray())
    return Projection(mean, comps)


def project(features: DataFrame, key: str = "tweet_id", col: str = "features",
            projection: Projection | None = None) -> DataFrame:
    """``(key, pc1, pc2)`` for every row."""
    proj = projection or fit_projection(features, col)
    return features.select(key, *proj.columns(col))
