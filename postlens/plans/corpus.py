"""The clustering corpus: documents of the current posts with their TF-IDF features.

Features are persisted once per corpus because every clustering method, the projection and
the reports read them several times.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from postlens.operators.features import (
    Projection, TfidfFit, append_feature, dense, fit_projection, fit_tfidf, project,
)
from postlens.operators.text_ops import drop_empty
from postlens.plans.common import documents, scored_documents


class Corpus:
    """Documents (``tweet_id, doc``), TF-IDF fit, dense features and projection of one data folder.

    ``with_scores`` also scores the sentiment of each text while it is at hand.
    """

    def __init__(self, spark: SparkSession, data_dir: str, non_empty: bool = False, with_scores: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.non_empty = non_empty
        self.with_scores = with_scores

    @cached_property
    def docs(self) -> DataFrame:
        docs = (scored_documents if self.with_scores else documents)(self.spark, self.data_dir)
        return drop_empty(docs) if self.non_empty else docs

    @cached_property
    def tfidf(self) -> TfidfFit:
        return fit_tfidf(self.docs, carry=["score"] if self.with_scores else [])

    @cached_property
    def features(self) -> DataFrame:
        """``(tweet_id, features ARRAY<DOUBLE>)``, persisted."""
        return dense(self.tfidf.vectors).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def projection(self) -> Projection:
        return fit_projection(self.features)

    def projected(self) -> DataFrame:
        return project(self.features, projection=self.projection)

    @property
    def scores(self) -> DataFrame:
        """``(tweet_id, score)`` of a corpus with scores."""
        return self.tfidf.vectors.select("tweet_id", "score")

    def sentiment_features(self, weight: float = 1.0) -> DataFrame:
        """``(tweet_id, features, score)`` of a corpus with scores: the score is also appended to the features."""
        return append_feature(dense(self.tfidf.vectors, carry=["score"]), "score", weight)

    def with_projection(self, labels: DataFrame) -> DataFrame:
        """``(tweet_id, pc1, pc2, <label columns>)``."""
        return self.projected().join(labels, "tweet_id")
