"""Building blocks shared by the jobs: current posts, cleaned text, documents and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.dates import to_day
from postlens.operators.sentiment import score_sentiment
from postlens.operators.text_ops import Cleaner, prepare_documents, tokenize
from postlens.sources.tables import current_tweets_table, read_tweets
from postlens.sources.wordlists import read_contractions, read_lexicon, read_modifiers, validate_lexicon


def cleaner(spark: SparkSession, data_dir: str) -> Cleaner:
    return Cleaner(read_contractions(spark, data_dir))


def current_posts(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Current rows (latest delivery per post) with the given columns."""
    return current_tweets_table(spark, data_dir, columns)


def cleaned_current(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current rows with ``tweet_clean``."""
    cols = list(dict.fromkeys([*(columns or []), "tweet"]))
    cur = current_posts(spark, data_dir, cols)
    return cleaner(spark, data_dir).clean(cur, "tweet_id")


def cleaned_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered row with ``tweet_clean`` and ``day``."""
    rows = read_tweets(spark, data_dir).select("tweet_id", "ingested_at", "date", "tweet")
    out = cleaner(spark, data_dir).clean(rows, "tweet_id")
    return out.withColumn("day", to_day(F.col("date")))


def documents(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """One clustering document per current post: ``(tweet_id, doc, *columns)``."""
    return prepare_documents(cleaned_current(spark, data_dir, columns), carry=columns)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(tweet_id, doc, score)``: the clustering documents with the sentiment of the same cleaned text."""
    lexicon, modifiers = sentiment_inputs(spark, data_dir)
    scored = score_sentiment(cleaned_current(spark, data_dir), "tweet_id", "tweet_clean", lexicon, modifiers,
                             carry=["tweet_clean"])
    return prepare_documents(scored, carry=["score"])


def tokenized_documents(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return tokenize(documents(spark, data_dir, columns))


def sentiment_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Validated lexicon and the modifier words."""
    lexicon, _ = validate_lexicon(read_lexicon(spark, data_dir))
    return lexicon, read_modifiers(spark, data_dir)


def scored_current(spark: SparkSession, data_dir: str, columns: list[str] | None = None,
                   text: str = "tweet_clean") -> DataFrame:
    """Current rows with the sentiment ``score`` of their cleaned text (NULL text scores 0.0)."""
    cols = list(columns or [])
    cur = cleaned_current(spark, data_dir, cols)
    lexicon, modifiers = sentiment_inputs(spark, data_dir)
    return score_sentiment(cur, "tweet_id", text, lexicon, modifiers, carry=cols)
