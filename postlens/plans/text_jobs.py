"""Jobs that clean post text and build the clustering documents.

Each job reads the tables in ``data_dir`` and returns a DataFrame; jobs that store a table write
it under the session's output folder (see :mod:`postlens.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import text as T
from postlens.functions.dates import to_day
from postlens.operators.text_ops import drop_empty, tokenize
from postlens.plans.common import cleaned_all_rows, cleaner, current_posts, documents
from postlens.session import fresh_output_dir
from postlens.sources.store import write_and_read


def clean_tweets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every delivered post with its cleaned text and day, stored as a table and read back."""
    cleaned = cleaned_all_rows(spark, data_dir).select("tweet_id", "ingested_at", "day", "tweet", "tweet_clean")
    return write_and_read(spark, cleaned, out_dir or fresh_output_dir(spark, "clean_tweets"))


def prepare_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per current post: lower-cased cleaned text, '' where the text is missing."""
    return documents(spark, data_dir)


def drop_empty_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are not exactly empty (whitespace-only documents stay)."""
    return drop_empty(documents(spark, data_dir))


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, split at single ASCII whitespace characters."""
    return tokenize(documents(spark, data_dir)).select("tweet_id", "words")


def _raw_step(spark: SparkSession, data_dir: str, fn) -> DataFrame:
    cur = current_posts(spark, data_dir, ["tweet"])
    return cur.select("tweet_id", "tweet", fn(F.col("tweet")).alias("text"))


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts with links removed."""
    return _raw_step(spark, data_dir, T.strip_urls)


def strip_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts with HTML-like tags removed."""
    return _raw_step(spark, data_dir, T.strip_html)


def strip_decomposable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts without the characters that compatibility decomposition would change."""
    return _raw_step(spark, data_dir, T.strip_decomposable)


def strip_special(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts keeping only ASCII letters, digits and whitespace."""
    return _raw_step(spark, data_dir, T.strip_special)


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts keeping only Unicode word characters and whitespace."""
    return _raw_step(spark, data_dir, T.strip_punctuation)


def expand_contractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts, lower-cased, with contracted forms expanded from the contraction table."""
    cur = current_posts(spark, data_dir, ["tweet"])
    return cleaner(spark, data_dir).expand(cur, "tweet_id", "tweet", "text").select("tweet_id", "tweet", "text")


def day_of_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar day read from each current post's date text (NULL when unreadable)."""
    cur = current_posts(spark, data_dir, ["date"])
    return cur.select("tweet_id", "date", to_day(F.col("date")).alias("day"))
