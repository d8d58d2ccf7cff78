"""Reading the input tables and choosing one row per post.

The collector may deliver a post several times: exact copies, and later re-deliveries with a
later ``ingested_at`` and higher counts. Most jobs work on the *current* row of each post (its
latest delivery); streaming-style counts use the *first* delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TWEET_COLUMNS = [
    "tweet_id", "account", "created_at", "date", "tweet", "lang",
    "retweet_of", "retweets", "likes", "ingested_at",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweets")


def _one_per_post(df: DataFrame, key: str, order_col: str, latest: bool) -> DataFrame:
    # row_number() = 1 lets Spark put a partial per-key limit before the shuffle,
    # so each task ships at most one row per post it saw.
    order = F.col(order_col).desc() if latest else F.col(order_col).asc()
    w = Window.partitionBy(key).orderBy(order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_rows(tweets: DataFrame, key: str = "tweet_id", version: str = "ingested_at") -> DataFrame:
    """The latest delivery of each post. Deliveries with equal key and version are identical copies."""
    return _one_per_post(tweets, key, version, latest=True)


def first_deliveries(tweets: DataFrame, key: str = "tweet_id", version: str = "ingested_at") -> DataFrame:
    """The earliest delivery of each post."""
    return _one_per_post(tweets, key, version, latest=False)


def current_tweets_table(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current rows of the ``tweets`` table, pruned to ``columns`` (plus the key) before the shuffle."""
    tweets = read_tweets(spark, data_dir)
    if columns is not None:
        keep = list(dict.fromkeys(["tweet_id", "ingested_at", *columns]))
        tweets = tweets.select(*keep)
    return current_rows(tweets)


def utc_day(col: str = "created_at"):
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(F.col(col)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def read_posts_csv(spark: SparkSession, path: str, schema=None, infer: bool = False) -> DataFrame:
    """Read post files in CSV with a header.

    Quoted fields may hold line breaks and doubled quotes, and outer spaces are kept (trimming
    would change lengths and tokens). Without ``schema`` every column is a string unless
    ``infer`` is set. Multi-line records cannot be split inside a file, so large inputs are best
    converted to Parquet once.
    """
    reader = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    return reader.csv(path)


def write_posts_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a post table as CSV with a header that :func:`read_posts_csv` reads back unchanged,
    except that empty strings come back as NULL (CSV has one empty field for both)."""
    (df.write.mode(mode).option("header", True).option("escape", '"').option("quoteAll", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
