"""Sentiment jobs: per-post scores, daily trends, distributions and the words behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.dates import to_day
from postlens.operators.sentiment import score_sentiment, sentiment_tokens
from postlens.operators.text_ops import token_counts
from postlens.plans.common import cleaned_current, cleaner, scored_current, sentiment_inputs
from postlens.plans.ingest_jobs import current_tweets, not_stored
from postlens.session import fresh_output_dir
from postlens.sources.store import next_batch, read_rows, upsert_rows, write_and_read, write_table
from postlens.sources.tables import utc_day
from postlens.sources.wordlists import lexicon_table, read_lexicon, read_modifiers, small_enough, validate_lexicon

SMOOTHING_ROWS = 50
POSITIVE_AT = 0.05
NEGATIVE_AT = -0.05


def lexicon_scan(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """The validated lexicon lookup table; rejected rows are stored with their reason."""
    _, rejected = validate_lexicon(read_lexicon(spark, data_dir))
    write_table(rejected.select("token", "valence", "reject_reason"),
                rejects_dir or fresh_output_dir(spark, "lexicon_rejects"))
    return lexicon_table(spark, data_dir)


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound score of each current post's cleaned text."""
    return scored_current(spark, data_dir).select("tweet_id", "score")


def raw_sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the raw text (capitals, punctuation and emoticons count) beside the cleaned-text score."""
    cur = cleaned_current(spark, data_dir)
    lexicon, modifiers = sentiment_inputs(spark, data_dir)
    raw = score_sentiment(cur, "tweet_id", "tweet", lexicon, modifiers, out="raw_score", carry=["tweet_clean"])
    both = score_sentiment(raw, "tweet_id", "tweet_clean", lexicon, modifiers, out="clean_score", carry=["raw_score"])
    return both.select("tweet_id", "raw_score", "clean_score")


def _smoothed(col: str, order: str, partition: list[str] | None = None, rows: int = SMOOTHING_ROWS):
    """Trailing mean over ``rows`` rows; NULL until the frame is full."""
    w = Window.orderBy(F.col(order).asc_nulls_first())
    if partition:
        w = Window.partitionBy(*partition).orderBy(F.col(order).asc_nulls_first())
    frame = w.rowsBetween(-(rows - 1), 0)
    return F.when(F.count(F.lit(1)).over(frame) == rows, F.avg(col).over(frame))


def daily_sentiment_trend(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean score per day (NULL day is its own group), smoothed over the 50 preceding day rows.

    The daily table is small (one row per day), so the global ordering of the smoothing window is
    cheap; the heavy work is the per-day partial aggregation. The series is stored as a table.
    """
    scored = scored_current(spark, data_dir, ["date"])
    daily = scored.groupBy(to_day(F.col("date")).alias("day")).agg(
        F.count(F.lit(1)).alias("posts"), F.avg("score").alias("average_sentiment")
    )
    trend = daily.select(
        "day", "posts", "average_sentiment", _smoothed("average_sentiment", "day").alias("smoothed_sentiment")
    ).orderBy(F.col("day").asc_nulls_first())
    return write_and_read(spark, trend, out_dir or fresh_output_dir(spark, "daily_sentiment_trend")).orderBy(
        F.col("day").asc_nulls_first()
    )


SCORED_SCHEMA = "tweet_id bigint, day date, source string, score double, deliveries bigint"


def nightly_sentiment_refresh(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Take in what both feeds delivered since the last run and bring the daily series up to date.

    ``store`` keeps the current posts, their scores and the series ``daily``. Only posts with new
    deliveries are cleaned and scored. Each step compares its input with what is stored, so a run after a
    stop goes on where the last one ended.
    """
    store = store or fresh_output_dir(spark, "nightly")
    current = current_tweets(spark, data_dir, store)
    scored = store + "/scored"
    new = not_stored(current.select("tweet_id", "created_at", "tweet", "source", "deliveries"),
                     read_rows(spark, scored, SCORED_SCHEMA))
    new = write_and_read(spark, new, fresh_output_dir(spark, "nightly-new"))
    if not new.isEmpty():
        lexicon, modifiers = sentiment_inputs(spark, data_dir)
        scores = score_sentiment(cleaner(spark, data_dir).clean(new, "tweet_id"), "tweet_id", "tweet_clean", lexicon,
                                 modifiers, carry=["created_at", "source", "deliveries"])
        upsert_rows(spark, scored, scores.select("tweet_id", utc_day("created_at").alias("day"), "source", "score", "deliveries"),
                    "tweet_id", [F.col("deliveries").desc()], next_batch(spark, scored))
    daily = read_rows(spark, scored, SCORED_SCHEMA).groupBy("day").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.col("source") == "export").alias("export_posts"),
        F.avg("score").alias("average_sentiment"))
    return write_and_read(spark, daily.withColumn("smoothed_sentiment", _smoothed("average_sentiment", "day")), store + "/daily")


def account_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean score per outlet with a 50-row trailing mean within each outlet."""
    scored = scored_current(spark, data_dir, ["account", "created_at"])
    daily = scored.groupBy("account", utc_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"), F.avg("score").alias("average_sentiment")
    )
    return daily.select(
        "account", "day", "posts", "average_sentiment",
        _smoothed("average_sentiment", "day", ["account"]).alias("smoothed_sentiment"),
    )


def sentiment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores in 20 bins of width 0.1 over [-1, 1]; the last bin also holds 1.0.

    Scores have four decimals, so bins are computed on the integer ten-thousandths.
    """
    scored = scored_current(spark, data_dir)
    units = F.round(F.col("score") * 10_000).cast("int")
    b = F.least(F.floor((units + 10_000) / 1_000).cast("int"), F.lit(19))
    counts = scored.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("posts"))
    frame = spark.range(20).select(F.col("id").cast("int").alias("bin"))
    return frame.join(counts, "bin", "left").select(
        "bin",
        F.round(F.lit(-1.0) + F.col("bin") * 0.1, 1).alias("bin_lo"),
        F.round(F.lit(-0.9) + F.col("bin") * 0.1, 1).alias("bin_hi"),
        F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
    ).orderBy("bin")


def most_polar_tweets(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """The three most positive and three most negative posts of each day."""
    scored = scored_current(spark, data_dir, ["created_at"]).where(F.col("score") != 0)
    polar = scored.select(
        utc_day("created_at").alias("day"),
        F.when(F.col("score") > 0, F.lit("positive")).otherwise(F.lit("negative")).alias("polarity"),
        "tweet_id", "score",
        F.abs("score").alias("_strength"),
    )
    w = Window.partitionBy("day", "polarity").orderBy(F.col("_strength").desc(), F.col("tweet_id").asc())
    ranked = polar.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("day", "polarity", F.col("rank").cast("int"), "tweet_id", "score")


def sentiment_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outlet: posts, mean score and the shares of positive, negative and neutral posts."""
    scored = scored_current(spark, data_dir, ["account"])
    agg = scored.groupBy("account").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("score").alias("mean_score"),
        F.count_if(F.col("score") >= POSITIVE_AT).alias("_pos"),
        F.count_if(F.col("score") <= NEGATIVE_AT).alias("_neg"),
    )
    return agg.select(
        "account", "posts", "mean_score",
        (F.col("_pos") / F.col("posts")).alias("positive_share"),
        (F.col("_neg") / F.col("posts")).alias("negative_share"),
        ((F.col("posts") - F.col("_pos") - F.col("_neg")) / F.col("posts")).alias("neutral_share"),
    )


def approx_daily_sentiment_median(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median score per creation day, in bounded memory per day."""
    scored = scored_current(spark, data_dir, ["created_at"])
    return scored.groupBy(utc_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.percentile_approx("score", 0.5, accuracy).alias("median_score"),
    )


def lexicon_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and post counts of each lexicon token in the cleaned posts.

    Tokens are counted before they are joined to the lexicon, so a very common one is a single row there.
    """
    cur = cleaned_current(spark, data_dir).where(F.col("tweet_clean").isNotNull())
    lexicon, _ = validate_lexicon(read_lexicon(spark, data_dir))
    lex = lexicon.select("token", "valence")
    if small_enough(lex):
        lex = F.broadcast(lex)
    words = cur.select(F.transform(sentiment_tokens(F.col("tweet_clean")), F.lower).alias("words"))
    matched = token_counts(words, "words").join(lex, "token")
    return matched.groupBy("token").agg(
        F.first("valence").alias("valence"),
        F.sum("occurrences").alias("occurrences"),
        F.sum("docs").alias("posts"),
    )
