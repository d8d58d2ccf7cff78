"""Profiles of the post table: lengths, histograms, daily volume, data quality and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions import text as T
from postlens.functions.dates import to_day
from postlens.operators.profile import histogram, length_stats
from postlens.plans.common import cleaned_current, cleaner, current_posts
from postlens.session import fresh_output_dir
from postlens.sources.store import write_table
from postlens.sources.tables import first_deliveries, read_tweets, utc_day


def _raw_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_tweets(spark, data_dir).select(T.text_length(F.col("tweet")).alias("length"))


def _clean_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_tweets(spark, data_dir).select("tweet_id", "tweet")
    cleaned = cleaner(spark, data_dir).clean(rows, "tweet_id")
    return cleaned.select(T.text_length(F.col("tweet_clean")).alias("length"))


def raw_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum, mean, population deviation, max and min of raw post lengths (all rows)."""
    return length_stats(_raw_lengths(spark, data_dir), "length")


def raw_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """50 equal-width bins of raw post lengths."""
    return histogram(spark, _raw_lengths(spark, data_dir), "length", 50)


def clean_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same six statistics over cleaned post lengths."""
    return length_stats(_clean_lengths(spark, data_dir), "length")


def clean_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """50 equal-width bins of cleaned post lengths."""
    return histogram(spark, _clean_lengths(spark, data_dir), "length", 50)


def length_profile_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outlet: posts, missing texts, mean raw and cleaned length, spread of cleaned length."""
    cur = cleaned_current(spark, data_dir, ["account"])
    raw = T.text_length(F.col("tweet"))
    clean = T.text_length(F.col("tweet_clean"))
    return cur.groupBy("account").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("tweet").isNull()).alias("null_texts"),
        F.avg(raw).alias("mean_raw_length"),
        F.avg(clean).alias("mean_clean_length"),
        F.stddev_pop(clean).alias("stddev_clean_length"),
        F.max(raw).alias("max_raw_length"),
    )


def cleaning_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outlet: characters before and after cleaning, the share removed and posts emptied."""
    cur = cleaned_current(spark, data_dir, ["account"]).where(F.col("tweet").isNotNull())
    agg = cur.groupBy("account").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(T.text_length(F.col("tweet"))).alias("raw_chars"),
        F.sum(T.text_length(F.col("tweet_clean"))).alias("clean_chars"),
        F.count_if(~T.is_blank(F.col("tweet")) & T.is_blank(F.col("tweet_clean"))).alias("emptied"),
    )
    return agg.select(
        "account", "posts", "raw_chars", "clean_chars",
        F.when(F.col("raw_chars") == 0, F.lit(None).cast("double"))
        .otherwise(1 - F.col("clean_chars") / F.col("raw_chars")).alias("removed_share"),
        "emptied",
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per outlet: approximate 50th, 90th and 99th percentile of raw length, in bounded memory."""
    cur = current_posts(spark, data_dir, ["account", "tweet"]).where(F.col("tweet").isNotNull())
    q = F.percentile_approx(T.text_length(F.col("tweet")), [0.5, 0.9, 0.99], accuracy)
    agg = cur.groupBy("account").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "account", "n",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def daily_post_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creation day: posts, outlets, reposts, missing texts and the busiest outlet's share.

    Counted per (day, outlet) first, so a dominant outlet is combined map-side.
    """
    cur = current_posts(spark, data_dir, ["account", "created_at", "retweet_of", "tweet"])
    per_account = cur.groupBy(utc_day("created_at").alias("day"), "account").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("retweet_of").alias("reposts"),
        F.count_if(F.col("tweet").isNull()).alias("null_texts"),
    )
    daily = per_account.groupBy("day").agg(
        F.sum("n").alias("posts"),
        F.count(F.lit(1)).alias("accounts"),
        F.sum("reposts").alias("reposts"),
        F.sum("null_texts").alias("null_texts"),
        F.max("n").alias("_top"),
    )
    return daily.select(
        "day", F.col("posts").cast("bigint"), F.col("accounts").cast("bigint"),
        F.col("reposts").cast("bigint"), F.col("null_texts").cast("bigint"),
        (F.col("_top") / F.col("posts")).alias("hot_share"),
    )


LATE_AFTER_SECONDS = 48 * 3600


def _quality_flags(tweets: DataFrame) -> DataFrame:
    day = to_day(F.col("date"))
    return tweets.select(
        "*",
        F.col("tweet").isNull().alias("null_text"),
        (F.col("tweet").isNotNull() & T.is_blank(F.col("tweet"))).alias("blank_text"),
        day.isNull().alias("bad_date"),
        (day.isNotNull() & (day != utc_day("created_at"))).alias("date_mismatch"),
        ((F.unix_micros("ingested_at") - F.unix_micros("created_at")) > LATE_AFTER_SECONDS * 1_000_000)
        .alias("late_row"),
    )


ROW_CHECKS = ["null_text", "blank_text", "bad_date", "date_mismatch", "late_row"]


def tweet_quality_checks(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Per outlet, counts of each data problem; failing rows go to a quarantine table.

    Copies are counted per (account, tweet_id) group with partial aggregation, so a post
    delivered many times, or an outlet holding a large share of rows, is combined map-side.
    """
    tweets = read_tweets(spark, data_dir)
    flagged = _quality_flags(tweets)

    # Reposts whose original is missing: distinct (account, retweet_of) pairs are few, and
    # are anti-joined against the distinct ids.
    known = tweets.select(F.col("tweet_id").alias("retweet_of")).distinct()
    reposts = flagged.where(F.col("retweet_of").isNotNull())
    orphan_keys = (reposts.groupBy("retweet_of").agg(F.count(F.lit(1)).alias("_n"))
                   .join(known, "retweet_of", "left_anti").select("retweet_of"))
    orphan_rows = reposts.join(orphan_keys, "retweet_of", "left_semi")

    per_post = flagged.groupBy("account", "tweet_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ingested_at").alias("versions"),
        *[F.count_if(F.col(c)).alias(c) for c in ROW_CHECKS],
    )
    per_account = per_post.groupBy("account").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.col("rows") - F.col("versions")).alias("repeat_rows"),
        F.count_if(F.col("versions") >= 2).alias("redeliveries"),
        *[F.sum(c).alias(c) for c in ROW_CHECKS],
    )
    orphans = orphan_rows.groupBy("account").agg(F.count(F.lit(1)).alias("orphan_retweets"))
    report = per_account.join(orphans, "account", "left").select(
        "account",
        *[F.col(c).cast("bigint") for c in ["rows", "repeat_rows", "redeliveries", "null_text", "blank_text",
                                            "bad_date", "date_mismatch"]],
        F.col("late_row").cast("bigint").alias("late_rows"),
        F.coalesce("orphan_retweets", F.lit(0)).cast("bigint").alias("orphan_retweets"),
    )

    # Quarantine: one row per failed check; repeated copies are flagged beyond the first.
    copies = Window.partitionBy("tweet_id", "ingested_at").orderBy(F.lit(1))
    with_copy = flagged.withColumn("repeat_row", F.row_number().over(copies) > 1)
    checks = F.filter(
        F.array(*[F.when(F.col(c), F.lit(c)) for c in [*ROW_CHECKS, "repeat_row"]]), lambda x: x.isNotNull()
    )
    failing = with_copy.select(*tweets.columns, F.explode(checks).alias("check"))
    failing = failing.unionByName(orphan_rows.select(*tweets.columns, F.lit("orphan_retweet").alias("check")))
    write_table(failing, quarantine_dir or fresh_output_dir(spark, "tweet_quarantine"))
    return report


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creation day: posts arriving more than 1 h, 48 h and 7 days late, the worst and 99th percentile delay.

    Uses each post's first delivery. The percentile is exact: delays are counted per
    (day, whole second) first, and only those counts are ranked.
    """
    firsts = first_deliveries(read_tweets(spark, data_dir).select("tweet_id", "created_at", "ingested_at"))
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("created_at")
    rows = firsts.select(utc_day("created_at").alias("day"), delay_us.alias("delay_us"))
    per_second = rows.groupBy("day", F.floor(F.col("delay_us") / 1_000_000).alias("delay_s")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("delay_us") > 3600 * 1_000_000).alias("l1"),
        F.count_if(F.col("delay_us") > 48 * 3600 * 1_000_000).alias("l48"),
        F.count_if(F.col("delay_us") > 7 * 24 * 3600 * 1_000_000).alias("l7"),
    )
    w_day = Window.partitionBy("day")
    w_cum = Window.partitionBy("day").orderBy("delay_s").rowsBetween(Window.unboundedPreceding, 0)
    ranked = per_second.select(
        "*",
        F.sum("n").over(w_day).alias("posts"),
        F.sum("n").over(w_cum).alias("cum"),
    )
    need = F.expr("(posts * 99 + 99) div 100")  # ceil(0.99 * posts) in integers
    return ranked.groupBy("day").agg(
        F.first("posts").cast("bigint").alias("posts"),
        F.sum("l1").cast("bigint").alias("late_1h"),
        F.sum("l48").cast("bigint").alias("late_48h"),
        F.sum("l7").cast("bigint").alias("late_7d"),
        F.max("delay_s").cast("bigint").alias("max_delay_s"),
        F.min(F.when(F.col("cum") >= need, F.col("delay_s"))).cast("bigint").alias("p99_delay_s"),
    )
