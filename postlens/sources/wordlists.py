"""The word lists that cleaning and scoring need, loaded from tables.

Word lists are inputs, not code: the contraction dictionary, the sentiment lexicon (token,
valence) and the modifier words (negations, boosters, dampeners). Small lists are turned into
literal maps that every task carries; the size is checked first, and larger lists are used
through joins instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.sources.tables import read_table

# Above this many entries a word list is joined rather than shipped as a literal map.
MAX_LITERAL_ENTRIES = 50_000


def small_enough(df: DataFrame, limit: int = MAX_LITERAL_ENTRIES) -> bool:
    """True when ``df`` has at most ``limit`` rows (reads at most limit + 1 rows)."""
    return df.limit(limit + 1).count() <= limit


def read_contractions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contraction_map").select("form", "expansion")


def contraction_dict(contractions: DataFrame, limit: int = MAX_LITERAL_ENTRIES) -> dict[str, str] | None:
    """The dictionary as a Python dict, or None when it is too large to ship as a literal."""
    if not small_enough(contractions, limit):
        return None
    return {r["form"]: r["expansion"] for r in contractions.collect()}


LEXICON_MAX_SPREAD = 0.05


def validate_lexicon(lexicon: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a lexicon table into accepted rows and rejected rows with a reason.

    A row is rejected when its token is empty or holds whitespace, its valence lies outside
    [-4, 4], its ratings are not ten values in [-4, 4], or the valence is more than 0.05 away
    from the mean of the ratings.
    """
    ratings = F.col("ratings")
    n = F.size(ratings)
    mean = F.aggregate(ratings, F.lit(0.0), lambda acc, x: acc + x.cast("double")) / n
    bad_rating = F.exists(ratings, lambda x: x.isNull() | (x < -4) | (x > 4))
    reason = (
        F.when(F.col("token").isNull() | (F.col("token") == ""), F.lit("empty_token"))
        .when(F.col("token").rlike(r"[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]"),
              F.lit("token_has_whitespace"))
        .when(F.col("valence").isNull() | (F.col("valence") < -4) | (F.col("valence") > 4),
              F.lit("valence_out_of_range"))
        .when(ratings.isNull() | (n != 10) | bad_rating, F.lit("bad_ratings"))
        .when(F.abs(F.col("valence") - mean) > LEXICON_MAX_SPREAD, F.lit("valence_differs_from_ratings"))
    )
    checked = lexicon.withColumn("reject_reason", reason)
    accepted = checked.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = checked.where(F.col("reject_reason").isNotNull())
    return accepted, rejected


@dataclass(frozen=True)
class SentimentWords:
    """Lexicon and modifier words as plain dictionaries (both are bounded, checked tables)."""

    lexicon: dict[str, float]
    boosters: dict[str, float]
    negations: frozenset[str]


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_lexicon")


def read_modifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_modifiers")


def lexicon_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated lexicon: one row per accepted token with its valence and whether it is a modifier."""
    accepted, _ = validate_lexicon(read_lexicon(spark, data_dir))
    mods = read_modifiers(spark, data_dir).select(F.col("word").alias("token")).distinct()
    return (
        accepted.select("token", "valence")
        .join(F.broadcast(mods.withColumn("is_modifier", F.lit(True))) if small_enough(mods) else
              mods.withColumn("is_modifier", F.lit(True)), "token", "left")
        .select("token", "valence", F.coalesce(F.col("is_modifier"), F.lit(False)).alias("is_modifier"))
    )
