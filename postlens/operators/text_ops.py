"""Text operators over DataFrames: cleaning with a contraction table, documents and tokens."""

from __future__ import annotations

from pyspark.ml.feature import Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import text as T
from postlens.sources.wordlists import contraction_dict


def expand_with_table(df: DataFrame, text: str, contractions: DataFrame, out: str) -> DataFrame:
    """Contraction expansion through a join, for dictionaries too large to ship as a literal.

    Pieces are exploded with their positions, joined to the dictionary and put back together for
    each distinct text, so keys may repeat.
    """
    texts = df.select(F.col(text).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    pieces = texts.select("_k", F.posexplode_outer(T.text_pieces(F.col("_k"))).alias("_pos", "_piece"))
    joined = pieces.join(
        contractions.select(F.col("form").alias("_form"), F.col("expansion").alias("_exp")),
        F.replace(F.col("_piece"), F.lit("’"), F.lit("'")) == F.col("_form"),
        "left",
    )
    rebuilt = joined.groupBy("_k").agg(
        F.array_sort(F.collect_list(F.when(F.col("_pos").isNotNull(),
                                           F.struct("_pos", F.coalesce("_exp", "_piece").alias("_s"))))).alias("_parts"))
    expanded = rebuilt.select("_k", F.array_join(F.transform("_parts", lambda x: x["_s"]), "").alias(out))
    return df.join(expanded, F.col(text) == F.col("_k"), "left").drop("_k")


class Cleaner:
    """Applies the seven cleaning steps with a contraction table.

    A small table (the usual case) becomes a literal map inside one projection; a large one is
    applied through :func:`expand_with_table`.
    """

    def __init__(self, contractions: DataFrame | None):
        self.table = contractions
        self.pairs = contraction_dict(contractions) if contractions is not None else {}

    def expand(self, df: DataFrame, key: str, text: str, out: str) -> DataFrame:
        """Lower-case and expand contractions into ``out``."""
        if self.pairs is not None:
            return df.withColumn(out, T.expand_contractions(F.lower(F.col(text)), self.pairs))
        lowered = df.withColumn("_lower", F.lower(F.col(text)))
        return expand_with_table(lowered, "_lower", self.table, out).drop("_lower")

    def clean(self, df: DataFrame, key: str, text: str = "tweet", out: str = "tweet_clean") -> DataFrame:
        if self.pairs is not None:
            return df.withColumn(out, T.clean_text(F.col(text), self.pairs))
        expanded = self.expand(df, key, text, "_expanded")
        return expanded.withColumn(out, T.clean_text(F.col("_expanded"), None)).drop("_expanded")


def prepare_documents(cleaned: DataFrame, key: str = "tweet_id", clean_col: str = "tweet_clean",
                      carry: list[str] | None = None) -> DataFrame:
    """Clustering documents: lower-cased cleaned text, the empty string where it is missing; keeps ``carry``."""
    return cleaned.select(key, F.lower(F.coalesce(F.col(clean_col), F.lit(""))).alias("doc"), *(carry or []))


def drop_empty(docs: DataFrame, doc: str = "doc") -> DataFrame:
    """Keep documents that are not exactly empty; whitespace-only documents stay."""
    return docs.where(F.col(doc) != "")


def tokenize(docs: DataFrame, doc: str = "doc", out: str = "words") -> DataFrame:
    """Lower-case and split at each single ASCII whitespace character.

    Leading and inner empty tokens are kept and trailing ones dropped, which the hashed
    features depend on (the empty token has a bucket of its own).
    """
    return Tokenizer(inputCol=doc, outputCol=out).transform(docs)


def token_counts(docs: DataFrame, words: str) -> DataFrame:
    """``(token, docs, occurrences)`` of the token arrays ``words``: how many rows hold a token, and how often.

    Tokens are told apart within each row, so tasks keep one entry for each token, not for each row and token.
    """
    ways = F.array(F.struct(F.lit(1).alias("docs"), F.lit(0).alias("n"), F.array_distinct(words).alias("tokens")),
                   F.struct(F.lit(0).alias("docs"), F.lit(1).alias("n"), F.col(words).alias("tokens")))
    each = docs.select(F.explode(ways).alias("_w")).select("_w.docs", "_w.n", F.explode("_w.tokens").alias("token"))
    return each.groupBy("token").agg(F.sum("docs").alias("docs"), F.sum("n").alias("occurrences"))
