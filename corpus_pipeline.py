"""From raw documents to packed training sequences.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is stored before the next stage
reads it. ``docs`` has the columns ``doc_id, text, lang, source, n_chars``; the last stage returns the pieces
of the documents that are left with their places in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import contamination, near_duplicates, packing, quality, toxicity
from postlens.llm.jobs import default_tokenizer, held_out
from postlens.session import fresh_output_dir
from postlens.sources.store import write_and_read
from postlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier, fitted on the labelled ones, finds toxic."""
    model = toxicity.train(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return toxicity.score_texts(docs, model, out="_toxicity").where(F.col("_toxicity") < 0.5).select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or lie outside the fences of their language and source."""
    return quality.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs, shingle=3, max_distance=3)


def drop_leaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return contamination.drop_test_documents(docs, read_table(spark, data_dir, "benchmark"), window=10)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut and pack the documents into training sequences of 1,024 tokens."""
    return packing.pack_pieces(packing.cut_documents(docs, default_tokenizer(), capacity=1024), capacity=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_leaked),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(spark, stage(spark, docs, data_dir), fresh_output_dir(spark, name.replace(" ", "-")))
    return docs
