"""Ready-made jobs over a folder of Parquet tables: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import (chat_format, contamination, main_text, near_duplicates, packing, phrases, quality,
                          token_alignment, token_counts, token_files, toxicity, url_filter, web_archive)
from postlens.llm.columns import once
from postlens.llm.tokens import read_tokenizer
from postlens.session import fresh_output_dir
from postlens.sources.store import write_and_read
from postlens.sources.tables import read_table


def held_out(key: str = "doc_id") -> Column:
    """True for the fifth of the keys that no classifier may learn from."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a classifier fitted on the labelled ones that aren't held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return toxicity.score_texts(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by fingerprints of three-word shingles that differ in
    three bits at most."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle=3, max_distance=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def test_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, by windows of ten words, and in which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.find_test_passages(docs, read_table(spark, data_dir, "benchmark"), window=10)
    n_hit = F.aggregate("test_words", F.lit(0).cast("long"), lambda n, r: n + r["past"] - r["first"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("test_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("test_items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


#: Which parts of the web the corpus takes or leaves whatever their reputation.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def page_outcomes(pages: DataFrame) -> DataFrame:
    """``(host, bad)`` for every page: bad if its visible text fails the base rules or is a tenth symbols."""
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    bad = once(quality.text_measures(visible), lambda m: quality.base_failed(m) | (10 * m["n_symbols"] > m["word_chars"]))
    return pages.select(url_filter.url_host(F.col("url")).alias("host"), bad.alias("bad"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url: by the rules above, else by how good the host's pages are."""
    pages = read_table(spark, data_dir, "pages")
    return url_filter.judge_urls(pages.select("page_id", "url"), page_outcomes(pages), URL_RULES)\
        .select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and keep those within the fences of their language and source."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    m = F.col("measures")
    return quality.judge(docs, keep_text=False).select(
        "doc_id", *[m[k].alias(k) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed", "kept")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    found = main_text.add_main_text(pages, main_text.learn_weights(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def default_tokenizer() -> str:
    """The byte-level tokenizer of 50,257 entries in the folder that ``TOKENIZER_DIR`` names."""
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1,024 tokens."""
    pieces = packing.cut_documents(read_table(spark, data_dir, "documents"), default_tokenizer(), capacity=1024)
    return packing.pack_pieces(pieces.drop("ids"), capacity=1024).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations for training, store them, and return digests of what the stored ones say."""
    spark = conversations.sparkSession
    formatted = chat_format.format_conversations(conversations)
    return chat_format.conversation_digests(write_and_read(spark, formatted, fresh_output_dir(spark, "conversations")))


def token_files_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary files and return what the files hold of each."""
    folder = fresh_output_dir(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    return token_files.read_token_files(token_files.write_token_files(docs, folder, default_tokenizer()), folder)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to seekable WARC files and return what the files say of each."""
    folder = fresh_output_dir(spark, "archives")
    read = web_archive.read_archives(web_archive.write_archives(read_table(spark, data_dir, "pages"), folder), folder)
    return read.select(F.col("key").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                       F.col("refers_to").cast("long").alias("refers_to"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how common the matches are in the corpus."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = token_alignment.align_tokens(docs, default_tokenizer(), model, with_links=False)

    def ids(of: Column) -> Column:
        return F.array_join(of.cast("array<string>"), ",")

    groups = F.array_join(F.transform("groups", lambda g: F.concat(ids(g["a"]), F.lit("|"), ids(g["b"]))), ";")
    # Rows get numbers of their own, as ids may repeat.
    stored = write_and_read(spark, aligned.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.size(F.flatten("groups.a")).cast("long").alias("n_a"),
        F.size(F.flatten("groups.b")).cast("long").alias("n_b"), F.size("groups").cast("long").alias("n_groups"),
        F.aggregate("pairs", F.lit(0).cast("long"), lambda n, pair: n + pair["n"]).alias("n_links"), "pairs",
        F.when(F.size("groups") > 0, F.sha2(groups, 256)).otherwise("").alias("groups_sha256")),
        fresh_output_dir(spark, "aligned-tokens"))
    found = stored.drop("pairs").join(token_alignment.link_support(stored, "row"), "row", "left")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def token_counts_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it exceeds 2,048 tokens."""
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_tokens = token_counts.token_count(F.col("prefix_tokens")).cast("long")
    return token_counts.add_prefix_counts(docs, tokenizer).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), n_tokens.alias("n_tokens"),
        (n_tokens > 2048).alias("over_limit"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words of each language."""
    found = phrases.find_collocations(read_table(spark, data_dir, "documents"))
    return phrases.rank_collocations(found).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
