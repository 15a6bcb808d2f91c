"""The operators applied to whole tables of a folder, with production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlane.llm import quality as Q
from orderlane.llm.decontaminate import benchmark_leaks
from orderlane.llm.licenses import known_digests, license_scan
from orderlane.llm.lm_scoring import language_model_scores
from orderlane.llm.main_text import main_text, train_on
from orderlane.llm.nearest_codes import nearest_vectors
from orderlane.llm.packing import checksums, packed_sequences
from orderlane.llm.repeated_passages import without_repeats
from orderlane.llm.simhash import near_duplicates
from orderlane.llm.storage import stored, text_table
from orderlane.llm.token_transducer import token_counts
from orderlane.llm.warc import read_archive, write_archive
from orderlane.sources.tables import work_folder

CONTEXT_TOKENS = 2048


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer's file in ``folder`` (default: the one that TOKENIZER_DIR names)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log10 probability by a language model trained on four fifths of them, and by word shares."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return language_model_scores(text_table(spark, folder, "documents"), held_out).withColumnRenamed("id", "doc_id")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    found = nearest_vectors(text_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is junk or toxic, and whether to keep it."""
    docs = text_table(spark, folder, "documents")
    classifiers = Q.train_classifiers(docs, text_table(spark, folder, "labels"))
    scored = stored(Q.with_evidence(docs.select("doc_id", "source", "lang", "text"), classifiers).drop("text"), "document-evidence")
    rated = Q.with_site_rates(scored, F.col("source"), F.col("lang"))
    return rated.select("doc_id", F.col("bad").alias("own_evidence"), "site_rate", "section_rate", "probability", (F.col("probability") < 0.5).alias("keep"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and group of near duplicates."""
    found = near_duplicates(text_table(spark, folder, "documents"), words=3, radius=2)
    return found.select(F.col("id").alias("doc_id"), "fingerprint", F.col("component").alias("component_id"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are, or contain a line that is, a known license text."""
    return license_scan(text_table(spark, folder, "documents"), known_digests(spark)).withColumnRenamed("id", "doc_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list the records that the archive gives back."""
    archive = work_folder(spark, "warc")
    write_archive(text_table(spark, folder, "pages"), archive)
    return read_archive(spark, archive).select(
        F.col("id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), F.col("kind").alias("record_type"), "refers_to")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item that they hold."""
    found = benchmark_leaks(text_table(spark, folder, "documents"), text_table(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "score")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it exceeds a model's context."""
    counts = token_counts(text_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    pieces = packed_sequences(text_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return checksums(pieces).withColumnRenamed("id", "doc_id").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = text_table(spark, folder, "pages")
    return main_text(pages, train_on(pages)).select(
        F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one holds, as a digest."""
    found = without_repeats(text_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
