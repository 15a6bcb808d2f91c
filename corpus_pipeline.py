"""From raw documents to packed training sequences, in stages that each read the one before.

Rejected by quality, then near duplicates but one, then documents that hold benchmark items; what
is left is packed. Each stage is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlane.llm import quality as Q
from orderlane.llm.decontaminate import benchmark_leaks
from orderlane.llm.packing import checksums, packed_sequences
from orderlane.llm.queries import tokenizer_file
from orderlane.llm.simhash import near_duplicates
from orderlane.llm.storage import ROW, numbered, small_batches, stored, text_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are neither junk nor toxic."""
    columns = docs.columns
    classifiers = Q.train_classifiers(docs, text_table(spark, folder, "labels"))
    scored = stored(Q.with_evidence(docs, classifiers, name="__bad"), "scored-documents")
    return Q.with_site_rates(scored, F.col("source"), F.col("lang"), "__bad", "__").filter("__probability < 0.5").select(*columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, with its row number."""
    small_batches(spark)
    rows = numbered(docs, "numbered-documents")
    copies = stored(near_duplicates(rows, ROW, words=3, radius=2).filter("id != component").select(F.col("id").alias(ROW)), "copies")
    return rows.join(copies, ROW, "left_anti")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items, told apart by row number, as ids may be null or repeated."""
    rows = docs if ROW in docs.columns else numbered(docs, "rows-to-check")
    leaks = benchmark_leaks(rows, text_table(spark, folder, "benchmark"), ROW)
    leaked = stored(leaks.select(F.col("id").alias(ROW)).distinct(), "leaked-documents")
    return rows.join(leaked, ROW, "left_anti").drop(ROW)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    small_batches(spark)
    return checksums(packed_sequences(docs, tokenizer_file("byte_bpe_50k.json"))).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = text_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
