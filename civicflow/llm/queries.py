"""Runnable text jobs: each takes (spark, tables_dir) and applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.conversation_repair import repair_summary
from civicflow.llm.leaks import benchmark_leaks
from civicflow.llm.line_templates import drop_recurring_lines
from civicflow.llm.metric_tree import nearest_by_product, whole_numbers
from civicflow.llm.near_copies import near_copy_groups
from civicflow.llm.packing import pack
from civicflow.llm.page_text import extract_text
from civicflow.llm.periodic_runs import periodic_runs
from civicflow.llm.quality import with_quality
from civicflow.llm.repeats import drop_repeats
from civicflow.llm.repetition import repetition_profile


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the given Parquet tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return repetition_profile(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1,024 tokens."""
    pieces = pack(read_table(spark, tables_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without lines whose template recurs across documents."""
    found = drop_recurring_lines(read_table(spark, tables_dir, "documents"), count_col="n_dropped_lines")
    return found.select("doc_id", "text", "n_dropped_lines")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document, and which document of it to keep."""
    return near_copy_groups(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is good, and whether it is kept for training."""
    scored = with_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold benchmark items, within a fifth of an item's words edited."""
    return benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 400-byte strings that occur more than once."""
    return drop_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches by inner product of every fiftieth vector, among all others."""
    vectors = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), whole_numbers("embedding").alias("vector"))
    return nearest_by_product(vectors, vectors.where("id % 50 = 0")).withColumnRenamed("id", "vec_id")


def repetition_runs(docs: DataFrame) -> DataFrame:
    """Counts and digests of the periodic runs of every document, and the run with the most periods."""
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "start", "length", "period",
        F.expr("1000 * length div period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def conversation_repairs(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and repaired digest of every conversation."""
    return repair_summary(messages, conversations)
