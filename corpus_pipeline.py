"""From raw documents to training sequences: judge, clean, deduplicate, decontaminate and pack.

Each stage reads what the one before has written, so a failed run can resume
from the last finished table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.common import written
from civicflow.llm.leaks import benchmark_leaks
from civicflow.llm.line_templates import drop_recurring_lines
from civicflow.llm.near_copies import one_of_each_group
from civicflow.llm.packing import pack
from civicflow.llm.quality import train_quality
from civicflow.llm.queries import read_table, tokenizer_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, takes to be good."""
    model = train_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score(docs["text"], docs["lang"], docs["source"], docs["n_chars"]) >= 0.5)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines whose template recurs across documents; ``n_chars`` follows the text."""
    return drop_recurring_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    key = F.struct("doc_id", F.xxhash64("text").alias("digest"))  # ids may repeat
    rows = docs.select(key.alias("key"), "text")
    leaks = benchmark_leaks(rows, read_table(spark, sf_dir, "benchmark"), id_col="key").select("key").distinct()
    keyed = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return keyed.join(written(leaks, "leaked_documents"), "key", "left_anti").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, cut and placed into full training sequences."""
    return pack(docs, tokenizer_path())


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_boilerplate),
    ("near-copy dedup", keep_one_copy),
    ("benchmark decontamination", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
