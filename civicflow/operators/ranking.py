"""Search by relevance: an index of the words of all reports, and BM25 scores for a few queries.

The index is a table of (word, report, frequency), written in folders by a hash of the word. A search
reads the folders of its words alone, and never the reports.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: How fast repeats of a word wear off, and how much a text's length counts.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
FOLDERS = 64


def words_of(text: Column) -> Column:
    """Runs of Unicode letters and digits, lower-cased; accents count."""
    return F.transform(F.filter(F.split(text, r"[^\p{L}\p{Nd}]+"), lambda w: w != ""), F.lower)


def _folder(word: str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(FOLDERS)).cast("int")


@dataclass
class WordIndex:
    """(folder, word, report_id, frequency, length) of every word in every report, and (reports, mean_length)."""

    postings: DataFrame
    totals: DataFrame


def write_word_index(reports: DataFrame, folder: str) -> WordIndex:
    """Index title and description of all reports below ``folder``; a null text counts as empty."""
    text = F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("description", F.lit("")))
    split = reports.select("report_id", words_of(text).alias("words"))
    postings = (split.select("report_id", F.size("words").alias("length"), F.explode("words").alias("word"))
                .groupBy("report_id", "length", "word").agg(F.count(F.lit(1)).alias("frequency")).withColumn("folder", _folder("word")))
    postings.hint("rebalance", "folder").sortWithinPartitions("folder", "word").write.partitionBy("folder").parquet(f"{folder}/postings")
    split.agg(F.count(F.lit(1)).alias("reports"), F.avg(F.size("words")).alias("mean_length")).write.parquet(f"{folder}/totals")
    return open_word_index(reports.sparkSession, folder)


def open_word_index(spark: SparkSession, folder: str) -> WordIndex:
    postings = "word string, report_id long, frequency long, length int, folder int"
    return WordIndex(spark.read.schema(postings).parquet(f"{folder}/postings"),
                     spark.read.schema("reports long, mean_length double").parquet(f"{folder}/totals"))


def rank_reports(index: WordIndex, queries: list[str], k: int = 20) -> DataFrame:
    """(query, position, report_id, score): the ``k`` most relevant reports of each query, the newest id first among equals."""
    spark = index.postings.sparkSession
    asked = (spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
             .select("query", F.explode(F.array_distinct(words_of(F.col("query")))).alias("word")).withColumn("folder", _folder("word")))
    words = [tuple(r) for r in asked.select("folder", "word").distinct().collect()]  # those of the queries
    found = index.postings.where(F.col("folder").isin([f for f, _ in words]) & F.col("word").isin([w for _, w in words]))
    holders = found.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    rarity = F.log(1 + (F.col("reports") - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    size = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.col("mean_length")
    weight = rarity * (SATURATION + 1) * F.col("frequency") / (F.col("frequency") + SATURATION * size)
    scored = (found.join(asked.drop("folder").join(holders, "word"), "word").join(index.totals)  # one row of totals
              .groupBy("query", "report_id").agg(F.round(F.sum(weight), 6).alias("score")))
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.desc("report_id"))
    return (scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
            .select("query", "position", "report_id", "score"))
