"""The range-partitioned previous-row lookup equals a plain per-key lag."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from civicflow.operators.sequence import previous_in_sequence


def _brute(df):
    w = Window.partitionBy("k").orderBy("t", "s")
    return df.select("*", F.lag("v").over(w).alias("prev"), (F.row_number().over(w) == 1).alias("first"))


def test_matches_lag_with_a_hot_key(spark):
    base = dt.datetime(2025, 1, 1)
    rows = []
    # Made-up rows: key 1 holds most of them, and some share a time.
    for i in range(600):
        rows.append((1, base + dt.timedelta(minutes=i // 3), i, f"s{i % 7}"))
    for k in range(2, 40):
        for i in range(k % 5):
            rows.append((k, base + dt.timedelta(hours=i), 1000 * k + i, None if i == 1 else f"v{i}"))
    df = spark.createDataFrame(rows, "k long, t timestamp, s long, v string")
    got = previous_in_sequence(df, "k", ["t", "s"], "v", "prev", partitions=7)
    want = _brute(df)
    a = sorted((r["s"], r["prev"], r["is_first"]) for r in got.collect())
    b = sorted((r["s"], r["prev"], r["first"]) for r in want.collect())
    assert a == b


def test_matches_lag_on_history(spark, any_dir):
    from civicflow.sources.tables import read_table

    h = read_table(spark, any_dir, "status_updates").dropDuplicates(["status_id"]).select(
        F.col("report_id").alias("k"), F.col("changed_at").alias("t"), F.col("status_id").alias("s"),
        F.col("status").alias("v"))
    got = previous_in_sequence(h, "k", ["t", "s"], "v", "prev", partitions=5)
    a = sorted((r["s"], r["prev"], r["is_first"]) for r in got.collect())
    b = sorted((r["s"], r["prev"], r["first"]) for r in _brute(h).collect())
    assert a == b
