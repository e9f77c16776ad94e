"""Returning issues and status paths on small made-up tables, against plain versions."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from civicflow.operators.recurrence import common_paths, recurring_issues, status_sequences
from civicflow.sources.tables import Tables
from test_insights import _reports

DAY = 24 * 3600


def test_returns_at_a_busy_place_equal_a_plain_search(spark):
    draw = random.Random(11)
    rows = [(i, draw.choice([1, 1, 1, 2]), draw.choice([0, 0, 0, 500, 501, -499]), draw.choice([0, 0, 500, 1000]), draw.randint(0, 200) * DAY) for i in range(250)]
    rows += [(1000, 1, None, 0, 0), (1001, 1, 0, 0, None)]
    done = {i: draw.randint(-5, 200) * DAY for i, *_ in rows if draw.random() < 0.7}  # some end before they were made
    made = spark.createDataFrame(rows, "report_id long, category_id long, y long, x long, s long").select(
        "report_id", "category_id", (F.col("y") / 1e6).cast("decimal(9,6)").alias("latitude"),
        (F.col("x") / 1e6).cast("decimal(9,6)").alias("longitude"), F.timestamp_seconds("s").alias("created_at"))
    history = spark.createDataFrame([(i, s) for i, s in done.items()] * 2, "report_id long, s long").select(
        "report_id", F.lit("CLOSED").alias("status"), F.timestamp_seconds("s").alias("changed_at"))
    expected = {}
    for i, c, y, x, _ in rows:
        back = sorted((s, j) for j, d, v, u, s in rows if i in done and i != j and c == d and None not in (y, v, s) and abs(y - v) <= 500
                      and abs(x - u) <= 500 and done[i] < s <= done[i] + 90 * DAY)
        if back:
            expected[i] = (back[0][1], len(back), (back[0][0] - done[i]) / 3600)
    tables = Tables(reports=_reports(spark, made.collect(), made.schema), status_updates=history)
    assert {r["report_id"]: (r["next_report_id"], r["returns"], r["hours_until"]) for r in recurring_issues(tables).collect()} == expected


def test_paths_of_a_very_long_history_equal_a_plain_count(spark):
    draw = random.Random(5)
    words = ["SUBMITTED", "TRIAGED", "ON_HOLD", "RESOLVED", "resolved"]
    lengths = [3000, 1, 2, 3, 9, 9, 14, 1, 5]  # the first one spreads over most partitions
    rows = [(report, report * 10_000 + k, draw.choice(words[:3] if report == 0 else words), k // 2) for report, n in enumerate(lengths) for k in range(n)]
    history = spark.createDataFrame(rows + rows[:50], "report_id long, status_id long, status string, s long").withColumn("changed_at", F.timestamp_seconds("s"))
    counts, total = Counter(), 0
    for report in range(len(lengths)):
        steps = [k for k, _ in itertools.groupby(s for r, _, s, _ in rows if r == report and s != "resolved")]
        found = {()}
        for step in steps:
            found |= {(*path, step) for path in found if len(path) < 5}
        counts.update(" > ".join(path) for path in found if len(path) > 1)
        total += bool(steps)
    found = {r["path"]: (r["reports"], r["share"]) for r in common_paths(status_sequences(history)).collect()}
    assert found == {path: (n, n / total) for path, n in counts.items()}
