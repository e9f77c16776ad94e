"""Streamed dashboard counts equal a fresh count, whatever arrives first, after restarts and repeated micro-batches."""

from __future__ import annotations

import os
import tempfile

from civicflow.plans import jobs
from civicflow.streaming import report_counts, streaming_sql
from oracle import assert_same
from test_streaming import _split


def test_counts_survive_early_changes_restarts_and_replays(spark, small_dir, monkeypatch):
    monkeypatch.setattr(report_counts, "EVERY", 2)
    root = tempfile.mkdtemp(prefix="civicflow-counts-")
    users = jobs.tables(spark, small_dir, "app_users").app_users
    reports, changes = (os.path.join(small_dir, f"{x}.parquet") for x in ("reports", "status_updates"))

    def run():
        return report_counts.stream_report_counts(users, f"{root}/reports", f"{root}/changes", None, f"{root}/out", f"{root}/checkpoint", 1)

    os.makedirs(f"{root}/reports")
    _split(changes, f"{root}/changes", 4, 1, 3)
    assert run().isEmpty()  # changes wait for their reports
    _split(reports, f"{root}/reports", 3, 0, 2)
    assert run().groupBy().sum("reports").first()[0] == sum(spark.read.parquet(f"{root}/reports/part-00{i}.parquet").count() for i in (0, 1))
    _split(changes, f"{root}/changes", 4, 0, 1)
    _split(reports, f"{root}/reports", 3, 2, 3)
    run()
    _split(changes, f"{root}/changes", 4, 3, 4)
    assert_same(run(), small_dir, streaming_sql.DASHBOARD_DELTAS)
    commits = f"{root}/checkpoint/commits"
    last = max(int(x) for x in os.listdir(commits) if x.isdigit())
    os.rename(f"{commits}/{last}", f"{root}/lost")  # as if the job had died before it noted its last micro-batch
    os.rename(f"{commits}/.{last}.crc", f"{root}/lost.crc")
    assert_same(run(), small_dir, streaming_sql.DASHBOARD_DELTAS)


def test_the_latest_change_is_sought_in_partitions_of_bounded_size(spark):
    rows = spark.range(40, numPartitions=1).selectExpr(
        "id % 3 as report_id", "null as report",
        "named_struct('changed_at', timestamp_seconds(id), 'status_id', id, 'status', 'CLOSED') as change")
    latest = report_counts._latest(rows.withColumn("report", rows.report.cast(report_counts.REPORT)))
    assert {r["report_id"]: r["change"]["status_id"] for r in latest.collect()} == {0: 39, 1: 37, 2: 38}
    tree = latest._jdf.queryExecution().sparkPlan().toString()
    assert "REBALANCE_PARTITIONS_BY_COL" in tree
