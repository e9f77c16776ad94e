"""Streaming jobs: results independent of micro-batching, and restart from the checkpoint."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
from civicflow.plans import jobs
from civicflow.sources import schemas
from civicflow.streaming import intake, status_changes, streaming_sql
from oracle import assert_same


def _split(src_file: str, folder: str, parts: int, start: int = 0, stop: int | None = None):
    """Write rows of ``src_file`` as ``parts`` files in row order, one after another."""
    table = pq.read_table(src_file)
    n = table.num_rows
    size = max(1, -(-n // parts))
    os.makedirs(folder, exist_ok=True)
    for i in range(parts)[start:stop]:
        chunk = table.slice(i * size, size)
        pq.write_table(chunk, os.path.join(folder, f"part-{i:03d}.parquet"))
        time.sleep(0.05)


def _dirs():
    root = tempfile.mkdtemp(prefix="civicflow-stream-")
    return root + "/src", root + "/out", root + "/checkpoint"


def test_status_stream_with_restart(spark, any_dir):
    t = jobs.tables(spark, any_dir, "reports", "app_users")
    src, out, ckpt = _dirs()
    path = os.path.join(any_dir, "status_updates.parquet")
    _split(path, src, 4, 0, 2)
    status_changes.stream_status_changes(t, src, None, out, ckpt, max_files_per_trigger=1)
    _split(path, src, 4, 2, 4)
    result = status_changes.stream_status_changes(t, src, None, out, ckpt, max_files_per_trigger=1)
    assert_same(result, any_dir, streaming_sql.STREAM_STATUS_CHANGES)
    applied = status_changes.StatusChangeApplier(t, out).applied()
    assert applied.count() == applied.select("status_id").distinct().count()
    assert applied.drop("month").schema == schemas.STATUS_UPDATES


def test_intake_stream_with_restart(spark, any_dir):
    src, out, ckpt = _dirs()
    path = os.path.join(any_dir, "feed_311.parquet")
    _split(path, src, 3, 0, 1)
    intake.stream_feed_intake_hourly(spark, src, None, out, ckpt, max_files_per_trigger=1)
    _split(path, src, 3, 1, 3)
    result = intake.stream_feed_intake_hourly(spark, src, None, out, ckpt, max_files_per_trigger=1)
    assert_same(result, any_dir, streaming_sql.STREAM_FEED_INTAKE_HOURLY)
