"""Typed scans refuse files whose columns or types differ from the declaration."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from civicflow.sources import schemas
from civicflow.sources.tables import SchemaMismatch, load_tables, read_table, table_row_counts


def _copy_tables(src: str) -> str:
    dst = tempfile.mkdtemp(prefix="civicflow-tables-")
    for name in schemas.TABLE_SCHEMAS:
        shutil.copyfile(os.path.join(src, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))
    return dst


def test_counts_every_table(spark, small_dir):
    counts = {r["table_name"]: r["row_count"] for r in table_row_counts(spark, small_dir).collect()}
    assert set(counts) == set(schemas.TABLE_SCHEMAS)
    for name, n in counts.items():
        assert n == pq.ParquetFile(os.path.join(small_dir, f"{name}.parquet")).metadata.num_rows


def test_wrong_type_fails(spark, small_dir):
    folder = _copy_tables(small_dir)
    path = os.path.join(folder, "categories.parquet")
    table = pq.read_table(path)
    # Deliberately corrupted copy for the test: default_sla_hours written as text instead of int.
    table = table.set_column(3, "default_sla_hours", table.column(3).cast(pa.string()))
    pq.write_table(table, path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "categories")
    with pytest.raises(SchemaMismatch):
        load_tables(spark, folder)


def test_missing_column_fails(spark, small_dir):
    folder = _copy_tables(small_dir)
    path = os.path.join(folder, "upvotes.parquet")
    # Deliberately corrupted copy for the test: a column is missing.
    pq.write_table(pq.read_table(path).drop(["created_at"]), path)
    with pytest.raises(SchemaMismatch):
        table_row_counts(spark, folder).collect()


def test_write_then_load_round_trip(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    out = tempfile.mkdtemp(prefix="civicflow-written-") + "/tables"
    from civicflow.sources.tables import write_tables

    write_tables(t, out)
    back = load_tables(spark, out)
    for name in schemas.TABLE_SCHEMAS:
        a, b = t.get(name), back.get(name)
        assert a.columns == b.columns, name
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    assert os.path.isdir(os.path.join(out, "reports.parquet", "created_month=2025-01"))
