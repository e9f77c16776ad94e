"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from civicflow.sources.schemas import ALL_SCHEMAS


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ALL_SCHEMAS:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    import datetime as dt

    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value.isoformat()
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        ts = value.tz_convert("UTC") if value.tzinfo else value.tz_localize("UTC")
        return ts.value // 1000
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    try:
        import decimal

        if isinstance(value, decimal.Decimal):
            return round(float(value), 6)
    except ImportError:
        pass
    import datetime as dt

    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return int(value.timestamp() * 1_000_000)
    return value


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v if not (v is pd.NaT) else None) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    cols = sdf.columns
    records = [tuple(_norm(v) for v in row) for row in sdf.collect()]
    return cols, sorted(records, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(sdf, tables_dir: str, sql: str) -> None:
    from pyspark.sql.types import DateType

    cols, got = spark_rows(sdf)
    expected_df = duckdb_frame(tables_dir, sql)
    for f in sdf.schema.fields:
        if isinstance(f.dataType, DateType) and f.name in expected_df.columns:
            expected_df[f.name] = [
                None if v is None or v is pd.NaT else pd.Timestamp(v).date().isoformat()
                for v in expected_df[f.name].astype(object)
            ]
    assert list(expected_df.columns) == cols, (list(expected_df.columns), cols)
    expected = rows_of(expected_df, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
