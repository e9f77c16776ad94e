"""Versions of a set of tables that change together.

A version is a folder with every table. It counts only once its row is in the
manifest, and that row is written last, as one file that appears as a whole. So
readers get all tables of one version or of the one before, whenever they look
and wherever a writer stopped. Old versions stay readable.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.sources.schemas import ALL_SCHEMAS
from civicflow.sources.tables import Tables, load_tables, write_tables
from civicflow.streaming.common import sink_table

MANIFEST = T.StructType([T.StructField("version", T.LongType()), T.StructField("folder", T.StringType()),
                         T.StructField("published_at", T.TimestampType())])
#: Tables that are written at the same time.
WRITERS = 4


def latest_version(spark: SparkSession, root: str, version: int | None = None) -> tuple[int, str] | None:
    """(version, folder) of the newest version, or of ``version``; None if there is none."""
    rows = sink_table(spark, f"{root}/manifest", MANIFEST)
    if version is not None:
        rows = rows.where(F.col("version") == version)
    found = rows.orderBy(F.desc("version"), "published_at").select("version", "folder").first()
    return tuple(found) if found else None


def read_version(spark: SparkSession, root: str, version: int | None = None) -> Tables:
    """All tables of the newest version, or of an earlier one."""
    found = latest_version(spark, root, version)
    if not found:
        raise LookupError(f"no such version in {root}")
    return load_tables(spark, f"{root}/{found[1]}", names=())


def publish_version(t: Tables, root: str, names: Iterable[str] = tuple(ALL_SCHEMAS)) -> int:
    """Write every table of ``t`` as the next version, then show it to readers. One job publishes at a time."""
    spark = t.reports.sparkSession
    before = latest_version(spark, root)
    version = before[0] + 1 if before else 1
    folder = f"versions/{version}-{uuid.uuid4().hex[:8]}"
    with ThreadPoolExecutor(WRITERS) as pool:
        list(pool.map(lambda name: write_tables(t, f"{root}/{folder}", names=[name]), names))
    row = spark.createDataFrame([(version, folder, dt.datetime.now(dt.timezone.utc))], MANIFEST)
    row.coalesce(1).write.mode("append").parquet(f"{root}/manifest")
    return version
