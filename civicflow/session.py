"""Session settings and shared output locations.

Jobs that write side tables (dashboard panels, quarantines, appended rows)
write under one shared root so every executor can see them:

1. the ``civicflow.output.dir`` setting, if the session has it;
2. else the folder named by ``spark.checkpoint.dir``;
3. else, on a local master only, the SQL warehouse folder. A cluster must name
   a shared folder, since its executors don't see the local one.

Each run takes a fresh sub-folder, so nothing already written is ever
overwritten or removed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "civicflow.output.dir"


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8,
                  app: str = "civicflow", extra: dict[str, str] | None = None,
                  partition_bytes: str = "128m") -> SparkSession:
    """A session tuned for the library: UTC, AQE with skew handling, no UI.

    ``master=None`` keeps the cluster's own master. On a large cluster set
    ``shuffle_partitions`` high (for example a few times the total cores, or
    enough that each shuffle partition holds about ``partition_bytes``): AQE
    coalesces small partitions at run time and splits skewed ones, while
    file scans are split into ``partition_bytes`` pieces.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", partition_bytes)
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.files.maxPartitionBytes", partition_bytes)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _local_folder(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set spark.checkpoint.dir or {OUTPUT_DIR_CONF} to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Shared folder under which jobs write their tables."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = _local_folder(spark)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable, keeping a folder the cluster already names."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    target = (spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(OUTPUT_DIR_CONF, None)
              or f"{_local_folder(spark)}/_checkpoints")
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/civicflow/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as written to a fresh folder of ``job``.

    Spark knows the size of written rows, which it doesn't after a checkpoint:
    a small table is then broadcast, and the rows it is joined with stay where they are.
    """
    path = f"{new_run_dir(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
