"""Previous-row lookups that stay balanced when one key holds a large share of rows.

``lag`` over ``Window.partitionBy(key)`` sends every row of a key to one
task, so a report with a third of all history rows would be sorted by a
single task. Here the rows are instead range-partitioned on
(key, order...), which splits a hot key over many partitions by its order
columns. Each partition computes ``lag`` locally; the first row of a key in
a partition takes its predecessor from the last row of the nearest
non-empty earlier partition (one row per partition, broadcast).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.session import ensure_checkpoint_dir


def previous_in_sequence(df: DataFrame, key: str, order: list[str], value: str,
                         prev_name: str, partitions: int | None = None) -> DataFrame:
    """Add ``prev_name`` (the previous row's ``value`` within ``key`` in ``order``) and
    ``is_first`` (no previous row). ``order`` must make rows of a key totally ordered.
    """
    spark = df.sparkSession
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ensure_checkpoint_dir(spark)
    # Range bounds come from sampling, which depends on input row order; the
    # partition of each row is therefore fixed once, by a reliable checkpoint,
    # before the local and the carried lookups read it.
    ranged = (
        df.repartitionByRange(n, key, *order)
        .withColumn("_cf_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local_w = Window.partitionBy("_cf_pid", key).orderBy(*order)
    local = ranged.select(
        "*",
        F.lag(value).over(local_w).alias("_cf_prev"),
        (F.row_number().over(local_w) == 1).alias("_cf_head"),
    )
    tails = ranged.groupBy("_cf_pid").agg(
        F.max_by(F.struct(F.col(key).alias("k"), F.col(value).alias("v")),
                 F.struct(key, *order)).alias("_cf_tail")
    )
    # One row per non-empty partition: the tail of the nearest earlier one.
    carry = tails.select(
        "_cf_pid", F.lag("_cf_tail").over(Window.orderBy("_cf_pid")).alias("_cf_carry")
    )
    joined = local.join(F.broadcast(carry), "_cf_pid", "left")
    carried = F.col("_cf_carry.k").eqNullSafe(F.col(key)) & F.col("_cf_carry").isNotNull()
    prev = F.when(~F.col("_cf_head"), F.col("_cf_prev")).when(carried, F.col("_cf_carry.v"))
    is_first = F.col("_cf_head") & ~F.coalesce(carried, F.lit(False))
    return joined.select(
        *[c for c in df.columns], prev.alias(prev_name), is_first.alias("is_first")
    )


def running_count(df: DataFrame, order: list[str], counted: str, name: str) -> DataFrame:
    """Add ``name``: how many rows with a true ``counted`` column come before each row or are it, in ``order`` over all rows."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = df.repartitionByRange(parts, *order).withColumn("_cf_pid", F.spark_partition_id()).checkpoint(eager=True)
    sizes = ranged.groupBy("_cf_pid").agg(F.count_if(counted).alias("_cf_n"))
    earlier = Window.orderBy("_cf_pid").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_cf_pid", F.coalesce(F.sum("_cf_n").over(earlier), F.lit(0)).alias("_cf_before"))  # a row for each partition
    local = F.count_if(counted).over(Window.partitionBy("_cf_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return ranged.withColumn(name, local).join(F.broadcast(before), "_cf_pid").select(
        *df.columns, (F.col(name) + F.col("_cf_before")).alias(name))
