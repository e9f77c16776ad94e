"""Dense, ordered numbering of rows without funnelling them through one task.

A global ``row_number()`` needs a single partition. Instead the rows are
range-sorted (balanced by sampling), tagged with
``monotonically_increasing_id`` (partition index in the high bits, row
index within the partition in the low bits), and materialised with a
reliable checkpoint so every later pass sees the same placement. The
per-partition counts (one row per partition) give each partition its
starting offset. Every step is distributed; only the tiny offset table is
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _numbered(tagged: DataFrame, name: str, start: int | Column) -> DataFrame:
    """``tagged`` with ``name`` = start, start + 1, ... in the order of its ``_cf_mid``, which goes."""
    part = F.shiftright(F.col("_cf_mid"), _ROW_BITS)
    sizes = tagged.groupBy(part.alias("_cf_part")).agg(F.count(F.lit(1)).alias("_cf_n"))
    # One row per partition; the running sum over them is tiny.
    offsets = sizes.select(
        "_cf_part",
        (F.sum("_cf_n").over(Window.orderBy("_cf_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_cf_off"),
    )
    first = start if isinstance(start, Column) else F.lit(start)
    local = F.col("_cf_mid") - F.shiftleft(F.col("_cf_part"), _ROW_BITS)
    return (
        tagged.withColumn("_cf_part", part)
        .join(F.broadcast(offsets), "_cf_part")
        .select(
            "*",
            (first + F.coalesce(F.col("_cf_off"), F.lit(0)) + local).cast("long").alias(name),
        )
        .drop("_cf_part", "_cf_off", "_cf_mid")
    )


def dense_index(df: DataFrame, order: list[Column], name: str, start: int | Column = 1) -> DataFrame:
    """Add ``name`` = start, start + 1, ... in ``order``; rows equal in ``order`` get any order.

    ``start`` may be an integer or a scalar column (for example the current
    maximum key + 1). The result does not depend on how ``df`` is partitioned.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # A per-row tiebreak as the last sort key lets the range partitioner split
    # runs of rows that are equal in ``order`` (their relative order is free).
    tie = F.monotonically_increasing_id().alias("_cf_tie")
    tagged = (
        df.select("*", tie)
        .orderBy(*order, "_cf_tie")
        .drop("_cf_tie")
        .select("*", F.monotonically_increasing_id().alias("_cf_mid"))
        .checkpoint(eager=True)
    )
    return _numbered(tagged, name, start)


def next_key(existing: DataFrame, key: str) -> Column:
    """Scalar column: the largest ``key`` in ``existing`` plus one (1 when empty)."""
    return existing.groupBy().agg(
        (F.coalesce(F.max(key), F.lit(0)) + F.lit(1)).cast("long").alias("k")
    ).scalar()


def assign_ids(new_rows: DataFrame, existing: DataFrame, id_col: str,
               order_by: list[str]) -> DataFrame:
    """Give appended rows dense ids max(existing) + 1 ... in ascending ``order_by``, nulls first.

    The id column comes first; other columns are unchanged.
    """
    order = [F.asc_nulls_first(c) for c in order_by]
    numbered = dense_index(new_rows, order, id_col, start=next_key(existing, id_col))
    return numbered.select(id_col, *[c for c in new_rows.columns if c != id_col])


def unique_ids(new_rows: DataFrame, existing: DataFrame, id_col: str) -> DataFrame:
    """Give appended rows the ids max(existing) + 1 ..., in no particular order.

    Rows are numbered where they lie, without a sort. They are checkpointed
    first, so a task that runs again gives the same ids.
    """
    ensure_checkpoint_dir(new_rows.sparkSession)
    tagged = new_rows.select("*", F.monotonically_increasing_id().alias("_cf_mid")).checkpoint(eager=True)
    numbered = _numbered(tagged, "_cf_id", next_key(existing, id_col))
    return numbered.select(F.col("_cf_id").alias(id_col), *[c for c in new_rows.columns if c != id_col])
