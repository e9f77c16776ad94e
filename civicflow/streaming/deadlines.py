"""Alerts for reports that reach their deadline unresolved, from streams of clocks and status changes.

A report's deadline is its earliest one, and its resolution its first. Each
micro-batch adds the least times it has seen for a report to a table, and the
least of these is the answer. So order, late rows, repeats and replayed batches
make no difference, and the stream keeps no state but its progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.functions import timefns as tf
from civicflow.sources import schemas
from civicflow.streaming.common import append, file_stream, run_available, sink_table

TIMES = T.StructType([T.StructField("report_id", T.LongType()), T.StructField("due_at", T.TimestampType()),
                      T.StructField("done_at", T.TimestampType())])
DONE = ("RESOLVED", "CLOSED")


def _earliest(times: DataFrame) -> DataFrame:
    return times.groupBy("report_id").agg(F.min("due_at").alias("due_at"), F.min("done_at").alias("done_at"))


def missed_deadlines(spark: SparkSession, out_dir: str, as_of: tf.AsOf = tf.DEFAULT_AS_OF) -> DataFrame:
    """(report_id, due_at) of reports due before ``as_of`` and not resolved by then, as far as the stream has come."""
    late = F.col("done_at").isNull() | (F.col("done_at") > F.col("due_at"))
    return _earliest(sink_table(spark, out_dir, TIMES)).where((F.col("due_at") < tf.instant(as_of)) & late).select("report_id", "due_at")


def stream_missed_deadlines(spark: SparkSession, clocks: str, changes: str, base_path: str | None, out_dir: str,
                            checkpoint: str, as_of: tf.AsOf = tf.DEFAULT_AS_OF, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in all clocks and status changes available under the two paths; returns the alerts."""
    none = F.lit(None).cast("timestamp")
    due = file_stream(spark, clocks, schemas.SLA_CLOCKS, base_path, max_files_per_trigger).select(
        "report_id", F.col("target_due_at").alias("due_at"), none.alias("done_at"))
    done = file_stream(spark, changes, schemas.STATUS_UPDATES, base_path, max_files_per_trigger).where(
        F.col("status").isin(*DONE)).select("report_id", none.alias("due_at"), F.col("changed_at").alias("done_at"))
    run_available(due.unionByName(done).writeStream.foreachBatch(lambda batch, _: append(_earliest(batch), out_dir)), checkpoint)
    return missed_deadlines(spark, out_dir, as_of)
