"""Continuous application of status changes with Structured Streaming.

Changes may arrive out of time order. Each micro-batch drops changes already
applied or rejected (replays), validates the rest, and appends accepted
changes to the history sink once each, with the default note computed
against the changes of the same report applied so far. The current status
of a report is the accepted change with the greatest (changed_at, seq),
whatever the arrival order; it is derived from the history sink by a
partial aggregation, so it stays correct when late changes arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.functions import timefns as tf
from civicflow.operators.maintenance import validate_changes
from civicflow.operators.sequence import previous_in_sequence
from civicflow.session import ensure_checkpoint_dir
from civicflow.sources import schemas
from civicflow.sources.tables import Tables
from civicflow.streaming.common import append, file_stream, run_available, sink_table, values_of

# Accepted changes are history rows; both sinks are partitioned by the month of the change.
MONTH = T.StructField("month", T.DateType())
APPLIED = T.StructType([*schemas.STATUS_UPDATES.fields, MONTH])
REJECTED = T.StructType([*schemas.STATUS_UPDATES.fields, T.StructField("reason", T.StringType()), MONTH])


def changes_from_history(rows: DataFrame) -> DataFrame:
    """Status-update rows read as change requests; status_id orders changes at the same time."""
    return rows.select(
        "report_id", F.col("status").alias("new_status"), "note", "changed_by", "changed_at",
        F.col("status_id").alias("seq"),
    )


class StatusChangeApplier:
    def __init__(self, base: Tables, out_dir: str):
        self.base = base
        self.out_dir = out_dir.rstrip("/")
        self.spark = base.reports.sparkSession

    def applied(self) -> DataFrame:
        """History rows of the accepted changes."""
        return sink_table(self.spark, f"{self.out_dir}/status_updates", APPLIED)

    def rejected(self) -> DataFrame:
        return sink_table(self.spark, f"{self.out_dir}/rejected", REJECTED)

    def _context(self, changes: DataFrame) -> DataFrame:
        """Applied changes that can come just before one of ``changes``, in their columns.

        These are the changes of the same reports since the batch's first time,
        and of the earlier ones only each report's last.
        """
        applied = changes_from_history(self.applied()).join(
            changes.select("report_id").distinct(), "report_id", "left_semi").select(*changes.columns)
        since = changes.groupBy().agg(F.min("changed_at").alias("at")).first()["at"]
        recent = F.coalesce(F.col("changed_at") >= F.lit(since), F.lit(False))
        last = applied.where(~recent).groupBy("report_id").agg(
            F.max_by(F.struct(*changes.columns), F.struct("changed_at", "seq")).alias("row")).select("row.*")
        return applied.where(recent).unionByName(last)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        ensure_checkpoint_dir(self.spark)
        month = tf.utc_month("changed_at").alias("month")
        changes = changes_from_history(batch).dropDuplicates(["seq"]).checkpoint(eager=True)
        # A repeated change has the same time, so only the batch's months can hold it.
        months = values_of(changes.select(month), "month")
        fresh = changes
        for sink in (self.applied(), self.rejected()):
            known = sink.where(F.col("month").isin(months) | F.col("month").isNull())
            fresh = fresh.join(known.select(F.col("status_id").alias("seq")), "seq", "left_anti")
        ok, bad = validate_changes(self.base, fresh.select(*changes.columns).checkpoint(eager=True))
        ok = ok.checkpoint(eager=True)
        as_history = [F.col("seq").alias("status_id"), "report_id", F.col("new_status").alias("status"),
                      "note", "changed_by", "changed_at"]
        append(bad.select(*as_history, "reason", month).select(*REJECTED.fieldNames()),
               f"{self.out_dir}/rejected", partition_by=["month"])
        both = self._context(ok).withColumn("_new", F.lit(False)).unionByName(ok.withColumn("_new", F.lit(True)))
        ordered = previous_in_sequence(both, "report_id", ["changed_at", "seq"], "new_status", "old").where("_new")
        before = self.base.reports.select("report_id", F.col("current_status").alias("_before")).dropDuplicates(["report_id"])
        ordered = ordered.join(before, "report_id", "left").withColumn(
            "old", F.when(F.col("is_first"), F.col("_before")).otherwise(F.col("old")))
        note = F.when(
            F.coalesce(F.col("note"), F.lit("")) == "",
            F.concat(F.lit("Status changed from "), F.coalesce("old", F.lit("")), F.lit(" to "),
                     F.col("new_status")),
        ).otherwise(F.col("note"))
        append(ordered.withColumn("note", note).select(*as_history, month).select(*APPLIED.fieldNames()),
               f"{self.out_dir}/status_updates", partition_by=["month"])

    def snapshot(self) -> DataFrame:
        """Per report: status of the latest accepted change by time, and how many were applied."""
        latest = self.applied().groupBy("report_id").agg(
            F.max_by("status", F.struct("changed_at", "status_id")).alias("_last"),
            F.count_distinct("status_id").alias("changes_applied"),
        )
        return self.base.reports.select("report_id", "current_status").join(
            latest, "report_id", "left"
        ).select(
            "report_id",
            F.when(F.col("_last").isNotNull(), F.col("_last")).otherwise(F.col("current_status"))
            .alias("current_status"),
            F.coalesce("changes_applied", F.lit(0)).cast("long").alias("changes_applied"),
        )


def stream_status_changes(base: Tables, source_glob: str, base_path: str | None, out_dir: str,
                          checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply every change available under ``source_glob``; returns the status snapshot."""
    applier = StatusChangeApplier(base, out_dir)
    source = file_stream(base.reports.sparkSession, source_glob, schemas.STATUS_UPDATES, base_path,
                         max_files_per_trigger)
    run_available(source.drop("arrival").writeStream.foreachBatch(applier.process), checkpoint)
    return applier.snapshot()
