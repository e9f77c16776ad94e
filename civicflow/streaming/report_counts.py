"""Dashboard counts kept current from streams of reports and status changes, without counting all reports again.

Each micro-batch notes how the reports it touches stood before and stand now,
and appends the difference to a small table of signed changes, whose sums are
the counts. A change may come before its report. A micro-batch that is run
again writes equal rows, which count once. The tables belong to the stream's
progress: start both anew or neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.functions.status import is_known_status
from civicflow.sources import schemas
from civicflow.streaming.common import append, file_stream, run_available, sink_table

REPORT = T.StructType().add("area_id", "long").add("severity_id", "long").add("current_status", "string")
CHANGE = T.StructType().add("changed_at", "timestamp").add("status_id", "long").add("status", "string")
STANDS = T.StructType().add("report_id", "long").add("report", REPORT).add("change", CHANGE)
TOUCHED = T.StructType([*STANDS.fields]).add("old_report", REPORT).add("old_change", CHANGE)
SIGNED = T.StructType().add("batch", "long").add("area_id", "long").add("severity_id", "long").add("status", "string").add("reports", "long")
#: After so many micro-batches, how all reports stand is written as one table, so that later ones read no more than these.
EVERY = 20


def _latest(rows: DataFrame) -> DataFrame:
    """How each report stands: its own row, and its last change by time.

    Finding the greatest of nested values sorts all rows of a task, so rows are first dealt into
    partitions of bounded size. They go by a hash of the report, which lets AQE split those of a report
    with very many changes.
    """
    return rows.withColumn("part", F.hash("report_id")).hint("rebalance", "part").groupBy("report_id").agg(
        F.max("report").alias("report"), F.max("change").alias("change"))


def _group(report: str, change: str) -> Column:
    status = F.upper(F.coalesce(f"{change}.status", f"{report}.current_status"))
    return F.struct(F.col(f"{report}.area_id").alias("area_id"), F.col(f"{report}.severity_id").alias("severity_id"),
                    F.coalesce(F.nullif(status, F.lit("")), F.lit("UNKNOWN")).alias("status"))


class ReportCounter:
    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.out_dir = spark, out_dir.rstrip("/")

    def _before(self, batch: int, start: int) -> DataFrame:
        """How reports stood before ``batch``, from the whole table at ``start`` and what came since."""
        rows = sink_table(self.spark, f"{self.out_dir}/whole/{start}", STANDS)
        for i in range(start, batch):
            rows = rows.unionByName(sink_table(self.spark, f"{self.out_dir}/touched/{i}", TOUCHED).select(*STANDS.fieldNames()))
        return _latest(rows)

    def process(self, rows: DataFrame, batch: int) -> None:
        start = batch - batch % EVERY
        if batch and batch == start:
            append(self._before(batch, batch - EVERY), f"{self.out_dir}/whole/{batch}")
        old = self._before(batch, start).select("report_id", F.col("report").alias("old_report"), F.col("change").alias("old_change"))
        both = _latest(rows).join(old, "report_id", "left")
        append(both.select("report_id", F.coalesce("old_report", "report").alias("report"), F.greatest("old_change", "change").alias("change"),
                           "old_report", "old_change"), f"{self.out_dir}/touched/{batch}")
        touched = sink_table(self.spark, f"{self.out_dir}/touched/{batch}", TOUCHED).repartition("report_id").dropDuplicates(["report_id"])
        signed = lambda report, change, n: F.when(F.col(report).isNotNull(), F.struct(_group(report, change).alias("g"), F.lit(n).alias("n")))
        moved = touched.select(F.explode(F.array(signed("old_report", "old_change", -1), signed("report", "change", 1))).alias("m")).where("m is not null")
        totals = moved.groupBy("m.g").agg(F.sum("m.n").alias("reports")).where("reports != 0")
        append(totals.select(F.lit(batch).cast("long").alias("batch"), "g.*", "reports").coalesce(1),  # one file, so readers see all of it or none
               f"{self.out_dir}/signed")

    def counts(self) -> DataFrame:
        """(area_id, severity_id, status, reports) as far as the streams have come; may be read at any time."""
        signed = sink_table(self.spark, f"{self.out_dir}/signed", SIGNED).distinct()
        return signed.groupBy("area_id", "severity_id", "status").agg(F.sum("reports").alias("reports")).where("reports != 0")


def stream_report_counts(app_users: DataFrame, reports: str, changes: str, base_path: str | None, out_dir: str,
                         checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in all reports and status changes available under the two paths; returns the counts.

    Changes to an unknown status or by an unknown user are left out.
    """
    spark = app_users.sparkSession
    counter = ReportCounter(spark, out_dir)
    made = file_stream(spark, reports, schemas.REPORTS, base_path, max_files_per_trigger).select(
        "report_id", F.struct("area_id", "severity_id", "current_status").alias("report"), F.lit(None).cast(CHANGE).alias("change"))
    changed = file_stream(spark, changes, schemas.STATUS_UPDATES, base_path, max_files_per_trigger).where(is_known_status("status")).join(
        app_users.select(F.col("user_id").alias("changed_by")), "changed_by", "left_semi").select(
        "report_id", F.lit(None).cast(REPORT).alias("report"), F.struct("changed_at", "status_id", "status").alias("change"))
    run_available(made.unionByName(changed).writeStream.foreachBatch(counter.process), checkpoint)
    return counter.counts()
