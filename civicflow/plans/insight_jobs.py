"""Jobs that rank, compare and level: relevance search, waits, bursts, shared residents, workloads, the outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators import insights, ranking, recurrence, workload
from civicflow.plans.import_jobs import append_with_ids, write_rows
from civicflow.plans.jobs import tables
from civicflow.session import new_run_dir

SEARCHES = ("dark street lamp", "Water leak near HARBOR", "child tripped, broken curb", "café")


def ranked_report_search(spark: SparkSession, tables_dir: str, queries=SEARCHES, k: int = 20) -> DataFrame:
    """Index all reports, then return the most relevant ones for each query."""
    index = ranking.write_word_index(tables(spark, tables_dir, "reports").reports, new_run_dir(spark, "word_index"))
    return ranking.rank_reports(index, list(queries), k)


def resolution_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long reports of each category stay open, those still open included."""
    return insights.resolution_curves(tables(spark, tables_dir, "reports", "status_updates"))


def emerging_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The block of the city where each category has lately had far more reports than expected."""
    return insights.emerging_hotspots(tables(spark, tables_dir, "reports"))


def recurring_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved reports whose issue was reported again nearby within 90 days."""
    return recurrence.recurring_issues(tables(spark, tables_dir, "reports", "status_updates"))


def status_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of two to five statuses that at least one report in a hundred goes through."""
    sequences = recurrence.status_sequences(tables(spark, tables_dir, "status_updates").status_updates)
    return recurrence.common_paths(write_rows(sequences, new_run_dir(spark, "status_paths"), "sequences"))


def resident_overlap(spark: SparkSession, tables_dir: str, start: str = "2025-03-01", end: str = "2025-09-01") -> DataFrame:
    """Write a summary of residents per area and day, then estimate from it how many report in two areas."""
    summaries = insights.resident_summaries(tables(spark, tables_dir, "reports").reports)
    return insights.resident_overlap(write_rows(summaries, new_run_dir(spark, "resident_summaries"), "residents"), start, end)


def balanced_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give all waiting reports to staff, write the assignments, and return everyone's load."""
    t = tables(spark, tables_dir, "reports", "service_areas", "assignments", "app_users")
    run = new_run_dir(spark, "balanced_assignment")
    waiting = write_rows(workload.waiting_reports(t), run, "waiting")
    loads = write_rows(workload.level_loads(t, waiting.count()), run, "loads")
    write_rows(append_with_ids(workload.hand_out(waiting, loads), t.assignments, "assignments"), run, "assignments")
    return loads


def notification_spread(outbox: DataFrame) -> DataFrame:
    """Messages of the outbox by delivery status."""
    return outbox.groupBy("status").agg(F.count(F.lit(1)).alias("messages"))
