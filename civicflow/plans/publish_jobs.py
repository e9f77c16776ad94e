"""Jobs that bring all tables from one consistent state to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions import status as st
from civicflow.operators import maintenance as mt
from civicflow.operators import references
from civicflow.plans.import_jobs import append_with_ids, run_import, with_import, write_rows
from civicflow.plans.jobs import tables
from civicflow.session import new_run_dir
from civicflow.sources.tables import Tables
from civicflow.sources.versions import publish_version, read_version


def quarantine_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every table without rows that refer to nothing or depend on such rows; count what is set aside."""
    t = tables(spark, tables_dir, *references.TABLE_ORDER)
    run = new_run_dir(spark, "quarantine_orphans")
    # A table's folder is named as readers of a table set expect it.
    keep = lambda name, df: write_rows(df, run, f"{name}.parquet" if name.startswith("tables/") else name)
    return references.orphan_summary(t, *references.set_aside_orphans(t, keep))


def next_tables(t: Tables, requests: DataFrame, changes: DataFrame, run_dir: str, changes_are_logged: bool = False,
                drop_status: str = "MERGED") -> Tables:
    """The tables after an import of the feed, new reports, status changes and deletions, in this order.

    Requests and changes are judged by the tables as they were. With
    ``changes_are_logged`` the history holds the changes already. Reports that
    then have ``drop_status`` go, with every row that leads to them.
    """
    imported = run_import(t, t.feed_311, f"{run_dir}/imported")
    grown = with_import(t, imported)
    created = mt.create_reports(t.replace(reports=grown.reports), requests)  # ids follow those of the import
    applied = mt.apply_status_changes(t, changes)
    write_rows(created.rejected, run_dir, "rejected_requests")
    write_rows(applied.rejected, run_dir, "rejected_changes")
    history = {"created": created.status_updates} | ({} if changes_are_logged else {"changed": applied.status_updates.drop("seq")})
    for name, rows in history.items():
        added = write_rows(append_with_ids(rows, grown.status_updates, "status_updates"), run_dir, f"history_{name}")
        grown = grown.replace(status_updates=grown.status_updates.unionByName(added))
    # Most changes leave a report with the status it has; only the others are looked up for whole rows.
    before = t.reports.select("report_id", F.col("current_status").alias("before"))
    changed = write_rows(
        applied.snapshot.join(before, "report_id").where(~F.col("current_status").eqNullSafe(F.col("before"))).select(
            "report_id", F.col("current_status").alias("now"), F.lit(True).alias("changed")), run_dir, "changed_reports")
    older = t.reports.join(changed, "report_id", "left").withColumn(
        "current_status", F.when(F.col("changed"), F.col("now")).otherwise(F.col("current_status"))).select(*t.reports.columns)
    reports = older.unionByName(imported.reports).unionByName(created.reports)
    ids = reports.where(F.col("current_status") == drop_status).select("report_id")
    return references.delete_with_dependents(grown.replace(reports=reports), "reports", ids)


def publish_tables(t: Tables, requests: DataFrame, changes: DataFrame, root: str, changes_are_logged: bool = False) -> DataFrame:
    """Publish the next version of all tables below ``root``; per area, its reports before and after."""
    spark = t.reports.sparkSession
    version = publish_version(next_tables(t, requests, changes, new_run_dir(spark, "publish_tables"), changes_are_logged), root)
    new = read_version(spark, root, version).reports
    count = lambda of: F.count_if(of).alias
    both = t.reports.select("area_id", "current_status", F.lit(False).alias("new")).unionByName(
        new.select("area_id", "current_status", F.lit(True).alias("new")))
    return both.groupBy("area_id").agg(count(~F.col("new"))("reports_before"), count(F.col("new"))("reports_after"),
                                       count(F.col("new") & st.is_active("current_status"))("active_after"))
