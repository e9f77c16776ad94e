"""Maintenance jobs: create, change, delete, flag and derive rows in bulk.

Each job writes what it adds or prunes under a fresh run folder and returns
the rows its caller asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.timefns import DEFAULT_AS_OF
from civicflow.operators import keys
from civicflow.operators import maintenance as mt
from civicflow.plans.import_jobs import append_with_ids, write_rows
from civicflow.plans.jobs import tables
from civicflow.session import new_run_dir
from civicflow.sources import schemas
from civicflow.sources.tables import Tables


def _no_rows(df: DataFrame, id_col: str) -> DataFrame:
    """An empty table with only ``id_col``: ids of a new table start at 1."""
    return df.limit(0).select(F.lit(0).cast("long").alias(id_col))


def conform_rows(df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Incoming report rows cast to the declared report schema, omitted columns defaulted."""
    return mt.conform(df, "reports", as_of)


def create_reports(t: Tables, requests: DataFrame, run_dir: str, as_of=DEFAULT_AS_OF,
                   form_rules: bool = False) -> DataFrame:
    """Create reports from requests; writes reports, their first history rows and rejects.

    ``form_rules`` also asks for a title, an address and a description, as the public form does.
    """
    created = mt.create_reports(t, requests, as_of, form_rules)
    reports = write_rows(created.reports, run_dir, "reports")
    write_rows(append_with_ids(created.status_updates, t.status_updates, "status_updates"),
               run_dir, "status_updates")
    write_rows(created.rejected, run_dir, "rejected")
    return reports


def apply_status_changes(t: Tables, changes: DataFrame, run_dir: str) -> DataFrame:
    """Apply changes; writes the appended history and the rejects, returns the new snapshot."""
    applied = mt.apply_status_changes(t, changes)
    history = applied.status_updates.drop("seq")
    write_rows(append_with_ids(history, t.status_updates, "status_updates"), run_dir,
               "status_updates")
    write_rows(applied.rejected, run_dir, "rejected")
    return applied.snapshot


def append_engagement(t: Tables, incoming: DataFrame, run_dir: str) -> DataFrame:
    """Append new follow requests to subscriptions; returns the added pairs."""
    added = mt.append_engagement(t.subscriptions, incoming)
    written = write_rows(append_with_ids(added, t.subscriptions, "subscriptions"), run_dir,
                         "subscriptions")
    return written.select("report_id", "user_id", "created_at")


def delete_reports(spark: SparkSession, tables_dir: str, status: str = "MERGED") -> DataFrame:
    """Cascade-delete every report whose status is exactly ``status``; writes the pruned tables."""
    t = tables(spark, tables_dir, "reports", *mt.CHILD_TABLES)
    ids = t.reports.where(F.col("current_status") == status).select("report_id")
    result = mt.delete_reports(t, ids)
    run = new_run_dir(spark, "delete_reports")
    written = {name: write_rows(df, run, name) for name, df in result.tables.items()}
    write_rows(result.rejected_ids, run, "rejected_ids")
    return mt.deletion_summary(t, mt.DeletedReports(tables=written, rejected_ids=result.rejected_ids))


def mark_breached(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag every clock of ACTIVE reports that have an overdue clock, at as_of - 1 hour."""
    return mt.mark_breached(tables(spark, tables_dir, "sla_clocks", "reports"), DEFAULT_AS_OF)


def expand_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One history row per step of the path to each report's current status, ``step_hours`` apart."""
    return mt.expand_lifecycle(tables(spark, tables_dir, "reports", "app_users"))


def build_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbox rows for every subscriber of an existing report; the outbox is written."""
    t = tables(spark, tables_dir, "subscriptions", "reports")
    outbox = mt.build_notifications(t.subscriptions, t.reports, channel="EMAIL")
    run = new_run_dir(spark, "build_notifications")
    numbered = keys.assign_ids(outbox, _no_rows(outbox, "notif_id"), "notif_id",
                               ["report_id", "recipient_user_id"])
    written = write_rows(numbered.select(*schemas.NOTIFICATIONS.fieldNames()), run, "notifications")
    return written.select("report_id", "recipient_user_id", "channel", "payload", "sent_at", "status")
