"""Jobs about what follows a report: its timeline, work orders, comments, followers and duplicates."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.timefns import DEFAULT_AS_OF, mean_age_caption
from civicflow.operators import areas, dashboards, duplicates, timelines, views, work_orders
from civicflow.operators import maintenance as mt
from civicflow.plans import maintenance_jobs
from civicflow.plans.import_jobs import append_with_ids, write_rows
from civicflow.plans.jobs import SUMMARY_TABLES, tables
from civicflow.session import new_run_dir
from civicflow.sources.tables import Tables

#: The integration account, under which automatic changes are logged.
SYSTEM_USER = 1


def report_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One timeline per report, from its creation to its last comment or work order."""
    return timelines.report_event_log(tables(spark, tables_dir, "reports", "status_updates", "assignments",
                                             "sla_clocks", "comments", "work_orders"))


def time_in_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long reports stay in each status, per category, to find where work waits."""
    return timelines.time_in_status(tables(spark, tables_dir, "reports", "status_updates"))


def backlog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active reports per category at the end of each day, rebuilt from the history."""
    return timelines.backlog_history(tables(spark, tables_dir, "reports", "status_updates"))


def follower_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly digest: each follower's reports whose status changed, and where each now stands."""
    return timelines.follower_digest(
        tables(spark, tables_dir, "subscriptions", "status_updates", "reports", "app_users"), DEFAULT_AS_OF)


def locate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service area whose polygon holds each report's point, to find reports filed under another area."""
    return areas.locate_reports(tables(spark, tables_dir, "reports", "service_areas"))


def owner_department_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The department scorecard for the departments that own the areas, with a caption of the mean age."""
    s = views.report_summaries(tables(spark, tables_dir, *SUMMARY_TABLES, "departments"), with_owner=True)
    card = dashboards.department_scorecard(s, DEFAULT_AS_OF, department=F.col("owner_name"))
    return card.withColumn("age_caption", mean_age_caption("avg_open_age_hours"))


def work_order_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost control per department: orders, estimates against actual costs, overruns and parts."""
    return work_orders.work_order_costs(tables(spark, tables_dir, "departments", "work_orders", "work_parts"))


def work_order_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work orders as a percentage of reports, to check a load."""
    return work_orders.work_order_coverage(tables(spark, tables_dir, "reports", "work_orders"))


def open_work_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open an order for each active, routed report that has none; writes and returns the new orders."""
    t = tables(spark, tables_dir, "reports", "assignments", "work_orders")
    new = append_with_ids(work_orders.open_work_orders(t, DEFAULT_AS_OF), t.work_orders, "work_orders")
    return write_rows(new, new_run_dir(spark, "open_work_orders"), "work_orders")


def attach_default_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give last week's orders without parts their department's default part; writes and returns the new parts."""
    t = tables(spark, tables_dir, "work_orders", "work_parts", "default_parts")
    new = append_with_ids(work_orders.default_parts_of_new_orders(t, DEFAULT_AS_OF), t.work_parts, "work_parts")
    return write_rows(new, new_run_dir(spark, "attach_default_parts"), "work_parts")


def merge_duplicate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge reports of one issue into the oldest id; writes the changed tables and returns one row per group."""
    t = tables(spark, tables_dir, "reports", "status_updates", "subscriptions", "upvotes", "comments")
    run = new_run_dir(spark, "merge_duplicate_reports")
    groups = write_rows(duplicates.suggest_duplicate_groups(t.reports), run, "groups")
    merged = duplicates.merge_reports(t, groups, SYSTEM_USER, DEFAULT_AS_OF)
    merged.status_updates = append_with_ids(merged.status_updates, t.status_updates, "status_updates")
    written = {name: write_rows(rows, run, name) for name, rows in vars(merged).items()}
    return duplicates.merge_summary(groups, duplicates.MergedReports(**written))


def report_detail_lookup(t: Tables, report_ids: Iterable[int], run_dir: str) -> DataFrame:
    """Full record and history of the reports asked for; ids that match none are written to ``not_found``.

    The ids of one page go into the scans as a filter, so that only matching row groups are read.
    """
    wanted = sorted(set(report_ids))
    asked = t.reports.sparkSession.createDataFrame([(i,) for i in wanted], "report_id long")
    chosen = F.col("report_id").isin(wanted)
    found = t.replace(reports=t.reports.where(chosen), status_updates=t.status_updates.where(chosen))
    write_rows(asked.join(found.reports, "report_id", "left_anti"), run_dir, "not_found")
    return views.report_details(found)


def submit_report_forms(t: Tables, forms: DataFrame, run_dir: str) -> DataFrame:
    """Check the forms, create a report from each accepted one and write the rejected ones with their reason.

    ``forms`` has form_id and the columns of a report request; returns the outcome of every form.
    """
    screened = write_rows(mt.screen_forms(t, forms), run_dir, "forms")
    write_rows(screened.where("reason is not null"), run_dir, "rejected_forms")
    maintenance_jobs.create_reports(t, screened.where("reason is null"), run_dir)
    return screened.select("form_id", F.col("reason").isNull().alias("accepted"), "reason", *mt.FORM_TEXTS)
