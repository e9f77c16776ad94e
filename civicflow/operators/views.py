"""The report views every dashboard and API reads.

All joins to the four dimensions are broadcast hash joins (the dimensions
are size-checked when loaded); joins between growing tables pre-aggregate
the child side per report first, so a report with very many child rows
never multiplies the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions import status as st
from civicflow.functions import timefns as tf
from civicflow.sources.tables import Tables

SUMMARY_COLUMNS = (
    "report_id", "title", "current_status", "created_at",
    "category_name", "area_name", "severity_label",
)


def report_summaries(t: Tables, with_owner: bool = False) -> DataFrame:
    """Report rows joined to their area, category and severity names.

    Reports whose area, category or severity does not exist are left out
    (inner joins). This is the input of every dashboard. ``with_owner`` adds
    owner_name, the department that owns the area, null if it does not exist.
    """
    areas = t.service_areas.select("area_id", F.col("name").alias("area_name"), "dept_id")
    if with_owner:
        areas = areas.join(t.departments.select("dept_id", F.col("name").alias("owner_name")), "dept_id", "left")
    cats = t.categories.select("category_id", F.col("name").alias("category_name"))
    sevs = t.severities.select("severity_id", F.col("label").alias("severity_label"))
    return (
        t.reports.select("report_id", "title", "current_status", "created_at",
                         "area_id", "category_id", "severity_id")
        .join(areas, "area_id")
        .join(cats, "category_id")
        .join(sevs, "severity_id")
        .select(*SUMMARY_COLUMNS, *(["owner_name"] if with_owner else []))
    )


def report_overview(t: Tables) -> DataFrame:
    """Each report with category, severity, area, the area's department and its creator.

    Inner joins throughout. The four dimensions broadcast; the creator join
    is between two growing tables, so it is left to the planner (sort-merge
    or, with AQE, broadcast once the user side is measured small).
    """
    areas = t.service_areas.select("area_id", F.col("name").alias("service_area"), "dept_id")
    depts = t.departments.select("dept_id", F.col("name").alias("dept"))
    cats = t.categories.select("category_id", F.col("name").alias("category"))
    sevs = t.severities.select("severity_id", F.col("label").alias("severity"),
                               F.col("weight").alias("severity_weight"))
    users = t.app_users.select(F.col("user_id").alias("created_by"),
                               F.col("name").alias("created_by_name"))
    return (
        t.reports.join(cats, "category_id")
        .join(sevs, "severity_id")
        .join(areas, "area_id")
        .join(depts, "dept_id")
        .join(users, "created_by")
        .select(
            "report_id", "title", "current_status", "created_at", "latitude", "longitude",
            "geohash", "address", "category_id", "category", "severity_id", "severity",
            "severity_weight", "area_id", "service_area", "dept_id", "dept",
            "created_by", "created_by_name",
        )
    )


def active_assignments(t: Tables) -> DataFrame:
    """Every assignment row whose is_active flag is true, unchanged."""
    return t.assignments.where(F.col("is_active"))


def sla_status(t: Tables, as_of: str | dt.datetime = tf.DEFAULT_AS_OF) -> DataFrame:
    """Each SLA clock with its report's title, category and severity and signed time left.

    seconds_to_deadline = target_due_at - as_of, negative once past due.
    """
    cats = t.categories.select("category_id", F.col("name").alias("category"))
    sevs = t.severities.select("severity_id", F.col("label").alias("severity"))
    reports = (
        t.reports.select("report_id", "title", "category_id", "severity_id")
        .join(cats, "category_id")
        .join(sevs, "severity_id")
    )
    return (
        t.sla_clocks.join(reports, "report_id")
        .select(
            "sla_id", "report_id", "title", "category", "severity", "target_due_at",
            "breached", "breached_at",
            tf.seconds_between("target_due_at", tf.instant(as_of)).alias("seconds_to_deadline"),
        )
    )


def dept_workload(t: Tables) -> DataFrame:
    """Active, assigned and breached report counts per area-owning department.

    The view's join multiplies a report by its active assignments and its
    clocks, and counts join rows. We reproduce those counts without the
    fan-out: per report, a = active assignments, c = clocks, b = breached
    clocks; the report contributes max(a,1)*max(c,1) join rows, of which
    a*max(c,1) have an assignment and max(a,1)*b a breached clock.
    Departments with nothing show zeros.
    """
    active = (
        t.assignments.where(F.col("is_active"))
        .groupBy("report_id").agg(F.count(F.lit(1)).alias("a"))
    )
    clocks = t.sla_clocks.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("c"),
        F.count_if(F.col("breached")).alias("b"),
    )
    areas = t.service_areas.select("area_id", "dept_id")
    per_report = (
        t.reports.select("report_id", "area_id", "current_status")
        .join(areas, "area_id")
        .join(active, "report_id", "left")
        .join(clocks, "report_id", "left")
        .select(
            "dept_id",
            "current_status",
            F.coalesce("a", F.lit(0)).alias("a"),
            F.coalesce("c", F.lit(0)).alias("c"),
            F.coalesce("b", F.lit(0)).alias("b"),
        )
    )
    a1 = F.greatest(F.col("a"), F.lit(1))
    c1 = F.greatest(F.col("c"), F.lit(1))
    per_dept = per_report.groupBy("dept_id").agg(
        F.sum(F.when(st.is_active("current_status"), a1 * c1).otherwise(0)).alias("open_reports"),
        F.sum(F.col("a") * c1).alias("assigned_reports"),
        F.sum(a1 * F.col("b")).alias("breached_reports"),
    )
    return (
        t.departments.select("dept_id", F.col("name").alias("dept"))
        .join(per_dept, "dept_id", "left")
        .select(
            "dept_id", "dept",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
              for c in ("open_reports", "assigned_reports", "breached_reports")],
        )
    )


def report_engagement(t: Tables) -> DataFrame:
    """Distinct subscribers and distinct upvoters for every report (0 when none).

    Each side is reduced to distinct (report, user) pairs and counted per
    report before the join, so a heavily followed report adds no fan-out.
    """
    def distinct_users(df: DataFrame, name: str) -> DataFrame:
        return (
            df.select("report_id", "user_id").distinct()
            .groupBy("report_id").agg(F.count(F.lit(1)).alias(name))
        )

    return (
        t.reports.select("report_id")
        .join(distinct_users(t.subscriptions, "subscribers"), "report_id", "left")
        .join(distinct_users(t.upvotes, "upvotes"), "report_id", "left")
        .select(
            "report_id",
            F.coalesce("subscribers", F.lit(0)).alias("subscribers"),
            F.coalesce("upvotes", F.lit(0)).alias("upvotes"),
        )
    )


def report_details(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Nested detail record per report with its full status history, oldest first.

    History is collected per report before the join, so reports without
    history get an empty array, never null. Repeated history rows are exact
    copies, so collecting a set of whole rows drops them inside the
    aggregation itself, without a separate de-duplication shuffle.
    ``ids`` (a frame with a report_id column) restricts the reports.
    """
    reports = t.reports
    if ids is not None:
        reports = reports.join(ids.select("report_id").distinct(), "report_id", "left_semi")
    cats = t.categories.select(
        "category_id",
        F.struct("category_id", "name", "description", "default_sla_hours").alias("category"),
    )
    areas = t.service_areas.select(
        F.col("area_id").alias("area_key"), F.struct("area_id", "name").alias("service_area")
    )
    sevs = t.severities.select(
        F.col("severity_id").alias("severity_key"),
        F.struct("severity_id", "label", F.col("weight").cast("double").alias("weight"))
        .alias("severity"),
    )
    history = (
        t.status_updates
        .groupBy("report_id")
        .agg(
            F.array_sort(
                F.collect_set(F.struct("changed_at", "status_id", "status", "note"))
            ).alias("h")
        )
        .select(
            "report_id",
            F.transform(
                "h",
                lambda x: F.struct(
                    x["status_id"].alias("status_id"),
                    x["status"].alias("status"),
                    x["note"].alias("note"),
                    x["changed_at"].alias("changed_at"),
                ),
            ).alias("status_history"),
        )
    )
    empty = F.array().cast("array<struct<status_id:bigint,status:string,note:string,changed_at:timestamp>>")
    return (
        reports.join(cats, "category_id", "left")
        .join(areas, reports["area_id"] == areas["area_key"], "left")
        .join(sevs, reports["severity_id"] == sevs["severity_key"], "left")
        .join(history, "report_id", "left")
        .select(
            "report_id", "title", "description",
            F.col("latitude").cast("double").alias("latitude"),
            F.col("longitude").cast("double").alias("longitude"),
            "address", "current_status", "created_at",
            "category", "service_area", "severity",
            F.coalesce("status_history", empty).alias("status_history"),
        )
    )


def register_views(spark: SparkSession, t: Tables,
                   as_of: str | dt.datetime = tf.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Register the five views as temporary views for ad-hoc SQL; returns them by name."""
    views = {
        "v_report_overview": report_overview(t),
        "v_assignment_active": active_assignments(t),
        "v_sla_status": sla_status(t, as_of),
        "v_dept_workload": dept_workload(t),
        "v_report_engagement": report_engagement(t),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views
