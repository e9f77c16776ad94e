"""Aggregate metrics over reports, history, clocks and engagement.

Every metric is a partial-then-final aggregation. Where a per-report child
table (history, clocks, engagement) meets the reports, the child side is
reduced per report first: the partial aggregate on the map side collapses a
report with very many rows (a third of the table, say) before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions import status as st
from civicflow.functions import timefns as tf
from civicflow.operators.sequence import previous_in_sequence
from civicflow.sources.tables import Tables


def hotspots(t: Tables) -> DataFrame:
    """Number of reports per (area_id, category_id), every status counted.

    Reports with an unknown area or category count nowhere; empty pairs are
    absent. Ordered by the two ids.
    """
    return (
        t.reports.select("area_id", "category_id")
        .join(t.service_areas.select("area_id"), "area_id", "left_semi")
        .join(t.categories.select("category_id"), "category_id", "left_semi")
        .groupBy("area_id", "category_id")
        .agg(F.count(F.lit(1)).alias("report_count"))
        .orderBy("area_id", "category_id")
    )


def first_done_at(t: Tables) -> DataFrame:
    """Per report, the earliest changed_at of a history row exactly RESOLVED or CLOSED."""
    return (
        t.status_updates.where(st.is_done("status"))
        .groupBy("report_id")
        .agg(F.min("changed_at").alias("finished_at"))
    )


def resolution_spans(t: Tables) -> DataFrame:
    """(report_id, category_id, hours) from creation to first resolution.

    Reports with a null creation time or no resolution are absent; negative
    spans (history stamped before creation) are kept.
    """
    return (
        t.reports.where(F.col("created_at").isNotNull())
        .select("report_id", "category_id", "created_at")
        .join(first_done_at(t), "report_id")
        .select(
            "report_id", "category_id", "created_at", "finished_at",
            tf.micros_between("finished_at", "created_at").alias("span_micros"),
        )
    )


def avg_resolution_days(t: Tables) -> DataFrame:
    """Mean days from acceptance to the latest resolution, over inactive accepted assignments.

    One row; 0.0 when there is nothing to average. The mean is rounded half
    up to two decimals.
    """
    accepted = (
        t.assignments.where(~F.col("is_active") & F.col("accepted_at").isNotNull())
        .select("report_id", "accepted_at")
        .distinct()
    )
    resolved = (
        t.status_updates.where(st.is_done("status"))
        .groupBy("report_id")
        .agg(F.max("changed_at").alias("resolved_at"))
    )
    spans = accepted.join(resolved, "report_id").select(
        tf.micros_between("resolved_at", "accepted_at").alias("m")
    )
    mean_days = F.try_divide(F.sum(F.col("m").cast("decimal(38,0)")).cast("double"), F.count(F.lit(1))) / F.lit(float(tf.MICROS_PER_DAY))
    return spans.groupBy().agg(
        F.coalesce(tf.round_half_up(mean_days, 2), F.lit(0.0)).cast("double")
        .alias("avg_resolution_days")
    )


def sla_breach_ratio(t: Tables) -> DataFrame:
    """Share of SLA clocks with the stored breach flag set; null for no clocks."""
    return t.sla_clocks.groupBy().agg(
        F.try_divide(F.count_if(F.col("breached")), F.count(F.lit(1))).cast("double")
        .alias("breach_ratio")
    )


def status_breakdown(summaries: DataFrame) -> DataFrame:
    """Reports per upper-cased status (UNKNOWN for null or empty), scaled to the largest."""
    counts = summaries.groupBy(st.status_key("current_status").alias("status")).agg(
        F.count(F.lit(1)).alias("report_count")
    )
    top = F.max("report_count").over(Window.partitionBy())
    return counts.select(
        "status", "report_count",
        (F.lit(100.0) * F.col("report_count") / top).alias("pct_of_max"),
    )


def resolution_hours_by_category(t: Tables) -> DataFrame:
    """Per category name: resolved reports, mean hours to first resolution, and how many within 48 h."""
    cats = t.categories.select("category_id", F.col("name").alias("category_name"))
    return (
        resolution_spans(t)
        .join(cats, "category_id")
        .groupBy("category_name")
        .agg(
            F.count(F.lit(1)).alias("resolved"),
            (F.try_divide(F.sum(F.col("span_micros").cast("decimal(38,0)")).cast("double"), F.count(F.lit(1)))
             / F.lit(float(tf.MICROS_PER_HOUR)))
            .alias("mean_hours"),
            F.count_if(F.col("span_micros") <= F.lit(48 * tf.MICROS_PER_HOUR)).alias("within_48h"),
        )
    )


def department_sla_compliance(t: Tables) -> DataFrame:
    """Stored breach rate of SLA clocks per department owning the report's area."""
    areas = t.service_areas.select("area_id", "dept_id")
    depts = t.departments.select("dept_id", F.col("name").alias("dept"))
    per_report = t.sla_clocks.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("breached")).alias("b")
    )
    return (
        t.reports.select("report_id", "area_id")
        .join(areas, "area_id")
        .join(depts, "dept_id")
        .join(per_report, "report_id")
        .groupBy("dept_id", "dept")
        .agg(F.sum("n").alias("clocks"), F.sum("b").alias("breached"))
        .select("dept_id", "dept", "clocks", "breached",
                F.try_divide(F.col("breached"), F.col("clocks")).cast("double").alias("breach_ratio"))
    )


def assignee_workload(t: Tables) -> DataFrame:
    """Per assignee: active assignments, those on still-active reports, and the oldest."""
    users = t.app_users.select(F.col("user_id").alias("assignee_user_id"),
                               F.col("name").alias("assignee_name"))
    statuses = t.reports.select("report_id", "current_status")
    per_user = (
        t.assignments.where(F.col("is_active") & F.col("assignee_user_id").isNotNull())
        .select("report_id", "assignee_user_id", "assigned_at")
        .join(statuses, "report_id", "left")
        .groupBy("assignee_user_id")
        .agg(
            F.count(F.lit(1)).alias("active_assignments"),
            F.count_if(st.is_active("current_status")).alias("on_active_reports"),
            F.min("assigned_at").alias("oldest_assigned_at"),
        )
    )
    return per_user.join(users, "assignee_user_id", "left").select(
        "assignee_user_id", "assignee_name", "active_assignments", "on_active_reports",
        "oldest_assigned_at",
    )


def monthly_volume_by_category(t: Tables) -> DataFrame:
    """Reports per UTC month and category name, with how many are now RESOLVED or CLOSED."""
    cats = t.categories.select("category_id", F.col("name").alias("category_name"))
    return (
        t.reports.where(F.col("created_at").isNotNull())
        .join(cats, "category_id")
        .groupBy(tf.utc_month("created_at").alias("month"), "category_name")
        .agg(
            F.count(F.lit(1)).alias("report_count"),
            F.count_if(st.is_done("current_status")).alias("done_count"),
        )
    )


def engagement_by_area(t: Tables) -> DataFrame:
    """Per area: its reports, distinct followers and distinct upvoters across them.

    Engagement rows are first reduced to distinct (area, user) pairs; the
    report -> area lookup is a join between growing tables on report_id.
    """
    areas = t.service_areas.select("area_id", F.col("name").alias("area_name"))
    report_area = t.reports.select("report_id", "area_id").join(
        areas.select("area_id"), "area_id", "left_semi"
    )
    per_area = report_area.groupBy("area_id").agg(F.count(F.lit(1)).alias("reports"))

    def distinct_users(df: DataFrame, name: str) -> DataFrame:
        return (
            df.select("report_id", "user_id").distinct()
            .join(report_area, "report_id")
            .select("area_id", "user_id").distinct()
            .groupBy("area_id").agg(F.count(F.lit(1)).alias(name))
        )

    return (
        per_area.join(areas, "area_id")
        .join(distinct_users(t.subscriptions, "followers"), "area_id", "left")
        .join(distinct_users(t.upvotes, "upvoters"), "area_id", "left")
        .select(
            "area_id", "area_name", "reports",
            F.coalesce("followers", F.lit(0)).alias("followers"),
            F.coalesce("upvoters", F.lit(0)).alias("upvoters"),
        )
    )


def first_response_time(t: Tables) -> DataFrame:
    """Mean minutes from creation to the earliest history row that is not SUBMITTED."""
    first = (
        t.status_updates.where(F.col("status").isNotNull() & (F.col("status") != "SUBMITTED"))
        .groupBy("report_id")
        .agg(F.min("changed_at").alias("first_response_at"))
    )
    spans = (
        t.reports.where(F.col("created_at").isNotNull())
        .select("report_id", "created_at")
        .join(first, "report_id")
        .select(tf.micros_between("first_response_at", "created_at").alias("m"))
    )
    return spans.groupBy().agg(
        F.count(F.lit(1)).alias("reports_counted"),
        (F.try_divide(F.sum(F.col("m").cast("decimal(38,0)")).cast("double"), F.count(F.lit(1))) / F.lit(float(tf.MICROS_PER_MINUTE)))
        .alias("avg_first_response_minutes"),
    )


def on_time_completion(t: Tables, hours: int = 48) -> DataFrame:
    """Share of resolved reports whose first resolution came within ``hours`` (limit included)."""
    spans = resolution_spans(t)
    limit = F.lit(hours * tf.MICROS_PER_HOUR)
    return spans.groupBy().agg(
        F.count(F.lit(1)).alias("resolved_reports"),
        F.count_if(F.col("span_micros") <= limit).alias("on_time"),
    ).select(
        "resolved_reports", "on_time",
        F.when(F.col("resolved_reports") > 0,
               F.lit(100.0) * F.col("on_time") / F.col("resolved_reports")).alias("on_time_pct"),
    )


def approx_distinct_reporters_by_area(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Per area_id in reports: exact report count and a HyperLogLog++ estimate of distinct creators.

    ``rsd`` is the sketch's relative standard deviation; 0.01 keeps estimates
    well within 5% while each partial sketch stays a few kilobytes.
    """
    return t.reports.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.approx_count_distinct("created_by", rsd).alias("approx_reporters"),
    )


def approx_resolution_quantiles(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Per category_id: resolved reports and approximate median and 90th percentile hours.

    ``percentile_approx`` merges Greenwald-Khanna summaries per partition, so
    a heavy category never gathers its values in one place; with the given
    accuracy the rank error is at most 1/accuracy of the group size.
    """
    hours = F.col("span_micros") / F.lit(float(tf.MICROS_PER_HOUR))
    return (
        resolution_spans(t)
        .groupBy("category_id")
        .agg(
            F.count(F.lit(1)).alias("resolved"),
            F.percentile_approx(hours, [0.5, 0.9], accuracy).alias("q"),
        )
        .select("category_id", "resolved",
                F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"))
    )


def reopen_rate(t: Tables) -> DataFrame:
    """Per category name: reports ever resolved, reports reopened after a resolution, and the share.

    A reopening is a history row with an active status whose previous row of
    the same report (by changed_at, then status_id; repeated rows once) is
    RESOLVED or CLOSED. The previous row comes from the range-partitioned
    lookup, so a report with a very long history is split across tasks.
    """
    history = t.status_updates.dropDuplicates(["status_id"]).select(
        "report_id", "status", "changed_at", "status_id")
    ordered = previous_in_sequence(history, "report_id", ["changed_at", "status_id"], "status",
                                   "previous_status")
    per_report = ordered.groupBy("report_id").agg(
        F.max(st.is_done("status").cast("int")).alias("resolved"),
        F.max((st.is_active("status") & st.is_done("previous_status")).cast("int")).alias("reopened"),
    ).where(F.col("resolved") == 1)
    cats = t.categories.select("category_id", F.col("name").alias("category_name"))
    return (
        t.reports.select("report_id", "category_id")
        .join(per_report, "report_id")
        .join(cats, "category_id")
        .groupBy("category_name")
        .agg(F.count(F.lit(1)).alias("resolved_reports"),
             F.sum("reopened").cast("long").alias("reopened_reports"))
        .select("category_name", "resolved_reports", "reopened_reports",
                (F.lit(100.0) * F.col("reopened_reports") / F.col("resolved_reports"))
                .alias("reopen_pct"))
    )


def assignment_handoffs(t: Tables) -> DataFrame:
    """Per report with assignments: routing episodes, hand-offs and the mean gap between episodes.

    The mean gap between consecutive episodes (ordered by assigned_at)
    telescopes to (last - first) / (episodes - 1), so it is a plain
    aggregation with no window; null when there was a single episode.
    """
    per_report = t.assignments.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.min("assigned_at").alias("first_assigned_at"),
        F.max("assigned_at").alias("last_assigned_at"),
    )
    span = tf.micros_between("last_assigned_at", "first_assigned_at") / F.lit(float(tf.MICROS_PER_HOUR))
    return per_report.select(
        "report_id", "episodes", (F.col("episodes") - 1).alias("handoffs"),
        "first_assigned_at", "last_assigned_at",
        F.when(F.col("episodes") > 1, span / (F.col("episodes") - 1)).alias("mean_gap_hours"),
    )
