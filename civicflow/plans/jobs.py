"""Runnable jobs: each takes a session and the folder holding the tables.

A job loads only the tables it reads (their schemas are enforced), runs one
operator chain and returns a lazy DataFrame. Jobs that also write side
tables (panels, quarantines, appended rows) write them under a fresh run
folder from ``civicflow.session.new_run_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.functions.timefns import DEFAULT_AS_OF
from civicflow.operators import dashboards, duplicates, learning, metrics, quality, search, views
from civicflow.session import new_run_dir
from civicflow.sources import csv
from civicflow.sources.tables import Tables, load_tables, table_row_counts

SUMMARY_TABLES = ("reports", "service_areas", "categories", "severities")


def tables(spark: SparkSession, tables_dir: str, *names: str) -> Tables:
    """Load the bundle, enforcing the schemas of the named tables."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return load_tables(spark, tables_dir, names=names or None)


def summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows joined to their area, category and severity names."""
    return views.report_summaries(tables(spark, tables_dir, *SUMMARY_TABLES))


def load_table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed scan of every table, with row counts; a schema mismatch fails the job."""
    return table_row_counts(spark, tables_dir)


def hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of reports per (area_id, category_id), every status counted."""
    return metrics.hotspots(tables(spark, tables_dir, "reports", "service_areas", "categories"))


# ---- views -----------------------------------------------------------------

OVERVIEW_TABLES = ("reports", "categories", "severities", "service_areas", "departments",
                   "app_users")


def report_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows joined to their area, category and severity names; the dashboards' input."""
    return summaries(spark, tables_dir)


def report_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report with category, severity, area, the area's department and its creator."""
    return views.report_overview(tables(spark, tables_dir, *OVERVIEW_TABLES))


def active_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every assignment row whose is_active flag is true, unchanged."""
    return views.active_assignments(tables(spark, tables_dir, "assignments"))


def sla_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each SLA clock with its report's title, category and severity and signed time left."""
    t = tables(spark, tables_dir, "reports", "categories", "severities", "sla_clocks")
    return views.sla_status(t, DEFAULT_AS_OF)


def dept_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active, assigned and breached report counts per area-owning department."""
    t = tables(spark, tables_dir, "departments", "service_areas", "reports", "assignments",
               "sla_clocks")
    return views.dept_workload(t)


def report_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct subscribers and distinct upvoters for every report (0 when none)."""
    return views.report_engagement(tables(spark, tables_dir, "reports", "subscriptions", "upvotes"))


def report_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested detail record per report with its full status history, oldest first."""
    t = tables(spark, tables_dir, "reports", "service_areas", "categories", "severities",
               "status_updates")
    return views.report_details(t)


def reference_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas and categories by name, severities by weight descending, and the seven statuses."""
    return search.reference_lists(tables(spark, tables_dir, "service_areas", "categories",
                                         "severities"))


def search_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report summaries passing every given filter, newest first, numbered from 1."""
    t = tables(spark, tables_dir, *SUMMARY_TABLES)
    return search.search_reports(t, search="lamp", area_id=1, category_id=0, status="")


def search_reports_extended(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search over the overview rows with severity, department and date filters and a chosen sort."""
    t = tables(spark, tables_dir, *OVERVIEW_TABLES)
    return search.search_reports_extended(
        t, search="leak", severity="Critical", dept_id=4, start="2025-06-01 00:00:00",
        end="2025-10-01 00:00:00", sort_by="created_at",
    )


# ---- metrics ---------------------------------------------------------------

def avg_resolution_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean days from acceptance to the latest resolution, over inactive accepted assignments."""
    return metrics.avg_resolution_days(tables(spark, tables_dir, "assignments", "status_updates"))


def sla_breach_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of SLA clocks with the stored breach flag set; null for no clocks."""
    return metrics.sla_breach_ratio(tables(spark, tables_dir, "sla_clocks"))


def status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports per upper-cased status (UNKNOWN for null or empty), scaled to the largest."""
    return metrics.status_breakdown(summaries(spark, tables_dir))


def resolution_hours_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category name: resolved reports, mean hours to first resolution, and how many within 48 h."""
    t = tables(spark, tables_dir, "reports", "categories", "status_updates")
    return metrics.resolution_hours_by_category(t)


def department_sla_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored breach rate of SLA clocks per department owning the report's area."""
    t = tables(spark, tables_dir, "sla_clocks", "reports", "service_areas", "departments")
    return metrics.department_sla_compliance(t)


def assignee_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per assignee: active assignments, those on still-active reports, and the oldest."""
    return metrics.assignee_workload(tables(spark, tables_dir, "assignments", "reports", "app_users"))


def monthly_volume_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports per UTC month and category name, with how many are now RESOLVED or CLOSED."""
    return metrics.monthly_volume_by_category(tables(spark, tables_dir, "reports", "categories"))


def engagement_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area: its reports, distinct followers and distinct upvoters across them."""
    t = tables(spark, tables_dir, "reports", "service_areas", "subscriptions", "upvotes")
    return metrics.engagement_by_area(t)


def first_response_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean minutes from creation to the earliest history row that is not SUBMITTED."""
    return metrics.first_response_time(tables(spark, tables_dir, "reports", "status_updates"))


def on_time_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of resolved reports whose first resolution came within ``hours`` (limit included)."""
    return metrics.on_time_completion(tables(spark, tables_dir, "reports", "status_updates"), 48)


def approx_distinct_reporters_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area_id in reports: exact report count and a HyperLogLog++ estimate of distinct creators."""
    return metrics.approx_distinct_reporters_by_area(tables(spark, tables_dir, "reports"))


def approx_resolution_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category_id: resolved reports and approximate median and 90th percentile hours."""
    return metrics.approx_resolution_quantiles(tables(spark, tables_dir, "reports", "status_updates"))


# ---- dashboards ------------------------------------------------------------

def flag_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """is_open, fractional age_hours (0 for a null time) and is_breaching per summary."""
    return dashboards.flag_backlog(summaries(spark, tables_dir), DEFAULT_AS_OF, 48)


def classify_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket, queue weight, mix weight and display level of each summary's label."""
    return dashboards.classify_severity(summaries(spark, tables_dir))


def infer_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department guessed from keywords in each summary's category name."""
    return dashboards.infer_department(summaries(spark, tables_dir))


def report_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: total, open (missing status counts as open), closed, high_open, breaching."""
    return dashboards.report_kpis(summaries(spark, tables_dir), DEFAULT_AS_OF)


def severity_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share (rounded half up to one decimal) per severity bucket, any status."""
    return dashboards.severity_mix(summaries(spark, tables_dir))


def daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports per UTC day over the last ``days`` x 24 h (future rows kept), share of the busiest day."""
    return dashboards.daily_volume(summaries(spark, tables_dir), DEFAULT_AS_OF, 30)


def live_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, high-severity, breaching and recently resolved counts, and an overall state."""
    return dashboards.live_status(summaries(spark, tables_dir), DEFAULT_AS_OF)


def dept_load_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ``k`` departments by severity-weighted open load, indexed to the busiest."""
    return dashboards.dept_load_top(summaries(spark, tables_dir), k=10)


def area_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ``k`` areas by severity-weighted open load, indexed to the busiest area."""
    return dashboards.area_load(summaries(spark, tables_dir), k=12)


def department_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per inferred department: counts, weighted load, mean open age, capped index, status, label."""
    return dashboards.department_scorecard(summaries(spark, tables_dir), DEFAULT_AS_OF)


def department_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row over the whole scorecard: departments, and summed open, high-open and breaching."""
    card = dashboards.department_scorecard(summaries(spark, tables_dir), DEFAULT_AS_OF)
    return dashboards.department_totals(card)


def rank_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scorecard in display order: load index, then open count (both descending), then name."""
    card = dashboards.department_scorecard(summaries(spark, tables_dir), DEFAULT_AS_OF)
    return dashboards.rank_departments(card, sort_by="load", hide_zero_open=False).select(
        "position", "department", "load_index", "open"
    )


def latest_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` newest summaries (null times first, as the list orders them) with an age caption."""
    return dashboards.latest_reports(summaries(spark, tables_dir), DEFAULT_AS_OF, k=3)


def paginate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-based page of the newest-first list, with the total page count on every row."""
    return dashboards.paginate_reports(summaries(spark, tables_dir), page=3, per_page=25)


def activity_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ``k`` newest reports from the last hour, else the ``k`` newest overall."""
    return dashboards.activity_feed(summaries(spark, tables_dir), DEFAULT_AS_OF, k=9)


def triage_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report page's filters, ANDed: literal title text, last 24 h, HIGH label, open, breaching."""
    return dashboards.triage_filter(
        summaries(spark, tables_dir), DEFAULT_AS_OF, query=" Lamp ", last24h=False,
        high_only=True, open_only=True, breaching_only=False,
    )


def activity_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New reports in the last window against the one before, the direction, and the open share."""
    return dashboards.activity_trend(summaries(spark, tables_dir), DEFAULT_AS_OF, hours=24)


def backlog_by_area_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (area, category) with open reports: open and breaching counts and the oldest open time."""
    return dashboards.backlog_by_area_category(summaries(spark, tables_dir), DEFAULT_AS_OF)


# ---- data quality ----------------------------------------------------------

def _quality_tables(spark: SparkSession, tables_dir: str) -> Tables:
    return tables(spark, tables_dir, *quality.QUALITY_TABLES)


def duplicate_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of repeated (report, user) pairs in subscriptions and in upvotes; 0 expected."""
    return quality.duplicate_engagement(tables(spark, tables_dir, "subscriptions", "upvotes"))


def multi_active_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports with more than one active assignment, with the count; none expected."""
    return quality.multi_active_assignments(tables(spark, tables_dir, "assignments"))


def check_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-level audit of NOT NULL, allowed words and CHECK rules, one row per violation."""
    return quality.check_rows(_quality_tables(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key value held by two or more rows; rows with a null in the key are ignored."""
    return quality.check_unique(_quality_tables(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every child row whose non-null reference matches no parent row."""
    return quality.check_foreign_keys(_quality_tables(spark, tables_dir))


def status_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports whose latest history status differs from the stored current status (null-safe)."""
    return quality.status_drift(tables(spark, tables_dir, "reports", "status_updates"))


def history_time_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows stamped strictly before their report's creation, once per status_id."""
    return quality.history_time_anomalies(tables(spark, tables_dir, "reports", "status_updates"))


def sla_deadline_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clocks whose stored deadline differs from created_at + category hours x severity weight."""
    t = tables(spark, tables_dir, "sla_clocks", "reports", "categories", "severities")
    return quality.sla_deadline_audit(t)


def verification_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The post-load verification figures, one named double per row."""
    t = tables(spark, tables_dir, "reports", "sla_clocks", "subscriptions", "upvotes",
               "assignments")
    return quality.verification_run(t)


# ---- views for SQL users, export ---------------------------------------------

def register_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the five views for ad-hoc SQL; returns each view's name and row count via SQL."""
    t = tables(spark, tables_dir, *OVERVIEW_TABLES, "assignments", "sla_clocks", "subscriptions",
               "upvotes")
    names = list(views.register_views(spark, t, DEFAULT_AS_OF))
    sql = " UNION ALL ".join(
        f"SELECT '{name}' AS view_name, COUNT(*) AS row_count FROM {name}" for name in names
    )
    return spark.sql(sql)


def export_reports_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every report summary as the dashboard's CSV export; returns the record values."""
    path = f"{new_run_dir(spark, 'export_reports_csv')}/reports_csv"
    return csv.export_reports_csv(summaries(spark, tables_dir), path)


def suggest_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports grouped by same category, nearby point and close time, chained transitively."""
    return duplicates.suggest_duplicate_groups(tables(spark, tables_dir, "reports").reports)


def suggest_category_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories learned from title and description, predicted for held-out reports."""
    return learning.suggest_category_from_text(tables(spark, tables_dir, "reports", "categories"))


def breach_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned risk of missing the SLA deadline for every open report with a clock."""
    t = tables(spark, tables_dir, "reports", "sla_clocks", "status_updates", "categories",
               "severities")
    return learning.breach_risk_scores(t, DEFAULT_AS_OF)


def reopen_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of resolved reports per category whose history returns to an active status."""
    return metrics.reopen_rate(tables(spark, tables_dir, "reports", "status_updates", "categories"))


def assignment_handoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report: routing episodes, hand-offs and the mean gap between consecutive episodes."""
    return metrics.assignment_handoffs(tables(spark, tables_dir, "assignments"))


def sla_breach_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department: active reports due in the next 48 hours, expected breaches, and overdue ones."""
    t = tables(spark, tables_dir, "reports", "sla_clocks", "status_updates", "categories",
               "severities", "service_areas", "departments")
    return learning.sla_breach_forecast(t, DEFAULT_AS_OF, horizon_hours=48)
