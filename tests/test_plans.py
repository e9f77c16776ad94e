"""Plan checks: every job stays on built-in JVM expressions (no Python UDF in any plan)."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from civicflow.plans import import_jobs, jobs, maintenance_jobs, refresh

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF", "FlatMapCoGroupsInPandas")

JOBS = [
    (jobs, n) for n in (
        "hotspots", "report_summaries", "report_overview", "report_details", "sla_status",
        "dept_workload", "report_engagement", "reference_lists", "search_reports",
        "search_reports_extended", "avg_resolution_days", "status_breakdown",
        "resolution_hours_by_category", "department_sla_compliance", "assignee_workload",
        "monthly_volume_by_category", "engagement_by_area", "first_response_time",
        "on_time_completion", "approx_distinct_reporters_by_area", "approx_resolution_quantiles",
        "flag_backlog", "classify_severity", "infer_department", "report_kpis", "severity_mix",
        "daily_volume", "live_status", "dept_load_top", "area_load", "department_scorecard",
        "department_totals", "rank_departments", "latest_reports", "paginate_reports",
        "activity_feed", "triage_filter", "activity_trend", "backlog_by_area_category",
        "check_rows", "check_unique", "check_foreign_keys", "status_drift",
        "history_time_anomalies", "sla_deadline_audit", "verification_run",
        "suggest_duplicate_groups", "breach_risk_scores", "suggest_category_from_text",
        "reopen_rate", "assignment_handoffs", "sla_breach_forecast",
    )
] + [
    (import_jobs, n) for n in (
        "normalize_311", "resolve_311_keys", "shape_imported_reports", "drop_already_imported",
        "batch_scope", "assign_from_pool", "assign_ids", "feed_quarantine", "import_311_feed",
    )
] + [
    (maintenance_jobs, n) for n in ("mark_breached", "expand_lifecycle", "build_notifications")
] + [(refresh, "analytics_dashboard_refresh"), (refresh, "home_dashboard_refresh")]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_no_python_in_plan(spark, small_dir, module, name):
    plan = _plan(getattr(module, name)(spark, small_dir))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_scan_prunes_columns_and_pushes_time_filter(spark, small_dir):
    plan = _plan(jobs.daily_volume(spark, small_dir))
    assert "GreaterThanOrEqual(created_at" in plan
    assert "ReadSchema: struct<created_at:timestamp,category_id:bigint,severity_id:bigint,area_id:bigint>" in plan


def test_dimension_joins_broadcast_and_aggregate_partially(spark, small_dir):
    plan = _plan(jobs.hotspots(spark, small_dir))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "partial_count" in plan
    summary_plan = _plan(jobs.report_kpis(spark, small_dir))
    assert "SortMergeJoin" not in summary_plan


def test_ids_of_reports_and_users_are_never_broadcast(spark, small_dir):
    plan = _plan(jobs.check_foreign_keys(spark, small_dir))
    assert len(set(re.findall(r"\(\d+\) ShuffledHashJoin", plan))) == 10  # references to reports and app_users
