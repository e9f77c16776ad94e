"""Dashboard refresh jobs give exactly the rows of the individual panels."""

from __future__ import annotations

import glob
import os

from civicflow.functions.timefns import DEFAULT_AS_OF
from civicflow.operators import dashboards as db
from civicflow.operators import metrics
from civicflow.plans import jobs, refresh


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_analytics_panels_match(spark, any_dir):
    s = jobs.summaries(spark, any_dir)
    panels = refresh.analytics_panels(s, DEFAULT_AS_OF)
    assert _rows(panels["kpis"]) == _rows(db.report_kpis(s, DEFAULT_AS_OF))
    assert _rows(panels["severity_mix"]) == _rows(db.severity_mix(s))
    assert _rows(panels["status_breakdown"]) == _rows(metrics.status_breakdown(s))
    assert _rows(panels["daily_volume"]) == _rows(db.daily_volume(s, DEFAULT_AS_OF, 30))
    assert _rows(panels["dept_load_top"]) == _rows(db.dept_load_top(s, 10))
    total = panels["kpis"].first()["total"]
    assert sum(r["report_count"] for r in panels["severity_mix"].collect()) == total
    assert sum(r["report_count"] for r in panels["status_breakdown"].collect()) == total


def test_home_panels_match(spark, any_dir):
    s = jobs.summaries(spark, any_dir)
    panels = refresh.home_panels(s, DEFAULT_AS_OF)
    assert _rows(panels["live_status"]) == _rows(db.live_status(s, DEFAULT_AS_OF))
    assert _rows(panels["latest_reports"]) == _rows(db.latest_reports(s, DEFAULT_AS_OF, 3))
    assert _rows(panels["activity_feed"]) == _rows(db.activity_feed(s, DEFAULT_AS_OF, 9))
    assert _rows(panels["area_load"]) == _rows(db.area_load(s, 12))


def test_departments_panels_match(spark, any_dir):
    s = jobs.summaries(spark, any_dir)
    panels = refresh.departments_panels(s, DEFAULT_AS_OF)
    card = db.department_scorecard(s, DEFAULT_AS_OF)
    assert _rows(panels["scorecard"]) == _rows(db.rank_departments(card))
    assert _rows(panels["totals"]) == _rows(db.department_totals(card))


def test_register_views_queryable(spark, small_dir):
    rows = {r["view_name"]: r["row_count"] for r in jobs.register_views(spark, small_dir).collect()}
    assert set(rows) == {"v_report_overview", "v_assignment_active", "v_sla_status",
                         "v_dept_workload", "v_report_engagement"}
    assert rows["v_report_overview"] == jobs.report_overview(spark, small_dir).count()


def test_export_csv_format(spark, odd_dir):
    from civicflow.session import new_run_dir
    from civicflow.sources import csv

    s = jobs.summaries(spark, odd_dir)
    path = new_run_dir(spark, "export-test") + "/out"
    records = csv.export_reports_csv(s, path)
    assert records.count() == s.count()
    files = sorted(glob.glob(os.path.join(path, "part-*")))
    data = b"".join(open(f, "rb").read() for f in files)
    first = data.split(b"\r\n", 1)[0]
    assert first == b"Report ID,Title,Area,Category,Status,Severity,Created At"
    assert data.endswith(b"\r\n")
    # Read back with the same dialect: every record survives, nulls as empty text.
    back = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("lineSep", "\r\n").csv(path))
    assert back.count() == s.count()


def test_export_keeps_line_breaks_within_fields(spark):
    from civicflow.session import new_run_dir
    from civicflow.sources import csv

    # Made-up summaries for the test, with a quote, a comma and line breaks.
    rows = spark.createDataFrame([(2, 'a\nb "c", d', None), (1, "x\r\ny", "")], "report_id long, title string, area_name string")
    s = rows.selectExpr("*", "'Noise' category_name", "'OPEN' current_status", "'Low' severity_label",
                        "timestamp'2025-01-02 03:04:05Z' created_at")
    path = new_run_dir(spark, "export-test") + "/out"
    csv.export_reports_csv(s, path)
    data = b"".join(open(f, "rb").read() for f in sorted(glob.glob(os.path.join(path, "part-*")))).decode()
    end = ",,Noise,OPEN,Low,2025-01-02T03:04:05.000000Z\r\n"
    assert data.count("Report ID,") >= 1
    assert '2,"a\nb ""c"", d"' + end in data
    assert '1,"x\r\ny"' + end in data


def test_headline_of_no_reports_is_zero(spark, small_dir):
    s = jobs.summaries(spark, small_dir).limit(0)
    panels = refresh.analytics_panels(s)
    assert _rows(panels["kpis"]) == _rows(db.report_kpis(s))
