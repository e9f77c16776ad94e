"""Boundary cases: time limits, label and status quirks, search escaping, feed mapping, ordering.

All report, feed and change rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from civicflow.operators import dashboards as db
from civicflow.operators import ingest, maintenance, metrics, search, views
from civicflow.sources import schemas
from seed import T0, seed_tables

SUMMARY = "report_id long, title string, current_status string, created_at timestamp, " \
          "category_name string, area_name string, severity_label string"


def _summaries(spark, rows):
    return spark.createDataFrame(rows, SUMMARY)


def test_time_window_limits(spark):
    rows = [
        (1, "a", "SUBMITTED", T0 - dt.timedelta(hours=1), "Pothole", "X", "Low"),
        (2, "b", "SUBMITTED", T0 - dt.timedelta(hours=24), "Pothole", "X", "Low"),
        (3, "c", "SUBMITTED", T0 - dt.timedelta(hours=48), "Pothole", "X", "Low"),
        (4, "d", "SUBMITTED", T0 - dt.timedelta(days=30), "Pothole", "X", "Low"),
        (5, "e", "SUBMITTED", T0 + dt.timedelta(hours=3), "Pothole", "X", "Low"),
        (6, "f", "SUBMITTED", T0 - dt.timedelta(days=30, seconds=1), "Pothole", "X", "Low"),
    ]
    s = _summaries(spark, rows)
    flags = {r["report_id"]: r["is_breaching"] for r in db.flag_backlog(s, T0).collect()}
    assert flags[3] is False and flags[4] is True
    live = db.live_status(s, T0).first()
    assert live["new_reports"] == 3  # 1 h, 24 h and the future row
    volume = db.daily_volume(s, T0, 30).collect()
    # Every row but the one a second older than 30 days, the future row included.
    assert sum(r["report_count"] for r in volume) == 5
    feed = db.activity_feed(s, T0).collect()
    assert [r["report_id"] for r in feed] == [5, 1]


def test_merged_is_open_on_dashboards_but_not_in_workload(spark):
    t = seed_tables(spark)
    s = views.report_summaries(t)
    merged = s.where(F.col("report_id") == 12)
    assert db.report_kpis(merged, T0).first()["open"] == 1
    only_merged = t.replace(reports=t.reports.where(F.col("report_id") == 12))
    assert sum(r["open_reports"] for r in views.dept_workload(only_merged).collect()) == 0


def test_label_quirks(spark):
    rows = [(i, "Lamp out", "SUBMITTED", T0, "Pothole", "X", label)
            for i, label in enumerate(["Critical", "Medium", "Very High"], start=1)]
    s = _summaries(spark, rows)
    buckets = {r["report_id"]: r["bucket"] for r in db.classify_severity(s).collect()}
    assert buckets == {1: "OTHER", 2: "MEDIUM", 3: "HIGH"}
    assert db.triage_filter(s, T0, query="lamp", high_only=True).count() == 0


def test_search_wildcards_versus_literal(spark):
    t = seed_tables(spark)
    reports = t.reports.where(F.col("report_id").isin(1, 2)).withColumn(
        "title", F.when(F.col("report_id") == 1, "a_b").otherwise("axb"))
    t2 = t.replace(reports=reports)
    api = {r["report_id"] for r in search.search_reports(t2, search="a_b").collect()}
    assert api == {1, 2}
    page = {r["report_id"] for r in db.triage_filter(views.report_summaries(t2), T0, query="a_b").collect()}
    assert page == {1}


def _feed(spark, rows):
    cols = schemas.FEED_311.fieldNames()
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, schemas.FEED_311)


def _feed_row(**kw):
    base = {"unique_key": "k", "created_date": T0, "latitude": Decimal("40.1"),
            "longitude": Decimal("-73.9"), "complaint_type": "Pothole", "descriptor": "d"}
    base.update(kw)
    return base


def test_borough_and_severity_mapping(spark):
    feed = _feed(spark, [
        _feed_row(unique_key="1", borough="BROOKLYN"),
        _feed_row(unique_key="2", borough="", city="Queens"),
        _feed_row(unique_key="3", borough="Unspecified", city="Queens"),
        _feed_row(unique_key="4", complaint_type="Sewer", status="Open"),
        _feed_row(unique_key="5", complaint_type="Sewer", status="Reopened"),
        _feed_row(unique_key="6", complaint_type="Sewer", status="In Progress"),
    ])
    got = {r["unique_key"]: (r["area_name"], r["severity_norm"], r["status_norm"])
           for r in ingest.normalize_311(feed).collect()}
    assert got["1"][0] == "Brooklyn"
    assert got["2"][0] == "Queens"
    assert got["3"][0] == "Manhattan"
    assert got["4"][1:] == ("Critical", "IN_PROGRESS")
    assert got["5"][1:] == ("Critical", "SUBMITTED")
    assert got["6"][1:] == ("Normal", "IN_PROGRESS")


def test_title_shaping(spark):
    t = seed_tables(spark)
    t = t.replace(service_areas=t.service_areas.unionByName(spark.createDataFrame(
        [(9, "Manhattan", "{}", 1)], schemas.SERVICE_AREAS)))
    feed = _feed(spark, [
        _feed_row(unique_key="long", descriptor="x" * 81),
        _feed_row(unique_key="empty", descriptor=""),
        _feed_row(unique_key="none", descriptor=None, complaint_type=None),
    ])
    resolved = ingest.with_311_keys(ingest.normalize_311(ingest.clean_311_staging(feed)), t)
    shaped, rejected = ingest.shape_imported_reports(resolved)
    titles = sorted(r["title"] for r in shaped.collect())
    assert titles == ["", "x" * 80]
    assert [r["unique_key"] for r in rejected.collect()] == ["none"]


def test_fractional_sla_hours(spark):
    t = seed_tables(spark)
    t = t.replace(categories=t.categories.withColumn("default_sla_hours", F.lit(5)),
                  sla_clocks=t.sla_clocks.where(F.lit(False)))
    scope = t.reports.where(F.col("report_id") == 4).select("report_id", "created_at", "current_status")
    due = ingest.build_sla_clocks(scope, t, T0).first()["target_due_at"]
    assert due - T0 == dt.timedelta(hours=3, minutes=45)


def test_average_uses_latest_resolution(spark):
    t = seed_tables(spark)
    assignments = spark.createDataFrame(
        [(1, 4, 1, 2, T0, T0, False)], schemas.ASSIGNMENTS)
    history = spark.createDataFrame([
        (1, 4, "RESOLVED", None, 2, T0 + dt.timedelta(days=1)),
        (2, 4, "CLOSED", None, 2, T0 + dt.timedelta(days=3)),
    ], schemas.STATUS_UPDATES)
    t2 = t.replace(assignments=assignments, status_updates=history)
    assert metrics.avg_resolution_days(t2).first()[0] == 3.0


def test_feed_recent_only_when_any(spark):
    rows = [(i, f"r{i}", "SUBMITTED", T0 - dt.timedelta(minutes=10 * i), "Pothole", "X", "Low")
            for i in (1, 2)]
    rows += [(i, f"r{i}", "SUBMITTED", T0 - dt.timedelta(days=i), "Pothole", "X", "Low")
             for i in range(3, 13)]
    feed = db.activity_feed(_summaries(spark, rows), T0).collect()
    assert [r["report_id"] for r in feed] == [1, 2]


def test_rejected_change_is_not_the_old_status(spark):
    t = seed_tables(spark)
    changes = spark.createDataFrame([
        (2, "IN_PROGRESS", None, 2, T0 + dt.timedelta(hours=1), 101),
        (2, "BOGUS", None, 2, T0 + dt.timedelta(hours=2), 102),
        (2, "RESOLVED", "", 2, T0 + dt.timedelta(hours=3), 103),
    ], "report_id long, new_status string, note string, changed_by long, changed_at timestamp, seq long")
    applied = maintenance.apply_status_changes(t, changes)
    notes = [r["note"] for r in applied.status_updates.orderBy("seq").collect()]
    assert notes == ["Status changed from TRIAGED to IN_PROGRESS",
                     "Status changed from IN_PROGRESS to RESOLVED"]
    assert applied.rejected.count() == 1
    snap = {r["report_id"]: (r["current_status"], r["changes_applied"]) for r in applied.snapshot.collect()}
    assert snap[2] == ("RESOLVED", 2)


@pytest.mark.parametrize("name", ["kpis", "avg", "ratio", "scorecard"])
def test_empty_inputs(spark, name):
    t = seed_tables(spark)
    empty = t.replace(reports=t.reports.where(F.lit(False)),
                      sla_clocks=t.sla_clocks.where(F.lit(False)),
                      assignments=t.assignments.where(F.lit(False)))
    s = views.report_summaries(empty)
    if name == "kpis":
        assert tuple(db.report_kpis(s, T0).first()) == (0, 0, 0, 0, 0)
    elif name == "avg":
        assert metrics.avg_resolution_days(empty).first()[0] == 0.0
    elif name == "ratio":
        assert metrics.sla_breach_ratio(empty).first()[0] is None
    else:
        rows = db.department_scorecard(s, T0).collect()
        assert len(rows) == 4 and all(r["total"] == 0 and r["load_index"] == 0 for r in rows)


def test_mean_age_caption(spark):
    from civicflow.functions.timefns import mean_age_caption

    df = spark.createDataFrame([(0.0,), (-1.0,), (None,), (5.25,), (47.94,), (48.0,), (60.0,)],
                               "h double")
    got = [r[0] for r in df.select(mean_age_caption("h")).collect()]
    assert got == ["—", "—", "—", "5.3 h", "47.9 h", "2.0 d", "2.5 d"]
