"""Hand-derived results on the twelve-report seed, at as_of = the seed's creation instant."""

from __future__ import annotations

import datetime as dt

import pytest

from civicflow.operators import dashboards as db
from civicflow.operators import metrics, quality, views
from seed import T0, seed_tables


@pytest.fixture(scope="module")
def seed(spark):
    return seed_tables(spark)


@pytest.fixture(scope="module")
def summaries(seed):
    return views.report_summaries(seed)


def test_hotspots(seed):
    got = {(r["area_id"], r["category_id"], r["report_count"]) for r in metrics.hotspots(seed).collect()}
    assert got == {(1, 1, 3), (1, 2, 1), (2, 2, 1), (2, 3, 1), (3, 5, 1), (4, 6, 1), (5, 3, 1),
                   (5, 4, 2), (6, 5, 1)}


def test_avg_resolution_days_without_acceptance(seed):
    assert metrics.avg_resolution_days(seed).first()[0] == 0.0


def test_dept_workload(seed):
    got = {r["dept"]: (r["open_reports"], r["assigned_reports"], r["breached_reports"])
           for r in views.dept_workload(seed).collect()}
    assert got == {"Operations": (3, 3, 1), "Parks": (3, 3, 0), "Streets": (2, 1, 0),
                   "Water": (0, 0, 0)}


def test_status_breakdown(summaries):
    got = {r["status"]: r["report_count"] for r in metrics.status_breakdown(summaries).collect()}
    assert got == {"IN_PROGRESS": 4, "TRIAGED": 2, "RESOLVED": 2, "SUBMITTED": 1, "ON_HOLD": 1,
                   "CLOSED": 1, "MERGED": 1}


def test_breach_ratio(seed):
    assert metrics.sla_breach_ratio(seed).first()[0] == pytest.approx(1 / 12)


def test_kpis_and_breach_limit(summaries):
    row = db.report_kpis(summaries, T0).first()
    assert tuple(row) == (12, 9, 3, 1, 0)
    at_limit = db.report_kpis(summaries, T0 + dt.timedelta(hours=48)).first()
    assert at_limit["breaching"] == 0
    after = db.report_kpis(summaries, T0 + dt.timedelta(hours=48, seconds=1)).first()
    assert after["breaching"] == 9


def test_severity_mix(summaries):
    got = {r["bucket"]: (r["report_count"], r["pct"]) for r in db.severity_mix(summaries).collect()}
    assert got == {"OTHER": (8, 66.7), "HIGH": (3, 25.0), "LOW": (1, 8.3)}


def test_live_status(summaries):
    assert tuple(db.live_status(summaries, T0).first()) == (12, 3, 0, 3, "Stable")


def test_dept_load_top(summaries):
    rows = [tuple(r) for r in db.dept_load_top(summaries).collect()]
    assert rows == [("Unassigned", 9, 1, 11, 100)]


def test_area_load(summaries):
    got = {r["name"]: (r["open_score"], r["load_index"]) for r in db.area_load(summaries).collect()}
    assert got["Downtown"] == (6, 100)
    assert got["Greenbelt"] == (5, 83)
    assert all(v == (2, 33) for k, v in got.items() if k not in ("Downtown", "Greenbelt"))
    assert len(got) == 6


def test_department_scorecard_and_totals(summaries):
    card = db.department_scorecard(summaries, T0)
    got = {r["department"]: (r["total"], r["open"], r["load_index"], r["status"])
           for r in card.collect()}
    assert got == {"City Services": (6, 5, 55, "Under strain"), "Public Works": (3, 2, 20, "Stable"),
                   "Transportation": (3, 2, 20, "Stable"), "Parks & Rec": (0, 0, 0, "Stable")}
    assert tuple(db.department_totals(card).first()) == (4, 9, 1, 0)


def test_audits_are_clean(seed):
    assert quality.check_rows(seed).count() == 0
    assert quality.check_unique(seed).count() == 0
    assert quality.check_foreign_keys(seed).count() == 0
    assert {tuple(r) for r in quality.duplicate_engagement(seed).collect()} == {
        ("subscriptions", 0), ("upvotes", 0)}
    assert quality.multi_active_assignments(seed).count() == 0


def test_status_drift_is_report_one(seed):
    assert [r["report_id"] for r in quality.status_drift(seed).collect()] == [1]
