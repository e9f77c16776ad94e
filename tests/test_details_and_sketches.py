"""Nested report details against a brute-force build; sketch estimates within their bounds."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from civicflow.operators import metrics, views
from civicflow.plans import jobs


def test_report_details_brute_force(spark, any_dir):
    t = jobs.tables(spark, any_dir, "reports", "service_areas", "categories", "severities",
                    "status_updates")
    got = {r["report_id"]: r for r in views.report_details(t).collect()}
    reports = t.reports.collect()
    assert len(got) == len(reports)
    history = defaultdict(dict)
    for h in t.status_updates.collect():
        history[h["report_id"]][h["status_id"]] = h
    cats = {c["category_id"]: c for c in t.categories.collect()}
    areas = {a["area_id"]: a for a in t.service_areas.collect()}
    for r in reports:
        row = got[r["report_id"]]
        want = sorted(history.get(r["report_id"], {}).values(),
                      key=lambda h: (h["changed_at"], h["status_id"]))
        assert [(h["status_id"], h["status"], h["note"], h["changed_at"]) for h in want] == \
            [(h["status_id"], h["status"], h["note"], h["changed_at"]) for h in row["status_history"]]
        c = cats.get(r["category_id"])
        assert (row["category"] is None) == (c is None)
        if c is not None:
            assert row["category"]["name"] == c["name"]
        a = areas.get(r["area_id"])
        assert (row["service_area"] is None) == (a is None)
        assert row["title"] == r["title"]


def test_distinct_reporters_within_five_percent(spark, any_dir):
    t = jobs.tables(spark, any_dir, "reports")
    approx = {r["area_id"]: r for r in metrics.approx_distinct_reporters_by_area(t).collect()}
    exact = {r["area_id"]: r for r in t.reports.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.countDistinct("created_by").alias("d")).collect()}
    assert set(approx) == set(exact)
    for k, e in exact.items():
        assert approx[k]["reports"] == e["reports"]
        assert abs(approx[k]["approx_reporters"] - e["d"]) <= 0.05 * e["d"]


def test_resolution_quantiles_rank_error(spark, any_dir):
    t = jobs.tables(spark, any_dir, "reports", "status_updates")
    got = {r["category_id"]: r for r in metrics.approx_resolution_quantiles(t).collect()}
    spans = defaultdict(list)
    for r in metrics.resolution_spans(t).collect():
        spans[r["category_id"]].append(r["span_micros"] / 3_600_000_000)
    assert set(got) == set(spans)
    for k, values in spans.items():
        values.sort()
        n = len(values)
        assert got[k]["resolved"] == n
        for q, col in ((0.5, "p50_hours"), (0.9, "p90_hours")):
            est = got[k][col]
            ranks = [i for i, v in enumerate(values) if abs(v - est) < 1e-9]
            assert ranks, (k, col)
            target = q * n
            assert min(abs(i + 1 - target) for i in ranks) <= max(1.0, 0.01 * n) + 1
