from __future__ import annotations

from civicflow.operators import metrics_sql
from civicflow.plans import jobs
from oracle import assert_same


def test_hotspots_matches_sql(spark, any_dir):
    assert_same(jobs.hotspots(spark, any_dir), any_dir, metrics_sql.HOTSPOTS)


def test_hotspot_counts_sum_to_known_reports(spark, small_dir):
    t = jobs.tables(spark, small_dir)
    total = jobs.hotspots(spark, small_dir).groupBy().sum("report_count").first()[0]
    known = (t.reports.join(t.service_areas.select("area_id"), "area_id", "left_semi")
             .join(t.categories.select("category_id"), "category_id", "left_semi").count())
    assert total == known
