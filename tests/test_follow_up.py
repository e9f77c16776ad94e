"""Timelines, work orders, areas and merged duplicates."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from civicflow.operators import areas, timelines_sql, work_orders_sql
from civicflow.plans import follow_up_jobs as jobs
from civicflow.plans.jobs import suggest_duplicate_groups, tables
from civicflow.session import new_run_dir
from civicflow.sources import schemas
from civicflow.sources.tables import Tables
from oracle import assert_same, duckdb_frame

CASES = {
    "report_event_log": timelines_sql.REPORT_EVENT_LOG,
    "time_in_status": timelines_sql.TIME_IN_STATUS,
    "backlog_history": timelines_sql.BACKLOG_HISTORY,
    "work_order_costs": work_orders_sql.WORK_ORDER_COSTS,
    "work_order_coverage": work_orders_sql.WORK_ORDER_COVERAGE,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, any_dir, name):
    assert_same(getattr(jobs, name)(spark, any_dir), any_dir, CASES[name])


def test_digest_lists_latest_changes_of_followed_reports(spark, any_dir):
    got = {(r["user_id"], c["report_id"]): (c["title"], c["status"], c["updates"])
           for r in jobs.follower_digest(spark, any_dir).collect() for c in r["changes"]}
    rows = duckdb_frame(any_dir, """
        WITH week AS (SELECT DISTINCT report_id, status_id, status, changed_at FROM status_updates
                      WHERE changed_at > '2025-12-25 00:00:00+00' AND changed_at <= '2026-01-01 00:00:00+00')
        SELECT DISTINCT user_id, report_id, title, w.status,
               (SELECT count(*) FROM week v WHERE v.report_id = w.report_id) AS updates
        FROM subscriptions JOIN app_users USING (user_id) JOIN reports USING (report_id) JOIN
             (FROM week QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY changed_at DESC, status_id DESC) = 1) w
             USING (report_id)""")
    want = {(r.user_id, r.report_id): (r.title, r.status if isinstance(r.status, str) else None, r.updates)
            for r in rows.itertuples()}
    assert got == want and got


def test_digest_is_newest_first(spark, small_dir):
    for r in jobs.follower_digest(spark, small_dir).collect():
        keys = [(-c["changed_at"].timestamp(), c["report_id"]) for c in r["changes"]]
        assert keys == sorted(keys) and len(keys) == r["changed_reports"]


def test_points_on_borders_in_holes_and_in_unreadable_areas(spark):
    def square(a, b):
        return [[a, a], [b, a], [b, b], [a, b], [a, a]]

    shapes = {  # Made-up areas for the test.
        5: {"type": "Polygon", "coordinates": [square(0, 0.9), square(0.3, 0.6)]},
        3: {"type": "MultiPolygon", "coordinates": [[square(2, 3)], [square(0.8, 1.1)[::-1]]]},
        4: {"type": "Polygon", "coordinates": [[[4, 0], [5, 0.3], [4, 0.6]]]},
        6: [{"type": "Polygon", "coordinates": [square(-9, 9)]}],
        7: {"type": "Point", "coordinates": [0.1, 0.1]},
        8: {"type": "Polygon", "coordinates": []},
    }
    rows = [(i, str(i), json.dumps(s), 1) for i, s in shapes.items()] + [(9, "9", "{broken", 1), (10, "10", "", 1)]
    points = [  # id, x, y, filed under, expected
        (1, "0.1", "0.1", 5, 5), (2, "0.45", "0.45", 5, None), (3, "0.3", "0.4", 5, 5), (4, "0.85", "0.85", 5, 5),
        (5, "0.85", "0.85", 7, 3), (6, "2.5", "2.5", 5, 3), (7, "4.1", "0.03", 4, 4), (8, "4.1", "0.029999", 4, None),
        (9, "-3", "-3", 6, None), (10, "0.9", "0.9", 5, 5), (11, "4", "0.3", 1, 4)]
    reports = spark.createDataFrame([(i, x, y, a) for i, x, y, a, _ in points] + [(12, None, "1", 5)],
                                    "report_id long, x string, y string, area_id long").select(
        "report_id", "area_id", F.col("x").cast(schemas.COORD).alias("longitude"),
        F.col("y").cast(schemas.COORD).alias("latitude"))
    t = Tables(reports=reports, service_areas=spark.createDataFrame(rows, schemas.SERVICE_AREAS))
    got = {r["report_id"]: (r["located_area_id"], r["agrees"]) for r in areas.locate_reports(t).collect()}
    assert got == {i: (want, want == a) for i, _, _, a, want in points}


def test_merge_counts_each_user_once(spark, any_dir):
    got = {r["primary_report_id"]: tuple(r)[1:] for r in jobs.merge_duplicate_reports(spark, any_dir).collect()}
    t = tables(spark, any_dir, "subscriptions", "upvotes", "comments")
    groups = {r["report_id"]: r["group_id"] for r in suggest_duplicate_groups(spark, any_dir).collect()}

    def rows(df):
        return [(groups[r["report_id"]], r["user_id"]) for r in df.collect() if r["report_id"] in groups]

    follows, votes, comments = set(rows(t.subscriptions)), set(rows(t.upvotes)), rows(t.comments)
    want = {g: (sum(1 for x in groups.values() if x == g) - 1, sum(1 for x in follows if x[0] == g),
                sum(1 for x in votes if x[0] == g), sum(1 for x in comments if x[0] == g)) for g in set(groups.values())}
    assert got == want and got


def test_lookup_reads_the_asked_ids_once(spark, small_dir):
    t = tables(spark, small_dir, "reports", "service_areas", "categories", "severities", "status_updates")
    run = new_run_dir(spark, "lookup")
    got = jobs.report_detail_lookup(t, [1, 2, 2, -1], run)
    assert sorted(r["report_id"] for r in got.collect()) == [1, 2]
    assert [r["report_id"] for r in spark.read.parquet(f"{run}/not_found").collect()] == [-1]
    assert jobs.report_detail_lookup(t, [], new_run_dir(spark, "lookup")).count() == 0


def test_owner_scorecard_keeps_every_summary(spark, any_dir):
    rows = jobs.owner_department_scorecard(spark, any_dir).collect()
    names = set(duckdb_frame(any_dir, "SELECT name FROM departments")["name"])
    total = duckdb_frame(any_dir, """SELECT count(*) n FROM reports JOIN service_areas USING (area_id)
        JOIN categories USING (category_id) JOIN severities USING (severity_id)""")["n"][0]
    assert sum(r["total"] for r in rows) == total
    assert names & {r["department"] for r in rows if r["total"]}
    assert all(r["age_caption"][-1] in "hd—" for r in rows)


def test_new_orders_and_parts_fill_gaps_only(spark, small_dir):
    t = tables(spark, small_dir, "work_orders", "work_parts")
    orders = jobs.open_work_orders(spark, small_dir)
    open_before = t.work_orders.where("closed_at is null")
    assert orders.count() == orders.select("report_id").distinct().count() > 0
    assert orders.join(open_before, "report_id", "left_semi").count() == 0
    assert orders.join(t.work_orders, "wo_id", "left_semi").count() == 0
    parts = jobs.attach_default_parts(spark, small_dir)
    assert parts.join(t.work_parts, "wo_id", "left_semi").count() == 0
    opened = parts.join(t.work_orders, "wo_id").agg(F.min("opened_at")).first()[0]
    assert opened is None or opened > dt.datetime(2025, 12, 25)
