"""Ranked search, waits, bursts, shared residents, level workloads and deadline alerts against plain versions."""

from __future__ import annotations

import heapq
import math
import os
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from civicflow.operators import insights, insights_sql, workload
from civicflow.operators.ranking import rank_reports, write_word_index
from civicflow.plans import insight_jobs
from civicflow.plans.jobs import tables
from civicflow.session import new_run_dir
from civicflow.sources import schemas
from civicflow.sources.tables import Tables
from civicflow.streaming import deadlines
from oracle import assert_same, duckdb_frame
from test_streaming import _split


@pytest.mark.parametrize("job, sql", [(insight_jobs.ranked_report_search, insights_sql.RANKED_REPORT_SEARCH),
                                      (insight_jobs.resolution_curves, insights_sql.RESOLUTION_CURVES),
                                      (insight_jobs.recurring_issues, insights_sql.RECURRING_ISSUES),
                                      (insight_jobs.status_paths, insights_sql.STATUS_PATHS),
                                      ])
def test_jobs_equal_their_statements(spark, any_dir, job, sql):
    assert_same(job(spark, any_dir), any_dir, sql)


def test_words_are_found_whatever_their_case(spark):
    rows = [(1, "Dark CAFÉ", None), (2, None, "cafe café\tcafé"), (3, "x", "y"), (4, "Dark café", "")]
    index = write_word_index(spark.createDataFrame(rows, "report_id long, title string, description string"), new_run_dir(spark, "words"))
    found = [(r["query"], r["position"], r["report_id"]) for r in rank_reports(index, ["café", "none", "DARK dark café", "?"], 2)
             .orderBy("query", "position").collect()]
    assert found == [("DARK dark café", 1, 4), ("DARK dark café", 2, 1), ("café", 1, 2), ("café", 2, 4)]


def _reports(spark, rows, columns):
    given = spark.createDataFrame(rows, columns)
    return given.select(*[F.col(f.name).cast(f.dataType) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in schemas.REPORTS])


def test_open_reports_count_as_long_as_they_waited(spark):
    # Five reports made at midnight: two resolved after 2 hours, one after 5, one open, one resolved before it was made.
    reports = _reports(spark, [(i, 7, "2025-12-31 12:00:00") for i in range(5)], "report_id long, category_id long, created_at string")
    done = spark.createDataFrame([(0, "CLOSED", "2025-12-31 14:10:00"), (1, "RESOLVED", "2025-12-31 14:59:59"), (1, "CLOSED", "2025-12-31 16:00:00"),
                                  (2, "RESOLVED", "2025-12-31 17:00:00"), (3, "closed", "2025-12-31 13:00:00"), (4, "CLOSED", "2025-12-30 00:00:00")],
                                 "report_id long, status string, changed_at string").withColumn("changed_at", F.to_timestamp("changed_at"))
    found = [tuple(r) for r in insights.resolution_curves(Tables(reports=reports, status_updates=done)).orderBy("hour").collect()]
    assert [r[:4] for r in found] == [(7, 0, 5, 1), (7, 2, 4, 2), (7, 5, 2, 1)]
    assert [r[4] for r in found] == pytest.approx([0.8, 0.4, 0.2])


def test_bursts_equal_a_plain_search(spark):
    draw = random.Random(4)
    rows = [(i, i % 2, draw.randint(0, 7) / 100 + 0.005, -draw.randint(1, 7) / 100, draw.randint(1, 20 * 24)) for i in range(300)]
    rows += [(1000 + i, 0, 0.03 + i % 2 / 100, -0.04, 24 * 3) for i in range(12)]  # a burst, three days old to the hour
    made = spark.createDataFrame(rows, "report_id long, category_id long, latitude double, longitude double, hours long")
    made = made.withColumn("created_at", F.expr("timestamp'2026-01-01 00:00:00' - make_interval(0, 0, 0, 0, hours)"))
    found = {r["category_id"]: tuple(r)[1:] for r in insights.emerging_hotspots(Tables(reports=_reports(
        spark, made.select("report_id", "category_id", F.round("latitude", 6).alias("latitude"), F.round("longitude", 6).alias("longitude"), "created_at").collect(),
        "report_id long, category_id long, latitude double, longitude double, created_at timestamp"))).collect()}
    for category in (0, 1):
        cells = [(math.floor(round(100 * y, 6)), math.floor(round(100 * x, 6)), h) for _, c, y, x, h in rows if c == category]
        n, best = len(cells), []
        for days in range(1, 8):
            q = sum(h <= 24 * days for *_, h in cells)
            for height, width, south, west in ((a, b, s, w) for a in range(1, 6) for b in range(1, 6) for s in range(-5, 9) for w in range(-12, 1)):
                inside = [h for y, x, h in cells if south <= y < south + height and west <= x < west + width]
                seen, expected = sum(h <= 24 * days for h in inside), len(inside) * q / n
                if seen > expected:
                    score = seen * math.log(seen / expected) + (n - seen) * math.log((n - seen) / (n - expected))
                    best.append((-round(score, 6), days, height * width, height, south, west, width, seen, expected))
        score, days, _, height, south, west, width, seen, expected = min(best)
        assert found[category][:6] == (south, west, height, width, days, seen) and found[category][6:] == pytest.approx((expected, -score))


def test_shared_residents_are_estimated_closely(spark, any_dir):
    exact = {(r.area_a, r.area_b): r for r in duckdb_frame(any_dir, insights_sql.RESIDENT_OVERLAP).itertuples()}
    found = insight_jobs.resident_overlap(spark, any_dir).collect()
    assert {(r["area_a"], r["area_b"]) for r in found} == set(exact)
    for r in found:
        true = exact[r["area_a"], r["area_b"]]
        assert max(abs(r["in_either"] - true.in_either), abs(r["in_both"] - true.in_both)) <= 0.05 * true.in_either


def test_estimates_hold_for_many_residents(spark):
    made = spark.range(120_000).select((F.col("id") % 2).alias("area_id"), F.floor(F.col("id") / 3).alias("created_by"),
                                       F.expr("timestamp'2025-04-01 12:00:00' + make_interval(0, 0, 0, id % 90)").alias("created_at"))
    r = insights.resident_overlap(insights.resident_summaries(made), "2025-03-01", "2025-09-01").first()
    assert abs(r["in_either"] - 40_000) < 2000 and abs(r["in_both"] - 40_000) < 2000
    assert insights.resident_overlap(insights.resident_summaries(made), "2025-09-01", "2025-10-01").isEmpty()


def test_loads_end_up_level(spark, any_dir):
    t = tables(spark, any_dir, "reports", "service_areas", "assignments", "app_users")
    staff = {r[0] for r in t.app_users.where("role in ('STAFF', 'MODERATOR', 'ADMIN')").select("user_id").collect()}
    before = Counter(r[0] for r in t.assignments.where("is_active").select("assignee_user_id").collect())
    waiting = workload.waiting_reports(t)
    for count in (0, 1, 7, waiting.count()):
        heap = [(before[u], u) for u in staff]
        heapq.heapify(heap)
        for _ in range(count):
            load, user = heap[0]
            heapq.heapreplace(heap, (load + 1, user))
        expected = {u: (before[u], load - before[u], load) for load, u in heap}
        loads = workload.level_loads(t, count)
        assert {r["user_id"]: tuple(r)[1:] for r in loads.collect()} == expected
    given = workload.hand_out(waiting, loads).collect()
    assert Counter(r["assignee_user_id"] for r in given) == Counter({u: added for u, (_, added, _) in expected.items() if added})
    assert {(r["report_id"], r["dept_id"]) for r in given} == {tuple(r) for r in waiting.collect()} and len(given) == count
    assert workload.level_loads(t.replace(app_users=t.app_users.limit(0)), 5).isEmpty()


def test_alerts_survive_late_rows_and_a_restart(spark, small_dir):
    root = tempfile.mkdtemp(prefix="civicflow-deadlines-")
    def run():
        return deadlines.stream_missed_deadlines(spark, f"{root}/clocks", f"{root}/changes", None, f"{root}/out", f"{root}/checkpoint", max_files_per_trigger=1)
    os.makedirs(f"{root}/changes")
    _split(os.path.join(small_dir, "sla_clocks.parquet"), f"{root}/clocks", 3)
    assert run().count() > duckdb_frame(small_dir, insights_sql.MISSED_DEADLINE_ALERTS).shape[0]  # no resolution has arrived yet
    _split(os.path.join(small_dir, "status_updates.parquet"), f"{root}/changes", 3, 0, 2)
    run()
    _split(os.path.join(small_dir, "status_updates.parquet"), f"{root}/changes", 3, 2, 3)
    assert_same(run(), small_dir, insights_sql.MISSED_DEADLINE_ALERTS)
    os.rename(f"{root}/checkpoint", f"{root}/lost")  # everything is delivered once more
    assert_same(run(), small_dir, insights_sql.MISSED_DEADLINE_ALERTS)
