"""Properties of the 311 import that no single SQL statement pins down."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from civicflow.operators import ingest
from civicflow.plans import import_jobs, jobs
from civicflow.sources import csv
from civicflow.sources.tables import read_table


def _run_dir():
    return tempfile.mkdtemp(prefix="civicflow-import-")


def test_import_ids_and_creators(spark, any_dir):
    t = jobs.tables(spark, any_dir, *import_jobs.IMPORT_TABLES)
    result = import_jobs.run_import(t, t.feed_311, _run_dir())
    new = result.reports
    n = new.count()
    assert new.select("report_id").distinct().count() == n
    assert new.join(t.reports, "report_id", "left_semi").count() == 0
    residents = t.app_users.where(F.col("role") == "RESIDENT").select(
        F.col("user_id").alias("created_by"))
    assert new.join(residents, "created_by", "left_anti").count() == 0
    assert new.where(~F.col("current_status").isin(
        "SUBMITTED", "TRIAGED", "IN_PROGRESS", "ON_HOLD", "RESOLVED", "CLOSED", "MERGED")).count() == 0
    # Candidates equal the shaped rows minus those already present.
    candidates = ingest.drop_already_imported(ingest.candidate_reports(t.feed_311, t), t.reports)
    assert n == candidates.count()


def test_import_rerun_adds_nothing(spark, any_dir):
    t = jobs.tables(spark, any_dir, *import_jobs.IMPORT_TABLES)
    first = import_jobs.run_import(t, t.feed_311, _run_dir())
    after = import_jobs.with_import(t, first)
    second = import_jobs.run_import(after, after.feed_311, _run_dir())
    for name in ("departments", "categories", "severities", "service_areas", "reports",
                 "status_updates", "sla_clocks", "assignments"):
        assert getattr(second, name).count() == 0, name


def test_import_children_cover_scope(spark, small_dir):
    t = jobs.tables(spark, small_dir, *import_jobs.IMPORT_TABLES)
    result = import_jobs.run_import(t, t.feed_311, _run_dir())
    after = import_jobs.with_import(t, result)
    scope = ingest.batch_scope(after.reports, t.feed_311)
    new_ids = result.reports.select("report_id")
    # Every imported report (all lie in the batch's range) has history and an assignment.
    assert new_ids.join(scope, "report_id", "left_anti").count() == 0
    assert new_ids.join(after.status_updates, "report_id", "left_anti").count() == 0
    assert new_ids.join(after.assignments, "report_id", "left_anti").count() == 0


def test_dimensions_second_run_adds_nothing(spark, any_dir):
    t = jobs.tables(spark, any_dir, "departments", "categories", "severities", "service_areas")
    added = ingest.ensure_dimensions(t)
    grown = t.replace(
        departments=t.departments.unionByName(added.departments),
        categories=t.categories.unionByName(added.categories),
        severities=t.severities.unionByName(added.severities),
    )
    again = ingest.ensure_dimensions(grown)
    assert again.summary().count() == 0
    ids = grown.departments.select("dept_id")
    assert ids.distinct().count() == ids.count()


def test_provisioned_areas_share_free_owner(spark, any_dir):
    t = jobs.tables(spark, any_dir, "departments", "service_areas")
    areas = ingest.provision_service_areas(t).collect()
    owners = {r["dept_id"] for r in areas}
    assert len(owners) <= 1
    existing = {r["name"] for r in t.service_areas.collect()}
    assert all(r["name"] not in existing for r in areas)


def test_feed_csv_round_trip(spark, odd_dir):
    feed = read_table(spark, odd_dir, "feed_311")
    path = _run_dir() + "/feed"
    csv.write_csv(feed, path)
    back = csv.read_311_csv(spark, path)
    assert back.count() == feed.count()
    assert back.exceptAll(feed).count() == 0
    assert feed.exceptAll(back).count() == 0


def test_feed_csv_bad_value_fails(spark):
    import pytest

    path = _run_dir() + "/bad.csv"
    # A made-up record whose time is deliberately not a timestamp.
    with open(path, "w") as out:
        out.write("unique_key,created_date,closed_date,agency,agency_name,complaint_type,descriptor,"
                  "status,latitude,longitude,incident_address,borough,city\n")
        out.write('1,not-a-time,,DOT,,Pothole,"",Open,40.1,-73.9,,,\n')
    with pytest.raises(Exception):
        csv.read_311_csv(spark, path).collect()


def test_published_tables_hold_the_import(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="civicflow-published-") + "/tables"
    counts = {r["table_name"]: r["row_count"] for r in import_jobs.publish_import(spark, small_dir, folder).collect()}
    before = jobs.tables(spark, small_dir, "reports").reports.count()
    assert counts["reports"] > before

    def counted(tables_dir):
        return jobs.hotspots(spark, tables_dir).agg(F.sum("report_count")).first()[0]

    assert counted(folder) > counted(small_dir)


def test_import_without_residents_fails_instead_of_losing_reports(spark, small_dir):
    t = jobs.tables(spark, small_dir, *import_jobs.IMPORT_TABLES)
    staff_only = t.replace(app_users=t.app_users.where("role != 'RESIDENT'"))
    with pytest.raises(ValueError, match="RESIDENT"):
        ingest.import_311(staff_only, t.feed_311)
