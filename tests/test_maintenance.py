"""Maintenance operators whose output is chosen by rule rather than fixed: properties."""

from __future__ import annotations


from pyspark.sql import functions as F

from civicflow.functions.timefns import DEFAULT_AS_OF, parse_instant
from civicflow.operators import ingest
from civicflow.operators import maintenance as mt
from civicflow.operators.references import delete_with_dependents
from civicflow.plans import jobs
from civicflow.sources import schemas
from civicflow.sources.tables import Tables


def test_conform_fills_only_omitted_columns(spark):
    # Made-up user rows: one with an explicit null role, created_at and is_active omitted.
    rows = spark.createDataFrame([(1, "A", None, "h", None, None), (2, "B", "b@x.test", "h", None, "STAFF")],
                                 "user_id long, name string, email string, password_hash string, "
                                 "phone string, role string")
    out = mt.conform(rows, "app_users", DEFAULT_AS_OF)
    assert [(f.name, f.dataType) for f in out.schema] == \
        [(f.name, f.dataType) for f in schemas.APP_USERS]
    got = {r["user_id"]: r for r in out.collect()}
    assert got[1]["role"] is None
    assert got[2]["role"] == "STAFF"
    assert got[1]["is_active"] is True
    assert got[1]["created_at"] == parse_instant(DEFAULT_AS_OF).replace(tzinfo=None)


def test_delete_rejects_unknown_ids(spark, small_dir):
    t = jobs.tables(spark, small_dir, "reports", *mt.CHILD_TABLES)
    ids = spark.createDataFrame([(1,), (999_999_999,)], "report_id long")
    result = mt.delete_reports(t, ids)
    assert [r["report_id"] for r in result.rejected_ids.collect()] == [999_999_999]
    assert result.tables["reports"].where(F.col("report_id") == 1).count() == 0
    for name in mt.CHILD_TABLES:
        assert result.tables[name].where(F.col("report_id") == 1).count() == 0


def test_frequent_keys_of_changes_are_split(spark):
    """A report with most of the changes doesn't keep its join in one task."""
    changes = spark.range(400_000).selectExpr(
        "if(id % 10 < 8, 1, id) report_id", "'CLOSED' new_status", "repeat('x', 40) note", "1L changed_by",
        "timestamp'2025-01-01' changed_at", "id seq").repartition(8)
    reports = spark.range(400_000).withColumnRenamed("id", "report_id")
    users = spark.range(9).withColumnRenamed("id", "user_id")
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        accepted, rejected = mt.validate_changes(Tables(reports=reports, app_users=users), changes)
        assert accepted.count() + rejected.count() == 400_000
        accepted.collect()
        assert "skew=true" in accepted._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_rows_stay_where_they_are_while_few_keys_are_unknown(spark):
    """Neither checks of references nor deletions shuffle whole rows, however large the parent table is."""
    parent = spark.range(400_000).withColumnRenamed("id", "report_id")
    changes = spark.range(400_000).selectExpr(
        "if(id = 7, null, id + 5) report_id", "'CLOSED' new_status", "'made up' note", "1L changed_by",
        "timestamp'2025-01-01' changed_at", "id seq")
    t = Tables(reports=parent, app_users=spark.range(400_000).withColumnRenamed("id", "user_id"),
               status_updates=changes.select("report_id", "changed_by", F.col("seq").alias("status_id")))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
        accepted, rejected = mt.validate_changes(t, changes)
        left = delete_with_dependents(t, "reports", parent.where("report_id < 10"), names=["status_updates"])
        for rows, n in ((accepted, 399_994), (rejected, 6), (left.status_updates, 399_995), (left.reports, 399_990)):
            assert "hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
            assert rows.count() == n
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_form_rules_reject_blank_texts(spark, small_dir):
    t = jobs.tables(spark, small_dir, "reports", "categories", "severities", "service_areas", "app_users")
    ids = [t.get(n).agg(F.min(c)).first()[0] for n, c in (("categories", "category_id"), ("severities", "severity_id"),
                                                          ("service_areas", "area_id"), ("app_users", "user_id"))]
    # Made-up requests for the test.
    rows = [(title, "text", 40.7, -74.0, " 1 Main St ", *ids) for title in ("\t", None, " Pothole\n")]
    requests = spark.createDataFrame(rows, "title string, description string, latitude double, longitude double, "
                                     "address string, category_id long, severity_id long, area_id long, created_by long")
    made = mt.create_reports(t, requests, form_rules=True)
    assert [(r["title"], r["address"]) for r in made.reports.collect()] == [("Pothole", "1 Main St")]
    assert [r["reason"] for r in made.rejected.collect()] == ["missing_title"] * 2


def test_an_empty_pool_gives_no_rows(spark):
    users = spark.createDataFrame([(1, "RESIDENT")], "user_id long, role string")
    rows = spark.range(5).withColumnRenamed("id", "report_id")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        for adaptive in ("true", "false"):
            spark.conf.set("spark.sql.adaptive.enabled", adaptive)
            assert ingest.assign_from_pool(rows, users).collect() == []
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
