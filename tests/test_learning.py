"""Learned suggestions: held-out accuracy and well-formed scores."""

from __future__ import annotations

from pyspark.sql import functions as F

from civicflow.operators import learning
from civicflow.plans import jobs


def test_category_accuracy_on_held_out(spark, any_dir):
    t = jobs.tables(spark, any_dir, "reports", "categories")
    pred = learning.suggest_category_from_text(t)
    truth = t.reports.select("report_id", "category_id")
    joined = pred.join(truth, "report_id")
    n = joined.count()
    held = t.reports.join(t.categories.select("category_id"), "category_id", "left_semi") \
        .where(F.pmod("report_id", F.lit(10)) == 0)
    assert n == held.count() == pred.count()
    assert pred.where(F.col("predicted_category_id").isNull()).count() == 0
    assert pred.join(t.categories.select(F.col("category_id").alias("predicted_category_id")),
                     "predicted_category_id", "left_anti").count() == 0
    acc = joined.where(F.col("predicted_category_id") == F.col("category_id")).count() / n
    majority = held.groupBy("category_id").count().agg(F.max("count")).first()[0] / n
    assert acc >= 0.9
    assert acc >= majority + 0.2


def test_breach_scores_are_probabilities(spark, small_dir):
    t = jobs.tables(spark, small_dir, "reports", "sla_clocks", "status_updates", "categories",
                    "severities")
    scores = learning.breach_risk_scores(t)
    rows = scores.collect()
    assert rows
    assert all(0.0 <= r["risk_score"] <= 1.0 for r in rows)
    assert len({r["report_id"] for r in rows}) == len(rows)
    active = t.reports.where(F.col("current_status").isin("SUBMITTED", "TRIAGED", "IN_PROGRESS",
                                                          "ON_HOLD"))
    assert scores.join(active, "report_id", "left_anti").count() == 0


def test_breach_model_ranks_held_out_outcomes(spark, any_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    t = jobs.tables(spark, any_dir, "reports", "sla_clocks", "status_updates", "categories",
                    "severities")
    feats = learning.breach_features(t).where(F.col("label").isNotNull())
    held = F.pmod("report_id", F.lit(5)) == 0
    model = learning.fit_breach_model(feats.where(~held))
    auc = BinaryClassificationEvaluator().evaluate(model.transform(feats.where(held)))
    assert auc > 0.7


def test_breach_forecast_is_consistent(spark, small_dir):
    t = jobs.tables(spark, small_dir, "reports", "sla_clocks", "status_updates", "categories",
                    "severities", "service_areas", "departments")
    rows = learning.sla_breach_forecast(t).collect()
    scores = learning.breach_risk_scores(t)
    assert rows
    assert all(0.0 <= r["expected_breaches"] <= r["due_soon"] for r in rows)
    overdue = scores.where(F.col("hours_to_deadline") <= 0).join(
        t.reports.join(t.service_areas.select("area_id", "dept_id"), "area_id")
        .join(t.departments.select("dept_id"), "dept_id").select("report_id"), "report_id").count()
    assert sum(r["overdue"] for r in rows) == overdue


def test_forecast_of_known_due_dates(spark, small_dir):
    t = jobs.tables(spark, small_dir, "reports", "sla_clocks", "status_updates", "categories",
                    "severities", "service_areas", "departments")
    # Made-up deadlines for the test: by report id overdue, due within two days, or due later.
    hours = F.element_at(F.array(F.lit(-5), F.lit(10), F.lit(500)), (F.pmod("report_id", F.lit(3)) + 1).cast("int"))
    due = F.timestamp_seconds(F.unix_timestamp(F.lit("2026-01-01 00:00:00")) + hours * 3600)
    finished = t.status_updates.where(F.col("status").isin("RESOLVED", "CLOSED")).select("report_id").distinct()
    moved = t.sla_clocks.join(finished, "report_id", "left_anti").withColumn("target_due_at", due)
    kept = t.sla_clocks.join(finished, "report_id", "left_semi")
    t = t.replace(sla_clocks=kept.select(*t.sla_clocks.columns).unionByName(moved.select(*t.sla_clocks.columns)))
    scores = learning.breach_risk_scores(t, "2026-01-01 00:00:00").collect()
    assert all((r["risk_score"], r["risk_band"]) == (1.0, "high") for r in scores if r["hours_to_deadline"] < 0)
    soon = [r for r in scores if 0 < r["hours_to_deadline"] <= 48]
    rows = learning.sla_breach_forecast(t, "2026-01-01 00:00:00").collect()
    assert soon and 0 < sum(r["due_soon"] for r in rows) <= len(soon)
    assert 0 < sum(r["expected_breaches"] for r in rows) <= sum(r["risk_score"] for r in soon) + 1e-9
