"""Learned suggestions with Spark ML: category from report text, and SLA breach risk.

Training and scoring are distributed Spark ML stages (feature hashing,
IDF, logistic regression fitted by tree-aggregated gradients); nothing is
collected to the driver except the fitted coefficients.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions import status as st
from civicflow.functions import timefns as tf
from civicflow.sources.tables import Tables

TEXT_FEATURES = 1 << 14


def _tokens(col: str, prefix: str) -> Column:
    """Lower-cased word tokens of the whole text, tagged with the field they come from."""
    words = F.split(F.lower(F.coalesce(F.col(col), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.concat(F.lit(prefix), w))


def text_tokens(df: DataFrame) -> DataFrame:
    """``df`` plus ``tokens``: title words and description words kept apart by a prefix."""
    return df.withColumn("tokens", F.concat(_tokens("title", "t:"), _tokens("description", "d:")))


def fit_category_model(train: DataFrame, max_iter: int = 10, reg: float = 0.01) -> PipelineModel:
    """Fit text -> category_id on rows with title, description and a known category_id."""
    spec = Pipeline(stages=[
        StringIndexer(inputCol="category_id", outputCol="label", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=TEXT_FEATURES),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(maxIter=max_iter, regParam=reg, family="multinomial"),
    ])
    return spec.fit(text_tokens(train))


def predict_category(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(report_id, predicted_category_id) for every row; always a category seen in training."""
    labels = [int(v) for v in model.stages[0].labels]
    lookup = F.array(*[F.lit(v).cast("long") for v in labels])
    scored = model.transform(text_tokens(rows))
    return scored.select(
        "report_id",
        F.element_at(lookup, F.col("prediction").cast("int") + 1).alias("predicted_category_id"),
    )


def holdout_split(labelled: DataFrame, modulus: int = 10) -> tuple[DataFrame, DataFrame]:
    """(train, held out): held-out rows are those with report_id mod ``modulus`` = 0."""
    held = F.pmod(F.col("report_id"), F.lit(modulus)) == 0
    return labelled.where(~held), labelled.where(held)


def suggest_category_from_text(t: Tables) -> DataFrame:
    """Learn categories from report text and predict them for the held-out reports."""
    labelled = t.reports.join(t.categories.select("category_id"), "category_id", "left_semi") \
        .select("report_id", "title", "description", "category_id")
    train, held = holdout_split(labelled)
    model = fit_category_model(train)
    return predict_category(model, held)


# ---- SLA breach risk -----------------------------------------------------------

def breach_features(t: Tables) -> DataFrame:
    """One row per report with a clock: features known while it is worked, and its outcome.

    Features: category, severity, area, allowed hours (category hours x
    weight), hour of day and day of week of creation; all are known when a
    report is filed, so finished and open reports are described alike. The
    label, known only for reports that reached RESOLVED or CLOSED, is 1 when
    the first such history row came after the earliest deadline.
    """
    clocks = t.sla_clocks.groupBy("report_id").agg(F.min("target_due_at").alias("target_due_at"))
    finished = t.status_updates.where(st.is_done("status")).groupBy("report_id").agg(
        F.min("changed_at").alias("finished_at"))
    allowed = F.col("default_sla_hours").cast("double") * F.col("weight").cast("double")
    return (
        t.reports.where(F.col("created_at").isNotNull())
        .select("report_id", "category_id", "severity_id", "area_id", "created_at", "current_status")
        .join(t.categories.select("category_id", "default_sla_hours"), "category_id")
        .join(t.severities.select("severity_id", "weight"), "severity_id")
        .join(clocks, "report_id")
        .join(finished, "report_id", "left")
        .select(
            "report_id", "current_status", "created_at", "target_due_at",
            F.col("category_id").cast("string").alias("category"),
            F.col("severity_id").cast("string").alias("severity"),
            F.col("area_id").cast("string").alias("area"),
            allowed.alias("allowed_hours"),
            F.hour(F.col("created_at")).cast("double").alias("hour_of_day"),
            F.dayofweek(F.col("created_at")).cast("double").alias("day_of_week"),
            F.when(F.col("finished_at").isNotNull(),
                   (F.col("finished_at") > F.col("target_due_at")).cast("double")).alias("label"),
        )
    )


def fit_breach_model(train: DataFrame) -> PipelineModel:
    cats = ["category", "severity", "area"]
    spec = Pipeline(stages=[
        StringIndexer(inputCols=cats, outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_oh" for c in cats]
                        + ["allowed_hours", "hour_of_day", "day_of_week"],
                        outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01, family="binomial"),
    ])
    return spec.fit(train)


def breach_risk_scores(t: Tables, as_of: str | dt.datetime = tf.DEFAULT_AS_OF) -> DataFrame:
    """Risk that each open report with a clock misses its deadline.

    The model learns from reports with a resolution (whether it came after
    the deadline) and scores reports still being worked; one that is past due
    has missed its deadline, so its risk is 1. Output: report_id, risk_score
    (probability), risk_band and hours to the deadline at ``as_of`` (negative
    once past due).
    """
    feats = breach_features(t)
    train = feats.where(F.col("label").isNotNull())
    model = fit_breach_model(train)
    scored = model.transform(feats.where(st.is_active("current_status")))
    risk = F.when(F.col("target_due_at") < tf.instant(as_of), 1.0).otherwise(vector_to_array("probability")[1])
    return scored.select(
        "report_id",
        risk.alias("risk_score"),
        F.when(risk >= 0.66, "high").when(risk >= 0.33, "medium").otherwise("low").alias("risk_band"),
        tf.hours_between("target_due_at", tf.instant(as_of)).alias("hours_to_deadline"),
    )


def sla_breach_forecast(t: Tables, as_of: str | dt.datetime = tf.DEFAULT_AS_OF,
                        horizon_hours: int = 48) -> DataFrame:
    """Per department owning the report's area: active reports due within the horizon, the
    expected number of breaches among them (sum of learned risks), and those already overdue.

    Departments with no scored report are absent.
    """
    scores = breach_risk_scores(t, as_of)
    owners = (
        t.reports.select("report_id", "area_id")
        .join(t.service_areas.select("area_id", "dept_id"), "area_id")
        .join(t.departments.select("dept_id", F.col("name").alias("dept")), "dept_id")
    )
    due_soon = (F.col("hours_to_deadline") > 0) & (F.col("hours_to_deadline") <= horizon_hours)
    return (
        scores.join(owners, "report_id")
        .groupBy("dept_id", "dept")
        .agg(
            F.count_if(due_soon).alias("due_soon"),
            F.coalesce(F.sum(F.when(due_soon, F.col("risk_score"))), F.lit(0.0))
            .alias("expected_breaches"),
            F.count_if(F.col("hours_to_deadline") <= 0).alias("overdue"),
        )
    )
