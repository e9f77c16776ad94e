"""Data-quality audits: the schema's constraints checked over Parquet tables.

Parquet enforces no constraint, so each rule becomes an audit that lists the
rows breaking it. Each table is scanned once per audit: all row rules of a
table are evaluated together and the violated ones exploded into rows.
Reference checks compare distinct referenced values with the parent keys
first, so a value referenced by very many rows is tested once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions import status as st
from civicflow.functions import timefns as tf
from civicflow.sources.schemas import PRIMARY_KEYS
from civicflow.sources.tables import Tables

QUALITY_TABLES = ("departments", "service_areas", "categories", "severities", "app_users",
                  "reports", "status_updates", "assignments", "sla_clocks", "subscriptions",
                  "upvotes")


def repeated_pairs(df: DataFrame) -> DataFrame:
    """(report_id, user_id) pairs held by two or more rows, with how many."""
    return (
        df.groupBy("report_id", "user_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def duplicate_engagement(t: Tables) -> DataFrame:
    """Number of repeated (report, user) pairs in subscriptions and in upvotes; 0 expected."""
    def count_for(df: DataFrame, name: str) -> DataFrame:
        return repeated_pairs(df).groupBy().agg(F.count(F.lit(1)).alias("repeated_pairs")) \
            .select(F.lit(name).alias("table_name"), "repeated_pairs")

    return count_for(t.subscriptions, "subscriptions").unionByName(count_for(t.upvotes, "upvotes"))


def multi_active_assignments(t: Tables) -> DataFrame:
    """Reports with more than one active assignment, with the count; none expected."""
    return (
        t.assignments.where(F.col("is_active"))
        .groupBy("report_id")
        .agg(F.count(F.lit(1)).alias("active_count"))
        .where(F.col("active_count") > 1)
    )


def _email_bad(c: Column) -> Column:
    return c.isNotNull() & (F.instr(c, "@") <= 1)


def _is_json_object(c: Column) -> Column:
    """Strictly parsed JSON whose top-level value is an object (no trailing text after it)."""
    kind = F.schema_of_variant(F.try_parse_json(c))
    return F.coalesce(kind.startswith("OBJECT") & F.rtrim(c, F.lit(" \t\r\n")).endswith("}"), F.lit(False))


def _violations(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per (row, violated rule); a rule whose test is null passes."""
    flagged = F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules
    ]))
    return df.select(
        F.lit(table).alias("table_name"),
        F.col(PRIMARY_KEYS[table]).cast("long").alias("row_id"),
        F.explode(flagged).alias("rule"),
    )


def check_rows(t: Tables) -> DataFrame:
    """Row-level audit of NOT NULL, allowed words and CHECK rules, one row per violation."""
    c = F.col
    known_role = c("role").isin(*st.ROLES)
    parts = [
        _violations(t.departments, "departments", [("email", _email_bad(c("email")))]),
        _violations(t.service_areas, "service_areas", [
            ("geojson", c("geojson").isNotNull() & ~_is_json_object(c("geojson"))),
        ]),
        _violations(t.categories, "categories",
                    [("positive:default_sla_hours", c("default_sla_hours") <= 0)]),
        _violations(t.severities, "severities", [("positive:weight", c("weight") <= 0)]),
        _violations(t.app_users, "app_users", [
            ("enum:role", c("role").isNotNull() & ~known_role),
            ("email", _email_bad(c("email"))),
        ]),
        _violations(t.reports, "reports", [
            ("not_null:created_at", c("created_at").isNull()),
            ("not_null:current_status", c("current_status").isNull()),
            ("enum:current_status",
             c("current_status").isNotNull() & ~st.is_known_status("current_status")),
        ]),
        _violations(t.status_updates, "status_updates", [
            ("not_null:status", c("status").isNull()),
            ("enum:status", c("status").isNotNull() & ~st.is_known_status("status")),
        ]),
        _violations(t.sla_clocks, "sla_clocks", [
            ("breach_time", c("breached") & c("breached_at").isNull()),
        ]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def unique_keys(t: Tables) -> list[tuple[str, tuple[str, ...]]]:
    """Declared unique keys: every identity column plus the natural keys."""
    keys = [(name, (PRIMARY_KEYS[name],)) for name in QUALITY_TABLES]
    keys += [
        ("app_users", ("email",)),
        ("departments", ("name",)),
        ("service_areas", ("name",)),
        ("categories", ("name",)),
        ("sla_clocks", ("report_id",)),
        ("subscriptions", ("report_id", "user_id")),
        ("upvotes", ("report_id", "user_id")),
    ]
    return keys


def check_unique(t: Tables) -> DataFrame:
    """Every key value held by two or more rows; rows with a null in the key are ignored.

    Each key is counted in its native types (a columnar scan of just the key
    columns plus a partial aggregation); values become text only for the few
    repeated keys. This measured faster than unpivoting every row's keys into
    text and counting them all in one aggregation.
    """
    parts = []
    for table, cols in unique_keys(t):
        df = t.get(table)
        value = F.concat_ws(",", *[F.col(c).cast("string") for c in cols])
        parts.append(
            df.dropna(subset=list(cols))
            .groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"),
                    value.alias("key_value"), "occurrences")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# (child table, column, parent table, parent key) for every declared reference.
FOREIGN_KEYS = (
    ("service_areas", "dept_id", "departments", "dept_id"),
    ("assignments", "dept_id", "departments", "dept_id"),
    ("reports", "created_by", "app_users", "user_id"),
    ("status_updates", "changed_by", "app_users", "user_id"),
    ("assignments", "assignee_user_id", "app_users", "user_id"),
    ("subscriptions", "user_id", "app_users", "user_id"),
    ("upvotes", "user_id", "app_users", "user_id"),
    ("reports", "category_id", "categories", "category_id"),
    ("reports", "severity_id", "severities", "severity_id"),
    ("reports", "area_id", "service_areas", "area_id"),
    ("status_updates", "report_id", "reports", "report_id"),
    ("assignments", "report_id", "reports", "report_id"),
    ("sla_clocks", "report_id", "reports", "report_id"),
    ("subscriptions", "report_id", "reports", "report_id"),
    ("upvotes", "report_id", "reports", "report_id"),
)


def check_foreign_keys(t: Tables) -> DataFrame:
    """Every child row whose non-null reference matches no parent row.

    Reports and users grow with their children, so no task holds all their ids, as a broadcast would:
    child rows stream past the parent ids of one partition, and AQE splits those of a frequent value.
    """
    parts = []
    for child, col, parent, key in FOREIGN_KEYS:
        rows = t.get(child).where(F.col(col).isNotNull()).select(
            F.col(PRIMARY_KEYS[child]).alias("row_id"), F.col(col).alias("missing_value"))
        known = t.get(parent).select(F.col(key).alias("missing_value"))
        if parent in ("reports", "app_users"):
            known = known.hint("shuffle_hash")
        parts.append(rows.join(known, "missing_value", "left_anti").select(
            F.lit(child).alias("table_name"), F.lit(col).alias("column_name"), "row_id", "missing_value"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def latest_history(t: Tables) -> DataFrame:
    """Per report, the status of its latest history row (greatest changed_at, then status_id)."""
    return t.status_updates.groupBy("report_id").agg(
        F.max_by("status", F.struct("changed_at", "status_id")).alias("latest_status")
    )


def status_drift(t: Tables) -> DataFrame:
    """Reports whose latest history status differs from the stored current status (null-safe)."""
    return (
        t.reports.select("report_id", "current_status")
        .join(latest_history(t), "report_id")
        .where(~F.col("current_status").eqNullSafe(F.col("latest_status")))
    )


def history_time_anomalies(t: Tables) -> DataFrame:
    """History rows stamped strictly before their report's creation, once per status_id."""
    reports = t.reports.where(F.col("created_at").isNotNull()).select("report_id", "created_at")
    # Join first and de-duplicate only the (few) anomalies: repeated history
    # rows are exact copies, so this equals de-duplicating the whole table.
    return (
        t.status_updates.select("status_id", "report_id", "changed_at")
        .join(reports, "report_id")
        .where(F.col("changed_at") < F.col("created_at"))
        .dropDuplicates(["status_id"])
        .select("status_id", "report_id", "changed_at", "created_at",
                tf.seconds_between("created_at", "changed_at").alias("lead_seconds"))
    )


def sla_deadline_audit(t: Tables) -> DataFrame:
    """Clocks whose stored deadline differs from created_at + category hours x severity weight."""
    reports = (
        t.reports.where(F.col("created_at").isNotNull())
        .select("report_id", "created_at", "category_id", "severity_id")
        .join(t.categories.select("category_id", "default_sla_hours"), "category_id")
        .join(t.severities.select("severity_id", "weight"), "severity_id")
    )
    expected = tf.add_micros("created_at", tf.allowance_micros(F.col("default_sla_hours"),
                                                               F.col("weight")))
    return (
        t.sla_clocks.select("sla_id", "report_id", "target_due_at")
        .join(reports, "report_id")
        .select("sla_id", "report_id", "target_due_at", expected.alias("expected_due_at"))
        .where(F.col("target_due_at") != F.col("expected_due_at"))
        .select("*", tf.seconds_between("target_due_at", "expected_due_at").alias("diff_seconds"))
    )


def verification_run(t: Tables) -> DataFrame:
    """The post-load verification figures, one named double per row."""
    statuses = t.reports.groupBy("current_status").agg(F.count(F.lit(1)).alias("n")).select(
        F.concat(F.lit("status:"), F.coalesce(F.col("current_status"), F.lit("NULL")))
        .alias("figure"),
        F.col("n").cast("double").alias("value"),
    )
    ratio = t.sla_clocks.groupBy().agg(
        F.try_divide(F.count_if(F.col("breached")), F.count(F.lit(1))).cast("double").alias("value")
    ).where(F.col("value").isNotNull()).select(F.lit("breach_ratio").alias("figure"), "value")
    pairs = duplicate_engagement(t).select(
        F.when(F.col("table_name") == "subscriptions", "repeated_subscription_pairs")
        .otherwise("repeated_upvote_pairs").alias("figure"),
        F.col("repeated_pairs").cast("double").alias("value"),
    )
    multi = multi_active_assignments(t).groupBy().agg(
        F.count(F.lit(1)).cast("double").alias("value")
    ).select(F.lit("multi_active_reports").alias("figure"), "value")
    return statuses.unionByName(ratio).unionByName(pairs).unionByName(multi)
