"""Jobs of the 311 import, runnable step by step or as one job.

Steps that add rows to a table (dimensions, history, clocks, assignments,
reports) or set rows aside (unresolved keys, rejected titles, quarantine)
write them as Parquet under a fresh run folder, never into the folder they
read. New identity keys continue after the table's current maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.functions.timefns import DEFAULT_AS_OF
from civicflow.operators import ingest, keys
from civicflow.plans.jobs import tables
from civicflow.session import new_run_dir
from civicflow.sources.schemas import ALL_SCHEMAS
from civicflow.sources.tables import Tables, load_tables, table_row_counts, write_tables

FEED_TABLES = ("feed_311", "categories", "severities", "service_areas")
IMPORT_TABLES = ("feed_311", "reports", "departments", "service_areas", "categories",
                 "severities", "app_users", "status_updates", "sla_clocks", "assignments")


def write_rows(df: DataFrame, run_dir: str, name: str) -> DataFrame:
    """Append ``df`` to ``run_dir/name`` and return the written rows, read back."""
    path = f"{run_dir}/{name}"
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_with_ids(new_rows: DataFrame, existing: DataFrame, table: str,
                    order_by: list[str] | None = None) -> DataFrame:
    """New rows with unused identity keys above ``existing``'s maximum, in the table's column order.

    With ``order_by`` the keys follow that order; without it they need no sort.
    """
    id_col = ALL_SCHEMAS[table].fieldNames()[0]
    if order_by:
        numbered = keys.assign_ids(new_rows, existing, id_col, order_by)
    else:
        numbered = keys.unique_ids(new_rows, existing, id_col)
    return numbered.select(*ALL_SCHEMAS[table].fieldNames())


def _feed_tables(spark: SparkSession, tables_dir: str) -> Tables:
    return tables(spark, tables_dir, *FEED_TABLES)


def clean_311_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop rows lacking a creation time or coordinates; repeats stay."""
    return ingest.clean_311_staging(_feed_tables(spark, tables_dir).feed_311)


def normalize_311(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add borough_norm, area_name, category_norm, dept_norm, status_norm, severity_norm."""
    return ingest.normalize_311(ingest.clean_311_staging(_feed_tables(spark, tables_dir).feed_311))


def resolve_311_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved rows; the unresolved ones are written with the names that failed."""
    t = _feed_tables(spark, tables_dir)
    normalized = ingest.normalize_311(ingest.clean_311_staging(t.feed_311))
    ok, unresolved = ingest.resolve_311_keys(normalized, t)
    write_rows(unresolved, new_run_dir(spark, "resolve_311_keys"), "unresolved")
    return ok


def shape_imported_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shaped rows; rows with no title are written aside with the reason."""
    t = _feed_tables(spark, tables_dir)
    ok, _ = ingest.resolve_311_keys(ingest.normalize_311(ingest.clean_311_staging(t.feed_311)), t)
    shaped, rejected = ingest.shape_imported_reports(ok)
    write_rows(rejected, new_run_dir(spark, "shape_imported_reports"), "rejected")
    return shaped


def drop_already_imported(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep rows whose ``match_on`` columns (default creation time and title) match no report."""
    t = tables(spark, tables_dir, *FEED_TABLES, "reports")
    return ingest.drop_already_imported(ingest.candidate_reports(t.feed_311, t), t.reports)


def batch_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports created within [min, max] of the cleaned batch's created_date; none if empty."""
    t = tables(spark, tables_dir, "reports", "feed_311")
    return ingest.batch_scope(t.reports, t.feed_311)


def assign_from_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row plus ``user_col`` = pool member number pmod(key, n) + 1; an empty pool gives no rows."""
    t = tables(spark, tables_dir, "reports", "app_users")
    rows = t.reports.select("report_id")
    return ingest.assign_from_pool(rows, t.app_users, ("STAFF", "MODERATOR", "ADMIN"), "report_id")


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed candidates not yet imported, with dense new report ids after the current maximum."""
    t = tables(spark, tables_dir, *FEED_TABLES, "reports")
    fresh = ingest.drop_already_imported(ingest.candidate_reports(t.feed_311, t), t.reports)
    return ingest.assign_report_ids(fresh, t.reports)


def ensure_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members added to departments, categories and severities; the grown tables are written."""
    t = tables(spark, tables_dir, "departments", "categories", "severities")
    added = ingest.ensure_dimensions(t)
    run = new_run_dir(spark, "ensure_dimensions")
    write_rows(added.departments, run, "departments")
    write_rows(added.categories, run, "categories")
    write_rows(added.severities, run, "severities")
    return ingest.DimensionAdditions(
        departments=spark.read.parquet(f"{run}/departments"),
        categories=spark.read.parquet(f"{run}/categories"),
        severities=spark.read.parquet(f"{run}/severities"),
    ).summary()


def provision_service_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing borough areas, all owned by the lowest-id department that owns no area."""
    t = tables(spark, tables_dir, "service_areas", "departments")
    return write_rows(ingest.provision_service_areas(t), new_run_dir(spark, "provision_service_areas"),
                      "service_areas")


def _scope(t: Tables) -> DataFrame:
    return ingest.batch_scope(t.reports, t.feed_311)


def backfill_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Synthetic history for scoped reports (by default only those with no history at all)."""
    t = tables(spark, tables_dir, "reports", "feed_311", "status_updates", "app_users")
    rows = ingest.backfill_status_history(_scope(t), t)
    run = new_run_dir(spark, "backfill_status_history")
    written = write_rows(append_with_ids(rows, t.status_updates, "status_updates"), run,
                         "status_updates")
    return written.select("report_id", "status", "note", "changed_by", "changed_at")


def build_sla_clocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clocks for scoped reports that have none and whose category and severity exist."""
    t = tables(spark, tables_dir, "reports", "feed_311", "categories", "severities", "sla_clocks")
    rows = ingest.build_sla_clocks(_scope(t), t, DEFAULT_AS_OF)
    run = new_run_dir(spark, "build_sla_clocks")
    written = write_rows(append_with_ids(rows, t.sla_clocks, "sla_clocks"), run, "sla_clocks")
    return written.select("report_id", "target_due_at", "breached", "breached_at")


def auto_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route scoped reports without an active assignment to their area's department and staff."""
    t = tables(spark, tables_dir, "reports", "feed_311", "service_areas", "assignments", "app_users")
    rows = ingest.auto_assign(_scope(t), t)
    run = new_run_dir(spark, "auto_assign")
    written = write_rows(append_with_ids(rows, t.assignments, "assignments"), run, "assignments")
    return written.select("report_id", "dept_id", "assignee_user_id", "assigned_at", "accepted_at",
                          "is_active")


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows that yield no candidate report, each with the first reason it fails."""
    t = _feed_tables(spark, tables_dir)
    return ingest.feed_quarantine(t.feed_311, t)


def run_import(t: Tables, feed: DataFrame, run_dir: str, as_of=DEFAULT_AS_OF) -> ingest.ImportResult:
    """Import one feed batch and write every table's added rows under ``run_dir``.

    Added dimension members and the new reports are written first and read back,
    so the history, clocks and assignments all see the same ids.
    """
    def materialize(name: str, df: DataFrame) -> DataFrame:
        return write_rows(df, run_dir, name)

    result = ingest.import_311(t, feed, as_of, materialize=materialize)
    written = {name: getattr(result, name) for name in ("departments", "categories", "severities", "service_areas")}
    written["status_updates"] = write_rows(
        append_with_ids(result.status_updates, t.status_updates, "status_updates"),
        run_dir, "status_updates")
    written["sla_clocks"] = write_rows(
        append_with_ids(result.sla_clocks, t.sla_clocks, "sla_clocks"), run_dir, "sla_clocks")
    written["assignments"] = write_rows(
        append_with_ids(result.assignments, t.assignments, "assignments"), run_dir, "assignments")
    written["quarantine"] = write_rows(result.quarantine, run_dir, "quarantine")
    return ingest.ImportResult(reports=result.reports, **written)


def import_311_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole import over the feed table; returns the imported reports."""
    t = tables(spark, tables_dir, *IMPORT_TABLES)
    result = run_import(t, t.feed_311, new_run_dir(spark, "import_311_feed"))
    return result.reports


def with_import(t: Tables, result: ingest.ImportResult) -> Tables:
    """The tables as they stand after an import: each grown by its added rows."""
    grown = {
        name: t.get(name).unionByName(getattr(result, name).select(*t.get(name).columns))
        for name in ("departments", "categories", "severities", "service_areas", "reports",
                     "status_updates", "sla_clocks", "assignments")
    }
    return t.replace(**grown)


def publish_import(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Import the feed table and write all tables as they then stand to a new folder.

    Later jobs read that folder in place of ``tables_dir``, which stays as it
    is. Returns the row count of each published table.
    """
    t = load_tables(spark, tables_dir)
    run = new_run_dir(spark, "publish_import")
    published = out_dir or f"{run}/tables"
    write_tables(with_import(t, run_import(t, t.feed_311, f"{run}/added")), published)
    return table_row_counts(spark, published)
