"""Import of raw 311 call-centre records into the report tables.

The chain is: clean -> normalize -> resolve keys -> shape -> drop already
imported -> assign ids, then synthetic history, SLA clocks and assignments
for the reports in the batch's time range. Value mappings are literal map
expressions evaluated inside the scan's code-generated stage (no join at
all); dimension lookups are broadcast joins against the size-checked
dimensions; only the "already imported" test and the child derivations join
growing tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions import status as st
from civicflow.functions import timefns as tf
from civicflow.operators import keys
from civicflow.sources.schemas import FEED_311, REPORTS
from civicflow.session import written
from civicflow.sources.tables import Tables

# Agency code -> department name; unmapped agencies go to Operations.
AGENCY_DEPARTMENTS = {
    "DOT": "Streets", "DPR": "Parks", "DEP": "Water",
    "DSNY": "Operations", "HPD": "Operations", "DOB": "Operations", "TLC": "Operations",
}
AGENCY_FALLBACK = "Operations"

# Complaint type -> category name; unmapped complaints go to Other.
COMPLAINT_CATEGORIES = {
    "Street Light Condition": "Streetlight Out", "Street Light Outage": "Streetlight Out",
    "Street Condition": "Pothole", "Pothole": "Pothole",
    "Sidewalk Condition": "Sidewalk Crack",
    "Graffiti": "Graffiti",
    "Sanitation Condition": "Trash Overflow", "Illegal Dumping": "Trash Overflow",
    "Sewer": "Water Leak", "Water System": "Water Leak",
}
COMPLAINT_FALLBACK = "Other"

# Feed status -> report status; anything else becomes SUBMITTED.
FEED_STATUSES = {
    "Closed": "CLOSED", "Resolved": "RESOLVED", "Open": "IN_PROGRESS",
    "In Progress": "IN_PROGRESS", "Pending": "TRIAGED",
}
FEED_STATUS_FALLBACK = "SUBMITTED"

# Upper-cased borough -> service-area name; anything else, null included, is Manhattan.
BOROUGH_AREAS = {
    "MANHATTAN": "Manhattan", "BROOKLYN": "Brooklyn", "QUEENS": "Queens",
    "BRONX": "Bronx", "STATEN ISLAND": "Staten Island",
}
BOROUGH_FALLBACK = "Manhattan"

# Dimension members the import relies on.
IMPORT_DEPARTMENTS = ("Streets", "Parks", "Water", "Operations", "Civic Services")
# Category name -> default SLA hours for the mapped categories.
IMPORT_CATEGORIES = {
    "Streetlight Out": 48, "Pothole": 72, "Sidewalk Crack": 96, "Graffiti": 72,
    "Trash Overflow": 24, "Water Leak": 12,
}
OTHER_CATEGORY = ("Other", "Unmapped/Other (imported)", 72)
# Severity label -> weight.
IMPORT_SEVERITIES = {"Low": "0.75", "Normal": "1.00", "High": "1.50", "Critical": "2.00"}

# One polygon shared by every borough area the import adds.
BOROUGH_POLYGON = ('{"type":"Polygon","coordinates":[[[-74.10,40.55],[-73.70,40.55],'
                   '[-73.70,40.95],[-74.10,40.95],[-74.10,40.55]]]}')

# Synthetic history offsets from creation.
TRIAGE_AFTER_HOURS = 2
START_AFTER_HOURS = 24
CLOSE_AFTER_HOURS = 72
# Routing offsets from creation.
ASSIGN_AFTER_HOURS = 2
ACCEPT_AFTER_HOURS = 10

FEED_COLUMNS = FEED_311.fieldNames()


def _lookup(mapping: dict[str, str], key: Column, fallback: str | None) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    found = F.try_element_at(F.create_map(*pairs), key)
    return found if fallback is None else F.coalesce(found, F.lit(fallback))


def _non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def clean_311_staging(feed: DataFrame) -> DataFrame:
    """Drop rows lacking a creation time or coordinates; repeats stay."""
    return feed.where(F.col("created_date").isNotNull() & F.col("latitude").isNotNull()
                      & F.col("longitude").isNotNull())


def normalize_borough(borough_norm: Column, fallback: str = BOROUGH_FALLBACK) -> Column:
    """Service-area name of a borough: matched upper-cased (untrimmed); anything else, null
    included, becomes ``fallback``."""
    return _lookup(BOROUGH_AREAS, F.upper(borough_norm), fallback)


def normalize_311(staging: DataFrame) -> DataFrame:
    """Add borough_norm, area_name, category_norm, dept_norm, status_norm, severity_norm.

    Lookups are case-sensitive; the borough match upper-cases but does not trim.
    """
    borough = F.when(_non_empty(F.col("borough")), F.col("borough")) \
        .when(_non_empty(F.col("city")), F.col("city"))
    category = _lookup(COMPLAINT_CATEGORIES, F.col("complaint_type"), COMPLAINT_FALLBACK)
    severity = (
        F.when((category == "Water Leak")
               & F.coalesce(F.lower(F.col("status")).contains("open"), F.lit(False)), "Critical")
        .when(category == "Pothole", "High")
        .otherwise("Normal")
    )
    return staging.select(
        *staging.columns,
        borough.alias("borough_norm"),
        normalize_borough(borough).alias("area_name"),
        category.alias("category_norm"),
        _lookup(AGENCY_DEPARTMENTS, F.col("agency"), AGENCY_FALLBACK).alias("dept_norm"),
        _lookup(FEED_STATUSES, F.col("status"), FEED_STATUS_FALLBACK).alias("status_norm"),
        severity.alias("severity_norm"),
    )


def _lowest_id(dim: DataFrame, name_col: str, id_col: str, alias_name: str,
               alias_id: str) -> DataFrame:
    return dim.groupBy(F.col(name_col).alias(alias_name)).agg(F.min(id_col).alias(alias_id))


def with_311_keys(rows: DataFrame, t: Tables) -> DataFrame:
    """Normalized rows with category_id, severity_id and area_id (null when unresolved).

    Each dimension is first reduced to its lowest id per exact name. The
    reduced dimensions are a few rows each; the planner broadcasts them from
    its own size estimate (no unconditional hint).
    """
    cats = _lowest_id(t.categories, "name", "category_id", "category_norm", "category_id")
    sevs = _lowest_id(t.severities, "label", "severity_id", "severity_norm", "severity_id")
    areas = _lowest_id(t.service_areas, "name", "area_id", "area_name", "area_id")
    return (
        rows.join(cats, "category_norm", "left")
        .join(sevs, "severity_norm", "left")
        .join(areas, "area_name", "left")
    )


NORMALIZED_COLUMNS = FEED_COLUMNS + ["borough_norm", "area_name", "category_norm", "dept_norm",
                                     "status_norm", "severity_norm"]
KEYED_COLUMNS = NORMALIZED_COLUMNS + ["category_id", "severity_id", "area_id"]


def _resolved(c: DataFrame) -> Column:
    return c["category_id"].isNotNull() & c["severity_id"].isNotNull() & c["area_id"].isNotNull()


def resolve_311_keys(rows: DataFrame, t: Tables) -> tuple[DataFrame, DataFrame]:
    """(resolved rows with the three ids, unresolved rows with the names that failed)."""
    keyed = with_311_keys(rows, t)
    ok = keyed.where(_resolved(keyed)).select(*KEYED_COLUMNS)
    failed = F.concat_ws(
        ",",
        F.when(F.col("category_id").isNull(), F.concat(F.lit("category="), F.col("category_norm"))),
        F.when(F.col("severity_id").isNull(), F.concat(F.lit("severity="), F.col("severity_norm"))),
        F.when(F.col("area_id").isNull(), F.concat(F.lit("area="), F.col("area_name"))),
    )
    unresolved = keyed.where(~_resolved(keyed)).select(*NORMALIZED_COLUMNS,
                                                       failed.alias("failed_names"))
    return ok, unresolved


def shape_imported_reports(rows: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(report-shaped rows, rejected rows with reason 'no title').

    description = descriptor (empty text counts), else complaint_type;
    title = its first 80 characters; empty address becomes null. Columns
    named in ``keep`` are carried through unchanged.
    """
    description = F.coalesce(F.col("descriptor"), F.col("complaint_type"))
    shaped = rows.select(
        F.substring(description, 1, 80).alias("title"),
        description.alias("description"),
        "latitude", "longitude",
        F.lit(None).cast("string").alias("geohash"),
        F.nullif(F.col("incident_address"), F.lit("")).alias("address"),
        F.col("created_date").alias("created_at"),
        "category_id", "severity_id", "area_id",
        F.col("status_norm").alias("current_status"),
        *keep,
    )
    accepted = shaped.where(F.col("description").isNotNull())
    rejected = rows.where(description.isNull()).select(*rows.columns,
                                                       F.lit("no title").alias("reason"))
    return accepted, rejected


def drop_already_imported(rows: DataFrame, reports: DataFrame,
                          match_on: tuple[str, ...] = ("created_at", "title")) -> DataFrame:
    """Keep rows whose ``match_on`` columns (default creation time and title) match no report.

    Nulls never match; repeats inside ``rows`` are all kept.
    """
    cond = None
    for k in match_on:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    existing = reports.select(*match_on).where(cond).distinct()
    return rows.join(existing, list(match_on), "left_anti").select(*rows.columns)


def batch_scope(reports: DataFrame, staging: DataFrame) -> DataFrame:
    """Reports created within [min, max] of the cleaned batch's created_date; none if empty."""
    bounds = clean_311_staging(staging).groupBy().agg(
        F.min("created_date").alias("lo"), F.max("created_date").alias("hi")
    )
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    return reports.where((F.col("created_at") >= lo) & (F.col("created_at") <= hi)).select(
        "report_id", "created_at", "current_status"
    )


def numbered_pool(users: DataFrame, roles: tuple[str, ...]) -> DataFrame:
    """Users with one of ``roles`` (exact), numbered from 1 by user_id: (slot, user_id)."""
    pool = users.where(F.col("role").isin(*roles)).select("user_id")
    return keys.dense_index(pool, [F.asc("user_id")], "slot")


def resident_pool(users: DataFrame) -> DataFrame:
    """The numbered residents, who stand as creators of imported reports; without one, an import would lose all its reports."""
    pool = numbered_pool(users, ("RESIDENT",))
    if pool.isEmpty():
        raise ValueError("an import needs at least one user whose role is RESIDENT")
    return pool


def assign_from_pool(rows: DataFrame, users: DataFrame, roles: tuple[str, ...] = st.STAFF_ROLES,
                     key: str = "report_id", user_col: str = "user_id",
                     pool: DataFrame | None = None) -> DataFrame:
    """Each row plus ``user_col`` = pool member number pmod(key, n) + 1; an empty pool gives no rows.

    Round-robin by key spreads rows evenly over the pool, so the equi-join
    on the slot number is not skewed by the pool itself. ``pool`` may be a
    numbered pool from ``numbered_pool`` to reuse across steps.
    """
    if pool is None:
        pool = numbered_pool(users, roles)
    n = F.nullif(pool.groupBy().agg(F.count(F.lit(1)).alias("n")).select("n").scalar(), F.lit(0))
    slotted = rows.select("*", (F.pmod(F.col(key), n) + F.lit(1)).alias("_cf_slot"))
    return (
        slotted.join(pool.select(F.col("slot").alias("_cf_slot"), F.col("user_id").alias(user_col)),
                     "_cf_slot")
        .drop("_cf_slot")
    )


@dataclass
class DimensionAdditions:
    """Members the import adds to each dimension (empty frames when nothing is missing)."""

    departments: DataFrame
    categories: DataFrame
    severities: DataFrame

    def summary(self) -> DataFrame:
        """dimension, new_id, name, description, default_sla_hours, weight per added member."""
        null_s, null_i = F.lit(None).cast("string"), F.lit(None).cast("int")
        null_w = F.lit(None).cast("decimal(6,2)")
        return (
            self.departments.select(F.lit("department").alias("dimension"),
                                    F.col("dept_id").alias("new_id"), "name",
                                    null_s.alias("description"), null_i.alias("default_sla_hours"),
                                    null_w.alias("weight"))
            .unionByName(self.categories.select(
                F.lit("category").alias("dimension"), F.col("category_id").alias("new_id"),
                "name", "description", "default_sla_hours", null_w.alias("weight")))
            .unionByName(self.severities.select(
                F.lit("severity").alias("dimension"), F.col("severity_id").alias("new_id"),
                F.col("label").alias("name"), null_s.alias("description"),
                null_i.alias("default_sla_hours"), "weight"))
        )


def _candidates(spark, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _missing_members(dim: DataFrame, candidates: DataFrame, name_col: str, id_col: str,
                     order_col: str) -> DataFrame:
    """Candidates absent from ``dim`` by exact name, numbered after its largest id.

    The candidate lists are fixed constants of a few rows, so one ordered
    window over them is the simplest numbering.
    """
    missing = candidates.join(dim.select(F.col(name_col).alias(name_col)), name_col, "left_anti")
    start = keys.next_key(dim, id_col)
    numbered = missing.select(
        (start + F.row_number().over(Window.orderBy(order_col)) - 1).cast("long").alias(id_col),
        *missing.columns,
    )
    return numbered.drop(order_col)


def ensure_dimensions(t: Tables) -> DimensionAdditions:
    """Departments, categories and severities the import needs but that are missing by exact name."""
    spark = t.departments.sparkSession
    depts = _candidates(spark, [(i, n) for i, n in enumerate(IMPORT_DEPARTMENTS)],
                        "ord int, name string")
    depts = depts.select("ord", "name", F.lit(None).cast("string").alias("email"),
                         F.lit(None).cast("string").alias("phone"))
    cat_rows = [(i, n, f"{n} (imported)", h) for i, (n, h) in enumerate(IMPORT_CATEGORIES.items())]
    cat_rows.append((len(cat_rows), *OTHER_CATEGORY))
    cats = _candidates(spark, cat_rows, "ord int, name string, description string, default_sla_hours int")
    sevs = _candidates(spark, [(i, n, w) for i, (n, w) in enumerate(IMPORT_SEVERITIES.items())],
                       "ord int, label string, weight string")
    sevs = sevs.select("ord", "label", F.col("weight").cast("decimal(6,2)").alias("weight"))
    return DimensionAdditions(
        departments=_missing_members(t.departments, depts, "name", "dept_id", "ord")
        .select("dept_id", "name", "email", "phone"),
        categories=_missing_members(t.categories, cats, "name", "category_id", "ord")
        .select("category_id", "name", "description", "default_sla_hours"),
        severities=_missing_members(t.severities, sevs, "label", "severity_id", "ord")
        .select("severity_id", "label", "weight"),
    )


def provision_service_areas(t: Tables) -> DataFrame:
    """Missing borough areas, all owned by the lowest-id department that owns no area.

    Nothing is added when every department owns an area.
    """
    spark = t.service_areas.sparkSession
    names = _candidates(spark, [(i, n) for i, n in enumerate(BOROUGH_AREAS.values())],
                        "ord int, name string")
    missing = names.join(t.service_areas.select("name"), "name", "left_anti")
    owner = (
        t.departments.select("dept_id")
        .join(t.service_areas.select("dept_id"), "dept_id", "left_anti")
        .groupBy().agg(F.min("dept_id").alias("dept_id"))
        .select("dept_id").scalar()
    )
    rows = missing.select("ord", "name", F.lit(BOROUGH_POLYGON).alias("geojson"),
                          owner.alias("dept_id")).where(F.col("dept_id").isNotNull())
    return _missing_members(t.service_areas, rows, "name", "area_id", "ord").select(
        "area_id", "name", "geojson", "dept_id")


def backfill_status_history(scope: DataFrame, t: Tables, staff: DataFrame | None = None,
                            only_missing: bool = True) -> DataFrame:
    """Synthetic history for scoped reports (by default only those with no history at all).

    SUBMITTED at creation; TRIAGED at +2 h; IN_PROGRESS at +1 day; the final
    status at +3 days, each only for statuses that passed through that step.
    One scan: the steps are an array of structs filtered and inlined. History
    is reduced to its report ids first, since a report with very many changes
    would otherwise meet in one task of the join.
    """
    fresh = scope.join(t.status_updates.select("report_id").distinct(), "report_id", "left_anti") \
        if only_missing else scope
    s = F.col("current_status")
    triaged = s.isin("TRIAGED", "IN_PROGRESS", "ON_HOLD", "RESOLVED", "CLOSED")
    started = s.isin("IN_PROGRESS", "ON_HOLD", "RESOLVED", "CLOSED")
    closed = s.isin(*st.DONE)

    def step(keep: Column, status: Column, note: str, hours: int) -> Column:
        return F.struct(F.coalesce(keep, F.lit(False)).alias("keep"), status.alias("status"),
                        F.lit(note).alias("note"),
                        tf.add_hours("created_at", hours).alias("changed_at"))

    steps = F.array(
        step(F.lit(True), F.lit("SUBMITTED"), "Imported from NYC 311", 0),
        step(triaged, F.lit("TRIAGED"), "Auto-triage", TRIAGE_AFTER_HOURS),
        step(started, F.lit("IN_PROGRESS"), "Auto-start", START_AFTER_HOURS),
        step(closed, s, "Auto-close", CLOSE_AFTER_HOURS),
    )
    staffed = assign_from_pool(fresh, t.app_users, st.STAFF_ROLES, "report_id", "changed_by",
                               pool=staff)
    return staffed.select(
        "report_id", "changed_by", F.inline(F.filter(steps, lambda x: x["keep"]))
    ).select("report_id", "status", "note", "changed_by", "changed_at")


def build_sla_clocks(scope: DataFrame, t: Tables,
                     as_of: str | dt.datetime = tf.DEFAULT_AS_OF) -> DataFrame:
    """Clocks for scoped reports that have none and whose category and severity exist.

    target_due_at = created_at + hours x weight hours, exact; an ACTIVE
    report past its deadline at as_of is breached, at as_of - 1 hour.
    """
    ids = t.reports.select("report_id", "category_id", "severity_id")
    rules = (
        scope.join(t.sla_clocks.select("report_id"), "report_id", "left_anti")
        .join(ids, "report_id")
        .join(t.categories.select("category_id", "default_sla_hours"), "category_id")
        .join(t.severities.select("severity_id", "weight"), "severity_id")
    )
    due = tf.add_micros("created_at", tf.allowance_micros(F.col("default_sla_hours"),
                                                          F.col("weight")))
    now = tf.instant(as_of)
    with_due = rules.select("report_id", "current_status", due.alias("target_due_at"))
    breached = st.is_active("current_status") & (now > F.col("target_due_at"))
    return with_due.select(
        "report_id", "target_due_at", breached.alias("breached"),
        F.when(breached, tf.add_hours(now, -1)).alias("breached_at"),
    )


def auto_assign(scope: DataFrame, t: Tables, skip_existing_auto: bool = False,
                staff: DataFrame | None = None, routing: DataFrame | None = None) -> DataFrame:
    """Route scoped reports without an active assignment to their area's department and staff.

    ``routing`` (area_id, dept_id) overrides the departments owning the areas.
    With ``skip_existing_auto`` a report that already holds the assignment
    this routing would create (same report, assigned at +2 h) is skipped too,
    which makes repeated imports idempotent.
    """
    areas = (routing if routing is not None else t.service_areas).select("area_id", "dept_id")
    candidates = (
        scope.join(t.assignments.where(F.col("is_active")).select("report_id"), "report_id",
                   "left_anti")
        .join(t.reports.select("report_id", "area_id"), "report_id")
        .join(areas, "area_id")
        .select("report_id", "dept_id", "created_at", "current_status",
                tf.add_hours("created_at", ASSIGN_AFTER_HOURS).alias("assigned_at"))
    )
    if skip_existing_auto:
        candidates = candidates.join(t.assignments.select("report_id", "assigned_at"),
                                     ["report_id", "assigned_at"], "left_anti")
    staffed = assign_from_pool(candidates, t.app_users, st.STAFF_ROLES, "report_id",
                               "assignee_user_id", pool=staff)
    return staffed.select(
        "report_id", "dept_id", "assignee_user_id", "assigned_at",
        tf.add_hours("created_at", ACCEPT_AFTER_HOURS).alias("accepted_at"),
        st.is_active("current_status").alias("is_active"),
    )


def feed_quarantine(feed: DataFrame, t: Tables) -> DataFrame:
    """Feed rows producing no candidate report, with the first reason: missing fields,
    unresolved keys or no title."""
    keyed = with_311_keys(normalize_311(feed), t)
    missing = (F.col("created_date").isNull() | F.col("latitude").isNull()
               | F.col("longitude").isNull())
    no_title = F.col("descriptor").isNull() & F.col("complaint_type").isNull()
    reason = (
        F.when(missing, "missing_fields")
        .when(~_resolved(keyed), "unresolved_keys")
        .when(no_title, "no_title")
    )
    return keyed.select("unique_key", "created_date", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def candidate_reports(feed: DataFrame, t: Tables) -> DataFrame:
    """Shaped report rows from raw feed rows: clean, normalize, resolve and shape."""
    resolved, _ = resolve_311_keys(normalize_311(clean_311_staging(feed)), t)
    shaped, _ = shape_imported_reports(resolved)
    return shaped


def _new_report_ids(rows: DataFrame, reports: DataFrame) -> DataFrame:
    order = ["created_at", "title", "description", "address", "current_status", "area_id",
             "category_id", "severity_id", "latitude", "longitude"]
    return keys.assign_ids(rows, reports, "report_id", order)


def assign_report_ids(rows: DataFrame, reports: DataFrame) -> DataFrame:
    """New report ids max + 1 ... in (created_at, title, ..., longitude) order, nulls first."""
    numbered = _new_report_ids(rows.drop("geohash"), reports)
    return numbered.select("report_id", "title", "description", "latitude", "longitude", "address",
                           "created_at", "category_id", "severity_id", "area_id", "current_status")


@dataclass
class ImportResult:
    """What one import adds to each table, plus the rejected feed rows."""

    departments: DataFrame
    categories: DataFrame
    severities: DataFrame
    service_areas: DataFrame
    reports: DataFrame
    status_updates: DataFrame
    sla_clocks: DataFrame
    assignments: DataFrame
    quarantine: DataFrame


def with_dimensions(t: Tables, added: DimensionAdditions, areas: DataFrame) -> Tables:
    """The bundle with the added dimension members appended.

    No broadcast hint is forced on the unions; the planner sizes them.
    """
    return t.replace(
        departments=t.departments.unionByName(added.departments),
        categories=t.categories.unionByName(added.categories),
        severities=t.severities.unionByName(added.severities),
        service_areas=t.service_areas.unionByName(areas),
    )


def reports_in_range(reports: DataFrame, rows: DataFrame) -> DataFrame:
    """Reports created within [min, max] of ``rows``' created_at: the only ones a match can be.

    The bounds are scalar subqueries, so the filter reaches the scan and
    Parquet statistics skip row groups outside the batch's time range.
    """
    bounds = rows.groupBy().agg(F.min("created_at").alias("lo"), F.max("created_at").alias("hi"))
    return reports.where(F.col("created_at").between(bounds.select("lo").scalar(),
                                                     bounds.select("hi").scalar()))


def new_reports(candidates: DataFrame, t: Tables) -> DataFrame:
    """Candidates not yet imported, with new ids and a resident creator, in report column order."""
    fresh = drop_already_imported(candidates, reports_in_range(t.reports, candidates))
    numbered = _new_report_ids(fresh, t.reports)
    created = assign_from_pool(numbered, t.app_users, ("RESIDENT",), "report_id", "created_by", pool=resident_pool(t.app_users))
    return created.select(*REPORTS.fieldNames())


def import_311(t: Tables, feed: DataFrame, as_of: str | dt.datetime = tf.DEFAULT_AS_OF,
               materialize=None) -> ImportResult:
    """The whole import over one feed batch.

    ``materialize(name, df) -> df`` writes the added dimension members and the
    new reports, by default to a fresh folder: the child derivations then all
    see the same ids, and the planner sees how small the dimensions are.
    """
    keep = materialize or (lambda name, df: written(df, f"import_{name}"))
    added = ensure_dimensions(t)
    added = DimensionAdditions(keep("departments", added.departments), keep("categories", added.categories),
                               keep("severities", added.severities))
    areas = keep("service_areas", provision_service_areas(t))
    dims = with_dimensions(t, added, areas)
    keyed = with_311_keys(normalize_311(clean_311_staging(feed)), dims)
    resolved = keyed.where(_resolved(keyed)).select(*KEYED_COLUMNS)
    shaped, _ = shape_imported_reports(resolved)
    reports = keep("reports", new_reports(shaped, dims))
    all_reports = dims.reports.unionByName(reports)
    after = dims.replace(reports=all_reports)
    # History, clocks and assignments all read the same scope: materialise it once.
    scope = batch_scope(all_reports, feed).checkpoint(eager=True)
    staff = numbered_pool(after.app_users, st.STAFF_ROLES)
    return ImportResult(
        departments=added.departments,
        categories=added.categories,
        severities=added.severities,
        service_areas=areas,
        reports=reports,
        status_updates=backfill_status_history(scope, after, staff),
        sla_clocks=build_sla_clocks(scope, after, as_of),
        assignments=auto_assign(scope, after, skip_existing_auto=True, staff=staff),
        quarantine=feed_quarantine(feed, dims),
    )
