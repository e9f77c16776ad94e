"""Batch maintenance of the report tables.

Single-row writes (create, change status, delete) become batch operators:
each takes a DataFrame of requests and returns the rows to add, the new
state and the rejected requests with a reason. Nothing is mutated in place;
callers write the results to a new location.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions import status as st
from civicflow.functions import timefns as tf
from civicflow.operators import ingest, keys
from civicflow.operators.sequence import previous_in_sequence
from civicflow.sources import schemas
from civicflow.session import ensure_checkpoint_dir, written
from civicflow.sources.tables import Tables

AsOf = str | dt.datetime

# Defaults of columns a writer may omit, by table.
COLUMN_DEFAULTS: dict[str, dict[str, object]] = {
    "app_users": {"role": "RESIDENT", "is_active": True, "created_at": "as_of"},
    "severities": {"weight": "1.00"},
    "reports": {"created_at": "as_of", "current_status": "SUBMITTED"},
    "assignments": {"assigned_at": "as_of", "is_active": True},
    "status_updates": {"changed_at": "as_of"},
    "sla_clocks": {"breached": False},
    "subscriptions": {"created_at": "as_of"},
    "upvotes": {"created_at": "as_of"},
}


def conform(df: DataFrame, table: str, as_of: AsOf = tf.DEFAULT_AS_OF) -> DataFrame:
    """Cast ``df`` to the table's declared columns and types, in declared order.

    Omitted columns take their defaults (the ``as_of`` instant for creation
    times); a column that is present keeps its values, an explicit null
    included. Decimal casts round half up.
    """
    declared = schemas.TABLE_SCHEMAS[table]
    defaults = COLUMN_DEFAULTS.get(table, {})
    present = set(df.columns)
    cols = []
    for field in declared.fields:
        if field.name in present:
            value = F.col(field.name)
        elif field.name in defaults:
            d = defaults[field.name]
            value = tf.instant(as_of) if d == "as_of" else F.lit(d)
        else:
            value = F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


class _Screen:
    """Rows that passed every check so far, and the others with the first reason they failed.

    Only the distinct keys that rows refer to are compared with the parent. The
    unknown ones, normally few, are written, so that whole rows are shuffled only
    where very many keys are unknown.
    """

    def __init__(self, rows: DataFrame):
        self.accepted = self._rows = rows
        self._failed: list[DataFrame] = []

    def _reject(self, rows: DataFrame, reason: str) -> None:
        self._failed.append(rows.select("*", F.lit(reason).alias("reason")))

    def refers(self, col: str, parent: DataFrame, key: str, reason: str) -> None:
        """Reject rows whose ``col`` is no ``key`` of ``parent``."""
        rows, used = self.accepted, self._rows.select(F.col(col).alias("_unknown")).dropna().distinct()
        missing = rows.sparkSession.range(1).select(F.lit(None).cast(rows.schema[col].dataType).alias("_unknown"))
        unknown = used.join(parent.select(F.col(key).alias("_unknown")), "_unknown", "left_anti").union(missing)
        unknown, hit = written(unknown, "unknown_keys"), F.col(col).eqNullSafe(F.col("_unknown"))
        self._reject(rows.join(unknown, hit, "left_semi"), reason)
        self.accepted = rows.join(unknown, hit, "left_anti")

    def holds(self, condition: Column, reason: str) -> None:
        """Reject rows for which ``condition`` is false or null."""
        passed = F.coalesce(condition, F.lit(False))
        self._reject(self.accepted.where(~passed), reason)
        self.accepted = self.accepted.where(passed)

    @property
    def rejected(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self._failed)


@dataclass
class CreatedReports:
    reports: DataFrame
    status_updates: DataFrame
    rejected: DataFrame


REQUEST_COLUMNS = ("title", "description", "latitude", "longitude", "address", "category_id",
                   "severity_id", "area_id", "created_by")
FORM_TEXTS = ("title", "address", "description")
# White space that a web form trims from both ends of a text: ASCII, Unicode spaces, line separators, byte-order mark.
FORM_SPACE = "".join(map(chr, [*range(0x09, 0x0E), 0x20, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
                               0x202F, 0x205F, 0x3000, 0xFEFF]))


def trimmed_forms(forms: DataFrame) -> DataFrame:
    """``forms`` with title, address and description trimmed."""
    return forms.withColumns({c: F.btrim(F.col(c), F.lit(FORM_SPACE)) for c in FORM_TEXTS})


def screen_forms(t: Tables, forms: DataFrame) -> DataFrame:
    """Each form with its texts trimmed, and ``reason``: missing_text, unknown_reference, or null if accepted."""
    screen = _Screen(trimmed_forms(forms))
    screen.holds(reduce(Column.__and__, [F.col(c) != "" for c in FORM_TEXTS]), "missing_text")
    for col, parent, key in (("category_id", t.categories, "category_id"), ("severity_id", t.severities, "severity_id"),
                             ("area_id", t.service_areas, "area_id"), ("created_by", t.app_users, "user_id")):
        screen.refers(col, parent, key, "unknown_reference")
    return screen.rejected.unionByName(screen.accepted.withColumn("reason", F.lit(None).cast("string")))


def create_reports(t: Tables, requests: DataFrame, as_of: AsOf = tf.DEFAULT_AS_OF,
                   form_rules: bool = False) -> CreatedReports:
    """Add each valid request as a SUBMITTED report with one 'Report submitted' history row.

    A request is rejected when its category, severity, area or creator does
    not exist; with ``form_rules`` title, address and description are trimmed
    and must be non-empty. No SLA clock or assignment is made.
    """
    rows = requests.select(*REQUEST_COLUMNS)
    if form_rules:
        rows = trimmed_forms(rows)
    screen = _Screen(rows)
    screen.refers("category_id", t.categories, "category_id", "unknown_category")
    screen.refers("severity_id", t.severities, "severity_id", "unknown_severity")
    screen.refers("area_id", t.service_areas, "area_id", "unknown_area")
    screen.refers("created_by", t.app_users, "user_id", "unknown_user")
    if form_rules:
        for c in FORM_TEXTS:
            screen.holds(F.col(c) != "", f"missing_{c}")
    shaped = screen.accepted.select(
        "title", "description",
        F.col("latitude").cast(schemas.COORD).alias("latitude"),
        F.col("longitude").cast(schemas.COORD).alias("longitude"),
        F.lit(None).cast("string").alias("geohash"), "address",
        tf.instant(as_of).alias("created_at"), "created_by", "category_id", "severity_id",
        "area_id", F.lit("SUBMITTED").alias("current_status"),
    )
    new = keys.unique_ids(shaped, t.reports, "report_id").select(*schemas.REPORTS.fieldNames())
    ensure_checkpoint_dir(new.sparkSession)
    new = new.checkpoint(eager=True)
    history = new.select(
        "report_id", F.lit("SUBMITTED").alias("status"), F.lit("Report submitted").alias("note"),
        F.col("created_by").alias("changed_by"), F.col("created_at").alias("changed_at"),
    )
    return CreatedReports(reports=new, status_updates=history, rejected=screen.rejected)


@dataclass
class AppliedChanges:
    snapshot: DataFrame
    status_updates: DataFrame
    rejected: DataFrame


def validate_changes(t: Tables, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected with reason): unknown report, invalid status or unknown user."""
    screen = _Screen(changes)
    screen.refers("report_id", t.reports, "report_id", "unknown_report")
    screen.holds(st.is_known_status("new_status"), "invalid_status")
    screen.refers("changed_by", t.app_users, "user_id", "unknown_user")
    return screen.accepted, screen.rejected


def apply_status_changes(t: Tables, changes: DataFrame) -> AppliedChanges:
    """Apply (report_id, new_status, note, changed_by, changed_at, seq) changes in order.

    Rejected changes are split off first, so they never become the "old"
    status of the next change. A null or empty note becomes
    'Status changed from {old} to {new}'. Any transition is allowed.
    """
    # Read for each check, for the history and for the snapshot.
    accepted, rejected = validate_changes(t, written(changes, "status_changes"))
    ordered = previous_in_sequence(accepted, "report_id", ["changed_at", "seq"], "new_status",
                                   "old_status")
    # Only the first change of each report needs the status from before the batch.
    before = t.reports.select("report_id", F.col("current_status").alias("_before"))
    firsts = ordered.where("is_first").join(before, "report_id", "left").select(
        *[c for c in ordered.columns if c != "old_status"], F.col("_before").alias("old_status"))
    resolved = ordered.where(~F.col("is_first")).unionByName(firsts)
    default_note = F.concat(F.lit("Status changed from "), F.coalesce("old_status", F.lit("")),
                            F.lit(" to "), F.col("new_status"))
    history = resolved.select(
        "report_id", F.col("new_status").alias("status"),
        F.when(F.coalesce(F.col("note"), F.lit("")) == "", default_note).otherwise(F.col("note"))
        .alias("note"),
        "changed_by", "changed_at", "seq",
    )
    latest = accepted.groupBy("report_id").agg(
        F.max_by("new_status", F.struct("changed_at", "seq")).alias("_last"),
        F.count(F.lit(1)).alias("changes_applied"),
    )
    snapshot = t.reports.select("report_id", "current_status").join(latest, "report_id", "left") \
        .select(
            "report_id",
            F.when(F.col("_last").isNotNull(), F.col("_last")).otherwise(F.col("current_status"))
            .alias("current_status"),
            F.coalesce("changes_applied", F.lit(0)).cast("long").alias("changes_applied"),
        )
    return AppliedChanges(snapshot=snapshot, status_updates=history, rejected=rejected)


CHILD_TABLES = ("status_updates", "assignments", "sla_clocks", "subscriptions", "upvotes")


@dataclass
class DeletedReports:
    tables: dict[str, DataFrame]
    rejected_ids: DataFrame


def delete_reports(t: Tables, ids: DataFrame) -> DeletedReports:
    """Remove the reports in ``ids`` and every child row that refers to them.

    Ids matching no report are returned as rejects; child rows whose report
    does not exist are kept.
    """
    wanted = ids.select("report_id").distinct()
    known = wanted.join(t.reports.select("report_id"), "report_id", "left_semi")
    rejected = wanted.join(t.reports.select("report_id"), "report_id", "left_anti")
    pruned = {"reports": t.reports.join(known, "report_id", "left_anti")}
    for name in CHILD_TABLES:
        pruned[name] = t.get(name).join(known, "report_id", "left_anti")
    return DeletedReports(tables=pruned, rejected_ids=rejected)


def deletion_summary(t: Tables, result: DeletedReports) -> DataFrame:
    """(table_name, rows_before, rows_after) for the report table and its children."""
    parts = []
    for name in ("reports",) + CHILD_TABLES:
        before = t.get(name).groupBy().agg(F.count(F.lit(1)).alias("rows_before"))
        after = result.tables[name].groupBy().agg(F.count(F.lit(1)).alias("rows_after"))
        parts.append(before.select(F.lit(name).alias("table_name"), "rows_before",
                                   after.select("rows_after").scalar().alias("rows_after")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mark_breached(t: Tables, as_of: AsOf = tf.DEFAULT_AS_OF) -> DataFrame:
    """Flag every clock of ACTIVE reports that have an overdue clock, at as_of - 1 hour."""
    now = tf.instant(as_of)
    chosen = (
        t.sla_clocks.where(F.col("target_due_at") < now).select("report_id").distinct()
        .join(t.reports.where(st.is_active("current_status")).select("report_id"), "report_id",
              "left_semi")
        .withColumn("_chosen", F.lit(True))
    )
    at = tf.add_hours(now, -1)
    return t.sla_clocks.join(chosen, "report_id", "left").select(
        "sla_id", "report_id", "target_due_at",
        F.when(F.col("_chosen"), F.lit(True)).otherwise(F.col("breached")).alias("breached"),
        F.when(F.col("_chosen"), at).otherwise(F.col("breached_at")).alias("breached_at"),
    )


# Status path leading to each current status, in order.
LIFECYCLE_PATHS = {
    "SUBMITTED": ["SUBMITTED"],
    "TRIAGED": ["SUBMITTED", "TRIAGED"],
    "IN_PROGRESS": ["SUBMITTED", "TRIAGED", "IN_PROGRESS"],
    "ON_HOLD": ["SUBMITTED", "TRIAGED", "ON_HOLD"],
    "RESOLVED": ["SUBMITTED", "TRIAGED", "IN_PROGRESS", "RESOLVED"],
    "CLOSED": ["SUBMITTED", "TRIAGED", "IN_PROGRESS", "RESOLVED", "CLOSED"],
    "MERGED": ["SUBMITTED", "MERGED"],
}


def expand_lifecycle(t: Tables, step_hours: int = 2) -> DataFrame:
    """One history row per step of the path to each report's current status, ``step_hours`` apart."""
    pairs = []
    for status, path in LIFECYCLE_PATHS.items():
        pairs += [F.lit(status), F.array(*[F.lit(p) for p in path])]
    path = F.try_element_at(F.create_map(*pairs), F.col("current_status"))
    rows = t.reports.where(F.col("created_at").isNotNull() & st.is_known_status("current_status")) \
        .select("report_id", "created_at", "current_status")
    staffed = ingest.assign_from_pool(rows, t.app_users, st.STAFF_ROLES, "report_id", "changed_by")
    return staffed.select("report_id", "created_at", "changed_by",
                          F.posexplode(path).alias("position", "status")).select(
        "report_id", F.col("position").cast("int").alias("position"), "status",
        F.concat(F.lit("Auto status: "), F.col("status")).alias("note"), "changed_by",
        tf.add_micros("created_at", F.col("position") * F.lit(step_hours * tf.MICROS_PER_HOUR))
        .alias("changed_at"),
    )


def append_engagement(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Distinct incoming (report_id, user_id) pairs with no existing row; earliest created_at each."""
    pairs = incoming.groupBy("report_id", "user_id").agg(F.min("created_at").alias("created_at"))
    return pairs.join(existing.select("report_id", "user_id").distinct(), ["report_id", "user_id"],
                      "left_anti")


def build_notifications(subscriptions: DataFrame, reports: DataFrame,
                        channel: str = "EMAIL") -> DataFrame:
    """One PENDING update message per distinct (report, subscriber) whose report exists."""
    pairs = (
        subscriptions.select("report_id", "user_id").distinct()
        .join(reports.select("report_id"), "report_id", "left_semi")
    )
    payload = F.to_json(F.struct(F.col("report_id").alias("report_id"), F.lit("update").alias("kind")))
    return pairs.select(
        "report_id", F.col("user_id").alias("recipient_user_id"), F.lit(channel).alias("channel"),
        payload.alias("payload"), F.lit(None).cast("timestamp").alias("sent_at"),
        F.lit("PENDING").alias("status"),
    )
