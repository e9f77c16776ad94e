"""Declared schemas of the service-request tables.

Every table is read with exactly these column names and types; nothing is
inferred. Nullability is documentation only (Parquet readers mark every
column nullable), so the checks in ``civicflow.operators.quality`` audit the
NOT NULL rules instead.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TS = T.TimestampType()
_LONG = T.LongType()
_STR = T.StringType()
_BOOL = T.BooleanType()
_INT = T.IntegerType()
COORD = T.DecimalType(9, 6)
WEIGHT = T.DecimalType(6, 2)
MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DEPARTMENTS = _schema(("dept_id", _LONG), ("name", _STR), ("email", _STR), ("phone", _STR))

SERVICE_AREAS = _schema(("area_id", _LONG), ("name", _STR), ("geojson", _STR), ("dept_id", _LONG))

CATEGORIES = _schema(
    ("category_id", _LONG), ("name", _STR), ("description", _STR), ("default_sla_hours", _INT)
)

SEVERITIES = _schema(("severity_id", _LONG), ("label", _STR), ("weight", WEIGHT))

APP_USERS = _schema(
    ("user_id", _LONG),
    ("name", _STR),
    ("email", _STR),
    ("password_hash", _STR),
    ("phone", _STR),
    ("role", _STR),
    ("is_active", _BOOL),
    ("created_at", _TS),
)

REPORTS = _schema(
    ("report_id", _LONG),
    ("title", _STR),
    ("description", _STR),
    ("latitude", COORD),
    ("longitude", COORD),
    ("geohash", _STR),
    ("address", _STR),
    ("created_at", _TS),
    ("created_by", _LONG),
    ("category_id", _LONG),
    ("severity_id", _LONG),
    ("area_id", _LONG),
    ("current_status", _STR),
)

STATUS_UPDATES = _schema(
    ("status_id", _LONG),
    ("report_id", _LONG),
    ("status", _STR),
    ("note", _STR),
    ("changed_by", _LONG),
    ("changed_at", _TS),
)

ASSIGNMENTS = _schema(
    ("assignment_id", _LONG),
    ("report_id", _LONG),
    ("dept_id", _LONG),
    ("assignee_user_id", _LONG),
    ("assigned_at", _TS),
    ("accepted_at", _TS),
    ("is_active", _BOOL),
)

SLA_CLOCKS = _schema(
    ("sla_id", _LONG),
    ("report_id", _LONG),
    ("target_due_at", _TS),
    ("breached", _BOOL),
    ("breached_at", _TS),
)

SUBSCRIPTIONS = _schema(
    ("sub_id", _LONG), ("report_id", _LONG), ("user_id", _LONG), ("created_at", _TS)
)

UPVOTES = _schema(
    ("upvote_id", _LONG), ("report_id", _LONG), ("user_id", _LONG), ("created_at", _TS)
)

FEED_311 = _schema(
    ("unique_key", _STR),
    ("created_date", _TS),
    ("closed_date", _TS),
    ("agency", _STR),
    ("agency_name", _STR),
    ("complaint_type", _STR),
    ("descriptor", _STR),
    ("status", _STR),
    ("latitude", COORD),
    ("longitude", COORD),
    ("incident_address", _STR),
    ("borough", _STR),
    ("city", _STR),
)

COMMENTS = _schema(
    ("comment_id", _LONG), ("report_id", _LONG), ("user_id", _LONG), ("body", _STR), ("created_at", _TS)
)

WORK_ORDERS = _schema(
    ("wo_id", _LONG),
    ("report_id", _LONG),
    ("dept_id", _LONG),
    ("opened_at", _TS),
    ("closed_at", _TS),
    ("cost_estimate", MONEY),
    ("cost_actual", MONEY),
)

WORK_PARTS = _schema(
    ("part_id", _LONG), ("wo_id", _LONG), ("sku", _STR), ("description", _STR), ("qty", _INT), ("unit_cost", MONEY)
)

DEFAULT_PARTS = _schema(
    ("dept_id", _LONG), ("sku", _STR), ("description", _STR), ("qty", _INT), ("unit_cost", MONEY)
)

# Tables derived by the maintenance jobs; they have no input file of their own.
NOTIFICATIONS = _schema(
    ("notif_id", _LONG),
    ("report_id", _LONG),
    ("recipient_user_id", _LONG),
    ("channel", _STR),
    ("payload", _STR),
    ("sent_at", _TS),
    ("status", _STR),
)

# The twelve tables every deployment has, in load order: dimensions first.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "departments": DEPARTMENTS,
    "service_areas": SERVICE_AREAS,
    "categories": CATEGORIES,
    "severities": SEVERITIES,
    "app_users": APP_USERS,
    "reports": REPORTS,
    "status_updates": STATUS_UPDATES,
    "assignments": ASSIGNMENTS,
    "sla_clocks": SLA_CLOCKS,
    "subscriptions": SUBSCRIPTIONS,
    "upvotes": UPVOTES,
    "feed_311": FEED_311,
}

# Tables about what follows a report; only the jobs that use them need their files.
FOLLOW_UP_SCHEMAS: dict[str, T.StructType] = {
    "comments": COMMENTS,
    "work_orders": WORK_ORDERS,
    "work_parts": WORK_PARTS,
    "default_parts": DEFAULT_PARTS,
}
ALL_SCHEMAS = {**TABLE_SCHEMAS, **FOLLOW_UP_SCHEMAS}

# Fixed-size lookup tables; every other table grows with the data.
DIMENSIONS = ("departments", "service_areas", "categories", "severities")

# First column of every table is its identity key.
PRIMARY_KEYS = {name: schema.fieldNames()[0] for name, schema in TABLE_SCHEMAS.items()}
