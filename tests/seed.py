"""A small hand-written bundle of tables: twelve reports created at one instant.

All rows are made up for the tests. Every report has an SLA clock and only
report 7's is breached; no assignment has been accepted; report 1's history
ends at TRIAGED although the report is still SUBMITTED.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from civicflow.sources import schemas
from civicflow.sources.tables import Tables

T0 = dt.datetime(2025, 1, 15, 12, 0, 0)

DEPARTMENTS = [(1, "Operations"), (2, "Parks"), (3, "Streets"), (4, "Water")]
AREAS = [(1, "Downtown", 1), (2, "Riverside", 2), (3, "Campus North", 3), (4, "Campus South", 3),
         (5, "Greenbelt", 2), (6, "Eastworks", 1)]
CATEGORIES = [(1, "Pothole", 72), (2, "Streetlight Out", 48), (3, "Graffiti", 72),
              (4, "Trash Overflow", 24), (5, "Water Leak", 12), (6, "Sidewalk Crack", 96)]
SEVERITIES = [(1, "Low", "0.75"), (2, "Normal", "1.00"), (3, "High", "1.50"), (4, "Critical", "2.00")]
# user_id -> role
USERS = {1: "RESIDENT", 2: "STAFF", 3: "MODERATOR", 4: "ADMIN", 5: "RESIDENT", 6: "RESIDENT",
         7: "STAFF", 8: "STAFF", 9: "RESIDENT", 10: "RESIDENT"}
# id, creator, category, severity, area, status, assignment (active, dept) or None,
# history rows, subscribers, upvotes
REPORTS = [
    (1, 1, 1, 2, 1, "SUBMITTED", (True, 3), 2, 4, 3),
    (2, 5, 2, 2, 1, "TRIAGED", (True, 3), 2, 2, 1),
    (3, 6, 3, 2, 2, "IN_PROGRESS", (True, 2), 3, 2, 2),
    (4, 9, 4, 1, 5, "RESOLVED", (False, 1), 4, 1, 1),
    (5, 10, 5, 4, 3, "IN_PROGRESS", (True, 4), 2, 2, 2),
    (6, 1, 6, 2, 4, "ON_HOLD", (False, 3), 3, 1, 1),
    (7, 5, 1, 3, 1, "CLOSED", (False, 3), 5, 1, 1),
    (8, 6, 3, 3, 5, "TRIAGED", (True, 2), 2, 1, 1),
    (9, 9, 4, 2, 5, "IN_PROGRESS", (True, 1), 2, 1, 1),
    (10, 1, 2, 3, 2, "RESOLVED", (False, 3), 4, 1, 1),
    (11, 10, 5, 4, 6, "IN_PROGRESS", (True, 4), 2, 1, 1),
    (12, 6, 1, 2, 1, "MERGED", None, 2, 0, 0),
]
PATH = ["SUBMITTED", "TRIAGED", "IN_PROGRESS", "RESOLVED", "CLOSED"]


def _history(report_id: int, status: str, rows: int) -> list[str]:
    if report_id == 1:
        return ["SUBMITTED", "TRIAGED"]
    if status in PATH:
        path = PATH[: PATH.index(status) + 1]
    elif status == "ON_HOLD":
        path = ["SUBMITTED", "TRIAGED", "ON_HOLD"]
    else:
        path = ["SUBMITTED", status]
    while len(path) < rows:
        path.insert(1, "TRIAGED")
    return path[-rows:] if len(path) > rows else path


def seed_tables(spark: SparkSession) -> Tables:
    def df(rows, schema):
        return spark.createDataFrame(rows, schema)

    users = [(u, f"User {u}", f"user{u}@example.test", "x", None, role, True, T0)
             for u, role in USERS.items()]
    reports, history, assignments, clocks, subs, votes = [], [], [], [], [], []
    status_id = assignment_id = sub_id = vote_id = 0
    for rid, creator, cat, sev, area, status, assignment, n_hist, n_sub, n_vote in REPORTS:
        reports.append((rid, f"Report {rid}", None, Decimal("40.700000"), Decimal("-73.900000"),
                        None, None, T0, creator, cat, sev, area, status))
        for i, s in enumerate(_history(rid, status, n_hist)):
            status_id += 1
            history.append((status_id, rid, s, None, 2, T0 + dt.timedelta(minutes=i)))
        if assignment:
            assignment_id += 1
            assignments.append((assignment_id, rid, assignment[1], 2, T0, None, assignment[0]))
        clocks.append((rid, rid, T0 + dt.timedelta(hours=72), rid == 7,
                       T0 + dt.timedelta(hours=1) if rid == 7 else None))
        for u in range(n_sub):
            sub_id += 1
            subs.append((sub_id, rid, u + 1, T0))
        for u in range(n_vote):
            vote_id += 1
            votes.append((vote_id, rid, u + 1, T0))
    return Tables(
        departments=df([(i, n, None, None) for i, n in DEPARTMENTS], schemas.DEPARTMENTS),
        service_areas=df([(i, n, '{"type":"Polygon"}', d) for i, n, d in AREAS], schemas.SERVICE_AREAS),
        categories=df([(i, n, None, h) for i, n, h in CATEGORIES], schemas.CATEGORIES),
        severities=df([(i, n, Decimal(w)) for i, n, w in SEVERITIES], schemas.SEVERITIES),
        app_users=df(users, schemas.APP_USERS),
        reports=df(reports, schemas.REPORTS),
        status_updates=df(history, schemas.STATUS_UPDATES),
        assignments=df(assignments, schemas.ASSIGNMENTS),
        sla_clocks=df(clocks, schemas.SLA_CLOCKS),
        subscriptions=df(subs, schemas.SUBSCRIPTIONS),
        upvotes=df(votes, schemas.UPVOTES),
        feed_311=df([], schemas.FEED_311),
    )
