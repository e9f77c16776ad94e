"""Report status words and the status sets the jobs use.

Two notions of "open" coexist and are kept apart on purpose:

* ``is_active``: the status is exactly one of the four working states. The
  SQL views (workload, clocks, routing) use it.
* ``is_open``: any non-empty status that, upper-cased and untrimmed, is not
  RESOLVED or CLOSED. The dashboards use it, so MERGED, lower-case words and
  padded words such as ' CLOSED' are open there.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven report statuses, in their declared order.
STATUSES = ("SUBMITTED", "TRIAGED", "IN_PROGRESS", "ON_HOLD", "RESOLVED", "CLOSED", "MERGED")
# Statuses of a report still being worked.
ACTIVE = ("SUBMITTED", "TRIAGED", "IN_PROGRESS", "ON_HOLD")
# Statuses of a finished report.
DONE = ("RESOLVED", "CLOSED")

# Roles of user accounts, and the roles that make up the staff pool.
ROLES = ("RESIDENT", "STAFF", "MODERATOR", "ADMIN")
STAFF_ROLES = ("STAFF", "MODERATOR", "ADMIN")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_active(status: str | Column = "current_status") -> Column:
    """Exactly one of the four working statuses; null is not active."""
    return F.coalesce(_col(status).isin(*ACTIVE), F.lit(False))


def is_done(status: str | Column = "current_status") -> Column:
    """Exactly RESOLVED or CLOSED."""
    return F.coalesce(_col(status).isin(*DONE), F.lit(False))


def status_key(status: str | Column = "current_status") -> Column:
    """Upper-cased status, untrimmed; null or empty reads as UNKNOWN."""
    c = _col(status)
    return F.when(c.isNull() | (c == ""), F.lit("UNKNOWN")).otherwise(F.upper(c))


def is_open(status: str | Column = "current_status") -> Column:
    """Dashboard open: non-empty and, upper-cased, neither RESOLVED nor CLOSED."""
    c = _col(status)
    return F.coalesce((c != "") & ~F.upper(c).isin(*DONE), F.lit(False))


def is_open_or_unknown(status: str | Column = "current_status") -> Column:
    """Open for the headline counts: a missing status counts as open."""
    return ~status_key(status).isin(*DONE)


def is_known_status(status: str | Column) -> Column:
    """Exactly one of the seven status words."""
    return F.coalesce(_col(status).isin(*STATUSES), F.lit(False))
