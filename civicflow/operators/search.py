"""Report search and the lookup lists for forms and filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions import status as st
from civicflow.functions import timefns as tf
from civicflow.operators import keys, views
from civicflow.sources.tables import Tables


def like_pattern(term: str) -> str:
    """A contains-pattern for ILIKE where % and _ in the term stay wildcards.

    A backslash escapes the next character, as SQL LIKE does: before %, _ or
    a backslash it keeps the escape, before any other character it stands
    for that character, and a trailing backslash is a literal backslash.
    """
    out = []
    i = 0
    while i < len(term):
        ch = term[i]
        if ch == "\\":
            if i + 1 < len(term):
                nxt = term[i + 1]
                out.append("\\" + nxt if nxt in "%_\\" else nxt)
                i += 2
                continue
            out.append("\\\\")
        else:
            out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"


def _newest_first():
    return [F.desc_nulls_first("created_at"), F.desc("report_id")]


def search_reports(t: Tables, search: str = "", area_id: int = 0, category_id: int = 0,
                   status: str = "") -> DataFrame:
    """Report summaries passing every given filter, newest first, numbered from 1.

    Empty text and id 0 mean "no filter". Title search is case-insensitive
    ILIKE. An unknown status is an error, not an empty result.
    """
    if status and status not in st.STATUSES:
        raise ValueError(f"unknown status {status!r}")
    reports = t.reports
    if area_id:
        reports = reports.where(F.col("area_id") == area_id)
    if category_id:
        reports = reports.where(F.col("category_id") == category_id)
    if status:
        reports = reports.where(F.col("current_status") == status)
    if search:
        reports = reports.where(F.col("title").ilike(like_pattern(search)))
    rows = views.report_summaries(t.replace(reports=reports))
    numbered = keys.dense_index(rows, _newest_first(), "position")
    return numbered.select("position", *views.SUMMARY_COLUMNS)


def search_reports_extended(t: Tables, search: str = "", severity: str = "", dept_id: int = 0,
                            start: str | dt.datetime | None = None,
                            end: str | dt.datetime | None = None,
                            sort_by: str = "created_at") -> DataFrame:
    """Search over the overview rows with severity, department and date filters and a chosen sort.

    Title text matches literally, ignoring case; the severity label matches
    exactly; ``dept_id`` is the area's department; ``start <= created_at < end``.
    """
    sorts = {
        "created_at": [F.desc_nulls_last("created_at"), F.desc("report_id")],
        "severity": [F.desc("severity_weight"), F.desc_nulls_last("created_at"), F.desc("report_id")],
        "title": [F.asc("title"), F.desc("report_id")],
    }
    if sort_by not in sorts:
        raise ValueError(f"sort_by must be one of {sorted(sorts)}, got {sort_by!r}")
    rows = views.report_overview(t)
    if search:
        rows = rows.where(F.lower(F.col("title")).contains(search.lower()))
    if severity:
        rows = rows.where(F.col("severity") == severity)
    if dept_id:
        rows = rows.where(F.col("dept_id") == dept_id)
    if start is not None:
        rows = rows.where(F.col("created_at") >= tf.instant(start))
    if end is not None:
        rows = rows.where(F.col("created_at") < tf.instant(end))
    numbered = keys.dense_index(rows, sorts[sort_by], "position")
    return numbered.select("position", "report_id", "title", "severity", "dept", "service_area",
                           "created_at", "current_status")


def reference_lists(t: Tables) -> DataFrame:
    """Areas and categories by name, severities by weight descending, and the seven statuses.

    The lists come from the fixed-size dimensions, so numbering each kind
    with a window partitioned by kind is cheap.
    """
    null_str = F.lit(None).cast("string")
    null_int = F.lit(None).cast("int")
    null_dbl = F.lit(None).cast("double")
    areas = t.service_areas.select(
        F.lit("area").alias("kind"), F.col("area_id").alias("item_id"), "name",
        null_str.alias("description"), null_int.alias("default_sla_hours"),
        null_dbl.alias("weight"),
        F.col("name").alias("_k1"), F.lit(0.0).alias("_k0"),
    )
    cats = t.categories.select(
        F.lit("category").alias("kind"), F.col("category_id").alias("item_id"), "name",
        "description", "default_sla_hours", null_dbl.alias("weight"),
        F.col("name").alias("_k1"), F.lit(0.0).alias("_k0"),
    )
    sevs = t.severities.select(
        F.lit("severity").alias("kind"), F.col("severity_id").alias("item_id"),
        F.col("label").alias("name"), null_str.alias("description"),
        null_int.alias("default_sla_hours"), F.col("weight").cast("double").alias("weight"),
        F.lit("").alias("_k1"), (-F.col("weight").cast("double")).alias("_k0"),
    )
    ranked = areas.unionByName(cats).unionByName(sevs)
    by_kind = Window.partitionBy("kind").orderBy("_k0", "_k1", "item_id")
    listed = ranked.select(
        "kind", F.row_number().over(by_kind).cast("int").alias("position"), "item_id", "name",
        "description", "default_sla_hours", "weight",
    )
    statuses = t.service_areas.sparkSession.range(1).select(
        F.posexplode(F.array(*[F.lit(s) for s in st.STATUSES])).alias("p", "name")
    ).select(
        F.lit("status").alias("kind"), (F.col("p") + 1).cast("int").alias("position"),
        F.lit(None).cast("long").alias("item_id"), "name", null_str.alias("description"),
        null_int.alias("default_sla_hours"), null_dbl.alias("weight"),
    )
    return listed.unionByName(statuses)
