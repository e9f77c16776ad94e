"""What happened to reports over time: event logs, stays in a status, the backlog by day, digests.

One report may hold a tenth of all history. Its rows are either reduced per
report and day first, or put in order over many tasks, never in one.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions import status as st
from civicflow.functions import timefns as tf
from civicflow.operators.keys import dense_index
from civicflow.operators.sequence import previous_in_sequence
from civicflow.sources.tables import Tables

# Kinds of event, in the order that breaks ties: (event, table, time, actor).
EVENTS = (
    ("created", "reports", "created_at", "created_by"),
    ("status", "status_updates", "changed_at", "changed_by"),
    ("assigned", "assignments", "assigned_at", None),
    ("accepted", "assignments", "accepted_at", "assignee_user_id"),
    ("breached", "sla_clocks", "breached_at", None),
    ("comment", "comments", "created_at", "user_id"),
    ("order_opened", "work_orders", "opened_at", None),
    ("order_closed", "work_orders", "closed_at", None),
)


def distinct_history(t: Tables) -> DataFrame:
    """History rows without exact repeats, which share their status_id."""
    return t.status_updates.dropDuplicates(["status_id"])


def report_event_log(t: Tables) -> DataFrame:
    """Every dated event of each existing report, numbered from 1 in the order they happened."""
    parts = []
    for rank, (event, table, time, actor) in enumerate(EVENTS):
        rows = distinct_history(t) if table == "status_updates" else t.get(table)
        parts.append(rows.where(F.col(time).isNotNull()).select(
            "report_id", F.col(time).alias("event_at"), F.lit(rank).alias("rank"), F.lit(event).alias("event"),
            F.col(rows.columns[0]).alias("source_id"),
            (F.col(actor) if actor else F.lit(None)).cast("long").alias("actor_id"),
            (F.col("status") if event == "status" else F.lit(None)).cast("string").alias("status"),
        ))
    events = reduce(DataFrame.unionByName, parts).join(t.reports.select("report_id"), "report_id", "left_semi")
    order = [F.asc(c) for c in ("report_id", "event_at", "rank", "source_id")]
    placed = dense_index(events, order, "place")
    firsts = placed.groupBy("report_id").agg(F.min("place").alias("first"))
    return placed.join(firsts, "report_id").select(
        "report_id", (F.col("place") - F.col("first") + 1).alias("seq"), "event_at", "event", "source_id",
        "actor_id", "status")


def time_in_status(t: Tables) -> DataFrame:
    """Per category and status: ended stays, their reports, and mean and longest hours.

    Successive rows with one status are a single stay; a report's last stay is still running and isn't counted.
    """
    order = ["changed_at", "status_id"]
    rows = distinct_history(t).select("report_id", "status", *order)
    steps = previous_in_sequence(rows, "report_id", order, "status", "before")
    starts = steps.where(F.col("is_first") | ~F.col("status").eqNullSafe(F.col("before"))).select(
        "report_id", *order, F.struct("status", "changed_at").alias("stay"))
    ended = previous_in_sequence(starts, "report_id", order, "stay", "ended").where(
        ~F.col("is_first") & F.col("ended.status").isNotNull())
    length = tf.micros_between("changed_at", "ended.changed_at")
    per_report = ended.groupBy("report_id", F.col("ended.status").alias("status")).agg(
        F.count(F.lit(1)).alias("stays"), F.sum(length.cast("decimal(20,0)")).alias("total"),
        F.max(length).alias("longest"))
    hour = F.lit(float(tf.MICROS_PER_HOUR))
    return (
        per_report.join(t.reports.select("report_id", "category_id"), "report_id")
        .groupBy("category_id", "status")
        .agg(F.sum("stays").alias("stays"), F.count(F.lit(1)).alias("reports"),
             (F.sum("total").cast("double") / F.sum("stays") / hour).alias("mean_hours"),
             (F.max("longest") / hour).alias("longest_hours"))
    )


def backlog_history(t: Tables) -> DataFrame:
    """Per category and day with a history row: active reports at the day's end, and how many entered and left."""
    days = t.status_updates.groupBy("report_id", tf.utc_date("changed_at").alias("day")).agg(
        st.is_active(F.max_by("status", F.struct("changed_at", "status_id"))).alias("active"))
    before = F.lag("active", 1, False).over(Window.partitionBy("report_id").orderBy("day"))
    moves = days.select("*", before.alias("was_active")).join(t.reports.select("report_id", "category_id"), "report_id")
    per_day = moves.groupBy("category_id", "day").agg(
        F.count_if(F.col("active") & ~F.col("was_active")).alias("entered"),
        F.count_if(~F.col("active") & F.col("was_active")).alias("exited"))
    so_far = Window.partitionBy("category_id").orderBy("day")
    return per_day.select("category_id", "day",
                          F.sum(F.col("entered") - F.col("exited")).over(so_far).alias("active_reports"),
                          "entered", "exited")


def follower_digest(t: Tables, as_of: str | dt.datetime = tf.DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Per user: the followed reports whose status changed in the ``days`` up to ``as_of``, newest change first."""
    end = tf.instant(as_of)
    recent = t.status_updates.where(
        (F.col("changed_at") > tf.add_hours(end, -24 * days)) & (F.col("changed_at") <= end))
    changed = recent.groupBy("report_id").agg(
        F.max_by(F.struct("status", "changed_at"), F.struct("changed_at", "status_id")).alias("last"),
        F.count_distinct("status_id").alias("updates"))
    entries = changed.join(t.reports.select("report_id", "title"), "report_id").select(
        "report_id", F.struct((-F.unix_micros("last.changed_at")).alias("age"), "report_id", "title", "last.status",
                              "last.changed_at", "updates").alias("entry"))
    follows = t.subscriptions.select("user_id", "report_id").distinct()
    listed = follows.join(entries, "report_id").join(t.app_users.select("user_id"), "user_id", "left_semi")
    return listed.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("changed_reports"),
        F.transform(F.array_sort(F.collect_list("entry")), lambda e: e.dropFields("age")).alias("changes"))
