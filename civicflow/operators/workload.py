"""Handing out waiting reports so that the loads of all staff end up level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions import status as st
from civicflow.functions import timefns as tf
from civicflow.operators import keys
from civicflow.sources.tables import Tables


def waiting_reports(t: Tables) -> DataFrame:
    """(report_id, dept_id) of active reports in a known area that nobody has."""
    taken = t.assignments.where("is_active").select("report_id").distinct()
    return (t.reports.where(st.is_active("current_status")).join(t.service_areas.select("area_id", "dept_id"), "area_id")
            .join(taken, "report_id", "left_anti").select("report_id", "dept_id"))


def level_loads(t: Tables, waiting: int) -> DataFrame:
    """(user_id, load_before, added, load_after) of all staff after ``waiting`` more reports.

    As if each report went to whoever has the smallest load then, ties to the smallest id: like
    water, they fill the lowest loads up to a common level, and what is left adds one to the first ids.
    """
    active = t.assignments.where("is_active").groupBy(F.col("assignee_user_id").alias("user_id")).agg(F.count(F.lit(1)).alias("n"))
    staff = (t.app_users.where(F.col("role").isin(*st.STAFF_ROLES)).select("user_id").join(active, "user_id", "left")
             .select("user_id", F.coalesce("n", F.lit(0)).alias("load_before")))
    upwards = Window.orderBy("load")  # a row for each different load
    levels = staff.groupBy(F.col("load_before").alias("load")).agg(F.count(F.lit(1)).alias("people")).select(
        "load", F.sum("people").over(upwards).alias("people"), F.sum(F.col("people") * F.col("load")).over(upwards).alias("total"),
        F.lead("load").over(upwards).alias("next")).withColumn("level", F.expr(f"(total + {int(waiting)}L) div people"))
    reached = levels.where("next is null or level < next").orderBy("load").limit(1).select(
        "level", (F.col("total") + waiting - F.col("level") * F.col("people")).alias("rest"))
    placed = keys.dense_index(staff.join(reached).withColumn("above", F.col("load_before") > F.col("level")),
                              [F.col("above"), F.col("user_id")], "place")
    added = F.greatest(F.col("level") - F.col("load_before"), F.lit(0)) + (~F.col("above") & (F.col("place") <= F.col("rest"))).cast("long")
    return placed.select("user_id", "load_before", added.alias("added"), (F.col("load_before") + added).alias("load_after"))


def hand_out(waiting: DataFrame, loads: DataFrame, as_of: tf.AsOf = tf.DEFAULT_AS_OF) -> DataFrame:
    """One active assignment for each waiting report; ``loads`` tells how many everyone gets."""
    turns = loads.where("added > 0").select("user_id", F.explode(F.sequence(F.lit(1).cast("long"), "added")).alias("turn"))
    turns = keys.dense_index(turns, [F.col("turn"), F.col("user_id")], "place").select("place", "user_id")
    return keys.dense_index(waiting, [F.col("report_id")], "place").join(turns, "place").select(
        "report_id", "dept_id", F.col("user_id").alias("assignee_user_id"), tf.instant(as_of).alias("assigned_at"),
        F.lit(None).cast("timestamp").alias("accepted_at"), F.lit(True).alias("is_active"))
