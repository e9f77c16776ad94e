"""Work orders of reports: what they cost, how many there are, and new orders with their default parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.functions import status as st
from civicflow.functions import timefns as tf
from civicflow.sources.schemas import MONEY
from civicflow.sources.tables import Tables

AsOf = str | dt.datetime


def work_order_costs(t: Tables) -> DataFrame:
    """Per department: orders, estimated against actual cost where both are known, overruns and parts.

    Parts are summed per order before they meet the orders, so an order with very many parts counts once.
    """
    parts = t.work_parts.groupBy("wo_id").agg(F.sum(F.col("qty") * F.col("unit_cost")).alias("parts"))
    estimate, actual = F.col("cost_estimate"), F.col("cost_actual")
    both = estimate.isNotNull() & actual.isNotNull()
    per_dept = t.work_orders.join(parts, "wo_id", "left").groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("closed_at").isNull()).alias("open_orders"),
        F.sum(F.when(both, estimate)).alias("estimate_total"),
        F.sum(F.when(both, actual)).alias("actual_total"),
        F.count_if(actual > estimate).alias("over_estimate"),
        F.sum("parts").alias("parts_total"))
    counts = ("orders", "open_orders", "over_estimate")
    return t.departments.select("dept_id").join(per_dept, "dept_id", "left").select(
        "dept_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long" if c in counts else "decimal(38,2)").alias(c)
          for c in per_dept.columns if c != "dept_id"])


def work_order_coverage(t: Tables) -> DataFrame:
    """Work orders as a percentage of reports, one decimal; null without reports."""
    orders = t.work_orders.groupBy().agg(F.count(F.lit(1)).alias("n")).scalar()
    reports = t.reports.groupBy().agg(F.count(F.lit(1)).alias("reports"))
    return reports.select(tf.ratio_round_half_up(orders, F.col("reports"), 100, 1).alias("wo_pct"))


def open_work_orders(t: Tables, as_of: AsOf = tf.DEFAULT_AS_OF) -> DataFrame:
    """One new order, without its id, for each active report that is routed and has no open order.

    It goes to the department of the latest active assignment. The estimate is the mean actual cost of that
    department's earlier orders, null if there are none.
    """
    routed = t.assignments.where("is_active").groupBy("report_id").agg(
        F.max_by("dept_id", F.struct("assigned_at", "assignment_id")).alias("dept_id"))
    usual = t.work_orders.groupBy("dept_id").agg(F.avg("cost_actual").cast(MONEY).alias("cost_estimate"))
    return (
        t.reports.where(st.is_active()).select("report_id")
        .join(t.work_orders.where(F.col("closed_at").isNull()), "report_id", "left_anti")
        .join(routed, "report_id")
        .join(usual, "dept_id", "left")
        .select("report_id", "dept_id", tf.instant(as_of).alias("opened_at"),
                F.lit(None).cast("timestamp").alias("closed_at"), "cost_estimate",
                F.lit(None).cast(MONEY).alias("cost_actual"))
    )


def default_parts_of_new_orders(t: Tables, as_of: AsOf = tf.DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """The department's default part, without its id, for orders of the last ``days`` that list no part yet."""
    end = tf.instant(as_of)
    recent = t.work_orders.where(
        (F.col("opened_at") > tf.add_hours(end, -24 * days)) & (F.col("opened_at") <= end))
    return (
        recent.select("wo_id", "dept_id").join(t.work_parts, "wo_id", "left_anti")
        .join(t.default_parts, "dept_id").select("wo_id", "sku", "description", "qty", "unit_cost")
    )
