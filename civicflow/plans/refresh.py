"""Dashboard refresh jobs: every panel of a page from one consistent read.

* Analytics page: one scan of the summaries feeds a single grouping-sets
  aggregation (overall, per bucket, per status, per day); the few hundred
  aggregated rows are checkpointed and each panel is derived from them, so
  all panels agree with the headline by construction.
* Departments page: the scorecard is one aggregation (a handful of rows);
  ranking and totals are derived from its checkpoint.
* Home page: live status and area load come from one aggregation per area;
  the two lists keep only their newest few rows while they read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.functions import severity as sv
from civicflow.functions import status as st
from civicflow.functions import timefns as tf
from civicflow.functions.timefns import DEFAULT_AS_OF
from civicflow.operators import dashboards as db
from civicflow.plans.jobs import summaries
from civicflow.session import ensure_checkpoint_dir, new_run_dir


def _write(df: DataFrame, run_dir: str, name: str) -> None:
    df.write.mode("errorifexists").parquet(f"{run_dir}/{name}")


def analytics_panels(s: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> dict[str, DataFrame]:
    """All analytics panels from one aggregation pass over the summaries."""
    ensure_checkpoint_dir(s.sparkSession)
    open_u = st.is_open_or_unknown("current_status")
    recent = F.col("created_at") >= F.timestamp_micros(
        F.lit(tf.instant_micros(as_of) - days * tf.MICROS_PER_DAY))
    base = s.select(
        sv.bucket().alias("bucket"),
        st.status_key("current_status").alias("status"),
        F.when(recent, tf.utc_date("created_at")).alias("day"),
        open_u.alias("open_u"),
        (open_u & (sv.bucket() == "HIGH")).alias("high_open"),
        db.is_breaching(as_of).alias("breaching"),
        F.when(open_u, sv.mix_weight()).otherwise(0).alias("mix_w"),
    )
    agg = base.groupingSets(
        [[], ["bucket"], ["status"], ["day"]], "bucket", "status", "day"
    ).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        F.count_if("open_u").alias("open"),
        F.count_if("high_open").alias("high_open"),
        F.count_if("breaching").alias("breaching"),
        F.sum("mix_w").cast("long").alias("score"),
    ).checkpoint(eager=True)
    # grouping_id bits: bucket, status, day (1 = rolled up).
    overall = agg.where(F.col("gid") == 7)
    by_bucket = agg.where(F.col("gid") == 3)
    by_status = agg.where(F.col("gid") == 5)
    by_day = agg.where((F.col("gid") == 6) & F.col("day").isNotNull())
    # Without reports there is no overall row either; the sums then give one of zeros.
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    kpis = overall.groupBy().agg(
        count("n").alias("total"), count("open").alias("open"),
        count(F.col("n") - F.col("open")).alias("closed"),
        count("high_open").alias("high_open"), count("breaching").alias("breaching"),
    )
    total = F.sum("n").over(Window.partitionBy())
    severity = by_bucket.select(
        "bucket", F.col("n").alias("report_count"),
        tf.ratio_round_half_up(F.col("n"), total, 100, 1).cast("double").alias("pct"),
    )
    top = F.max("n").over(Window.partitionBy())
    status = by_status.select("status", F.col("n").alias("report_count"),
                              (F.lit(100.0) * F.col("n") / top).alias("pct_of_max"))
    daily = by_day.select("day", F.col("n").alias("report_count"),
                          (F.lit(100.0) * F.col("n") / top).alias("pct_of_max"))
    # Summaries carry no department, so the department panel is the single
    # 'Unassigned' row of dept_load_top, read off the overall aggregate.
    dept = overall.where(F.col("open") > 0).select(
        F.lit("Unassigned").alias("name"), F.col("open").alias("open_count"), "high_open",
        "score",
        tf.ratio_round_half_up(F.col("score"), F.greatest(F.col("score"), F.lit(1)), 100, 0)
        .alias("load_index"),
    )
    return {"kpis": kpis, "severity_mix": severity, "status_breakdown": status,
            "daily_volume": daily, "dept_load_top": dept}


def analytics_dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the analytics panels; return the headline counts."""
    panels = analytics_panels(summaries(spark, tables_dir), DEFAULT_AS_OF)
    run = new_run_dir(spark, "analytics_dashboard_refresh")
    for name in ("severity_mix", "status_breakdown", "daily_volume", "dept_load_top"):
        _write(panels[name], run, name)
    return panels["kpis"]


def home_panels(s: DataFrame, as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Live status, latest reports, activity feed and area load."""
    ensure_checkpoint_dir(s.sparkSession)
    live = db.live_counts(as_of)
    areas = db.area_counts(s, **live).checkpoint(eager=True)
    # Without reports there are no areas to add up.
    totals = areas.groupBy().agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in live])
    return {
        "live_status": db.with_live_state(totals),
        "latest_reports": db.latest_reports(s, as_of, k=3),
        "activity_feed": db.activity_feed(s, as_of, k=9),
        "area_load": db.busiest_areas(areas, k=12),
    }


def home_dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the home panels; return the live status row."""
    panels = home_panels(summaries(spark, tables_dir), DEFAULT_AS_OF)
    run = new_run_dir(spark, "home_dashboard_refresh")
    for name in ("latest_reports", "activity_feed", "area_load"):
        _write(panels[name], run, name)
    return panels["live_status"]


def departments_panels(s: DataFrame, as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The ranked scorecard and its totals from one scorecard aggregation."""
    ensure_checkpoint_dir(s.sparkSession)
    card = db.department_scorecard(s, as_of).checkpoint(eager=True)
    ranked = db.rank_departments(card, sort_by="load", hide_zero_open=False)
    return {"scorecard": ranked, "totals": db.department_totals(card)}


def departments_dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the department totals row; return the ranked scorecard."""
    panels = departments_panels(summaries(spark, tables_dir), DEFAULT_AS_OF)
    _write(panels["totals"], new_run_dir(spark, "departments_dashboard_refresh"), "totals")
    return panels["scorecard"]
