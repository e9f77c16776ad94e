"""Dashboard panels computed from report summaries.

Every panel takes the summary rows (``views.report_summaries``) and an
``as_of`` instant that stands in for "now", so results are reproducible.
Time-window filters are written as ``created_at >= literal`` so they reach
the Parquet scan. Panels that rank or scale rows (top-k, share of the
largest) do so after aggregation, on a handful of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions import departments as dep
from civicflow.functions import severity as sv
from civicflow.functions import status as st
from civicflow.functions import timefns as tf

AsOf = str | dt.datetime


def _since(as_of: AsOf, micros: int) -> Column:
    """Literal instant ``micros`` before as_of (constant-folded, pushable)."""
    return F.timestamp_micros(F.lit(tf.instant_micros(as_of) - micros))


def age_micros(as_of: AsOf, ts: str = "created_at") -> Column:
    return tf.micros_between(tf.instant(as_of), ts)


def is_breaching(as_of: AsOf, hours: int = 48, status: str = "current_status",
                 ts: str = "created_at") -> Column:
    """Dashboard breach: open and older than ``hours`` (exactly ``hours`` is not breaching)."""
    old = F.col(ts).isNotNull() & (F.col(ts) < _since(as_of, hours * tf.MICROS_PER_HOUR))
    return st.is_open(status) & F.coalesce(old, F.lit(False))


def flag_backlog(s: DataFrame, as_of: AsOf = tf.DEFAULT_AS_OF, hours: int = 48) -> DataFrame:
    """is_open, fractional age_hours (0 for a null time) and is_breaching per summary."""
    age = F.coalesce(age_micros(as_of) / F.lit(float(tf.MICROS_PER_HOUR)), F.lit(0.0))
    return s.select(
        "report_id",
        st.is_open("current_status").alias("is_open"),
        age.alias("age_hours"),
        is_breaching(as_of, hours).alias("is_breaching"),
    )


def classify_severity(s: DataFrame) -> DataFrame:
    """Bucket, queue weight, mix weight and display level of each summary's label."""
    return s.select(
        "report_id", "severity_label",
        sv.bucket().alias("bucket"),
        sv.queue_weight().cast("int").alias("queue_weight"),
        sv.mix_weight().cast("int").alias("mix_weight"),
        sv.display_level().alias("display_level"),
    )


def infer_department(s: DataFrame) -> DataFrame:
    """Department guessed from keywords in each summary's category name."""
    return s.select("report_id", "category_name",
                    dep.infer_department("category_name").alias("department"))


def report_kpis(s: DataFrame, as_of: AsOf = tf.DEFAULT_AS_OF) -> DataFrame:
    """One row: total, open (missing status counts as open), closed, high_open, breaching."""
    open_ = st.is_open_or_unknown("current_status")
    return s.groupBy().agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(open_).alias("open"),
        F.count_if(open_ & (sv.bucket() == "HIGH")).alias("high_open"),
        F.count_if(is_breaching(as_of)).alias("breaching"),
    ).select(
        "total", "open", (F.col("total") - F.col("open")).alias("closed"), "high_open", "breaching"
    )


def severity_mix(s: DataFrame) -> DataFrame:
    """Count and share (rounded half up to one decimal) per severity bucket, any status."""
    counts = s.groupBy(sv.bucket().alias("bucket")).agg(F.count(F.lit(1)).alias("report_count"))
    total = F.sum("report_count").over(Window.partitionBy())
    return counts.select(
        "bucket", "report_count",
        tf.ratio_round_half_up(F.col("report_count"), total, 100, 1).cast("double").alias("pct"),
    )


def daily_volume(s: DataFrame, as_of: AsOf = tf.DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Reports per UTC day over the last ``days`` x 24 h (future rows kept), share of the busiest day."""
    counts = (
        s.where(F.col("created_at") >= _since(as_of, days * tf.MICROS_PER_DAY))
        .groupBy(tf.utc_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("report_count"))
    )
    top = F.max("report_count").over(Window.partitionBy())
    return counts.select("day", "report_count",
                         (F.lit(100.0) * F.col("report_count") / top).alias("pct_of_max"))


def live_counts(as_of: AsOf = tf.DEFAULT_AS_OF) -> dict[str, Column]:
    """The counts of the home page's live status, as aggregates over summaries."""
    new = F.col("created_at") >= _since(as_of, 24 * tf.MICROS_PER_HOUR)
    done = F.upper(F.col("current_status")).isin(*st.DONE)
    return {"new_reports": F.count_if(new), "high_severity": F.count_if(sv.is_high()),
            "breaching": F.count_if(is_breaching(as_of)), "resolved24": F.count_if(new & done)}


def with_live_state(counts: DataFrame) -> DataFrame:
    """``counts`` with the overall state that they mean."""
    return counts.withColumn("state", F.when(F.col("breaching") > 0, "Under strain").otherwise("Stable"))


def live_status(s: DataFrame, as_of: AsOf = tf.DEFAULT_AS_OF) -> DataFrame:
    """New, high-severity, breaching and recently resolved counts, and an overall state."""
    return with_live_state(s.groupBy().agg(*[c.alias(n) for n, c in live_counts(as_of).items()]))


def _index_to_top(score: str, top: Column) -> Column:
    """round half up of 100 * score / max(top, 1), in exact integers."""
    return tf.ratio_round_half_up(F.col(score), F.greatest(top, F.lit(1)), 100, 0)


def dept_load_top(s: DataFrame, k: int = 10, department: str | None = None) -> DataFrame:
    """Top ``k`` departments by severity-weighted open load, indexed to the busiest.

    Summaries carry no department, so unless ``department`` names a column
    every row falls under 'Unassigned' (a blank value does too).
    """
    if department is None:
        name = F.lit("Unassigned")
    else:
        d = F.col(department)
        name = F.when(d.isNull() | (F.trim(d) == ""), "Unassigned").otherwise(d)
    per_dept = (
        s.where(st.is_open_or_unknown("current_status"))
        .groupBy(name.alias("name"))
        .agg(
            F.count(F.lit(1)).alias("open_count"),
            F.count_if(sv.bucket() == "HIGH").alias("high_open"),
            F.sum(sv.mix_weight()).cast("long").alias("score"),
        )
    )
    top = F.max("score").over(Window.partitionBy())
    return (
        per_dept.select("*", _index_to_top("score", top).alias("load_index"))
        .orderBy(F.desc("load_index"), F.asc("name"))
        .limit(k)
    )


def area_counts(s: DataFrame, **more: Column) -> DataFrame:
    """Open reports and severity-weighted open load of each area, and any ``more`` aggregates."""
    a = F.col("area_name")
    name = F.when(a.isNull() | (a == ""), "Unassigned").otherwise(a)
    open_ = st.is_open("current_status")
    return s.groupBy(name.alias("name")).agg(
        F.count_if(open_).alias("open_count"),
        F.sum(F.when(open_, sv.queue_weight()).otherwise(0)).cast("long").alias("open_score"),
        *[c.alias(n) for n, c in more.items()],
    )


def busiest_areas(per_area: DataFrame, k: int = 12) -> DataFrame:
    """The ``k`` areas of ``area_counts`` with the most load, indexed to the busiest."""
    top = F.max("open_score").over(Window.partitionBy())
    return (
        per_area.select("name", "open_count", "open_score",
                        _index_to_top("open_score", top).alias("load_index"))
        .orderBy(F.desc("load_index"), F.desc("open_score"), F.asc("name"))
        .limit(k)
    )


def area_load(s: DataFrame, k: int = 12) -> DataFrame:
    """Top ``k`` areas by severity-weighted open load, indexed to the busiest area.

    Areas whose reports are all closed stay at 0; null or empty names group
    under 'Unassigned'.
    """
    return busiest_areas(area_counts(s), k)


def department_scorecard(s: DataFrame, as_of: AsOf = tf.DEFAULT_AS_OF, scale: int = 5,
                         department: Column | None = None) -> DataFrame:
    """Per department: counts, weighted load, mean open age, capped index, status, label.

    A report belongs to ``department``, or if that is null or blank to the one
    guessed from its category. The four keyword departments always appear, zero-filled.
    """
    guess = dep.infer_department("category_name")
    if department is not None:
        guess = F.when(department.rlike(r"\S"), department).otherwise(guess)
    open_ = st.is_open("current_status")
    age_hours = F.coalesce(age_micros(as_of), F.lit(0)) / F.lit(float(tf.MICROS_PER_HOUR))
    per_dept = (
        s.select("*", guess.alias("department"))
        .groupBy("department")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(open_).alias("open"),
            F.count_if(open_ & sv.is_high()).alias("high_open"),
            F.count_if(is_breaching(as_of)).alias("breaching"),
            F.sum(F.when(open_, sv.queue_weight()).otherwise(0)).cast("long").alias("load_score"),
            F.sum(F.when(open_, age_hours)).alias("age_sum"),
        )
    )
    fixed = s.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(d) for d in dep.SCORECARD_DEPARTMENTS])).alias("department")
    )
    zero = F.lit(0).cast("long")
    rows = fixed.join(per_dept, "department", "full").select(
        "department",
        *[F.coalesce(F.col(c), zero).alias(c)
          for c in ("total", "open", "high_open", "breaching", "load_score")],
        F.coalesce(F.try_divide(F.col("age_sum"), F.col("open")), F.lit(0.0))
        .cast("double").alias("avg_open_age_hours"),
    )
    index = F.least(F.lit(100), F.lit(scale) * F.col("load_score")).cast("long")
    rows = rows.select("*", index.alias("load_index"))
    li, br = F.col("load_index"), F.col("breaching")
    return rows.select(
        "department", "total", "open", "high_open", "breaching", "load_score",
        "avg_open_age_hours", "load_index",
        F.when((li > 80) | (br > 5), "Critical")
        .when((li > 50) | (br > 0), "Under strain")
        .otherwise("Stable").alias("status"),
        F.when(li >= 90, "Severe").when(li >= 70, "High").when(li >= 40, "Moderate")
        .otherwise("Light").alias("load_label"),
    )


def department_totals(scorecard: DataFrame) -> DataFrame:
    """One row over the whole scorecard: department count and summed open, high-open, breaching."""
    return scorecard.groupBy().agg(
        F.count(F.lit(1)).alias("departments"),
        F.coalesce(F.sum("open"), F.lit(0)).cast("long").alias("open"),
        F.coalesce(F.sum("high_open"), F.lit(0)).cast("long").alias("high_open"),
        F.coalesce(F.sum("breaching"), F.lit(0)).cast("long").alias("breaching"),
    )


def rank_departments(scorecard: DataFrame, sort_by: str = "load",
                     hide_zero_open: bool = False) -> DataFrame:
    """Display order of the scorecard: by load, by open count or by name, numbered from 1."""
    keys = {
        "load": [F.desc("load_index"), F.desc("open"), F.asc("department")],
        "open": [F.desc("open"), F.desc("load_index"), F.asc("department")],
        # Names sort by the Unicode collation, as a locale-aware list does.
        "name": [F.asc(F.collate(F.col("department"), "UNICODE"))],
    }
    if sort_by not in keys:
        raise ValueError(f"sort_by must be one of {sorted(keys)}, got {sort_by!r}")
    rows = scorecard.where(F.col("open") != 0) if hide_zero_open else scorecard
    # The scorecard has one row per department, a handful, so one ordered window is cheap.
    position = F.row_number().over(Window.orderBy(*keys[sort_by])).cast("int")
    return rows.select(position.alias("position"), "*")


def _newest_first(nulls_first: bool) -> list[Column]:
    created = F.desc_nulls_first("created_at") if nulls_first else F.desc_nulls_last("created_at")
    return [created, F.desc("report_id")]


def latest_reports(s: DataFrame, as_of: AsOf = tf.DEFAULT_AS_OF, k: int = 3) -> DataFrame:
    """The ``k`` newest summaries (null times first, as the list orders them) with an age caption."""
    order = _newest_first(nulls_first=True)
    top = s.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "report_id", "title", "current_status", "area_name", "severity_label", "created_at",
        tf.age_text("created_at", as_of).alias("age_text"),
    )


def paginate_reports(s: DataFrame, page: int = 3, per_page: int = 25) -> DataFrame:
    """One-based page of the newest-first list, with the total page count on every row.

    The page is a bounded top-k (offset + limit), so only page x per_page
    rows per partition are kept while sorting.
    """
    if page < 1 or per_page < 1:
        raise ValueError("page and per_page must be positive")
    order = _newest_first(nulls_first=True)
    first = (page - 1) * per_page
    n = s.groupBy().agg(F.count(F.lit(1)).alias("n")).scalar()
    pages = F.greatest(F.lit(1), F.ceil(n / F.lit(float(per_page)))).cast("long")
    rows = s.orderBy(*order).offset(first).limit(per_page)
    return rows.select(
        (F.row_number().over(Window.orderBy(*order)) + F.lit(first)).cast("long").alias("position"),
        "report_id", "title", "current_status", "created_at",
        pages.alias("page_count"),
    )


def activity_feed(s: DataFrame, as_of: AsOf = tf.DEFAULT_AS_OF, k: int = 9) -> DataFrame:
    """Up to ``k`` newest reports from the last hour, else the ``k`` newest overall.

    Recent rows (created within the hour, future included) sort ahead of all
    others in newest-first order, so the first ``k`` recent rows are the
    recent rows among the overall top ``k``; only that top-k is kept.
    """
    order = _newest_first(nulls_first=False)
    recent = F.coalesce(F.col("created_at") >= _since(as_of, tf.MICROS_PER_HOUR), F.lit(False))
    top = s.orderBy(*order).limit(k).select("*", recent.alias("recent"))
    kept = (
        top.select("*", F.max("recent").over(Window.partitionBy()).alias("any_recent"))
        .where(F.col("recent") | ~F.col("any_recent"))
    )
    area = F.when(F.col("area_name").isNull() | (F.col("area_name") == ""), "this area") \
        .otherwise(F.col("area_name"))
    title = F.coalesce(F.col("title"), F.lit(""))
    sev = F.lower(F.coalesce(F.col("severity_label"), F.lit("")))
    breaching = is_breaching(as_of)
    open_ = st.is_open("current_status")
    label = (F.when(breaching, "SLA warning").when(~open_, "Resolution")
             .otherwise("New report filed"))
    detail = (
        F.when(breaching, F.concat(title, F.lit(" in "), area, F.lit(" is breaching its SLA.")))
        .when(~open_, F.concat(title, F.lit(" in "), area, F.lit(" has been resolved.")))
        .otherwise(F.concat(
            title, F.lit(" reported in "), area,
            F.when(sev == "", F.lit("")).otherwise(F.concat(F.lit(" ("), sev, F.lit(" severity)"))),
            F.lit("."),
        ))
    )
    return kept.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "report_id", label.alias("label"), detail.alias("detail"),
        tf.age_text("created_at", as_of).alias("time"),
    )


def triage_filter(s: DataFrame, as_of: AsOf = tf.DEFAULT_AS_OF, query: str = "",
                  last24h: bool = False, high_only: bool = False, open_only: bool = False,
                  breaching_only: bool = False) -> DataFrame:
    """The report page's filters, ANDed: literal title text, last 24 h, HIGH label, open, breaching."""
    out = s
    needle = query.strip(" \t\r\n\f\v").lower()
    if needle:
        # contains() is a literal match: % and _ are plain characters here.
        out = out.where(F.lower(F.coalesce(F.col("title"), F.lit(""))).contains(needle))
    if last24h:
        out = out.where(F.col("created_at").isNull()
                        | (F.col("created_at") >= _since(as_of, 24 * tf.MICROS_PER_HOUR)))
    if high_only:
        out = out.where(F.upper(F.coalesce(F.col("severity_label"), F.lit(""))) == "HIGH")
    if open_only:
        out = out.where(st.is_open("current_status"))
    if breaching_only:
        out = out.where(is_breaching(as_of))
    return out.select("report_id", "title", "current_status", "created_at", "area_name",
                      "severity_label")


def activity_trend(s: DataFrame, as_of: AsOf = tf.DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    """New reports in the last window against the one before, the direction, and the open share."""
    now = tf.instant(as_of)
    start = _since(as_of, hours * tf.MICROS_PER_HOUR)
    before = _since(as_of, 2 * hours * tf.MICROS_PER_HOUR)
    c = F.col("created_at")
    agg = s.groupBy().agg(
        F.count_if((c >= start) & (c <= now)).alias("current_count"),
        F.count_if((c >= before) & (c < start)).alias("previous_count"),
        F.count_if(st.is_open("current_status")).alias("open_rows"),
        F.count(F.lit(1)).alias("rows"),
    )
    cur, prev = F.col("current_count"), F.col("previous_count")
    return agg.select(
        "current_count", "previous_count",
        F.when(cur > prev, "up").when(cur < prev, "down").otherwise("flat").alias("direction"),
        F.try_divide(F.lit(100.0) * F.col("open_rows"), F.col("rows")).alias("pct_open"),
    )


def backlog_by_area_category(s: DataFrame, as_of: AsOf = tf.DEFAULT_AS_OF) -> DataFrame:
    """Per (area, category) with open reports: open and breaching counts and the oldest open time."""
    return (
        s.where(st.is_open("current_status"))
        .groupBy("area_name", "category_name")
        .agg(
            F.count(F.lit(1)).alias("open_count"),
            F.count_if(is_breaching(as_of)).alias("breaching_count"),
            F.min("created_at").alias("oldest_open_at"),
        )
    )
