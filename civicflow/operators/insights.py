"""Figures that plain counts can't give: waits of open reports, bursts in place and time, shared residents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions import timefns as tf
from civicflow.sources.tables import Tables

#: Longest side of a block of cells (a hundredth of a degree each), and longest period in days.
SIDES, DAYS = 5, 7
#: Residents that a summary keeps, as a power of two; the error is about one in the root of it.
SUMMARY_BITS = 14


def first_resolutions(t: Tables) -> DataFrame:
    """(report_id, finished_at): when each report was first resolved or closed."""
    done = t.status_updates.where(F.col("status").isin("RESOLVED", "CLOSED"))
    return done.groupBy("report_id").agg(F.min("changed_at").alias("finished_at"))


def resolution_curves(t: Tables, as_of: tf.AsOf = tf.DEFAULT_AS_OF) -> DataFrame:
    """Share of each category's reports still open after each hour at which one was resolved (Kaplan-Meier).

    Reports that are open at ``as_of`` count as long as they have waited.
    """
    now = tf.instant(as_of)
    reports = t.reports.where(F.col("created_at") <= now).join(first_resolutions(t), "report_id", "left")
    resolved = F.coalesce(F.col("finished_at") <= now, F.lit(False))
    wait = F.unix_micros(F.when(resolved, F.col("finished_at")).otherwise(now)) - F.unix_micros("created_at")
    hours = reports.select("category_id", F.greatest(F.lit(0), F.floor(wait / tf.MICROS_PER_HOUR)).alias("hour"), resolved.alias("resolved"))
    counted = hours.groupBy("category_id", "hour").agg(F.count(F.lit(1)).alias("n"), F.count_if("resolved").alias("resolved"))
    by_hour = Window.partitionBy("category_id")  # a row for each hour of the longest wait at most
    risk = counted.withColumn("at_risk", F.sum("n").over(by_hour.orderBy(F.desc("hour")))).where("resolved > 0")
    return risk.select("category_id", "hour", "at_risk", "resolved",
                       F.product(1 - F.col("resolved") / F.col("at_risk")).over(by_hour.orderBy("hour")).alias("still_open"))


def emerging_hotspots(t: Tables, as_of: tf.AsOf = tf.DEFAULT_AS_OF) -> DataFrame:
    """Per category, the block of cells and the last days that hold more reports than expected, by likelihood ratio.

    Reports are summed by cell first. Each cell then adds its sums to all blocks
    that hold it, side by side: heights first, then widths.
    """
    age = F.unix_micros(tf.instant(as_of)) - F.unix_micros("created_at")
    cell = lambda c: F.floor(100 * F.col(c)).cast("long")
    day = F.ceil(age / (24 * tf.MICROS_PER_HOUR))
    recent = [f"last_{d}" for d in range(1, DAYS + 1)]
    sums = [F.sum(c).alias(c) for c in ("n", *recent)]
    cells = (t.reports.where((age > 0) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
             .groupBy("category_id", cell("latitude").alias("y"), cell("longitude").alias("x"))
             .agg(F.count(F.lit(1)).alias("n"), *[F.count_if(day <= d).alias(c) for d, c in enumerate(recent, 1)]))
    placed = lambda side, at, first: F.explode(F.flatten(F.transform(F.sequence(F.lit(1), F.lit(SIDES)), lambda s: F.transform(
        F.sequence(F.lit(0), s - 1), lambda i: F.struct(s.alias(side), (F.col(at) - i).alias(first))))))
    columns = cells.select("category_id", "x", "n", *recent, placed("height", "y", "south").alias("b")).groupBy(
        "category_id", "x", "b.height", "b.south").agg(*sums)
    blocks = (columns.select("category_id", "height", "south", "n", *recent, placed("width", "x", "west").alias("b"))
              .groupBy("category_id", "height", "south", "b.width", "b.west").agg(*sums).where(f"last_{DAYS} > 0"))
    by_day = lambda name: F.explode(F.array(*[F.struct(F.lit(d).alias("days"), F.col(c).alias(name)) for d, c in enumerate(recent, 1)]))
    whole = cells.groupBy("category_id").agg(*sums).select("category_id", F.col("n").alias("all"), by_day("q").alias("w"))
    seen = blocks.select("category_id", "height", "south", "width", "west", "n", by_day("observed").alias("o")).select("*", "o.*").drop("o")
    expected = F.col("n") * F.col("q") / F.col("all")
    rest = F.col("all") - F.col("observed")
    score = F.col("observed") * F.log(F.col("observed") / F.col("expected")) + F.when(rest > 0, rest * F.log(
        rest / (F.col("all") - F.col("expected")))).otherwise(0)
    found = (seen.join(whole.select("category_id", "all", "w.*"), ["category_id", "days"]).withColumn("expected", expected)
             .where("observed > expected").withColumn("score", F.round(score, 6)))
    names = ["south", "west", "height", "width", "days", "observed", "expected", "score"]
    order = F.struct(-F.col("score"), "days", F.col("height") * F.col("width"), "height", "south", "west")
    return found.groupBy("category_id").agg(F.min_by(F.struct(*names), order).alias("b")).select("category_id", "b.*")


def resident_summaries(reports: DataFrame) -> DataFrame:
    """(area_id, day, residents): a small summary (theta sketch) of who reported in an area on a UTC day."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("created_at") / (24 * tf.MICROS_PER_HOUR)).cast("int"))
    return reports.where("created_at is not null").groupBy("area_id", day.alias("day")).agg(
        F.theta_sketch_agg("created_by", SUMMARY_BITS).alias("residents"))


def resident_overlap(summaries: DataFrame, start: str, end: str) -> DataFrame:
    """(area_a, area_b, in_either, in_both): estimated residents of each two areas from ``start`` to before ``end``, whole days."""
    areas = summaries.where(F.col("day").between(F.lit(start).cast("date"), F.date_sub(F.lit(end).cast("date"), 1))).groupBy("area_id").agg(
        F.theta_union_agg("residents", SUMMARY_BITS).alias("residents"))
    a, b = (areas.select(F.col("area_id").alias(f"area_{x}"), F.col("residents").alias(x)) for x in "ab")
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("long")
    return a.join(b, F.col("area_a") < F.col("area_b")).select(  # one row for each area on either side
        "area_a", "area_b", size(F.theta_union("a", "b", SUMMARY_BITS)).alias("in_either"), size(F.theta_intersection("a", "b")).alias("in_both"))
