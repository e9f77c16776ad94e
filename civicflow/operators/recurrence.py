"""Repairs that did not last, and the ways that reports take through the statuses."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.functions import timefns as tf
from civicflow.functions.status import STATUSES
from civicflow.operators.insights import first_resolutions
from civicflow.operators.sequence import running_count
from civicflow.sources.tables import Tables

#: How near a new report must be, in millionths of a degree, and how soon it must follow.
NEAR, DAYS = 500, 90
#: Most statuses in a path.
LONGEST = 5


def recurring_issues(t: Tables, near: int = NEAR, days: int = DAYS) -> DataFrame:
    """(report_id, finished_at, next_report_id, returns, hours_until) of resolved reports whose issue was reported again.

    Reports are numbered by place and time. What came back to a place within a
    period is then the difference of two numbers, so a place with very many
    reports costs no more than others. Only places are compared with each other.
    """
    micros = lambda c: (F.col(c) * 1_000_000).cast("long")
    located = t.reports.where("latitude is not null and longitude is not null").select(
        "report_id", "category_id", micros("latitude").alias("y"), micros("longitude").alias("x"), F.unix_micros("created_at").alias("at"))
    done = located.join(first_resolutions(t).select("report_id", F.unix_micros("finished_at").alias("finished")), "report_id")
    place, cell = ["category_id", "y", "x"], lambda c: F.floor(F.col(c) / near)
    around = F.explode(F.array(*[F.struct(F.lit(i).alias("y"), F.lit(j).alias("x")) for i in (-1, 0, 1) for j in (-1, 0, 1)]))
    here = done.select(*place).distinct().select("*", around.alias("o")).select(
        *place, (cell("y") + F.col("o.y")).alias("row"), (cell("x") + F.col("o.x")).alias("col"))
    there = located.where("at is not null").select(*place).distinct().select(
        "category_id", F.col("y").alias("to_y"), F.col("x").alias("to_x"), cell("y").alias("row"), cell("x").alias("col"))
    places = here.join(there, ["category_id", "row", "col"]).where(
        (F.abs(F.col("y") - F.col("to_y")) <= near) & (F.abs(F.col("x") - F.col("to_x")) <= near)).drop("row", "col")

    until = F.col("finished") + days * 24 * tf.MICROS_PER_HOUR
    bounds = done.join(places, place).select(
        "category_id", F.col("to_y").alias("y"), F.col("to_x").alias("x"), F.explode(F.array("finished", until)).alias("at"),
        F.lit(False).alias("made"), "report_id")
    made = located.where("at is not null").select(*place, "at", F.lit(True).alias("made"), "report_id")
    rows = made.unionByName(bounds).withColumn("asks", ~F.col("made"))  # what is made at a bound's very time comes before it
    numbered = running_count(rows, [*place, "at", "asks", "report_id"], "made", "number")
    spans = numbered.where("asks").groupBy("report_id", *place).agg(F.min("number").alias("first"), F.max("number").alias("last"))
    spans = spans.where("last > first")
    by_number = numbered.where("made").select("number", F.col("report_id").alias("id"), "at")
    following = (spans.select("report_id", F.explode(F.sequence(F.col("first") + 1, F.least(F.col("first") + 2, "last"))).alias("number"))
                 .join(by_number, "number").where("id != report_id")  # two, as a report may be its own first
                 .groupBy("report_id").agg(F.min(F.struct("at", "id")).alias("next")))
    own = F.coalesce((F.col("at") > F.col("finished")) & (F.col("at") <= until), F.lit(False)).cast("long")
    counts = spans.groupBy("report_id").agg(F.sum(F.col("last") - F.col("first")).alias("n"))
    return done.join(counts, "report_id").join(following, "report_id").select(
        "report_id", F.timestamp_micros("finished").alias("finished_at"), F.col("next.id").alias("next_report_id"),
        (F.col("n") - own).alias("returns"), ((F.col("next.at") - F.col("finished")) / tf.MICROS_PER_HOUR).alias("hours_until"))


@lru_cache(1_000)
def _paths(steps: str) -> frozenset[str]:
    """Every path of up to LONGEST statuses that ``steps``, a letter for each status, follows."""
    if not steps:
        return frozenset([""])
    before = _paths(steps[:-1])
    return before | {path + steps[-1] for path in before if len(path) < LONGEST}


@lru_cache(100_000)
def _extended(steps: str, step: str) -> str:
    """``steps`` with another one, unless that makes no new path."""
    return steps + step if len(_paths(steps + step)) > len(_paths(steps)) else steps


def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each report's sorted rows: when they begin, the steps that make new paths, and the last step."""
    names = ["report_id", "at", "status_id", "steps", "last"]
    report = None
    for batch in batches:
        found = []
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if report and report[0] == row[0]:
                if report[4] != row[3]:
                    report[3:] = _extended(report[3], row[3]), row[3]
            else:
                found += [report] if report else []
                report = [*row, row[3]]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], names=names)
    if report:
        yield pa.RecordBatch.from_arrays([pa.array([value]) for value in report], names=names)


def status_sequences(status_updates: DataFrame) -> DataFrame:
    """(steps, reports): how many reports went through the same statuses, a letter for each.

    Steps that add no path of up to LONGEST statuses are left out, so steps stay
    short however long a history is. A long history may lie in several
    partitions; each shortens its part.
    """
    parts = max(int(status_updates.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    letter = F.translate(F.array_position(F.array(*map(F.lit, STATUSES)), F.col("status")).cast("string"), "1234567", "abcdefg")
    order = ["report_id", "at", "status_id"]
    rows = status_updates.where(F.col("status").isin(*STATUSES)).dropDuplicates(["status_id"]).select(
        "report_id", F.unix_micros("changed_at").alias("at"), "status_id", letter.alias("step"))
    short = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(
        _shortened, "report_id long, at long, status_id long, steps string, last string")
    pieces = F.sort_array(F.collect_list(F.struct("at", "status_id", "steps", "last")))  # one for each partition at most
    joined = F.aggregate("pieces", F.struct(F.lit("").alias("steps"), F.lit("").alias("last")), lambda done, piece: F.struct(
        F.concat(done["steps"], F.when(piece["steps"].startswith(done["last"]) & (done["last"] != ""), F.substring(piece["steps"], 2, 10_000))
                 .otherwise(piece["steps"])).alias("steps"), piece["last"].alias("last")), lambda done: done["steps"])
    return (short.groupBy("report_id").agg(pieces.alias("pieces")).groupBy(joined.alias("steps"))
            .agg(F.count(F.lit(1)).alias("reports")))


def common_paths(sequences: DataFrame, least_percent: int = 1) -> DataFrame:
    """(path, reports, share) of the paths of two or more statuses that ``least_percent`` of the reports follow."""
    longer = lambda paths, step: F.array_distinct(F.concat(paths, F.transform(
        F.filter(paths, lambda p: F.length(p) < LONGEST), lambda p: F.concat(p, step))))
    paths = F.explode(F.aggregate(F.split("steps", ""), F.array(F.lit("")), longer))
    total = sequences.groupBy().agg(F.sum("reports").alias("n")).scalar()
    found = sequences.select("reports", paths.alias("path")).where(F.length("path") > 1).groupBy("path").agg(F.sum("reports").alias("reports"))
    names = F.create_map(*[F.lit(x) for pair in zip("abcdefg", STATUSES) for x in pair])
    return found.where(100 * F.col("reports") >= least_percent * total).select(
        F.array_join(F.transform(F.split("path", ""), lambda s: names[s]), " > ").alias("path"), "reports",
        (F.col("reports") / total).alias("share"))
