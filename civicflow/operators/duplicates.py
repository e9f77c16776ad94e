"""Groups of reports that probably describe the same issue.

Two reports are linked when they share a category and lie within a
tolerance in latitude, longitude and time; groups are the connected
components of these links.

Scale design, with no all-pairs step:

1. Points are bucketed into grid cells exactly one tolerance wide in each
   dimension (per category). Two points in one cell are always linked, so a
   cell is a clique and joins its group through one representative (its
   lowest report id) instead of through pairs.
2. Points in different cells can only link across neighbouring cells. On the
   way from a cell to a given neighbour only its outermost points matter: if a
   point has a link there, then so has any point further out. Neighbouring cells
   are therefore compared by their outermost points alone, however full they
   are, and no pair of reports is ever emitted.
3. Connected components of the cell graph are found by iterated min-label
   propagation with pointer jumping, cutting lineage with a reliable
   checkpoint each round. The component label is the lowest report id in it.
"""

from __future__ import annotations

import datetime as dt
import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions import timefns as tf
from civicflow.session import ensure_checkpoint_dir
from civicflow.sources.tables import Tables

# Default tolerances: 0.000500 degrees (in millionths) and 24 hours (in microseconds).
COORD_TOLERANCE_MICRODEG = 500
TIME_TOLERANCE_MICROS = 24 * tf.MICROS_PER_HOUR

# Neighbour offsets with the first non-zero component positive: each unordered
# pair of adjacent cells is met once.
FORWARD_OFFSETS = [o for o in itertools.product((-1, 0, 1), repeat=3)
                   if o != (0, 0, 0) and next(v for v in o if v != 0) > 0]


def _floor_div(x, d: int):
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def grid_points(reports: DataFrame, coord_tol: int = COORD_TOLERANCE_MICRODEG,
                time_tol: int = TIME_TOLERANCE_MICROS) -> DataFrame:
    """Reports with coordinates and time, as exact integers, and their grid cell."""
    x = (F.col("latitude") * F.lit(1_000_000)).cast("long")
    y = (F.col("longitude") * F.lit(1_000_000)).cast("long")
    t = F.unix_micros("created_at")
    pts = reports.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                        & F.col("created_at").isNotNull()).select(
        "report_id", F.col("category_id").alias("cat"), x.alias("x"), y.alias("y"), t.alias("t"))
    return pts.select("*", _floor_div(F.col("x"), coord_tol).alias("cx"),
                      _floor_div(F.col("y"), coord_tol).alias("cy"),
                      _floor_div(F.col("t"), time_tol).alias("ct"))


def _way(x: int | Column, y: int | Column, t: int | Column) -> Column:
    return F.struct(*[(F.lit(v) if isinstance(v, int) else v).alias(n) for v, n in ((x, "x"), (y, "y"), (t, "t"))])


def outermost(spots: DataFrame) -> DataFrame:
    """(rep, way, u, v, w): the points of each cell that lie furthest out on a way to a neighbour.

    ``spots`` holds (rep, way, x, y, first, last). ``u``, ``v`` and ``w`` grow outwards in the three
    dimensions; those that the way doesn't change are 0. Points go if another one of their row or
    column of the cell lies at least as far out.
    """
    outwards = lambda c: F.col(f"way.{c}") * F.col(c)
    time = F.when(F.col("way.t") > 0, F.col("last")).when(F.col("way.t") < 0, -F.col("first")).otherwise(0)
    left = spots.select("rep", "way", outwards("x").alias("u"), outwards("y").alias("v"), time.alias("w")) \
        .groupBy("rep", "way", "u", "v").agg(F.max("w").alias("w"))
    for line, along in (("v", "u"), ("u", "v")):
        further = Window.partitionBy("rep", "way", line).orderBy(F.desc(along)).rowsBetween(Window.unboundedPreceding, -1)
        left = left.select("*", F.max("w").over(further).alias("best")).where("best is null or w > best").drop("best")
    return left


def cell_edges(points: DataFrame, coord_tol: int = COORD_TOLERANCE_MICRODEG,
               time_tol: int = TIME_TOLERANCE_MICROS) -> tuple[DataFrame, DataFrame]:
    """(points with their cell representative ``rep``, distinct edges (src, dst) between cells)."""
    cell = ["cat", "cx", "cy", "ct"]
    reps = points.groupBy(*cell).agg(F.min("report_id").alias("rep")).checkpoint(eager=True)
    ahead = reps.select("rep", "cat", "cx", "cy", "ct", F.explode(F.array(*[_way(*o) for o in FORWARD_OFFSETS])).alias("way")).select(
        F.col("rep").alias("src"), "way", "cat", *[(F.col(c) + F.col(f"way.{c[1]}")).alias(c) for c in cell[1:]])
    back = _way(*[-F.col(f"way.{c}") for c in "xyt"])
    pairs = ahead.join(reps.withColumnRenamed("rep", "dst"), cell).select("src", "dst", "way", back.alias("back")).checkpoint(eager=True)

    ways = pairs.select(F.col("src").alias("rep"), "way").union(pairs.select("dst", "back")).distinct()
    member = points.join(reps, cell)
    # A cell has as many places as the tolerance has steps, so even a very full one is small from here on.
    spots = member.join(ways.select("rep").distinct(), "rep", "left_semi").groupBy("rep", "x", "y").agg(
        F.min("t").alias("first"), F.max("t").alias("last"))
    outer = outermost(spots.join(ways, "rep")).checkpoint(eager=True)
    theirs = outer.select(F.col("rep").alias("dst"), F.col("way").alias("back"), *[F.col(c).alias(f"{c}2") for c in "uvw"])
    near = [F.col(c) + F.col(f"{c}2") >= -tol for c, tol in (("u", coord_tol), ("v", coord_tol), ("w", time_tol))]
    mine = pairs.join(outer.withColumnRenamed("rep", "src"), ["src", "way"])
    linked = mine.join(theirs, [mine["dst"] == theirs["dst"], mine["back"] == theirs["back"], *near], "left_semi")
    return member.select("report_id", "rep"), linked.select("src", "dst").distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label): the smallest node id of each node's component.

    Each round: every node takes the smallest label among itself and its
    neighbours, then jumps to its label's label. Rounds stop when no label
    changes; lineage is cut with a checkpoint every round.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct() \
        .checkpoint(eager=True)
    if both.isEmpty():
        return nodes.select("node", F.col("node").alias("label"))
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).checkpoint(eager=True)
    while True:  # labels only ever fall, so this ends
        incoming = both.join(labels.withColumnRenamed("node", "src"), "src") \
            .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("cand"))
        step = labels.join(incoming, "node", "left").select(
            "node", F.least("label", F.coalesce("cand", "label")).alias("label"))
        parent = step.select(F.col("node").alias("label"), F.col("label").alias("up"))
        jumped = step.join(parent, "label", "left").select(
            "node", F.least("label", F.coalesce("up", "label")).alias("label")).checkpoint(eager=True)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node") \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels


def suggest_duplicate_groups(reports: DataFrame, coord_tol: int = COORD_TOLERANCE_MICRODEG,
                             time_tol: int = TIME_TOLERANCE_MICROS) -> DataFrame:
    """(report_id, group_id, group_size) for every report in a group of two or more."""
    ensure_checkpoint_dir(reports.sparkSession)
    points = grid_points(reports, coord_tol, time_tol)
    member, edges = cell_edges(points, coord_tol, time_tol)
    # The edge list feeds both the node list and every propagation round.
    edges = edges.checkpoint(eager=True)
    # Only cells with a cross-cell edge can take another cell's label; every
    # other cell is its own component, labelled by its representative.
    nodes = edges.select(F.col("src").alias("node")).unionByName(
        edges.select(F.col("dst").alias("node"))).distinct()
    labels = connected_components(nodes, edges)
    grouped = member.join(labels.withColumnRenamed("node", "rep"), "rep", "left").select(
        "report_id", F.coalesce("label", "rep").alias("label"))
    sizes = grouped.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        grouped.join(sizes.where(F.col("group_size") >= 2), "label")
        .select("report_id", F.col("label").alias("group_id"), "group_size")
    )


@dataclass
class MergedReports:
    links: DataFrame
    reports: DataFrame
    status_updates: DataFrame
    subscriptions: DataFrame
    upvotes: DataFrame
    comments: DataFrame


def _moved(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with those of grouped reports referring to the primary report; ``grouped`` tells them."""
    primary = F.coalesce("group_id", "report_id").alias("report_id")
    return rows.join(groups, "report_id", "left").select(
        *[primary if c == "report_id" else F.col(c) for c in rows.columns], F.col("group_id").isNotNull().alias("grouped"))


def _moved_pairs(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """As ``_moved``, keeping only the first row of each (report, user) pair of a grouped report."""
    moved = _moved(rows, groups)
    first = moved.where("grouped").groupBy("report_id", "user_id").agg(
        F.min_by(F.struct(*rows.columns), rows.columns[0]).alias("row"))
    return moved.where("not grouped").drop("grouped").unionByName(first.select("row.*"))


def merge_reports(t: Tables, groups: DataFrame, changed_by: int,
                  as_of: str | dt.datetime = tf.DEFAULT_AS_OF) -> MergedReports:
    """Merge each group of ``groups`` (report_id, group_id) into its primary report, whose id is the group's.

    Returns a link per duplicate, the whole reports, subscriptions, upvotes and comments as they then stand, and
    the history rows to append, without ids.
    """
    groups = groups.select("report_id", "group_id")
    links = groups.where("report_id != group_id").select(
        F.col("report_id").alias("duplicate_report_id"), F.col("group_id").alias("primary_report_id"))
    merged = links.select(F.col("duplicate_report_id").alias("report_id"), F.lit("MERGED").alias("merged"))
    reports = t.reports.join(merged, "report_id", "left").withColumn(
        "current_status", F.coalesce("merged", "current_status")).select(*t.reports.columns)
    history = links.select(
        F.col("duplicate_report_id").alias("report_id"), F.lit("MERGED").alias("status"),
        F.concat(F.lit("Merged into report "), F.col("primary_report_id")).alias("note"),
        F.lit(changed_by).cast("long").alias("changed_by"), tf.instant(as_of).alias("changed_at"))
    return MergedReports(
        links=links, reports=reports, status_updates=history,
        subscriptions=_moved_pairs(t.subscriptions, groups), upvotes=_moved_pairs(t.upvotes, groups),
        comments=_moved(t.comments, groups).drop("grouped"))


def merge_summary(groups: DataFrame, merged: MergedReports) -> DataFrame:
    """Per primary report: its duplicates, and the followers, upvoters and comments it has after the merge."""
    out = groups.groupBy(F.col("group_id").alias("report_id")).agg((F.count(F.lit(1)) - 1).alias("duplicates"))
    for name, rows in (("followers", merged.subscriptions), ("upvoters", merged.upvotes), ("comments", merged.comments)):
        out = out.join(rows.groupBy("report_id").agg(F.count(F.lit(1)).alias(name)), "report_id", "left")
    return out.withColumnRenamed("report_id", "primary_report_id").fillna(0)
