"""Duplicate groups equal the connected components of a brute-force pair scan."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from civicflow.operators import duplicates
from civicflow.plans import jobs
from civicflow.sources.schemas import REPORTS


def _brute_groups(rows):
    pts = [r for r in rows if r["latitude"] is not None and r["longitude"] is not None
           and r["created_at"] is not None]
    parent = {r["report_id"]: r["report_id"] for r in pts}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for i, a in enumerate(pts):
        for b in pts[i + 1:]:
            if (a["category_id"] == b["category_id"]
                    and abs(a["latitude"] - b["latitude"]) <= Decimal("0.000500")
                    and abs(a["longitude"] - b["longitude"]) <= Decimal("0.000500")
                    and abs(a["created_at"] - b["created_at"]) <= dt.timedelta(hours=24)):
                ra, rb = find(a["report_id"]), find(b["report_id"])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for r in parent:
        comps.setdefault(find(r), []).append(r)
    out = set()
    for members in comps.values():
        if len(members) >= 2:
            for m in members:
                out.add((m, min(members), len(members)))
    return out


def test_matches_brute_force(spark, any_dir):
    reports = jobs.tables(spark, any_dir, "reports").reports
    got = {tuple(r) for r in duplicates.suggest_duplicate_groups(reports).collect()}
    assert got == _brute_groups(reports.collect())


def _report(i, lat, lon, hours, cat=1):
    """A made-up report at a place and hour."""
    values = dict.fromkeys(REPORTS.fieldNames())
    values.update(report_id=i, title=f"t{i}", latitude=Decimal(lat), longitude=Decimal(lon),
                  created_at=dt.datetime(2025, 3, 1, 12, 0) + dt.timedelta(hours=hours), category_id=cat, created_by=1,
                  severity_id=1, area_id=1)
    return tuple(values[f] for f in REPORTS.fieldNames())


def test_chains_and_limits(spark):
    fields, rep = REPORTS.fieldNames(), _report

    # Made-up reports: a chain 1-2-3 where 1 and 3 are not linked directly; exact limits;
    # a different category; a missing coordinate; one far away.
    rows = [
        rep(1, "40.000000", "-73.000000", 0),
        rep(2, "40.000500", "-73.000000", 10),
        rep(3, "40.001000", "-73.000000", 20),
        rep(4, "40.100000", "-73.100000", 0),
        rep(5, "40.100000", "-73.100500", 24),
        rep(6, "40.100000", "-73.100000", 1, cat=2),
        rep(8, "41.000000", "-73.000000", 0),
        rep(9, "40.200000", "-73.200000", 0),
        rep(10, "40.200501", "-73.200000", 0),
    ]
    rows.append(tuple(None if f == "latitude" else v for f, v in zip(fields, rep(7, "40.0", "-73.0", 0))))
    df = spark.createDataFrame(rows, REPORTS)
    got = {tuple(r) for r in duplicates.suggest_duplicate_groups(df).collect()}
    assert got == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 2), (5, 4, 2)}
    assert got == _brute_groups(df.collect())


def test_neighbouring_cells_are_linked_as_their_points_are(spark):
    # Made-up reports: many small clouds, each spread over a few cells, so that cells meet in every direction.
    pick, rows = random.Random(5), []
    for cloud in range(60):
        for i in range(pick.choice((2, 3, 12))):
            at = [pick.randrange(0, 1100) for _ in range(2)]
            rows.append(_report(100 * cloud + i, f"{40 + cloud / 10 + at[0] / 1e6:.6f}", f"{-73 - at[1] / 1e6:.6f}", pick.randrange(0, 60)))
    df = spark.createDataFrame(rows, REPORTS)
    got = {tuple(r) for r in duplicates.suggest_duplicate_groups(df).collect()}
    assert got == _brute_groups(df.collect())
    assert 0 < len(got) < len(rows)


def test_full_cells_are_compared_by_their_outermost_points(spark):
    # Two made-up cells side by side, each with 40,000 reports, a little too far apart.
    points = spark.range(80_000).selectExpr(
        "id report_id", "1L cat", "id div 40000 * 502 + id % 200 x", "id div 200 % 200 y", "id % 977 t",
        "id div 40000 cx", "0L cy", "0L ct")
    spots = points.selectExpr("cx rep", "struct(1 x, 0 y, 0 t) way", "x", "y", "t first", "t last")
    assert {(r["rep"], r["u"]) for r in duplicates.outermost(spots).collect()} == {(0, 199), (1, 701)}
    assert duplicates.cell_edges(points, 302, 1000)[1].isEmpty()
    assert [tuple(r) for r in duplicates.cell_edges(points, 303, 1000)[1].collect()] == [(0, 40_000)]
