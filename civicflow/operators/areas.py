"""Which service area's polygon holds a report's point.

Areas are listed under each grid cell that their bounding box touches, so a
report is compared only with the few areas near it, by an ordinary join on
the cell. Coordinates are exact decimals: a point on a border belongs to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.sources.tables import Tables

#: Width of a grid cell in degrees, about the size of a city district.
CELL_DEGREES = 0.05

_RINGS = "array<array<array<decimal(13,9)>>>"


def _edges(ring: Column) -> Column:
    """Lines from each position of a ring to the next, the last one back to the first."""
    following = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
    return F.zip_with(ring, following, lambda p, q: F.struct(
        F.get(p, F.lit(0)).alias("x1"), F.get(p, F.lit(1)).alias("y1"),
        F.get(q, F.lit(0)).alias("x2"), F.get(q, F.lit(1)).alias("y2")))


def area_polygons(areas: DataFrame) -> DataFrame:
    """(area_id, polygons): each polygon a list of rings, each ring a list of edges; unreadable areas are left out."""
    text = F.when(F.col("geojson").rlike(r"^\s*\{"), F.col("geojson"))
    kind = F.get_json_object(text, "$.type")
    one = F.from_json(text, f"coordinates {_RINGS}")["coordinates"]
    many = F.from_json(text, f"coordinates array<{_RINGS}>")["coordinates"]
    shapes = areas.select("area_id", F.when(kind == "Polygon", F.array(one)).when(kind == "MultiPolygon", many)
                          .alias("shapes"))
    return shapes.select("area_id", F.transform("shapes", lambda rings: F.transform(rings, _edges)).alias("polygons")) \
        .where(F.size("polygons") > 0)


def _side(e: Column, x: Column, y: Column) -> Column:
    """Positive left of the edge, negative right of it, 0 on its line."""
    return (e["x2"] - e["x1"]) * (y - e["y1"]) - (x - e["x1"]) * (e["y2"] - e["y1"])


def _on_line(ring: Column, x: Column, y: Column) -> Column:
    return F.exists(ring, lambda e: (_side(e, x, y) == 0)
                    & x.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
                    & y.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])))


def _inside(ring: Column, x: Column, y: Column) -> Column:
    """Whether a ray to the right crosses the ring an odd number of times."""
    crossed = F.filter(ring, lambda e: ((e["y1"] <= y) & (e["y2"] > y) & (_side(e, x, y) > 0))
                       | ((e["y2"] <= y) & (e["y1"] > y) & (_side(e, x, y) < 0)))
    return F.size(crossed) % 2 == 1


def holds(polygons: Column, x: Column, y: Column) -> Column:
    """Whether any polygon holds the point: on a ring, or in the first ring and in no hole."""
    return F.coalesce(F.exists(polygons, lambda rings: F.exists(rings, lambda r: _on_line(r, x, y)) | (
        _inside(F.get(rings, F.lit(0)), x, y)
        & ~F.exists(F.slice(rings, 2, F.greatest(F.size(rings), F.lit(1))), lambda r: _inside(r, x, y)))), F.lit(False))


def _cell(degrees: Column) -> Column:
    return F.floor(degrees.cast("double") / F.lit(CELL_DEGREES))


def locate_reports(t: Tables) -> DataFrame:
    """For each report with a point: the area holding it, its own area first, and whether it is filed there."""
    shapes = area_polygons(t.service_areas)
    edges = F.flatten(F.flatten("polygons"))
    spans = [F.sequence(_cell(F.array_min(edges[c])), _cell(F.array_max(edges[c]))) for c in ("x1", "y1")]
    nearby = (
        shapes.where(F.size(edges) > 0).select("*", F.explode(spans[0]).alias("cx"), spans[1].alias("cys"))
        .select("area_id", "polygons", "cx", F.explode("cys").alias("cy"))
        .groupBy("cx", "cy").agg(F.collect_list(F.struct("area_id", "polygons")).alias("areas"))
    )
    points = t.reports.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "report_id", "area_id", "longitude", "latitude", _cell(F.col("longitude")).alias("cx"),
        _cell(F.col("latitude")).alias("cy"))
    found = F.filter("areas", lambda a: holds(a["polygons"], F.col("longitude"), F.col("latitude")))
    located = points.join(nearby, ["cx", "cy"], "left").select(
        "report_id", "area_id", F.transform(found, lambda a: a["area_id"]).alias("found"))
    area = F.when(F.array_contains("found", F.col("area_id")), F.col("area_id")).otherwise(F.array_min("found"))
    return located.select("report_id", "area_id", area.alias("located_area_id"),
                          F.coalesce(area == F.col("area_id"), F.lit(False)).alias("agrees"))
