"""Polygon operators on rings stored as ``array<struct<x, y>>`` (closed:
the last vertex repeats the first; the first ring is the outline, the
others are holes).

Point-in-polygon is a native higher-order-function expression (even-odd
crossing count per ring), so it runs inside whole-stage code generation on
the executors alone.  Rasterising tests only the cells whose
centres fall inside a polygon's bounding box.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.columns import mercator_x, mercator_y


def _edges(ring: Column) -> Column:
    return F.sequence(F.lit(1), F.size(ring) - 1)


def ring_crossings(ring: Column, px: Column, py: Column) -> Column:
    """Edges of ``ring`` crossed by the ray from (px, py) towards +x."""
    def crosses(i):
        a, b = F.element_at(ring, i), F.element_at(ring, i + 1)
        ax, ay, bx, by = a["x"], a["y"], b["x"], b["y"]
        straddles = (ay > py) != (by > py)
        return F.when(straddles, px < (bx - ax) * (py - ay) / (by - ay) + ax).otherwise(F.lit(False))
    return F.size(F.filter(_edges(ring), crosses))


def on_ring(ring: Column, px: Column, py: Column) -> Column:
    """True when (px, py) lies exactly on an edge of ``ring``."""
    def touches(i):
        a, b = F.element_at(ring, i), F.element_at(ring, i + 1)
        ax, ay, bx, by = a["x"], a["y"], b["x"], b["y"]
        collinear = (bx - ax) * (py - ay) - (by - ay) * (px - ax) == 0
        within = (px >= F.least(ax, bx)) & (px <= F.greatest(ax, bx)) & \
                 (py >= F.least(ay, by)) & (py <= F.greatest(ay, by))
        return collinear & within
    return F.exists(_edges(ring), touches)


def contains_point(rings: Column, px: Column, py: Column) -> Column:
    """Even-odd rule over all rings (outline and holes); a point on any
    boundary is outside."""
    odd = F.aggregate(rings, F.lit(0), lambda acc, r: acc + ring_crossings(r, px, py)) % 2 == 1
    touching = F.exists(rings, lambda r: on_ring(r, px, py))
    return odd & ~touching


def project_rings(rings: Column) -> Column:
    """Every vertex of every ring from lon/lat degrees to Web Mercator metres."""
    return F.transform(rings, lambda ring: F.transform(
        ring, lambda p: F.struct(mercator_x(p["x"]).alias("x"), mercator_y(p["y"]).alias("y"))))


def rasterize(polygons: DataFrame, key: str, cell: float) -> DataFrame:
    """Cells of size ``cell`` (origin 0, 0) whose centre lies inside a
    polygon: ``key, r, c``.  ``polygons`` holds ``key`` and ``rings``."""
    pts = F.flatten(F.col("rings"))
    bbox = polygons.select(
        key, "rings",
        F.array_min(F.transform(pts, lambda p: p["x"])).alias("x0"),
        F.array_max(F.transform(pts, lambda p: p["x"])).alias("x1"),
        F.array_min(F.transform(pts, lambda p: p["y"])).alias("y0"),
        F.array_max(F.transform(pts, lambda p: p["y"])).alias("y1"))
    lo = lambda v: F.ceil(F.col(v) / cell - 0.5).cast("long")
    hi = lambda v: F.floor(F.col(v) / cell - 0.5).cast("long")
    rows = bbox.filter(lo("y0") <= hi("y1")).select(key, "rings", "x0", "x1",
                                                    F.explode(F.sequence(lo("y0"), hi("y1"))).alias("r"))
    cells = rows.filter(lo("x0") <= hi("x1")).select(key, "rings", "r",
                                                     F.explode(F.sequence(lo("x0"), hi("x1"))).alias("c"))
    px = (F.col("c") + 0.5) * cell
    py = (F.col("r") + 0.5) * cell
    return cells.filter(contains_point(F.col("rings"), px, py)).select(key, "r", "c")
