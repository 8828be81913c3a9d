"""Postal-zone jobs: SQL where it states the result; a plain
even-odd test for the raster."""

import math

import pytest

from fieldwork.operators import polygons as PG
from fieldwork.plans import zones as Z
from tests.oracle import assert_matches

SQL_CASES = {
    "impact_date_spine": (Z.impact_date_spine, Z.IMPACT_DATE_SPINE_SQL, 6),
    "zone_daily_impacts": (Z.zone_daily_impacts, Z.ZONE_DAILY_IMPACTS_SQL, 6),
    "zone_mercator": (Z.zone_mercator, Z.ZONE_MERCATOR_SQL, 3),
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_zones_match_sql(spark, root, name):
    fn, sql, digits = SQL_CASES[name]
    assert_matches(fn(spark, root), sql, root, digits)


@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_zones_match_sql_on_odd_rows(spark, odd_root, name):
    fn, sql, digits = SQL_CASES[name]
    assert_matches(fn(spark, odd_root), sql, odd_root, digits)


def _inside(rings, px, py):
    crossings = 0
    for ring in rings:
        for (ax, ay), (bx, by) in zip(ring[:-1], ring[1:]):
            if (bx - ax) * (py - ay) - (by - ay) * (px - ax) == 0 and min(ax, bx) <= px <= max(ax, bx) \
                    and min(ay, by) <= py <= max(ay, by):
                return False
            if (ay > py) != (by > py) and px < (bx - ax) * (py - ay) / (by - ay) + ax:
                crossings += 1
    return crossings % 2 == 1


def test_contains_point_square_with_hole(spark):
    # Made-up square outline with a square hole.
    outline = [(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0), (0.0, 0.0)]
    hole = [(4.0, 4.0), (6.0, 4.0), (6.0, 6.0), (4.0, 6.0), (4.0, 4.0)]
    probes = [(1.0, 1.0), (5.0, 5.0), (10.0, 5.0), (0.0, 0.0), (4.0, 5.0), (11.0, 1.0), (3.0, 9.5)]
    rings = [[{"x": x, "y": y} for x, y in outline], [{"x": x, "y": y} for x, y in hole]]
    df = spark.createDataFrame([(px, py, rings) for px, py in probes],
                               "px double, py double, rings array<array<struct<x:double,y:double>>>")
    got = {(r.px, r.py): r.inside for r in df.select(
        "px", "py", PG.contains_point(PG.F.col("rings"), PG.F.col("px"), PG.F.col("py")).alias("inside")).collect()}
    assert got == {(1.0, 1.0): True, (5.0, 5.0): False, (10.0, 5.0): False, (0.0, 0.0): False,
                   (4.0, 5.0): False, (11.0, 1.0): False, (3.0, 9.5): True}


@pytest.mark.parametrize("cell", [Z.RASTER_CELL_M, 700.0])
def test_raster_brute_force(spark, root, cell):
    got = {(r.impact_date, r.r, r.c): (r.zone_code, r.overall)
           for r in Z.zone_impact_raster(spark, root, cell=cell).collect()}
    zones = {r.zone_code: [[(math.radians(p.x) * 6378137, math.log(math.tan(math.pi / 4 + math.radians(p.y) / 2)) * 6378137)
                            for p in ring] for ring in r.rings] for r in Z.zones_first(spark, root).collect()}
    impacts = Z.zone_daily_impacts(spark, root).collect()
    want = {}
    for imp in sorted(impacts, key=lambda r: r.zone_code):
        rings = zones[imp.zone_code]
        xs = [x for ring in rings for x, _ in ring]
        ys = [y for ring in rings for _, y in ring]
        for r in range(math.floor(min(ys) / cell) - 1, math.ceil(max(ys) / cell) + 1):
            for c in range(math.floor(min(xs) / cell) - 1, math.ceil(max(xs) / cell) + 1):
                if _inside(rings, (c + 0.5) * cell, (r + 0.5) * cell):
                    want.setdefault((imp.impact_date, r, c), (imp.zone_code, imp.overall))
    assert got == want
    if cell < 1000:
        assert len(got) > 0
