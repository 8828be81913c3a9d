"""Snowfall jobs: SQL where it states the result; brute force for kriging;
the date reload run twice over a table with earlier content."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from fieldwork.operators import geostat as GS
from fieldwork.plans import snow as S
from fieldwork.sources.tables import replace_dates
from tests.oracle import assert_matches

SQL_CASES = {
    "station_daily_snow": (S.station_daily_snow, S.STATION_DAILY_SNOW_SQL),
    "snow_days_with_variation": (S.snow_days_with_variation, S.SNOW_DAYS_WITH_VARIATION_SQL),
    "snow_semivariogram": (S.snow_semivariogram, S.SNOW_SEMIVARIOGRAM_SQL),
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_snow_matches_sql(spark, root, name):
    fn, sql = SQL_CASES[name]
    assert_matches(fn(spark, root), sql, root)


@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_snow_matches_sql_on_odd_rows(spark, odd_root, name):
    fn, sql = SQL_CASES[name]
    assert_matches(fn(spark, odd_root), sql, odd_root)


@pytest.mark.parametrize("extent", [1, 60])
def test_semivariogram_wide_spread_points(spark, extent):
    # Made-up points spread over many lags, up to a continent's width.
    rng = np.random.default_rng(3)
    xs, ys, vs = rng.uniform(0, extent, 40), rng.uniform(0, extent, 40), rng.uniform(0, 5, 40)
    d0 = dt.date(2024, 1, 1)
    pts = spark.createDataFrame([(d0, f"p{i}", float(x), float(y), float(v)) for i, (x, y, v)
                                 in enumerate(zip(xs, ys, vs))], "obs_date date, pid string, x double, y double, v double")
    got = {r.bin: (r.pairs, r.gamma) for r in GS.semivariogram(pts).collect()}
    d = np.hypot(xs[:, None] - xs[None, :], ys[:, None] - ys[None, :])
    iu = np.triu_indices(40, 1)
    dd, diff2 = d[iu], (vs[:, None] - vs[None, :])[iu] ** 2
    bins = np.floor(dd / GS.LAG).astype(int)
    keep = bins * GS.LAG <= dd.max() / 2
    want = {b: (int((bins[keep] == b).sum()), float(diff2[keep][bins[keep] == b].mean() / 2))
            for b in np.unique(bins[keep])}
    assert set(got) == set(want)
    for b in want:
        assert got[b][0] == want[b][0]
        assert got[b][1] == pytest.approx(want[b][1])
    model = GS.fit_spherical(GS.semivariogram(pts)).collect()
    assert len(model) == 1 and model[0].range > 0


def test_ordinary_kriging_brute_force(spark):
    # Made-up stations and a fixed spherical model.
    rng = np.random.default_rng(7)
    n = 20
    xs, ys, vs = rng.uniform(0, 1, n), rng.uniform(0, 1, n), rng.uniform(0, 3, n)
    d0 = dt.date(2024, 2, 1)
    pts = spark.createDataFrame([(d0, f"p{i:02d}", float(x), float(y), float(v))
                                 for i, (x, y, v) in enumerate(zip(xs, ys, vs))],
                                "obs_date date, pid string, x double, y double, v double")
    model = spark.createDataFrame([(d0, 0.1, 1.0, 0.6)], "obs_date date, nugget double, psill double, range double")
    targets = spark.createDataFrame([(d0, r, c, 0.1 + 0.2 * c, 0.9 - 0.2 * r) for r in range(5) for c in range(5)],
                                    "obs_date date, row int, col int, tx double, ty double")
    got = {(r.row, r.col): r.value for r in GS.ordinary_kriging(pts, targets, model, k=12).collect()}

    def gamma(h):
        r = np.minimum(h / 0.6, 1.0)
        return np.where(h > 0, 0.1 + 1.0 * (1.5 * r - 0.5 * r ** 3), 0.0)

    for (r, c), v in got.items():
        tx, ty = 0.1 + 0.2 * c, 0.9 - 0.2 * r
        dist = np.hypot(xs - tx, ys - ty)
        order = sorted(range(n), key=lambda i: (dist[i], f"p{i:02d}"))[:12]
        px, py, pv = xs[order], ys[order], vs[order]
        a = np.ones((13, 13))
        a[:12, :12] = gamma(np.hypot(px[:, None] - px[None, :], py[:, None] - py[None, :]))
        a[12, 12] = 0
        b = np.ones(13)
        b[:12] = gamma(np.hypot(px - tx, py - ty))
        w = np.linalg.solve(a, b)
        assert v == pytest.approx(float(w[:12] @ pv))
    assert len(got) == 25


def test_replace_dates_is_repeatable(spark, tmp_path):
    loc = str(tmp_path / "snow_table")
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    schema = "station string, snow_in double, obs_date date"
    earlier = spark.createDataFrame([("a", 1.0, d1), ("b", 2.0, d2), ("c", 3.0, d3)], schema)
    replace_dates(spark, earlier, loc, "reload_test", [d1, d2, d3])
    new = spark.createDataFrame([("x", 9.0, d2)], schema)
    for _ in range(2):
        out = replace_dates(spark, new, loc, "reload_test", [d1, d2])
        assert sorted(tuple(r) for r in out.collect()) == [("x", 9.0, d2)]
        table = sorted(tuple(r) for r in spark.table("reload_test").collect())
        assert table == [("c", 3.0, d3), ("x", 9.0, d2)]


def test_snow_at_stations_is_the_surface_at_their_cells(spark, small_root):
    surface = {(r.obs_date, r.row, r.col): r.snow_in for r in S.snowfall_kriging(spark, small_root).filter("status = 'kriged'").collect()}
    _, _, frame = S.kriged_surface(spark, small_root)
    cells = {r.station: (r.row, r.col) for r in S.station_cells(spark, small_root, frame).collect()}
    got = S.snowfall_at_targets(spark, small_root).collect()
    days = {day for day, _, _ in surface}
    assert {(r.station, r.obs_date) for r in got} == {(s, day) for s, cell in cells.items() for day in days if (day, *cell) in surface}
    assert got and all(r.snow_in == pytest.approx(surface[r.obs_date, *cells[r.station]]) for r in got)


def test_pairs_are_added_up_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(GS, "BLOCK_POINTS", 7)
    rng = random.Random(1)
    rows = [(day, f"p{i}", rng.random(), rng.random(), float(rng.randint(0, 9))) for day in (1, 2) for i in range(40)]
    binned = GS.binned_pairs(spark.createDataFrame(rows, "obs_date int, pid string, x double, y double, v double"), lag=0.25)
    assert "SortMergeJoin" not in binned._jdf.queryExecution().executedPlan().toString().split("FlatMapCoGroups")[0]
    want = {}
    for (day, _, ax, ay, av), (other, _, bx, by, bv) in itertools.combinations(rows, 2):
        if day == other:
            d = math.sqrt((ax - bx) ** 2 + (ay - by) ** 2)
            want.setdefault((day, int(d / 0.25)), []).append(((av - bv) ** 2 / 2, d))
    got = {(r.obs_date, r.bin): (r.pairs, r.gamma, r.h) for r in binned.collect()}
    assert got.keys() == want.keys()
    for key, pairs in want.items():
        assert got[key] == pytest.approx((len(pairs), *(sum(c) / len(pairs) for c in zip(*pairs))))
