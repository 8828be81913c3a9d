"""Weather jobs: exact SQL where it states the result, brute force elsewhere."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from fieldwork.plans import weather as W
from fieldwork.sources.lookup import GridSpec
from tests.oracle import assert_matches

SQL_CASES = {
    "hourly_latest": (W.hourly_latest, W.HOURLY_LATEST_SQL),
    "daily_truth": (W.daily_truth, W.DAILY_TRUTH_SQL),
    "nearest_stations": (W.nearest_stations, W.NEAREST_STATIONS_SQL.format(k=12)),
    "grid_cells": (W.grid_cells, W.GRID_CELLS_SQL),
    "daily_from_hourly": (W.daily_from_hourly, W.DAILY_FROM_HOURLY_SQL),
    "preferred_daily_grid": (W.preferred_daily_grid, W.PREFERRED_DAILY_GRID_SQL),
    "grid_at_stations": (W.grid_at_stations, W.GRID_AT_STATIONS_SQL),
    "grid_clip": (W.grid_clip, W.GRID_CLIP_SQL.format(r0=2, r1=11, c0=1, c1=3)),
    "reclassified_grid": (W.reclassified_grid, W.RECLASSIFIED_GRID_SQL),
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_weather_matches_sql(spark, root, name):
    fn, sql = SQL_CASES[name]
    assert_matches(fn(spark, root), sql, root)


@pytest.mark.parametrize("name", ["hourly_latest", "daily_truth", "grid_at_stations"])
def test_weather_matches_sql_on_odd_rows(spark, odd_root, name):
    fn, sql = SQL_CASES[name]
    assert_matches(fn(spark, odd_root), sql, odd_root)


def _latest(spark, root):
    return W.hourly_latest(spark, root).toPandas()


def test_horizons_and_aggregates_brute_force(spark, root):
    latest = _latest(spark, root)
    as_of = pd.Timestamp(W.DEFAULT_AS_OF)
    times = sorted(t for t in latest["valid_time"].unique() if t > as_of)
    got = {r.step: (r.window_start, r.window_end) for r in W.forecast_horizons(spark, root).collect()}
    want = {n: (times[0], times[n] - pd.Timedelta(hours=1)) for n in (3, 6, 9, 12, 15, 18, 21, 24)
            if n < len(times)}
    assert {k: (pd.Timestamp(a), pd.Timestamp(b)) for k, (a, b) in got.items()} == want

    ranges = {"temperature": (-60, 130), "precip": (0, 20), "snow": (0, 60), "wind_speed": (0, 150)}
    agg = W.horizon_aggregates(spark, root).toPandas()
    stations = sorted(latest["station_code"].unique())
    assert len(agg) == len(stations) * len(ranges) * len(want)
    for _, r in agg.sample(n=min(60, len(agg)), random_state=1).iterrows():
        lo, hi = ranges[r.variable]
        start, end = want[r.step]
        sel = latest[(latest.station_code == r.station_code) & (latest.variable == r.variable)
                     & (latest.valid_time >= start) & (latest.valid_time <= end)]
        hours = int((end - start) / pd.Timedelta(hours=1)) + 1
        ok = len(sel) == hours and sel["value"].notna().all() and ((sel.value > lo) & (sel.value < hi)).all()
        assert r.is_valid == ok
        if ok:
            assert r.total == pytest.approx(sel.value.sum())
            assert r.maximum == pytest.approx(sel.value.max())
            assert r.minimum == pytest.approx(sel.value.min())
        else:
            assert pd.isna(r.total) and pd.isna(r.maximum) and pd.isna(r.minimum)


def test_series_pairs_and_split_brute_force(spark, root):
    latest = _latest(spark, root).dropna(subset=["value"]).sort_values(["station_code", "variable", "valid_time"])
    latest["next"] = latest.groupby(["station_code", "variable"])["value"].shift(-1)
    want = latest.dropna(subset=["next"])
    got = W.series_pairs(spark, root).toPandas()
    assert len(got) == len(want)
    m = got.merge(want, on=["station_code", "variable", "valid_time"])
    assert len(m) == len(want)
    assert np.allclose(m["current"], m["value"]) and np.allclose(m["next_x"], m["next_y"])
    split = W.series_split(spark, root).toPandas()
    for (s, v), g in split.groupby(["station_code", "variable"]):
        n = len(g)
        n_train = int(round(0.7 * n))
        g = g.sort_values("valid_time")
        assert list(g["part"]) == ["train"] * n_train + ["test"] * (n - n_train)


def test_lookup_entries_leaves(spark, root):
    got = W.lookup_entries(spark, root)
    spec = {r.k1: r.value for r in got.filter("doc_name = 'grid_spec'").collect()}
    assert set(spec) >= {"x0", "y0", "cell", "nrows", "ncols"}
    ranges = got.filter("doc_name = 'class_ranges' AND k1 = 'temperature' AND k2 = '0'").collect()
    assert sorted(r.k3 for r in ranges) == ["0", "1", "2"]
