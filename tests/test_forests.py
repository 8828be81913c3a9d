import math
import random

import pytest
from pyspark.sql import functions as F

from fieldwork.operators import forests as FO
from fieldwork.plans import forecasts


def exhaustive_tree(rows):
    """A regression tree that tries every split and takes the one with the least squared error; rows are (x, y, weight)."""
    mean = sum(y * w for _, y, w in rows) / sum(w for *_, w in rows)
    error = lambda part: sum(w * (y - sum(b * c for _, b, c in part) / sum(c for *_, c in part)) ** 2 for _, y, w in part)
    values = sorted({x for x, *_ in rows})
    cuts = [(a + b) / 2 for a, b in zip(values, values[1:])]
    if not cuts or error(rows) == 0:
        return lambda x: mean
    cut = min(cuts, key=lambda c: error([r for r in rows if r[0] <= c]) + error([r for r in rows if r[0] > c]))
    low, high = exhaustive_tree([r for r in rows if r[0] <= cut]), exhaustive_tree([r for r in rows if r[0] > cut])
    return lambda x: low(x) if x <= cut else high(x)


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(3)
    rows = [(k, i, float(rng.randint(0, 12)), round(rng.gauss(5, 2), 1)) for k in "ab" for i in range(40)]
    rows += [("one", 0, 1.0, 0.1), ("none", 0, None, 1.0)] + [("flat", i, float(i), 0.1) for i in range(9)]
    return spark.createDataFrame(rows, "k string, id int, x double, y double")


def test_forests_equal_trees_grown_by_exhaustive_search(spark, series):
    sizes = (1, 3, 20)
    weights = {}
    drawn = series.filter("x IS NOT NULL").select("k", "x", "y", "id", F.explode(F.sequence(F.lit(1), F.lit(20))).alias("t"))
    for r in drawn.withColumn("w", FO.poisson_weight("k", F.struct("id"), "t")).collect():
        weights.setdefault((r.k, r.t), []).append((r.x, r.y, r.w))
    trees = {key: exhaustive_tree([r for r in rows if r[2]]) for key, rows in weights.items() if any(w for *_, w in rows)}
    points = spark.createDataFrame([(k, x / 4) for k in ("a", "b", "one", "flat") for x in range(-4, 60)], "k string, x double")
    forests = FO.fit_forests(series, ["k"], ["id"], "x", "y", sizes)
    rows = FO.predict_forests(forests, points, ["k"], "x").collect()
    assert len(rows) == points.count()
    for r in rows:
        for size in sizes:
            votes = [trees[r.k, t](r.x) for t in range(1, size + 1) if (r.k, t) in trees]
            assert r[f"value_{size}"] == (pytest.approx(sum(votes) / len(votes)) if votes else None)
            if r.k == "flat":
                assert r[f"value_{size}"] == 0.1


def test_weights_are_poisson(spark):
    counts = dict(spark.range(200_000).select(FO.poisson_weight("id").alias("w")).groupBy("w").count().collect())
    for k in range(5):
        assert counts[k] / 200_000 == pytest.approx(math.exp(-1) / math.factorial(k), abs=0.004)


def test_best_size_and_recursion_equal_a_plain_loop(spark, series):
    forests = FO.fit_forests(series, ["k"], ["id"], "x", "y", (5, 10))
    test = series.filter("id % 3 = 0 AND k <> 'flat'")
    chosen = {r.k: r for r in FO.choose_forests(forests, test, ["k"], "x", "y").collect()}
    asked = FO.predict_forests(forests, test, ["k"], "x").collect()
    for k in "ab":
        rmse = {s: math.sqrt(sum((r.y - r[f"value_{s}"]) ** 2 for r in asked if r.k == k) / sum(r.k == k for r in asked)) for s in (5, 10)}
        assert chosen[k].rmse == pytest.approx(min(rmse.values())) and rmse[chosen[k].trees] == pytest.approx(min(rmse.values()))
    assert chosen["flat"].trees == 10 and chosen["flat"].rmse is None
    steps = FO.chosen_steps(forests, spark.createDataFrame([tuple(r) for r in chosen.values()], "k string, trees int, rmse double"), ["k"])
    table = {}
    for r in steps.orderBy("k", "border").collect():
        table.setdefault(r.k, []).append((r.border, r.value_best))
    start = spark.createDataFrame([("a", 3.0), ("b", 7.5), ("flat", 2.0)], "k string, v double")
    got = {(r.k, r.hour): r.forecast for r in FO.forecast_recursively(steps, start, ["k"], "v", 5).collect()}
    want = {}
    for k, v in start.collect():
        for hour in range(1, 6):
            v = [value for border, value in table[k] if border < v][-1]
            want[k, hour] = v
    assert got == want


def test_forecasts_of_all_series(spark, small_root):
    rows = forecasts.series_forest_forecast(spark, small_root).collect()
    series = {(r.station_code, r.variable) for r in rows}
    assert len(rows) == 5 * len(series) and all(10 <= r.trees <= 100 for r in rows)
    review = forecasts.series_forecast_review(spark, small_root).collect()
    errors = {(r.station_code, r.variable): r.rmse for r in rows}
    assert {(r.station_code, r.variable) for r in review} <= series
    assert all(r.rmse == errors[r.station_code, r.variable] for r in review)
    assert max(r.hour for r in review) <= 50
    short = forecasts.series_forecast_review(spark, small_root, 10 ** 6).groupBy("station_code", "variable").agg(
        F.sqrt(F.avg((F.col("actual") - F.col("predicted")) ** 2)).alias("own"), F.first("rmse").alias("rmse")).collect()
    assert all(r.own == pytest.approx(r.rmse) for r in short)


def test_what_forests_keep_grows_with_rows_not_trees(spark, series):
    usable = series.filter("x IS NOT NULL").count()
    for sizes in ((10,), FO.SIZES):
        kept = FO.fit_forests(series, ["k"], ["id"], "x", "y", sizes)
        assert kept.count() == usable and len(kept.columns) == 4
        assert "Generate" not in kept._jdf.queryExecution().executedPlan().toString()  # no copy of a row per tree


def test_pairs_of_all_series_are_stored_by_column(spark, small_root):
    pairs, _, _ = forecasts.series_forests(spark, small_root)
    assert pairs.inputFiles()
