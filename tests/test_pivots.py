"""Nearest rows in many dimensions against all distances."""

import numpy as np
import pytest

from fieldwork.operators import pivots


@pytest.mark.parametrize("part_rows", [2048, 20])
def test_nearest_rows_equal_all_distances(spark, monkeypatch, part_rows):
    monkeypatch.setattr(pivots, "PART_ROWS", part_rows)
    monkeypatch.setattr(pivots, "ASKING_ROWS", 4 * part_rows)
    rng = np.random.default_rng(2)
    x = np.vstack([rng.integers(0, 4, (120, 4)), np.full((60, 4), 2), rng.integers(50, 60, (40, 4))]).astype(float)  # ties, copies, a far cluster
    rows = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "id long, a double, b double, c double, d double")
    got = {}
    for r in pivots.nearest_rows(spark, rows, "id", ["a", "b", "c", "d"], 5).orderBy("id", "rank").collect():
        got.setdefault(r.id, []).append(r.neighbor)
    for i, r in enumerate(x):
        assert got[i] == np.argsort(((x - r) ** 2).sum(axis=1), kind="stable")[:5].tolist()


def test_fewer_rows_than_neighbours(spark):
    rows = spark.createDataFrame([(9, 1.0), (10, 1.0)], "id long, a double")
    assert [(r.id, r.neighbor) for r in pivots.nearest_rows(spark, rows, "id", ["a"], 5).orderBy("id", "rank").collect()] == [
        (9, 9), (9, 10), (10, 9), (10, 10)]
    assert pivots.nearest_rows(spark, rows.limit(0), "id", ["a"], 5).count() == 0


def test_few_groups_are_compared(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(20000, 6))
    pivots_ = x[:50]
    away = np.sqrt(((x[:, None] - pivots_) ** 2).sum(axis=2))
    group = away.argmin(axis=1)
    radius = np.array([away[group == g, g].max() for g in range(50)])
    least = pivots.least_distances(x[:300], pivots_, radius)
    real = np.sqrt(((x[:300, None] - x) ** 2).sum(axis=2))
    for g in range(50):
        assert (least[:, g] <= real[:, group == g].min(axis=1) + 1e-9).all()
    fifth = np.sort(real, axis=1)[:, 4:5]
    assert (least <= fifth).mean() < 0.5 < (away[:300] - radius <= fifth).mean()
