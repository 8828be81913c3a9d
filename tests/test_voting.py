"""Soft-voting ensembles: folds, areas under the curve, votes and the search as a whole."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldwork.operators import voting as V
from fieldwork.plans import cohort as C


@pytest.fixture(scope="module")
def subjects(spark):
    """Made-up subjects whose outcome follows the first of two features."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(120, 2)).round(1)
    rows = [(i, int(a + rng.normal() * 0.3 > 0), [float(a), float(b)]) for i, (a, b) in enumerate(x)]
    return spark.createDataFrame(rows, "id long, label long, features array<double>")


def test_folds_are_even_within_each_label(subjects):
    dealt = V.stratified_folds(subjects, 5, 3)
    assert dealt.count() == 360 and dealt.select("id", "repeat").distinct().count() == 360
    sizes = dealt.groupBy("repeat", "label", "fold").count().groupBy("repeat", "label").agg(
        F.count("*").alias("folds"), (F.max("count") - F.min("count")).alias("spread")).collect()
    assert all(r.folds == 5 and r.spread <= 1 for r in sizes)


def test_area_equals_all_pairs():
    rng = np.random.default_rng(1)
    p, label = rng.integers(0, 5, (60, 6)) / 4, rng.integers(0, 2, 60)
    ensembles = list(combinations(range(6), 2))
    for (a, b), got in zip(ensembles, V.ensemble_aucs(p, label, ensembles)):
        s = (p[:, a] + p[:, b]) / 2
        gap = s[label == 1][:, None] - s[label == 0][None, :]
        assert np.isclose(got, ((gap > 0) + 0.5 * (gap == 0)).mean())
    assert np.isnan(V.ensemble_aucs(p, np.ones(60), ensembles)).all()


def test_neighbours_vote_by_distance_then_id(spark, subjects):
    got = {r.id: r.probabilities for r in V.BaseClassifiers(spark, subjects).probabilities(subjects).collect()}
    rows = sorted(subjects.collect())
    x, label = np.array([r.features for r in rows]), np.array([r.label for r in rows])
    for r in rows:
        near = np.argsort(np.sqrt(((x - r.features) ** 2).sum(axis=1)), kind="stable")
        assert len(got[r.id]) == len(V.MEMBERS) and all(0 <= p <= 1 for p in got[r.id])
        assert np.allclose(got[r.id][-8:], [label[near[:k]].mean() for k in range(1, 9)])
        assert np.isclose(got[r.id][4], (got[r.id][2] + 2 * got[r.id][3]) / 3)


def test_search_ranks_every_ensemble(spark, subjects):
    got = V.search_ensembles(spark, subjects, folds=2, repeats=1).orderBy("rank").collect()
    assert len(got) == 2380 and len({tuple(r.members) for r in got}) == 2380
    assert [r["rank"] for r in got] == list(range(1, 2381)) and got[0].mean_auc > 0.9
    assert all(a.mean_auc >= b.mean_auc - 1e-9 for a, b in zip(got, got[1:]))
    with pytest.raises(ValueError):
        V.search_ensembles(spark, subjects.filter("label = 1"))


def test_training_rows_leave_out_the_held_out_share(spark, root):
    subjects = C.cohort(spark, root)
    labelled = subjects.filter("ten_year_chd IS NOT NULL").count()
    training, _ = C.outcome_training(spark, subjects, 50_000)
    x = np.array([r.features for r in training.collect()])
    assert len(x) == labelled - int(np.ceil(labelled * 0.3)) and np.allclose(x.mean(axis=0), 0, atol=1e-9)
    assert np.allclose(x.std(axis=0)[x.std(axis=0) > 0], 1)
