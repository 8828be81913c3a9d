import random

import pytest
from fieldwork.operators.stats import roc_auc


@pytest.fixture
def many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_auc_over_many_ranges_equals_a_comparison_of_all_pairs(spark, many_ranges):
    rng = random.Random(1)
    rows = [(k, rng.randint(0, 1), float(rng.randint(0, top))) for k, top in (("ties", 3), ("wide", 10 ** 6)) for _ in range(300)]
    rows += [("ties", None, 1.0), ("ties", 1, None), ("none", 1, 1.0)]
    found = {r.k: r for r in roc_auc(spark.createDataFrame(rows, "k string, label int, score double"), "label", "score", ["k"]).collect()}
    for key in ("ties", "wide"):
        ones, zeros = ([s for k, label, s in rows if k == key and label == want and s is not None] for want in (1, 0))
        pairs = sum((a > b) + 0.5 * (a == b) for a in ones for b in zeros)
        assert found[key].auc == pytest.approx(pairs / len(ones) / len(zeros))
        assert (found[key].positives, found[key].negatives) == (len(ones), len(zeros))
    assert found["none"].auc is None
