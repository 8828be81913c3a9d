"""Jobs that fit something give a defined result where there is nothing, or next to nothing, to fit."""

import os

import pyarrow.parquet as pq
import pytest

from fieldwork.operators.stats import regression_metrics
from fieldwork.plans import cohort


@pytest.fixture(scope="module")
def empty_root(small_root, tmp_path_factory):
    """All tables without rows, but for the lookup documents and the stations."""
    folder = tmp_path_factory.mktemp("empty")
    for name in os.listdir(small_root):
        table = pq.read_table(f"{small_root}/{name}")
        pq.write_table(table if name.startswith(("lookup_docs", "stations", "grid_rows")) else table.slice(0, 0), folder / name)
    return str(folder)


def test_few_subjects_get_a_line_or_no_prediction(spark, small_root):
    subjects = cohort.cohort(spark, small_root).dropna(subset=["sys_bp", "age", "bmi"])
    folds = cohort.cross_validated_lines(subjects.orderBy("subject_id").limit(12)).collect()
    assert sorted((f.fold, f.rows, f.r2 is None) for f in folds) == [(0, 12, False), (1, 2, False), (2, 2, False), *((n, 1, True) for n in range(3, 11))]


def test_equal_values_have_no_r2(spark):
    rows = spark.createDataFrame([("a", 1.0, 2.0), ("a", 1.0, 1.0), ("b", 1.0, 1.0), ("b", 3.0, 1.0)], "k string, y double, p double")
    assert {r.k: (r.mse, r.r2, r.cost) for r in regression_metrics(rows, "y", "p", ["k"]).collect()} == {"a": (0.5, None, 0.25), "b": (2.0, -1.0, 1.0)}
    assert regression_metrics(rows.limit(0), "y", "p").first().mse is None


def test_descent_that_never_settles_is_an_error(spark, small_root):
    with pytest.raises(ArithmeticError):
        cohort.cohort_gradient_descent(spark, small_root, rate=1e-9)
