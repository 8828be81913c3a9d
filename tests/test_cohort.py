"""Cohort models against direct NumPy calculations over the same rows."""

import numpy as np

from fieldwork.plans import cohort as C


def test_neighbour_votes_equal_all_distances(spark, small_root):
    z = C.cohort_standardized(spark, small_root).toPandas().sort_values("subject_id").reset_index(drop=True)
    got = C.cohort_knn_classify(spark, small_root).toPandas().set_index("subject_id")
    assert len(got) == len(z)
    x, label = z[list(C.FEATURES)].to_numpy(), z["label"].to_numpy()
    for i, subject in enumerate(z["subject_id"]):
        distance = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        votes = label[np.argsort(distance.round(12), kind="stable")[:5]].sum()
        assert (got.votes[subject], got.predicted[subject]) == (votes, int(votes > 2))


def test_cross_validated_line_equals_separate_fits(spark, small_root):
    rows = C.cohort(spark, small_root).toPandas().dropna(subset=["sys_bp", "age", "bmi"]).sort_values("subject_id")
    x = np.column_stack([np.ones(len(rows)), rows["age"], np.log(rows["bmi"])])
    y, got = rows["sys_bp"].to_numpy(), C.cohort_cv_ols(spark, small_root).toPandas().set_index("fold")
    at, errors = 0, []
    for fold in sorted(f for f in got.index if f > 0) if 0 in got.index and got.b0.isna()[0] else sorted(got.index):
        held = np.arange(at, at + got.rows[fold])
        at += len(held)
        beta = np.linalg.lstsq(np.delete(x, held, axis=0), np.delete(y, held), rcond=None)[0]
        assert np.allclose(got.loc[fold, ["b0", "b_age", "b_logbmi"]].astype(float), beta, rtol=1e-6)
        errors.append(y[held] - x[held] @ beta)
    assert at == len(y) and np.isclose(got.rmse[0], np.sqrt(np.mean(np.concatenate(errors) ** 2)))


def test_new_subjects_get_the_better_model(spark, small_root):
    got = C.pressure_predictions(spark, small_root).toPandas().set_index("subject_id")
    rows = C.cohort(spark, small_root).toPandas().sort_values("subject_id")
    new, known = rows[rows.ten_year_chd.isna()], rows[rows.ten_year_chd.notna() & (rows.bmi > 0)]
    assert set(got.index) == set(new.subject_id)
    cut = int(np.round(len(known) * 0.7))
    fitted, rest = known[:cut], known[cut:]
    scale = lambda d: np.column_stack([np.ones(len(d)), *((d[c] - fitted[c].mean()) / fitted[c].std(ddof=0) for c in ("age", "bmi"))])
    x, y, theta, costs = scale(fitted), fitted.sys_bp.to_numpy(), np.zeros(3), [np.inf]
    while len(costs) < 3 or costs[-2] - costs[-1] > 1e-6:
        costs.append(((x @ theta - y) ** 2).mean() / 2)
        theta = theta - 0.01 * x.T @ (x @ theta - y) / len(y)
    descent = np.sqrt(((scale(rest) @ theta - rest.sys_bp) ** 2).mean())
    folds = C.cross_validated_lines(C.cohort(spark, small_root).filter("ten_year_chd IS NOT NULL AND bmi > 0")).toPandas().set_index("fold")
    line = folds.rmse[0]
    assert np.isclose(got.rmse, min(line, descent), rtol=1e-4).all()
    b = folds.drop(0).sort_values("r2").iloc[-1]
    want = b.b0 + b.b_age * new.age + b.b_logbmi * np.log(new.bmi) if line <= descent else scale(new) @ theta
    assert np.allclose(got.predicted[new.subject_id], np.where(new.bmi > 0, want, np.nan), rtol=1e-3, equal_nan=True)
