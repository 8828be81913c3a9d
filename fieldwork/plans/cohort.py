"""Cohort study jobs: which measurements explain a ten-year outcome, and how
well do simple models predict blood pressure and the outcome?"""

from __future__ import annotations

from math import ceil

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.operators import stats as ST
from fieldwork.operators import voting
from fieldwork.operators.pivots import nearest_rows
from fieldwork.session import cut_lineage, scratch_path
from fieldwork.sources.delimited import read_delimited, write_delimited
from fieldwork.sources.tables import SCHEMAS, read_table

FEATURES = ("male", "age", "cigs_per_day", "tot_chol", "sys_bp", "dia_bp", "bmi", "heart_rate", "glucose")
PROFILE_COLUMNS = tuple(f.name for f in SCHEMAS["cohort_study"].fields if f.name != "subject_id")
RAW_FEATURES = tuple(c for c in PROFILE_COLUMNS if c != "ten_year_chd")

# ---------------------------------------------------------------- reference SQL

COHORT_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count({c}) AS count, count(*) - count({c}) AS nulls, avg({c}) AS mean,
       stddev_samp({c}) AS stddev, min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS q25,
       quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, max({c})::DOUBLE AS max
FROM cohort_study""" for c in PROFILE_COLUMNS)

_LAB = "SELECT * FROM cohort_study WHERE ten_year_chd IS NOT NULL"
_MEANS = ", ".join(f"avg({c}) AS m_{c}" for c in FEATURES)
_IMPUTED = ", ".join(f"coalesce(l.{c}, m.m_{c}) AS {c}" for c in FEATURES)
_SDS = ", ".join(f"avg({c}) AS mu_{c}, stddev_pop({c}) AS sd_{c}" for c in FEATURES)
_Z = ", ".join(f"({c} - mu_{c}) / CASE WHEN sd_{c} = 0 THEN 1 ELSE sd_{c} END AS {c}" for c in FEATURES)
COHORT_STANDARDIZED_SQL = f"""
WITH lab AS ({_LAB}), m AS (SELECT {_MEANS} FROM lab),
imp AS (SELECT l.subject_id, {_IMPUTED}, l.ten_year_chd AS label FROM lab l, m),
s AS (SELECT {_SDS} FROM imp)
SELECT subject_id, {_Z}, label FROM imp, s
"""

FEATURE_AUC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature, count(*) FILTER (WHERE a.ten_year_chd = 1) AS positives,
       count(*) FILTER (WHERE a.ten_year_chd = 0) AS negatives,
       (SELECT (sum(CASE WHEN p.{c} > n.{c} THEN 1.0 WHEN p.{c} = n.{c} THEN 0.5 ELSE 0 END))
               / (count(*))
        FROM cohort_study p, cohort_study n
        WHERE p.ten_year_chd = 1 AND n.ten_year_chd = 0 AND p.{c} IS NOT NULL AND n.{c} IS NOT NULL) AS auc
FROM cohort_study a WHERE a.ten_year_chd IS NOT NULL AND a.{c} IS NOT NULL""" for c in RAW_FEATURES)


# ---------------------------------------------------------------- building blocks

def cohort(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cohort_study")


def standardized(df: DataFrame, features=FEATURES) -> DataFrame:
    """Labelled rows, nulls imputed with labelled means, then z-scored with the
    population deviation (a zero deviation divides by 1)."""
    lab = df.filter(F.col("ten_year_chd").isNotNull())
    means = lab.agg(*[F.avg(c).alias(f"_m_{c}") for c in features])
    imp = lab.crossJoin(F.broadcast(means)).select(
        "subject_id", *[F.coalesce(F.col(c), F.col(f"_m_{c}")).alias(c) for c in features],
        F.col("ten_year_chd").alias("label"))
    sds = imp.agg(*[x for c in features for x in (F.avg(c).alias(f"_mu_{c}"), F.stddev_pop(c).alias(f"_sd_{c}"))])
    z = imp.crossJoin(F.broadcast(sds))
    return z.select("subject_id", *[((F.col(c) - F.col(f"_mu_{c}")) /
                                     F.when(F.col(f"_sd_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"_sd_{c}"))).alias(c)
                                    for c in features], "label")


# ---------------------------------------------------------------- queries

def cohort_profile(spark: SparkSession, root: str) -> DataFrame:
    return ST.profile(cohort(spark, root), PROFILE_COLUMNS)


def cohort_standardized(spark: SparkSession, root: str) -> DataFrame:
    return standardized(cohort(spark, root))


def cohort_cv_ols(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return cross_validated_lines(cohort(spark, root), k)


def cross_validated_lines(subjects: DataFrame, k: int = 10) -> DataFrame:
    """k contiguous folds by subject_id; per fold, OLS of sys_bp on age and
    ln(bmi) fitted on the other folds and scored on the fold.  Fold 0 pools
    all out-of-fold predictions.

    Training moments of a fold are the totals minus that fold's moments, so
    the data is read once whatever ``k`` is.  R2 is null where a fold's pressures
    are all equal; without complete rows there are no folds and the result is empty.
    """
    spark = subjects.sparkSession
    rows = subjects.dropna(subset=["sys_bp", "age", "bmi"]) \
        .select("subject_id", F.col("sys_bp").alias("y"), F.col("age").alias("x1"), F.log("bmi").alias("x2"))
    folded = cut_lineage(spark, ST.contiguous_folds(rows, ["subject_id"], k))
    per_fold = folded.groupBy("fold").agg(*ST.moment_aggs("y", ["x1", "x2"])).collect()
    if not per_fold:
        return spark.createDataFrame([], "fold int, rows long, b0 double, b_age double, b_logbmi double, r2 double, rmse double")
    total = {c: sum((r[c] or 0) for r in per_fold) for c in per_fold[0].asDict() if c != "fold"}
    coefs = []
    for r in per_fold:
        train = {c: total[c] - (r[c] or 0) for c in total}
        xtx, xty, _, _, _ = ST.moments_to_arrays(train, 3)
        b = ST.solve_normal(xtx, xty)
        coefs.append((int(r["fold"]), float(b[0]), float(b[1]), float(b[2])))
    cdf = spark.createDataFrame(coefs, "fold int, b0 double, b_age double, b_logbmi double")
    scored = folded.join(F.broadcast(cdf), "fold").withColumn(
        "pred", F.col("b0") + F.col("b_age") * F.col("x1") + F.col("b_logbmi") * F.col("x2"))
    fm = scored.groupBy("fold", "b0", "b_age", "b_logbmi").agg(
        F.count("*").alias("rows"), F.sum((F.col("y") - F.col("pred")) ** 2).alias("sse"),
        F.var_pop("y").alias("vy"))
    per = fm.select("fold", "rows", "b0", "b_age", "b_logbmi", (1 - F.try_divide("sse", F.col("vy") * F.col("rows"))).alias("r2"),
                    F.sqrt(F.col("sse") / F.col("rows")).alias("rmse"))
    pooled = scored.agg(F.count("*").alias("rows"), F.sum((F.col("y") - F.col("pred")) ** 2).alias("sse"),
                        F.var_pop("y").alias("vy")).select(
        F.lit(0).alias("fold"), "rows", F.lit(None).cast("double").alias("b0"),
        F.lit(None).cast("double").alias("b_age"), F.lit(None).cast("double").alias("b_logbmi"),
        (1 - F.try_divide("sse", F.col("vy") * F.col("rows"))).alias("r2"), F.sqrt(F.col("sse") / F.col("rows")).alias("rmse"))
    return per.unionByName(pooled).select(F.col("fold").cast("int"), F.col("rows").cast("long"), "b0", "b_age",
                                          "b_logbmi", "r2", "rmse")


def descend(xtx: np.ndarray, xty: np.ndarray, yy: float, n: int, rate: float = 0.01,
            tol: float = 1e-6, max_steps: int = 100000) -> list[tuple]:
    """Full-batch gradient descent replayed from the sufficient statistics.

    ``theta -= rate/n * (X'X theta - X'y)``; cost ``SSE/(2n)`` with
    ``SSE = theta'X'X theta - 2 theta'X'y + y'y``.  Stops after the first step
    whose cost moves by at most ``tol``; never getting there is an error.  Without
    rows there are no steps.
    """
    if not n:
        return []
    theta = np.zeros(len(xty))
    cost = lambda t: float((t @ xtx @ t - 2 * t @ xty + yy) / (2 * n))
    prev = cost(theta)
    trace = [(0, prev, *theta.tolist())]
    for step in range(1, max_steps + 1):
        theta = theta - rate / n * (xtx @ theta - xty)
        c = cost(theta)
        trace.append((step, c, *theta.tolist()))
        if abs(prev - c) <= tol:
            break
        prev = c
    else:
        raise ArithmeticError(f"the cost still moves after {max_steps} steps; try another rate than {rate}")
    return trace


def z_scores(rows: DataFrame, columns) -> list:
    """Expressions that standardize ``columns`` by the mean and deviation they have in ``rows``."""
    s = rows.agg(*[x for c in columns for x in (F.avg(c), F.stddev_pop(c))]).first()
    return [(F.col(c) - F.lit(s[2 * i])) / F.lit(s[2 * i + 1] or 1.0) for i, c in enumerate(columns)]


def pressure_descent(rows: DataFrame, scores: list, rate: float) -> list[tuple]:
    """Cost trace of sys_bp on two standardized columns; Spark only adds up the moments."""
    z = rows.select(F.col("sys_bp").alias("y"), *[c.alias(f"z{i}") for i, c in enumerate(scores, 1)])
    xtx, xty, yy, n, _ = ST.moments_to_arrays(z.agg(*ST.moment_aggs("y", ["z1", "z2"])).first(), 3)
    return descend(xtx, xty, yy, n, rate)


def cohort_gradient_descent(spark: SparkSession, root: str, rate: float = 0.01) -> DataFrame:
    """Gradient descent of sys_bp on standardized age and bmi with its cost trace.

    Spark computes ``X'X``, ``X'y`` and ``y'y`` of the standardized design once;
    the steps need only those sums.
    """
    rows = cohort(spark, root).dropna(subset=["sys_bp", "age", "bmi"])
    trace = pressure_descent(rows, z_scores(rows, ("age", "bmi")), rate)
    return spark.createDataFrame(trace, "step long, cost double, theta0 double, theta1 double, theta2 double")


def feature_auc(spark: SparkSession, root: str) -> DataFrame:
    lab = cohort(spark, root).filter(F.col("ten_year_chd").isNotNull())
    long_df = lab.select("ten_year_chd", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("score")) for c in RAW_FEATURES])).alias("kv")) \
        .select("ten_year_chd", "kv.*")
    return ST.roc_auc(long_df, "ten_year_chd", "score", ["feature"])


def knn_votes(z: DataFrame, features=FEATURES, k: int = 5) -> DataFrame:
    """In-sample k-nearest-neighbour votes (each row is its own neighbour)."""
    nn = nearest_rows(z.sparkSession, z, "subject_id", features, k)
    labels = z.select(F.col("subject_id").alias("neighbor"), F.col("label").alias("nl"))
    votes = nn.join(labels, "neighbor").groupBy("subject_id").agg(
        F.sum(F.when(F.col("nl") == 1, 1).otherwise(0)).cast("int").alias("votes"), F.count("*").alias("m"))
    out = z.select("subject_id", "label").join(votes, "subject_id")
    return out.select("subject_id", "label", "votes",
                      F.when(F.col("votes") * 2 > F.col("m"), 1).otherwise(0).cast("long").alias("predicted"))


def cohort_knn_classify(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return knn_votes(standardized(cohort(spark, root)), FEATURES, k)


def cohort_classification_report(spark: SparkSession, root: str) -> DataFrame:
    return ST.classification_report(cohort_knn_classify(spark, root), "label", "predicted")


def pressure_predictions(spark: SparkSession, root: str, out: str | None = None, rate: float = 0.01) -> DataFrame:
    """Two models of systolic pressure compared on rows they were not fitted on; the better one scores new subjects.

    New subjects have no outcome yet.  The cross-validated line takes the
    coefficients of its best fold and competes with its pooled error; gradient
    descent is fitted on the first 70 percent of the subjects and judged on the
    rest.  Subjects without a positive bmi get a null prediction, and so do all where
    no known subject is complete.  The result is written to ``out`` as delimited text
    with a header.
    """
    subjects = cohort(spark, root)
    known = subjects.filter(F.col("ten_year_chd").isNotNull() & (F.col("bmi") > 0))
    folds = cross_validated_lines(known).collect()
    best = max((f for f in folds if f.fold > 0), key=lambda f: (f.r2 is not None, f.r2 or 0.0, -f.fold), default=None)
    line_error = next((f.rmse for f in folds if f.fold == 0), None)

    ordered = ST.row_index(known.select("subject_id", "age", "bmi", "sys_bp"), ["subject_id", "age", "bmi", "sys_bp"], "_i")
    cut = F.bround(F.lit(known.count() * 0.7)).cast("long")
    complete = ordered.dropna(subset=["sys_bp", "age"])
    fitted_on = complete.filter(F.col("_i") < cut)
    z = z_scores(fitted_on, ("age", "bmi"))
    trace = pressure_descent(fitted_on, z, rate)
    theta = trace[-1][2:] if trace else (None,) * 3
    descended = F.lit(theta[0]).cast("double") + F.lit(theta[1]) * z[0] + F.lit(theta[2]) * z[1]
    descent_error = complete.filter(F.col("_i") >= cut).agg(F.sqrt(F.avg((F.col("sys_bp") - descended) ** 2))).first()[0]

    if best is None:
        name, error, formula = F.lit(None).cast("string"), F.lit(None).cast("double"), F.lit(None).cast("double")
    elif descent_error is None or line_error <= descent_error:
        name, error = "CrossValidation", line_error
        formula = F.lit(best.b0) + F.lit(best.b_age) * F.col("age") + F.lit(best.b_logbmi) * F.log("bmi")
    else:
        name, error, formula = "Gradient", descent_error, descended
    new = subjects.filter(F.col("ten_year_chd").isNull()).dropDuplicates(["subject_id"]).select(
        "subject_id", F.lit(name).alias("model"), F.lit(error).alias("rmse"), F.when(F.col("bmi") > 0, formula).alias("predicted"))
    out = out or scratch_path(spark, "pressure_predictions")
    write_delimited(new, out)
    return read_delimited(spark, out, new.schema)


def outcome_training(spark: SparkSession, subjects: DataFrame, max_labelled: int, test: float = 0.3) -> tuple[DataFrame, F.Column]:
    """Rows to learn the outcome from, and the imputed, standardized features as an expression for any subjects.

    At most ``max_labelled`` labelled subjects are drawn by a hash of the id;
    ``ceil(n * test)`` of them are held out.  Means and deviations are those of the
    remaining rows.
    """
    drawn = subjects.filter("ten_year_chd IS NOT NULL").orderBy(F.xxhash64("subject_id"), "subject_id").limit(max_labelled)
    drawn = cut_lineage(spark, drawn)
    n = drawn.count()
    kept = cut_lineage(spark, drawn.orderBy(F.xxhash64("subject_id", F.lit("hold-out")), "subject_id").limit(n - ceil(n * test)))
    means = [float(m or 0) for m in kept.agg(*[F.avg(c) for c in RAW_FEATURES]).first()]
    imputed = kept.select(*[F.coalesce(F.col(c).cast("double"), F.lit(m)).alias(c) for c, m in zip(RAW_FEATURES, means)])
    deviations = imputed.agg(*[F.stddev_pop(c) for c in RAW_FEATURES]).first()
    features = F.array(*[(F.coalesce(F.col(c).cast("double"), F.lit(m)) - m) / (d or 1.0)
                         for c, m, d in zip(RAW_FEATURES, means, deviations)])
    return kept.select(F.col("subject_id").alias("id"), F.col("ten_year_chd").alias("label"), features.alias("features")), features


def ensemble_search(spark: SparkSession, root: str, max_labelled: int = 50_000) -> DataFrame:
    """Which four of seventeen classifiers, voting together, predict the ten-year outcome best."""
    return voting.search_ensembles(spark, outcome_training(spark, cohort(spark, root), max_labelled)[0])


def cohort_scores(spark: SparkSession, root: str, max_labelled: int = 50_000) -> DataFrame:
    """Subjects without an outcome yet, as they are, with the best ensemble's ``probability`` and ``predicted`` outcome."""
    subjects = cohort(spark, root)
    training, features = outcome_training(spark, subjects, max_labelled)
    best = voting.search_ensembles(spark, training).filter("rank = 1").first()
    new = subjects.filter("ten_year_chd IS NULL").withColumn("features", features)
    scored = voting.BaseClassifiers(spark, training).probabilities(new).withColumn("probability", voting.soft_vote(best.members))
    return scored.withColumn("predicted", (F.col("probability") > 0.5).cast("int")).drop("features", "probabilities")
