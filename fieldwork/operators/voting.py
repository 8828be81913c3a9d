"""Soft-voting ensembles of standard classifiers for a yes/no outcome.

Seventeen base classifiers are fitted once per fold, and every ensemble reuses
their out-of-fold probabilities: 2,380 ensembles cost no more fits than one.
Rows to learn from are bounded by a parameter of the caller, so a fold of them
fits in one task; rows to score are not bounded and stay distributed.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, NaiveBayes, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.operators.local_regression import CELLS_PER_STEP, nearest_columns
from fieldwork.session import cut_lineage

#: Forests that are fitted; those of 10 to 70 trees are put together from them.
TREES = (10, 20, 40)
NEIGHBOURS = 8
MEMBERS = ("logistic", "bayes", *(f"forest_{n}" for n in range(10, sum(TREES) + 1, 10)),
           *(f"neighbours_{k + 1}" for k in range(NEIGHBOURS)))


class BaseClassifiers:
    """All of :data:`MEMBERS`, fitted on ``rows(id, label, features)``, features being an array of numbers.

    Of equally near neighbours, those with the smaller id vote.
    """

    def __init__(self, spark: SparkSession, rows: DataFrame):
        known = rows.select("id", "label", "features").toPandas().sort_values("id", kind="stable")
        self.points = spark.sparkContext.broadcast((np.array(known["features"].tolist(), float), known["label"].to_numpy(float)))
        training = rows.select(F.col("label").cast("double").alias("label"), array_to_vector("features").alias("vector"))
        columns = {"featuresCol": "vector", "predictionCol": "", "rawPredictionCol": ""}
        kinds = [LogisticRegression(regParam=1 / len(known), standardization=False, **columns), NaiveBayes(modelType="gaussian", **columns),
                 *(RandomForestClassifier(numTrees=n, maxDepth=8, seed=n, **columns) for n in TREES)]
        self.fitted = [kind.setProbabilityCol(f"_p{i}").fit(training) for i, kind in enumerate(kinds)]

    def probabilities(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``probabilities`` of label 1, in the order of :data:`MEMBERS`."""
        points = self.points

        @F.pandas_udf("array<double>")
        def votes(features: pd.Series) -> pd.Series:
            known, labels = points.value
            asked, out = np.array(features.tolist(), float).reshape(len(features), -1), []
            for part in np.array_split(asked, len(asked) * known.size // CELLS_PER_STEP + 1) if len(asked) else ():
                distance = np.sqrt(((part[:, None, :] - known[None, :, :]) ** 2).sum(axis=2))
                near, _ = nearest_columns(distance, NEIGHBOURS)
                ones = np.cumsum(labels[near], axis=1) / np.arange(1, near.shape[1] + 1)
                out += list(np.pad(ones, ((0, 0), (0, NEIGHBOURS - near.shape[1])), mode="edge"))
            return pd.Series(out)

        scored = rows.withColumn("vector", array_to_vector("features"))
        for model in self.fitted:
            scored = model.transform(scored)
        one = [vector_to_array(f"_p{i}")[1] for i in range(len(self.fitted))]
        forests = []
        for n in range(1, 8):  # the binary digits of n say which forests make up one of 10 n trees
            parts = [(1 << i) / n * p for i, p in enumerate(one[2:]) if n >> i & 1]
            forests.append(reduce(lambda a, b: a + b, parts))
        return scored.select(*rows.columns, F.concat(F.array(*one[:2], *forests), votes("features")).alias("probabilities"))


def stratified_folds(rows: DataFrame, folds: int, repeats: int) -> DataFrame:
    """``rows(id, label)`` once per repeat, dealt evenly into folds within each label by a hash of the id."""
    repeated = rows.withColumn("repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
    order = Window.partitionBy("repeat", "label").orderBy(F.xxhash64("id", "repeat"), "id")
    return repeated.withColumn("fold", F.row_number().over(order) % folds + 1)


def ensemble_aucs(probabilities: np.ndarray, label: np.ndarray, ensembles: Sequence[Sequence[int]]) -> np.ndarray:
    """Area under the ROC curve of each ensemble's mean probability; ties count one half."""
    ones = int(label.sum())
    if not 0 < ones < len(label):
        return np.full(len(ensembles), np.nan)
    out = []
    for members in ensembles:
        score = probabilities[:, members].mean(axis=1).round(12)
        _, place, count = np.unique(score, return_inverse=True, return_counts=True)
        rank = np.cumsum(count) - (count - 1) / 2
        out.append((rank[place][label == 1].sum() - ones * (ones + 1) / 2) / (ones * (len(label) - ones)))
    return np.array(out)


def search_ensembles(spark: SparkSession, rows: DataFrame, size: int = 4, folds: int = 5, repeats: int = 3) -> DataFrame:
    """(rank, ensemble, members, mean_auc, sd_auc) of all ensembles of ``size`` base classifiers, best first.

    ``rows`` has ``id, label, features`` and is small enough to learn from.  Of
    equally good ensembles the last one wins.
    """
    ensembles = list(combinations(range(len(MEMBERS)), size))
    dealt = cut_lineage(spark, stratified_folds(rows, folds, repeats))
    scarce = dealt.filter("repeat = 1").groupBy("label").count().collect()
    if len(scarce) < 2 or min(r["count"] for r in scarce) < folds:
        raise ValueError(f"needs at least {folds} rows of each outcome")

    def out_of_fold(split: tuple[int, int]) -> DataFrame:
        part = dealt.filter(F.col("repeat") == split[0])
        models = BaseClassifiers(spark, part.filter(F.col("fold") != split[1]))
        return models.probabilities(part.filter(F.col("fold") == split[1]))

    with ThreadPoolExecutor(8) as pool:  # small fits leave most of a cluster idle one by one
        scored = reduce(DataFrame.unionByName, pool.map(out_of_fold, [(r, f) for r in range(1, repeats + 1) for f in range(1, folds + 1)]))

    def judge(fold: pd.DataFrame) -> pd.DataFrame:
        auc = ensemble_aucs(np.array(fold["probabilities"].tolist()), fold["label"].to_numpy(), ensembles)
        return pd.DataFrame({"ensemble": np.arange(1, len(ensembles) + 1), "auc": auc})

    names = spark.createDataFrame([(i, [MEMBERS[m] for m in e]) for i, e in enumerate(ensembles, 1)], "ensemble int, members array<string>")
    means = scored.select("repeat", "fold", "label", "probabilities").groupBy("repeat", "fold").applyInPandas(judge, "ensemble int, auc double") \
        .groupBy("ensemble").agg(F.avg("auc").alias("mean_auc"), F.stddev_pop("auc").alias("sd_auc"))
    best_first = Window.orderBy(F.round("mean_auc", 12).desc(), F.col("ensemble").desc())  # one row per ensemble
    return names.join(means, "ensemble").select(F.row_number().over(best_first).alias("rank"), "ensemble", "members", "mean_auc", "sd_auc")


def soft_vote(members: Sequence[str]) -> F.Column:
    """Mean of the members' entries in ``probabilities``."""
    return reduce(lambda a, b: a + b, [F.col("probabilities")[MEMBERS.index(m)] for m in members]) / len(members)
