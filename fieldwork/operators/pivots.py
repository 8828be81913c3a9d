"""Exact nearest neighbours among rows with many numeric columns.

Square tiles prune little beyond two or three dimensions.  Here every row joins
the nearest of a bounded set of pivots.  The rows around it give each row an upper
bound for its k-th distance.  Only groups within that bound can hold a nearer row:
a group lies within its radius (triangle inequality), and on its own pivot's side of
the plane halfway to any other pivot, which cuts off most groups.  Groups and the rows that ask them are cut into
parts of bounded size; NumPy ranks one part against another, and only the k best
of each leave the task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.operators.local_regression import nearest_columns
from fieldwork.session import cut_lineage

#: Rows that a part of a group holds, rows that ask it at once, and the most pivots that are broadcast.
PART_ROWS, ASKING_ROWS, MAX_PIVOTS = 2048, 8192, 4096


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    total = np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T):
        total += (x[:, None] - y[None, :]) ** 2
    return np.sqrt(total)


def least_distances(x: np.ndarray, pivots: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each row of ``x`` and each pivot, a lower bound of the distance to the rows that join the pivot."""
    away, apart = _distances(x, pivots), _distances(pivots, pivots)
    own = away.argmin(axis=1)
    between = apart[own]
    beyond = (away ** 2 - away[np.arange(len(x)), own][:, None] ** 2) / (2 * np.where(between > 0, between, 1))
    # Next to a pivot very close to the own one, the plane's place is lost in rounding.
    return np.maximum(away - radius, np.where(between > 1e-4 * away, beyond, -np.inf))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), float).reshape(len(column), -1)


def nearest_rows(spark: SparkSession, rows: DataFrame, id_column: str, columns: Sequence[str], k: int) -> DataFrame:
    """(id, neighbor, rank, distance): the ``k`` nearest rows of every row, itself included.

    Ids are unique and no column is null.  Of equally near rows, those with the smaller id come first.
    """
    kind = rows.schema[id_column].dataType.simpleString()
    rows = cut_lineage(spark, rows.select(F.col(id_column).alias("id"), F.array(*[F.col(c).cast("double") for c in columns]).alias("x")))
    wanted = min(MAX_PIVOTS, rows.count() // PART_ROWS + 1)
    pivots = np.array([r.x for r in rows.orderBy(F.xxhash64("id"), "id").limit(wanted).collect()]).reshape(-1, len(columns))

    @F.pandas_udf("struct<group int, away double>")
    def nearest_pivot(x: pd.Series) -> pd.DataFrame:
        away = _distances(_matrix(x), pivots)
        return pd.DataFrame({"group": away.argmin(axis=1).astype(np.int32), "away": away.min(axis=1)})

    grouped = cut_lineage(spark, rows.withColumn("_p", nearest_pivot("x")).select("id", "x", "_p.*"))
    groups = grouped.groupBy("group").agg(F.max("away").alias("radius"), F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    radius = np.full(len(pivots), -np.inf)
    for r in groups.collect():  # one row per pivot
        radius[r.group] = r.radius
    points = grouped.join(F.broadcast(groups), "group").select("id", "x", "group", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"))

    def bounded(part: pd.DataFrame) -> pd.DataFrame:
        x = _matrix(part["x"])
        bound = np.partition(_distances(x, x), k - 1, axis=1)[:, k - 1] if len(x) >= k else np.inf
        return part[["id", "x"]].assign(bound=bound)

    @F.pandas_udf("array<int>")
    def within_reach(x: pd.Series, bound: pd.Series) -> pd.Series:
        gap = least_distances(_matrix(x), pivots, radius)
        return pd.Series([np.flatnonzero(g <= b * (1 + 1e-9) + 1e-9).astype(np.int32) for g, b in zip(gap, bound)])

    asking = cut_lineage(spark, points.groupBy("group", "part").applyInPandas(bounded, f"id {kind}, x array<double>, bound double")
                         .select("id", "x", F.explode(within_reach("x", "bound")).alias("group")))
    turns = groups.join(asking.groupBy("group").agg(F.ceil(F.count("*") / ASKING_ROWS).cast("int").alias("turns")), "group").drop("radius")
    asked = points.join(F.broadcast(turns), "group").withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)))
    asking = asking.join(F.broadcast(turns), "group").withColumn("turn", F.pmod(F.xxhash64("id"), "turns").cast("int")) \
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def best(queries: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("id", kind="stable")
        ids, x, found = part["id"].to_numpy(), _matrix(part["x"]), []
        for at in range(0, len(queries) if len(part) else 0, 1024):
            some = queries.iloc[at:at + 1024]
            near, distance = nearest_columns(_distances(_matrix(some["x"]), x), k)
            found.append(pd.DataFrame({"id": np.repeat(some["id"].to_numpy(), near.shape[1]), "neighbor": ids[near.ravel()],
                                       "distance": distance.ravel()}))
        return pd.concat(found) if found else pd.DataFrame({"id": [], "neighbor": [], "distance": []})

    unit = ["group", "part", "turn"]
    # Both sides stem from the same rows; new column identities keep them apart.
    asking, asked = (side.select(*[F.col(c).alias(c) for c in ("id", "x", *unit)]) for side in (asking, asked))
    partial = asking.groupBy(*unit).cogroup(asked.groupBy(*unit)).applyInPandas(best, f"id {kind}, neighbor {kind}, distance double")
    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance", "neighbor"))
    return partial.withColumn("rank", rank).filter(F.col("rank") <= k).select(F.col("id").alias(id_column), "neighbor", "rank", "distance")
