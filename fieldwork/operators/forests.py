"""Random forests of one number on another, one forest per key, for all keys at once.

A regression tree on one feature that splits until nothing is left to split has a
leaf for every distinct value it has seen, whatever the order of its splits; the
borders lie halfway between neighbouring values.  So no tree is grown step by
step: its leaves are group means in order of the feature.

A forest is the mean of its trees, a step function again.  Every border of every
tree adds its jump, and a running sum over the borders gives the forest's value
from there on.  Forests of 10, 20, ... trees share their trees, so one pass serves
all sizes.

A tree learns from a sample drawn with replacement: each row counts as often as a
Poisson number with mean 1, drawn by a hash of the row and the tree.  Rows are
shuffled once, as they are; what the trees make of them is worked out key by key
and never stored, so disk use does not grow with the number of trees.  A key's rows
meet in one task, which suits series: ten years of hours are 88,000 rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Forest sizes to choose from.
SIZES = tuple(range(10, 101, 10))


#: Chances of drawing 0, at most 1, at most 2, ...
_SHARES = [math.exp(-1) / math.factorial(k) for k in range(18)]
_AT_MOST = [sum(_SHARES[:k + 1]) for k in range(17)]


def poisson_weight(*row: Column | str, seed: int = 0) -> Column:
    """A repeatable Poisson number with mean 1 from a row's values."""
    unit = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *row), 11) / float(1 << 53)
    return reduce(Column.__add__, ((unit >= share).cast("int") for share in _AT_MOST))


def _value(size: int) -> str:
    return f"value_{size}"


def fit_forests(train: DataFrame, keys: Sequence[str], row_id: Sequence[str], x: str, y: str, sizes: Sequence[int] = SIZES,
                seed: int = 0) -> DataFrame:
    """(keys, x, y, draw): the rows that each key's trees learn from, each with the hash that its draws start from.

    ``row_id`` tells the rows of a key apart.  Trees whose sample came out empty
    have no say; a forest of such trees answers null.  Rows without ``x`` or ``y``
    are passed over.
    """
    keys = list(keys)
    usable = train.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    # Few rows make much work, so they are dealt to all cores.
    parts = max(train.sparkSession.sparkContext.defaultParallelism, int(train.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    draw = F.xxhash64(F.lit(seed), *keys, F.struct(*row_id))
    return usable.select(*keys, F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"),
                         draw.alias("draw", metadata={"sizes": list(sizes)})).repartition(parts, *keys)


def _sizes(forests: DataFrame) -> list[int]:
    return forests.schema["draw"].metadata["sizes"]


def _weights(draw: np.ndarray, trees: np.ndarray) -> np.ndarray:
    """:func:`poisson_weight` of every row (down) for every tree (across).

    The hash of several columns is a chain, so the tree, its last column, is added here.
    """
    one, two, three, five = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5))
    h = (draw.view(np.uint64)[:, None] + five + np.uint64(4)) ^ (trees.astype(np.uint64) * one)
    h = (h << np.uint64(23) | h >> np.uint64(41)) * two + three
    h = (h ^ h >> np.uint64(33)) * two
    h = (h ^ h >> np.uint64(29)) * three
    return np.searchsorted(_AT_MOST, ((h ^ h >> np.uint64(32)) >> np.uint64(11)) / float(1 << 53), side="right").astype(float)


def _step_functions(rows: pd.DataFrame, sizes: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """(borders, values by size and border): what one key's forests answer above each border, up to the next one.

    The first border is minus infinity.
    """
    rows = rows.sort_values(["x", "y", "draw"])  # sums do not depend on the order of arrival
    x, y, draw = (rows[c].to_numpy() for c in ("x", "y", "draw"))
    starts = np.flatnonzero(np.append(True, x[1:] != x[:-1]))
    parts = []
    for at in range(0, max(sizes), 25):  # a few trees at a time, for memory's sake
        weight = _weights(draw, np.arange(at, min(at + 25, max(sizes))) + 1)
        count, total = (np.add.reduceat(w, starts, axis=0).T for w in (weight, weight * y[:, None]))
        tree, leaf = np.nonzero(count)
        parts.append((tree + at, x[starts][leaf], total[tree, leaf] / count[tree, leaf]))
    tree, seen, mean = (np.concatenate(c) for c in zip(*parts))
    if not len(tree):
        return np.array([-np.inf]), np.full((len(sizes), 1), np.nan)
    first = np.diff(tree, prepend=-1) != 0
    borders, place = np.unique(np.where(first, -np.inf, (np.roll(seen, 1) + seen) / 2), return_inverse=True)
    jump = mean - np.where(first, 0, np.roll(mean, 1))
    values = np.full((len(sizes), len(borders)), np.nan)
    for i, size in enumerate(sizes):
        inside = tree < size
        if inside.any():
            values[i] = np.cumsum(np.bincount(place[inside], jump[inside], len(borders))) / (first & inside).sum()
    # Sums of jumps may leave the range of ``y`` by a rounding error.
    return borders, np.clip(values, y.min(), y.max())


def _answers(borders: np.ndarray, values: np.ndarray, x: np.ndarray) -> np.ndarray:
    """A value on a border belongs below it."""
    return values[..., np.searchsorted(borders, x, side="left") - 1]


def _fields(table: DataFrame, keys: Sequence[str], *more: tuple[str, str]) -> T.StructType:
    return reduce(lambda schema, field: schema.add(*field), more, T.StructType([table.schema[k] for k in keys]))


def predict_forests(forests: DataFrame, points: DataFrame, keys: Sequence[str], x: str) -> DataFrame:
    """``points`` with the answers ``value_*`` of their key's forests; points of keys without a forest are left out.

    ``forests`` come from :func:`fit_forests` or, as steps, from :func:`chosen_steps`.
    Each distinct value of a key is looked up once.
    """
    keys = list(keys)
    steps = "border" in forests.columns
    sizes = None if steps else _sizes(forests)
    names = [c for c in forests.columns if c not in (*keys, "border")] if steps else [_value(s) for s in sizes]

    def look_up(known: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if known.empty or asked.empty:
            return pd.DataFrame(columns=[*keys, x, *names])
        if steps:
            known = known.sort_values("border")
            borders, values = known["border"].to_numpy(), known[names].to_numpy(float).T
        else:
            borders, values = _step_functions(known, sizes)
        found = pd.DataFrame(_answers(borders, values, asked[x].to_numpy(float)).T, columns=names, index=asked.index)
        return pd.concat([asked, found], axis=1)

    asked = points.select(*(F.col(c).alias(c) for c in (*keys, x))).filter(F.col(x).isNotNull()).distinct()
    answered = forests.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        look_up, _fields(points, [*keys, x], *((name, "double") for name in names)))
    return points.join(answered.select(*keys, x, *(F.nanvl(name, F.lit(None).cast("double")).alias(name) for name in names)), [*keys, x])


def choose_forests(forests: DataFrame, test: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """(keys, trees, rmse): the size with the smallest error over the key's test rows, the smaller one of equals.

    A key without test rows keeps its largest forest, with a null error.
    """
    keys, sizes = list(keys), _sizes(forests)

    def choose(known: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if known.empty:
            return pd.DataFrame(columns=[*keys, "trees", "rmse"])
        trees, rmse = max(sizes), None
        if len(rows):
            rows = rows.sort_values(["_x", "_y"])
            answers = _answers(*_step_functions(known, sizes), rows["_x"].to_numpy(float))
            errors = np.sqrt(((answers - rows["_y"].to_numpy(float)) ** 2).mean(axis=1))
            if not np.isnan(errors).all():
                rmse = np.nanmin(errors)
                trees = min(s for s, e in zip(sizes, errors) if e == rmse)
        return known[keys].head(1).assign(trees=trees, rmse=rmse)

    judged = test.select(*(F.col(k).alias(k) for k in keys), F.col(x).alias("_x"), F.col(y).alias("_y")).dropna(subset=["_x", "_y"])
    return forests.groupBy(*keys).cogroup(judged.groupBy(*keys)).applyInPandas(
        choose, _fields(forests, keys, ("trees", "integer"), ("rmse", "double")))


def chosen_steps(forests: DataFrame, chosen: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys, border, value_best): the step function of each key's chosen forest."""
    keys = list(keys)

    def steps(known: pd.DataFrame, choice: pd.DataFrame) -> pd.DataFrame:
        if known.empty or choice.empty:
            return pd.DataFrame(columns=[*keys, "border", "value_best"])
        borders, values = _step_functions(known, [int(choice["trees"].iloc[0])])
        return pd.DataFrame({**{k: known[k].iloc[0] for k in keys}, "border": borders, "value_best": values[0]})

    choice = chosen.select(*(F.col(c).alias(c) for c in (*keys, "trees")))
    return forests.groupBy(*keys).cogroup(choice.groupBy(*keys)).applyInPandas(
        steps, _fields(forests, keys, ("border", "double"), ("value_best", "double")))


def forecast_recursively(steps: DataFrame, latest: DataFrame, keys: Sequence[str], value: str, hours: int) -> DataFrame:
    """(keys, hour, forecast): each forecast is the forest's answer to the one before, from ``latest`` on."""
    keys = list(keys)

    def follow(known: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        if known.empty or start.empty:
            return pd.DataFrame(columns=[*keys, "hour", "forecast"])
        known = known.sort_values("border")
        borders, values = known["border"].to_numpy(), known["value_best"].to_numpy()
        out = [float(start["_value"].iloc[0])]
        for _ in range(hours):
            out.append(float(_answers(borders, values, out[-1])))
        return pd.DataFrame({**{k: start[k].iloc[0] for k in keys}, "hour": range(1, hours + 1), "forecast": out[1:]})

    start = latest.select(*(F.col(k).alias(k) for k in keys), F.col(value).alias("_value")).dropna(subset=["_value"])
    return steps.groupBy(*keys).cogroup(start.groupBy(*keys)).applyInPandas(
        follow, _fields(steps, keys, ("hour", "integer"), ("forecast", "double")))
