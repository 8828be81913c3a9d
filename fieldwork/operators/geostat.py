"""Geostatistics per day: empirical semivariogram, spherical model fit and
ordinary kriging onto grid cells.

* Point pairs for the semivariogram are added up block by block in NumPy;
  only sums by distance bin leave a task, so a day is never expanded into
  its pairs.
* The day's largest distance (which decides the kept bins) is found exactly
  without pairing every point: eight extreme points give a lower bound, and
  only points that could still beat it are paired.
* The spherical model is fitted per day in Spark by closed-form least
  squares over candidate ranges (one row per day and candidate).
* Kriging solves one small system per target cell: the exact tile-grouped
  k-NN search (:mod:`fieldwork.operators.local_regression`) hands each tile's
  cells and candidate points to NumPy, which stacks the systems and solves
  them together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.operators.local_regression import knn_reduce

# Lag (bin width) and kriging cell size in degrees.
LAG = 0.099048

# Points of a key that meet others of it at once.
BLOCK_POINTS = 1024


def _d(ax: str, ay: str, bx: str, by: str) -> F.Column:
    return F.sqrt((F.col(ax) - F.col(bx)) ** 2 + (F.col(ay) - F.col(by)) ** 2)


def day_diameter(points: DataFrame, key: str = "obs_date") -> DataFrame:
    """Exact largest pairwise distance per ``key`` (``key, max_d``).

    Lower bound ``L`` from the points extreme in x, y, x+y and x-y; a point
    whose farthest bounding-box corner is nearer than ``L`` cannot be in a
    longer pair, so only the remaining points are paired.
    """
    x, y = F.col("x"), F.col("y")
    dirs = {"xmin": (x, "min"), "xmax": (x, "max"), "ymin": (y, "min"), "ymax": (y, "max"),
            "smin": (x + y, "min"), "smax": (x + y, "max"), "dmin": (x - y, "min"), "dmax": (x - y, "max")}
    aggs = [F.min("x").alias("bx0"), F.max("x").alias("bx1"), F.min("y").alias("by0"), F.max("y").alias("by1")]
    for name, (expr, how) in dirs.items():
        pick = F.min_by if how == "min" else F.max_by
        aggs.append(pick(F.struct(x.alias("x"), y.alias("y")), expr).alias(name))
    ext = points.groupBy(key).agg(*aggs)
    names = list(dirs)
    pairs = ext.select(key, "bx0", "bx1", "by0", "by1",
                       F.explode(F.array(*[F.col(n) for n in names])).alias("a")) \
        .join(ext.select(key, F.explode(F.array(*[F.col(n) for n in names])).alias("b")), key)
    lower = pairs.groupBy(key, "bx0", "bx1", "by0", "by1").agg(
        F.max(F.sqrt((F.col("a.x") - F.col("b.x")) ** 2 + (F.col("a.y") - F.col("b.y")) ** 2)).alias("lb"))
    far = F.sqrt(F.greatest(F.col("x") - F.col("bx0"), F.col("bx1") - F.col("x")) ** 2
                 + F.greatest(F.col("y") - F.col("by0"), F.col("by1") - F.col("y")) ** 2)
    cand = points.join(lower, key).filter(far >= F.col("lb")) \
        .select(key, "pid", "x", "y", "lb")
    a = cand.select(key, F.col("pid").alias("pa"), F.col("x").alias("ax"), F.col("y").alias("ay"), "lb")
    b = cand.select(key, F.col("pid").alias("pb"), F.col("x").alias("bx"), F.col("y").alias("by"))
    best = a.join(b, key).filter(F.col("pa") < F.col("pb")) \
        .groupBy(key).agg(F.max(_d("ax", "ay", "bx", "by")).alias("pair_d"))
    return lower.join(best, key, "left").select(
        key, F.greatest(F.col("lb"), F.coalesce(F.col("pair_d"), F.col("lb"))).alias("max_d"))


def binned_pairs(points: DataFrame, key: str = "obs_date", lag: float = LAG) -> DataFrame:
    """``key, bin, pairs, gamma, h`` over all pairs of points of a key: their number,
    half the mean squared difference and the mean distance, by distance bin.

    A key's points are dealt into blocks of about :data:`BLOCK_POINTS`.  Every two
    blocks meet in a group of their own, where NumPy adds up their pairs, so no pair
    becomes a row and no task holds more than two blocks at once.
    """
    blocks = points.groupBy(key).agg(F.ceil(F.count("*") / BLOCK_POINTS).cast("int").alias("_blocks"))
    dealt = points.join(blocks, key).withColumn("_own", F.pmod(F.xxhash64("pid"), "_blocks").cast("int"))
    first = dealt.select(key, "x", "y", "v", F.col("_own").alias("_a"), F.explode(F.sequence("_own", F.col("_blocks") - 1)).alias("_b"))
    second = dealt.select(key, "x", "y", "v", F.explode(F.sequence(F.lit(0), "_own")).alias("_a"), F.col("_own").alias("_b"))
    # Both sides stem from the same rows; new column identities keep them apart.
    first, second = (side.select(*[F.col(c).alias(c) for c in side.columns]) for side in (first, second))

    def add_up(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if a.empty or b.empty:
            return pd.DataFrame(columns=[key, "bin", "pairs", "diff2", "distance"])
        same = a["_a"].iloc[0] == a["_b"].iloc[0]
        (ax, ay, av), (bx, by, bv) = (side[["x", "y", "v"]].to_numpy(float).T for side in (a, a if same else b))
        sums = np.zeros((3, 0))
        for at in range(0, len(ax), 64):
            some = slice(at, at + 64)
            d = np.sqrt((ax[some, None] - bx) ** 2 + (ay[some, None] - by) ** 2)
            diff2 = (av[some, None] - bv) ** 2
            later = np.arange(len(bx)) > np.arange(at, at + len(d))[:, None] if same else np.ones(d.shape, bool)
            d, diff2 = d[later], diff2[later]
            bins = np.floor(d / lag).astype(np.int64)
            size = max(sums.shape[1], bins.max(initial=-1) + 1)
            sums = np.pad(sums, ((0, 0), (0, size - sums.shape[1]))) + [np.bincount(bins, w, size) for w in (None, diff2, d)]
        bins = np.flatnonzero(sums[0])
        return pd.DataFrame({key: a[key].iloc[0], "bin": bins, "pairs": sums[0, bins].astype(np.int64), "diff2": sums[1, bins], "distance": sums[2, bins]})

    unit = [key, "_a", "_b"]
    kind = points.schema[key].dataType.simpleString()
    partial = first.groupBy(*unit).cogroup(second.groupBy(*unit)).applyInPandas(
        add_up, f"{key} {kind}, bin int, pairs long, diff2 double, distance double")
    return partial.groupBy(key, "bin").agg(F.sum("pairs").alias("pairs"), (F.sum("diff2") / F.sum("pairs") / 2).alias("gamma"),
                                           (F.sum("distance") / F.sum("pairs")).alias("h"))


def semivariogram(points: DataFrame, key: str = "obs_date", lag: float = LAG) -> DataFrame:
    """Empirical semivariogram per key: ``key, bin, pairs, gamma, h, max_d``
    with ``gamma`` half the mean squared difference, ``h`` the mean distance
    and ``max_d`` the key's largest distance.

    ``points`` holds ``key, pid, x, y, v`` with one row per distinct
    location.  Bins whose lower edge exceeds half the key's largest distance
    are left out.
    """
    diam = day_diameter(points, key)
    return binned_pairs(points, key, lag).join(diam, key).filter(F.col("bin") * lag <= F.col("max_d") / 2)


def spherical(h: F.Column, rng: F.Column) -> F.Column:
    """Unit spherical model shape at distance ``h`` for range ``rng``."""
    r = h / rng
    return F.when(h >= rng, F.lit(1.0)).otherwise(1.5 * r - 0.5 * r ** 3)


def fit_spherical(vario: DataFrame, key: str = "obs_date") -> DataFrame:
    """Least-squares spherical fit per key: ``key, nugget, psill, range``.

    Candidate ranges are the key's bin mean distances; for each, nugget and
    partial sill come from the closed-form line fit of gamma on the model
    shape (both clamped at zero); the candidate with the smallest squared
    error wins.  A key with a single bin gets no nugget, the key's largest
    distance as range and the partial sill that passes through its bin.
    """
    single = vario.groupBy(key).agg(F.count("*").alias("bins"), F.first("h").alias("h"),
                                    F.first("gamma").alias("gamma"), F.first("max_d").alias("max_d")) \
        .filter((F.col("bins") == 1) & (F.col("h") > 0) & (F.col("max_d") > 0))
    one = single.select(key, F.lit(0.0).alias("nugget"),
                        (F.col("gamma") / spherical(F.col("h"), F.col("max_d"))).alias("psill"),
                        F.col("max_d").alias("range"))
    cands = vario.select(key, F.col("h").alias("rng")).filter(F.col("rng") > 0)
    j = vario.join(cands, key).withColumn("f", spherical(F.col("h"), F.col("rng")))
    s = j.groupBy(key, "rng").agg(
        F.count("*").alias("n"), F.sum("f").alias("sf"), F.sum("gamma").alias("sg"),
        F.sum(F.col("f") * F.col("f")).alias("sff"), F.sum(F.col("f") * F.col("gamma")).alias("sfg"),
        F.sum(F.col("gamma") * F.col("gamma")).alias("sgg")).filter(F.col("n") >= 2)
    den = F.col("n") * F.col("sff") - F.col("sf") ** 2
    c1 = F.when(den > 0, (F.col("n") * F.col("sfg") - F.col("sf") * F.col("sg")) / den).otherwise(F.lit(0.0))
    s = s.withColumn("c1", F.greatest(c1, F.lit(0.0)))
    s = s.withColumn("c0", F.greatest((F.col("sg") - F.col("c1") * F.col("sf")) / F.col("n"), F.lit(0.0)))
    sse = (F.col("sgg") - 2 * F.col("c0") * F.col("sg") - 2 * F.col("c1") * F.col("sfg")
           + F.col("n") * F.col("c0") ** 2 + 2 * F.col("c0") * F.col("c1") * F.col("sf")
           + F.col("c1") ** 2 * F.col("sff"))
    s = s.withColumn("sse", sse)
    best = s.groupBy(key).agg(F.min_by(F.struct("c0", "c1", "rng"), F.struct("sse", "rng")).alias("b"))
    return best.select(key, F.col("b.c0").alias("nugget"), F.col("b.c1").alias("psill"),
                       F.col("b.rng").alias("range")).unionByName(one)


def _gamma(h: np.ndarray, nugget, psill, rng) -> np.ndarray:
    r = np.minimum(h / rng, 1.0)
    g = nugget + psill * (1.5 * r - 0.5 * r ** 3)
    return np.where(h > 0, g, 0.0)


def _solve_batch(pdf: pd.DataFrame) -> pd.DataFrame:
    """Ordinary kriging for every row: neighbours in ``nx, ny, nv`` arrays."""
    out = np.full(len(pdf), np.nan)
    for i, r in enumerate(pdf.itertuples(index=False)):
        nx, ny, nv = np.asarray(r.nx, float), np.asarray(r.ny, float), np.asarray(r.nv, float)
        m = len(nx)
        if m == 0:
            continue
        if r.psill <= 0 and r.nugget <= 0:
            out[i] = float(np.mean(nv))
            continue
        dij = np.hypot(nx[:, None] - nx[None, :], ny[:, None] - ny[None, :])
        a = np.ones((m + 1, m + 1))
        a[:m, :m] = _gamma(dij, r.nugget, r.psill, r.range)
        a[m, m] = 0.0
        b = np.ones(m + 1)
        b[:m] = _gamma(np.hypot(nx - r.tx, ny - r.ty), r.nugget, r.psill, r.range)
        try:
            w = np.linalg.solve(a, b)
        except np.linalg.LinAlgError:
            w = np.linalg.lstsq(a, b, rcond=None)[0]
        out[i] = float(np.dot(w[:m], nv))
    return pd.DataFrame({"value": out})


def _krige(q: pd.DataFrame, p: pd.DataFrame, idx: np.ndarray, dist: np.ndarray) -> np.ndarray:
    """Kriged value of every query from its neighbours (a k-NN reducer).

    Queries with a full neighbour set are solved together as one stacked
    ``(n, k+1, k+1)`` system; the rest (fewer neighbours, or a singular
    stack) one by one.
    """
    n, m = idx.shape
    out = np.full(n, np.nan)
    px, py, pv = (p[c].to_numpy(float) for c in ("x", "y", "v"))
    nug, psill, rng = (q[c].to_numpy(float) for c in ("nugget", "psill", "range"))
    flat = (psill <= 0) & (nug <= 0)
    full = (idx >= 0).all(axis=1) & ~flat
    if full.any() and m:
        i = idx[full]
        nx, ny, nv = px[i], py[i], pv[i]
        g = (nug[full][:, None, None], psill[full][:, None, None], rng[full][:, None, None])
        a = np.ones((len(i), m + 1, m + 1))
        a[:, :m, :m] = _gamma(np.hypot(nx[:, :, None] - nx[:, None, :], ny[:, :, None] - ny[:, None, :]), *g)
        a[:, m, m] = 0.0
        b = np.ones((len(i), m + 1))
        b[:, :m] = _gamma(dist[full], *(x[:, :, 0] for x in g))
        try:
            w = np.linalg.solve(a, b[..., None])[..., 0]
            out[full] = (w[:, :m] * nv).sum(axis=1)
        except np.linalg.LinAlgError:
            full = np.zeros(n, bool)
    for r in np.flatnonzero(~full):
        sel = idx[r][idx[r] >= 0]
        if len(sel) == 0:
            continue
        if flat[r]:
            out[r] = float(np.mean(pv[sel]))
            continue
        rows = pd.DataFrame({"nx": [px[sel]], "ny": [py[sel]], "nv": [pv[sel]], "tx": [q["x"].iloc[r]],
                             "ty": [q["y"].iloc[r]], "nugget": [nug[r]], "psill": [psill[r]], "range": [rng[r]]})
        out[r] = _solve_batch(rows)["value"].iloc[0]
    return out


def ordinary_kriging(points: DataFrame, targets: DataFrame, model: DataFrame, k: int = 12,
                     key: str = "obs_date", target_keys: Sequence[str] = ("row", "col")) -> DataFrame:
    """Kriged value at every target of every key that has a fitted model.

    ``points``: ``key, pid, x, y, v``; ``targets``: ``key, target_keys, tx,
    ty``; ``model``: ``key, nugget, psill, range``.  Returns ``key,
    target_keys, value``.  The k nearest points come from the tile-grouped
    exact search, which solves each tile's systems in NumPy.
    """
    tk = list(target_keys)
    qs = targets.join(model, key).select(
        key, F.concat_ws(":", *[F.col(c).cast("string") for c in tk]).alias("qid"),
        F.col("tx").alias("x"), F.col("ty").alias("y"), "nugget", "psill", "range")
    est = knn_reduce(points.select(key, "pid", "x", "y", "v"), qs, [key], k, _krige)
    parts = F.split("qid", ":")
    types = dict(targets.dtypes)
    return est.select(key, *[parts[i].cast(types[c]).alias(c) for i, c in enumerate(tk)], "value")


def cell_frame(points: DataFrame, cell: float = LAG) -> tuple[float, float, int, int]:
    """Origin and size ``(x0, y0, nrows, ncols)`` of square ``cell`` cells
    covering the points' bounding box (one small aggregate row)."""
    b = points.agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"),
                   F.max("y").alias("y1")).first()
    if b is None or b.x0 is None:
        return 0.0, 0.0, 0, 0
    ncols = max(1, math.ceil((b.x1 - b.x0) / cell))
    nrows = max(1, math.ceil((b.y1 - b.y0) / cell))
    return float(b.x0), float(b.y0), nrows, ncols


def cells_per_key(keys: DataFrame, frame: tuple[float, float, int, int], key: str = "obs_date",
                  cell: float = LAG) -> DataFrame:
    """Every cell of ``frame`` for every row of ``keys``: ``key, row, col, tx, ty``.
    Row 0 is the north edge."""
    x0, y0, nrows, ncols = frame
    rows = keys.select(key, F.explode(F.sequence(F.lit(0), F.lit(nrows - 1))).alias("row"))
    cells = rows.select(key, "row", F.explode(F.sequence(F.lit(0), F.lit(ncols - 1))).alias("col"))
    return cells.select(key, "row", "col", (F.lit(x0) + (F.col("col") + 0.5) * cell).alias("tx"),
                        (F.lit(y0) + (F.lit(nrows) - F.col("row") - 0.5) * cell).alias("ty"))
