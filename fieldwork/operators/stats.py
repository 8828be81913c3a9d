"""Statistics over DataFrames.

Design rule: Spark aggregates sufficient statistics (counts, sums of
products) in one distributed pass with map-side combining; only those small
summaries are turned into coefficients, test statistics or p-values.  Row
data never leaves the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.session import cut_lineage


# ---------------------------------------------------------------- ordering helpers

def row_index(df: DataFrame, order_by: Sequence[str], name: str = "row_index") -> DataFrame:
    """Dense 0-based position of every row in ``order_by`` order (a total order).

    The data is range-partitioned and sorted once; each partition numbers its
    rows, and per-partition row counts (one small row per partition) become
    offsets.  No single-partition window is used.
    """
    spark = df.sparkSession
    sorted_df = df.orderBy(*order_by).withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_mono", F.monotonically_increasing_id())
    sorted_df = sorted_df.persist()
    counts = sorted_df.groupBy("_pid").agg(F.count("*").alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).select("_pid", "_off")
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    out = sorted_df.join(F.broadcast(offsets), "_pid").withColumn(name, (F.col("_off") + local).cast("long"))
    return out.drop("_pid", "_mono", "_off")


def ordered_split(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], frac: float = 0.7,
                  name: str = "part") -> DataFrame:
    """First ``round-half-even(n * frac)`` rows of each key are ``train``, the rest ``test``."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    n = F.count("*").over(Window.partitionBy(*keys))
    return df.withColumn(name, F.when(F.row_number().over(w) <= F.bround(n * frac), "train").otherwise("test"))


def contiguous_folds(df: DataFrame, order_by: Sequence[str], k: int, name: str = "fold") -> DataFrame:
    """``k`` contiguous folds numbered 1..k; the first ``n mod k`` one row larger."""
    idx = row_index(df, order_by, "_i")
    n = idx.agg(F.count("*").alias("_n"))
    j = idx.crossJoin(F.broadcast(n))
    base = F.floor(F.col("_n") / k)
    extra = F.col("_n") % k
    big = extra * (base + 1)
    fold = F.when(F.col("_i") < big, F.floor(F.col("_i") / (base + 1))) \
        .otherwise(extra + F.floor((F.col("_i") - big) / base))
    return j.withColumn(name, (fold + 1).cast("int")).drop("_i", "_n")


def hash_unit(seed: str, col: str) -> F.Column:
    """Deterministic pseudo-random number in [0, 1) from the MD5 of ``seed:value``."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(col).cast("string"))), 1, 8), 16, 10)
    return h.cast("double") / 4294967296.0


# ---------------------------------------------------------------- profile and quantiles

def exact_quantiles(long_df: DataFrame, key: str, value: str, probs: Sequence[float]) -> DataFrame:
    """Quantiles by linear interpolation between order statistics, per key.

    ``long_df`` holds ``(key, value)``; nulls are ignored.  Ranks come from a
    distributed sort (:func:`row_index`), so no group is gathered into one task.
    """
    v = long_df.select(key, value).filter(F.col(value).isNotNull())
    ranked = row_index(v, [key, value], "_g")
    starts = ranked.groupBy(key).agg(F.min("_g").alias("_s"), F.count("*").alias("_n"))
    r = ranked.join(F.broadcast(starts), key).withColumn("_r", F.col("_g") - F.col("_s"))
    outs = []
    for p in probs:
        h = (F.col("_n") - 1) * p
        lo, hi = F.floor(h), F.ceil(h)
        frac = h - lo
        pick = r.filter((F.col("_r") == lo) | (F.col("_r") == hi)).groupBy(key).agg(
            F.max(F.when(F.col("_r") == lo, F.col(value))).alias("_lo"),
            F.max(F.when(F.col("_r") == hi, F.col(value))).alias("_hi"),
            F.first(frac).alias("_f"))
        outs.append(pick.select(key, (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_f"))
                                .alias(f"q{int(round(p * 100))}")))
    res = outs[0]
    for o in outs[1:]:
        res = res.join(o, key, "outer")
    return res


def unpivot(df: DataFrame, cols: Sequence[str], key: str = "column", value: str = "value") -> DataFrame:
    return df.select(F.explode(F.array(*[F.struct(F.lit(c).alias(key), F.col(c).cast("double").alias(value))
                                         for c in cols])).alias("_kv")).select("_kv.*")


def profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, nulls, mean, sample deviation, min, quartiles and max per column."""
    long_df = unpivot(df, cols)
    basic = long_df.groupBy("column").agg(
        F.count("value").alias("count"), F.count_if(F.col("value").isNull()).cast("long").alias("nulls"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_quantiles(long_df, "column", "value", (0.25, 0.5, 0.75))
    return basic.join(q, "column", "left").select("column", "count", "nulls", "mean", "stddev", "min",
                                                  "q25", "q50", "q75", "max")


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width counts over [min, max]; the last bin also holds max; empty bins kept."""
    spark = df.sparkSession
    v = df.select(F.col(col).alias("v")).filter(F.col("v").isNotNull())
    rng = v.agg(F.min("v").alias("mn"), F.max("v").alias("mx"))
    nb = F.when(F.col("mx") > F.col("mn"), F.lit(bins)).otherwise(F.lit(1))
    width = F.when(F.col("mx") > F.col("mn"), (F.col("mx") - F.col("mn")) / bins).otherwise(F.lit(0.0))
    rng = rng.select("mn", "mx", nb.alias("nb"), width.alias("w"))
    b = v.crossJoin(F.broadcast(rng)).withColumn(
        "bin", F.when(F.col("w") > 0, F.least(F.floor((F.col("v") - F.col("mn")) / F.col("w")), F.col("nb") - 1))
        .otherwise(F.lit(0)).cast("int"))
    counts = b.groupBy("bin").agg(F.count("*").alias("rows"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng)) \
        .filter(F.col("bin") < F.col("nb"))
    out = grid.join(counts, "bin", "left")
    return out.select("bin", (F.col("mn") + F.col("bin") * F.col("w")).alias("lo"),
                      F.when(F.col("w") > 0, F.col("mn") + (F.col("bin") + 1) * F.col("w")).otherwise(F.col("mx")).alias("hi"),
                      F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


# ---------------------------------------------------------------- correlation

def correlation_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of distinct columns on pairwise-complete rows."""
    spark = df.sparkSession
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            x, y = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
            aggs += [F.count(x).alias(f"n|{a}|{b}"), F.covar_pop(x, y).alias(f"c|{a}|{b}"),
                     F.var_pop(x).alias(f"va|{a}|{b}"), F.var_pop(y).alias(f"vb|{a}|{b}")]
    row = df.agg(*aggs)
    parts = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            n, c, va, vb = (F.col(f"`{p}|{a}|{b}`") for p in ("n", "c", "va", "vb"))
            r = F.when((va > 0) & (vb > 0), c / F.sqrt(va * vb))
            parts.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), n.alias("n"), r.alias("r")))
            parts.append(F.struct(F.lit(b).alias("a"), F.lit(a).alias("b"), n.alias("n"), r.alias("r")))
    return row.select(F.explode(F.array(*parts)).alias("p")).select("p.*")


# ---------------------------------------------------------------- distributions (no SciPy)

def _betacf(a, b, x, iters=300):
    """Continued fraction for the incomplete beta function (Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, iters + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        de = d * c
        h *= de
        if np.all(np.abs(de - 1.0) < 1e-15):
            break
    return h


def betainc_reg(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1) / (a + b + 2):
        return float(front * _betacf(a, b, np.array([x]))[0] / a)
    return float(1.0 - front * _betacf(b, a, np.array([1.0 - x]))[0] / b)


def t_two_sided_p(t: float | None, dof: float) -> float | None:
    """Two-sided Student t tail probability."""
    if t is None or dof is None or dof <= 0 or (isinstance(t, float) and math.isnan(t)):
        return None
    if math.isinf(t):
        return 0.0
    return betainc_reg(dof / 2.0, 0.5, dof / (dof + t * t))


def gammaincc_reg(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x)."""
    if x <= 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1:
        ap, s, d = a, 1.0 / a, 1.0 / a
        for _ in range(10000):
            ap += 1
            d *= x / ap
            s += d
            if abs(d) < abs(s) * 1e-16:
                break
        return 1.0 - s * math.exp(-x + a * math.log(x) - gln)
    tiny = 1e-300
    b = x + 1 - a
    c, d = 1.0 / tiny, 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        de = d * c
        h *= de
        if abs(de - 1) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - gln) * h


def chi2_upper_p(chi2: float | None, dof: int | None) -> float | None:
    if chi2 is None or dof is None or dof <= 0:
        return None
    return gammaincc_reg(dof / 2.0, chi2 / 2.0)


# ---------------------------------------------------------------- least squares from moments

def moment_aggs(y: str, xs: Sequence[str]) -> list:
    """Aggregates for ``X'X``, ``X'y`` and ``y'y`` with an intercept column."""
    terms = ["1"] + list(xs)
    col = lambda t: F.lit(1.0) if t == "1" else F.col(t).cast("double")
    aggs = [F.count("*").alias("n")]
    for i, a in enumerate(terms):
        for b in terms[i:]:
            aggs.append(F.sum(col(a) * col(b)).alias(f"xx_{i}_{terms.index(b)}"))
        aggs.append(F.sum(col(a) * F.col(y)).alias(f"xy_{i}"))
    aggs.append(F.sum(F.col(y) * F.col(y)).alias("yy"))
    aggs.append(F.sum(F.col(y)).alias("sy"))
    return aggs


def moments_to_arrays(row, p: int):
    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
        xty[i] = row[f"xy_{i}"] or 0.0
    return xtx, xty, float(row["yy"] or 0.0), int(row["n"]), float(row["sy"] or 0.0)


def solve_normal(xtx: np.ndarray, xty: np.ndarray) -> np.ndarray:
    try:
        return np.linalg.solve(xtx, xty)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(xtx, xty, rcond=None)[0]


def ols_fit(df: DataFrame, y: str, xs: Sequence[str]) -> np.ndarray:
    """Least squares with intercept over all rows (rows with a null are dropped).

    Spark sums the (p+1)^2 moments; the driver solves the small system.
    """
    clean = df.select(y, *xs).dropna()
    row = clean.agg(*moment_aggs(y, xs)).first()
    xtx, xty, _, _, _ = moments_to_arrays(row, len(xs) + 1)
    return solve_normal(xtx, xty)


def linear_prediction(beta: Sequence[float], xs: Sequence[str]) -> F.Column:
    expr = F.lit(float(beta[0]))
    for b, x in zip(beta[1:], xs):
        expr = expr + F.lit(float(b)) * F.col(x)
    return expr


def regression_metrics(df: DataFrame, y: str, pred: str, keys: Sequence[str] = ()) -> DataFrame:
    """MSE, RMSE, R^2 = 1 - SSE/SST (null where ``y`` does not vary) and cost SSE/(2n), per key; null without rows."""
    g = df.groupBy(*keys) if keys else df.groupBy()
    m = g.agg(F.count("*").alias("n"), F.sum((F.col(y) - F.col(pred)) ** 2).alias("sse"),
              F.var_pop(y).alias("vy"))
    mse = F.try_divide("sse", "n")
    return m.select(*keys, "n", mse.alias("mse"), F.sqrt(mse).alias("rmse"),
                    (1 - F.try_divide("sse", F.col("vy") * F.col("n"))).alias("r2"), (mse / 2).alias("cost"))


def simple_ols_by_key(df: DataFrame, keys: Sequence[str], y: str, x: str) -> DataFrame:
    """Per-key line ``y = b0 + b1 x`` from the regression aggregates."""
    return df.groupBy(*keys).agg(F.regr_intercept(y, x).alias("b0"), F.regr_slope(y, x).alias("b1"),
                                 F.count("*").alias("n"))


# ---------------------------------------------------------------- classification metrics

def roc_auc(df: DataFrame, label: str, score: str, keys: Sequence[str] = ()) -> DataFrame:
    """Area under the ROC curve: P(score of a positive > score of a negative),
    ties counting one half.  Rows are first collapsed to distinct scores.

    The negatives below a score are counted in two levels, within ranges of
    scores and over whole ranges, so no task holds all scores of a key."""
    per = df.filter(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(*keys, score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).alias("neg"))
    ranged = cut_lineage(df.sparkSession, per.repartitionByRange(*keys, score).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy(*keys, "_range").agg(F.sum("neg").alias("_neg")).select(
        *keys, "_range", F.coalesce(F.sum("_neg").over(earlier), F.lit(0)).alias("_before"))
    w = Window.partitionBy(*keys, "_range").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    per = ranged.withColumn("_within", F.coalesce(F.sum("neg").over(w), F.lit(0))).join(ranges, [*keys, "_range"]) \
        .withColumn("neg_below", F.col("_before") + F.col("_within"))
    g = per.groupBy(*keys) if keys else per.groupBy()
    tot = g.agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("u"))
    return tot.select(*keys, F.col("positives").cast("long"), F.col("negatives").cast("long"),
                      F.try_divide("u", F.col("positives") * F.col("negatives")).alias("auc"))


def classification_report(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Per-class support, precision, recall and F1; macro and weighted means; accuracy."""
    spark = df.sparkSession
    cm = df.groupBy(label, pred).count()
    classes = (df.select(F.col(label).alias("c")).union(df.select(F.col(pred).alias("c")))
               .filter(F.col("c").isNotNull()).distinct())
    per = classes.join(cm, F.col("c") == F.col(label), "left").groupBy("c").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("support"),
        F.coalesce(F.sum(F.when(F.col(pred) == F.col("c"), F.col("count"))), F.lit(0)).alias("tp"))
    predicted = cm.groupBy(F.col(pred).alias("c")).agg(F.sum("count").alias("pp"))
    per = per.join(predicted, "c", "left")
    precision = F.when(F.col("pp") > 0, F.col("tp") / F.col("pp"))
    recall = F.when(F.col("support") > 0, F.col("tp") / F.col("support"))
    per = per.select(F.col("c").cast("string").alias("class"), F.col("support").cast("long"),
                     precision.alias("precision"), recall.alias("recall"))
    f1 = F.when((F.col("precision") + F.col("recall")) > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    per = per.withColumn("f1", f1)
    n = F.sum("support")
    macro = per.agg(F.lit("macro").alias("class"), n.cast("long").alias("support"),
                    F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
                    F.avg("f1").alias("f1"))
    weighted = per.agg(F.lit("weighted").alias("class"), n.cast("long").alias("support"),
                       (F.sum(F.col("precision") * F.col("support")) / n).alias("precision"),
                       (F.sum(F.col("recall") * F.col("support")) / n).alias("recall"),
                       (F.sum(F.col("f1") * F.col("support")) / n).alias("f1"))
    acc = df.agg(F.lit("accuracy").alias("class"), F.count("*").cast("long").alias("support"),
                 F.lit(None).cast("double").alias("precision"), F.lit(None).cast("double").alias("recall"),
                 (F.sum(F.when(F.col(label) == F.col(pred), 1).otherwise(0)) / F.count("*")).alias("f1"))
    return per.unionByName(macro).unionByName(weighted).unionByName(acc)
