"""Household meter jobs: clean readings and model the target meter."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.columns import coerce_number
from fieldwork.operators import stats as ST
from fieldwork.sources.tables import read_table

NUMERIC = ("global_active_power", "global_reactive_power", "voltage", "global_intensity",
           "sub_metering_1", "sub_metering_2", "sub_metering_3")
TARGET = "global_intensity"
PREDICTORS = ("sub_metering_1", "sub_metering_2", "sub_metering_3", "remainder")
# Watt-hours per minute of one kilowatt of active power.
WH_PER_KW_MINUTE = 16.667

# ---------------------------------------------------------------- reference SQL

_PARSED = ", ".join(
    f"TRY_CAST(NULLIF(NULLIF(trim({c}::VARCHAR), '?'), '') AS DOUBLE) AS {c}" for c in NUMERIC)
_MEANS = ", ".join(f"avg({c}) AS m_{c}" for c in NUMERIC)
_FILLED = ", ".join(f"coalesce(p.{c}, m.m_{c}) AS {c}" for c in NUMERIC)
POWER_CLEAN_SQL = f"""
WITH p AS (SELECT meter_id, strptime(reading_date || ' ' || reading_time, '%-d/%-m/%Y %H:%M:%S') AS reading_ts,
                  {_PARSED} FROM power_readings),
m AS (SELECT {_MEANS} FROM p),
f AS (SELECT p.meter_id, p.reading_ts, {_FILLED} FROM p, m)
SELECT *, global_active_power * 16.667 - sub_metering_1 - sub_metering_2 - sub_metering_3 AS remainder FROM f
"""


def clean_readings(spark: SparkSession, root: str) -> DataFrame:
    """Parsed readings; ``?`` and junk are null, then every numeric column is
    mean-imputed over all rows; adds the unmetered remainder."""
    raw = read_table(spark, root, "power_readings").dropDuplicates(["meter_id", "reading_date", "reading_time"])
    ts = F.try_to_timestamp(F.concat_ws(" ", "reading_date", "reading_time"), F.lit("d/M/yyyy HH:mm:ss"))
    parsed = raw.select("meter_id", ts.alias("reading_ts"), *[coerce_number(c).alias(c) for c in NUMERIC])
    means = parsed.agg(*[F.avg(c).alias(f"_m_{c}") for c in NUMERIC])
    filled = parsed.crossJoin(F.broadcast(means)).select(
        "meter_id", "reading_ts", *[F.coalesce(F.col(c), F.col(f"_m_{c}")).alias(c) for c in NUMERIC])
    return filled.withColumn("remainder", F.col("global_active_power") * WH_PER_KW_MINUTE
                             - F.col("sub_metering_1") - F.col("sub_metering_2") - F.col("sub_metering_3"))


def power_clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_readings(spark, root)


def power_ols(spark: SparkSession, root: str) -> DataFrame:
    """OLS of the target meter on the sub-meters and remainder, with metrics.

    The moments are one distributed aggregate; the 5x5 system is solved on
    the driver, and the metrics are a second aggregate over the predictions.
    """
    df = clean_readings(spark, root)
    beta = ST.ols_fit(df, TARGET, PREDICTORS)
    pred = df.withColumn("pred", ST.linear_prediction(beta, PREDICTORS))
    m = ST.regression_metrics(pred, TARGET, "pred").first()
    rows = [("intercept", float(beta[0]))] + [(c, float(b)) for c, b in zip(PREDICTORS, beta[1:])]
    rows += [(k, float(m[k]) if m[k] is not None else None) for k in ("mse", "rmse", "r2", "cost")]
    return spark.createDataFrame(rows, "term string, coefficient double")


def power_minibatch_refine(spark: SparkSession, root: str, chunk: int = 10000, rate: float = 0.001,
                           beta1: float = 0.9, beta2: float = 0.999, eps: float = 1e-8) -> DataFrame:
    """From the OLS fit, one Adam step per ``chunk``-row chunk in time order.

    Spark computes the moments of every chunk (``X'X``, ``X'y``, ``y'y``) in
    one grouped pass; the steps replay over those summaries, so each step's
    gradient and the MSE after it (on its chunk and on all rows) are exact.
    Without readings there are no steps and the result is empty.
    """
    df = clean_readings(spark, root)
    idx = ST.row_index(df, ["reading_ts", "meter_id"], "_i").withColumn("chunk", F.floor(F.col("_i") / chunk))
    p = len(PREDICTORS) + 1
    per = idx.groupBy("chunk").agg(*ST.moment_aggs(TARGET, PREDICTORS)).orderBy("chunk").collect()
    if not per:
        return spark.createDataFrame([], "step long, chunk_rows long, chunk_mse double, total_mse double, mean_chunk_mse double")
    total = {c: sum((r[c] or 0) for r in per) for c in per[0].asDict() if c != "chunk"}
    txx, txy, tyy, tn, _ = ST.moments_to_arrays(total, p)
    theta = ST.solve_normal(txx, txy)
    mse = lambda t, xx, xy, yy, n: float((t @ xx @ t - 2 * t @ xy + yy) / n)
    m = np.zeros(p)
    v = np.zeros(p)
    out = [(0, None, None, mse(theta, txx, txy, tyy, tn))]
    for step, r in enumerate(per, start=1):
        xx, xy, yy, n, _ = ST.moments_to_arrays(r, p)
        grad = 2.0 / n * (xx @ theta - xy)
        m = beta1 * m + (1 - beta1) * grad
        v = beta2 * v + (1 - beta2) * grad ** 2
        mh = m / (1 - beta1 ** step)
        vh = v / (1 - beta2 ** step)
        theta = theta - rate * mh / (np.sqrt(vh) + eps)
        out.append((step, int(n), mse(theta, xx, xy, yy, n), mse(theta, txx, txy, tyy, tn)))
    res = spark.createDataFrame(out, "step long, chunk_rows long, chunk_mse double, total_mse double")
    mean_chunk = float(np.mean([o[2] for o in out[1:]])) if len(out) > 1 else None
    return res.withColumn("mean_chunk_mse", F.lit(mean_chunk))
