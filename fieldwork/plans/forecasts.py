"""Short-term forecasts of every hourly weather series by its own random forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.operators import forests as FO
from fieldwork.operators import series as SR
from fieldwork.operators import stats as ST
from fieldwork.plans.weather import hourly_table
from fieldwork.session import cut_lineage, store_table

SERIES = ["station_code", "variable"]
FORECAST_HOURS = 5
REVIEW_ROWS = 50
TRAIN_SHARE = 0.7


def series_forests(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(pairs with their part, chosen forest sizes with their errors, the chosen forests' steps)."""
    pairs = SR.next_value_pairs(hourly_table(spark, root))
    split = store_table(spark, ST.ordered_split(pairs, SERIES, ["valid_time"], TRAIN_SHARE))
    # Fitting again costs less than storing what all trees have learnt.
    forests = FO.fit_forests(split.filter("part = 'train'"), SERIES, ["valid_time"], "current", "next")
    chosen = cut_lineage(spark, FO.choose_forests(forests, split.filter("part = 'test'"), SERIES, "current", "next"))
    return split, chosen, FO.chosen_steps(forests, chosen, SERIES)


def series_forest_forecast(spark: SparkSession, root: str, hours: int = FORECAST_HOURS) -> DataFrame:
    """The next ``hours`` readings of every series, each predicted from the one before.

    ``trees`` and ``rmse`` tell the size of the series' forest and its error over
    the latest three tenths of the readings.  Forecasts are rounded to 3 places
    only in the result.  A series of one reading has no forecast.
    """
    split, chosen, steps = series_forests(spark, root)
    latest = split.groupBy(*SERIES).agg(F.max_by("next", "valid_time").alias("value"))
    last_time = hourly_table(spark, root).filter("value IS NOT NULL").groupBy(*SERIES).agg(F.max("valid_time").alias("last_time"))
    forecast = FO.forecast_recursively(steps, latest, SERIES, "value", hours)
    return forecast.join(chosen, SERIES).join(last_time, SERIES).select(
        *SERIES, "trees", "rmse", "hour", (F.col("last_time") + F.make_interval(hours=F.col("hour"))).alias("valid_time"),
        F.round("forecast", 3).alias("forecast"))


def series_forecast_review(spark: SparkSession, root: str, limit: int = REVIEW_ROWS) -> DataFrame:
    """Actual beside predicted values of each series' latest ``limit`` test hours, oldest first.

    ``rmse`` covers all test hours of the series.  A series without test hours is absent.
    """
    split, chosen, steps = series_forests(spark, root)
    latest = SR.last_rows(split.filter("part = 'test'"), SERIES, ["valid_time"], limit, "hour")
    return FO.predict_forests(steps, latest, SERIES, "current").join(chosen, SERIES).select(
        *SERIES, "valid_time", "hour", F.col("next").alias("actual"), F.col("value_best").alias("predicted"), "rmse")
