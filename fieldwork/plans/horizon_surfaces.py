"""Forecast-horizon surfaces: each horizon's station aggregates spread over
fine grid cells, converted to metric units, classed and coloured.

For every horizon after the as-of time and every ranged variable, the valid
station aggregate (the maximum for temperature and wind, the total for
precipitation and snow) is interpolated to square cells over the grid's
domain by the same local regression on elevation as the daily surfaces
(k nearest stations, bisquare weights, prediction = intercept).  A cell
without an estimate is 0.  Each cell carries the value in the report units,
the value in metric units, its class from the variable's configured ranges
and the class colour.  Classes and colours are tiny configuration tables,
broadcast into the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.operators import grids as G
from fieldwork.plans.verification import LOCAL_NEIGHBOURS, known_stations, local_regression, with_target_elevation
from fieldwork.plans.weather import DEFAULT_AS_OF, RESAMPLE_CELL, horizon_aggregates, spec_of
from fieldwork.session import cut_lineage
from fieldwork.sources.lookup import class_ranges, lookup_docs, palette

# Statistic of the horizon window drawn for each variable.
SURFACE_STATISTIC = {"temperature": "maximum", "precip": "total", "snow": "total", "wind_speed": "maximum"}

# Variables that cannot be negative: interpolated values below 0 become 0.
NON_NEGATIVE = ("precip", "snow", "wind_speed")

# Report units to metric: (variable, metric unit, formula).
METRIC = (
    ("temperature", "C", lambda v: (v - 32) / 1.8),
    ("precip", "mm", lambda v: v * 25.4),
    ("snow", "cm", lambda v: v * 2.54),
    ("wind_speed", "km/h", lambda v: v * 1.609344),
)


def station_aggregates(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Valid horizon aggregates as points: ``obs_date`` (the horizon step),
    ``variable, pid, x, y, elevation, v``."""
    agg = horizon_aggregates(spark, root, as_of).filter(F.col("is_valid"))
    stat = F.create_map(*[x for k, v in SURFACE_STATISTIC.items() for x in (F.lit(k), F.lit(v))])[F.col("variable")]
    value = (F.when(stat == "total", F.col("total")).when(stat == "maximum", F.col("maximum"))
             .when(stat == "minimum", F.col("minimum")))
    pts = agg.select(F.col("step").alias("obs_date"), "variable", F.col("station_code").alias("pid"),
                     value.alias("v")).filter(F.col("v").isNotNull())
    return pts.join(known_stations(spark, root), "pid").select("obs_date", "variable", "pid", "x", "y",
                                                               "elevation", "v")


def horizon_surfaces(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, cell: float = RESAMPLE_CELL,
                     k: int = LOCAL_NEIGHBOURS) -> DataFrame:
    """Per horizon step and variable, every ``cell``-degree cell of the grid
    domain: value, metric value and unit, class and colour."""
    g = spec_of(spark, root)
    ratio = g.cell / cell
    n_rows, n_cols = int(round(g.nrows * ratio)), int(round(g.ncols * ratio))
    fine = G.GridSpec(g.x0, g.y0, cell, n_rows, n_cols, g.nodata)
    cells = spark.range(n_rows).select(F.col("id").cast("int").alias("row")).crossJoin(
        spark.range(n_cols).select(F.col("id").cast("int").alias("col")))
    cells = cells.select(F.concat_ws(":", "row", "col").alias("qid"), G.cell_x(F.col("col"), fine).alias("x"),
                         G.cell_y(F.col("row"), fine).alias("y"))
    cells = with_target_elevation(spark, root, cells)
    points = cut_lineage(spark, station_aggregates(spark, root, as_of))
    # One small row per (step, variable) with data: the layers to draw.
    layers = points.select("obs_date", "variable").distinct()
    targets = cells.crossJoin(layers).select("obs_date", "variable", "qid", "x", "y", "target_elevation")
    est = local_regression(points, targets, k)
    # Every cell of every layer, 0 where nothing was estimated.
    grid = cells.select("qid").crossJoin(layers)
    value = F.coalesce(F.col("value"), F.lit(0.0))
    value = F.when(F.col("variable").isin(*NON_NEGATIVE) & (value < 0), F.lit(0.0)).otherwise(value)
    layer = grid.join(est, ["obs_date", "variable", "qid"], "left").select(
        F.col("obs_date").alias("step"), "variable", "qid", value.alias("value"))
    unit = F.create_map(*[x for v, u, _ in METRIC for x in (F.lit(v), F.lit(u))])[F.col("variable")]
    metric = None
    for v, _, formula in METRIC:
        metric = (F.when(F.col("variable") == v, formula(F.col("value"))) if metric is None
                  else metric.when(F.col("variable") == v, formula(F.col("value"))))
    layer = layer.withColumn("metric_value", metric).withColumn("metric_unit", unit)
    docs = lookup_docs(spark, root)
    r = class_ranges(docs).select(F.col("variable").alias("_var"), F.col("low").alias("_lo"),
                                  F.col("high").alias("_hi"), F.col("class").alias("_class"),
                                  (F.col("position") == 0).alias("_first"))
    v = F.col("value")
    hit = (F.col("variable") == F.col("_var")) & (
        (v > F.col("_lo")) | (F.col("_first") & (v == F.col("_lo")))) & (v <= F.col("_hi"))
    classed = layer.join(F.broadcast(r), hit, "left").join(
        F.broadcast(palette(docs)), F.col("_class") == F.col("class"), "left")
    rc = F.split("qid", ":")
    return classed.select("step", "variable", rc[0].cast("int").alias("row"), rc[1].cast("int").alias("col"),
                          "value", "metric_value", "metric_unit", F.col("_class").cast("short").alias("class"),
                          "colour")
