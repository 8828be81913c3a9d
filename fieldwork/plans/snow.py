"""Daily snowfall jobs: station snow in inches, the days worth interpolating,
the empirical semivariogram, ordinary kriging onto cells, sampling the
kriged surface at stations and a repeatable reload of chosen dates."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.columns import mm_to_inch, parse_compact_date
from fieldwork.operators import geostat as GS
from fieldwork.session import cut_lineage, scratch_path
from fieldwork.sources.tables import read_table, replace_dates

UNKNOWN_ELEVATION = -999.9

# Kriging: neighbours per target.
KRIGING_NEIGHBOURS = 12

# ---------------------------------------------------------------- reference SQL

SNOW_CTE = """
WITH snow AS (
  SELECT DISTINCT * FROM daily_readings WHERE element = 'SNOW' AND value >= 0
), located AS (
  SELECT s.station, strptime(s.obs_date, '%Y%m%d')::DATE AS obs_date, st.lat, st.lon,
         CASE WHEN st.elevation = -999.9 THEN NULL ELSE st.elevation END AS elevation,
         s.value * 0.0394 AS snow_in
  FROM snow s JOIN stations st USING (station)
), per_station AS (
  SELECT DISTINCT station, obs_date, lat, lon, elevation, snow_in FROM located
)
"""

STATION_DAILY_SNOW_SQL = SNOW_CTE + "SELECT * FROM per_station"

SNOW_DAYS_WITH_VARIATION_SQL = SNOW_CTE + """
SELECT obs_date, count(DISTINCT station) AS stations, min(snow_in) AS min_in, max(snow_in) AS max_in,
       min(snow_in) < max(snow_in) AS varies
FROM per_station GROUP BY obs_date
"""

SNOW_SEMIVARIOGRAM_SQL = SNOW_CTE + """
, loc AS (SELECT obs_date, lon, lat, avg(snow_in) AS v FROM per_station GROUP BY ALL)
, pairs AS (
  SELECT a.obs_date, sqrt((a.lon - b.lon) ^ 2 + (a.lat - b.lat) ^ 2) AS d, (a.v - b.v) ^ 2 AS diff2
  FROM loc a JOIN loc b ON a.obs_date = b.obs_date AND (a.lon, a.lat) < (b.lon, b.lat)
), maxd AS (SELECT obs_date, max(d) AS max_d FROM pairs GROUP BY obs_date)
SELECT p.obs_date, CAST(floor(d / 0.099048) AS INTEGER) AS bin, count(*) AS pairs, avg(diff2) / 2 AS gamma
FROM pairs p JOIN maxd m USING (obs_date)
WHERE floor(d / 0.099048) * 0.099048 <= m.max_d / 2
GROUP BY ALL
"""


# ---------------------------------------------------------------- building blocks

def snow_rows(spark: SparkSession, root: str) -> DataFrame:
    """Located daily snow: one row per distinct (station, date, value)."""
    readings = read_table(spark, root, "daily_readings").filter(
        (F.col("element") == "SNOW") & (F.col("value") >= 0))
    distinct = readings.select("station", "obs_date", "value").distinct()
    st = read_table(spark, root, "stations").select(
        "station", "lat", "lon",
        F.when(F.col("elevation") == UNKNOWN_ELEVATION, None).otherwise(F.col("elevation")).alias("elevation"))
    return distinct.join(st, "station").select(
        "station", parse_compact_date("obs_date").alias("obs_date"), "lat", "lon", "elevation",
        mm_to_inch("value").alias("snow_in")).distinct()


def snow_locations(snow: DataFrame) -> DataFrame:
    """Per day, one point per distinct location with the mean snowfall there:
    ``obs_date, pid, x, y, v``."""
    loc = snow.groupBy("obs_date", "lon", "lat").agg(F.avg("snow_in").alias("v"))
    return loc.select("obs_date", F.format_string("%.9f,%.9f", "lon", "lat").alias("pid"),
                      F.col("lon").alias("x"), F.col("lat").alias("y"), "v")


def day_status(snow: DataFrame, model: DataFrame) -> DataFrame:
    """Per day: ``constant`` (no variation), ``no_model`` (too few distinct
    distances to fit) or ``kriged``."""
    days = snow.groupBy("obs_date").agg((F.min("snow_in") < F.max("snow_in")).alias("varies"))
    j = days.join(model.select("obs_date", F.lit(True).alias("fitted")), "obs_date", "left")
    return j.select("obs_date", F.when(~F.col("varies"), "constant")
                    .when(F.col("fitted").isNull(), "no_model").otherwise("kriged").alias("status"))


def station_cells(spark: SparkSession, root: str, frame: tuple[float, float, int, int]) -> DataFrame:
    """``station, row, col``: the cell of ``frame`` that holds each station."""
    x0, y0, nrows, ncols = frame
    row = (F.lit(nrows - 1) - F.floor((F.col("lat") - y0) / GS.LAG)).cast("int")
    col = F.floor((F.col("lon") - x0) / GS.LAG).cast("int")
    return read_table(spark, root, "stations").select("station", row.alias("row"), col.alias("col")) \
        .filter(F.col("row").between(0, nrows - 1) & F.col("col").between(0, ncols - 1))


def kriged_surface(spark: SparkSession, root: str, k: int = KRIGING_NEIGHBOURS, only_stations: bool = False):
    """``(surface, status, frame)``: kriged cells of varying, fitted days, the
    status of every day, and the cell frame ``(x0, y0, nrows, ncols)``.
    ``only_stations`` leaves out cells without a station."""
    snow = cut_lineage(spark, snow_rows(spark, root))
    pts = cut_lineage(spark, snow_locations(snow))
    model = cut_lineage(spark, GS.fit_spherical(GS.semivariogram(pts)))
    status = day_status(snow, model)
    good = status.filter(F.col("status") == "kriged").join(model, "obs_date")
    frame = GS.cell_frame(pts)
    targets = GS.cells_per_key(good.select("obs_date"), frame)
    if only_stations:
        targets = targets.join(station_cells(spark, root, frame).select("row", "col").distinct(), ["row", "col"], "left_semi")
    surface = GS.ordinary_kriging(pts.join(good.select("obs_date"), "obs_date", "left_semi"), targets,
                                  good.select("obs_date", "nugget", "psill", "range"), k)
    return surface, status, frame


# ---------------------------------------------------------------- queries

def station_daily_snow(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily snowfall (inches) at located stations, written as one output per
    date (a folder per ``obs_date``) and read back."""
    out = out or scratch_path(spark, "station_daily_snow")
    rows = snow_rows(spark, root)
    rows.hint("rebalance", "obs_date").write.mode("overwrite").partitionBy("obs_date").parquet(out)
    back = spark.read.schema("station string, lat double, lon double, elevation double, snow_in double, "
                             "obs_date date").parquet(out)
    return back.select("station", "obs_date", "lat", "lon", "elevation", "snow_in")


def snow_days_with_variation(spark: SparkSession, root: str) -> DataFrame:
    """Days with more than one distinct snowfall value (a surface is possible)."""
    return snow_rows(spark, root).groupBy("obs_date").agg(
        F.countDistinct("station").alias("stations"), F.min("snow_in").alias("min_in"),
        F.max("snow_in").alias("max_in")).withColumn("varies", F.col("min_in") < F.col("max_in"))


def snow_semivariogram(spark: SparkSession, root: str) -> DataFrame:
    """Empirical semivariogram of daily snowfall by distance bin."""
    return GS.semivariogram(snow_locations(snow_rows(spark, root))).select("obs_date", "bin", "pairs", "gamma")


def snowfall_kriging(spark: SparkSession, root: str) -> DataFrame:
    """Kriged daily snowfall on cells of 0.099048 degrees (12 neighbours).

    Kriged days give one row per cell; constant days and days without a
    fitted model give one row with null cell fields, so every day carries
    its status.
    """
    surface, status, frame = kriged_surface(spark, root)
    x0, y0, nrows, _ = frame
    cells = surface.select("obs_date", F.col("row").cast("int").alias("row"), F.col("col").cast("int").alias("col"),
                           (F.lit(x0) + (F.col("col") + 0.5) * GS.LAG).alias("x"),
                           (F.lit(y0) + (F.lit(nrows) - F.col("row") - 0.5) * GS.LAG).alias("y"),
                           F.col("value").alias("snow_in"), F.lit("kriged").alias("status"))
    others = status.filter(F.col("status") != "kriged").select(
        "obs_date", F.lit(None).cast("int").alias("row"), F.lit(None).cast("int").alias("col"),
        F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("y"),
        F.lit(None).cast("double").alias("snow_in"), "status")
    return cells.unionByName(others)


def snowfall_at_targets(spark: SparkSession, root: str, location: str | None = None,
                        table: str | None = None) -> DataFrame:
    """Kriged snowfall at every station's containing cell for every kriged
    day, reloaded into a date-partitioned table; returns the reloaded rows."""
    surface, status, frame = kriged_surface(spark, root, only_stations=True)
    sampled = station_cells(spark, root, frame).join(surface, ["row", "col"]).select("station", F.col("value").alias("snow_in"),
                                                               F.col("obs_date").cast("date").alias("obs_date"))
    sampled = cut_lineage(spark, sampled)
    dates = [r.obs_date for r in status.select("obs_date").collect()]
    location = location or scratch_path(spark, "snowfall_at_targets")
    table = table or f"snow_at_targets_{uuid.uuid4().hex[:8]}"
    return replace_dates(spark, sampled, location, table, dates).select("station", "obs_date", "snow_in")


def snow_date_reload(spark: SparkSession, root: str, dates: list | None = None,
                     location: str | None = None, table: str | None = None) -> DataFrame:
    """Reload daily station snowfall for the listed dates (default: the five
    days ending two days before the latest reading) into a date-partitioned
    table; other dates stay as they were.  Returns the listed dates' rows."""
    rows = snow_rows(spark, root).select("station", "snow_in", "obs_date")
    if dates is None:
        last = rows.agg(F.max("obs_date")).first()[0]
        dates = [] if last is None else [
            r[0] for r in rows.sparkSession.range(1).select(
                F.explode(F.sequence(F.date_sub(F.lit(last), 6), F.date_sub(F.lit(last), 2)))).collect()]
    location = location or scratch_path(spark, "snow_date_reload")
    table = table or f"snow_reload_{uuid.uuid4().hex[:8]}"
    return replace_dates(spark, rows, location, table, dates).select("station", "obs_date", "snow_in")
