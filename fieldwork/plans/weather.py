"""Weather jobs: hourly station series, station truth, gridded sources and
their comparison.

Every job reads the raw tables through declared schemas and returns a
DataFrame; the grid geometry (six numbers from the ``grid_spec`` lookup
document) is the only thing brought to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.columns import kelvin_to_fahrenheit, mm_to_inch, parse_compact_date
from fieldwork.operators import grids as G
from fieldwork.operators import series as SR
from fieldwork.operators import stats as ST
from fieldwork.operators.spatial import nearest_neighbors
from fieldwork.sources.lookup import (class_ranges, flatten_lookup, grid_spec, lookup_docs, palette,
                                      valid_ranges)
from fieldwork.sources.tables import read_table

# Default "now" for the forecast horizon jobs; callers pass their own.
DEFAULT_AS_OF = "2024-03-07 05:30:00"

# Default clipping rectangle (inclusive row and column bounds).
DEFAULT_CLIP = (2, 11, 1, 3)

# Resampling target cell size in degrees.
RESAMPLE_CELL = 0.008

# Station truth elements and their output columns.
TRUTH_ELEMENTS = {"TMIN": "low", "TMAX": "high", "PRCP": "rain"}
DAILY_MISSING = -9999.0

# Unit conversions applied to daily grid layers: (variable, unit, formula of the value).  Configuration may hold others.
UNIT_FORMULAS = (
    ("accumulated_precip", "cm", "value / 10"),
    ("minimum_temperature", "C", "value - 273.15"),
    ("maximum_temperature", "C", "value - 273.15"),
    ("snowfall_in", "cm", "value * 2.54"),
)

# ---------------------------------------------------------------- reference SQL

HOURLY_LATEST_SQL = """
WITH v AS (
  SELECT station_code, valid_time, variable, loaded_at,
         CASE WHEN value IS NULL OR value = 9999 OR isnan(value) THEN NULL ELSE value END AS value
  FROM hourly_values
)
SELECT station_code, valid_time, variable, arg_max_null(value, (loaded_at, value IS NOT NULL, value)) AS value,
       max(loaded_at) AS loaded_at
FROM v GROUP BY ALL
"""

DAILY_TRUTH_SQL = """
WITH r AS (
  SELECT station, obs_date, element, value, row_number() OVER () AS file_row
  FROM daily_readings
), last AS (
  SELECT station, obs_date, element, arg_max_null(value, file_row) AS value
  FROM r WHERE element IN ('TMIN', 'TMAX', 'PRCP') GROUP BY ALL
), v AS (
  SELECT station, strptime(obs_date, '%Y%m%d')::DATE AS obs_date, element,
         CASE WHEN value = -9999 THEN NULL ELSE value END AS value FROM last
)
SELECT station, obs_date, strftime(obs_date, '%m') AS month,
       max(value) FILTER (WHERE element = 'TMIN') AS low,
       max(value) FILTER (WHERE element = 'TMAX') AS high,
       CASE WHEN max(value) FILTER (WHERE element = 'PRCP') < 0 THEN 0
            ELSE max(value) FILTER (WHERE element = 'PRCP') * 0.0394 END AS rain
FROM v WHERE obs_date IS NOT NULL GROUP BY ALL
"""

NEAREST_STATIONS_SQL = """
WITH d AS (
  SELECT a.station, b.station AS neighbor, sqrt((a.lon - b.lon) ^ 2 + (a.lat - b.lat) ^ 2) AS distance
  FROM stations a JOIN stations b ON a.station <> b.station
), r AS (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY distance, neighbor) AS rank FROM d
)
SELECT station, neighbor, CAST(rank AS INTEGER) AS rank, distance FROM r WHERE rank <= {k}
"""

GRID_SPEC_CTE = """
WITH spec AS (
  SELECT (body::JSON->>'x0')::DOUBLE AS x0, (body::JSON->>'y0')::DOUBLE AS y0,
         (body::JSON->>'cell')::DOUBLE AS cell, (body::JSON->>'nrows')::INT AS nrows,
         (body::JSON->>'nodata')::DOUBLE AS nodata
  FROM lookup_docs WHERE doc_name = 'grid_spec'
), rows_once AS (
  SELECT DISTINCT ON (source, valid_date, valid_hour, variable, row) * FROM grid_rows
), cells AS (
  SELECT source, valid_date, valid_hour, variable, row, CAST(i - 1 AS INTEGER) AS col,
         x0 + (i - 1 + 0.5) * cell AS x, y0 + (nrows - row - 0.5) * cell AS y,
         CASE WHEN isnan(cell_values[i]) OR cell_values[i] = nodata THEN NULL ELSE cell_values[i] END AS value
  FROM rows_once, spec, range(1, len(cell_values) + 1) t(i)
), rolled AS (
  SELECT valid_date, 'minimum_temperature' AS variable, row, col,
         CASE WHEN count(value) = count(*) THEN min(value) END AS value
  FROM cells WHERE source = 'hourly_grid' AND variable = 'temperature' GROUP BY ALL
  UNION ALL
  SELECT valid_date, 'maximum_temperature', row, col, CASE WHEN count(value) = count(*) THEN max(value) END
  FROM cells WHERE source = 'hourly_grid' AND variable = 'temperature' GROUP BY ALL
  UNION ALL
  SELECT valid_date, 'accumulated_precip', row, col, CASE WHEN count(value) = count(*) THEN sum(value) END
  FROM cells WHERE source = 'hourly_grid' AND variable = 'accumulated_precipitation_estimate_1hr' GROUP BY ALL
), preferred AS (
  SELECT valid_date, variable, row, col, value, 'daily' AS origin FROM cells WHERE source = 'daily_grid'
  UNION ALL
  SELECT *, 'hourly' FROM rolled
  WHERE valid_date NOT IN (SELECT valid_date FROM cells WHERE source = 'daily_grid')
)
"""

GRID_CELLS_SQL = GRID_SPEC_CTE + "SELECT * FROM cells"
DAILY_FROM_HOURLY_SQL = GRID_SPEC_CTE + "SELECT * FROM rolled"
PREFERRED_DAILY_GRID_SQL = GRID_SPEC_CTE + "SELECT * FROM preferred"

GRID_AT_STATIONS_SQL = GRID_SPEC_CTE + """
, station_cells AS (
  SELECT s.station, CAST(nrows - 1 - floor((s.lat - y0) / cell) AS INTEGER) AS row,
         CAST(floor((s.lon - x0) / cell) AS INTEGER) AS col
  FROM stations s, spec,
       (SELECT (body::JSON->>'ncols')::INT AS ncols FROM lookup_docs WHERE doc_name = 'grid_spec') n
  WHERE nrows - 1 - floor((s.lat - y0) / cell) BETWEEN 0 AND nrows - 1
    AND floor((s.lon - x0) / cell) BETWEEN 0 AND ncols - 1
)
SELECT a.station, p.valid_date,
       (max(p.value) FILTER (WHERE p.variable = 'minimum_temperature') - 273.15) * 1.8 + 32 AS low,
       (max(p.value) FILTER (WHERE p.variable = 'maximum_temperature') - 273.15) * 1.8 + 32 AS high,
       CASE WHEN max(p.value) FILTER (WHERE p.variable = 'accumulated_precip') < 0 THEN 0
            ELSE max(p.value) FILTER (WHERE p.variable = 'accumulated_precip') * 0.0394 END AS rain
FROM station_cells a JOIN preferred p USING (row, col) GROUP BY a.station, p.valid_date
"""

GRID_CLIP_SQL = GRID_SPEC_CTE + """
SELECT valid_date, variable, row, col, value FROM cells
WHERE source = 'daily_grid' AND row BETWEEN {r0} AND {r1} AND col BETWEEN {c0} AND {c1}
"""

RECLASSIFIED_GRID_SQL = GRID_SPEC_CTE + """
, ranges AS (
  SELECT CAST(i - 1 AS INTEGER) AS position, (r[i]->>0)::DOUBLE AS low, (r[i]->>1)::DOUBLE AS high,
         (r[i]->>2)::SMALLINT AS class
  FROM (SELECT CAST(body::JSON->'temperature' AS JSON[]) AS r FROM lookup_docs WHERE doc_name = 'class_ranges'),
       range(1, len(r) + 1) t(i)
), pal AS (
  SELECT CAST(unnest(map_keys(m)) AS SMALLINT) AS class, unnest(map_values(m)) AS colour
  FROM (SELECT CAST(body::JSON AS MAP(VARCHAR, VARCHAR)) AS m FROM lookup_docs WHERE doc_name = 'palette')
), f AS (
  SELECT valid_date, row, col, (value - 273.15) * 1.8 + 32 AS value_f FROM preferred
  WHERE variable = 'maximum_temperature' AND value IS NOT NULL
)
SELECT f.valid_date, f.row, f.col, f.value_f, r.class, pal.colour
FROM f JOIN ranges r ON (f.value_f > r.low OR (r.position = 0 AND f.value_f = r.low)) AND f.value_f <= r.high
LEFT JOIN pal USING (class)
WHERE r.class <> 0
"""


# ---------------------------------------------------------------- building blocks

def non_negative(c: F.Column) -> F.Column:
    """Negative amounts become 0; nulls stay null."""
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def hourly_table(spark: SparkSession, root: str) -> DataFrame:
    return SR.latest_values(read_table(spark, root, "hourly_values"))


def daily_truth_table(spark: SparkSession, root: str) -> DataFrame:
    """Station truth per day; the last row of a (station, date, element) in
    file order wins (file order is the file name, then the row's position in
    it, read from the Parquet scan's metadata)."""
    raw = read_table(spark, root, "daily_readings").select(
        "station", "obs_date", "element", "value",
        F.struct(F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("i")).alias("_pos"))
    raw = raw.filter(F.col("element").isin(list(TRUTH_ELEMENTS)))
    last = raw.groupBy("station", "obs_date", "element").agg(F.max_by("value", "_pos").alias("value"))
    v = F.when(F.col("value") == DAILY_MISSING, None).otherwise(F.col("value"))
    day = last.select("station", parse_compact_date("obs_date").alias("obs_date"), "element", v.alias("value")) \
        .filter(F.col("obs_date").isNotNull())
    piv = day.groupBy("station", "obs_date").agg(
        *[F.max(F.when(F.col("element") == e, F.col("value"))).alias(c) for e, c in TRUTH_ELEMENTS.items()])
    return piv.select("station", "obs_date", F.date_format("obs_date", "MM").alias("month"), "low", "high",
                      non_negative(mm_to_inch("rain")).alias("rain"))


def spec_of(spark: SparkSession, root: str):
    return grid_spec(lookup_docs(spark, root))


def cells_table(spark: SparkSession, root: str) -> DataFrame:
    return G.explode_cells(read_table(spark, root, "grid_rows"), spec_of(spark, root))


def preferred_table(spark: SparkSession, root: str) -> DataFrame:
    return G.preferred_daily(cells_table(spark, root))


# ---------------------------------------------------------------- queries: hourly series

def hourly_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current value of every (station, hour, variable) after late corrections."""
    return hourly_table(spark, root)


def forecast_horizons(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The time window of each forecast horizon after ``as_of``."""
    return SR.horizon_windows(hourly_table(spark, root), as_of)


def horizon_aggregates(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per station, ranged variable and horizon: sum, max and min of hourly
    values, kept only when the whole window is present and in range."""
    latest = hourly_table(spark, root)
    windows = SR.horizon_windows(latest, as_of)
    stations = latest.select("station_code").distinct()
    return SR.windowed_extremes(latest, windows, valid_ranges(lookup_docs(spark, root)), stations)


def series_pairs(spark: SparkSession, root: str) -> DataFrame:
    """(current, next) value pairs per station and variable for one-step models."""
    return SR.next_value_pairs(hourly_table(spark, root)).select(
        "station_code", "variable", "valid_time", "current", "next")


def series_split(spark: SparkSession, root: str, frac: float = 0.7) -> DataFrame:
    """Ordered train/test split of every series' pairs (first 70% train)."""
    pairs = series_pairs(spark, root)
    return ST.ordered_split(pairs, ["station_code", "variable"], ["valid_time"], frac) \
        .select("station_code", "variable", "valid_time", "part")


# ---------------------------------------------------------------- queries: stations

def daily_truth(spark: SparkSession, root: str) -> DataFrame:
    """Station low/high (°F) and rain (inches) per day."""
    return daily_truth_table(spark, root)


def nearest_stations(spark: SparkSession, root: str, k: int = 12) -> DataFrame:
    """The ``k`` nearest other stations of every station (planar lon/lat)."""
    st = read_table(spark, root, "stations").select("station", "lon", "lat")
    return nearest_neighbors(st, st, "station", "station", ["lon", "lat"], k, exclude_self=True)


# ---------------------------------------------------------------- queries: grids

def grid_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every gridded layer as one row per cell with centre coordinates."""
    return cells_table(spark, root)


def daily_from_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly layers rolled up to daily min/max temperature and total precipitation."""
    return G.daily_rollup(cells_table(spark, root))


def preferred_daily_grid(spark: SparkSession, root: str) -> DataFrame:
    """Daily grid where the date has one, else the hourly roll-up."""
    return preferred_table(spark, root)


def grid_at_stations(spark: SparkSession, root: str) -> DataFrame:
    """Second-source daily low/high (°F) and rain (inches) at each station's cell."""
    g = spec_of(spark, root)
    st = read_table(spark, root, "stations")
    row, col = G.point_cell(F.col("lon"), F.col("lat"), g)
    at = st.select("station", row.alias("row"), col.alias("col")).filter(F.col("row").isNotNull())
    joined = at.join(preferred_table(spark, root), ["row", "col"])
    piv = joined.groupBy("station", "valid_date").agg(
        *[F.max(F.when(F.col("variable") == v, F.col("value"))).alias(v)
          for v in ("minimum_temperature", "maximum_temperature", "accumulated_precip")])
    return piv.select("station", "valid_date", kelvin_to_fahrenheit("minimum_temperature").alias("low"),
                      kelvin_to_fahrenheit("maximum_temperature").alias("high"),
                      non_negative(mm_to_inch("accumulated_precip")).alias("rain"))


def grid_clip(spark: SparkSession, root: str, bounds: tuple[int, int, int, int] = DEFAULT_CLIP) -> DataFrame:
    """Daily grid cells inside an inclusive (row_min, row_max, col_min, col_max) rectangle."""
    r0, r1, c0, c1 = bounds
    cells = cells_table(spark, root)
    return cells.filter((F.col("source") == "daily_grid") & F.col("row").between(r0, r1)
                        & F.col("col").between(c0, c1)).select("valid_date", "variable", "row", "col", "value")


def reclassified_grid(spark: SparkSession, root: str) -> DataFrame:
    """Daily maximum temperature in °F with its class and colour; no-data absent."""
    docs = lookup_docs(spark, root)
    ranges = class_ranges(docs).filter(F.col("variable") == "temperature").drop("variable")
    hi = preferred_table(spark, root).filter(
        (F.col("variable") == "maximum_temperature") & F.col("value").isNotNull()
    ).select("valid_date", "row", "col", kelvin_to_fahrenheit("value").alias("value_f"))
    classed = G.classify(hi, "value_f", ranges).filter(F.col("class").isNotNull() & (F.col("class") != 0))
    return classed.join(F.broadcast(palette(docs)), "class", "left") \
        .select("valid_date", "row", "col", "value_f", F.col("class").cast("short").alias("class"), "colour")


def grid_unit_algebra(spark: SparkSession, root: str, formulas: Sequence[tuple[str, str, str]] = UNIT_FORMULAS) -> DataFrame:
    """Daily grid values converted to other units by a per-variable formula,
    then classed by the variable's class ranges where it has any."""
    return G.convert_layers(preferred_table(spark, root), formulas, class_ranges(lookup_docs(spark, root))).select(
        "valid_date", "variable", "unit", "row", "col", "value", "class")


def bilinear_resample(spark: SparkSession, root: str, cell: float = RESAMPLE_CELL) -> DataFrame:
    """Daily layers resampled bilinearly to ``cell``-degree cells."""
    g = spec_of(spark, root)
    layers = preferred_table(spark, root).select("valid_date", "variable", "row", "col", "value")
    return G.bilinear_resample(layers, g, cell, ["valid_date", "variable"])


def lookup_entries(spark: SparkSession, root: str) -> DataFrame:
    """Every lookup document flattened to (doc_name, k1, k2, k3, value)."""
    return flatten_lookup(lookup_docs(spark, root))
