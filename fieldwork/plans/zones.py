"""Postal-zone impact jobs: forecast date spines, daily impacts attached to
zone polygons, Web Mercator vertices and a daily impact raster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.functions.columns import mercator_x, mercator_y, pad_code
from fieldwork.operators import polygons as PG
from fieldwork.sources.tables import read_table

# Forecast days per issue (the issue day and six after).
SPINE_DAYS = 7

# Postal codes are five digits with leading zeros.
CODE_WIDTH = 5

# Raster cell edge in Web Mercator metres.
RASTER_CELL_M = 14000.0

# ---------------------------------------------------------------- reference SQL

IMPACT_DATE_SPINE_SQL = """
SELECT issue_date, CAST(o AS INTEGER) AS day_offset, CAST(issue_date + o * INTERVAL 1 DAY AS DATE) AS impact_date
FROM (SELECT DISTINCT issue_date FROM zone_impacts), range(0, 7) t(o)
"""

ZONE_DAILY_IMPACTS_SQL = """
WITH imp AS (
  SELECT *, row_number() OVER () AS file_row FROM zone_impacts
), once AS (
  SELECT issue_date, impact_date, CASE WHEN length(postal_code) < 5 THEN lpad(postal_code, 5, '0')
         ELSE postal_code END AS code, overall, rain_index, min(file_row) AS file_row
  FROM imp GROUP BY issue_date, impact_date, postal_code, overall, rain_index
), chosen AS (
  SELECT * FROM once WHERE issue_date = (SELECT max(issue_date) FROM zone_impacts)
    AND impact_date BETWEEN issue_date AND issue_date + 6
), first_row AS (
  SELECT code, impact_date, arg_min(overall, file_row) AS overall, arg_min(rain_index, file_row) AS rain_index
  FROM chosen GROUP BY ALL
), zones AS (
  SELECT zone_code, arg_min(zone_name, file_row) AS zone_name
  FROM (SELECT *, row_number() OVER () AS file_row FROM postal_zones) GROUP BY zone_code
)
SELECT z.zone_code, f.impact_date, f.overall, f.rain_index, z.zone_name
FROM first_row f JOIN zones z ON z.zone_code = f.code
WHERE f.overall > 0
"""

ZONE_MERCATOR_SQL = """
WITH z AS (
  SELECT zone_code, rings, row_number() OVER () AS file_row FROM postal_zones
), c AS (
  SELECT zone_code, rings, CAST(row_number() OVER (PARTITION BY zone_code ORDER BY file_row) - 1 AS INTEGER) AS copy
  FROM z
), r AS (
  SELECT zone_code, copy, CAST(i - 1 AS INTEGER) AS ring, rings[i] AS pts FROM c, range(1, len(rings) + 1) t(i)
)
SELECT zone_code, copy, ring, CAST(j - 1 AS INTEGER) AS vertex,
       radians(pts[j].x) * 6378137 AS x, ln(tan(pi() / 4 + radians(pts[j].y) / 2)) * 6378137 AS y
FROM r, range(1, len(pts) + 1) t(j)
"""


# ---------------------------------------------------------------- building blocks

def _with_file_order(df: DataFrame) -> DataFrame:
    return df.withColumn("_pos", F.struct(F.col("_metadata.file_path").alias("f"),
                                          F.col("_metadata.row_index").alias("i")))


def impact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Impacts with exact copies once (keeping the first position) and
    padded postal codes."""
    raw = _with_file_order(read_table(spark, root, "zone_impacts"))
    cols = ["issue_date", "impact_date", "postal_code", "overall", "rain_index"]
    once = raw.groupBy(*cols).agg(F.min("_pos").alias("_pos"))
    return once.withColumn("postal_code", pad_code("postal_code", CODE_WIDTH))


def zones_first(spark: SparkSession, root: str) -> DataFrame:
    """One polygon per zone code: the first in file order."""
    z = _with_file_order(read_table(spark, root, "postal_zones"))
    first = z.groupBy("zone_code").agg(F.min_by(F.struct("zone_name", "rings"), "_pos").alias("z"))
    return first.select("zone_code", "z.zone_name", "z.rings")


def latest_issue(spark: SparkSession, root: str):
    return read_table(spark, root, "zone_impacts").agg(F.max("issue_date")).first()[0]


def daily_impacts(spark: SparkSession, root: str, issue_date=None) -> DataFrame:
    issue_date = issue_date or latest_issue(spark, root)
    imp = impact_rows(spark, root).filter(F.col("issue_date") == F.lit(issue_date).cast("date"))
    imp = imp.filter(F.col("impact_date").between(F.col("issue_date"), F.date_add("issue_date", SPINE_DAYS - 1)))
    first = imp.groupBy(F.col("postal_code").alias("zone_code"), "impact_date").agg(
        F.min_by(F.struct("overall", "rain_index"), "_pos").alias("v"))
    zones = zones_first(spark, root).select("zone_code", "zone_name")
    return first.join(zones, "zone_code").filter(F.col("v.overall") > 0).select(
        "zone_code", "impact_date", F.col("v.overall").alias("overall"),
        F.col("v.rain_index").alias("rain_index"), "zone_name")


# ---------------------------------------------------------------- queries

def impact_date_spine(spark: SparkSession, root: str) -> DataFrame:
    """The seven forecast dates of each issue date."""
    issues = read_table(spark, root, "zone_impacts").select("issue_date").distinct()
    return issues.select("issue_date", F.posexplode(F.sequence(
        F.col("issue_date"), F.date_add("issue_date", SPINE_DAYS - 1))).alias("day_offset", "impact_date")) \
        .select("issue_date", F.col("day_offset").cast("int").alias("day_offset"), "impact_date")


def zone_daily_impacts(spark: SparkSession, root: str, issue_date=None) -> DataFrame:
    """Impact indices of one issue (default: the latest) attached to postal
    zones by padded code; rows without a positive overall index dropped."""
    return daily_impacts(spark, root, issue_date)


def zone_mercator(spark: SparkSession, root: str) -> DataFrame:
    """Every polygon vertex in Web Mercator metres, in stored order; a
    repeated zone code keeps each copy under its own copy index."""
    z = _with_file_order(read_table(spark, root, "postal_zones"))
    copies = z.withColumn("copy", (F.row_number().over(Window.partitionBy("zone_code").orderBy("_pos")) - 1)
                          .cast("int"))
    rings = copies.select("zone_code", "copy", F.posexplode("rings").alias("ring", "pts"))
    verts = rings.select("zone_code", "copy", F.col("ring").cast("int").alias("ring"),
                         F.posexplode("pts").alias("vertex", "p"))
    return verts.select("zone_code", "copy", "ring", F.col("vertex").cast("int").alias("vertex"),
                        mercator_x(F.col("p.x")).alias("x"), mercator_y(F.col("p.y")).alias("y"))


def zone_impact_raster(spark: SparkSession, root: str, issue_date=None,
                       cell: float = RASTER_CELL_M) -> DataFrame:
    """Each day's overall impact burned into Mercator cells by the zone whose
    polygon holds the cell centre; overlaps go to the lowest zone code."""
    zones = zones_first(spark, root).select("zone_code", PG.project_rings(F.col("rings")).alias("rings"))
    covered = PG.rasterize(zones, "zone_code", cell)
    impacts = daily_impacts(spark, root, issue_date).select("zone_code", "impact_date", "overall")
    burned = covered.join(impacts, "zone_code")
    return burned.groupBy("impact_date", "r", "c").agg(
        F.min_by(F.struct("zone_code", "overall"), "zone_code").alias("z")).select(
        "impact_date", "r", "c", F.col("z.zone_code").alias("zone_code"), F.col("z.overall").alias("overall"))
