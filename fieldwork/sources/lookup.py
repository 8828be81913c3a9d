"""Lookup documents: small JSON configuration held as (doc_name, body) rows.

Each reader turns one document into a typed key/value table with
``from_json``/``explode`` so it can be joined (broadcast) like any other
dimension table.  Only the grid specification, a handful of numbers that
shape later plans, is brought to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.sources.tables import read_table


def lookup_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lookup_docs")


def _doc(docs: DataFrame, name: str) -> DataFrame:
    return docs.filter(F.col("doc_name") == name)


def flatten_lookup(docs: DataFrame) -> DataFrame:
    """Walk every document to its leaves (up to three levels deep).

    Objects are walked by key and arrays by 0-based position (as text).  One
    row per leaf: ``doc_name, k1, k2, k3, value_text, value`` where unused
    key levels are null and ``value`` is the leaf as a double when numeric.
    """
    spark = docs.sparkSession

    def level(df: DataFrame, parent: str, n: int) -> DataFrame:
        exploded = df.lateralJoin(spark.tvf.variant_explode_outer(F.col(parent).outer()))
        return exploded.withColumnsRenamed({"pos": f"p{n}", "key": f"k{n}_", "value": f"v{n}"})

    def nested(c: str):
        return F.coalesce(F.schema_of_variant(F.col(c)).rlike("^(OBJECT|ARRAY)"), F.lit(False))

    def key(n: int):
        return F.coalesce(F.col(f"k{n}_"), F.col(f"p{n}").cast("string"))

    df = docs.select("doc_name", F.parse_json("body").alias("v0"))
    df = level(level(level(df, "v0", 1), "v1", 2), "v2", 3)
    leaf = (F.when(~nested("v1"), F.col("v1"))
            .when(~nested("v2"), F.col("v2"))
            .otherwise(F.col("v3")))
    out = df.select(
        "doc_name",
        key(1).alias("k1"),
        F.when(nested("v1"), key(2)).alias("k2"),
        F.when(nested("v1") & nested("v2"), key(3)).alias("k3"),
        leaf.alias("leaf"),
    ).filter(F.col("leaf").isNotNull())
    text = F.try_variant_get("leaf", "$", "string")
    return out.select("doc_name", "k1", "k2", "k3", text.alias("value_text"),
                      text.try_cast("double").alias("value"))


def price_index(docs: DataFrame, series: dict[str, str] | None = None) -> DataFrame:
    """``{year: {period: value}}`` documents to ``(series, year, period, value)``."""
    series = series or {"a": "price_index_a", "b": "price_index_b"}
    mapping = F.create_map(*[x for s, d in series.items() for x in (F.lit(d), F.lit(s))])
    parsed = (docs.filter(F.col("doc_name").isin(list(series.values())))
              .select(mapping[F.col("doc_name")].alias("series"),
                      F.explode(F.from_json("body", "map<string,map<string,double>>")).alias("year", "periods")))
    return parsed.select("series", F.col("year").cast("int").alias("year"),
                         F.explode("periods").alias("period", "value")) \
        .select("series", "year", F.col("period").cast("int").alias("period"), "value") \
        .filter(F.col("value").isNotNull())


def site_codes(docs: DataFrame) -> DataFrame:
    return _doc(docs, "site_codes").select(
        F.explode(F.from_json("body", "map<string,string>")).alias("code", "site_id"))


def report_kinds(docs: DataFrame) -> DataFrame:
    return _doc(docs, "report_kinds").select(
        F.explode(F.from_json("body", "array<string>")).alias("kind"))


def valid_ranges(docs: DataFrame) -> DataFrame:
    return _doc(docs, "valid_ranges").select(
        F.explode(F.from_json("body", "map<string,struct<Low:double,High:double>>")).alias("variable", "r")
    ).select("variable", F.col("r.Low").alias("low"), F.col("r.High").alias("high"))


def class_ranges(docs: DataFrame) -> DataFrame:
    """``(variable, position, low, high, class)``; position 0 is the lowest range."""
    return _doc(docs, "class_ranges").select(
        F.explode(F.from_json("body", "map<string,array<array<double>>>")).alias("variable", "ranges")
    ).select("variable", F.posexplode("ranges").alias("position", "r")).select(
        "variable", "position", F.col("r")[0].alias("low"), F.col("r")[1].alias("high"),
        F.col("r")[2].cast("short").alias("class"))


def palette(docs: DataFrame) -> DataFrame:
    return _doc(docs, "palette").select(
        F.explode(F.from_json("body", "map<string,string>")).alias("class", "colour")
    ).select(F.col("class").cast("short").alias("class"), "colour")


def country_regions(docs: DataFrame) -> DataFrame:
    return _doc(docs, "country_regions").select(
        F.explode(F.from_json("body", "map<string,string>")).alias("country", "region")
    ).dropDuplicates(["country"])


@dataclass(frozen=True)
class GridSpec:
    """Raster geometry: lower-left origin, square cell, size; row 0 is north."""
    x0: float
    y0: float
    cell: float
    nrows: int
    ncols: int
    nodata: float = -9999.0


def grid_spec_frame(docs: DataFrame) -> DataFrame:
    return _doc(docs, "grid_spec").select(F.from_json(
        "body", "struct<x0:double,y0:double,cell:double,nrows:int,ncols:int,nodata:double>").alias("g")
    ).select("g.*")


def grid_spec(docs: DataFrame) -> GridSpec:
    """The grid specification as plan parameters (one small row)."""
    row = grid_spec_frame(docs).first()
    if row is None:
        raise ValueError("lookup documents hold no grid_spec")
    return GridSpec(float(row.x0), float(row.y0), float(row.cell), int(row.nrows), int(row.ncols),
                    float(row.nodata if row.nodata is not None else -9999.0))
