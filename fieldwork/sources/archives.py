"""Readers of delivered files: JSON documents of parallel arrays, and compressed text files per year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.columns import parse_compact_date
from fieldwork.sources.tables import SCHEMAS


def read_series_json(spark: SparkSession, path: str) -> DataFrame:
    """(location, variable, valid_time, value) from documents, one per line.

    A document is ``{"time": [...], LOCATION: {VARIABLE: [...]}}``; values match
    epoch seconds by position.  Places without a number give no row.
    """
    entries = F.from_json("value", "map<string,string>")
    docs = spark.read.text(path).select(entries.alias("doc")).filter("doc IS NOT NULL")
    places = docs.select(F.from_json(F.col("doc")["time"], "array<double>").alias("times"), F.explode("doc").alias("location", "body")) \
        .filter("location <> 'time'")
    series = places.select("times", "location", F.explode(F.from_json("body", "map<string,array<double>>")).alias("variable", "values"))
    rows = series.select("location", "variable", "times", F.posexplode("values").alias("_i", "value"))
    seconds = F.get("times", F.col("_i"))
    return rows.select("location", "variable", F.timestamp_micros(F.round(seconds * 1_000_000).cast("long")).alias("valid_time"), "value") \
        .filter("value IS NOT NULL AND NOT isnan(value) AND valid_time IS NOT NULL")


def read_year_files(spark: SparkSession, folder: str, last_day: dt.date | None, days: int = 5) -> DataFrame:
    """Daily readings of ``last_day`` and the ``days - 1`` days before it.

    ``folder`` holds gzip files without header in folders ``year=YYYY``; only
    those of the wanted years are opened, and a year without a folder is skipped.
    Without a last day there is nothing to load, and the result is empty.
    """
    last = F.lit(last_day).cast("date")
    first = F.date_sub(last, days - 1)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["daily_readings"].fields)
    lines = spark.read.schema(f"{columns}, year int").option("escape", '"').csv(folder) \
        .filter(F.col("year").between(F.year(first), F.year(last)))
    blank_to_null = {c: F.when(F.col(c) != "", F.col(c)) for c in ("mflag", "qflag", "obs_time")}
    return lines.withColumns({"obs_date": parse_compact_date("obs_date"), **blank_to_null}) \
        .filter(F.col("obs_date").between(first, last)).drop("year")
