"""Declared schemas of the raw tables and a reader that enforces them.

Every job reads its inputs through :func:`read_table`, so no schema is ever
inferred: identifiers with leading zeros stay text and numeric columns keep
their declared width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwork.session import pin_time_zone, ship_package

S, D, L, I, TS, DT, SH, B = (T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(),
                             T.TimestampType(), T.DateType(), T.ShortType(), T.BooleanType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


POINT = T.StructType([T.StructField("x", D, True), T.StructField("y", D, True)])

SCHEMAS: dict[str, T.StructType] = {
    "bids": _schema(("bid_id", L), ("quote_type", S), ("fsc", S), ("niin", S),
                    ("unit_price", D), ("bid_date", S), ("quantity", D)),
    "lookup_docs": _schema(("doc_name", S), ("body", S)),
    "report_lines": _schema(("archive", S), ("member", S), ("line_no", I), ("line", S),
                            ("landed_at", TS)),
    "stations": _schema(("station", S), ("lat", D), ("lon", D), ("elevation", D), ("name", S),
                        ("network", S), ("wmo_number", S)),
    "daily_readings": _schema(("station", S), ("obs_date", S), ("element", S), ("value", D),
                              ("mflag", S), ("qflag", S), ("sflag", S), ("obs_time", S)),
    "hourly_values": _schema(("station_code", S), ("valid_time", TS), ("variable", S),
                             ("value", D), ("loaded_at", TS)),
    "grid_rows": _schema(("source", S), ("valid_date", DT), ("valid_hour", SH), ("variable", S),
                         ("row", I), ("cell_values", T.ArrayType(D, True))),
    "postal_zones": _schema(("zone_code", S), ("zone_name", S),
                            ("rings", T.ArrayType(T.ArrayType(POINT, True), True))),
    "zone_impacts": _schema(("issue_date", DT), ("impact_date", DT), ("postal_code", S),
                            ("overall", SH), ("rain_index", SH)),
    "country_panel": _schema(("country", S), ("year", I), ("sex", S), ("age", S), ("cases", L),
                             ("population", L), ("rate", D), ("country_year", S), ("hdi", D),
                             ("gdp_for_year", S), ("gdp_per_capita", D), ("generation", S)),
    "cohort_study": _schema(("subject_id", L), *[(c, D) for c in (
        "male", "age", "education", "current_smoker", "cigs_per_day", "bp_meds",
        "prevalent_stroke", "prevalent_hyp", "diabetes", "tot_chol", "sys_bp", "dia_bp", "bmi",
        "heart_rate", "glucose")], ("ten_year_chd", L)),
    "power_readings": _schema(("meter_id", L), ("reading_date", S), ("reading_time", S),
                              ("global_active_power", S), ("global_reactive_power", S),
                              ("voltage", S), ("global_intensity", S), ("sub_metering_1", S),
                              ("sub_metering_2", S), ("sub_metering_3", D)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from ``root`` with its declared schema."""
    pin_time_zone(spark)
    ship_package(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def replace_dates(spark: SparkSession, rows: DataFrame, location: str, table: str, dates: list,
                  date_col: str = "obs_date") -> DataFrame:
    """Repeatable reload of a date-partitioned Parquet table at ``location``.

    Every listed date ends up holding exactly the ``rows`` of that date (none
    if there are none); other dates are untouched; running it again changes
    nothing.  Dates with new rows are replaced by a dynamic partition
    overwrite.  A listed date that has old rows but no new ones is overwritten
    with an empty result; dates that hold nothing cost nothing.
    Returns the table's rows of the listed dates.
    """
    cols = [c for c in rows.columns if c != date_col]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields
                       if f.name != date_col)
    date_type = rows.schema[date_col].dataType.simpleString()
    # An empty append makes sure the table folder exists; it adds no rows.
    rows.select(*cols, date_col).limit(0).write.mode("append").partitionBy(date_col).parquet(location)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema}, `{date_col}` {date_type}) USING parquet "
              f"PARTITIONED BY (`{date_col}`) LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    listed = [F.lit(d).cast(date_type) for d in dates]
    fresh = rows.filter(F.col(date_col).isin(*listed)).select(*cols, date_col)
    held = {r[0] for r in spark.table(table).filter(F.col(date_col).isin(*listed)).select(date_col).distinct().collect()}
    with_rows = {r[0] for r in fresh.select(date_col).distinct().collect()}
    if with_rows:
        key = "spark.sql.sources.partitionOverwriteMode"
        before = spark.conf.get(key, "static")
        spark.conf.set(key, "dynamic")
        try:
            fresh.write.insertInto(table, overwrite=True)
        finally:
            spark.conf.set(key, before)
    empty_view = f"{table}_no_rows"
    rows.select(*cols).limit(0).createOrReplaceTempView(empty_view)
    for value in held - with_rows:
        literal = f"DATE'{value}'" if date_type == "date" else f"'{value}'"
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{date_col}` = {literal}) "
                  f"SELECT {', '.join(f'`{c}`' for c in cols)} FROM {empty_view}")
    spark.catalog.dropTempView(empty_view)
    spark.sql(f"REFRESH TABLE {table}")
    return spark.table(table).filter(F.col(date_col).isin(*listed))
