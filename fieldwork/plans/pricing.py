"""Bid modelling jobs: what should an item cost at a given quantity, in
today's money, and how far are real bids from that?

Each public function takes ``(spark, root)``, where ``root`` is the folder
holding the raw tables, and returns a DataFrame.  Jobs that persist results
take an output folder; by default they write below the session's shared
checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.operators import pricing as P
from fieldwork.operators.skew import deal_rows
from fieldwork.session import scratch_path, store_table
from fieldwork.sources.delimited import read_delimited, write_delimited
from fieldwork.sources.lookup import lookup_docs, price_index
from fieldwork.sources.tables import read_table

# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (registered as views under their own
# names).  They state independently what each job returns and are used by the
# test-suite to check the Spark plans.

CLEAN_BIDS_CTE = r"""
WITH once AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bid_id) AS k FROM bids) WHERE k = 1
), parsed AS (
  SELECT *, trim(bid_date) AS t,
         regexp_matches(trim(bid_date), '^(\d{1,2})-([A-Za-z]{3})-(\d{2})$') AS ok
  FROM once
), dated AS (
  SELECT bid_id, upper(trim(quote_type)) AS quote_type, fsc, niin, unit_price, quantity,
         CASE WHEN ok THEN try_strptime(
           printf('%04d-%02d-%02d',
             CASE WHEN regexp_extract(t, '-(\d{2})$', 1)::INT >= 69
                  THEN 1900 + regexp_extract(t, '-(\d{2})$', 1)::INT
                  ELSE 2000 + regexp_extract(t, '-(\d{2})$', 1)::INT END,
             list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'],
                           upper(regexp_extract(t, '-([A-Za-z]{3})-', 1))),
             regexp_extract(t, '^(\d{1,2})-', 1)::INT), '%Y-%m-%d')::DATE END AS bid_date
  FROM parsed
), clean AS (
  SELECT bid_id, quote_type, fsc, niin, unit_price, bid_date, year(bid_date)::INT AS bid_year, quantity
  FROM dated
  WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND bid_date IS NOT NULL
    AND CAST(trunc(quantity) AS BIGINT) NOT IN (0, 999999)
), raw_index AS (
  SELECT CASE doc_name WHEN 'price_index_a' THEN 'a' ELSE 'b' END AS series,
         unnest(map_entries(CAST(body::JSON AS MAP(VARCHAR, MAP(VARCHAR, DOUBLE))))) AS e
  FROM lookup_docs WHERE doc_name IN ('price_index_a', 'price_index_b')
), index_values AS (
  SELECT series, e.key::INT AS year, unnest(map_values(e.value)) AS value FROM raw_index
), annual AS (
  SELECT series, year, avg(value) AS iv FROM index_values WHERE value IS NOT NULL GROUP BY ALL
), ends AS (
  SELECT series, min(year) AS fy, max(year) AS ty, arg_min(iv, year) AS fv, arg_max(iv, year) AS tv
  FROM annual GROUP BY series
), factors AS (
  SELECT y.bid_year,
         1 + sum(CASE e.series WHEN 'a' THEN 0.8 ELSE 0.2 END
                 * (e.tv - coalesce((SELECT arg_max(a.iv, a.year) FROM annual a
                                     WHERE a.series = e.series AND a.year <= y.bid_year), e.fv))
                 / coalesce((SELECT arg_max(a.iv, a.year) FROM annual a
                             WHERE a.series = e.series AND a.year <= y.bid_year), e.fv)) AS factor
  FROM (SELECT DISTINCT bid_year FROM clean) y, ends e GROUP BY y.bid_year
), adjusted AS (
  SELECT c.*, c.unit_price * f.factor AS true_price FROM clean c JOIN factors f USING (bid_year)
), bucketed AS (
  SELECT *, CASE WHEN quantity <= 100 THEN 100
      WHEN quantity <= 500 THEN 500 WHEN quantity <= 1000 THEN 1000 WHEN quantity <= 5000 THEN 5000
      WHEN quantity <= 10000 THEN 10000 WHEN quantity <= 50000 THEN 50000
      WHEN quantity <= 100000 THEN 100000 WHEN quantity <= 500000 THEN 500000
      WHEN quantity <= 1000000 THEN 1000000 WHEN quantity <= 5000000 THEN 5000000
      WHEN quantity <= 10000000 THEN 10000000 WHEN quantity <= 50000000 THEN 50000000
      ELSE 100 END::BIGINT AS bucket, ln(quantity) AS log_quantity
  FROM adjusted
), kept AS (
  SELECT * FROM bucketed WHERE niin IN (SELECT niin FROM bucketed GROUP BY niin HAVING count(*) >= 20)
), bounds AS (
  SELECT niin, bucket, count(*) AS n,
         CASE WHEN count(*) >= 5 THEN CASE WHEN avg(true_price) - 1.5 * stddev_samp(true_price) <= 0
                   THEN 0.0001 ELSE avg(true_price) - 1.5 * stddev_samp(true_price) END
              ELSE min(true_price) END AS low,
         CASE WHEN count(*) >= 5 THEN avg(true_price) + 1.5 * stddev_samp(true_price)
              ELSE max(true_price) END AS high
  FROM kept GROUP BY niin, bucket
), means AS (
  SELECT k.niin, k.bucket, count(*) FILTER (WHERE true_price BETWEEN low AND high) AS n_inliers,
         avg(true_price) FILTER (WHERE true_price BETWEEN low AND high) AS inlier_mean
  FROM kept k JOIN bounds b USING (niin, bucket) GROUP BY k.niin, k.bucket
)
"""

BIDS_LOAD_SQL = CLEAN_BIDS_CTE + """
SELECT bid_id, quote_type, fsc, niin, unit_price, bid_date, bid_year, quantity FROM clean
"""

ANNUAL_PRICE_INDEX_SQL = CLEAN_BIDS_CTE + """
SELECT a.series, a.year, a.iv AS index_value, e.fy AS floor_year, e.ty AS target_year,
       e.fv AS floor_value, e.tv AS target_value
FROM annual a JOIN ends e USING (series)
"""

INFLATION_ADJUSTED_BIDS_SQL = CLEAN_BIDS_CTE + """
SELECT bid_id, niin, bid_year, unit_price, true_price FROM adjusted
"""

CLEAN_BIDS_SQL = CLEAN_BIDS_CTE + """
SELECT bid_id, niin, bid_date, quantity, bucket, log_quantity, unit_price, true_price FROM kept
"""

BUCKET_OUTLIER_BOUNDS_SQL = CLEAN_BIDS_CTE + "SELECT niin, bucket, n, low, high FROM bounds"

BUCKET_INLIER_MEANS_SQL = CLEAN_BIDS_CTE + "SELECT niin, bucket, n_inliers, inlier_mean FROM means"

OUTLIER_REPLACED_BIDS_SQL = CLEAN_BIDS_CTE + """
SELECT k.bid_id, k.niin, k.bucket, k.true_price,
       CASE WHEN k.true_price BETWEEN b.low AND b.high THEN k.true_price ELSE m.inlier_mean END AS model_price,
       NOT (k.true_price BETWEEN b.low AND b.high) AS is_outlier
FROM kept k JOIN bounds b USING (niin, bucket) JOIN means m USING (niin, bucket)
"""

BUCKET_PRICE_BANDS_SQL = CLEAN_BIDS_CTE + """
SELECT niin, bucket, band, count(*) AS bids, avg(err) AS mean_error FROM (
  SELECT k.niin, k.bucket, abs(k.true_price - m.inlier_mean) AS err,
         CASE WHEN abs(k.true_price - m.inlier_mean) <= 0.10 THEN 'Pennies'
              WHEN abs(k.true_price - m.inlier_mean) <= 0.50 THEN 'Cents'
              WHEN abs(k.true_price - m.inlier_mean) <= 1.10 THEN 'Near Dollar'
              ELSE 'Dollars' END AS band
  FROM kept k JOIN means m USING (niin, bucket)) GROUP BY ALL
"""

ITEM_QUANTITY_RANGES_SQL = CLEAN_BIDS_CTE + """
SELECT niin, CAST(trunc(min(quantity)) AS BIGINT) AS min_quantity,
       CAST(trunc(max(quantity)) AS BIGINT) AS max_quantity FROM kept GROUP BY niin
"""

QUOTE_BUCKET_MEANS_SQL = CLEAN_BIDS_CTE + """
, edges AS (SELECT unnest([100, 500, 1000, 5000, 10000, 50000, 100000, 500000, 1000000, 5000000,
                           10000000, 50000000])::BIGINT AS bucket)
, g AS (SELECT i.niin, e.bucket, m.inlier_mean FROM (SELECT DISTINCT niin FROM means) i CROSS JOIN edges e
        LEFT JOIN means m ON m.niin = i.niin AND m.bucket = e.bucket)
SELECT niin, bucket, round_even(coalesce(inlier_mean,
         CASE WHEN lo IS NOT NULL AND hi IS NOT NULL THEN (lo + hi) / 2 END, 0.0), 3) AS bucket_mean
FROM (SELECT *, last(inlier_mean IGNORE NULLS) OVER (PARTITION BY niin ORDER BY bucket
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lo,
                first(inlier_mean IGNORE NULLS) OVER (PARTITION BY niin ORDER BY bucket
                  ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS hi FROM g)
"""

CLEAN_BIDS_EXPORT_SQL = CLEAN_BIDS_CTE + """
SELECT bid_id, niin, bid_date, quantity, bucket, true_price FROM kept
"""


# ---------------------------------------------------------------- building blocks

def _bids(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bids")


def _annual(spark: SparkSession, root: str) -> DataFrame:
    return P.annual_index(price_index(lookup_docs(spark, root)))


def adjusted_bids(spark: SparkSession, root: str) -> DataFrame:
    """Clean bids with ``true_price`` in the money of the indices' last year."""
    factors = P.inflation_factors(_annual(spark, root))
    return P.adjust_inflation(P.clean_bid_rows(_bids(spark, root)), factors)


def kept_bids(spark: SparkSession, root: str, min_bids: int = 20) -> DataFrame:
    """Adjusted, bucketed bids of items with at least ``min_bids`` clean bids.

    Materialised before and after the choice of items, since every statistic reads them again;
    ``slice`` spreads the bids of very common items.
    """
    bids = store_table(spark, P.with_buckets(adjusted_bids(spark, root)))
    return store_table(spark, P.min_support(deal_rows(bids, "niin", "bid_id"), "niin", min_bids))


# ---------------------------------------------------------------- queries

def bids_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate raw bids, write the clean table and a quarantine of rejected
    rows (with a reason) as Parquet under ``out``, and return the clean table.

    Writes overwrite, so rerunning over the same input yields the same tables.
    """
    out = out or scratch_path(spark, "bids_load")
    judged = P.validate_bids(read_table(spark, root, "bids")).cache()
    clean = judged.filter(F.col("reason").isNull()).select(
        "bid_id", "quote_type", "fsc", "niin", "unit_price", "bid_date", "bid_year", "quantity")
    quarantine = judged.filter(F.col("reason").isNotNull()).select(
        "bid_id", "quote_type", "fsc", "niin", "unit_price", F.col("bid_date_text").alias("bid_date"),
        "quantity", "reason")
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    judged.unpersist()
    return spark.read.parquet(f"{out}/clean")


def annual_price_index(spark: SparkSession, root: str) -> DataFrame:
    return _annual(spark, root).select("series", "year", "index_value", "floor_year", "target_year",
                                       "floor_value", "target_value")


def inflation_adjusted_bids(spark: SparkSession, root: str) -> DataFrame:
    return adjusted_bids(spark, root).select("bid_id", "niin", "bid_year", "unit_price", "true_price")


def clean_bids(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the clean bid table (Parquet) and return it as read back."""
    out = out or scratch_path(spark, "clean_bids")
    kept_bids(spark, root).select(
        "bid_id", "niin", "bid_date", "quantity", "bucket", "log_quantity", "unit_price", "true_price"
    ).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def bucket_outlier_bounds(spark: SparkSession, root: str) -> DataFrame:
    return P.outlier_bounds(kept_bids(spark, root))


def bucket_inlier_means(spark: SparkSession, root: str) -> DataFrame:
    kept = kept_bids(spark, root)
    return P.inlier_means(kept, P.outlier_bounds(kept))


def outlier_replaced_bids(spark: SparkSession, root: str) -> DataFrame:
    kept = kept_bids(spark, root)
    return P.replace_outliers(kept, P.bucket_stats(kept)).select(
        "bid_id", "niin", "bucket", "true_price", "model_price", "is_outlier")


def bucket_price_bands(spark: SparkSession, root: str) -> DataFrame:
    kept = kept_bids(spark, root)
    return P.price_bands(kept, P.bucket_stats(kept))


def item_quantity_ranges(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-item quantity range, also written as JSON lookup lines ``{niin, range: [min, max]}``."""
    out = out or scratch_path(spark, "item_quantity_ranges")
    ranges = P.key_range(kept_bids(spark, root), "niin", "quantity")
    ranges.select("niin", F.array("min_quantity", "max_quantity").alias("range")) \
        .write.mode("overwrite").json(out)
    back = spark.read.schema("niin string, range array<long>").json(out)
    return back.select("niin", F.col("range")[0].alias("min_quantity"), F.col("range")[1].alias("max_quantity"))


def quote_bucket_means(spark: SparkSession, root: str) -> DataFrame:
    kept = kept_bids(spark, root)
    return P.nearest_bucket_mean(P.inlier_means(kept, P.outlier_bounds(kept)))


EXPORT_COLUMNS = ("bid_id", "niin", "bid_date", "quantity", "bucket", "true_price")


def clean_bids_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write clean bids as fully quoted CSV with a header into a new folder and
    return the rows read back with the same schema."""
    out = out or scratch_path(spark, "clean_bids_export")
    rows = kept_bids(spark, root).select(*EXPORT_COLUMNS)
    write_delimited(rows, out, sep=",", quote_all=True, header=True)
    return read_delimited(spark, out, rows.schema, sep=",", header=True)
