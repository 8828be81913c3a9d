"""Bid cleaning, inflation adjustment and per-bucket price statistics.

Every statistic here is a ``groupBy`` aggregate, so Spark combines partial
results map-side before the shuffle.  Where bids meet the statistics of their
item again, rows dealt by :func:`fieldwork.operators.skew.deal_rows` are joined
slice by slice, so an item with a large share of all bids takes many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.functions.columns import (BUCKET_EDGES, CENTURY_PIVOT, bucketize, error_band,
                                         parse_day_month_year)
from fieldwork.operators.skew import join_by_key

SENTINEL_QUANTITIES = (0, 999999)
INDEX_WEIGHTS: Mapping[str, float] = {"a": 0.8, "b": 0.2}


def validate_bids(bids: DataFrame, sentinels: Sequence[int] = SENTINEL_QUANTITIES) -> DataFrame:
    """Parse and judge every raw bid row.

    Adds ``bid_date`` (date), ``bid_year``, ``quote_type`` (trimmed, upper)
    and ``reason``: null for a clean row, else why it is rejected.  Re-delivered
    copies of a ``bid_id`` beyond the first are rejected as ``duplicate``.
    """
    w = Window.partitionBy("bid_id").orderBy(*[F.col(c).asc_nulls_last() for c in bids.columns])
    parsed = bids.select(
        "bid_id", F.upper(F.trim("quote_type")).alias("quote_type"), "fsc", "niin", "unit_price",
        F.col("bid_date").alias("bid_date_text"), parse_day_month_year("bid_date").alias("bid_date"),
        "quantity", F.row_number().over(w).alias("copy"))
    qty_int = F.col("quantity").cast("long")
    reason = (F.when(F.col("copy") > 1, "duplicate")
              .when(F.col("quantity").isNull(), "null quantity")
              .when(F.col("unit_price").isNull(), "null unit_price")
              .when(F.col("bid_date").isNull(), "unparseable bid_date")
              .when(qty_int.isin(*sentinels), "sentinel quantity"))
    return parsed.withColumn("bid_year", F.year("bid_date")).withColumn("reason", reason).drop("copy")


def clean_bid_rows(bids: DataFrame) -> DataFrame:
    """One row per surviving ``bid_id``: the clean-bids table."""
    parsed = bids.select("bid_id", F.upper(F.trim("quote_type")).alias("quote_type"), "fsc", "niin",
                         "unit_price", parse_day_month_year("bid_date").alias("bid_date"), "quantity")
    # Dates are parsed once, before the shuffle.  Few bids have copies, so looking for them there too would only sort all rows once more.
    return (parsed.repartition("bid_id").dropDuplicates(["bid_id"])
            .filter(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
                    & F.col("bid_date").isNotNull()
                    & ~F.col("quantity").cast("long").isin(*SENTINEL_QUANTITIES))
            .withColumn("bid_year", F.year("bid_date"))
            .select("bid_id", "quote_type", "fsc", "niin", "unit_price", "bid_date", "bid_year", "quantity"))


def annual_index(index_rows: DataFrame) -> DataFrame:
    """Yearly mean per series with each series' floor and target year and value."""
    yearly = index_rows.groupBy("series", "year").agg(F.avg("value").alias("index_value"))
    ends = yearly.groupBy("series").agg(
        F.min("year").alias("floor_year"), F.max("year").alias("target_year"),
        F.min_by("index_value", "year").alias("floor_value"),
        F.max_by("index_value", "year").alias("target_value"))
    return yearly.join(ends, "series")


def inflation_factors(annual: DataFrame, weights: Mapping[str, float] = INDEX_WEIGHTS,
                      pivot: int = CENTURY_PIVOT) -> DataFrame:
    """``(bid_year, factor)`` for every year a two-digit bid date can name.

    For series ``s`` the index of a bid year is that of the latest index year
    not after it, else the series' floor.  The table has one row per
    representable year (a hundred), so it is always safe to broadcast.
    """
    spark = annual.sparkSession
    years = spark.range(1900 + pivot, 2000 + pivot).select(F.col("id").cast("int").alias("bid_year"))
    series = annual.select("series", "floor_value", "target_value").distinct()
    grid = F.broadcast(years).crossJoin(F.broadcast(series))
    idx = annual.select("series", F.col("year").alias("iy"), "index_value")
    at_or_before = (grid.join(F.broadcast(idx), (grid.series == idx.series) & (idx.iy <= grid.bid_year), "left")
                    .groupBy(grid.bid_year, grid.series, grid.floor_value, grid.target_value)
                    .agg(F.max_by("index_value", "iy").alias("iv")))
    term = F.coalesce(F.col("iv"), F.col("floor_value"))
    w = F.create_map(*[x for s, v in weights.items() for x in (F.lit(s), F.lit(v))])[F.col("series")]
    contrib = at_or_before.select("bid_year", (w * (F.col("target_value") - term) / term).alias("c"))
    return contrib.groupBy("bid_year").agg((1 + F.sum("c")).alias("factor"))


def adjust_inflation(bids: DataFrame, factors: DataFrame) -> DataFrame:
    """``true_price = unit_price * factor[bid_year]`` (negative prices keep their sign)."""
    return (bids.join(F.broadcast(factors), "bid_year", "left")
            .withColumn("true_price", F.col("unit_price") * F.col("factor")).drop("factor"))


def min_support(df: DataFrame, key: str = "niin", n: int = 20) -> DataFrame:
    """Keep keys with at least ``n`` rows (counted with a partial aggregate)."""
    keep = df.groupBy(key).count().filter(F.col("count") >= n).select(key)
    return join_by_key(df, keep, [key], "left_semi")


def outlier_bounds(df: DataFrame, keys: Sequence[str] = ("niin", "bucket"), col: str = "true_price",
                   k: float = 1.5, min_n: int = 5, floor: float = 0.0001) -> DataFrame:
    """Mean +/- ``k`` sample deviations per group; ``min`` / ``max`` for small groups.

    A lower bound at or below zero becomes ``floor``.
    """
    c = F.col(col)
    stats = df.groupBy(*keys).agg(F.count(c).alias("n"), F.avg(c).alias("mu"),
                                  F.stddev_samp(c).alias("sd"), F.min(c).alias("mn"), F.max(c).alias("mx"))
    big = F.col("n") >= min_n
    low = F.col("mu") - k * F.col("sd")
    return stats.select(
        *keys, "n",
        F.when(big, F.when(low <= 0, F.lit(floor)).otherwise(low)).otherwise(F.col("mn")).alias("low"),
        F.when(big, F.col("mu") + k * F.col("sd")).otherwise(F.col("mx")).alias("high"))


def inlier_means(df: DataFrame, bounds: DataFrame, keys: Sequence[str] = ("niin", "bucket"),
                 col: str = "true_price") -> DataFrame:
    """Mean of values within the bounds, both ends included."""
    j = join_by_key(df, bounds.select(*keys, "low", "high"), keys)
    inside = F.col(col).between(F.col("low"), F.col("high"))
    return j.groupBy(*keys).agg(F.count(F.when(inside, 1)).alias("n_inliers"),
                                F.avg(F.when(inside, F.col(col))).alias("inlier_mean"))


def bucket_stats(df: DataFrame, keys: Sequence[str] = ("niin", "bucket"), col: str = "true_price") -> DataFrame:
    """Bounds and inlier mean of every group in one table."""
    bounds = outlier_bounds(df, keys, col)
    return bounds.join(inlier_means(df, bounds, keys, col), list(keys))


def replace_outliers(df: DataFrame, stats: DataFrame, keys: Sequence[str] = ("niin", "bucket"),
                     col: str = "true_price", out: str = "model_price") -> DataFrame:
    """Values outside the bounds become the group's inlier mean; ``col`` is kept."""
    j = join_by_key(df, stats.select(*keys, "low", "high", "inlier_mean"), keys)
    inside = F.col(col).between(F.col("low"), F.col("high"))
    return (j.withColumn(out, F.when(inside, F.col(col)).otherwise(F.col("inlier_mean")))
            .withColumn("is_outlier", ~inside).drop("low", "high"))


def price_bands(df: DataFrame, stats: DataFrame, keys: Sequence[str] = ("niin", "bucket")) -> DataFrame:
    j = join_by_key(df, stats.select(*keys, "inlier_mean"), keys)
    err = F.abs(F.col("true_price") - F.col("inlier_mean"))
    return (j.withColumn("error", err).withColumn("band", error_band("error"))
            .groupBy(*keys, "band").agg(F.count("*").alias("bids"), F.avg("error").alias("mean_error")))


def key_range(df: DataFrame, key: str = "niin", col: str = "quantity") -> DataFrame:
    """Smallest and largest value per key, truncated to integers."""
    return df.groupBy(key).agg(F.min(col).cast("long").alias(f"min_{col}"),
                               F.max(col).cast("long").alias(f"max_{col}"))


def nearest_bucket_mean(means: DataFrame, key: str = "niin", edges: Sequence[float] = BUCKET_EDGES,
                        digits: int = 3) -> DataFrame:
    """Per key and bucket edge: the known mean, else the plain average of the
    nearest lower and upper known buckets when both exist, else 0.

    Each key expands to exactly ``len(edges)`` rows, so the per-key window is
    bounded no matter how many bids the key has.
    """
    spark = means.sparkSession
    edge_df = spark.createDataFrame([(int(e),) for e in edges], "bucket long")
    keys = means.select(key).distinct()
    grid = keys.crossJoin(F.broadcast(edge_df))
    j = grid.join(means.select(key, "bucket", "inlier_mean"), [key, "bucket"], "left")
    w = Window.partitionBy(key).orderBy("bucket")
    lower = F.last("inlier_mean", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    upper = F.first("inlier_mean", ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing))
    val = F.coalesce(F.col("inlier_mean"),
                     F.when(lower.isNotNull() & upper.isNotNull(), (lower + upper) / 2), F.lit(0.0))
    return j.select(key, "bucket", F.bround(val, digits).alias("bucket_mean"))


def with_buckets(df: DataFrame, edges: Sequence[float] = BUCKET_EDGES) -> DataFrame:
    return df.withColumn("bucket", bucketize("quantity", edges)).withColumn("log_quantity", F.log("quantity"))
