"""Keys that tell rows apart, and a cheap first look at which rows a set of keys can hold."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.session import cut_lineage, scratch_path

#: Rows that one file can hold; the file's number stands above them in a key.
ROWS_PER_FILE = 1 << 40
#: Bits of one bitmap, and the most bitmaps that are handed to every task (64 MB).
BITMAP_BITS = 1 << 15
MAX_BITMAPS = 1 << 14


def with_row_key(spark: SparkSession, table: DataFrame, name: str = "row_key") -> DataFrame:
    """``table`` with a long that is unique to each row and the same whenever the table is read.

    A row of a table read from files is known by its file and its place there.
    Any other table is written below the checkpoint folder first.
    """
    try:
        files = table.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("place")) \
            .select("path").distinct()
    except AnalysisException:  # not read from files
        path = scratch_path(spark, "rows")
        table.write.parquet(path)
        return with_row_key(spark, spark.read.parquet(path), name)
    # One row per file.  Numbered by Spark's own operators: rows sent from here would start a second set of Python workers.
    place = F.row_number().over(Window.orderBy("path")) - 1
    numbered = cut_lineage(spark, files.select(F.col("path").alias("_path"), (place * F.lit(ROWS_PER_FILE)).alias("_from")))
    return table.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("_place")) \
        .join(F.broadcast(numbered), "_path").withColumn(name, F.col("_from") + F.col("_place")).drop("_path", "_from", "_place")


def with_hint(spark: SparkSession, table: DataFrame, keys: DataFrame, key: str, hint: str = "_maybe") -> DataFrame:
    """``table`` with a boolean: false means that the row's key is surely not among ``keys``.

    Every key sets one bit of a table of bitmaps, which grows with the number of
    keys up to a fixed size.  Rows that share a bit with some key are told apart
    only by an exact join, which then has few other rows to move.
    """
    count = keys.count()
    bitmaps = 1
    while bitmaps < MAX_BITMAPS and bitmaps * BITMAP_BITS < 16 * count:
        bitmaps *= 2
    spot = F.shiftrightunsigned(F.xxhash64(key), 1)
    bitmap, place = spot % bitmaps, F.shiftright(spot, 20) % BITMAP_BITS
    bits = cut_lineage(spark, keys.groupBy(bitmap.alias("_bitmap")).agg(F.bitmap_construct_agg(place).alias("_bits")))
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (place % 8).cast("int")) == 1
    return table.withColumn("_bitmap", bitmap).join(F.broadcast(bits), "_bitmap", "left") \
        .withColumn(hint, F.coalesce(marked, F.lit(False))).drop("_bitmap", "_bits")


def without_keys(spark: SparkSession, table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``table`` whose key is not in the column ``key`` of ``keys``; a null key is never in it."""
    hinted = with_hint(spark, table, keys, key)
    unsure = hinted.filter("_maybe").join(keys.select(key), key, "left_anti")
    return hinted.filter("NOT _maybe").unionByName(unsure).drop("_maybe")
