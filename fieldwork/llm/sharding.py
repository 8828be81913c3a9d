"""Equal-sized shards by sampled splitters, with DataFrame functions only.

Records are ordered by a key.  A size-weighted sample of keys gives quantile
boundaries, every record falls into the range between two of them, and ranges
that still turn out too large (one key may hold a third of all bytes) are
subdivided by record id.  With the exact bytes of every range known, a running
sum inside each range places every record on one global line, which is cut into
shards of equal length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.session import cut_lineage

#: Bytes of records that one range should hold, and the most ranges that are planned.
RANGE_BYTES = 256 << 20
MAX_RANGES = 1 << 14
SAMPLES_PER_RANGE = 16


def _uniform(*columns: str) -> Column:
    """A repeatable number in [0, 1) from the columns' values."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def _splitters(records: DataFrame, total: int, ranges: int) -> list[int]:
    """Boundaries that cut the bytes of a size-weighted sample of keys into equal parts."""
    wanted = F.col("size") * float(ranges * SAMPLES_PER_RANGE) / float(total)
    drawn = records.filter(_uniform("key", "record_id") < wanted).select(
        "key", F.greatest(wanted, F.lit(1.0)).alias("weight"))
    sample = sorted(tuple(r) for r in drawn.collect())  # about ``ranges * SAMPLES_PER_RANGE`` numbers
    step, seen, bounds = sum(w for _, w in sample) / ranges, 0.0, []
    for key, weight in sample:
        seen += weight
        if seen >= step * (len(bounds) + 1) and (not bounds or key > bounds[-1]):
            bounds.append(key)
    return bounds[:ranges - 1]


def _range_of(key: Column, bounds: list[int]) -> Column:
    """How many boundaries lie at or below the key, searched in two levels."""
    if not bounds:
        return F.lit(0)
    width = max(1, round(len(bounds) ** 0.5))
    groups = [bounds[i:i + width] for i in range(0, len(bounds), width)]
    fine = F.array(*(F.array(*map(F.lit, g)) for g in groups))
    below = F.size(F.filter(F.array(*(F.lit(g[0]) for g in groups)), lambda b: b <= key))
    return F.when(below == 0, 0).otherwise(
        (below - 1) * width + F.size(F.filter(F.element_at(fine, F.greatest(below, F.lit(1))), lambda b: b <= key)))


def shard_records(spark: SparkSession, records: DataFrame, shards: int) -> DataFrame:
    """``records`` with ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard).

    Needs ``record_id``, ``key`` (a long; records of one key stay together as
    far as equal sizes allow) and ``size`` (a positive long).  Shard sizes differ
    from the mean by no more than the largest record.  Repeated rows are separate
    records; an empty table stays empty.
    """
    records = cut_lineage(spark, records)
    total = records.agg(F.sum("size")).first()[0] or 1
    ranges = min(MAX_RANGES, max(4 * shards, total // RANGE_BYTES))
    ranged = records.withColumn("_range", _range_of(F.col("key"), _splitters(records, total, ranges)))
    full = -(-2 * total // ranges)
    parts = ranged.groupBy("_range").agg(F.ceil(F.sum("size") / F.lit(full)).alias("_parts"))
    ranged = ranged.join(F.broadcast(parts), "_range").withColumn(
        "_part", F.floor(_uniform("record_id", "key") * F.col("_parts")).cast("int")).drop("_parts")
    line = Window.orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("_range", "_part").agg(F.sum("size").alias("_bytes"), F.count("*").alias("_rows")).select(
        "_range", "_part", F.coalesce(F.sum("_bytes").over(line), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(line), F.lit(0)).alias("_rows_before"))  # at most 1.5 rows a range
    own = Window.partitionBy("_range", "_part").orderBy("key", "record_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = ranged.withColumn("_end", F.sum("size").over(own)).withColumn("_rank", F.count("*").over(own)).join(
        F.broadcast(before), ["_range", "_part"])
    middle = 2 * (F.col("_bytes_before") + F.col("_end")) - F.col("size")
    placed = cut_lineage(spark, placed.select(
        *records.columns, F.floor(middle * shards / F.lit(2 * total)).cast("int").alias("shard"),
        (F.col("_rows_before") + F.col("_rank")).alias("_rank")))
    first = placed.groupBy("shard").agg(F.min("_rank").alias("_first"))
    return placed.join(F.broadcast(first), "shard").select(
        *records.columns, "shard", (F.col("_rank") - F.col("_first")).alias("slot"))


def document_records(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Records of texts: size is the UTF-8 bytes plus one, the key keeps equal texts together; null is empty."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(F.col(id_column).alias("record_id"), F.xxhash64(text).alias("key"),
                       (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, id_column: str = "doc_id") -> None:
    """Write ``docs`` as one folder per shard below ``path``, which must not exist yet."""
    placed = docs.join(assigned.select(F.col("record_id").alias(id_column), "shard", "slot"), id_column)
    placed.repartition("shard", F.floor(F.col("slot") / 1_000_000)).write.partitionBy("shard").parquet(path)
