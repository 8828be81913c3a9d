"""Joins that stay even when a few keys hold a large share of all rows.

:func:`deal_rows` gives the rows of heavy keys slice numbers; :func:`join_by_key`
joins on key and slice, so a heavy key's rows meet their partner in many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is heavy when it holds more than one part in this many; so fewer keys than this can be heavy.
PARTS = 1000
SLICE = "slice"


def deal_rows(rows: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Add ``slice``: 0 for most keys, one of several numbers (by hash of ``spread_by``) for heavy ones.

    ``rows`` is read twice, so it should be cheap to read again.
    """
    counts = rows.groupBy(key).agg(F.count("*").alias("_n"))
    everything = counts.agg(F.sum("_n").alias("_all"))
    heavy = counts.crossJoin(F.broadcast(everything)).filter(F.col("_n") * PARTS > F.col("_all")) \
        .select(key, F.ceil(F.col("_n") * PARTS / F.col("_all")).cast("long").alias("_slices"))
    dealt = F.pmod(F.xxhash64(spread_by), F.col("_slices"))
    return rows.join(F.broadcast(heavy), key, "left") \
        .withColumn(SLICE, F.coalesce(dealt, F.lit(0)).cast("int")).drop("_slices")


def join_by_key(rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` with a ``table`` of one row per key, by slice where ``rows`` has been dealt.

    The table is first repeated for the slices that each key really has.
    """
    keys = list(keys)
    if SLICE not in rows.columns:
        return rows.join(table, keys, how)
    places = rows.select(*keys, SLICE).distinct()
    return rows.join(places.join(table, keys), [*keys, SLICE], how)
