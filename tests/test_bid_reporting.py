"""Price curves against a direct minimisation, joins of common keys, and the reporting table run twice."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldwork.operators.skew import SLICE, deal_rows, join_by_key


def test_common_key_is_dealt_and_joined_whole(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("k"))
    table = rows.groupBy("k").agg(F.max("id").alias("top"))
    dealt = deal_rows(rows, "k", "id")
    assert dealt.filter("k = 'hot'").select(SLICE).distinct().count() > 100
    got = join_by_key(dealt, table, ["k"])
    assert got.count() == 3000 and got.filter("k = 'hot' AND top = 2997").count() == 1000
