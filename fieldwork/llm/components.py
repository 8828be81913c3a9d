"""Connected components of an edge table by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.session import cut_lineage


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Tie each node's larger (or not larger) neighbours to its smallest neighbour.

    The smallest neighbour comes from a pre-aggregated minimum that is joined
    back, so a node with very many neighbours is never gathered in one task.
    """
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if large:
        both = both.unionByName(both.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        both = both.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    linked = both.join(least, "u")
    if large:
        linked = linked.filter("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        linked = linked.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return linked.filter("a <> b").distinct()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges(a, b)``; a component is named by its smallest node.

    Runs until a pass changes nothing.  Rows with a null end and loops add no
    link; an empty table gives an empty result.
    """
    edges = cut_lineage(spark, edges.select("a", "b").filter("a <> b").distinct())
    state = None
    while True:
        edges = cut_lineage(spark, _star(_star(edges, large=True), large=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
