"""Lines that many documents share, dropped everywhere but in one, with DataFrame functions only.

1. Every long line becomes a hash of its trimmed, lower-case form; from here on
   no text moves, only hashes with their document and position.
2. Hashes are range-partitioned and sorted by document and position.  Reading a
   hash's lines in that order, those of the first document stay.
3. A hash that holds a large share of all lines would fill one range, so such
   hashes, which a sample of the lines finds, are counted by pre-aggregation.
   Both ways give the same answer; the sample decides only which one a hash takes.
4. What to drop returns as one bitmap for each document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.session import cut_lineage

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: One line in so many is sampled, and a hash with more than this share of the sample is frequent.
SAMPLE_STEP = 16
FREQUENT_SHARE = 1 / 1024
KEY = ["key_a", "key_b"]


@dataclass(frozen=True)
class LineRule:
    """Lines of at least ``min_chars`` code points that stand in at least ``min_documents`` documents."""

    min_chars: int = 40
    min_documents: int = 5


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _long_lines(docs: DataFrame, rule: LineRule) -> DataFrame:
    """(doc_id, text_key, position, key_a, key_b) of every line that the rule looks at."""
    trimmed = F.btrim("line", F.lit(WHITE_SPACE))
    return docs.filter("doc_id IS NOT NULL").select("doc_id", "text_key", F.posexplode(_lines(F.col("text"))).alias("position", "line")) \
        .select("doc_id", "text_key", "position", trimmed.alias("line")).filter(F.char_length("line") >= rule.min_chars) \
        .withColumn("line", F.translate("line", UPPER, LOWER)) \
        .select("doc_id", "text_key", "position", F.xxhash64("line").alias("key_a"), F.xxhash64(F.lit(1), "line").alias("key_b"))


def _frequent(lines: DataFrame) -> DataFrame:
    """Keys with a large share of the lines: at most one over that share."""
    sample = lines.filter(F.pmod(F.xxhash64("doc_id", "position"), F.lit(SAMPLE_STEP)) == 0)
    return sample.groupBy(*KEY).count().filter(F.col("count") > max(4, sample.count() * FREQUENT_SHARE)).select(*KEY)


def _dropped_lines(spark: SparkSession, lines: DataFrame, rule: LineRule) -> DataFrame:
    """(doc_id, text_key, position) of lines whose key is shared and stays in another document."""
    frequent = cut_lineage(spark, _frequent(lines))
    counted = lines.join(F.broadcast(frequent), KEY).groupBy(*KEY, "doc_id").agg(F.lit(1).alias("one")) \
        .groupBy(*KEY).agg(F.count("*").alias("documents"), F.max("doc_id").alias("last_id")).filter(F.col("documents") >= rule.min_documents)
    often = lines.join(F.broadcast(counted), KEY).filter("doc_id < last_id")
    ranged = lines.join(F.broadcast(frequent), KEY, "left_anti").repartitionByRange(*KEY)
    in_order = Window.partitionBy(*KEY).orderBy(F.desc("doc_id"))
    rest = ranged.withColumn("nth", F.dense_rank().over(in_order)) \
        .withColumn("documents", F.max("nth").over(Window.partitionBy(*KEY))) \
        .filter((F.col("nth") > 1) & (F.col("documents") >= rule.min_documents))
    columns = ["doc_id", "text_key", "position"]
    return often.select(columns).unionByName(rest.select(columns))


def keep_bitmaps(spark: SparkSession, docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """(doc_id, text_key, n_dropped, keep) of documents that lose lines; ``docs`` has doc_id, text_key and text.

    Bit i % 64 of word i / 64 of ``keep`` tells whether line i stays.  Words
    after the last dropped line are left out, and all their lines stay.
    """
    lines = cut_lineage(spark, _long_lines(docs, rule))
    every = F.lit(-1).cast("long")
    words = _dropped_lines(spark, lines, rule).repartition("doc_id", "text_key") \
        .groupBy("doc_id", "text_key", F.shiftright("position", 6).alias("word")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, position % 64)")).alias("dropped"))
    bits = F.sort_array(F.collect_list(F.struct("word", F.bitwise_not("dropped").alias("keep"))))
    return words.groupBy("doc_id", "text_key").agg(
        F.sum(F.bit_count("dropped")).alias("n_dropped"),
        F.aggregate(bits, F.array().cast("array<long>"), lambda done, w: F.concat(
            done, F.array_repeat(every, w["word"] - F.size(done)), F.array(w["keep"]))).alias("keep"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, rule: LineRule = LineRule(), id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """(doc_id, n_lines, n_dropped, text) of every row of ``docs``, ``text`` without the dropped lines.

    Of a shared line, all copies stay in the document with the largest id that
    holds it.  Null and empty texts are one empty line.  Rows with the same id
    count as one document.  Rows without an id keep their lines and don't count.
    Other columns are not read; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    lines = _lines(F.col("text"))
    stays = lambda line, i: F.getbit(F.coalesce(F.get("keep", F.shiftright(i, 6)), F.lit(-1).cast("long")), i % 64) == 1
    return docs.join(keep_bitmaps(spark, docs, rule), ["doc_id", "text_key"], "left").select(
        "doc_id", F.size(lines).cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("keep").isNull(), F.col("text")).otherwise(F.array_join(F.filter(lines, stays), "\n")).alias("text"))
