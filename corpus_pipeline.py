"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and the folder of
the other tables.  Its result is written as Parquet and read again, so a lost
executor never costs more than the stage at hand.

Stages decide on rows, not on ``doc_id``: a row without an id, or one that shares
its id with others, is judged by its own text.  The classifier and the
decontamination stage judge each row as they read it.  Null and empty texts count
as texts without words, which the quality rules reject.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm import corpus_jobs as jobs
from fieldwork.llm.decontamination import without_leaks
from fieldwork.llm.near_duplicates import near_duplicate_groups
from fieldwork.llm.quality_classifier import fit_quality, quality_score
from fieldwork.llm.quality_rules import STRICT, passes, quality_ledger
from fieldwork.llm.rows import with_row_key, without_keys
from fieldwork.session import cut_lineage, scratch_path


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier scores below the threshold."""
    model = fit_quality(spark, docs, jobs.quality_labels(spark, sf_dir))
    return docs.filter(quality_score(spark, model, F.col("text")) >= jobs.QUALITY_THRESHOLD)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a rule."""
    return quality_ledger(docs).filter(passes(STRICT)).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    keyed = with_row_key(spark, docs)
    copies = near_duplicate_groups(spark, keyed, id_column="row_key").filter("NOT kept").select(F.col("doc_id").alias("row_key"))
    return without_keys(spark, keyed, cut_lineage(spark, copies), "row_key").drop("row_key")


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_leaks(spark, docs, jobs.corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all token pieces in sequences."""
    return jobs.pack_documents(spark, docs)


STAGES = [
    ("quality classifier", quality_classifier),
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    docs = jobs.corpus_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
