"""Jobs over the corpus tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.

Each takes a session and the folder of the tables, runs one operator over the
whole table and returns flat rows, one per document, piece, page or component.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.decontamination import find_leaks
from fieldwork.llm.fill_in_middle import fill_in_middle, restored_text
from fieldwork.llm.html_text import extract_text
from fieldwork.llm.license_scan import scan_licenses
from fieldwork.llm.line_duplicates import drop_shared_lines
from fieldwork.llm.near_duplicates import NearDuplicateRule, near_duplicate_groups
from fieldwork.llm.packing import pack, token_pieces
from fieldwork.llm.quality_classifier import score_quality
from fieldwork.llm.quality_rules import BASE, STRICT, passes, quality_ledger
from fieldwork.llm.sharding import document_records, shard_records
from fieldwork.llm.toxicity import score_toxicity
from fieldwork.llm.url_filter import UrlRule, filter_urls
from fieldwork.llm.whitening import whiten
from fieldwork.session import ship_package

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Documents below this quality score are rejected.
QUALITY_THRESHOLD = 0.7
SHARDS = 16
URL_RULES = (
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
)


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _fold(parts: int) -> Column:
    """A repeatable fold of the documents, by checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def quality_labels(spark: SparkSession, root: str) -> DataFrame:
    """The labels that a quality classifier may see: all but fold 2 of 4."""
    return corpus_table(spark, root, "labels").filter(_fold(4) != 2)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    scores = score_quality(spark, corpus_table(spark, root, "documents"), quality_labels(spark, root))
    return scores.select("doc_id", (_fold(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity by a classifier that never sees the labels of fold 0 of 5."""
    labels = corpus_table(spark, root, "labels").filter(_fold(5) != 0)
    return score_toxicity(spark, corpus_table(spark, root, "documents"), labels).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where each token piece of ``docs`` stands in the packed sequences, with a checksum of its ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = token_pieces(docs, tokenizer, SEQUENCE_TOKENS).select(
        "doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"))
    return pack(spark, pieces, SEQUENCE_TOKENS)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    return pack_documents(spark, corpus_table(spark, root, "documents"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return filter_urls(spark, corpus_table(spark, root, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents in shards of nearly equal bytes."""
    return shard_records(spark, document_records(corpus_table(spark, root, "documents")), SHARDS).select(
        F.col("record_id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return find_leaks(spark, corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    first = F.transform("phrases", lambda p: p["first_word"])
    base = F.transform("phrases", lambda p: p["label"])
    notices = F.transform("spans", lambda s: s["label"])
    text = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return scan_licenses(spark, corpus_table(spark, root, "documents")).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(first).alias("first_word"),
        F.array_max(first).alias("last_word"), text(base).alias("base_labels"), text(F.concat(base, notices)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)))
        .alias("score"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measurements of every document, and whether the rules keep it."""
    return quality_ledger(corpus_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"), passes(STRICT).alias("kept"), "failures")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(corpus_table(spark, root, "pages")).select("page_id", "url", "text")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents, at 85 percent of shared five-word shingles."""
    return near_duplicate_groups(spark, corpus_table(spark, root, "documents"), NearDuplicateRule(percent=85))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the long lines that many of them share, as counts and a checksum of what is left."""
    return drop_shared_lines(spark, corpus_table(spark, root, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The eight strongest components of every embedding, scaled to unit variance."""
    return whiten(corpus_table(spark, root, "embeddings"))


def middle_examples(spark: SparkSession, root: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with checksums of the example and of the text rebuilt from it."""
    return fill_in_middle(corpus_table(spark, root, "documents")).select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
