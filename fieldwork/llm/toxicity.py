"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Unlabelled text hides toxic documents, so treating it as clean would teach the
wrong thing.  The non-negative risk estimator weighs the positives by the share
of toxic text (the class prior) and takes their part out of the unlabelled risk,
stopping where that estimate would turn negative.  Features are the words of a
text and their beginnings, so that inflected forms of a term count together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.text import ALPHANUMERIC, Block, blocks, find_words, hash_spans
from fieldwork.session import cut_lineage

STEM_BYTES = 5


def _features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every word and of every longer word's beginning."""
    words = find_words(block, ALPHANUMERIC)
    row, stemmed = words.row, words.end - words.start > STEM_BYTES
    start = np.append(words.start, words.start[stemmed])
    end = np.append(words.end, words.start[stemmed] + STEM_BYTES)
    marked = np.append(np.zeros(len(row), np.uint64), np.full(int(stemmed.sum()), 1, np.uint64))
    return np.append(row, row[stemmed]), hash_spans(block, start, end) ^ marked


@dataclass
class Detector:
    """Linear scores over a bounded vocabulary; the members' probabilities are averaged."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def present(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """(row, vocabulary index) pairs, each once."""
        row, key = _features(block)
        at = np.searchsorted(self.vocabulary, key)
        known = np.append(self.vocabulary, np.uint64(0))[at] == key if len(self.vocabulary) else np.zeros(len(key), bool)
        pair = np.sort(row[known] * len(self.vocabulary) + at[known])
        pair = pair[np.append(True, pair[1:] != pair[:-1])] if len(pair) else pair
        return pair // max(1, len(self.vocabulary)), pair % max(1, len(self.vocabulary))

    def scores(self, rows: int, row: np.ndarray, feature: np.ndarray) -> np.ndarray:
        logits = [np.bincount(row, w[feature], minlength=rows) + b for w, b in zip(self.weights, self.bias)]
        return (1 / (1 + np.exp(-np.clip(logits, -30, 30)))).mean(axis=0)


def fit_non_negative(positive: list[np.ndarray], unlabelled: list[np.ndarray], width: int, prior: float,
                     epochs: int = 60, seed: int = 0) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled log risk."""
    rng = np.random.default_rng(seed)
    w, b = np.zeros(width), float(np.log(prior / (1 - prior)))
    square_w, square_b = np.full(width, 1e-6), 1e-6

    def gradient(texts, picked, sign, weight):
        """Of ``weight`` times the mean log loss with label ``sign``; also the mean loss."""
        sizes = np.array([len(texts[i]) for i in picked])
        feature = np.concatenate([texts[i] for i in picked]).astype(np.int64)
        row = np.repeat(np.arange(len(picked)), sizes)
        logit = sign * (np.bincount(row, w[feature], minlength=len(picked)) + b)
        slope = -sign * weight / len(picked) / (1 + np.exp(np.clip(logit, -30, 30)))
        return np.bincount(feature, slope[row], minlength=width), slope.sum(), np.logaddexp(0, -logit).mean()

    batches = max(1, len(unlabelled) // 1000)
    for _ in range(epochs):
        some = np.array_split(rng.permutation(len(positive)), batches) if len(positive) >= batches else [np.arange(len(positive))] * batches
        for p, u in zip(some, np.array_split(rng.permutation(len(unlabelled)), batches)):
            up, up_b, _ = gradient(positive, p, 1, prior)
            off, off_b, loss_p = gradient(positive, p, -1, -prior)
            down, down_b, loss_u = gradient(unlabelled, u, -1, 1.0)
            g, g_b = up + off + down, up_b + off_b + down_b
            if loss_u - prior * loss_p < 0:  # the clean part's risk cannot be negative: step back from it
                g, g_b = -(off + down), -(off_b + down_b)
            g = g + 1e-4 * w
            square_w += g * g
            square_b += g_b * g_b
            w = w - 0.3 * g / np.sqrt(square_w)
            b = b - 0.3 * g_b / np.sqrt(square_b)
    return w, b


def fit_detector(spark: SparkSession, docs: DataFrame, toxic: DataFrame, prior: float, max_toxic: int = 5_000,
                 max_unlabelled: int = 20_000, max_features: int = 4_096, members: int = 3) -> Detector:
    """Learn from at most ``max_toxic`` documents named in ``toxic`` and ``max_unlabelled`` others of ``docs``.

    The vocabulary is the features that set the toxic sample apart most.
    """
    draw = [F.xxhash64("doc_id"), "doc_id"]
    known = toxic.select("doc_id").distinct().orderBy(*draw).limit(max_toxic).withColumn("toxic", F.lit(1))
    others = docs.select("doc_id").filter("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(max_unlabelled)
    picked = known.unionByName(others.distinct().withColumn("toxic", F.lit(0)))  # at most 25,000 ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                row, key = _features(block)
                order = np.lexsort((key, row))
                row, key = row[order], key[order]
                new = np.append(True, (row[1:] != row[:-1]) | (key[1:] != key[:-1])) if len(row) else np.zeros(0, bool)
                ends = np.searchsorted(row[new], np.arange(block.rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.rows),
                                                  pa.ListArray.from_arrays(ends, pa.array(key[new].view(np.int64)))], ["toxic", "features"])

    sample = cut_lineage(spark, docs.join(F.broadcast(picked), "doc_id").select("toxic", "text").mapInArrow(
        run, "toxic int, features array<long>"))
    sizes = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return Detector(np.zeros(0, np.uint64), np.zeros((1, 0)), np.array([np.log(prior / (1 - prior))]))
    counts = sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.sum("toxic").alias("p"), F.count("*").alias("n")).filter(F.col("p") >= max(3, sizes[1] // 500))
    share, base = F.col("p") / sizes[1], (F.col("n") - F.col("p") + 1) / (sizes[0] + 1)
    vocabulary = counts.filter(share > base).orderBy(((share - base) ** 2 / base).desc(), "feature").limit(max_features)
    keys = np.sort(np.array([r[0] for r in vocabulary.select("feature").collect()], np.int64).view(np.uint64))
    signed = np.sort(keys.view(np.int64))

    @F.pandas_udf("array<int>")
    def known_features(features):
        import pandas as pd

        return pd.Series([np.searchsorted(keys, f[np.isin(f, signed)].view(np.uint64)).astype(np.int32) for f in features])

    rows = sample.select("toxic", known_features("features").alias("f")).collect()
    texts = {k: sorted((r[1] for r in rows if r[0] == k)) for k in (0, 1)}
    texts = {k: [np.array(f, np.int64) for f in v] for k, v in texts.items()}
    fitted = [fit_non_negative(texts[1], texts[0], len(keys), prior, seed=m) for m in range(members)]
    return Detector(keys, np.array([w for w, _ in fitted]), np.array([b for _, b in fitted]))


def score_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, label_column: str = "toxic",
                   id_column: str = "doc_id", text_column: str = "text", **limits: int) -> DataFrame:
    """(doc_id, score) of every row: the probability that the text is toxic.

    Of ``labels``, the rows marked 1 are the confirmed examples; the share of ones
    gives the class prior, and nothing else is taken from the rows marked 0.
    ``limits`` go to :func:`fit_detector`.  Null and empty texts get the score of
    a text without any telling word.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    labels = labels.select(F.col(id_column).cast("long").alias("doc_id"), F.col(label_column).cast("int").alias("label")).filter("label IN (0, 1)")
    share = labels.agg(F.avg("label")).first()[0]
    prior = min(0.9, max(0.001, 0.01 if share is None else share))
    detector = spark.sparkContext.broadcast(fit_detector(spark, docs, labels.filter("label = 1"), prior, **limits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                scores = detector.value.scores(block.rows, *detector.value.present(block))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.rows), pa.array(scores)], ["doc_id", "score"])

    return docs.mapInArrow(run, "doc_id long, score double")
