"""Document quality from random-indexing word vectors and a small calibrated network.

Every word owns a sparse random index vector.  A word's context vector is the
sum of its neighbours' index vectors over the whole corpus; words are hashed into
a fixed number of buckets, so the table has the same size for any corpus.  A
document is pooled as the mean and spread of its words' vectors and the mean step
between neighbouring ones (which is small where a text repeats itself).  A
two-layer network learns the labels, and a temperature fitted on rows that it did
not see turns its outputs into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.partial_sums import SCHEMA, partial_table, summed_table
from fieldwork.llm.text import ALPHANUMERIC, VISIBLE, Block, blocks, find_words, hash_spans, mix

BUCKETS = 1 << 13
DIMENSIONS = 24
FEATURES = 3 * DIMENSIONS + 2


def _units(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of letter runs and of symbol runs in reading order; case is kept."""
    words, symbols = find_words(block, ALPHANUMERIC), find_words(block, VISIBLE & ~ALPHANUMERIC)
    start, end = np.append(words.start, symbols.start), np.append(words.end, symbols.end)
    order = np.argsort(start, kind="stable")
    start, end = start[order], end[order]
    return np.searchsorted(block.bounds, start, side="right") - 1, hash_spans(block, start, end, fold_case=False)


def _partial_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of neighbours' index vectors over a partition."""
    table = np.zeros(BUCKETS * DIMENSIONS)
    for batch in batches:
        for block in blocks(batch.column(0)):
            row, unit = _units(block)
            bucket = (unit % np.uint64(BUCKETS)).astype(np.int64) * DIMENSIONS
            own = mix(unit)
            plus = (own % np.uint64(DIMENSIONS)).astype(np.int64)
            minus = ((own >> np.uint64(32)) % np.uint64(DIMENSIONS)).astype(np.int64)
            together = row[1:] == row[:-1]
            for at, near in ((slice(None, -1), slice(1, None)), (slice(1, None), slice(None, -1))):
                table += np.bincount((bucket[at] + plus[near])[together], minlength=len(table))
                table -= np.bincount((bucket[at] + minus[near])[together], minlength=len(table))
    yield partial_table(table)


def word_vectors(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Unit context vectors of all word buckets, summed over every text."""
    table = summed_table(docs.select(text_column).mapInArrow(_partial_vectors, SCHEMA), (BUCKETS, DIMENSIONS))
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _pooled(vectors: np.ndarray, block: Block) -> np.ndarray:
    out = np.zeros((block.rows, FEATURES), np.float32)
    row, unit = _units(block)
    if not len(row):
        return out
    first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
    which, count = row[first], np.diff(np.append(first, len(row)))[:, None]
    v = vectors[(unit % np.uint64(BUCKETS)).astype(np.int64)]
    mean = np.add.reduceat(v, first) / count
    spread = np.sqrt(np.maximum(np.add.reduceat(v * v, first) / count - mean ** 2, 0))
    step = np.abs(np.diff(v, axis=0, prepend=v[:1]))
    step[first] = 0
    step = np.add.reduceat(step, first) / count
    moved = np.add.reduceat((np.append(True, unit[1:] != unit[:-1])).astype(float), first)[:, None] / count
    out[which] = np.hstack([mean, spread, step, moved, np.log1p(count)])
    return out


@dataclass
class Network:
    """Two layers with standardised inputs; ``temperature`` calibrates the output."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum((x - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 30, seed: int = 3) -> Network:
    """Adam on the log loss over four fifths of the rows; the rest sets the temperature.

    Without rows of both kinds the network answers with the share of ones.
    """
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(y))
    held, used = order[:len(y) // 5], order[len(y) // 5:]
    width = x.shape[1]
    mean, scale = (x[used].mean(0), x[used].std(0) + 1e-3) if len(used) else (np.zeros(width), np.ones(width))
    share = (y.sum() + 1) / (len(y) + 2)
    net = Network(mean, scale, [rng.normal(0, (2 / width) ** 0.5, (width, hidden)), np.zeros(hidden), np.zeros(hidden),
                                np.array(np.log(share / (1 - share)))])
    if len(set(y[used])) < 2:
        return net
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in net.weights]
    z, t, step = (x - mean) / scale, y.astype(float), 0
    for _ in range(epochs * max(1, min(20, 4000 // len(used)))):  # small tables are passed more often
        for batch in np.array_split(rng.permutation(used), max(1, len(used) // 256)):
            w1, b1, w2, b2 = net.weights
            h = np.maximum(z[batch] @ w1 + b1, 0)
            error = (1 / (1 + np.exp(-np.clip(h @ w2 + b2, -30, 30))) - t[batch]) / len(batch)
            back = np.outer(error, w2) * (h > 0)
            step += 1
            for i, g in enumerate((z[batch].T @ back + 1e-4 * w1, back.sum(0), h.T @ error + 1e-4 * w2, error.sum())):
                m, v = moments[i]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                net.weights[i] = net.weights[i] - 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    if len(held):
        logits, signs = net.logits(x[held]), 2 * y[held] - 1
        choices = np.geomspace(0.25, 8, 41)
        net.temperature = float(choices[np.argmin([np.logaddexp(0, -signs * logits / c).mean() for c in choices])])
    return net


@dataclass
class QualityModel:
    """Word vectors and the network that reads texts through them."""

    vectors: np.ndarray
    network: Network

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        parts = [self.network.probabilities(_pooled(self.vectors, block).astype(np.float64)) for block in blocks(texts)]
        return np.concatenate([np.zeros(0), *parts])


def fit_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, label_column: str = "quality",
                id_column: str = "doc_id", text_column: str = "text", max_labelled: int = 20_000) -> QualityModel:
    """Learn label 1 from the rows of ``docs`` that ``labels`` names by id, with a 0/1 label.

    Word vectors cover all texts.  The network is fitted on at most
    ``max_labelled`` labels, drawn by a hash of the id; null labels are passed over.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    vectors = word_vectors(docs)
    known = labels.select(F.col(id_column).cast("long").alias("doc_id"), F.col(label_column).cast("int").alias("label")) \
        .filter("label IN (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_labelled)
    shared = spark.sparkContext.broadcast(vectors)

    @F.arrow_udf("binary")
    def pooled(texts: pa.Array) -> pa.Array:
        return pa.array([x.tobytes() for block in blocks(texts) for x in _pooled(shared.value, block)], pa.binary())

    rows = docs.join(F.broadcast(known), "doc_id").select("doc_id", "label", pooled("text").alias("features")) \
        .orderBy("doc_id", "label").select("features", "label").collect()
    x = np.array([np.frombuffer(r[0], np.float32) for r in rows], np.float64).reshape(-1, FEATURES)
    return QualityModel(vectors, fit_network(x, np.array([r[1] for r in rows], np.int64)))


def quality_score(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """The probability that a text has label 1; null and empty texts count as texts without words."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.probabilities(texts), pa.float64())

    return probability(text)


def score_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                  text_column: str = "text", **fit) -> DataFrame:
    """(doc_id, score) of every row of ``docs``, by a model fitted on ``labels`` (see ``fit_quality``)."""
    model = fit_quality(spark, docs, labels, id_column=id_column, text_column=text_column, **fit)
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), quality_score(spark, model, F.col(text_column)).alias("score"))
