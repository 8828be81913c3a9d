import random

import numpy as np

from fieldwork.llm.quality_classifier import score_quality
from fieldwork.llm.toxicity import score_toxicity

# The insults stand for toxic wording; the texts are made up for the test.
INSULTS = ["grumblehead", "grumbleheads", "stinkfoot", "stinkfoots"]


def accuracy(rows, truth, threshold):
    return np.mean([(r.score >= threshold) == truth[r.doc_id] for r in rows if r.doc_id in truth])


def test_quality_on_held_out_texts(spark, documents, prose):
    texts = [None, ""] + [prose(80, s) if s % 2 else " ".join([prose(1, s)] * 40 + ["$$$ ***"] * 20) for s in range(400)]
    truth = {i: bool((i - 2) % 2) for i in range(2, len(texts))}
    labels = spark.createDataFrame([(i, int(t)) for i, t in truth.items() if i % 4] + [(1, None)], "doc_id long, quality int")
    rows = score_quality(spark, documents(texts), labels).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    assert accuracy([r for r in rows if r.doc_id % 4 == 0], truth, 0.5) > 0.95


def test_toxicity_on_held_out_texts(spark, documents, prose):
    rng, texts, truth = random.Random(1), [None, ""], {}
    for s in range(600):
        words = prose(80, s).split()
        if toxic := s % 5 == 0:
            for _ in range(3):
                words.insert(rng.randrange(80), rng.choice(INSULTS))
        truth[len(texts)] = toxic
        texts.append(" ".join(words))
    labels = spark.createDataFrame([(i, int(t)) for i, t in truth.items() if i % 3], "doc_id long, toxic int")
    rows = score_toxicity(spark, documents(texts), labels).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    assert accuracy([r for r in rows if r.doc_id % 3 == 0], truth, 0.5) > 0.9


def test_tables_without_labels_or_texts(spark, documents, prose):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for score in (score_quality, score_toxicity):
        assert len(score(spark, documents([None, prose(9, 1)]), none).collect()) == 2
        assert score(spark, documents([]), none).count() == 0
