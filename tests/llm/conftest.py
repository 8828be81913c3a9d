import random

import pytest

SYLLABLES = ["ba", "re", "ti", "on", "der", "lu", "mi", "sho", "ka", "ven"]


@pytest.fixture
def prose():
    """Makes up repeatable sentences of invented words."""
    def make(words: int, seed: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))
    return make


@pytest.fixture
def documents(spark):
    """A documents table from texts, with clashing extra columns."""
    def make(texts, ids=None):
        rows = [(i, t, "kept", 1.5) for i, t in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, component_id string, score double")
    return make
