"""Small document tables for the training-data operators; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, words string, start int, score double"


@pytest.fixture(scope="session")
def documents(spark):
    """Build documents from (doc_id, text) pairs, with columns named like those operators use inside."""

    def build(rows, source="site"):
        full = [(i, t, "en", source, len(t or ""), "own", 7, 0.5) for i, t in rows]
        return spark.createDataFrame(full, SCHEMA)

    return build


@pytest.fixture(scope="session")
def prose():
    """Reproducible made-up prose of a number of words."""

    def write(seed, words):
        rng = random.Random(seed)
        return " ".join("".join(rng.choice(["ba", "re", "mi", "ton", "ü", "ka"]) for _ in range(rng.randint(1, 4))) for _ in range(words))

    return write
