"""Small tables of invented documents with odd rows."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def words():
    """Made-up words, so that no two generated texts share a phrase by chance."""
    draw = random.Random(5)
    return ["".join(draw.choices("abcdefghijklmnoprstuvw", k=draw.randint(3, 9))) for _ in range(3000)]


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts):
        return spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in texts], DOCS)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Null, empty, blank, very long and repeated rows."""
    return make_docs([(1, None), (2, ""), (3, " \n\t "), (4, "word " * 60_000), (5, "a b"), (5, "a b"), (6, "é x\x1cy  z")])
