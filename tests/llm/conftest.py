"""Small corpora that the tests build."""

from __future__ import annotations

import os
import random

import pytest

from tests.conftest import data_root

ODD_TEXTS = [None, "", "   \n\t ", "word", "two words", "x" * 20_000, "🙂 ñandú 日本語 it's"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n long"


@pytest.fixture
def words():
    """Sentences of made-up words, the same in every run."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("aeioustrnl", k=rng.randint(2, 8))) for _ in range(3000)]
    return lambda n: " ".join(rng.choices(vocabulary, k=n))


@pytest.fixture
def odd_docs(spark):
    """Odd texts, a repeated row, a row without an id and a column with a clashing name."""
    rows = [(i, t, "en", None, None, 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id here", None, "a", 3, 2)], SCHEMA)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(data_root(), "sf0.001")
