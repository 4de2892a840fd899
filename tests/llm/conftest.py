"""Rows for the corpus operators; all texts are made up."""

from __future__ import annotations

import os

import numpy as np
import pytest

# Python workers import the package too.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, words string, score string"


def prose(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    parts = ["ba", "co", "di", "fu", "ge", "hal", "lin", "mor", "ne", "tas", "ver", "wi"]
    out = ["".join(rng.choice(parts, rng.integers(1, 4))) for _ in range(words)]
    return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(out))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls in every column, empty and long texts, repeated rows and ids, and
    extra columns whose names operators use themselves."""
    rows = [
        (1, prose(1, 80), "en", "a", 10, "x", "y"),
        (1, prose(1, 80), "en", "a", 10, "x", "y"),
        (2, None, None, None, None, None, None),
        (3, "", "en", "a", 0, "x", "y"),
        (None, prose(2, 60), None, "b", 1, "x", "y"),
        (None, None, None, None, None, None, None),
        (4, prose(3, 30_000), "en", None, 1, "x", "y"),
        (5, " \t\n ", "fr", "b", 4, "x", "y"),
        (6, "a" * 50_000 + "@" + "1" * 50_000, "fr", "b", 4, "x", "y"),
        (1, prose(4, 70), "en", "a", 10, "x", "y"),
        (7, "\U0001f600 é ß 1.2.3.4", "fr", "", 4, "x", "y"),
    ]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)
