"""Rows that tests of the corpus operators share."""

from __future__ import annotations

import pytest

ODD_TEXTS = [None, "", " \t\n", "a", "The cat sat on the mat. " * 3, "The cat sat on the mat. " * 3, "x" * 5000,
             "Ünï¢ødé \U0001f600 日本語 text", "one two three four five six seven eight nine ten", "123 456 !!"]
"""Made up for the tests: null, empty, blank, repeated, very long and non-Latin texts."""


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd texts with a repeated row, a null id and extra columns whose names operators use themselves."""
    rows = [(k, t, "en", "s", 1.5, "own") for k, t in enumerate(ODD_TEXTS)]
    rows += [(3, "a", "en", "s", 1.5, "own"), (None, "no id", None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double, fingerprint string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
