"""Helpers for tests of the corpus operators."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a documents table from texts, or (doc_id, text, source) rows."""

    def build(rows, **extra):
        full = []
        for n, row in enumerate(rows):
            doc_id, text, source = row if isinstance(row, tuple) else (n, row, "a")
            full.append((doc_id, text, "en", source, len(text or "")))
        return spark.createDataFrame(full, DOCUMENTS)

    return build
