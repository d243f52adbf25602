"""Tables of a few rows, and a folder of real ones, for the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Builds a documents table from texts; ids count from 0."""

    def build(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        rows = [(i, text, "en", "s", len(text or "")) for i, text in zip(ids, texts, strict=True)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return build
