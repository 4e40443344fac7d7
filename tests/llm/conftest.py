"""Helpers to build small document tables."""

from __future__ import annotations

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Make a documents table of texts, numbered from 0, with an extra column of a clashing name."""
    def make(texts, langs=None, sources=None):
        rows = [(i, t, (langs or ["en"] * len(texts))[i], (sources or ["a"] * len(texts))[i],
                 len(t or ""), "extra") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENT + ", size string")
    return make
