"""Small documents for the tests of this folder. All texts are made up."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def frame(spark):
    def build(texts, **columns):
        """A documents table from {doc_id: text} or a list of (doc_id, text)."""
        rows = texts.items() if isinstance(texts, dict) else texts
        return spark.createDataFrame([(i, text, "en", f"src{(i or 0) % 3}", len(text or "")) for i, text in rows], SCHEMA)
    return build
