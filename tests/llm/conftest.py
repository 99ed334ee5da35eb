"""Document tables that the tests of the corpus operators build."""

from __future__ import annotations

import pytest

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a document table from (doc_id, text) pairs."""

    def make(rows, lang="en", source="a"):
        return spark.createDataFrame(
            [(i, text, lang, source, len(text or "")) for i, text in rows], DOCUMENT_SCHEMA)

    return make
