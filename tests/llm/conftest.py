"""A small text table with the rows that break careless code."""

from __future__ import annotations

import pytest

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_documents(spark):
    """Build a documents table from (doc_id, text) pairs."""

    def make(rows):
        full = [(i, t, "en", "made up", None if t is None else len(t)) for i, t in rows]
        return spark.createDataFrame(full, DOCUMENT_COLUMNS)

    return make


@pytest.fixture(scope="session")
def clashing():
    """Add columns whose names clash with the table's own or with those of results."""

    def add(df):
        return df.selectExpr("*", "'x' as TEXT", "1 as Doc_Id", "'y' as fingerprint", "2 as _0")

    return add
