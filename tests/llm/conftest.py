"""Fixtures of the corpus tests."""

import pytest


@pytest.fixture
def corpus(spark):
    """Build a documents table from texts, or from (doc_id, text) rows."""

    def build(rows, columns="doc_id long, text string"):
        rows = [row if isinstance(row, tuple) else (at, row) for at, row in enumerate(rows)]
        return spark.createDataFrame(rows, columns)

    return build
