"""Fixtures for the corpus operator tests."""

import pytest

from meterhouse.runtime.session import create_local_dataframe


@pytest.fixture(scope="session")
def docs_of(spark):
    """Return a factory for multi-partition DataFrames, given a text list or ID-to-text dict."""

    def build_docs(texts):
        rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
        return create_local_dataframe(
            spark, rows, "doc_id long, text string"
        ).repartition(3, "doc_id")

    return build_docs
