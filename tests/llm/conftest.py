"""Fixtures shared by the corpus tests."""

import pytest

from tests.llm.made_up import EDGE_CASE_ROWS, make_documents_df, with_clashing_columns


@pytest.fixture(scope="session")
def odd_documents(spark):
    return with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_documents_df(spark, [])
