import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_corpus_df


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_corpus_df(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_corpus_df(spark, [])
