"""Fixtures for the corpus operator tests. All texts are synthetic."""

import pytest

from larderlab.llm import queries
from larderlab.llm.byte_pairs import resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df


@pytest.fixture(scope="session")
def byte_pairs():
    return resolve_tokenizer_path(queries.BYTE_PAIRS)


@pytest.fixture(scope="session")
def sentence_pieces():
    return resolve_tokenizer_path(queries.SENTENCE_PIECES)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, blank, very long and duplicate texts and IDs, plus columns with conflicting names."""
    return make_documents_df(spark, EDGE_CASE_ROWS, clashing=True)


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def small_rows(spark, small_dir):
    """Sorted (doc_id, text) tuples for the sample documents."""
    documents = queries.read_table(spark, small_dir, "documents")
    return sorted(map(tuple, documents.select("doc_id", "text").collect()))
