"""Fixtures for the edge-case corpus used to test every operator."""

import pytest

from clickweave.llm import corpus as corpus_steps
from tests.llm.corpora import (
    get_texts_by_id,
    make_documents_df,
    make_edge_case_documents,
)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_documents_df(spark, make_edge_case_documents())


@pytest.fixture(scope="session")
def odd_corpus():
    return get_texts_by_id(make_edge_case_documents())


@pytest.fixture(autouse=True)
def small_groups_are_hot(monkeypatch):
    """Lower the salting threshold so that small groups are treated as hot keys."""
    monkeypatch.setattr(corpus_steps, "ROWS_PER_SALT", 3)
