"""Fixtures for the sample, edge-case and empty corpus directories."""

import pytest

from tests.llm.corpora import (
    make_edge_case_documents,
    make_edge_case_labels,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        make_edge_case_documents(),
        make_edge_case_labels(),
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [], [])


@pytest.fixture(scope="session")
def sample_corpus(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(params=["sample_corpus", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)
