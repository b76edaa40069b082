"""Fixtures that write the synthetic corpus to temporary data folders."""

import pytest

from tests.llm.corpus import documents, generate_text, write_corpus


@pytest.fixture(scope="session")
def corpus(tmp_path_factory):
    long_document = (1000, generate_text("aa", 150_000, 1000), None, "hot")
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), [*documents(), long_document]
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"), [])
