"""Shared public vocabulary fixture for the tokenisation tests."""

import pytest

from pricepanel.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()
