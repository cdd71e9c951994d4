"""Shared vocabulary fixture for the LLM tests."""

import pytest

from zonetrail.llm.vocabulary import read_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return read_vocabulary()
