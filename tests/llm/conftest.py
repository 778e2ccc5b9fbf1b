"""Fixtures for the corpus tests."""

import pytest

from vaultweave.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")
