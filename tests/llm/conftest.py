"""Fixtures for the corpus operator tests."""

import pytest

from riskloom.llm import texts


@pytest.fixture
def small_blocks(monkeypatch):
    """Reduce the block size so that tasks process many blocks and long texts exceed one block."""
    monkeypatch.setattr(texts, "BLOCK_BYTES", 3_000)
