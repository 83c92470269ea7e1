"""Fixtures specific to the corpus tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture
def vocabularies() -> None:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR must name the folder of the vocabulary files")
