"""Tests for training sequences built from caller-supplied token IDs that decode back to text."""

from __future__ import annotations

import os
from importlib.util import find_spec
from pathlib import Path

import pytest

END_OF_TEXT_TOKEN_ID = 50256


@pytest.fixture
def vocabularies():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR doesn't name the vocabularies.")
    return Path(os.environ["TOKENIZER_DIR"])


def test_package_has_no_tokenizer_module():
    assert find_spec("gatepulse.llm.tokens") is None
