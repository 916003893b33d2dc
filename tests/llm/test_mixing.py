"""Tests for mixing sources to exact token budgets."""

from __future__ import annotations

import re

import pytest

from gatepulse.llm.mixing import named_weights

WEIGHTS = {"hot": 1, "small": 6, "tiny": 3, None: 2, "unwanted": 0, "blank": 4}


@pytest.mark.parametrize("weight", [-1, float("inf"), float("nan")])
def test_rejects_negative_or_non_finite_weights(weight):
    with pytest.raises(ValueError, match="finite and not negative"):
        named_weights({"a": weight})
