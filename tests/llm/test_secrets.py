"""Tests for secret scanning. All credentials in this file are fake."""

from __future__ import annotations

import string

import numpy as np
import pytest

from gatepulse.llm import character_network
from gatepulse.llm.character_network import Network, init_network
from gatepulse.llm.secrets import fit_secret_model, scan_secrets
from tests.support import create_df

FINDINGS_SCHEMA = "before string, value string, after string, is_secret bigint"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = Network(*(w + rng.normal(0, 0.1, w.shape) for w in init_network(rng)))
    examples = [("key=", "aaaaaaaaB3", ""), ("", "é", " and")]
    labels = np.array([1, 0])

    def compute_loss(layer, step):
        logits = Network(*(w + step if w is layer else w for w in network)).logits(
            examples
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for layer, gradient in zip(
        network, network.gradients(examples, labels), strict=True
    ):
        step = rng.normal(0, 1e-7, layer.shape)
        central_difference = (
            compute_loss(layer, step) - compute_loss(layer, -step)
        ) / 2
        assert central_difference == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_logits_are_independent_of_batching_and_block_size(monkeypatch):
    network = init_network(np.random.default_rng(2))
    examples = [("a", "x" * 500 + "Z9", "b"), ("", "", ""), ("key=", "value", " 🌿")]
    unbatched_logits = [network.logits([example])[0] for example in examples]
    monkeypatch.setattr(character_network, "_POSITIONS_PER_BLOCK", 7)
    assert network.logits(examples) == pytest.approx(unbatched_logits, abs=1e-5)


def test_fit_returns_none_for_single_class(spark):
    assert (
        fit_secret_model(
            create_df(spark, FINDINGS_SCHEMA, [("", "a", "", 1), ("", "b", "", 1)])
        )
        is None
    )
