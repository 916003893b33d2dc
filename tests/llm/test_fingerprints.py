"""Tests for invertible paragraph fingerprints."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from gatepulse.llm.fingerprints import (
    compare_fingerprints,
    fingerprint,
)
from tests.support import create_df


def lines(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_fingerprints_detect_small_edit_in_long_text(spark):
    old = lines(range(5000))
    pairs = [
        (old, lines(range(1, 5002))),
        (old, old),
        (old, lines(range(100))),
        (None, ""),
    ]
    fingerprints_df = create_df(spark, "old string, new string", pairs).select(
        fingerprint("old").alias("a"),
        fingerprint("new").alias("b"),
        fingerprint("old", 48).alias("c"),
    )
    other_cols = ["b", "c", lit(None).cast("string")]
    edit, unchanged, rewrite, blank = rows = fingerprints_df.select(
        *(compare_fingerprints("a", other) for other in other_cols),
        col("a") == col("b"),
    ).collect()
    assert (len(edit[0].removed), len(edit[0].added), edit[0].likeness) == (
        1,
        2,
        4999 / 5002,
    )
    assert unchanged[0].likeness == blank[0].likeness == 1 and rewrite[0] is None
    assert [row[1:] for row in rows] == [(None, None, False), (None, None, True)] * 2


def test_rejects_table_size_not_multiple_of_three():
    with pytest.raises(ValueError, match="multiple of 3"):
        fingerprint("text", 16)
