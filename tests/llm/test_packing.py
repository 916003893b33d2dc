"""Tests for best-fit bin packing into sequences of several lengths."""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col

from gatepulse.llm.packing import (
    pack_best_fit,
    cheapest_length,
    pack_sequences,
    training_costs,
)
from tests.support import bag, create_df

COSTS = {4: 6.0, 10: 10.0, 20: 25.0}


def test_best_fit_uses_tightest_bin_and_opens_cheapest_size():
    # 12 only fits the expensive size 20. 9 opens a bin of size 10, the cheapest per token,
    # which is then the best fit for 1.
    assert pack_best_fit([12, 9, 5, 1], COSTS) == (
        [0, 1, 0, 1],
        [0, 0, 12, 9],
        [17, 10],
    )


def test_selects_cheapest_length_that_fits_load():
    assert [cheapest_length(load, COSTS) for load in (1, 4, 5, 11)] == [4, 4, 10, 20]
    assert cheapest_length(3, {4: 9.0, 8: 5.0}) == 8


def test_packs_every_token_once_with_low_padding(spark):
    rng, costs = Random(2), training_costs()
    rows = [(doc_id, int(rng.lognormvariate(5.5, 1.3))) for doc_id in range(3000)]
    rows += [(7, 700)] * 900 + [
        (None, 8192),
        (None, 3 * 8192 + 1),
        (-1, None),
        (-2, -5),
    ]
    docs_df = create_df(spark, "doc_id bigint, tokens bigint", rows)
    packed = pack_sequences(docs_df, size=col("tokens"), shard_pieces=1000).collect()

    sequences = defaultdict(list)
    documents = defaultdict(list)
    for chunk in packed:
        sequences[chunk.sequence_id].append(chunk)
        documents[chunk.doc_id, chunk.size, chunk.copy].append(
            (chunk.start, chunk.length)
        )
    assert bag(key[:2] for key in documents) == bag(
        (i, max(size or 0, 0)) for i, size in rows
    )
    for (_, size, _), chunks in documents.items():
        assert sorted(chunks) == [
            (i, min(size - i, 8192)) for i in range(0, size or 1, 8192)
        ]
    assert all(chunk.length == 0 for chunk in sequences.pop(None))
    for chunks in sequences.values():
        chunks.sort(key=lambda chunk: chunk.position)
        *positions, load = accumulate((chunk.length for chunk in chunks), initial=0)
        assert [chunk.position for chunk in chunks] == positions
        assert {chunk[-2:] for chunk in chunks} == {
            (cheapest_length(load, costs), load)
        }

    capacities = [chunks[0].capacity for chunks in sequences.values()]
    assert len(set(capacities)) >= 3
    assert sum(chunk.length for chunk in packed) > 0.99 * sum(capacities)
    repacked_df = pack_sequences(
        docs_df.repartition(5), size=col("tokens"), shard_pieces=1000
    )
    assert bag(repacked_df) == bag(packed)


@pytest.mark.parametrize("costs", [{}, {0: 1.0}])
def test_rejects_invalid_sequence_lengths(spark, costs):
    with pytest.raises(ValueError, match="positive sequence lengths"):
        pack_sequences(spark.range(0), costs)
