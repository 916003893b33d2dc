"""Tests for tokenizing and hashing batches of texts."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gatepulse.llm.frames import CHUNK_BYTES, iter_chunk_slices
from gatepulse.llm.shingles import build_shingle_sets
from gatepulse.llm.words import TokenizedBatch
from tests.llm import models

TEXTS = st.lists(
    st.none() | st.text("aA \n\x0b\x00é🌿", max_size=40), min_size=1, max_size=6
)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_tokenizes_each_text_and_hashes_words_by_bytes(texts):
    batch = TokenizedBatch(pa.array(["sliced off", *texts], pa.string())[1:])
    tokens = [
        batch.data[a:b].decode() for a, b in zip(batch.starts, batch.ends, strict=True)
    ]
    assert tokens == [word for text in texts for word in models.words(text)]
    assert batch.counts.tolist() == [len(models.words(text)) for text in texts]
    hashes = batch.hashes().tolist()
    assert (
        len(set(zip(tokens, hashes, strict=True)))
        == len(set(tokens))
        == len(set(hashes))
    )


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_hashed_shingles_preserve_intersection_sizes(texts, width):
    hashed = [
        set(row.tolist())
        for row in build_shingle_sets(pa.array(texts, pa.string()), width)
    ]
    exact = [models.shingles(text, width) for text in texts]
    expected_overlaps = [len(a & b) for a in exact for b in exact]
    assert [len(a & b) for a in hashed for b in hashed] == expected_overlaps


def test_long_word_hash_depends_on_block_order():
    blocks = ["a" * 8, "b" * 8, "c" * 8]
    texts = [
        "".join(blocks),
        "".join([blocks[0], blocks[2], blocks[1]]),
        "".join(blocks) + "\0",
    ]
    assert len(set(TokenizedBatch(pa.array(texts)).hashes().tolist())) == 3


def test_chunks_cover_all_rows_with_bounded_size():
    texts = pa.array([None] * 20_000 + ["x" * 3 * CHUNK_BYTES] + ["y" * 1000] * 1000)
    chunks = [texts[row_slice] for row_slice in iter_chunk_slices(texts)]
    assert pa.concat_arrays(chunks) == texts
    assert all(
        sum(len(text or " ") for text in c.to_pylist()[:-1]) <= CHUNK_BYTES
        for c in chunks
    )
