"""Vectorized tokenization and word hashing, without allocating a Python object per word."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from gatepulse.llm.arrays import GOLDEN_GAMMA, enumerate_lists, mix_hash
from gatepulse.llm.frames import make_text_udf

# Default word pattern. It behaves the same in the Java and Python regex engines.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_table(pattern: str) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, chr(byte))) for byte in range(256))


NON_SPACE_TABLE = build_byte_table(WORD_PATTERN)
# Digits, ASCII letters, and all non-ASCII characters.
ALPHANUMERIC_TABLE = build_byte_table(r"[0-9A-Za-z\x80-\xFF]")


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and their offsets, treating nulls as empty."""
    filled = texts.fill_null("").cast(pa.large_binary())
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[filled.offset :][
        : len(filled) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


class TokenizedBatch:
    """A batch of texts tokenized into words: maximal runs of bytes accepted by ``byte_table``.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``text_starts[t]`` and has
    ``counts[t]`` words, starting at word index ``bounds[t]``. ``lower`` lowercases ASCII only.
    """

    def __init__(
        self, texts: pa.Array, byte_table: bytes = NON_SPACE_TABLE, lower: bool = False
    ):
        data, self.text_starts = concat_text_bytes(texts)
        self.data = data.lower() if lower else data
        is_word_byte = np.frombuffer(
            b"\0" + self.data.translate(byte_table) + b"\0", bool
        )
        is_continuation = is_word_byte[1:] & is_word_byte[:-1]
        is_continuation[self.text_starts] = False
        self.starts = np.flatnonzero(is_word_byte[1:] ^ is_continuation)
        self.ends = np.flatnonzero(is_word_byte[:-1] ^ is_continuation)
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks."""
        blocks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)
        lengths = self.ends - self.starts
        head_blocks = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix_hash(head_blocks + lengths.view(np.uint64) * GOLDEN_GAMMA)

        long_words = np.flatnonzero(lengths > 8)
        parent_indices, block_indices = enumerate_lists((lengths[long_words] - 1) // 8)
        word_indices = long_words[parent_indices]
        byte_offsets = 8 * (block_indices + 1)
        tail_blocks = (
            blocks[self.starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix_hash(tail_blocks ^ mix_hash(byte_offsets)),
            np.flatnonzero(block_indices == 0),
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of ``width``-word windows per text and each window's start index."""
        counts = np.maximum(self.counts - width + 1, 0)
        skipped = self.bounds[1:] - np.cumsum(counts) - (self.counts - counts)
        return counts, np.arange(counts.sum()) + np.repeat(skipped, counts)


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return make_text_udf(
        lambda texts: pa.array(TokenizedBatch(texts).counts), pa.int64()
    )(text)
