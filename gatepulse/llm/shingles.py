"""Word shingle sets and the global token orderings used for prefix filtering."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from gatepulse.llm.arrays import (
    RollingHash,
    counts_to_offsets,
    enumerate_lists,
    mix_hash,
    sorted_unique,
    split_by_offsets,
)
from gatepulse.llm.frames import split_text_batches
from gatepulse.llm.words import TokenizedBatch

# The frequency table grows with the corpus up to this many cells (a 32 MiB broadcast).
MAX_CELLS = 2**24
_MIN_CELLS = 2**16
_CELLS_PER_DOCUMENT = 16
# Per-task count tables are split into _SLICES slices and summed _FAN_IN tables at a time.
_SLICES, _FAN_IN = 64, 1024
_SLICE_SCHEMA = "slice bigint, counts binary"


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    ASCII letters are lowercased. A text with fewer than ``width`` words has a single shingle of all
    its words, and a text without words has none.
    """
    words = TokenizedBatch(texts, lower=True)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    row_indices, positions = enumerate_lists(counts)
    starts = words.bounds[row_indices] + positions
    ends = np.minimum(starts + width, words.bounds[row_indices + 1])
    hashes = RollingHash(words.hashes()).of(starts, ends)
    return [
        sorted_unique(doc_hashes)
        for doc_hashes in split_by_offsets(hashes, counts_to_offsets(counts))
    ]


def compute_frequency_levels(texts: DataFrame, width: int) -> np.ndarray:
    """Build a hash table that ranks shingles by document frequency across the whole corpus.

    Shingles that collide in a cell share its count. Collisions can make an ordering less selective,
    but prefix filtering is exact under any ordering.
    """
    target_cells = 2 ** (texts.count() * _CELLS_PER_DOCUMENT).bit_length()
    num_cells = min(max(target_cells, _MIN_CELLS), MAX_CELLS)
    slice_counts = texts.select("text").mapInArrow(
        lambda b: _count_shingles(b, width, num_cells), _SLICE_SCHEMA
    )
    slice_counts = slice_counts.withColumn(
        "team", floor(spark_partition_id() / _FAN_IN)
    )
    for group_keys in (["slice", "team"], ["slice"]):
        slice_counts = slice_counts.groupBy(*group_keys).applyInArrow(
            lambda t: _merge_counts(t, num_cells), _SLICE_SCHEMA
        )

    levels = np.zeros((_SLICES, num_cells // _SLICES), np.uint16)
    slices = slice_counts.collect()
    if slices:
        min_count = min(
            _decompress_counts(counts, num_cells).min() for _, counts in slices
        )
        for index, counts in slices:
            # Exact near the minimum count, where prefixes are chosen, and logarithmic far above it.
            levels[index] = np.rint(
                2000
                * np.log1p((_decompress_counts(counts, num_cells) - min_count) / 2000)
            )
    return levels.reshape(-1)


def compute_sort_keys(
    shingles: np.ndarray, levels: np.ndarray, num_orders: int
) -> list[np.ndarray]:
    """Return the shingles' sort keys for each global ordering. Keys also serve as shingle tokens.

    The first ordering is by ascending frequency. The others only move frequent shingles to the end
    and sort the rest by a separately seeded hash, so prefixes that overlap by chance under one
    ordering are unlikely to overlap under another.
    """
    shingle_levels = levels[
        (shingles & np.uint64(len(levels) - 1)).view(np.int64)
    ].astype(np.uint64)
    median_level = int(np.median(levels[:1024]))
    ranks_by_order = [
        shingle_levels,
        *[shingle_levels // np.uint64(2 * median_level + 8)] * (num_orders - 1),
    ]
    return [
        rank << 48 | mix_hash(shingles, seed) >> 16
        for seed, rank in enumerate(ranks_by_order)
    ]


def _count_shingles(
    batches: Iterable[pa.RecordBatch], width: int, num_cells: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(num_cells, np.uint32)
    for batch in split_text_batches(batches):
        shingles = np.concatenate(build_shingle_sets(batch["text"], width))
        np.add.at(
            counts, (shingles & np.uint64(num_cells - 1)).view(np.int64), np.uint32(1)
        )
    if counts.any():
        slices = [_compress_counts(part) for part in np.split(counts, _SLICES)]
        yield pa.record_batch({"slice": np.arange(_SLICES), "counts": slices})


def _merge_counts(partial_counts: pa.Table, num_cells: int) -> pa.Table:
    total = sum(
        _decompress_counts(counts.as_py(), num_cells)
        for counts in partial_counts["counts"]
    )
    return pa.table(
        {"slice": partial_counts["slice"][:1], "counts": [_compress_counts(total)]}
    )


def _compress_counts(counts: np.ndarray) -> bytes:
    byte_planes = counts.astype("<i8").view(np.uint8).reshape(-1, 8).T
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def _decompress_counts(compressed: bytes, num_cells: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(compressed, 8 * num_cells // _SLICES, "zstd"), np.uint8
    )
    return byte_planes.reshape(8, -1).T.copy().view("<i8").reshape(-1)
