"""Numpy helpers for the work inside a task: hashing, and many short lists held in one array."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix_hash(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values one to one. Each seed gives an unrelated hash."""
    mixed = values.view(np.uint64) + np.uint64((seed + 1) * int(GOLDEN_GAMMA) % 2**64)
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


class RollingHash:
    """Hashes of any stretches of a sequence of hashes, each in constant time."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values) + 1, GOLDEN_GAMMA))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[:-1], out=self._sums[1:])
        inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
        self._inverses = np.cumprod(np.full(len(values) + 1, inverse))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix_hash(
            (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        )


def counts_to_offsets(counts: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where consecutive lists of these lengths begin, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def enumerate_lists(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of consecutive lists of these lengths: its list, and its place in it."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - counts_to_offsets(counts)[owners]


def split_by_offsets(values: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    return [values[start:end] for start, end in pairwise(bounds.tolist())]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True for the first row, and for each that differs in some column from the row before."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def to_list_array(lists: Sequence[np.ndarray], dtype: type = np.int64) -> pa.ListArray:
    """Numpy arrays as one Arrow list column. Values are cut to the width of ``dtype``."""
    values = np.concatenate(lists).astype(dtype) if lists else np.empty(0, dtype)
    return pa.ListArray.from_arrays(
        counts_to_offsets([len(each) for each in lists]), values
    )
