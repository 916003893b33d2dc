"""Document fingerprints for paragraph-level diffs between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT) of paragraph digests (Eppstein, Goodrich,
Uyeda and Varghese, "What's the difference?", SIGCOMM 2011). Subtracting two tables cancels their
shared paragraphs. The rest is decoded by peeling: a pure cell holds a single digest, and removing
that digest can make other cells pure. The required table size depends on the size of the diff, not
of the documents.

A paragraph is a non-empty line. Repeated paragraphs get distinct digests, and order is ignored.
These are row-wise column functions, so they need no shuffle and work on any DataFrame.
"""

from __future__ import annotations

import base64
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from gatepulse.llm.arrays import (
    counts_to_offsets,
    enumerate_lists,
    mix_hash,
    run_start_mask,
)
from gatepulse.llm.frames import make_text_udf
from gatepulse.llm.words import TokenizedBatch, build_byte_table

DEFAULT_CELLS = 24
# Each digest is inserted into one cell of every subtable.
NUM_SUBTABLES = 3

_LINE_BYTE_TABLE = build_byte_table(r"[^\n\r]")
_CELL_DTYPE = np.dtype([("count", "<i4"), ("digests", "<u8"), ("checks", "<u4")])
_DIGESTS_TYPE = pa.list_(pa.int64())
_DIFF_TYPE = pa.struct(
    {
        "removed": _DIGESTS_TYPE,
        "added": _DIGESTS_TYPE,
        "likeness": pa.float64(),
        "cells": pa.int64(),
    }
)


class _Entries(NamedTuple):
    """Digests with their row indices and signs (1 for inserted, -1 for subtracted)."""

    rows: np.ndarray
    digests: np.ndarray
    signs: np.ndarray

    def where(self, selector: np.ndarray) -> _Entries:
        return _Entries(*(column[selector] for column in self))


def paragraph_digests(text: Column | str) -> Column:
    """Return a text's paragraph digests in order, for mapping a diff back to its paragraphs."""

    def compute_digests(texts):
        entries = _hash_paragraphs(texts)
        return _group_digests_by_row(entries.rows, entries.digests, len(texts))

    return make_text_udf(compute_digests, _DIGESTS_TYPE)(text)


def fingerprint(text: Column | str, cells: int = DEFAULT_CELLS) -> Column:
    """Return a text's Base64-encoded IBLT with ``cells`` cells. Null is treated as empty text."""
    _validate_cell_count(cells)

    def compute_fingerprints(texts):
        tables = _build_tables(_hash_paragraphs(texts), len(texts), cells)
        return pa.array(
            [base64.b64encode(table.tobytes()) for table in tables], pa.string()
        )

    return make_text_udf(compute_fingerprints, pa.string())(text)


def compare_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Diff two stored fingerprints without reading the original texts.

    Returns a struct of the sorted ``removed`` and ``added`` digests, the number of ``cells`` used,
    and ``likeness``: the Jaccard similarity of the paragraphs, or 1 if neither text has any. The
    result is null if the tables are too small to decode the diff, differ in size, or either is null.
    """
    return make_text_udf(_compare_fingerprints, _DIFF_TYPE)(old, new)


def compare_versions(
    old: Column | str, new: Column | str, cells: int = DEFAULT_CELLS
) -> Column:
    """Diff two texts, returning the same struct as ``compare_fingerprints`` but never null.

    Tables start with ``cells`` cells, and rows that fail to decode are retried at double the size.
    Null is treated as empty text.
    """
    _validate_cell_count(cells)
    return make_text_udf(lambda a, b: _compare_versions(a, b, cells), _DIFF_TYPE)(
        old, new
    )


def _validate_cell_count(cells: int) -> None:
    if cells < NUM_SUBTABLES or cells % NUM_SUBTABLES:
        raise ValueError(
            f"The number of cells must be a positive multiple of {NUM_SUBTABLES}."
        )


def _hash_paragraphs(texts: pa.Array) -> _Entries:
    lines = TokenizedBatch(texts, _LINE_BYTE_TABLE)
    rows = np.repeat(np.arange(len(texts)), lines.counts)
    hashes = lines.hashes()
    order = np.lexsort((hashes, rows))
    run_starts = np.flatnonzero(run_start_mask(rows[order], hashes[order]))
    hashes[order] += enumerate_lists(np.diff(run_starts, append=len(rows)))[1].view(
        np.uint64
    )
    return _Entries(rows, mix_hash(hashes), np.ones(len(rows), np.int32))


def _compute_checksums(digests: np.ndarray) -> np.ndarray:
    return mix_hash(digests, 1).astype(np.uint32)


def _build_tables(entries: _Entries, n_rows: int, cells: int) -> np.ndarray:
    tables = np.zeros((n_rows, cells), _CELL_DTYPE)
    _insert_entries(tables, entries)
    return tables


def _insert_entries(tables: np.ndarray, entries: _Entries) -> np.ndarray:
    """Insert entries into their rows' tables and return the flat indices of the updated cells."""
    cells, flat = tables.shape[1], tables.reshape(-1)
    subtable_size = cells // NUM_SUBTABLES
    buckets = [
        (mix_hash(entries.digests, cells + i) % subtable_size).view(np.int64)
        for i in range(NUM_SUBTABLES)
    ]
    indices = np.concatenate(
        [
            entries.rows * cells + i * subtable_size + buckets[i]
            for i in range(NUM_SUBTABLES)
        ]
    )
    np.add.at(flat["count"], indices, np.tile(entries.signs, NUM_SUBTABLES))
    np.bitwise_xor.at(flat["digests"], indices, np.tile(entries.digests, NUM_SUBTABLES))
    np.bitwise_xor.at(
        flat["checks"],
        indices,
        np.tile(_compute_checksums(entries.digests), NUM_SUBTABLES),
    )
    return indices


def _peel(tables: np.ndarray) -> _Entries:
    """Decode all tables in place, removing and returning every recoverable digest."""
    cells, flat = tables.shape[1], tables.reshape(-1)
    candidates, decoded = np.arange(len(flat)), []
    # Each pass empties at least one cell of every table it updates, so ``cells`` passes suffice.
    for _ in range(cells):
        candidates = candidates[np.abs(flat["count"][candidates]) == 1]
        pure_cells = candidates[
            _compute_checksums(flat["digests"][candidates])
            == flat["checks"][candidates]
        ]
        entries = _Entries(
            pure_cells // cells, flat["digests"][pure_cells], flat["count"][pure_cells]
        )
        entries = entries.where(np.lexsort((entries.digests, entries.rows)))
        decoded.append(entries.where(run_start_mask(entries.rows, entries.digests)))
        if not len(pure_cells):
            break
        candidates = _insert_entries(
            tables, decoded[-1]._replace(signs=-decoded[-1].signs)
        )
    return _Entries(*map(np.concatenate, zip(*decoded, strict=True)))


def _diff_tables(old: np.ndarray, new: np.ndarray) -> pa.StructArray:
    """Subtract and decode equally sized tables. Rows that can't be fully decoded are null."""
    n_rows, cells = old.shape
    residual = np.empty_like(old)
    residual["count"] = old["count"] - new["count"]
    for field in ("digests", "checks"):
        residual[field] = old[field] ^ new[field]
    entries = _peel(residual)
    entries = entries.where(np.lexsort((entries.digests.view(np.int64), entries.rows)))
    removed, added = (
        _group_digests_by_row(*entries.where(entries.signs == sign)[:2], n_rows)
        for sign in (1, -1)
    )

    n_old = old["count"].sum(axis=1) // NUM_SUBTABLES
    n_shared = n_old - removed.value_lengths()
    n_union = n_old + added.value_lengths()
    jaccard = np.divide(n_shared, n_union, out=np.ones(n_rows), where=n_union > 0)
    decode_failed = pa.array(residual.view(np.uint8).any(axis=1))
    columns = [removed, added, jaccard, np.full(n_rows, cells)]
    return pa.StructArray.from_arrays(
        columns, fields=list(_DIFF_TYPE), mask=decode_failed
    )


def _group_digests_by_row(
    rows: np.ndarray, digests: np.ndarray, n_rows: int
) -> pa.ListArray:
    offsets = counts_to_offsets(np.bincount(rows, minlength=n_rows))
    return pa.ListArray.from_arrays(offsets, digests.view(np.int64))


def _compare_versions(old: pa.Array, new: pa.Array, cells: int) -> pa.Array:
    versions, pending = [_hash_paragraphs(old), _hash_paragraphs(new)], np.arange(
        len(old)
    )
    row_indices, diffs = [], []
    while len(pending):
        result = _diff_tables(
            *(_build_tables(entries, len(pending), cells) for entries in versions)
        )
        decode_failed = result.is_null().to_numpy(zero_copy_only=False)
        row_indices.append(pending[~decode_failed])
        diffs.append(result.drop_null())
        retry_indices = np.cumsum(decode_failed) - 1
        versions = [
            v._replace(rows=retry_indices[v.rows]).where(decode_failed[v.rows])
            for v in versions
        ]
        pending, cells = pending[decode_failed], 2 * cells
    return pa.concat_arrays(diffs).take(np.argsort(np.concatenate(row_indices)))


def _compare_fingerprints(old: pa.Array, new: pa.Array) -> pa.Array:
    old_bytes, new_bytes = (
        [base64.b64decode(encoded or "") for encoded in column.to_pylist()]
        for column in (old, new)
    )
    sizes = np.array(
        [len(a) * (len(a) == len(b)) for a, b in zip(old_bytes, new_bytes, strict=True)]
    )
    row_indices = [np.flatnonzero(sizes == 0)]
    diffs = [pa.nulls(len(row_indices[0]), _DIFF_TYPE)]
    for size in np.unique(sizes[sizes > 0]):
        row_indices.append(np.flatnonzero(sizes == size))
        buffers = (
            b"".join(side[row] for row in row_indices[-1])
            for side in (old_bytes, new_bytes)
        )
        tables = (
            np.frombuffer(buffer, _CELL_DTYPE).reshape(len(row_indices[-1]), -1)
            for buffer in buffers
        )
        diffs.append(_diff_tables(*tables))
    return pa.concat_arrays(diffs).take(np.argsort(np.concatenate(row_indices)))
