"""Exact substring deduplication using seed-and-extend matching.

*Seed.* Winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) selects the k-gram with the lowest
hash in every window of ``min_words`` words as its anchor. Identical windows select the same anchor,
so joining documents on their anchors finds every repeat.

*Extend.* One occurrence of each shared anchor is chosen as the reference, and the others are
compared with it word by word in both directions. This takes one comparison per occurrence, not one
per pair. Occurrences that diverge from the reference may still match each other, so their unmatched
windows are grouped by digest. Overlapping matches are then merged into maximal repeats.

Only the context around each anchor is shuffled, never document pairs. To handle skew, frequent
anchors are salted across several tasks, each of which gets a copy of the reference.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gatepulse.llm.arrays import RollingHash, counts_to_offsets, run_start_mask
from gatepulse.llm.frames import (
    DOC_KEY_COLUMN,
    DOC_KEY_TYPE,
    WORK_COLUMN,
    join_doc_results,
    document_key,
    flat_map_texts,
    materialize_and_free_shuffles,
    split_text_batches,
    make_text_udf,
    expand_struct_fields,
)
from gatepulse.llm.words import TokenizedBatch

# Target average number of occurrences per salt bucket of an anchor.
ROWS_PER_PART = 1024
_CONTEXTS_PER_BATCH = 16_384

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_ANCHORS_SCHEMA = pa.schema(
    {
        DOC_KEY_COLUMN: DOC_KEY_TYPE,
        **dict.fromkeys(["position", "anchor", "end"], pa.int64()),
    }
)
_CONTEXTS_SCHEMA = pa.schema(
    {
        DOC_KEY_COLUMN: DOC_KEY_TYPE,
        "position": pa.int64(),
        "anchor": pa.int64(),
        "parts": pa.int64(),
        "leads": pa.bool_(),
        "words_before": pa.int64(),
        "text": pa.string(),
    }
)
_EXTENDED_MATCHES_SCHEMA = pa.schema(
    {
        DOC_KEY_COLUMN: DOC_KEY_TYPE,
        **dict.fromkeys(["start", "end", "anchor", "digest"], pa.int64()),
    }
)
_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "repeats": pa.list_(_SPAN_TYPE),
        "kept_text": pa.string(),
    }
)


class _Anchors(NamedTuple):
    """The anchors of a chunk. Word indices are relative to the chunk, not the document."""

    hashes: np.ndarray
    words: np.ndarray
    # An anchor's context is the word span covered by all windows that selected it.
    context_starts: np.ndarray
    context_ends: np.ndarray
    context_hashes: np.ndarray


def remove_repeats(
    docs: DataFrame, min_words: int = 35, seed_words: int = 12
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that also occurs at another position.

    All occurrences are removed, both within and across documents. Words are compared exactly,
    ignoring the whitespace between them. ``seed_words`` is the anchor length and affects only
    performance: shorter anchors are fewer but match by chance more often.

    Adds ``n_words``, ``n_removed``, ``repeats`` (the maximal removed spans as word offsets, end
    exclusive) and ``kept_text`` (the text without those words and their trailing whitespace).
    Null text yields an empty string. Duplicate rows match each other, so all their words are
    removed unless they are shorter than ``min_words``.
    """
    if min_words < 1 or seed_words < 1:
        raise ValueError("Passages and anchors need at least one word.")
    sizes = min_words, min(seed_words, min_words)
    texts = docs.select(document_key(), "text")
    anchors = materialize_and_free_shuffles(
        flat_map_texts(
            texts, lambda chunk: _generate_anchor_rows(chunk, *sizes), _ANCHORS_SCHEMA
        ),
        "anchors",
    )
    seeded = texts.join(
        materialize_and_free_shuffles(
            _find_repeated_anchors(anchors.where("anchor IS NOT NULL")), "seeds"
        ),
        DOC_KEY_COLUMN,
    )
    contexts = flat_map_texts(
        seeded, lambda chunk: _generate_context_rows(chunk, *sizes), _CONTEXTS_SCHEMA
    )
    extended = _partition_by_anchor(contexts).mapInArrow(
        lambda batches: _extend_seeds_in_partition(batches, *sizes),
        from_arrow_schema(_EXTENDED_MATCHES_SCHEMA),
    )
    tandem_repeats = anchors.where("anchor IS NULL").select(
        DOC_KEY_COLUMN, "position", "end"
    )
    repeats = _merge_overlapping_matches(
        _matches(materialize_and_free_shuffles(extended, "matches")).union(
            tandem_repeats
        )
    )
    remove_spans_udf = make_text_udf(_remove_spans, _RESULT_TYPE)
    return expand_struct_fields(
        join_doc_results(docs, repeats),
        remove_spans_udf("text", WORK_COLUMN),
        _RESULT_TYPE,
    )


def _winnow(words: TokenizedBatch, min_words: int, seed_words: int) -> _Anchors:
    _, window_starts = words.windows(min_words)
    starts = np.arange(max(len(words.starts) - seed_words + 1, 0))
    rolling_hash = RollingHash(words.hashes())
    hashes = rolling_hash.of(starts, starts + seed_words)
    # Pack the position into the low bits so the sliding minimum picks the leftmost lowest hash.
    sliding_min = hashes >> 32 << 32 | starts.view(np.uint64)
    covered = 1
    kgrams_per_window = min_words - seed_words + 1
    while covered < kgrams_per_window:
        step = min(covered, kgrams_per_window - covered)
        sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
        covered += step
    selected = (sliding_min[window_starts] & 0xFFFFFFFF).view(np.int64)
    is_first = run_start_mask(selected)
    is_last = np.roll(is_first, -1)
    anchors = selected[is_first]
    contexts = (window_starts[is_first], window_starts[is_last] + min_words)
    return _Anchors(hashes[anchors], anchors, *contexts, rolling_hash.of(*contexts))


def _generate_anchor_rows(
    chunk: pa.RecordBatch, min_words: int, seed_words: int
) -> Iterator[dict]:
    """Yield the anchors, then the tandem repeats (runs of consecutive identical contexts).

    A tandem repeat is already a match from ``position`` to ``end``, so only its first anchor is
    emitted.
    """
    words = TokenizedBatch(chunk["text"])
    anchors = _winnow(words, min_words, seed_words)
    rows = np.searchsorted(words.bounds, anchors.words, "right") - 1
    is_first = run_start_mask(rows, anchors.context_hashes)
    doc_offsets = words.bounds[rows]
    yield {
        DOC_KEY_COLUMN: chunk[DOC_KEY_COLUMN].take(rows[is_first]),
        "position": (anchors.words - doc_offsets)[is_first],
        "anchor": anchors.hashes[is_first].view(np.int64),
        "end": pa.nulls(is_first.sum(), pa.int64()),
    }
    is_last = np.roll(is_first, -1)
    is_repeat_start = is_first & ~is_last
    is_repeat_end = is_last & ~is_first
    yield {
        DOC_KEY_COLUMN: chunk[DOC_KEY_COLUMN].take(rows[is_repeat_start]),
        "position": (anchors.context_starts - doc_offsets)[is_repeat_start],
        "anchor": pa.nulls(is_repeat_start.sum(), pa.int64()),
        "end": (anchors.context_ends - doc_offsets)[is_repeat_end],
    }


def _find_repeated_anchors(anchors: DataFrame) -> DataFrame:
    """Collect each document's anchors that occur more than once in the corpus."""
    occurrence_hash = xxhash64(DOC_KEY_COLUMN, "position")
    anchor_counts = anchors.groupBy("anchor").agg(
        count("*").alias("n"), F.min(occurrence_hash).alias("leader")
    )
    seed = struct(
        "position",
        ceil(col("n") / ROWS_PER_PART).alias("parts"),
        (occurrence_hash == col("leader")).alias("leads"),
    )
    repeated = anchors.join(
        materialize_and_free_shuffles(anchor_counts.where("n > 1"), "shared-anchors"),
        "anchor",
    )
    return repeated.groupBy(DOC_KEY_COLUMN).agg(collect_set(seed).alias("seeds"))


def _generate_context_rows(
    chunk: pa.RecordBatch, min_words: int, seed_words: int
) -> Iterator[dict]:
    words = TokenizedBatch(chunk["text"])
    anchors = _winnow(words, min_words, seed_words)
    all_seeds = chunk["seeds"].flatten()
    all_rows = np.repeat(np.arange(len(chunk)), chunk["seeds"].value_lengths())
    for offset in range(0, len(all_rows), _CONTEXTS_PER_BATCH):
        batch_slice = slice(offset, offset + _CONTEXTS_PER_BATCH)
        rows, seeds = all_rows[batch_slice], all_seeds[batch_slice]
        anchor_indices = np.searchsorted(
            anchors.words, words.bounds[rows] + seeds.field("position")
        )
        starts = anchors.context_starts[anchor_indices]
        ends = anchors.context_ends[anchor_indices]
        byte_ranges = zip(
            words.starts[starts].tolist(), words.ends[ends - 1].tolist(), strict=True
        )
        contexts = pa.array(
            [words.data[start:end] for start, end in byte_ranges], pa.binary()
        )
        yield {
            DOC_KEY_COLUMN: chunk[DOC_KEY_COLUMN].take(rows),
            **{name: seeds.field(name) for name in seeds.type.names},
            "anchor": anchors.hashes[anchor_indices].view(np.int64),
            "words_before": anchors.words[anchor_indices] - starts,
            "text": contexts.view(pa.string()),
        }


def _partition_by_anchor(contexts: DataFrame) -> DataFrame:
    """Repartition by anchor and salt, with a copy of the reference sorted first in each bucket."""
    all_salts = sequence(lit(0), col("parts") - 1)
    hash_salt = array(pmod(xxhash64(DOC_KEY_COLUMN, "position"), col("parts")))
    salted = contexts.withColumn(
        "part", explode(when(col("leads"), all_salts).otherwise(hash_salt))
    )
    return salted.repartition("anchor", "part").sortWithinPartitions(
        "anchor", "part", desc("leads")
    )


def _extend_seeds_in_partition(
    batches: Iterable[pa.RecordBatch], min_words: int, seed_words: int
) -> Iterator[pa.RecordBatch]:
    last_reference = []
    for chunk in split_text_batches(batches):
        chunk = pa.concat_batches([*last_reference, chunk])
        is_reference = run_start_mask(
            chunk["anchor"].to_numpy(), chunk["part"].to_numpy()
        )
        last_reference = [chunk.slice(np.flatnonzero(is_reference)[-1], 1)]
        yield from _extend_seeds_in_chunk(chunk, is_reference, min_words, seed_words)


def _extend_seeds_in_chunk(
    chunk: pa.RecordBatch, is_reference: np.ndarray, min_words: int, seed_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans matched within a chunk, then candidate windows for cross-chunk matching."""
    words = TokenizedBatch(chunk["text"])
    hashes = words.hashes()
    group_ids = np.cumsum(is_reference) - 1
    reference_rows = np.flatnonzero(is_reference)
    words_before = chunk["words_before"].to_numpy()
    words_after = words.counts - words_before
    anchor_starts = words.bounds[:-1] + words_before
    left_matches = _count_matching_words(
        hashes, anchor_starts - 1, words_before, reference_rows[group_ids], -1
    )
    right_matches = _count_matching_words(
        hashes, anchor_starts, words_after, reference_rows[group_ids], 1
    )

    # Column j represents the window that starts j words before the anchor.
    shifts = np.arange(min_words - seed_words + 1)
    in_bounds = (shifts <= words_before[:, None]) & (
        min_words - shifts <= words_after[:, None]
    )
    matched = (shifts <= left_matches[:, None]) & (
        min_words - shifts <= right_matches[:, None]
    )
    rows, unmatched_shifts = np.nonzero(in_bounds & ~matched)
    matched[reference_rows] = False
    matched[reference_rows] = np.logical_or.reduceat(matched, reference_rows)

    starts = anchor_starts[rows] - unmatched_shifts
    digests = RollingHash(hashes).of(starts, starts + min_words).view(np.int64)
    _, first_indices, inverse_indices, counts = np.unique_all(digests)
    matched[rows, unmatched_shifts] = counts[inverse_indices] > 1

    positions = chunk["position"].to_numpy()
    run_rows, run_bounds = np.nonzero(
        np.diff(matched, axis=1, prepend=False, append=False)
    )
    run_rows = run_rows[::2]
    min_shifts = run_bounds[::2]
    max_shifts = run_bounds[1::2] - 1
    span_columns = (
        positions[run_rows] - max_shifts,
        positions[run_rows] - min_shifts + min_words,
    )
    null_keys = [pa.nulls(len(run_rows), pa.int64())] * 2
    yield pa.record_batch(
        [chunk[DOC_KEY_COLUMN].take(run_rows), *span_columns, *null_keys],
        schema=_EXTENDED_MATCHES_SCHEMA,
    )

    may_span_chunks = (
        (chunk["parts"].to_numpy() > 1)
        | (group_ids == 0)
        | (group_ids == group_ids[-1])
    )
    first_indices = first_indices[may_span_chunks[rows[first_indices]]]
    rows, starts = (
        rows[first_indices],
        positions[rows[first_indices]] - unmatched_shifts[first_indices],
    )
    window_columns = (
        starts,
        starts + min_words,
        chunk["anchor"].take(rows),
        digests[first_indices],
    )
    yield pa.record_batch(
        [chunk[DOC_KEY_COLUMN].take(rows), *window_columns],
        schema=_EXTENDED_MATCHES_SCHEMA,
    )


def _count_matching_words(
    hashes: np.ndarray,
    starts: np.ndarray,
    max_lengths: np.ndarray,
    reference_rows: np.ndarray,
    step: int,
) -> np.ndarray:
    """Count each row's consecutive words matching its reference, from ``starts`` by ``step``."""
    max_lengths = np.minimum(max_lengths, max_lengths[reference_rows])
    offsets = np.arange(max_lengths.max() + 1)
    row_hashes = hashes.take(starts[:, None] + step * offsets, mode="clip")
    return np.minimum(
        max_lengths,
        ((row_hashes != row_hashes[reference_rows]) | (offsets == offsets[-1])).argmax(
            axis=1
        ),
    )


def _matches(extended: DataFrame) -> DataFrame:
    """Union the spans matched within a chunk with the windows that occur in multiple chunks."""
    chunk_count = count("*").over(Window.partitionBy("anchor", "digest"))
    cross_chunk = (
        extended.where("digest IS NOT NULL").withColumn("n", chunk_count).where("n > 1")
    )
    within_chunk = extended.where("digest IS NULL")
    return within_chunk.select(DOC_KEY_COLUMN, "start", "end").union(
        cross_chunk.select(DOC_KEY_COLUMN, "start", "end")
    )


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into a sorted array of spans."""
    doc_window = Window.partitionBy(DOC_KEY_COLUMN).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    labeled = matches.withColumn(
        "chain", count_if(col("start") > previous_max_end).over(doc_window)
    )
    span = struct(F.min("start").alias("start"), F.max("end").alias("end"))
    repeats = labeled.groupBy(DOC_KEY_COLUMN, "chain").agg(span.alias("span"))
    return repeats.groupBy(DOC_KEY_COLUMN).agg(
        sort_array(collect_list("span")).alias(WORK_COLUMN)
    )


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    words = TokenizedBatch(texts)
    spans = repeats.flatten().cast(_SPAN_TYPE)
    counts = repeats.value_lengths().fill_null(0).to_numpy()
    rows = np.repeat(np.arange(len(texts)), counts)
    span_starts, span_ends = (
        words.bounds[rows] + spans.field(name) for name in _SPAN_TYPE.names
    )
    next_word_starts = np.append(words.starts, len(words.data))[span_ends]
    gap_starts = words.starts[span_starts]
    gap_ends = np.minimum(next_word_starts, words.text_starts[rows + 1])

    kept_ranges = zip(
        [0, *gap_ends.tolist()], [*gap_starts.tolist(), len(words.data)], strict=True
    )
    data = b"".join(words.data[start:end] for start, end in kept_ranges)
    span_offsets = counts_to_offsets(counts)
    text_offsets = (
        words.text_starts - counts_to_offsets(gap_ends - gap_starts)[span_offsets]
    )
    kept_texts = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(text_offsets), pa.py_buffer(data)
    )
    n_removed = np.diff(counts_to_offsets(span_ends - span_starts)[span_offsets])
    columns = [
        words.counts,
        n_removed,
        pa.ListArray.from_arrays(span_offsets, spans),
        kept_texts,
    ]
    return pa.StructArray.from_arrays(columns, _RESULT_TYPE.names)
