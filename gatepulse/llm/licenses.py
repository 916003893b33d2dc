"""Detect license text in documents using n-gram matching and diagonal voting.

The word n-grams of each document are joined to the n-grams of the templates. Each hit votes for a
diagonal (text position minus template position), the offset at which the template would start.
Word insertions and deletions shift the diagonal, so nearby diagonals are merged. Candidate spans
with enough votes are then verified by word-level alignment against the template.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lag,
    lit,
    posexplode,
    struct,
)

from gatepulse.llm.arrays import RollingHash, counts_to_offsets, split_by_offsets
from gatepulse.llm.frames import (
    DOC_KEY_COLUMN,
    DOC_KEY_TYPE,
    WORK_COLUMN,
    join_doc_results,
    document_key,
    flat_map_texts,
    prepare_for_join,
    make_text_udf,
    expand_struct_fields,
)
from gatepulse.llm.license_templates import TEMPLATES, Template
from gatepulse.llm.words import ALPHANUMERIC_TABLE, TokenizedBatch

_NGRAMS_SCHEMA = pa.schema(
    {DOC_KEY_COLUMN: DOC_KEY_TYPE, "grams": pa.list_(pa.int64())}
)
_MATCH_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "template": pa.int64(),
        "label": pa.string(),
        "score": pa.float64(),
    }
)
_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "licenses": pa.list_(_MATCH_TYPE)})


class _CompiledTemplate(NamedTuple):
    """A template's word hashes, maximum edit distance (``edits``) and n-gram size (``width``)."""

    label: str
    words: np.ndarray
    edits: int
    width: int

    @property
    def min_votes(self) -> int:
        """Minimum number of intact n-grams in a match; each edit breaks at most ``width``."""
        return len(self.words) + 1 - self.width * (self.edits + 1)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, ngram_size: int = 3
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, the spans of each text that match a license template.

    Words are runs of letters and digits, with A-Z lowercased. Each match has ``start`` and ``end``
    word offsets, the ``template`` index and ``label``, and a ``score``: one minus the word edits
    per template word. Matches are sorted, and matches of different templates may overlap.
    Null and empty texts have no words and no matches. Duplicate rows each get the same result.
    """
    patterns = [_compile_template(template, ngram_size) for template in templates]
    if not patterns:
        raise ValueError("At least one template is needed.")
    widths = sorted({pattern.width for pattern in patterns})
    ngrams = flat_map_texts(
        docs.select(document_key(), "text"),
        lambda batch: _generate_ngram_rows(batch, widths),
        _NGRAMS_SCHEMA,
    )
    ngram_positions = ngrams.select(
        DOC_KEY_COLUMN, posexplode("grams").alias("position", "gram")
    )
    hits = ngram_positions.join(
        prepare_for_join(_build_template_ngrams(docs.sparkSession, patterns), "gram"),
        "gram",
    )

    verify_udf = make_text_udf(
        lambda texts, spans: _verify_candidates(texts, spans, patterns), _RESULT_TYPE
    )
    return expand_struct_fields(
        join_doc_results(docs, _find_candidate_spans(hits)),
        verify_udf("text", WORK_COLUMN),
        _RESULT_TYPE,
    )


def _split(texts: pa.Array) -> TokenizedBatch:
    return TokenizedBatch(texts, ALPHANUMERIC_TABLE, lower=True)


def _compile_template(template: Template, ngram_size: int) -> _CompiledTemplate:
    word_hashes = _split(pa.array([template.text])).hashes()
    if not len(word_hashes) or not 0 < template.min_score <= 1 or ngram_size < 1:
        raise ValueError(
            f"{template.label}: needs words, a min_score in (0, 1] and a gram size."
        )
    max_edits = int((1 - template.min_score) * len(word_hashes) + 1e-9)
    # Reduce the n-gram size if needed so that every match contains at least one intact n-gram.
    return _CompiledTemplate(
        template.label,
        word_hashes,
        max_edits,
        min(ngram_size, len(word_hashes) // (max_edits + 1)),
    )


def _generate_ngram_rows(
    batch: pa.RecordBatch, widths: Sequence[int]
) -> Iterator[dict]:
    words = _split(batch["text"])
    rolling_hash = RollingHash(words.hashes())
    for width in widths:
        counts, starts = words.windows(width)
        hashes = rolling_hash.of(starts, starts + width).view(np.int64)
        yield {
            DOC_KEY_COLUMN: batch[DOC_KEY_COLUMN],
            "grams": pa.ListArray.from_arrays(counts_to_offsets(counts), hashes),
        }


def _build_template_ngrams(
    spark: SparkSession, patterns: Sequence[_CompiledTemplate]
) -> DataFrame:
    rows = []
    for index, pattern in enumerate(patterns):
        offsets = np.arange(len(pattern.words) - pattern.width + 1)
        hashes = (
            RollingHash(pattern.words)
            .of(offsets, offsets + pattern.width)
            .view(np.int64)
        )
        template = {
            "index": index,
            "length": len(pattern.words),
            "edits": pattern.edits,
            "min_votes": pattern.min_votes,
        }
        rows += [
            {"gram": ngram, "offset": offset, "template": template}
            for offset, ngram in enumerate(hashes.tolist())
        ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _find_candidate_spans(hits: DataFrame) -> DataFrame:
    """Return the word spans in each document that may match a template."""
    template = col("template")
    diagonal = col("diagonal")
    hits = hits.withColumn("diagonal", col("position") - col("offset"))
    votes = hits.groupBy(DOC_KEY_COLUMN, "template", "diagonal").agg(
        count("*").alias("votes")
    )

    diagonal_window = Window.partitionBy(DOC_KEY_COLUMN, "template").orderBy("diagonal")
    is_new_band = diagonal - lag("diagonal").over(diagonal_window) > template["edits"]
    bands = votes.withColumn("band", count_if(is_new_band).over(diagonal_window))
    spans = bands.groupBy(DOC_KEY_COLUMN, "template", "band").agg(
        F.sum("votes").alias("votes"),
        greatest(F.min(diagonal - template["edits"]), lit(0)).alias("start"),
        F.max(diagonal + template["length"] + template["edits"]).alias("end"),
    )
    candidates = spans.where(col("votes") >= template["min_votes"])
    span = struct(template["index"].alias("template"), "start", "end")
    return candidates.groupBy(DOC_KEY_COLUMN).agg(collect_list(span).alias(WORK_COLUMN))


def _verify_candidates(
    texts: pa.Array, spans: pa.Array, patterns: Sequence[_CompiledTemplate]
) -> pa.Array:
    has_spans = spans.is_valid()
    words = _split(texts.filter(has_spans))
    matches = [set() for _ in range(len(texts))]
    rows = np.flatnonzero(has_spans)
    for row, hashes in zip(
        rows, split_by_offsets(words.hashes(), words.bounds), strict=True
    ):
        for span in spans[row].as_py():
            pattern = patterns[span["template"]]
            offset = span["start"]
            for start, end, edits in _find_approximate_matches(
                hashes[offset : span["end"]], pattern
            ):
                score = 1 - edits / len(pattern.words)
                matches[row].add(
                    (
                        offset + start,
                        offset + end,
                        span["template"],
                        pattern.label,
                        score,
                    )
                )
    licenses = pa.array(
        [sorted(doc_matches) for doc_matches in matches], pa.list_(_MATCH_TYPE)
    )
    return pa.StructArray.from_arrays(
        [_split(texts).counts, licenses], fields=list(_RESULT_TYPE)
    )


def _find_approximate_matches(
    words: np.ndarray, pattern: _CompiledTemplate
) -> Iterator[tuple[int, int, int]]:
    """Yield the best non-overlapping matches within the edit limit, as (start, end, edits).

    Uses Sellers' algorithm (edit distance with a free start position). Each dynamic programming
    cell encodes two values as ``edits * edit_cost + start``.
    """
    edit_cost = len(words) + 1
    cells = np.arange(edit_cost)
    insertion_costs = cells * edit_cost
    for word in pattern.words:
        substitution_costs = cells[:-1] + (words != word) * edit_cost
        cells = cells + edit_cost
        np.minimum(cells[1:], substitution_costs, out=cells[1:])
        cells = np.minimum.accumulate(cells - insertion_costs) + insertion_costs

    edits, starts = np.divmod(cells, edit_cost)
    ends = np.flatnonzero(edits <= pattern.edits)
    is_matched = np.zeros(len(words), bool)
    for end in ends[np.lexsort((starts[ends] - ends, edits[ends]))].tolist():
        if not is_matched[starts[end] : end].any():
            is_matched[starts[end] : end] = True
            yield int(starts[end]), end, int(edits[end])
