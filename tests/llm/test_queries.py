"""Test corpus reports against brute-force references on edge-case, sample and empty inputs."""

from __future__ import annotations

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from gatepulse.llm import queries
from gatepulse.schemas import empty
from tests.llm import models
from tests.support import bag

PII_TYPES = ["email", "ip", "card", "phone"]
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def check_packing(result, docs):
    actual, expected = Counter(), Counter()
    for row in result.collect():
        actual[row.doc_id] += row.length
    for doc in docs:
        expected[doc["doc_id"]] += len(models.words(doc["text"]))
    assert dict(actual) == dict(expected)


def check_licenses(result, docs):
    def build_expected_row(doc):
        n_words, matches = models.find_phrase_occurrences(doc["text"], PHRASES)
        starts = [i for i, _ in matches]
        labels = ",".join(sorted({name for _, name in matches}))
        start_bounds = min(starts, default=None), max(starts, default=None)
        return doc["doc_id"], n_words, len(matches), *start_bounds, labels

    rows = result.collect()
    assert bag(row[:6] for row in rows) == bag(map(build_expected_row, docs))
    assert all(row.score == bool(row.labels) for row in rows)


def check_passages(result, docs):
    deduplicated = models.remove_repeated_passages([doc["text"] for doc in docs], 35)
    word_counts = [len(models.words(doc["text"])) for doc in docs]
    assert bag(result.drop("n_repeats")) == bag(
        (doc["doc_id"], n_words, n_words - len(words), models.sha256(" ".join(words)))
        for doc, n_words, words in zip(docs, word_counts, deduplicated, strict=True)
    )


def check_quality(result, docs):
    def build_expected_row(doc):
        stats = models.compute_text_statistics(doc["text"])
        failed = (
            stats["n_words"] < 20
            or 100 * stats["n_repeat_words"] > 30 * stats["n_words"]
        )
        return doc["doc_id"], *stats.values(), failed

    rows = result.collect()
    assert bag(row[:7] for row in rows) == bag(map(build_expected_row, docs))
    assert not any(row.kept and row.base_failed for row in rows)


def make_span_check(find_spans, kinds):
    def check(result, docs):
        doc_spans = [find_spans(doc["text"]) for doc in docs]
        totals = [
            [sum(span[0] == kind for span in spans) for kind in kinds]
            for spans in doc_spans
        ]
        assert bag(result) == bag(
            (
                doc["doc_id"],
                *counts,
                models.sha256(models.format_spans(spans)),
                models.format_spans(spans),
            )
            for doc, counts, spans in zip(docs, totals, doc_spans, strict=True)
        )

    return check


def check_groups(result, docs):
    sets = [models.shingles(doc["text"], 3) for doc in docs]
    components = models.find_connected_components(
        len(docs), models.find_similar_pairs(sets, 0.9)
    )
    ids_by_doc = [
        {docs[i]["doc_id"] for i in component} - {None} for component in components
    ]
    assert bag(result) == bag(
        (doc["doc_id"], len(shingles), min(connected_ids, default=None))
        for doc, shingles, connected_ids in zip(docs, sets, ids_by_doc, strict=True)
    )


def check_mix(result, docs):
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(models.words(doc["text"]))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = models.compute_mix_targets(
        sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(sources)}
    )
    by_source = {source: (sizes[source], round(targets[source], 6)) for source in sizes}
    rows, sampled_tokens = result.collect(), Counter()
    assert bag((*row[:3], round(row.target, 6)) for row in rows) == bag(
        (doc["doc_id"], len(models.words(doc["text"])), *by_source[doc["source"]])
        for doc in docs
    )
    for row in rows:
        assert 0 <= row.taken <= 3 * row.size
        sampled_tokens[row.source_size, row.target] += row.taken
    for (size, target), total in sampled_tokens.items():
        n_sources = sum(
            sizes[s] == size and abs(targets[s] - target) < 1e-6 for s in sizes
        )
        assert total == n_sources * int(target + 0.5)


def check_languages(result, docs):
    rows = result.collect()
    docs_by_id = {doc["doc_id"]: doc for doc in docs}
    assert bag(
        (row.doc_id, row.held_out, row.lang_pred == "und") for row in rows
    ) == bag(
        (
            doc["doc_id"],
            doc["doc_id"] is not None
            and zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1,
            not any(map(str.isalpha, doc["text"] or "")),
        )
        for doc in docs
    )
    held_out = [(row, docs_by_id[row.doc_id]) for row in rows if row.held_out]
    is_correct = [
        r.lang_pred == d["lang"] for r, d in held_out if d["lang"] and not r.rejected
    ]
    assert len(is_correct) >= 0.8 * len(held_out) and sum(is_correct) >= 0.95 * len(
        is_correct
    )
    assert all(0 <= row.score <= 1 for row in rows)


def secrets_by_rules(spark, data_dir):
    findings_df = empty(
        spark, "before string, value string, after string, is_secret boolean"
    )
    return queries.build_secret_report(
        queries.read_documents(spark, data_dir), findings_df
    )


CHECKS = {
    queries.packed_sequences: check_packing,
    queries.license_report: check_licenses,
    queries.repeated_passage_report: check_passages,
    queries.quality_report: check_quality,
    queries.personal_data_report: make_span_check(models.personal_spans, PII_TYPES),
    queries.near_duplicate_groups: check_groups,
    queries.source_mix: check_mix,
    queries.language_report: check_languages,
    secrets_by_rules: make_span_check(models.secret_spans, ["assign", "access", "hex"]),
}


def run_check(spark, query, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    CHECKS[query](query(spark, data_dir), docs)


@pytest.mark.parametrize("query", CHECKS, ids=lambda query: query.__name__)
def test_report_matches_reference_on_sample_data(
    concurrently, spark, sample_dir, query
):
    concurrently(lambda query: run_check(spark, query, sample_dir))
