"""Nearest-centroid language identification with several centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed byte n-grams. Spherical k-means
fits a few centroids per language, so different scripts or registers can have their own. A text is
assigned the language of the centroid with the highest cosine similarity, and is rejected if that
similarity is too low.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, avg, col, floor, log2

from gatepulse.llm.arrays import (
    counts_to_offsets,
    to_list_array,
    split_by_offsets,
    run_start_mask,
)
from gatepulse.llm.frames import (
    sample_by_label,
    iter_chunk_slices,
    split_text_batches,
    make_text_udf,
    expand_struct_fields,
)
from gatepulse.llm.words import concat_text_bytes

UNDETERMINED_LANGUAGE = "und"
NGRAM_SIZES = (2, 3, 4)
FEATURE_BITS = 16
NUM_FEATURES = 2**FEATURE_BITS
# Each centroid takes 256 KiB, so this caps the collected and broadcast model at 256 MiB.
MAX_CENTROIDS = 1024
# The outlier threshold is this many standard deviations below the mean, floored at this fraction of
# the mean. Cosines are never negative, so without the floor a high variance would accept any text.
REJECTION_DEVIATIONS = 4
MIN_SHARE = 0.1

_KMEANS_ITERATIONS = 8
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Lowercases A-Z, maps digits to zero bytes and maps all other non-letter ASCII to spaces.
_NORMALIZATION_TABLE = re.sub(
    rb"[0-9]", b"\0", re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower())
)
_RESULT_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)
_DETAILED_RESULT_TYPE = pa.struct([*_RESULT_TYPE, pa.field("n_features", pa.int64())])


class _SparseVector(NamedTuple):
    features: np.ndarray
    weights: np.ndarray

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        return self.weights @ centroids.take(self.features, axis=0)


class LanguageModel(NamedTuple):
    """The model returned by ``fit_language_model``. It can be pickled for reuse in later runs."""

    idf: np.ndarray
    # One column per centroid; ``languages`` holds the label of each column.
    centroids: np.ndarray
    languages: tuple[str, ...]
    # Baseline per language: distinct feature counts in ascending order, and the mean and standard
    # deviation of the training texts' cosine scores at each count.
    usual_scores: dict[str, tuple[Sequence[float], Sequence[float], Sequence[float]]]

    def least_score(
        self, language: str, n_features: int, min_closeness: float
    ) -> float:
        """Return a length-adjusted rejection threshold: short texts score lower and vary more."""
        feature_counts, *stats = self.usual_scores.get(language, ([1.0], [0.0], [0.0]))
        mean, stddev = (
            float(np.interp(n_features, feature_counts, values)) for values in stats
        )
        mean *= min(1, max(n_features, 1) / max(feature_counts[0], 1)) ** 0.5
        outlier_threshold = max(mean - REJECTION_DEVIATIONS * stddev, MIN_SHARE * mean)
        return min(min_closeness * mean, outlier_threshold)


def fit_language_model(
    docs_df: DataFrame, centroids_per_language: int = 4, sample_per_language: int = 1000
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies and the baseline scores used for rejection are computed from all such
    rows. Centroids are fitted on at most ``sample_per_language`` distinct texts per language. If no
    rows qualify, the model has no languages.
    """
    if centroids_per_language < 1 or sample_per_language < 1:
        raise ValueError("Each language needs at least one centroid and one text.")
    labelled_df = (
        docs_df.select("lang", "text").dropna().where(col("text").rlike(r"\p{L}"))
    )
    max_languages = MAX_CENTROIDS // centroids_per_language
    count_exprs = F.count("*"), approx_count_distinct("text")
    counts = labelled_df.groupBy("lang").agg(*count_exprs).take(max_languages + 1)
    if len(counts) > max_languages:
        raise ValueError(
            f"Over {max_languages} languages; choose fewer centroids for each."
        )
    if not counts:
        return LanguageModel(
            np.ones(NUM_FEATURES, np.float32), np.zeros((NUM_FEATURES, 0)), (), {}
        )

    idf = _compute_idf(
        labelled_df, {language: n_rows for language, n_rows, _ in counts}
    )
    distinct_counts = {language: n_texts for language, _, n_texts in counts}
    sample_df = sample_by_label(
        labelled_df, "lang", distinct_counts, sample_per_language
    )
    clusters_df = sample_df.groupBy("lang").applyInArrow(
        lambda table: _run_spherical_kmeans(table, idf, centroids_per_language),
        "lang string, cluster bigint, total array<float>",
    )
    model = LanguageModel(idf, *_select_centroids(clusters_df.toArrow()), {})
    return model._replace(usual_scores=_compute_baseline_scores(labelled_df, model))


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, min_closeness: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity to the nearest centroid) and ``rejected``.

    Predictions depend only on the text, so duplicate rows get the same result. Ties go to the
    language that sorts first. A text is rejected if its score is below both ``min_closeness`` times
    the mean for training texts of that language and length, and their outlier threshold, which is
    at least a tenth of that mean. Null texts and texts without letters are labelled ``und``, score
    0 and are rejected. A model with no languages labels every text ``und`` but rejects only those.
    """
    return expand_struct_fields(
        docs_df, _prediction_column(docs_df, model, min_closeness), _RESULT_TYPE
    )


def _count_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts' n-gram counts in CSR form: feature indices, counts and row offsets."""
    data, byte_offsets = concat_text_bytes(texts)
    sizes = np.diff(byte_offsets)
    padding = max(NGRAM_SIZES)
    # Pad with spaces to delimit the first and last words and stop n-grams from spanning two texts.
    padded = b"".join(
        b" " + text + b" " * padding for text in split_by_offsets(data, byte_offsets)
    )
    windows = np.ndarray(
        len(padded), "<u4", padded.translate(_NORMALIZATION_TABLE) + b"    ", strides=1
    ).copy()
    row_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, sizes + 1 + padding
    )
    # Skip windows with digits: nearby letters belong to codes and identifiers, not to a language.
    has_digit = (windows - np.uint32(0x01010101)) & ~windows & np.uint32(
        0x80808080
    ) != 0
    is_prose = (windows & 0xFFFF != 0x2020) & ~has_digit
    windows, row_bits = windows[is_prose], row_bits[is_prose]

    ngram_hashes = (
        (windows & np.uint32(256**size - 1)) * _HASH_MULTIPLIER for size in NGRAM_SIZES
    )
    keys = np.concatenate(
        [hashes >> (32 - FEATURE_BITS) | row_bits for hashes in ngram_hashes]
    )
    keys.sort()
    run_starts = np.flatnonzero(run_start_mask(keys))
    distinct_keys = keys[run_starts].astype(np.int64)
    offsets = counts_to_offsets(
        np.bincount(distinct_keys >> FEATURE_BITS, minlength=len(texts))
    )
    return (
        distinct_keys & (NUM_FEATURES - 1),
        np.diff(run_starts, append=len(keys)),
        offsets,
    )


def _build_tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> list[_SparseVector]:
    features, counts, offsets = _count_features(texts)
    weights = (1 + np.log(counts.astype(np.float32))) * idf[features]
    pairs = zip(
        split_by_offsets(features, offsets),
        split_by_offsets(weights, offsets),
        strict=True,
    )
    return [
        _SparseVector(indices, values / np.sqrt(values @ values))
        for indices, values in pairs
    ]


def _l2_normalize(columns: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        columns / np.maximum(np.linalg.norm(columns, axis=0), 1e-12)
    )


def _compute_idf(labelled_df: DataFrame, doc_counts: Mapping[str, int]) -> np.ndarray:
    """Compute IDF with all languages weighted equally, using integer weights to keep sums exact.

    Without balancing, the majority language's n-grams would all get a low IDF, and mixed-language
    texts would be assigned to a minority language.
    """
    n_docs = sum(doc_counts.values())
    weights = {
        language: round(16 * n_docs / count) for language, count in doc_counts.items()
    }
    mean_weight = (
        sum(weights[language] * count for language, count in doc_counts.items())
        / n_docs
    )
    partial_counts_df = labelled_df.mapInArrow(
        lambda batches: _count_document_frequencies(batches, weights),
        "feature bigint, n bigint",
    )
    table = partial_counts_df.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(NUM_FEATURES)
    frequencies[table["feature"].to_numpy()] = table["n"].to_numpy() / mean_weight
    return (1 + np.log((1 + n_docs) / (1 + frequencies))).astype(np.float32)


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch], weights: Mapping[str, int]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(NUM_FEATURES, np.int64)
    for chunk in split_text_batches(batches):
        features, _, offsets = _count_features(chunk["text"])
        feature_weights = np.repeat(
            [weights[language] for language in chunk["lang"].to_pylist()],
            np.diff(offsets),
        )
        totals += np.bincount(features, feature_weights, NUM_FEATURES).astype(np.int64)
    yield pa.record_batch({"feature": np.flatnonzero(totals), "n": totals[totals > 0]})


def _run_spherical_kmeans(
    sample: pa.Table, idf: np.ndarray, n_clusters: int
) -> pa.Table:
    """Run spherical k-means on one language's sample and return each cluster's vector sum."""
    texts = sample.sort_by("draw")["text"].combine_chunks()
    vectors = [
        vector
        for chunk in iter_chunk_slices(texts)
        for vector in _build_tfidf_vectors(texts[chunk], idf)
    ]
    assignments = np.arange(len(vectors)) % n_clusters
    for _ in range(_KMEANS_ITERATIONS):
        totals = np.zeros((n_clusters, NUM_FEATURES), np.float32)
        for cluster_id, vector in zip(assignments, vectors, strict=True):
            totals[cluster_id, vector.features] += vector.weights
        centroids = _l2_normalize(totals.T)
        assignments = np.array(
            [vector.cosines(centroids).argmax() for vector in vectors]
        )
    nonempty_ids = np.flatnonzero(totals.any(axis=1))
    language = pa.repeat(sample["lang"][0], len(nonempty_ids))
    return pa.table(
        {
            "lang": language,
            "cluster": nonempty_ids,
            "total": to_list_array(list(totals[nonempty_ids]), np.float32),
        }
    )


def _select_centroids(clusters: pa.Table) -> tuple[np.ndarray, tuple[str, ...]]:
    """Return the centroids and their languages, dropping clusters of mislabelled texts.

    A cluster counts as mislabelled if it is closer to another language's mean than to its own.
    """
    clusters = clusters.sort_by([("lang", "ascending"), ("cluster", "ascending")])
    totals = pc.list_flatten(clusters["total"]).to_numpy().reshape(-1, NUM_FEATURES)
    languages, lang_ids = np.unique(clusters["lang"].to_numpy(), return_inverse=True)
    means = _l2_normalize(
        np.add.reduceat(totals, np.flatnonzero(run_start_mask(lang_ids))).T
    )
    centroids = _l2_normalize(totals.T)
    cosines = centroids.T @ means
    matches_label = cosines[np.arange(len(lang_ids)), lang_ids] >= cosines.max(axis=1)
    keep_mask = matches_label | ~np.isin(lang_ids, lang_ids[matches_label])
    return np.ascontiguousarray(centroids[:, keep_mask]), tuple(
        languages[lang_ids[keep_mask]]
    )


def _compute_baseline_scores(labelled_df: DataFrame, model: LanguageModel) -> dict:
    scored_df = labelled_df.select(
        "lang", _prediction_column(labelled_df, model, 0.0).alias("found")
    )
    n_features = col("found.n_features")
    score = col("found.score").cast("decimal(10, 9)")
    is_correct = (col("lang") == col("found.lang_pred")).alias("is_right")
    bucket_stats_df = scored_df.groupBy(
        "lang", is_correct, floor(2 * log2(n_features))
    ).agg(
        avg(n_features).alias("size"),
        avg(score).cast("double").alias("score"),
        avg(score * score).cast("double").alias("square"),
    )
    baselines = {}
    for row in sorted(bucket_stats_df.collect(), key=lambda row: row["size"]):
        if row["is_right"]:
            feature_counts, means, stddevs = baselines.setdefault(
                row["lang"], ([], [], [])
            )
            feature_counts.append(row["size"])
            means.append(row["score"])
            stddevs.append(max(row["square"] - row["score"] ** 2, 0.0) ** 0.5)
    return baselines


def _prediction_column(
    docs_df: DataFrame, model: LanguageModel, min_closeness: float
) -> Column:
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(tuple(model))

    def classify(texts):
        return _classify_batch(
            texts, LanguageModel(*broadcast_model.value), min_closeness
        )

    return make_text_udf(classify, _DETAILED_RESULT_TYPE)("text")


def _classify_batch(
    texts: pa.Array, model: LanguageModel, min_closeness: float
) -> pa.Array:
    results = []
    for text, vector in zip(
        split_by_offsets(*concat_text_bytes(texts)),
        _build_tfidf_vectors(texts, model.idf),
        strict=True,
    ):
        n_features = len(vector.features)
        has_letter = any(map(str.isalpha, text.decode(errors="ignore")))
        if not has_letter or not model.languages:
            results.append((UNDETERMINED_LANGUAGE, 0.0, not has_letter, n_features))
            continue
        cosines = vector.cosines(model.centroids)
        nearest = cosines.argmax()
        language = model.languages[nearest]
        score = min(round(float(cosines[nearest]), 5), 1.0)
        is_rejected = score < model.least_score(language, n_features, min_closeness)
        results.append((language, score, is_rejected, n_features))
    return pa.array(results, _DETAILED_RESULT_TYPE)
