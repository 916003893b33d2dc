"""Predefined ``(spark, data_dir)`` queries that each apply one operator to the documents table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from gatepulse.llm import personal_data, secrets
from gatepulse.llm.languages import fit_language_model, identify_languages
from gatepulse.llm.license_templates import FAMILY_NAME_TEMPLATES, TEMPLATES
from gatepulse.llm.licenses import scan_licenses
from gatepulse.llm.mixing import plan_mix, round_robin_weights
from gatepulse.llm.packing import pack_sequences
from gatepulse.llm.quality import evaluate_quality
from gatepulse.llm.similarity import JaccardJoin
from gatepulse.llm.substrings import remove_repeats

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document's words in packed sequences of 512 to 8,192 words."""
    return pack_sequences(read_documents(spark, data_dir))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's MIT, Apache or GPL mention positions and all detected licenses.

    ``score`` is the document's highest match score, or 0 if it has no matches.
    """
    family_indices = [TEMPLATES.index(template) for template in FAMILY_NAME_TEMPLATES]
    matches = col("licenses")
    family_matches = F.filter(
        matches, lambda match: match["template"].isin(family_indices)
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(family_matches).cast("bigint").alias("n_base"),
        array_min(family_matches["start"]).alias("first_word"),
        array_max(family_matches["start"]).alias("last_word"),
        _format_labels(family_matches).alias("base_labels"),
        _format_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def _format_labels(matches: Column) -> Column:
    return array_join(array_sort(array_distinct(matches["label"])), ",")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages of 35 or more words, and hash the rest."""
    cleaned = remove_repeats(read_documents(spark, data_dir), min_words=35)
    normalized_text = trim(
        regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
        size("repeats").cast("bigint").alias("n_repeats"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics and whether they are typical for its language and source."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_quality(read_documents(spark, data_dir))
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII counts by kind and all spans changed by sanitising."""
    sanitised = personal_data.sanitise(read_documents(spark, data_dir))
    return _build_span_report(sanitised, "spans", personal_data.PII_PATTERNS)


def build_secret_report(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Report each document's rule matches by kind and all secrets, using a model fit on ``findings``."""
    scanned = secrets.scan_secrets(docs, secrets.fit_secret_model(findings))
    return _build_span_report(scanned, "secrets", secrets.RULES)


def _build_span_report(
    docs: DataFrame, spans_column: str, kinds: Collection[str]
) -> DataFrame:
    """Return a count for each of ``kinds``, a digest of their spans, and all spans as a string."""

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(spans_column, lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return docs.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(spans_column).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return JaccardJoin(
        read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    ).groups()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words taken from each document for a mix of the same size as the corpus."""
    plan = plan_mix(
        read_documents(spark, data_dir), round_robin_weights(SOURCE_WEIGHTS)
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` third."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    predictions = identify_languages(
        docs, fit_language_model(docs.where("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")
