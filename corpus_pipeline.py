"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve their input columns. Each result is written as Parquet before the next
stage reads it, so losing an executor requires recomputing at most part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from gatepulse.llm.languages import fit_language_model, identify_languages
from gatepulse.llm.mixing import mix_documents, round_robin_weights
from gatepulse.llm.packing import pack_sequences
from gatepulse.llm.personal_data import sanitise
from gatepulse.llm.queries import SOURCE_WEIGHTS, read_documents
from gatepulse.llm.similarity import JaccardJoin
from gatepulse.session import build_session
from gatepulse.sinks.tables import write_run
from gatepulse.workspace import new_temp_path

# Input columns used by the operators.
_INPUT_COLUMNS = ("doc_id", "text", "lang", "source")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that contain no letters or match none of the languages in ``lang``.

    Rows with a null ``lang`` are evaluated like any other. If ``lang`` is null in every row, all
    documents containing a letter are kept.
    """
    identified_df = identify_languages(
        _alias_passthrough_columns(docs), fit_language_model(docs)
    )
    return _restore_columns(identified_df.where("NOT rejected"), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate cluster.

    Documents are linked at a Jaccard similarity threshold of 0.8 over five-word shingles. Exact
    duplicate rows also form a cluster. Documents without words are never clustered and are kept.
    """
    join = JaccardJoin(_alias_passthrough_columns(docs), shingle_words=5, threshold=0.8)
    return _restore_columns(join.deduplicated(), docs)


def sanitise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact personal identifiers and terms that reveal them, preserving all rows and nulls."""
    sanitised_df = sanitise(_alias_passthrough_columns(docs)).withColumn(
        "text", col("sanitised_text")
    )
    return _recompute_n_chars(_restore_columns(sanitised_df, docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so each source reaches its target share of the words.

    A document keeps its id across epochs. Null is treated as a separate source, and documents
    without words are dropped.
    """
    mixed_df = mix_documents(
        _alias_passthrough_columns(docs), round_robin_weights(SOURCE_WEIGHTS)
    )
    return _recompute_n_chars(_restore_columns(mixed_df, docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the words of all rows, including duplicates, into sequences. See ``pack_sequences``."""
    return pack_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", sanitise_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def write_stages(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing one table each to ``output_dir``.

    Returns the ``packing`` table, whose segments reference the texts in the ``source_mix`` table.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_run(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``sf_dir`` in the shared temp directory and return packed segments."""
    return write_stages(spark, sf_dir, new_temp_path(spark, "corpus"))


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename passthrough columns to avoid name collisions with operator output columns."""
    return docs.toDF(
        *(
            c if c in _INPUT_COLUMNS else f"passed_{i}"
            for i, c in enumerate(docs.columns)
        )
    )


def _restore_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    return result_df.select(*_alias_passthrough_columns(docs).columns).toDF(
        *docs.columns
    )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, for rows with non-null text."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", coalesce(length, "n_chars"))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for each stage's table")
    args = parser.parse_args()
    write_stages(build_session("corpus pipeline"), args.folder, args.output)


if __name__ == "__main__":
    main()
