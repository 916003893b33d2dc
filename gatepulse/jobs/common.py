"""Ingestion helpers and the output directory layout shared by all jobs.

Each job owns its ``output`` directory. Tables are stored in subdirectories, rejected input in
``quarantine``, and streaming progress and state in ``_checkpoint``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gatepulse import files
from gatepulse.operators.decoding import Decoder
from gatepulse.sinks.tables import write_run
from gatepulse.sources.feeds import Feed, UnionFeed, Source, open_feed, read_feed
from gatepulse.streaming.runner import FeedIngestor
from gatepulse.streaming.state import FACTS, UPDATES
from gatepulse.workspace import caching


def create_typed_intake(
    spark: SparkSession,
    source: Source,
    schema: str,
    output: str,
    trigger_seconds: float | None,
) -> FeedIngestor:
    """Create an ingestor for a stream of records that are already typed."""
    return FeedIngestor(
        spark,
        open_feed(source, schema),
        output,
        _resolve_checkpoint(spark, output),
        trigger_seconds,
    )


def create_decoded_intake(
    spark: SparkSession,
    source: Source,
    decoder: Decoder,
    output: str,
    trigger_seconds: float | None,
    checkpoint: str | None = None,
) -> FeedIngestor:
    """Create an ingestor that decodes a stream of raw messages or lines."""
    feed = open_feed(source, decoder.raw_schema)
    checkpoint = _resolve_checkpoint(spark, output, checkpoint)
    return FeedIngestor(spark, feed, output, checkpoint, trigger_seconds, decoder)


def create_intake_with_updates(
    spark: SparkSession,
    facts: Feed,
    updates: Feed,
    output: str,
    trigger_seconds: float | None,
) -> FeedIngestor:
    """Create an ingestor for a fact stream and an update stream that share a ``seq`` ordering."""
    feed = UnionFeed({FACTS: facts, UPDATES: updates})
    return FeedIngestor(
        spark, feed, output, _resolve_checkpoint(spark, output), trigger_seconds
    )


def _resolve_checkpoint(
    spark: SparkSession, output: str, custom_path: str | None = None
) -> str:
    """Return the checkpoint location, rejecting an empty checkpoint if the output is non-empty.

    A stream with a fresh checkpoint would treat the existing output batches as its own.
    """
    checkpoint = custom_path or f"{output}/_checkpoint"
    if files.list_directory(spark, output) and not files.list_directory(
        spark, checkpoint
    ):
        raise ValueError(
            f"{output} isn't empty, but {checkpoint} has no progress to resume from."
        )
    return checkpoint


def decode(
    spark: SparkSession, source: Source, decoder: Decoder, quarantine_path: str
) -> DataFrame:
    """Decode an entire source, quarantine the rejected records and return the valid ones."""
    records_df, rejects_df = decoder.split(read_feed(spark, source, decoder.raw_schema))
    write_run(rejects_df, quarantine_path)
    return records_df


@caching()
def load_lines(
    spark: SparkSession, source: Source, decoder: Decoder, output: str
) -> DataFrame:
    """Write a source's valid and rejected records and return one row per line with ``is_valid``."""
    records_df, rejects_df = decoder.split(read_feed(spark, source, decoder.raw_schema))
    valid_df = write_run(records_df, f"{output}/records").withColumn(
        "is_valid", lit(True)
    )
    invalid_df = write_run(rejects_df, f"{output}/quarantine").selectExpr(
        "seq", "false AS is_valid"
    )
    return invalid_df.unionByName(valid_df, allowMissingColumns=True)
