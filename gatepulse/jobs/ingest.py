"""Jobs that ingest the temperature topics as typed readings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gatepulse import files, schemas
from gatepulse.jobs.common import decode, create_decoded_intake
from gatepulse.operators.decoding import MESSAGE_DECODER
from gatepulse.operators.rows import union_feeds
from gatepulse.sinks.console import print_rows
from gatepulse.sinks.tables import AppendTable, write_run
from gatepulse.sources.feeds import Source, TopicFeed, read_feed
from gatepulse.streaming.runner import FeedIngestor, StreamJob
from gatepulse.workspace import caching

READING_WITH_ORIGIN_SCHEMA = (
    f"{schemas.READING_FIELDS}, {schemas.MESSAGE_ORIGIN_FIELDS}"
)


def start_message_decoding(
    spark: SparkSession, source: Source, output: str, *, every: float | None = None
) -> StreamJob:
    """Write each valid message as a reading with its source topic, partition and offset."""
    readings_table = AppendTable(
        spark, f"{output}/readings", READING_WITH_ORIGIN_SCHEMA
    )
    ingestor = create_decoded_intake(spark, source, MESSAGE_DECODER, output, every)
    return StreamJob(ingestor.each_batch(readings_table.append), readings_table.read)


def start_reading_ingest(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    *,
    every: float | None = 5,
) -> StreamJob:
    """Append each valid message's reading to a table exactly once, even across restarts.

    Progress is recorded in ``checkpoint`` with every micro-batch.
    """
    readings_table = AppendTable(spark, f"{output}/readings", schemas.READING_FIELDS)
    ingestor = create_decoded_intake(
        spark, source, MESSAGE_DECODER, output, every, checkpoint
    )
    queries = ingestor.only(*schemas.READING_COLUMNS).each_batch(readings_table.append)
    return StreamJob(queries, readings_table.read)


def start_live_tail(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    label: str = "readings",
    every: float | None = 1,
) -> StreamJob:
    """Print each new reading with a label and append it to a log table.

    Messages that predate the job's first start are skipped. A batch replayed after a failure may
    be printed again, but is logged only once.
    """
    log_table = AppendTable(
        spark, f"{output}/printed", f"label string, {READING_WITH_ORIGIN_SCHEMA}"
    )

    def print_and_log_batch(batch_df: DataFrame, batch_id: int) -> None:
        print_rows(batch_df.drop("seq", "received_at"), label)
        log_table.append(batch_df.withColumn("label", lit(label)), batch_id)

    ingestor = _start_from_latest(
        create_decoded_intake(spark, source, MESSAGE_DECODER, output, every)
    )
    return StreamJob(ingestor.each_batch(print_and_log_batch), log_table.read)


def _start_from_latest(ingestor: FeedIngestor) -> FeedIngestor:
    """Skip the backlog using a topic's latest offsets or a file feed's max ``seq``, saved once."""
    spark, feed = ingestor.spark, ingestor.feed
    if isinstance(feed, TopicFeed):
        options = {**feed.options, "startingOffsets": "latest"}
        return replace(ingestor, feed=replace(feed, options=options))
    bookmark_path = ingestor.state_path("backlog_end")
    if not files.exists(spark, bookmark_path):
        files.write_json(
            spark, bookmark_path, feed.read(spark).agg(F.max("seq")).first()[0]
        )
    backlog_end_seq = files.read_json(spark, bookmark_path)
    return (
        ingestor
        if backlog_end_seq is None
        else ingestor.where(col("seq") > backlog_end_seq)
    )


@caching()
def combine_readings(
    spark: SparkSession, readings: Source, messages: Source, output: str
) -> DataFrame:
    """Write the union of typed readings and decoded messages, tagged by feed, keeping duplicates."""
    readings_df = read_feed(spark, readings, schemas.READING_FIELDS)
    decoder = MESSAGE_DECODER.keeping(*readings_df.columns)
    decoded_df = decode(spark, messages, decoder, f"{output}/quarantine")
    feeds = {"readings": readings_df, "temp_messages": decoded_df}
    return write_run(union_feeds(feeds), f"{output}/readings")
