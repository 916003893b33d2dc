"""Export jobs that filter, route and partition readings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from gatepulse import schemas
from gatepulse.functions.json import to_json_record
from gatepulse.jobs.common import create_decoded_intake, create_typed_intake
from gatepulse.operators.decoding import MESSAGE_DECODER
from gatepulse.operators.readings import (
    TEMP_THRESHOLD,
    is_abnormal,
    route_side_outputs,
    enrich_readings,
)
from gatepulse.operators.rows import assign_writers, route
from gatepulse.sinks.tables import AppendTable, write_lines, write_run
from gatepulse.sources.feeds import Source, read_feed
from gatepulse.streaming.runner import BatchHandler, StreamJob

EXPORTED_FIELDS = ("name", "age", "temp", "ct")
COMMON_RECORD_SCHEMA = f"feed string, {schemas.READING_FIELDS}, batch_id bigint, topic string, json_text string"
# Placeholders for common-schema columns that are missing from a feed.
NO_TOPIC, NO_BATCH = "nothing", -1


def export_readings(
    spark: SparkSession, source: Source, output: str, *, older_than: int = 10
) -> DataFrame:
    """Write readings with age above ``older_than`` as JSON lines and return them with ``seq``."""
    readings_df = read_feed(spark, source, schemas.READING_FIELDS).where(
        col("age") > older_than
    )
    json_col = to_json_record(readings_df, EXPORTED_FIELDS).alias("json_text")
    write_lines(readings_df.select(json_col), f"{output}/messages")
    return readings_df.select("seq", json_col)


def start_feed_export(
    spark: SparkSession,
    readings: Source,
    messages: Source,
    output: str,
    *,
    older_than: int = 10,
    every: float | None = None,
) -> StreamJob:
    """Export readings and valid messages with age above ``older_than`` in a common JSON schema.

    Each feed runs in its own query, so neither blocks the other. Both append to the ``records``
    table, with even batch IDs for readings and odd batch IDs for messages.
    """
    records_table = AppendTable(spark, f"{output}/records", COMMON_RECORD_SCHEMA)

    def make_export_handler(
        feed_name: str, parity: int, **placeholder_columns: Column
    ) -> BatchHandler:
        def export_batch(batch_df: DataFrame, batch_id: int) -> None:
            extra_columns = {
                "feed": lit(feed_name),
                "json_text": to_json_record(batch_df, EXPORTED_FIELDS),
                **placeholder_columns,
            }
            filtered_df = batch_df.where(col("age") > older_than).withColumns(
                extra_columns
            )
            records_table.append(filtered_df, 2 * batch_id + parity)

        return export_batch

    reading_ingestor = create_typed_intake(
        spark, readings, schemas.READINGS, output, every
    )
    reading_ingestor = replace(
        reading_ingestor, checkpoint=f"{reading_ingestor.checkpoint}/readings"
    )
    message_ingestor = create_decoded_intake(
        spark, messages, MESSAGE_DECODER, output, every
    )
    queries = [
        *reading_ingestor.each_batch(
            make_export_handler("readings", 0, topic=lit(NO_TOPIC))
        ),
        *message_ingestor.each_batch(
            make_export_handler(
                "temp_messages", 1, batch_id=lit(NO_BATCH).cast("bigint")
            )
        ),
    ]
    return StreamJob(queries, records_table.read)


def split_wide_readings(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    temp_limit: int = TEMP_THRESHOLD,
) -> DataFrame:
    """Add age band and hour, then write all readings as JSON and abnormal ones as typed rows."""
    enriched_df = enrich_readings(read_feed(spark, source, schemas.READING_FIELDS))
    write_lines(
        enriched_df.select(to_json_record(enriched_df, enriched_df.columns)),
        f"{output}/main",
    )
    write_run(enriched_df.where(is_abnormal(temp_limit)), f"{output}/abnormal")
    return route(
        enriched_df, {"main": lit(True), "specificTemp": is_abnormal(temp_limit)}
    )


def start_side_outputs(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    temp_limit: int = TEMP_THRESHOLD,
    every: float | None = None,
) -> StreamJob:
    """Write every reading to a main output, and elderly and abnormal ones to two side outputs.

    The output is partitioned by route. All routes share one commit log, so they commit atomically.
    """
    ingestor = create_typed_intake(spark, source, schemas.READING_FIELDS, output, every)
    routed_df = route_side_outputs(ingestor.stream(), temp_limit)
    path = f"{output}/routes"
    writer = (
        routed_df.writeStream.format("parquet")
        .partitionBy("route")
        .option("path", path)
    )

    def read_output() -> DataFrame:
        return (
            spark.read.schema(routed_df.schema).parquet(path).select(routed_df.columns)
        )

    return StreamJob([ingestor.start(writer)], read_output)


def redistribute_readings(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    writers: int = 4,
    spread: str = "even",
) -> DataFrame:
    """Write readings partitioned by writer, using the ``even``, ``random`` or ``single`` strategy."""
    assigned_df = assign_writers(
        read_feed(spark, source, schemas.READING_FIELDS), writers, spread
    )
    return write_run(assigned_df, f"{output}/readings", partition_by=["writer_id"])


def bucket_by_temperature(
    spark: SparkSession, source: Source, output: str, *, buckets: int = 3
) -> DataFrame:
    """Write readings partitioned by temperature modulo ``buckets``.

    Every task writes to every output partition, which avoids skew from the most common temperature.
    """
    if buckets < 1:
        raise ValueError("At least one bucket is needed.")
    readings_df = read_feed(spark, source, schemas.READING_FIELDS)
    bucketed_df = readings_df.withColumn("bucket_id", pmod("temp", lit(buckets)))
    return write_run(bucketed_df, f"{output}/readings", partition_by=["bucket_id"])
