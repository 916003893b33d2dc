"""Salary jobs: parsing, event-time windows with three late-data strategies, and sessionization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis, unix_millis, window

from gatepulse.jobs.common import create_decoded_intake, load_lines
from gatepulse.operators.decoding import SALARY_DECODER
from gatepulse.operators.lateness import assign_windows_with_lateness
from gatepulse.operators.salaries import (
    COUNTRY_WINDOW_KEYS,
    LATE_WINDOW_AGGREGATOR,
    LATENESS_MS,
    SALARY_WINDOW_SCHEMA,
    SESSION_GAP_MS,
    SESSION_AGGREGATOR,
    WINDOW_MS,
    WINDOW_AGGREGATOR,
    format_sessions,
)
from gatepulse.sinks.tables import KeyedTable
from gatepulse.sources.feeds import Source
from gatepulse.streaming.runner import StreamJob
from gatepulse.streaming.sequences import Sessions
from gatepulse.streaming.state import (
    WatermarkedWindows,
    upsert_window_aggregates,
    advance_watermark,
)

_WINDOW_INPUT_COLUMNS = ("seq", "country", "ct", "salary")


def load_salary_lines(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Write valid salary lines to a typed table, quarantine invalid ones and return both."""
    return load_lines(spark, source, SALARY_DECODER, output)


def start_salary_windows(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size_ms: int = WINDOW_MS,
    every: float | None = None,
) -> StreamJob:
    """Track the maximum salary and event count per country and window, dropping late events.

    A window is final once the watermark has passed it. Open windows show partial results.
    """
    ingestor = create_decoded_intake(spark, source, SALARY_DECODER, output, every).only(
        *_WINDOW_INPUT_COLUMNS
    )
    paths = f"{output}/windows", ingestor.state_path("open_windows")
    windows = WatermarkedWindows(
        spark, *paths, SALARY_WINDOW_SCHEMA, COUNTRY_WINDOW_KEYS, WINDOW_AGGREGATOR
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_watermark, new_watermark = advance_watermark(
            batch_df, ingestor.state_path("watermark"), batch_id
        )
        windowed_df = assign_windows_with_lateness(
            batch_df, size_ms, watermark_ms=prev_watermark
        )
        windows.add(windowed_df.where("NOT is_late"), new_watermark, batch_id)

    return StreamJob(ingestor.each_batch(process_batch, in_order=True), windows.read)


def start_corrected_salary_windows(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    lateness_ms: int = LATENESS_MS,
    size_ms: int = WINDOW_MS,
    every: float | None = None,
) -> StreamJob:
    """Write salary window aggregates and update them for events up to ``lateness_ms`` late."""
    ingestor = create_decoded_intake(spark, source, SALARY_DECODER, output, every).only(
        *_WINDOW_INPUT_COLUMNS
    )
    schema = f"{SALARY_WINDOW_SCHEMA}, late_count bigint"
    windows_table = KeyedTable(spark, f"{output}/windows", schema, COUNTRY_WINDOW_KEYS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_watermark, _ = advance_watermark(
            batch_df, ingestor.state_path("watermark"), batch_id
        )
        accepted_df = assign_windows_with_lateness(
            batch_df, size_ms, lateness_ms, prev_watermark
        ).where("NOT is_too_late")
        aggregates_df = LATE_WINDOW_AGGREGATOR.summarize(
            accepted_df, COUNTRY_WINDOW_KEYS
        )
        upsert_window_aggregates(
            windows_table, LATE_WINDOW_AGGREGATOR, aggregates_df, batch_id
        )

    return StreamJob(
        ingestor.each_batch(process_batch, in_order=True), windows_table.read
    )


def start_watermarked_salary_windows(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    lateness_ms: int = LATENESS_MS,
    size_ms: int = WINDOW_MS,
    every: float | None = None,
) -> StreamJob:
    """Aggregate salary windows using Spark's native watermark, which evicts old window state.

    Events up to ``lateness_ms`` late are always included. Later ones may be included too, because
    the watermark only advances between micro-batches.
    """
    windows_table = KeyedTable(
        spark, f"{output}/windows", SALARY_WINDOW_SCHEMA, COUNTRY_WINDOW_KEYS
    )
    # Spark's initial watermark is the epoch, with no allowed lateness. Shifting event time forward
    # by a whole number of windows applies the allowed lateness from the first event onward.
    shift_ms = (lateness_ms // size_ms + 1) * size_ms

    def aggregate_windows(events_df: DataFrame) -> DataFrame:
        timestamped_df = events_df.withColumn(
            "event_time", timestamp_millis(col("ct") + shift_ms)
        )
        return (
            timestamped_df.withWatermark("event_time", f"{lateness_ms} milliseconds")
            .groupBy("country", window("event_time", f"{size_ms} milliseconds"))
            .agg(*WINDOW_AGGREGATOR.of_rows())
            .withColumn("window_start", unix_millis("window.start") - shift_ms)
            .withColumn("window_end", unix_millis("window.end") - shift_ms)
        )

    ingestor = create_decoded_intake(spark, source, SALARY_DECODER, output, every).only(
        *_WINDOW_INPUT_COLUMNS
    )
    return StreamJob(
        ingestor.each_update(aggregate_windows, windows_table), windows_table.read
    )


def start_salary_sessions(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    gap_ms: int = SESSION_GAP_MS,
    every: float | None = None,
) -> StreamJob:
    """Sum salaries per country and session. A late event may extend a session or merge two."""
    aggregate_schema = "name string, ct bigint, salary_sum decimal(38, 0)"
    sessions = Sessions(
        spark,
        f"{output}/sessions",
        "country string",
        gap_ms,
        SESSION_AGGREGATOR,
        aggregate_schema,
    )
    ingestor = create_decoded_intake(spark, source, SALARY_DECODER, output, every)
    return StreamJob(
        ingestor.each_batch(sessions.add), lambda: format_sessions(sessions.read())
    )
