"""Maximum temperature per age and hourly event-time window, with early results for open windows."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gatepulse.functions.times import HOUR
from gatepulse.jobs.common import create_decoded_intake
from gatepulse.operators.decoding import MESSAGE_DECODER
from gatepulse.operators.maxima import (
    AGE_MAX_SCHEMA,
    AGE_WINDOW_KEYS,
    MAX_TEMP_AGGREGATOR,
    TICK_INTERVAL_MS,
    TICK_OFFSET_MS,
    filter_on_time_readings,
)
from gatepulse.schemas import READING_COLUMNS
from gatepulse.sinks.tables import AppendTable
from gatepulse.sources.feeds import Source
from gatepulse.streaming.clock import SnapshotPublisher
from gatepulse.streaming.runner import StreamJob
from gatepulse.streaming.state import WatermarkedWindows, advance_watermark


@dataclass(frozen=True)
class MaximaJob(StreamJob):
    """Job whose ``early_results`` has one batch per published tick, with the tick time as its ID."""

    early_results: AppendTable

    def await_ticks(self, count: int) -> None:
        """Block until a live job has caught up and then published ``count`` ticks."""
        readings_query, clock_query = self.queries
        readings_query.processAllAvailable()
        caught_up_at_ms = time.time_ns() // 1_000_000
        while (
            sum(tick_ms > caught_up_at_ms for tick_ms in self.early_results.batch_ids())
            < count
        ):
            if clock_query.awaitTermination(0.2):
                raise RuntimeError("The job was stopped before the ticks came.")


def start_hourly_maxima(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size_ms: int = HOUR,
    interval_ms: int = TICK_INTERVAL_MS,
    offset_ms: int = TICK_OFFSET_MS,
    every: float | None = None,
) -> MaximaJob:
    """Track the maximum temperature per age and event-time window, dropping late messages.

    A row in ``windows`` is final once the watermark has passed its window. Snapshots of open
    windows are published on processing-time ticks: on every tick while the job is live, even
    without new data, and after each micro-batch while it is catching up.
    """
    ingestor = create_decoded_intake(spark, source, MESSAGE_DECODER, output, every)
    paths = f"{output}/windows", ingestor.state_path("open_windows")
    windows = WatermarkedWindows(
        spark, *paths, AGE_MAX_SCHEMA, AGE_WINDOW_KEYS, MAX_TEMP_AGGREGATOR
    )
    publisher = SnapshotPublisher(
        spark,
        f"{output}/early_results",
        AGE_MAX_SCHEMA,
        windows.still_open,
        interval_ms,
        offset_ms,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_watermark, new_watermark = advance_watermark(
            batch_df, ingestor.state_path("watermark"), batch_id
        )
        windows.add(
            filter_on_time_readings(batch_df, size_ms, prev_watermark),
            new_watermark,
            batch_id,
        )
        if every is None:
            publisher.publish_due()

    queries = ingestor.only(*READING_COLUMNS).each_batch(process_batch, in_order=True)
    if every is not None:
        queries.append(publisher.start(f"{ingestor.checkpoint}/clock"))
    return MaximaJob(queries, lambda: windows.read().drop("first_seq"), publisher.table)
