"""Maximum temperature per age and event-time window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by

from gatepulse.functions.times import HOUR, SECOND, next_tick
from gatepulse.operators.lateness import assign_windows_with_lateness
from gatepulse.operators.readings import arrival_ms
from gatepulse.operators.windows import (
    WINDOW_COLUMNS,
    WINDOW_SCHEMA,
    Aggregator,
    compute_running_max_by_tick,
)

TICK_INTERVAL_MS = 10 * SECOND
TICK_OFFSET_MS = 2 * SECOND

AGE_WINDOW_KEYS = ("age", *WINDOW_COLUMNS)
AGE_MAX_SCHEMA = (
    f"age int, {WINDOW_SCHEMA}, name string, ct bigint, max_temp int, first_seq bigint"
)

# name and ct come from the window's first reading, not the one with the maximum temperature.
MAX_TEMP_AGGREGATOR = Aggregator(
    of_rows=lambda: [
        min_by("name", "seq").alias("name"),
        min_by("ct", "seq").alias("ct"),
        F.max("temp").alias("max_temp"),
        F.min("seq").alias("first_seq"),
    ],
    of_summaries=lambda: [
        min_by("name", "first_seq").alias("name"),
        min_by("ct", "first_seq").alias("ct"),
        F.max("max_temp").alias("max_temp"),
        F.min("first_seq").alias("first_seq"),
    ],
)


def filter_on_time_readings(
    readings: DataFrame, size_ms: int = HOUR, watermark_ms: int = 0
) -> DataFrame:
    """Assign windows and keep the readings that arrived before the watermark passed their window."""
    return assign_windows_with_lateness(
        readings, size_ms, watermark_ms=watermark_ms
    ).where("NOT is_late")


def replay_early_results(
    readings: DataFrame,
    size_ms: int = HOUR,
    interval_ms: int = TICK_INTERVAL_MS,
    offset_ms: int = TICK_OFFSET_MS,
) -> DataFrame:
    """Return the intermediate maxima at each arrival-time tick, plus the final maxima."""
    tick = next_tick(arrival_ms(), interval_ms, offset_ms)
    return compute_running_max_by_tick(
        filter_on_time_readings(readings, size_ms), ["age"], tick, "temp", "max_temp"
    )
