"""Per-country salary window aggregations and late-event handling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    min_by,
    when,
)

from gatepulse.functions.text import split_comma_fields
from gatepulse.functions.times import SECOND, detect_time_format, parse_any_time
from gatepulse.operators.lateness import assign_windows_with_lateness
from gatepulse.operators.running import MIN_ORDER_VALUE, highest, running, total
from gatepulse.operators.sessions import (
    assign_sessions,
    merge_partial_sessions,
    session_pieces,
)
from gatepulse.operators.windows import WINDOW_COLUMNS, WINDOW_SCHEMA, Aggregator
from gatepulse.workspace import cache_or_materialize

WINDOW_MS = 10 * SECOND
LATENESS_MS = 5 * SECOND
SESSION_GAP_MS = 30 * SECOND

COUNTRY_WINDOW_KEYS = ("country", *WINDOW_COLUMNS)
SALARY_WINDOW_SCHEMA = (
    f"country string, {WINDOW_SCHEMA}, max_salary bigint, total_count bigint"
)

WINDOW_AGGREGATOR = Aggregator(
    of_rows=lambda: [
        F.max(greatest("salary", lit(0))).alias("max_salary"),
        count("*").alias("total_count"),
    ],
    of_summaries=lambda: [
        F.max("max_salary").alias("max_salary"),
        F.sum("total_count").alias("total_count"),
    ],
)
LATE_WINDOW_AGGREGATOR = Aggregator(
    of_rows=lambda: [
        *WINDOW_AGGREGATOR.of_rows(),
        count_if("is_late").alias("late_count"),
    ],
    of_summaries=lambda: [
        *WINDOW_AGGREGATOR.of_summaries(),
        F.sum("late_count").alias("late_count"),
    ],
)
# Sum as decimal(38, 0): a partial sum can overflow 64 bits even when the final sum fits.
SESSION_AGGREGATOR = Aggregator(
    of_rows=lambda: [
        min_by("name", "seq").alias("name"),
        min_by("ct", "seq").alias("ct"),
        F.sum(col("salary").cast("decimal(38, 0)")).alias("salary_sum"),
    ],
    of_summaries=lambda: [
        min_by("name", "first_seq").alias("name"),
        min_by("ct", "first_seq").alias("ct"),
        F.sum("salary_sum").alias("salary_sum"),
    ],
)


def normalize_times(lines_df: DataFrame) -> DataFrame:
    """Return each line's raw timestamp, plus its format and parsed value if it is valid."""
    time_text = col("time_text")
    parsed_df = lines_df.select(
        "seq", split_comma_fields(col("line"), 3)[2].alias("time_text")
    ).withColumn("ct", parse_any_time(time_text))
    time_format = when(isnotnull("ct"), detect_time_format(time_text)).alias(
        "time_format"
    )
    return parsed_df.select("seq", time_text, time_format, "ct")


def backfill_windows(events_df: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Aggregate all events by window, counting the late events a streaming job would drop."""
    windows_df = LATE_WINDOW_AGGREGATOR.summarize(
        assign_windows_with_lateness(events_df, size_ms), COUNTRY_WINDOW_KEYS
    )
    return windows_df.withColumnRenamed("late_count", "missed_count")


def compute_late_corrections(
    events_df: DataFrame, size_ms: int = WINDOW_MS, lateness_ms: int = LATENESS_MS
) -> DataFrame:
    """Return the updated window result after each late event within the allowed lateness."""
    accepted_df = assign_windows_with_lateness(events_df, size_ms, lateness_ms).where(
        "NOT is_too_late"
    )
    # The watermark never decreases, so a window's on-time events all precede its late events and
    # can be pre-aggregated into a single initial row.
    resequenced_df = accepted_df.withColumn(
        "seq", when(col("is_late"), col("seq")).otherwise(MIN_ORDER_VALUE)
    )
    increments_df = WINDOW_AGGREGATOR.summarize(
        resequenced_df, ["is_late", "seq", *COUNTRY_WINDOW_KEYS]
    )
    measures = {
        "max_salary": highest("max_salary"),
        "total_count": total("total_count"),
    }
    running_df = running(
        cache_or_materialize(increments_df, "late-steps"),
        ["country", "window_start"],
        ["seq"],
        measures,
    )
    return running_df.where("is_late").drop("is_late")


def aggregate_sessions(events_df: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sum salaries per country and session, keeping the name and time of the first event by ``seq``."""
    keys = ["country"]
    sessionized_df = assign_sessions(
        session_pieces(events_df, keys, gap_ms, SESSION_AGGREGATOR), keys
    )
    return format_sessions(
        merge_partial_sessions(sessionized_df, keys, SESSION_AGGREGATOR)
    )


def format_sessions(sessions_df: DataFrame) -> DataFrame:
    """Select the session output columns. A sum that overflows bigint becomes null."""
    salary_sum = col("salary_sum").try_cast("bigint").alias("salary_sum")
    return sessions_df.select(
        "country", "session_start", "session_end", "name", "ct", salary_sum
    )
