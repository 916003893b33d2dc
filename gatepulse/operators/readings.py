"""Derived columns and transforms for temperature readings: age band, hour and abnormality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    lit,
    unix_millis,
    when,
)

from gatepulse.functions import times
from gatepulse.functions.text import is_full_match
from gatepulse.operators.patterns import RunResult, find_runs
from gatepulse.operators.rows import route
from gatepulse.operators.running import (
    ScanFn,
    count,
    first,
    highest,
    lowest,
    running,
    total,
)
from gatepulse.schemas import READING_COLUMNS

ELDERLY_MIN_AGE = 60
YOUNGER_BAND, ELDERLY_BAND = "01", "02"

# Exclusive for abnormal readings on dashboards (>), but inclusive for fever alerts (>=).
TEMP_THRESHOLD = 37

# A name run is at least RUN_LENGTH consecutive readings with a shared badge name, followed by
# another reading within RUN_LIMIT_MS.
BADGE_PATTERN = "[a-c]"
RUN_LENGTH = 2
RUN_LIMIT_MS = times.SECOND

TIME_LABEL_FORMATS = {
    "day_label": times.COMPACT_DAY,
    "date_text": times.ISO_DAY,
    "hour_label": times.COMPACT_HOUR,
    "minute_label": times.COMPACT_MINUTE,
    "second_label": times.COMPACT_SECOND,
    "time_text": times.ISO_SECOND,
}


def is_elderly() -> Column:
    return col("age") >= ELDERLY_MIN_AGE


def age_band() -> Column:
    return when(is_elderly(), ELDERLY_BAND).otherwise(YOUNGER_BAND)


def is_abnormal(threshold: int = TEMP_THRESHOLD) -> Column:
    return col("temp") > threshold


def has_fever(threshold: int = TEMP_THRESHOLD) -> Column:
    return col("temp") >= threshold


def hour_label() -> Column:
    """Format the event-time hour as a string."""
    return times.format_time(col("ct"), times.COMPACT_HOUR)


def arrival_ms() -> Column:
    return unix_millis("received_at")


def clamped_temp() -> Column:
    """Clamp the temperature to at least 0, since a reported maximum is never negative."""
    return greatest("temp", lit(0))


def document_id() -> Column:
    """Build a reading's document index ID by concatenating its name and event time."""
    return concat(coalesce("name", lit("null")), col("ct").cast("string"))


def add_time_labels(readings: DataFrame) -> DataFrame:
    """Format each reading's event time as the labels used for grouping and directory names."""
    ct = col("ct")
    labels = (
        times.format_time(ct, fmt).alias(name)
        for name, fmt in TIME_LABEL_FORMATS.items()
    )
    return readings.select("seq", *labels)


def enrich_readings(readings: DataFrame) -> DataFrame:
    """Add the age band and event-time hour to each reading."""
    return readings.select(
        *READING_COLUMNS, age_band().alias("age_range"), hour_label().alias("format_ct")
    )


def route_side_outputs(
    readings: DataFrame, threshold: int = TEMP_THRESHOLD
) -> DataFrame:
    """Route every reading to ``main``, and copy elderly and abnormal readings to side outputs."""
    routes = {
        "main": lit(True),
        "OldPerson": is_elderly(),
        "ErrorTemp": is_abnormal(threshold),
    }
    return route(readings.select(*READING_COLUMNS), routes)


def running_age_stats(readings: DataFrame, scan: ScanFn = running) -> DataFrame:
    """Compute the running minimum age, maximum age and reading count per person."""
    measures = {
        "min_age": lowest("age"),
        "max_age": highest("age"),
        "reading_count": count(),
    }
    return scan(
        readings.select("seq", "name", "age"), ["name"], ["seq"], measures
    ).drop("age")


def running_age_sum(readings: DataFrame, scan: ScanFn = running) -> DataFrame:
    """Compute the running age sum per person, with the other fields from their first reading."""
    measures = {
        "age_sum": total("age"),
        "first_temp": first("temp"),
        "first_ct": first("ct"),
    }
    cumulative = scan(readings.select(*READING_COLUMNS), ["name"], ["seq"], measures)
    return cumulative.select("seq", "name", *measures)


def find_name_runs(
    readings: DataFrame,
    pattern: str = BADGE_PATTERN,
    min_length: int = RUN_LENGTH,
    limit_ms: int = RUN_LIMIT_MS,
) -> RunResult:
    """Find runs of consecutive readings whose name fully matches a regular expression."""
    projected = readings.select(*READING_COLUMNS, "received_at")
    return find_runs(
        projected, is_full_match(col("name"), pattern), min_length, limit_ms
    )
