"""Windowed aggregations over classified readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, flatten, sort_array, struct

from gatepulse.functions.times import MINUTE, SECOND
from gatepulse.operators.readings import arrival_ms, clamped_temp
from gatepulse.operators.rules import NORMAL_CLASS, match_rules
from gatepulse.operators.running import ScanFn, count, highest, running
from gatepulse.operators.windows import (
    WINDOW_COLUMNS,
    Aggregator,
    apply_count_trigger,
    aggregate_sliding_windows,
    assign_tumbling_windows,
)
from gatepulse.schemas import READING_COLUMNS

CLASS_WINDOW_COLUMNS = ("classify", *WINDOW_COLUMNS)
SLIDING_SIZE_MS = 10 * MINUTE
SLIDING_STEP_MS = MINUTE
LIST_WINDOW_MS = 10 * SECOND
COUNT_WINDOW_SIZE = 10
BUSY_WINDOW_MS = 10 * MINUTE
BUSY_FROM_READINGS = 10
# A fever alert requires this many fever readings within this time limit.
FEVER_READINGS, FEVER_LIMIT_MS = 5, 10 * MINUTE

TEMP_SUMMARY = Aggregator(
    of_rows=lambda: [
        F.count("*").alias("reading_count"),
        F.max(clamped_temp()).alias("max_temp"),
        F.sum("temp").alias("temp_sum"),
    ],
    of_summaries=lambda: [
        F.sum("reading_count").alias("reading_count"),
        F.max("max_temp").alias("max_temp"),
        F.sum("temp_sum").alias("temp_sum"),
        expr("sum(temp_sum) div sum(reading_count)").alias("avg_temp"),
    ],
)
LIST_SUMMARY = Aggregator(
    of_rows=lambda: [
        F.count("*").alias("person_count"),
        sort_array(collect_list(struct(*READING_COLUMNS))).alias("persons"),
    ],
    of_summaries=lambda: [
        F.sum("person_count").alias("person_count"),
        sort_array(flatten(collect_list("persons"))).alias("persons"),
    ],
)


def sliding_stats(
    classified: DataFrame,
    time_ms: Column,
    size_ms: int = SLIDING_SIZE_MS,
    step_ms: int = SLIDING_STEP_MS,
) -> DataFrame:
    """Compute the temperature count, max, sum and integer mean per class and sliding window."""
    return aggregate_sliding_windows(
        classified, ["classify"], time_ms, TEMP_SUMMARY, size_ms, step_ms
    )


def unusual_lists(classified: DataFrame, size_ms: int = LIST_WINDOW_MS) -> DataFrame:
    """Collect the readings outside the normal class, per class and arrival-time window.

    Each list is a single array that must fit in a task's memory. Use ``paginate_unusual_lists`` to
    avoid this limit.
    """
    return LIST_SUMMARY.summarize(
        _window_unusual_readings(classified, size_ms), CLASS_WINDOW_COLUMNS
    )


def paginate_unusual_lists(
    classified: DataFrame,
    page_size: int,
    size_ms: int = LIST_WINDOW_MS,
    scan: ScanFn = running,
) -> DataFrame:
    """Return the ``unusual_lists`` output in zero-indexed pages of up to ``page_size`` readings."""
    numbered = scan(
        _window_unusual_readings(classified, size_ms),
        CLASS_WINDOW_COLUMNS,
        ["seq"],
        {"place": count()},
    )
    paged = numbered.withColumn("page", expr(f"(place - 1) div {page_size}"))
    return LIST_SUMMARY.summarize(paged, [*CLASS_WINDOW_COLUMNS, "page"])


def _window_unusual_readings(classified: DataFrame, size_ms: int) -> DataFrame:
    unusual = classified.where(~col("classify").eqNullSafe(NORMAL_CLASS))
    return assign_tumbling_windows(unusual, arrival_ms(), size_ms)


def busy_window_updates(
    classified: DataFrame,
    size_ms: int = BUSY_WINDOW_MS,
    threshold: int = BUSY_FROM_READINGS,
    scan: ScanFn = running,
) -> DataFrame:
    """Emit the running count and max per class and window once the count reaches ``threshold``."""
    windowed = assign_tumbling_windows(classified, arrival_ms(), size_ms).select(
        "seq", *CLASS_WINDOW_COLUMNS, "temp"
    )
    measures = {"max_temp": highest(clamped_temp())}
    return apply_count_trigger(windowed, ["classify"], measures, threshold, scan).drop(
        "temp"
    )


def compute_rule_coverage(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the readings and matching rules for each observed temperature."""
    return match_rules(
        readings.groupBy("temp").agg(F.count("*").alias("reading_count")), rules
    )
