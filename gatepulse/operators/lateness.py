"""Per-row watermarks for deterministic late-data handling.

Spark's built-in watermark advances once per micro-batch, so the rows it drops depend on batch
boundaries. Here each row has its own watermark, the maximum ``ct`` that arrived before it, so a
replay or backfill drops exactly the same rows as the live job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    greatest,
    lit,
    try_subtract,
    when,
)

from gatepulse.functions.times import SECOND, floor_to
from gatepulse.operators.joins import DimensionLookup
from gatepulse.operators.running import highest, lowest, running
from gatepulse.operators.windows import assign_tumbling_windows
from gatepulse.workspace import cache_or_materialize


def audit_lateness(df: DataFrame, delay_ms: int = 5 * SECOND) -> DataFrame:
    """Return each row's watermark, lag, and whether it is late with and without ``delay_ms``."""
    with_max_ct = running(
        df.select("seq", "ct"), [], ["seq"], {"_seen": highest("ct").before()}
    )
    ct = col("ct")
    watermark = greatest("_seen", lit(0))
    return with_max_ct.select(
        "seq",
        ct,
        watermark.alias("watermark_ms"),
        try_subtract(greatest(watermark, ct), ct).alias("lag_ms"),
        (ct < watermark).alias("is_late"),
        (ct < watermark - delay_ms).alias("is_late_with_delay"),
    )


def is_window_closed(watermark_ms: int) -> Column:
    """Return whether the watermark has reached the window's last millisecond."""
    return col("window_end") - 1 <= watermark_ms


def assign_windows_with_lateness(
    df: DataFrame, size_ms: int, allowed_lateness_ms: int = 0, watermark_ms: int = 0
) -> DataFrame:
    """Assign each row to a tumbling window on ``ct`` and flag late arrivals.

    ``is_late`` marks rows that arrived after their window closed, and ``is_too_late`` those that
    also missed the ``allowed_lateness_ms`` grace period. ``watermark_ms`` is the initial watermark.

    The rows are neither sorted nor shuffled: a row is late if its ``seq`` is greater than that of
    the row that closed its window, and the closing rows are found with a per-window aggregation.
    """
    windowed = assign_tumbling_windows(df, col("ct"), size_ms)
    grace_periods = {"is_late": 0, "is_too_late": allowed_lateness_ms}
    close_seqs = DimensionLookup(
        _find_window_close_seqs(windowed, size_ms, grace_periods), "window_start"
    )
    flags = {
        name: is_window_closed(watermark_ms - grace_ms)
        | (col("seq") > coalesce(name, "seq"))
        for name, grace_ms in grace_periods.items()
    }
    return close_seqs.enrich(windowed).withColumns(flags)


def _find_window_close_seqs(
    windowed: DataFrame, size_ms: int, grace_periods: Mapping[str, int]
) -> DataFrame:
    """Find the ``seq`` of the first row, if any, that closes each window for each grace period."""
    latest_closed_windows = [
        floor_to(try_subtract("ct", lit(grace_ms + size_ms - 1)), size_ms).alias(name)
        for name, grace_ms in grace_periods.items()
    ]
    assigned_window = col("window_start").alias("own")
    min_seqs = windowed.groupBy(assigned_window, *latest_closed_windows).agg(
        F.min("seq").alias("seq")
    )
    unpivoted = min_seqs.unpivot("seq", ["own", *grace_periods], "role", "window_start")
    per_window = (
        unpivoted.where("window_start IS NOT NULL")
        .groupBy("window_start")
        .agg(
            *(
                F.min(when(col("role") == name, col("seq"))).alias(name)
                for name in grace_periods
            )
        )
    )
    # A row that closes a window also closes all earlier ones, so take a reverse running minimum.
    with_reverse_key = cache_or_materialize(per_window, "closings").withColumn(
        "_back", bitwise_not("window_start")
    )
    return running(
        with_reverse_key, [], ["_back"], {name: lowest(name) for name in grace_periods}
    ).drop("_back")
