"""Time and count windows.

A time window is ``[window_start, window_end)`` in epoch milliseconds, aligned to the epoch. Empty
windows produce no rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lead,
    lit,
    sequence,
    try_add,
    try_subtract,
    when,
)

from gatepulse.functions.times import floor_to
from gatepulse.operators.running import Measure, ScanFn, count, running

WINDOW_COLUMNS = ("window_start", "window_end")
WINDOW_SCHEMA = "window_start bigint, window_end bigint"
COUNT_WINDOW_SCHEMA = (
    "window_no bigint, first_seq bigint, last_seq bigint, reading_count bigint"
)


@dataclass(frozen=True)
class Aggregator:
    """Aggregations whose partial results can be merged across panes or micro-batches."""

    # Built lazily because creating a Column requires an active SparkSession.
    of_rows: Callable[[], Sequence[Column]]
    of_summaries: Callable[[], Sequence[Column]]

    def summarize(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df.groupBy(*keys).agg(*self.of_rows())

    def merge(self, partials_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return partials_df.groupBy(*keys).agg(*self.of_summaries())


def assign_tumbling_windows(df: DataFrame, time_ms: Column, size_ms: int) -> DataFrame:
    """Add the bounds of the ``size_ms`` tumbling window that contains each row."""
    return _with_window_bounds(df, floor_to(time_ms, size_ms), size_ms)


def aggregate_sliding_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_ms: Column,
    aggregator: Aggregator,
    size_ms: int,
    slide_ms: int,
) -> DataFrame:
    """Aggregate each key over sliding windows of ``size_ms`` that start every ``slide_ms``.

    Rows are pre-aggregated into panes, so only the panes are replicated to overlapping windows.
    """
    if not 0 < slide_ms <= size_ms:
        raise ValueError("The step must be positive and no longer than the window.")
    bucketed_df = df.withColumn("_pane", floor_to(time_ms, math.gcd(size_ms, slide_ms)))
    panes_df = aggregator.summarize(bucketed_df, [*keys, "_pane"])
    earliest_start = floor_to(try_subtract("_pane", lit(size_ms)), slide_ms) + slide_ms
    window_starts = sequence(
        earliest_start, floor_to(col("_pane"), slide_ms), lit(slide_ms)
    )
    return aggregator.merge(
        _with_window_bounds(panes_df, explode(window_starts), size_ms),
        [*keys, *WINDOW_COLUMNS],
    )


def _with_window_bounds(df: DataFrame, start: Column, size_ms: int) -> DataFrame:
    end = try_add("window_start", lit(size_ms))
    return df.withColumn("window_start", start).withColumn("window_end", end)


def count_windows(
    df: DataFrame,
    keys: Sequence[str],
    size: int,
    last_windows_df: DataFrame | None = None,
) -> DataFrame:
    """Group each key's rows, in ``seq`` order, into numbered count windows of ``size`` rows.

    A key's last window may be incomplete. ``last_windows_df`` holds each key's last window from
    earlier batches; numbering resumes from that window, which is filled first if incomplete.
    """
    if size < 1:
        raise ValueError("A count window must hold at least one row.")
    offsets_df = None
    if last_windows_df is not None:
        prior_count = col("window_no") * size + col("reading_count")
        offsets_df = last_windows_df.select(*keys, prior_count.alias("_number"))
    numbered_df = running(
        df.select(*keys, "seq"), keys, ["seq"], {"_number": count()}, start=offsets_df
    )
    partials_df = numbered_df.select(
        *keys,
        expr(f"(_number - 1) div {size}").alias("window_no"),
        col("seq").alias("first_seq"),
        col("seq").alias("last_seq"),
        lit(1).alias("reading_count"),
    )
    if last_windows_df is not None:
        partials_df = partials_df.unionByName(
            last_windows_df.where(col("reading_count") < size)
        )
    return partials_df.groupBy(*keys, "window_no").agg(
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        F.sum("reading_count").alias("reading_count"),
    )


def count_labels_per_block(df: DataFrame, label_col: str, size: int) -> DataFrame:
    """Count rows per ``label_col`` value in consecutive ``size``-row blocks of the whole feed."""
    numbered_df = running(
        df.select("seq", label_col), [], ["seq"], {"_number": count()}
    )
    block_no = expr(f"(_number - 1) div {size}").alias("block_no")
    label_counts_df = numbered_df.groupBy(block_no, label_col).agg(
        F.count("*").alias("reading_count")
    )
    block_row_count = F.sum("reading_count").over(Window.partitionBy("block_no"))
    return label_counts_df.withColumn("is_complete", block_row_count == size)


def apply_count_trigger(
    windowed_df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    threshold: int,
    scan: ScanFn = running,
) -> DataFrame:
    """Emit a window's running ``reading_count`` and measures per row, from row ``threshold`` on."""
    all_measures = {"reading_count": count(), **measures}
    running_df = scan(windowed_df, [*keys, "window_start"], ["seq"], all_measures)
    return running_df.where(col("reading_count") >= threshold)


def compute_running_max_by_tick(
    windowed_df: DataFrame,
    keys: Sequence[str],
    tick_ms: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Emit each window's running maximum of ``value_col`` per non-empty tick, then a final row.

    The final row has a null ``tick_ms``. Rows are pre-aggregated to one per tick before sorting.
    """
    group_cols = [*keys, *WINDOW_COLUMNS]
    ticks_df = windowed_df.groupBy(*group_cols, tick_ms.alias("tick_ms")).agg(
        F.max(value_col).alias(output_col)
    )
    window_spec = Window.partitionBy(*group_cols).orderBy("tick_ms")
    running_df = ticks_df.withColumns(
        {
            output_col: F.max(output_col).over(window_spec),
            "_is_last": lead("tick_ms").over(window_spec).isNull(),
        }
    )
    is_final_flags = when(col("_is_last"), lit([False, True])).otherwise(lit([False]))
    early_tick = when(~col("is_final"), col("tick_ms")).alias("tick_ms")
    return running_df.withColumn("is_final", explode(is_final_flags)).select(
        *group_cols, early_tick, "is_final", output_col
    )
