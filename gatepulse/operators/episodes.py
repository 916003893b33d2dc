"""Detect abnormal episodes in meter readings.

Per device, in ``seq`` order, an episode opens at a value above the normal level and closes at the
next value equal to that level. Lower values neither count toward an episode nor close it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, min_by, when, zeroifnull

from gatepulse.operators.decoding import DEFAULT_DEVICE_LEVEL
from gatepulse.operators.running import count, highest, running

EPISODE_SCHEMA = "device_id string, start_seq bigint, start_time bigint, stop_time bigint, duration bigint"
STATE_SCHEMA = "seq bigint, device_id string, start_time string, stop_time string, abnormal_count bigint"


def _previous_tick() -> Column:
    return col("dt").cast("bigint") - 1


def device_states(
    readings: DataFrame, open_episodes: DataFrame | None = None
) -> DataFrame:
    """Return the length of the device's current episode at each reading.

    A closing reading still reports the length, along with the tick at which the episode stopped.
    Times are strings, empty when not applicable. ``start_time`` is always empty; use
    ``find_episodes`` for start times. ``open_episodes`` holds the ``abnormal_count`` of each device
    with an episode still open from earlier readings.
    """
    initial_state = None
    if open_episodes is not None:
        initial_state = open_episodes.selectExpr(
            "device_id", "abnormal_count AS _surges", "0L AS _closed"
        )
    value = col("device_value")
    is_normal = value == DEFAULT_DEVICE_LEVEL
    with_counts = running(
        readings,
        ["device_id"],
        ["seq"],
        {"_surges": count(value > DEFAULT_DEVICE_LEVEL)},
        {"_closed": highest(when(is_normal, col("_surges"))).before()},
        start=initial_state,
    )
    episode_length = col("_surges") - zeroifnull("_closed")
    stop_time = when(
        is_normal & (episode_length > 0), _previous_tick().cast("string")
    ).otherwise("")
    return with_counts.select(
        "seq",
        "device_id",
        lit("").alias("start_time"),
        stop_time.alias("stop_time"),
        episode_length.alias("abnormal_count"),
    )


def find_episodes(
    readings: DataFrame, open_episodes: DataFrame | None = None
) -> DataFrame:
    """Return one row per episode, with its number of high readings as ``duration``.

    ``stop_time`` is null while an episode is open. ``open_episodes`` holds the episodes carried
    over from earlier readings, which ``readings`` continues.
    """
    value = col("device_value")
    is_high = value > DEFAULT_DEVICE_LEVEL
    events = readings.where(value >= DEFAULT_DEVICE_LEVEL).select(
        "device_id",
        col("seq").alias("start_seq"),
        col("dt").cast("bigint").alias("start_time"),
        when(~is_high, _previous_tick()).alias("stop_time"),
        is_high.cast("bigint").alias("duration"),
    )
    if open_episodes is not None:
        events = events.unionByName(open_episodes)
    is_closing = isnotnull("stop_time")
    seq = col("start_seq")
    with_boundaries = running(
        events,
        ["device_id"],
        ["start_seq"],
        {
            "_last_normal": highest(when(is_closing, seq)).before(),
            "_last_high": highest(when(~is_closing, seq)),
        },
    )
    in_episode = (
        "_last_high > _last_normal OR (_last_high IS NOT NULL AND _last_normal IS NULL)"
    )
    return (
        with_boundaries.where(in_episode)
        .groupBy("device_id", "_last_normal")
        .agg(
            F.min(seq).alias("start_seq"),
            min_by("start_time", seq).alias("start_time"),
            F.max("stop_time").alias("stop_time"),
            F.sum("duration").alias("duration"),
        )
        .drop("_last_normal")
    )
