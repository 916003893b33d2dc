"""Sequence operators with state across micro-batches: count windows, episodes and sessions."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from gatepulse.functions.times import HOUR, floor_to
from gatepulse.operators.episodes import (
    EPISODE_SCHEMA,
    STATE_SCHEMA,
    device_states,
    find_episodes,
)
from gatepulse.operators.rows import semi_join_null_safe, get_latest_per_key
from gatepulse.operators.sessions import (
    assign_sessions,
    merge_partial_sessions,
    session_pieces,
)
from gatepulse.operators.windows import COUNT_WINDOW_SCHEMA, Aggregator, count_windows
from gatepulse.schemas import column_names, concat_schemas
from gatepulse.sinks.tables import AppendTable, KeyedTable
from gatepulse.workspace import cache_or_materialize

# Up to this many distinct hours in a batch, stored sessions are filtered with one range per hour.
_MAX_IN_LIST_HOURS = 64


class CountWindows:
    """Writes each complete window of ``size`` rows per key once. State is each key's last window."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state_path: str,
        key_schema: str,
        size: int,
    ):
        schema = concat_schemas(key_schema, COUNT_WINDOW_SCHEMA)
        self._keys = column_names(key_schema)
        self._size = size
        self._full = AppendTable(spark, output, schema)
        self._latest = KeyedTable(spark, state_path, schema, self._keys)

    def add(self, df: DataFrame, batch_id: int) -> None:
        latest = self._latest.read(before=batch_id, keys_of=df) if batch_id else None
        windows = cache_or_materialize(
            count_windows(df, self._keys, self._size, latest), "count-windows"
        )
        self._full.append(windows.where(col("reading_count") == self._size), batch_id)
        self._latest.upsert(
            get_latest_per_key(windows, self._keys, "window_no"), batch_id
        )

    def read(self) -> DataFrame:
        return self._full.read()


class DeviceStates:
    """Writes the device state for each meter reading. State is the length of each open episode."""

    def __init__(self, spark: SparkSession, output: str, state_path: str):
        self._states = AppendTable(spark, output, STATE_SCHEMA)
        open_episode_schema = "device_id string, abnormal_count bigint"
        self._open = KeyedTable(spark, state_path, open_episode_schema, ["device_id"])

    def add(self, readings: DataFrame, batch_id: int) -> None:
        prev_open = (
            self._open.read(before=batch_id, keys_of=readings) if batch_id else None
        )
        self._states.append(device_states(readings, prev_open), batch_id)
        latest = get_latest_per_key(
            self._states.read_batches([batch_id]), ["device_id"], "seq"
        )
        is_open = (col("abnormal_count") > 0) & (col("stop_time") == "")
        self._open.upsert(
            latest.where(is_open), batch_id, deleted=latest.where(~is_open)
        )

    def read(self) -> DataFrame:
        return self._states.read()


class ClosedEpisodes:
    """Writes each device episode once, when it closes. State is the set of open episodes."""

    def __init__(self, spark: SparkSession, output: str, state_path: str):
        self._closed = AppendTable(spark, output, EPISODE_SCHEMA)
        self._open = KeyedTable(spark, state_path, EPISODE_SCHEMA, ["device_id"])

    def add(self, readings: DataFrame, batch_id: int) -> None:
        prev_open = self._open.read(before=batch_id, keys_of=readings)
        episodes = cache_or_materialize(find_episodes(readings, prev_open), "episodes")
        self._closed.append(episodes.where("stop_time IS NOT NULL"), batch_id)
        open_df = episodes.where("stop_time IS NULL")
        self._open.upsert(
            open_df, batch_id, deleted=prev_open.join(open_df, "device_id", "anti")
        )

    def read(self) -> DataFrame:
        return self._closed.read()


class Sessions:
    """Maintains a session table in which arbitrarily late events can extend or merge sessions."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        key_schema: str,
        gap_ms: int,
        aggregator: Aggregator,
        agg_schema: str,
    ):
        self._keys = column_names(key_schema)
        self._gap_ms = gap_ms
        self._summary = aggregator
        bounds_schema = "session_start bigint, session_end bigint, first_seq bigint"
        schema = concat_schemas(key_schema, bounds_schema, agg_schema)
        self._table = KeyedTable(spark, output, schema, [*self._keys, "session_start"])

    def add(self, events: DataFrame, batch_id: int) -> None:
        keys = self._keys
        new_df = session_pieces(events, keys, self._gap_ms, self._summary)
        if batch_id == 0:
            self._table.upsert(
                merge_partial_sessions(
                    assign_sessions(new_df, keys), keys, self._summary
                ),
                0,
            )
            return
        stored_df = self._table.read(before=batch_id, where=self._in_reach(events))
        stored_df = semi_join_null_safe(stored_df, events, keys)
        partial_sessions = new_df.withColumn("_is_new", lit(True)).unionByName(
            stored_df.withColumn("_is_new", lit(False))
        )
        assigned_df = cache_or_materialize(
            assign_sessions(partial_sessions, keys), "linked-pieces"
        )
        changed_df = semi_join_null_safe(
            assigned_df, assigned_df.where("_is_new"), [*keys, "merged_start"]
        )
        superseded_df = assigned_df.where(
            "NOT _is_new AND session_start <> merged_start"
        )
        self._table.upsert(
            merge_partial_sessions(changed_df, keys, self._summary),
            batch_id,
            superseded_df,
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _in_reach(self, events: DataFrame) -> Column:
        """Build a scan predicate that matches at least every stored session ``events`` can affect."""
        bounds = F.min("ct").alias("low"), (F.max("ct") + self._gap_ms).alias("high")
        spans = (
            events.groupBy(floor_to(col("ct"), HOUR))
            .agg(*bounds)
            .take(_MAX_IN_LIST_HOURS + 1)
        )
        if len(spans) > _MAX_IN_LIST_HOURS:
            spans = events.agg(*bounds).collect()
        overlaps = (
            f"session_end >= {span.low} AND session_start <= {span.high}"
            for span in spans
        )
        return reduce(or_, map(expr, overlaps), lit(False))
