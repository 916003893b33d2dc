"""Stateful row pattern matching across micro-batches.

Arrival-time patterns keep an event history bucketed into periods of ``limit_ms``. Each batch is
matched together with the history from its own and adjacent periods, however old, and only results
that differ from the stored ones are written. Results do not depend on micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, unix_millis

from gatepulse.functions.times import floor_to
from gatepulse.operators.patterns import (
    find_burst_matches,
    find_runs,
    assign_run_ids,
    run_readings,
)
from gatepulse.operators.rows import semi_join_null_safe
from gatepulse.schemas import concat_schemas
from gatepulse.sinks.tables import AppendTable, KeyedTable, build_pushdown_filter
from gatepulse.workspace import cache_or_materialize

_PERIOD_COLUMN = "period_start"


class _EventHistory:
    """Retains all events, since an arbitrarily late one must still be matched with nearby ones."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        label_schema: str,
        keys: Sequence[str],
        limit_ms: int,
    ):
        schema = concat_schemas(
            label_schema, f"seq bigint, received_at timestamp, {_PERIOD_COLUMN} bigint"
        )
        self._rows = KeyedTable(spark, path, schema, [_PERIOD_COLUMN, "seq"])
        self._keys, self._limit_ms = keys, limit_ms

    def period(self) -> Column:
        return floor_to(unix_millis("received_at"), self._limit_ms)

    def add(self, df: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Store a batch. Return it with nearby history, and the keys and periods it can affect."""
        self._rows.upsert(df.withColumn(_PERIOD_COLUMN, self.period()), batch_id)
        batch_df = self._rows.changes(batch_id)
        if batch_id == 0:
            return batch_df, batch_df
        nearby_periods_df = self._periods(batch_df, (-1, 0, 1))
        history_df = self._rows.written(batch_id).where(
            build_pushdown_filter(nearby_periods_df, _PERIOD_COLUMN)
        )
        context_df = semi_join_null_safe(
            history_df, nearby_periods_df, nearby_periods_df.columns
        )
        return cache_or_materialize(
            batch_df.union(context_df), "pattern-rows"
        ), self._periods(batch_df, (0, 1))

    def _periods(self, df: DataFrame, offsets: Sequence[int]) -> DataFrame:
        periods = array(
            *(col(_PERIOD_COLUMN) + offset * self._limit_ms for offset in offsets)
        )
        return df.select(*self._keys, explode(periods).alias(_PERIOD_COLUMN))


class BurstAlerts:
    """Maintains an alert for each row that ends a burst, as defined by ``find_burst_matches``.

    ``label_schema`` declares the columns copied from the row to its alert, including ``keys``. An
    alert is rewritten only if an out-of-order row changes its values.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state_path: str,
        min_length: int,
        limit_ms: int,
        label_schema: str,
        keys: Sequence[str] = (),
    ):
        self._keys = keys
        self._min_length = min_length
        self._limit_ms = limit_ms
        alert_schema = concat_schemas(
            label_schema, "last_seq bigint, first_seq bigint, longest_length bigint"
        )
        self._alerts = KeyedTable(spark, output, alert_schema, ["last_seq"])
        self._history = _EventHistory(spark, state_path, label_schema, keys, limit_ms)

    def add(self, df: DataFrame, batch_id: int) -> None:
        events_df, affected_df = self._history.add(df, batch_id)
        matches_df = find_burst_matches(
            events_df, self._keys, self._min_length, self._limit_ms
        )
        alerts_df = matches_df.withColumnRenamed("seq", "last_seq")
        if batch_id:
            alerts_df = cache_or_materialize(
                semi_join_null_safe(
                    alerts_df, affected_df, [*self._keys, _PERIOD_COLUMN]
                ),
                "alerts",
            )
            # New rows can only extend a burst, so alerts are never retracted or reverted.
            existing_df = self._alerts.written(batch_id).where(
                build_pushdown_filter(alerts_df, "last_seq")
            )
            alerts_df = alerts_df.join(
                existing_df, ["last_seq", "longest_length"], "anti"
            )
        self._alerts.upsert(alerts_df, batch_id)

    def read(self) -> DataFrame:
        return self._alerts.read()


class RunMatches:
    """Maintains the ``find_runs`` matches, each keyed by the period of the row that follows it."""

    _KEY = (_PERIOD_COLUMN, "first_seq", "last_seq", "next_seq")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state_path: str,
        min_length: int,
        limit_ms: int,
    ):
        self._min_length = min_length
        self._limit_ms = limit_ms
        match_schema = ", ".join(
            f"{name} bigint" for name in (*self._KEY, "run_length")
        )
        self._matches = KeyedTable(spark, output, match_schema, self._KEY)
        self._history = _EventHistory(
            spark, state_path, "qualifies boolean", (), limit_ms
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Process a batch whose ``qualifies`` column flags the rows that can be part of a run."""
        events_df, affected_df = self._history.add(df, batch_id)
        runs = find_runs(events_df, col("qualifies"), self._min_length, self._limit_ms)
        matches_df = runs.matches().withColumnRenamed("next_at", "received_at")
        matches_df = matches_df.withColumn(_PERIOD_COLUMN, self._history.period())
        if batch_id == 0:
            self._matches.upsert(matches_df, batch_id)
            return
        matches_df = cache_or_materialize(
            semi_join_null_safe(matches_df, affected_df, [_PERIOD_COLUMN]),
            "run-matches",
        )
        existing_df = self._matches.read(
            before=batch_id, where=build_pushdown_filter(affected_df, _PERIOD_COLUMN)
        )
        existing_df = semi_join_null_safe(existing_df, affected_df, [_PERIOD_COLUMN])
        changed_df = matches_df.join(existing_df, [*self._KEY, "run_length"], "anti")
        self._matches.upsert(
            changed_df,
            batch_id,
            deleted=existing_df.join(matches_df, list(self._KEY), "anti"),
        )

    def read(self) -> DataFrame:
        return self._matches.read().drop(_PERIOD_COLUMN)


class RunReadings:
    """Writes each ``run_readings`` row exactly once, keeping the open run as state."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state_path: str,
        row_schema: str,
        min_length: int,
        limit_ms: int,
    ):
        self._min_length = min_length
        self._limit_ms = limit_ms
        output_schema = f"first_seq bigint, last_seq bigint, {row_schema}"
        self._members = AppendTable(spark, output, output_schema)
        self._open = AppendTable(
            spark, state_path, f"{row_schema}, received_at timestamp"
        )

    def add(self, df: DataFrame, condition: Column, batch_id: int) -> None:
        open_run_df = self._open.read_batches([batch_id - 1] if batch_id else [])
        df = open_run_df.union(df.select(open_run_df.columns))
        runs_df = cache_or_materialize(assign_run_ids(df, condition, ["seq"]), "runs")
        readings_df = run_readings(runs_df, self._min_length, self._limit_ms)
        # Matches ending before the open run's last row were emitted when their next row arrived.
        is_new = col("last_seq") >= open_run_df.agg(F.max("seq")).first()[0]
        self._members.append(readings_df.where(coalesce(is_new, lit(True))), batch_id)
        is_open = col("seq") > df.where(~condition).agg(F.max("seq")).first()[0]
        self._open.append(df.where(coalesce(is_open, lit(True))), batch_id)

    def read(self) -> DataFrame:
        return self._members.read()
