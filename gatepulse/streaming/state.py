"""Table-backed streaming state for cases that Spark's stateful operators can't handle.

Those operators shuffle all rows of a key to one task and don't support global state across keys.
Order-dependent jobs therefore run the skew-safe batch operators on each micro-batch and persist
state for the next batch in tables. A batch reads only state written by earlier batches, so
replaying it after a failure gives the same result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from gatepulse import files, schemas
from gatepulse.operators.lateness import is_window_closed
from gatepulse.operators.running import Measure, ScanFn, running, totals
from gatepulse.operators.windows import Aggregator
from gatepulse.sinks.tables import AppendTable, KeyedTable
from gatepulse.workspace import cache_or_materialize

# The lanes (input sources) of a combined feed in which updates control how facts are processed.
FACTS, UPDATES = "facts", "updates"


class HighWaterMark:
    """Tracks the maximum value seen in a stream as of each micro-batch."""

    def __init__(self, spark: SparkSession, path: str, initial: int | None = None):
        self._spark = spark
        self._path = path
        self._initial = initial

    def before(self, batch_id: int) -> int | None:
        if batch_id == 0:
            return self._initial
        return files.read_json(self._spark, f"{self._path}/{batch_id - 1}")

    def advance(self, batch_id: int, highest: int | None) -> int | None:
        """Record a batch's maximum value, if any, and return the updated high-water mark."""
        candidates = [
            value for value in (self.before(batch_id), highest) if value is not None
        ]
        mark = max(candidates, default=None)
        if not files.exists(self._spark, f"{self._path}/{batch_id}"):
            files.write_json(self._spark, f"{self._path}/{batch_id}", mark)
        return mark


def split_facts_and_due_updates(
    batch_df: DataFrame, path: str, batch_id: int, fact_columns: Sequence[str] = ("*",)
) -> tuple[DataFrame, DataFrame]:
    """Split a batch into facts and due updates, buffering updates ahead of all facts at ``path``.

    Facts are never buffered: a step contains every available update that precedes its facts.

    Filters on a micro-batch aren't pushed down to its sources, so each pass over one lane would
    rescan both. Both are therefore cached or materialized, with facts pruned to ``fact_columns``.
    """
    spark = batch_df.sparkSession
    facts = cache_or_materialize(
        batch_df.where(col("feed") == FACTS).select(*fact_columns), "facts"
    )
    mark = HighWaterMark(spark, f"{path}/latest_fact")
    max_fact_seq = mark.advance(batch_id, facts.agg(F.max("seq")).first()[0])
    is_due = coalesce(col("seq") <= max_fact_seq, lit(False))

    buffer_table = AppendTable(spark, f"{path}/waiting", schemas.of(batch_df))
    buffered = buffer_table.read_batches([batch_id - 1] if batch_id else [])
    updates = cache_or_materialize(
        batch_df.where(col("feed") == UPDATES), "updates"
    ).unionByName(buffered)
    buffer_table.append(updates.where(~is_due), batch_id)
    return facts, updates.where(is_due)


def advance_watermark(rows: DataFrame, path: str, batch_id: int) -> tuple[int, int]:
    """Advance the watermark (max ``ct`` so far, at least 0) and return its old and new values."""
    mark = HighWaterMark(rows.sparkSession, path, initial=0)
    return mark.before(batch_id), mark.advance(
        batch_id, rows.agg(F.max("ct")).first()[0]
    )


def make_stateful_scan(path: str, batch_id: int) -> ScanFn:
    """Return a variant of ``running`` that resumes from earlier batches' totals at ``path``."""

    def scan(
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        measures: Mapping[str, Measure],
    ) -> DataFrame:
        schema = schemas.of(totals(rows, keys, order, measures))
        state = KeyedTable(rows.sparkSession, path, schema, keys)
        prev_totals = state.read(before=batch_id, keys_of=rows) if batch_id else None
        state.upsert(totals(rows, keys, order, measures, prev_totals), batch_id)
        return running(rows, keys, order, measures, start=prev_totals)

    return scan


def upsert_window_aggregates(
    table: KeyedTable, summary: Aggregator, windows: DataFrame, batch_id: int
) -> None:
    """Merge a batch's window aggregates into ``table``, regardless of how old the windows are."""
    if batch_id == 0:
        table.upsert(windows, batch_id)
        return
    windows = cache_or_materialize(windows, "windows")
    existing = table.read(before=batch_id, keys_of=windows)
    table.upsert(summary.merge(windows.unionByName(existing), table.keys), batch_id)


class WatermarkedWindows:
    """Window aggregates that are finalized when the watermark passes the window.

    The table at ``output`` has one row per window, with its final or partial result. A batch reads
    only the open windows, stored at ``state``, so its cost doesn't grow with the history.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state: str,
        schema: str,
        keys: Sequence[str],
        summary: Aggregator,
    ):
        self._table = KeyedTable(spark, output, schema, keys)
        self._open = AppendTable(spark, state, schema)
        self._keys, self._summary = keys, summary

    def add(self, rows: DataFrame, watermark_ms: int, batch_id: int) -> None:
        """Aggregate on-time rows into their windows. ``watermark_ms`` is the post-batch watermark."""
        new_aggs = self._summary.summarize(rows, self._keys)
        prev_open = self._open.read_batches([batch_id - 1] if batch_id else [])
        self._table.upsert(
            self._summary.merge(new_aggs.unionByName(prev_open), self._keys), batch_id
        )
        is_open = ~is_window_closed(watermark_ms)
        self._open.append(self._table.changes(batch_id).where(is_open), batch_id)

    def still_open(self) -> DataFrame:
        return self._open.read_batches(self._open.batch_ids()[-1:])

    def read(self) -> DataFrame:
        return self._table.read()
