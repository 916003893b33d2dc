"""Start, await and stop the queries that make up a streaming job.

Every job takes ``every``, the trigger interval in seconds. With None, the job processes all
available input and stops. In both modes it resumes from its checkpoint when restarted.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gatepulse import files
from gatepulse.operators.decoding import Decoder
from gatepulse.sinks.tables import AppendTable, KeyedTable
from gatepulse.sources.feeds import Feed, TableFeed
from gatepulse.streaming.state import make_stateful_scan
from gatepulse.streaming.steps import Quarantine, StepPlanner
from gatepulse.workspace import caching

BatchHandler = Callable[[DataFrame, int], None]

# Defaults that the session can override: store aggregation state in RocksDB instead of on the heap,
# and coalesce small cached results into fewer partitions to avoid writing many small files.
_STREAM_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A job's running queries, with a callable that reads their output so far."""

    queries: Sequence[StreamingQuery]
    result: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until the job ends and return its result. If one query fails, stop the others."""
        try:
            active = list(self.queries)
            while active:
                active = [query for query in active if not query.awaitTermination(1)]
        finally:
            self.stop()
        return self.result()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class FeedIngestor:
    """Ingests a feed: assigns sequence numbers, validates order, decodes and quarantines rows.

    Progress and state are stored under ``checkpoint``. Rejected rows are written to the
    ``quarantine`` and ``out_of_order`` tables under ``output``.
    """

    spark: SparkSession
    feed: Feed
    output: str
    checkpoint: str
    every: float | None = None
    decoder: Decoder | None = None
    columns: Sequence[str] | None = None
    condition: Column | None = None

    def only(self, *columns: str) -> FeedIngestor:
        """Select only these columns. Spark can't push column pruning through ``foreachBatch``."""
        if self.decoder:
            return replace(self, decoder=self.decoder.keeping(*columns))
        return replace(self, columns=columns)

    def where(self, condition: Column) -> FeedIngestor:
        """Keep only the raw rows that match ``condition``."""
        return replace(self, condition=condition)

    def stream(self, in_order: bool = False) -> DataFrame:
        """Return the feed's raw stream with the row filter and column pruning applied."""
        stream = (self.feed.ordered_stream if in_order else self.feed.bounded_stream)(
            self.spark
        )
        if self.condition is not None:
            stream = stream.where(self.condition)
        if required_cols := self.decoder.columns if self.decoder else self.columns:
            stream = stream.drop(
                *set(stream.columns) - {*required_cols, *self.feed.arrival}
            )
        return stream

    def state_path(self, name: str) -> str:
        return f"{self.checkpoint}/state/{name}"

    def each_batch(
        self,
        *handlers: BatchHandler,
        in_order: bool = False,
        quarantine: Quarantine | None = None,
    ) -> list[StreamingQuery]:
        """Call each handler with the valid records and the ID of every batch.

        Handlers run concurrently and must be idempotent, since a batch can be replayed.

        With ``in_order``, each batch is a ``seq`` range chosen by ``StepPlanner``. Input that
        precedes a completed step fails the job, since results would silently depend on arrival time.

        ``quarantine`` is written before the handlers run. They still receive the quarantined rows.
        """
        paths = self.state_path("steps"), f"{self.output}/out_of_order"
        planner = StepPlanner(self.spark, self.feed, in_order, *paths, quarantine)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            for records, step in planner.of(batch_df, batch_id):
                with caching():
                    if self.decoder:
                        records, rejects = self.decoder.split(records)
                        self._rejects().append(rejects, step)
                    _run_concurrently(
                        batch_df,
                        [partial(handler, records, step) for handler in handlers],
                    )

        return [
            self.start(self.stream(in_order).writeStream.foreachBatch(process_batch))
        ]

    def tracer(
        self, operator: Callable[..., DataFrame], table: AppendTable
    ) -> BatchHandler:
        """Return a handler that runs ``operator`` with a stateful ``scan`` and appends its output."""

        def append_batch(records: DataFrame, batch_id: int) -> None:
            scan = make_stateful_scan(self.state_path("totals"), batch_id)
            table.append(operator(records, scan=scan), batch_id)

        return append_batch

    def each_update(
        self, aggregate: Callable[[DataFrame], DataFrame], table: KeyedTable
    ) -> list[StreamingQuery]:
        """Run a streaming aggregation over the valid records and upsert the changed rows.

        Raw rows are decoded once, by a separate query that stages the records in ``seq`` order.
        """

        def upsert_batch(changes: DataFrame, batch_id: int) -> None:
            if table.has_batch(batch_id):
                # Force evaluation: Spark rebuilds a replayed batch's state only if it is computed.
                changes.write.format("noop").mode("append").save()
            table.upsert(changes, batch_id)

        records, landing_queries = (
            self._landed() if self.decoder else (self.stream(), [])
        )
        writer = (
            aggregate(records)
            .writeStream.outputMode("update")
            .foreachBatch(upsert_batch)
        )
        return [self.start(writer, after=landing_queries), *landing_queries]

    def _landed(self) -> tuple[DataFrame, list[StreamingQuery]]:
        table = AppendTable(
            self.spark, self.state_path("records"), self.decoder.record_schema
        )
        files.make_directory(self.spark, table.path)
        feed = TableFeed(table.path, table.schema, {"recursiveFileLookup": "true"})
        ingestor = replace(self, checkpoint=f"{self.checkpoint}/landing")
        return feed.stream(self.spark), ingestor.each_batch(table.append, in_order=True)

    def start(
        self, writer: DataStreamWriter, after: Sequence[StreamingQuery] = ()
    ) -> StreamingQuery:
        """Start a query using this ingestor's checkpoint location.

        With the ``availableNow`` trigger, first wait for the upstream queries in ``after`` to end.
        """
        if self.every is None:
            for query in after:
                query.awaitTermination()
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{int(self.every * 1000)} milliseconds"
            )
        with _start_lock, _use_default_conf(self.spark, _STREAM_SETTINGS):
            return writer.option(
                "checkpointLocation", f"{self.checkpoint}/main"
            ).start()

    def _rejects(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.output}/quarantine", self.decoder.reject_schema
        )


def _run_concurrently(batch_df: DataFrame, tasks: Sequence[Callable[[], None]]) -> None:
    """Run tasks concurrently in the stream's job group, so stopping the stream cancels them."""
    if len(tasks) == 1:
        tasks[0]()
        return
    targets = [
        inheritable_thread_target(batch_df.sparkSession)(caching()(task))
        for task in tasks
    ]
    with ThreadPoolExecutor(len(tasks)) as pool:
        for future in [pool.submit(target) for target in targets]:
            future.result()


@contextmanager
def _use_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset keys. A query keeps the config it started with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
