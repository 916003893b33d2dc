"""Publish snapshots on a wall-clock schedule, whether or not any input has arrived."""

from __future__ import annotations

import math
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from gatepulse.sinks.tables import AppendTable


class SnapshotPublisher:
    """Writes a snapshot at most once per tick, with the tick's timestamp in ``tick_ms``.

    Ticks occur ``offset_ms`` after every multiple of ``interval_ms`` in wall-clock time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        snapshot_fn: Callable[[], DataFrame],
        interval_ms: int,
        offset_ms: int,
    ):
        if not 0 <= offset_ms < interval_ms:
            raise ValueError("The offset must lie within the interval.")
        self.table = AppendTable(spark, path, f"tick_ms bigint, {schema}")
        self._snapshot = snapshot_fn
        self._interval_ms = interval_ms
        self._offset_ms = offset_ms

    def publish_due(self) -> None:
        """Publish a snapshot for the latest tick, unless one already exists."""
        now_ms = time.time_ns() // 1_000_000
        tick_ms = now_ms - (now_ms - self._offset_ms) % self._interval_ms
        if not self.table.has_batch(tick_ms):
            tick_col = lit(tick_ms).cast("bigint")
            self.table.append(self._snapshot().withColumn("tick_ms", tick_col), tick_ms)

    def start(self, checkpoint_path: str) -> StreamingQuery:
        """Start a query that publishes on every tick, driven by a rate source that always has data.

        Spark fires triggers at multiples of the trigger interval, so it must divide the offset too.
        """
        trigger_interval_ms = math.gcd(self._interval_ms, self._offset_ms)
        rate_reader = self.table.spark.readStream.format("rate-micro-batch")
        return (
            rate_reader.options(rowsPerBatch=1, numPartitions=1)
            .load()
            .writeStream.foreachBatch(lambda _df, _batch_id: self.publish_due())
            .trigger(processingTime=f"{trigger_interval_ms} milliseconds")
            .option("checkpointLocation", checkpoint_path)
            .start()
        )
