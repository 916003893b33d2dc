"""Temperature monitoring jobs: per-class time windows, count windows and fever alerts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, isnotnull

from gatepulse import schemas
from gatepulse.jobs.common import (
    create_decoded_intake,
    create_typed_intake,
    create_intake_with_updates,
)
from gatepulse.operators import classes
from gatepulse.operators.classes import (
    CLASS_WINDOW_COLUMNS,
    COUNT_WINDOW_SIZE,
    FEVER_LIMIT_MS,
    FEVER_READINGS,
    SLIDING_SIZE_MS,
    SLIDING_STEP_MS,
)
from gatepulse.operators.decoding import MESSAGE_DECODER
from gatepulse.operators.readings import TEMP_THRESHOLD, arrival_ms, has_fever
from gatepulse.operators.rows import union_feeds, get_latest_per_key
from gatepulse.operators.rules import RuleClassifier, classify_as_of
from gatepulse.operators.visitors import VISITOR_AGGREGATOR
from gatepulse.operators.windows import WINDOW_SCHEMA, aggregate_sliding_windows
from gatepulse.sinks.tables import AppendTable, KeyedTable
from gatepulse.sources.feeds import Source, open_feed, read_feed
from gatepulse.streaming.patterns import BurstAlerts
from gatepulse.streaming.runner import BatchHandler, StreamJob
from gatepulse.streaming.sequences import CountWindows
from gatepulse.streaming.state import (
    upsert_window_aggregates,
    make_stateful_scan,
    split_facts_and_due_updates,
)

LIST_PAGE_SIZE = 100_000

_CLASS_WINDOW_SCHEMA = f"classify string, {WINDOW_SCHEMA}"
SLIDING_STATS_SCHEMA = f"{_CLASS_WINDOW_SCHEMA}, reading_count bigint, max_temp int, avg_temp bigint, temp_sum bigint"
SLIDING_VISITORS_SCHEMA = (
    f"{_CLASS_WINDOW_SCHEMA}, pv bigint, uv_estimate bigint, visitors binary"
)
UNUSUAL_LIST_SCHEMA = f"{_CLASS_WINDOW_SCHEMA}, page bigint, person_count bigint, persons array<struct<{schemas.READING_FIELDS}>>"
BUSY_WINDOW_SCHEMA = (
    f"seq bigint, {_CLASS_WINDOW_SCHEMA}, reading_count bigint, max_temp int"
)


class _SlidingStatsTable:
    """Sliding-window statistics table. Any window can be updated, so late data is never dropped."""

    def __init__(self, spark: SparkSession, path: str, size_ms: int, step_ms: int):
        self._table = KeyedTable(
            spark, path, SLIDING_STATS_SCHEMA, CLASS_WINDOW_COLUMNS
        )
        self._size_ms, self._step_ms = size_ms, step_ms

    def add(self, classified_df: DataFrame, batch_id: int) -> None:
        windows_df = classes.sliding_stats(
            classified_df, arrival_ms(), self._size_ms, self._step_ms
        )
        upsert_window_aggregates(
            self._table, classes.TEMP_SUMMARY, windows_df, batch_id
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("temp_sum")


def _with_classification(
    spark: SparkSession, rules: Source, *handlers: BatchHandler
) -> list[BatchHandler]:
    """Load the rules eagerly and wrap each handler so that it receives classified readings."""
    classifier = RuleClassifier(read_feed(spark, rules, schemas.RULES))

    def wrap_handler(handler: BatchHandler) -> BatchHandler:
        return lambda batch_df, batch_id: handler(
            classifier.classify(batch_df), batch_id
        )

    return [wrap_handler(handler) for handler in handlers]


def start_live_classification(
    spark: SparkSession,
    readings: Source,
    updates: Source,
    rules: Source,
    output: str,
    *,
    every: float | None = None,
) -> StreamJob:
    """Classify each reading using the rules in effect at its arrival, applying streamed updates.

    The initial ``rules`` are loaded on the job's first start. Both streams share one ``seq``
    ordering, with updates applied first on ties. Each update upserts a whole rule by ``rule_id``.
    Readings never wait for updates that have not arrived, and emitted rows are never revised.
    """
    feeds = open_feed(readings, schemas.READING_FIELDS), open_feed(
        updates, schemas.RULE_UPDATES
    )
    ingestor = create_intake_with_updates(spark, *feeds, output, every)
    classified_table = AppendTable(
        spark, f"{output}/readings", f"{schemas.READING_FIELDS}, classify string"
    )
    # Batch N of this table holds the changes up to, but not including, the stream's batch N.
    rules_table = KeyedTable(spark, ingestor.state_path("rules"), schemas.RULES, ["id"])
    if not rules_table.has_batch(0):
        rules_table.upsert(read_feed(spark, rules, schemas.RULES), 0)

    def classify_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_path = ingestor.state_path("updates")
        readings_df, updates_df = split_facts_and_due_updates(
            batch_df, state_path, batch_id, schemas.READING_COLUMNS
        )
        readings_df = readings_df.select(*schemas.READING_COLUMNS)
        updates_df = updates_df.selectExpr(
            "seq", "rule_id AS id", "min_temp", "max_temp", "classify"
        )
        classified_table.append(
            classify_as_of(
                readings_df, rules_table.read(before=batch_id + 1), updates_df
            ),
            batch_id,
        )
        rules_table.upsert(get_latest_per_key(updates_df, ["id"], "seq"), batch_id + 1)

    return StreamJob(
        ingestor.each_batch(classify_batch, in_order=True), classified_table.read
    )


def start_sliding_stats(
    spark: SparkSession,
    source: Source,
    rules: Source,
    output: str,
    *,
    size_ms: int = SLIDING_SIZE_MS,
    step_ms: int = SLIDING_STEP_MS,
    every: float | None = None,
) -> StreamJob:
    """Compute the count, max and mean temperature per class over sliding arrival-time windows."""
    stats_table = _SlidingStatsTable(spark, f"{output}/sliding_stats", size_ms, step_ms)
    ingestor = create_decoded_intake(spark, source, MESSAGE_DECODER, output, every)
    handlers = _with_classification(spark, rules, stats_table.add)
    return StreamJob(
        ingestor.only("temp", "received_at").each_batch(*handlers), stats_table.read
    )


def start_sliding_visitors(
    spark: SparkSession,
    source: Source,
    rules: Source,
    output: str,
    *,
    size_ms: int = SLIDING_SIZE_MS,
    step_ms: int = SLIDING_STEP_MS,
    every: float | None = None,
) -> StreamJob:
    """Estimate distinct visitors per class over sliding arrival-time windows using sketches."""
    visitors_table = KeyedTable(
        spark,
        f"{output}/sliding_visitors",
        SLIDING_VISITORS_SCHEMA,
        CLASS_WINDOW_COLUMNS,
    )

    def process_batch(classified_df: DataFrame, batch_id: int) -> None:
        windows_df = aggregate_sliding_windows(
            classified_df,
            ["classify"],
            arrival_ms(),
            VISITOR_AGGREGATOR,
            size_ms,
            step_ms,
        )
        upsert_window_aggregates(
            visitors_table, VISITOR_AGGREGATOR, windows_df, batch_id
        )

    ingestor = create_typed_intake(spark, source, schemas.READINGS, output, every)
    handlers = _with_classification(spark, rules, process_batch)
    queries = ingestor.only("name", "temp", "received_at").each_batch(*handlers)
    return StreamJob(queries, lambda: visitors_table.read().drop("visitors"))


def start_count_windows(
    spark: SparkSession,
    source: Source,
    rules: Source,
    output: str,
    *,
    size: int = COUNT_WINDOW_SIZE,
    every: float | None = None,
) -> StreamJob:
    """Write one row per class for each completed tumbling window of ``size`` readings."""
    ingestor = create_typed_intake(spark, source, schemas.READINGS, output, every).only(
        "seq", "temp"
    )
    state_path = ingestor.state_path("count_windows")
    windows = CountWindows(
        spark, f"{output}/count_windows", state_path, "classify string", size
    )
    queries = ingestor.each_batch(
        *_with_classification(spark, rules, windows.add), in_order=True
    )
    return StreamJob(queries, windows.read)


def start_busy_windows(
    spark: SparkSession,
    source: Source,
    rules: Source,
    output: str,
    *,
    size_ms: int = classes.BUSY_WINDOW_MS,
    threshold: int = classes.BUSY_FROM_READINGS,
    every: float | None = None,
) -> StreamJob:
    """Emit a class's window aggregate after every reading once its count reaches ``threshold``."""
    ingestor = create_typed_intake(spark, source, schemas.READINGS, output, every)
    updates_table = AppendTable(spark, f"{output}/updates", BUSY_WINDOW_SCHEMA)
    operator = partial(
        classes.busy_window_updates, size_ms=size_ms, threshold=threshold
    )
    handlers = _with_classification(
        spark, rules, ingestor.tracer(operator, updates_table)
    )
    queries = ingestor.only("seq", "temp", "received_at").each_batch(
        *handlers, in_order=True
    )
    return StreamJob(queries, updates_table.read)


def start_fever_alerts(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    temp_limit: int = TEMP_THRESHOLD,
    min_readings: int = FEVER_READINGS,
    limit_ms: int = FEVER_LIMIT_MS,
    every: float | None = None,
) -> StreamJob:
    """Emit an alert whenever a person has ``min_readings`` fever readings within ``limit_ms``."""
    ingestor = create_typed_intake(spark, source, schemas.READINGS, output, every)
    alerts = BurstAlerts(
        spark,
        f"{output}/alerts",
        ingestor.state_path("fevers"),
        min_readings,
        limit_ms,
        label_schema="name string",
        keys=["name"],
    )
    fever_ingestor = ingestor.where(has_fever(temp_limit) & isnotnull("name"))
    queries = fever_ingestor.only("seq", "name", "received_at").each_batch(
        alerts.add, in_order=True
    )
    return StreamJob(queries, alerts.read)


def start_monitor(
    spark: SparkSession,
    source: Source,
    rules: Source,
    output: str,
    *,
    page_size: int = LIST_PAGE_SIZE,
    every: float | None = None,
) -> StreamJob:
    """Decode the topics once and write all four outputs of the temperature monitor.

    The outputs are sliding statistics, lists of unusual readings, count windows and site-wide fever
    alerts, all sharing one checkpoint. Lists longer than ``page_size`` readings are paginated
    across rows. The job result holds each output's entry count per class.
    """
    ingestor = create_decoded_intake(spark, source, MESSAGE_DECODER, output, every)
    stats_table = _SlidingStatsTable(
        spark, f"{output}/sliding_stats", SLIDING_SIZE_MS, SLIDING_STEP_MS
    )
    lists_table = KeyedTable(
        spark,
        f"{output}/unusual_lists",
        UNUSUAL_LIST_SCHEMA,
        [*CLASS_WINDOW_COLUMNS, "page"],
    )
    count_windows = CountWindows(
        spark,
        f"{output}/count_windows",
        ingestor.state_path("count_windows"),
        "classify string",
        COUNT_WINDOW_SIZE,
    )
    alerts = BurstAlerts(
        spark,
        f"{output}/fever_alerts",
        ingestor.state_path("fevers"),
        FEVER_READINGS,
        FEVER_LIMIT_MS,
        label_schema="classify string",
    )

    def upsert_unusual_lists(classified_df: DataFrame, batch_id: int) -> None:
        scan = make_stateful_scan(ingestor.state_path("list_lengths"), batch_id)
        pages_df = classes.paginate_unusual_lists(classified_df, page_size, scan=scan)
        upsert_window_aggregates(lists_table, classes.LIST_SUMMARY, pages_df, batch_id)

    def emit_fever_alerts(classified_df: DataFrame, batch_id: int) -> None:
        alerts.add(classified_df.where(has_fever()), batch_id)

    handlers = _with_classification(
        spark,
        rules,
        stats_table.add,
        upsert_unusual_lists,
        count_windows.add,
        emit_fever_alerts,
    )
    return StreamJob(
        ingestor.only(*schemas.READING_COLUMNS, "received_at").each_batch(
            *handlers, in_order=True
        ),
        lambda: _reconcile(
            stats_table.read(), lists_table.read(), count_windows.read(), alerts.read()
        ),
    )


def _reconcile(
    stats_df: DataFrame,
    lists_df: DataFrame,
    count_windows_df: DataFrame,
    alerts_df: DataFrame,
) -> DataFrame:
    outputs = {
        "sliding_windows": stats_df.select("classify", "reading_count"),
        "abnormal_lists": lists_df.where("page = 0").select("classify"),
        "count_windows": count_windows_df.select("classify"),
        "fever_alerts": alerts_df.select("classify"),
    }
    windows_per_reading = SLIDING_SIZE_MS // SLIDING_STEP_MS
    return (
        union_feeds(outputs, fill={"reading_count": 0})
        .groupBy("classify")
        .agg(
            expr(f"sum(reading_count) div {windows_per_reading}").alias(
                "reading_count"
            ),
            *(count_if(col("feed") == name).alias(name) for name in outputs),
        )
    )
