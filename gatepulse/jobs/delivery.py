"""Jobs that deliver readings to topics, key-value stores and document indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from gatepulse import schemas
from gatepulse.jobs.common import decode, create_decoded_intake, create_typed_intake
from gatepulse.operators.decoding import MESSAGE_DECODER
from gatepulse.operators.messages import (
    TOPIC_PARTITIONS,
    align_seq_to_broker_time,
    build_offset_entries,
    build_outgoing_messages,
)
from gatepulse.operators.readings import document_id
from gatepulse.operators.rows import get_latest_per_key
from gatepulse.sinks import topics
from gatepulse.sinks.stores import Store, open_set_store, open_store
from gatepulse.sinks.tables import AppendTable, KeyedTable, write_run
from gatepulse.sources.feeds import Source, TopicFeed, read_feed
from gatepulse.streaming.runner import StreamJob
from gatepulse.streaming.state import make_stateful_scan
from gatepulse.streaming.steps import Quarantine
from gatepulse.streaming.topics import open_topic
from gatepulse.workspace import caching

OFFSET_ENTRY_SCHEMA = (
    f"store_key string, {schemas.MESSAGE_ORIGIN_FIELDS}, stored_at bigint, seq bigint"
)
INDEXED_READING_SCHEMA = (
    f"doc_id string, {schemas.READING_FIELDS}, {schemas.MESSAGE_ORIGIN_FIELDS}"
)
MERGED_READING_SCHEMA = f"doc_id string, {schemas.READING_FIELDS}, merge_action string"


def _get_latest_documents(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each document id."""
    return get_latest_per_key(
        readings.withColumn("doc_id", document_id()), ["doc_id"], "seq"
    )


def start_offset_store(
    spark: SparkSession,
    source: Source,
    store: Store | str,
    output: str,
    *,
    separator: str = "",
    every: float | None = None,
) -> StreamJob:
    """Track the last consumed offset of each topic partition as JSON in a key-value store.

    All messages are tracked, regardless of payload. An older message never overwrites an entry,
    even one written by another job: stored messages are versioned by ``seq``, and broker messages
    by offset.
    """
    offset_store = open_store(
        spark, store, OFFSET_ENTRY_SCHEMA, "store_key", "seq", file_format="json"
    )
    ingestor = create_typed_intake(spark, source, schemas.MESSAGES, output, every)
    version = col("msg_offset" if isinstance(ingestor.feed, TopicFeed) else "seq")

    def upsert_offsets(messages: DataFrame, batch_id: int) -> None:
        offset_store.upsert(
            build_offset_entries(messages.withColumn("seq", version), separator),
            batch_id,
        )

    queries = ingestor.only("seq", "topic", "partition_id", "msg_offset").each_batch(
        upsert_offsets
    )
    return StreamJob(queries, lambda: offset_store.read().drop("seq"))


def start_reading_index(
    spark: SparkSession,
    source: Source,
    index: Store | str,
    output: str,
    *,
    every: float | None = None,
) -> StreamJob:
    """Upsert one document per person and measurement time, using the latest message for each.

    Messages consumed from a broker by different jobs are ordered by broker timestamp.
    """
    document_store = open_store(spark, index, INDEXED_READING_SCHEMA, "doc_id", "seq")
    ingestor = create_decoded_intake(spark, source, MESSAGE_DECODER, output, every)

    def upsert_documents(readings: DataFrame, batch_id: int) -> None:
        if isinstance(ingestor.feed, TopicFeed):
            scan = make_stateful_scan(ingestor.state_path("clock"), batch_id)
            readings = align_seq_to_broker_time(readings, scan)
        document_store.upsert(
            _get_latest_documents(readings.drop("received_at")), batch_id
        )

    return StreamJob(
        ingestor.each_batch(upsert_documents), lambda: document_store.read().drop("seq")
    )


def start_visitor_set(
    spark: SparkSession,
    source: Source,
    store: Store | str,
    output: str,
    *,
    every: float | None = None,
) -> StreamJob:
    """Maintain the set of distinct visitor names. The result contains the names and their count."""
    visitor_store = open_set_store(spark, store, "name")

    def upsert_visitors(readings: DataFrame, batch_id: int) -> None:
        visitor_store.upsert(
            readings.select("name").where("name IS NOT NULL").distinct(), batch_id
        )

    def read_result() -> DataFrame:
        names_df = visitor_store.read()
        return names_df.withColumn("uv", lit(names_df.count()).cast("bigint"))

    ingestor = create_typed_intake(spark, source, schemas.READINGS, output, every)
    return StreamJob(ingestor.only("name").each_batch(upsert_visitors), read_result)


def load_reading_table(spark: SparkSession, readings: Source, output: str) -> DataFrame:
    """Initialise the document table from historical readings, unless it is already initialised."""
    table = _get_reading_table(spark, output)
    documents_df = _get_latest_documents(
        read_feed(spark, readings, schemas.READING_FIELDS)
    )
    if table.next_batch_id() == 0:
        table.upsert(documents_df.withColumn("merge_action", lit("kept")), batch_id=0)
    return table.read().drop("seq")


@caching()
def merge_messages(spark: SparkSession, messages: Source, output: str) -> DataFrame:
    """Merge messages into the document table atomically and idempotently.

    A message overwrites a reading from the initial load or an earlier message. ``merge_action``
    records whether a document is unchanged since the initial load (kept), replaced a document from
    that load (updated) or is new (inserted).
    """
    table = _get_reading_table(spark, output)
    stored_df = table.read().selectExpr(
        "doc_id", "seq AS stored_seq", "merge_action AS stored_action"
    )
    decoder = MESSAGE_DECODER.keeping(*schemas.READING_COLUMNS)
    records_df = decode(spark, messages, decoder, f"{output}/quarantine")
    incoming_df = _get_latest_documents(records_df).join(stored_df, "doc_id", "left")
    changes_df = incoming_df.where(
        "stored_action IS NULL OR stored_action = 'kept' OR seq > stored_seq"
    )
    in_initial_load = col("stored_action").isin("kept", "updated")
    action = when(in_initial_load, "updated").otherwise("inserted")
    table.upsert(changes_df.withColumn("merge_action", action), table.next_batch_id())
    return table.read().drop("seq")


def _get_reading_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/documents", MERGED_READING_SCHEMA, ["doc_id"])


def publish_readings(
    spark: SparkSession,
    source: Source,
    broker: str,
    topic: str,
    output: str,
    *,
    partitions: int = TOPIC_PARTITIONS,
) -> DataFrame:
    """Publish readings as keyed JSON messages.

    Readings with a null name have no message key and are quarantined.
    """
    topics.validate_topic_name(topic)
    readings = read_feed(spark, source, schemas.READINGS)
    messages = build_outgoing_messages(readings.where("name IS NOT NULL"), partitions)
    write_run(_get_null_name_rejects(readings), f"{output}/quarantine")
    return topics.publish(messages, broker, topic)


def _get_null_name_rejects(readings: DataFrame) -> DataFrame:
    return readings.where("name IS NULL").withColumn("reason", lit("no_name"))


def start_reading_publisher(
    spark: SparkSession,
    source: Source,
    broker: str,
    topic: str,
    output: str,
    *,
    partitions: int = TOPIC_PARTITIONS,
    every: float | None = None,
) -> StreamJob:
    """Stream readings to a topic as keyed JSON messages, quarantining those with a null name.

    Publish batches have no end marker, so a key that recurs later in the same publish batch is sent
    again, after the message it supersedes. The result is the latest message per publish batch and
    key.
    """
    topic_sink = open_topic(spark, broker, topic, f"{output}/sent")
    ingestor = create_typed_intake(spark, source, schemas.READINGS, output, every)
    quarantine_table = AppendTable(
        spark, f"{output}/quarantine", f"{schemas.READINGS}, reason string"
    )

    def publish(readings: DataFrame, batch_id: int) -> None:
        scan = topic_sink.offset_scan(batch_id)
        messages = build_outgoing_messages(
            readings.where("name IS NOT NULL"), partitions, scan
        )
        topic_sink.append(messages, batch_id)

    return StreamJob(
        ingestor.each_batch(
            publish,
            in_order=True,
            quarantine=Quarantine(quarantine_table, _get_null_name_rejects),
        ),
        lambda: get_latest_per_key(
            topic_sink.published(), ["batch_id", "msg_key"], "seq"
        ),
    )


def start_reading_delivery(
    spark: SparkSession,
    source: Source,
    broker: str,
    topic: str,
    index: Store | str,
    output: str,
    *,
    partitions: int = TOPIC_PARTITIONS,
    every: float | None = None,
) -> StreamJob:
    """Stream readings through a keyed topic into an index with last-write-wins semantics.

    A document's messages share a key and therefore a partition, so their offsets determine which is
    latest. The index is populated only from the topic. The producer and consumer each have their
    own quarantine and checkpoint, under ``producer`` and ``consumer``.
    """
    document_store = open_store(spark, index, INDEXED_READING_SCHEMA, "doc_id", "seq")
    feed = open_topic(spark, broker, topic, f"{output}/producer/sent").feed()
    ingestor = create_decoded_intake(
        spark, feed, MESSAGE_DECODER, f"{output}/consumer", every
    )

    def upsert_documents(readings: DataFrame, batch_id: int) -> None:
        versioned_df = readings.drop("received_at").withColumn("seq", col("msg_offset"))
        document_store.upsert(_get_latest_documents(versioned_df), batch_id)

    producer = start_reading_publisher(
        spark,
        source,
        broker,
        topic,
        f"{output}/producer",
        partitions=partitions,
        every=every,
    )
    if every is None:
        producer.wait()
    queries = [*producer.queries, *ingestor.each_batch(upsert_documents)]
    return StreamJob(queries, lambda: document_store.read().drop("seq", "topic"))
