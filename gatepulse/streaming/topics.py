"""File-backed and Kafka topics that one stream publishes to and another can consume."""

from __future__ import annotations

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from gatepulse import files, schemas
from gatepulse.operators.running import ScanFn
from gatepulse.sinks import topics
from gatepulse.sinks.tables import AppendTable, reserve_batch_number
from gatepulse.sources.feeds import Feed, TableFeed, TopicFeed
from gatepulse.streaming.state import make_stateful_scan
from gatepulse.workspace import cache_or_materialize

OUTGOING_SCHEMA = (
    "batch_id bigint, msg_key string, seq bigint, partition_id int, payload string"
)


class FolderTopic:
    """A file-backed topic. Offsets start at 0 in each partition and follow ``seq`` order."""

    # The files already contain every column, so disable partition discovery.
    _FLAT = {"recursiveFileLookup": "true"}

    def __init__(self, spark: SparkSession, broker: str, name: str):
        self._name, self._path = name, f"{broker}/{name}"
        schema = f"{schemas.MESSAGES}, batch_id bigint"
        self._log = AppendTable(spark, self._path, schema, options=self._FLAT)

    def offset_scan(self, batch_id: int) -> ScanFn:
        """Return a scan that assigns a batch's offsets, starting at each partition's end offset."""
        batch_number = reserve_batch_number(self._log.spark, self._path, batch_id)
        return make_stateful_scan(f"{self._path}/_offsets/ends", batch_number)

    def append(self, messages: DataFrame, batch_id: int) -> None:
        """Append messages whose ``msg_offset`` was assigned by this batch's ``offset_scan``."""
        batch_number = reserve_batch_number(self._log.spark, self._path, batch_id)
        metadata = {"topic": lit(self._name), "received_at": current_timestamp()}
        self._log.append(
            messages.withColumns(metadata),
            batch_number,
            {"partition": col("partition_id")},
        )

    def published(self) -> DataFrame:
        return self._log.read().select(schemas.column_names(OUTGOING_SCHEMA))

    def feed(self) -> Feed:
        files.make_directory(self._log.spark, self._path)
        return TableFeed(self._path, schemas.MESSAGES, self._FLAT)


class KafkaTopic:
    """A Kafka topic with a log of sent messages. Batches already in the log aren't resent."""

    def __init__(self, spark: SparkSession, broker: str, name: str, log_path: str):
        self._broker, self._name = broker, name
        self._log = AppendTable(spark, log_path, OUTGOING_SCHEMA)

    def offset_scan(self, batch_id: int) -> None:
        """Return None, since the broker assigns offsets."""

    def append(self, messages: DataFrame, batch_id: int) -> None:
        if not self._log.has_batch(batch_id):
            messages = cache_or_materialize(messages, "messages")
            topics.send(messages, self._broker, self._name)
            self._log.append(messages, batch_id)

    def published(self) -> DataFrame:
        return self._log.read()

    def feed(self) -> Feed:
        url = urlsplit(self._broker)
        return TopicFeed(url.netloc, self._name, options=dict(parse_qsl(url.query)))


def open_topic(
    spark: SparkSession, broker: str, name: str, log_path: str
) -> FolderTopic | KafkaTopic:
    """Open the named topic on ``broker``. ``log_path`` is only used for Kafka."""
    topics.validate_topic_name(name)
    if topics.is_kafka(broker):
        return KafkaTopic(spark, broker, name, log_path)
    return FolderTopic(spark, broker, name)
