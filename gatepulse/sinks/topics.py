"""Publish keyed messages to topic partitions.

A broker is either ``kafka://HOST:PORT``, with optional producer options as a query string, or a
directory with one subdirectory per topic. Kafka delivery is at-least-once.
"""

from __future__ import annotations

import re
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame

from gatepulse.sinks.tables import write_run


def validate_topic_name(topic: str) -> None:
    if not re.fullmatch(r"[A-Za-z0-9._-]{1,249}", topic or "") or topic in (".", ".."):
        raise ValueError(f"{topic!r} is not a valid topic name.")


def is_kafka(broker: str) -> bool:
    return urlsplit(broker).scheme == "kafka"


def to_producer_records(messages_df: DataFrame) -> DataFrame:
    """Format messages for Spark's Kafka sink. Each key is sent by one task, in ``seq`` order."""
    sorted_df = messages_df.repartition("msg_key").sortWithinPartitions("seq")
    return sorted_df.selectExpr(
        "msg_key AS key", "payload AS value", "partition_id AS partition"
    )


def send(messages_df: DataFrame, broker: str, topic: str) -> None:
    """Write messages to a Kafka topic."""
    url = urlsplit(broker)
    options = {
        "kafka.bootstrap.servers": url.netloc,
        "kafka.acks": "all",
        "topic": topic,
    }
    writer = to_producer_records(messages_df).write.format("kafka")
    writer.options(**{**options, **dict(parse_qsl(url.query))}).save()


def publish(messages_df: DataFrame, broker: str, topic: str) -> DataFrame:
    """Write each message to its ``partition_id`` and return the written messages."""
    validate_topic_name(topic)
    if not is_kafka(broker):
        return write_run(
            messages_df, f"{broker}/{topic}", partition_by=["partition_id"]
        )
    send(messages_df, broker, topic)
    return messages_df
