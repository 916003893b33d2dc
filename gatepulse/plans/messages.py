"""Queries on the temperature topics: decoding, inspection, offsets and delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull

from gatepulse.jobs import delivery, exports, ingest
from gatepulse.operators import decoding, messages
from gatepulse.operators.rows import union_feeds
from gatepulse.plans.inputs import (
    ARRIVAL_MS_EXPR,
    MESSAGE_FIELDS_CTE,
    MESSAGES_CTE,
    METERS_CTE,
    OWNERSHIPS_CTE,
    SALARIES_CTE,
    table_path,
    table,
)
from gatepulse.workspace import new_temp_path


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid messages into typed readings with their topic, partition and offset."""
    source = table_path(data_dir, "temp_messages")
    output = new_temp_path(spark, "decoded-messages")
    return ingest.start_message_decoding(spark, source, output).wait()


DECODED_MESSAGES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT seq, name, age, temp, ct, topic, partition_id, msg_offset FROM messages
"""


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that fail decoding, each with the first applicable rejection reason."""
    return decoding.MESSAGE_DECODER.rejects(table(spark, data_dir, "temp_messages"))


REJECTED_MESSAGES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT seq, topic, partition_id, msg_offset, payload, reason
FROM checked_messages WHERE reason IS NOT NULL
"""


def message_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the top-level fields of each JSON payload into name and string value pairs."""
    return messages.explode_attributes(table(spark, data_dir, "temp_messages"))


MESSAGE_ATTRIBUTES_SQL = f"""
WITH {MESSAGE_FIELDS_CTE}
SELECT seq, field AS attr_name, text AS attr_value FROM message_fields
"""


def message_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MD5, SHA-1 and SHA-256 digests of each payload."""
    return messages.compute_fingerprints(table(spark, data_dir, "temp_messages"))


MESSAGE_FINGERPRINTS_SQL = """
SELECT seq, md5(payload) AS md5_hex, sha1(payload) AS sha1_hex, sha256(payload) AS sha256_hex
FROM temp_messages
"""


def latest_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest consumed offset for each topic partition."""
    return messages.get_latest_offsets(table(spark, data_dir, "temp_messages"))


LATEST_OFFSETS_SQL = f"""
SELECT topic, partition_id, max(msg_offset) AS last_offset,
       last({ARRIVAL_MS_EXPR} ORDER BY msg_offset, received_at) AS last_received_ms
FROM temp_messages GROUP BY ALL
"""


def stored_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume all messages and return the contents of the offset store."""
    source = table_path(data_dir, "temp_messages")
    output = new_temp_path(spark, "stored-offsets")
    return delivery.start_offset_store(spark, source, f"{output}/store", output).wait()


def indexed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading index, which holds the latest message per person and event time."""
    source = table_path(data_dir, "temp_messages")
    output = new_temp_path(spark, "indexed-readings")
    return delivery.start_reading_index(spark, source, f"{output}/index", output).wait()


INDEXED_READINGS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT coalesce(name, 'null') || ct AS doc_id, name, age, temp, ct, topic, partition_id, msg_offset
FROM messages
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY seq DESC) = 1
"""


def merged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical readings into a document table, upsert the messages and return the table."""
    output = new_temp_path(spark, "merged-readings")
    delivery.load_reading_table(spark, table_path(data_dir, "readings"), output)
    return delivery.merge_messages(spark, table_path(data_dir, "temp_messages"), output)


MERGED_READINGS_SQL = f"""
WITH {MESSAGES_CTE},
offered AS (
    SELECT 0 AS input, seq, name, age, temp, ct FROM readings
    UNION ALL
    SELECT 1, seq, name, age, temp, ct FROM messages
)
SELECT coalesce(name, 'null') || ct AS doc_id, name, age, temp, ct,
       CASE WHEN input = 0 THEN 'kept'
            WHEN min(input) OVER (PARTITION BY doc_id) = 0 THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM offered
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY input DESC, seq DESC) = 1
"""


def combined_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union typed readings and decoded messages, labelling each row with its source feed."""
    sources = table_path(data_dir, "readings"), table_path(data_dir, "temp_messages")
    return ingest.combine_readings(
        spark, *sources, new_temp_path(spark, "combined-readings")
    )


COMBINED_READINGS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT 'readings' AS feed, seq, name, age, temp, ct FROM readings
UNION ALL
SELECT 'temp_messages', seq, name, age, temp, ct FROM messages
"""

_KEY_PARTITION_EXPR = """
(abs((list_reduce([ascii(c)::BIGINT FOR c IN string_split(md5(msg_key), '')],
                  lambda h, c: (31 * h + c) % 4294967296) + 2147483648) % 4294967296
     - 2147483648) % 12)::INTEGER"""


def published_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish readings to a 12-partition topic and return the published messages."""
    source = table_path(data_dir, "readings")
    output = new_temp_path(spark, "published-readings")
    return delivery.publish_readings(
        spark, source, f"{output}/topics", "readings", output
    )


PUBLISHED_READINGS_SQL = f"""
SELECT batch_id, msg_key, seq, {_KEY_PARTITION_EXPR} AS partition_id,
       json_object('name', name, 'age', age, 'temp', temp, 'ct', ct::VARCHAR,
                   'KAFKA_ID', msg_key)::VARCHAR AS payload
FROM (SELECT *, md5(name || ct) AS msg_key FROM readings WHERE name IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY batch_id, msg_key ORDER BY seq DESC) = 1
"""


def streamed_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all readings to a topic and return the latest message per publish batch and key."""
    source = table_path(data_dir, "readings")
    output = new_temp_path(spark, "streamed-publications")
    job = delivery.start_reading_publisher(
        spark, source, f"{output}/topics", "readings", output
    )
    return job.wait()


STREAMED_PUBLICATIONS_SQL = PUBLISHED_READINGS_SQL


def delivered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings through a topic into an index and return the index contents."""
    source = table_path(data_dir, "readings")
    output = new_temp_path(spark, "delivered-readings")
    sink_args = f"{output}/topics", "readings", f"{output}/index", output
    return delivery.start_reading_delivery(spark, source, *sink_args).wait()


# The expected offsets assume that the whole stream fits in a single micro-batch.
DELIVERED_READINGS_SQL = f"""
WITH topic AS (
    SELECT seq, partition_id,
           row_number() OVER (PARTITION BY partition_id ORDER BY seq) - 1 AS msg_offset
    FROM ({PUBLISHED_READINGS_SQL})
)
SELECT name || ct AS doc_id, name, age, temp, ct, partition_id, msg_offset
FROM topic JOIN readings USING (seq) WHERE ct BETWEEN 0 AND 253402300799999
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY msg_offset DESC) = 1
"""


def exported_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export streamed readings and messages with age over 10 in a common schema, with JSON."""
    sources = table_path(data_dir, "readings"), table_path(data_dir, "temp_messages")
    return exports.start_feed_export(
        spark, *sources, new_temp_path(spark, "exported-feeds")
    ).wait()


EXPORTED_FEEDS_SQL = f"""
WITH {MESSAGES_CTE},
both_feeds AS (
    SELECT 'readings' AS feed, seq, name, age, temp, ct, batch_id, 'nothing' AS topic FROM readings
    UNION ALL
    SELECT 'temp_messages', seq, name, age, temp, ct, -1, topic FROM messages
)
SELECT *,
       json_object('name', name, 'age', age, 'temp', temp, 'ct', ct::VARCHAR)::VARCHAR AS json_text
FROM both_feeds WHERE age > 10
"""


def target_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each message's target partition in a new 12-partition topic."""
    return messages.reassign_partitions(table(spark, data_dir, "temp_messages"))


TARGET_PARTITIONS_SQL = f"""
SELECT seq, msg_key, CASE WHEN payload IS NULL THEN 11 ELSE {_KEY_PARTITION_EXPR} END AS target_partition
FROM temp_messages
"""


def feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, valid and rejected rows for each of the four raw feeds."""
    decoders = {
        "temp_messages": decoding.MESSAGE_DECODER,
        "salary_lines": decoding.SALARY_DECODER,
        "device_lines": decoding.DEVICE_DECODER,
        "owner_lines": decoding.OWNER_DECODER,
    }
    count_exprs = (
        count("*").alias("total_rows"),
        count_if(isnull("reason")).alias("valid_rows"),
        count("reason").alias("rejected_rows"),
    )
    validated_dfs = {
        name: decoder.check(table(spark, data_dir, name))
        for name, decoder in decoders.items()
    }
    return union_feeds(
        {name: df.agg(*count_exprs) for name, df in validated_dfs.items()}
    )


FEED_QUALITY_SQL = f"""
WITH {MESSAGES_CTE}, {SALARIES_CTE}, {METERS_CTE}, {OWNERSHIPS_CTE},
counts (feed, total_rows, valid_rows) AS (
    VALUES ('temp_messages', (SELECT count(*) FROM temp_messages), (SELECT count(*) FROM messages)),
           ('salary_lines', (SELECT count(*) FROM salary_lines), (SELECT count(*) FROM salaries)),
           ('device_lines', (SELECT count(*) FROM device_lines), (SELECT count(*) FROM meters)),
           ('owner_lines', (SELECT count(*) FROM owner_lines),
                           (SELECT coalesce(sum(line_count), 0)::BIGINT FROM ownerships))
)
SELECT *, total_rows - valid_rows AS rejected_rows FROM counts
"""
