"""Message-level operators for attributes, digests, offsets, keys and partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    current_timestamp,
    greatest,
    inline_outer,
    least,
    left,
    length,
    lit,
    map_entries,
    max_by,
    md5,
    struct,
    unix_micros,
    unix_millis,
)

from gatepulse.functions.digests import digest_partition, hex_digest, message_key
from gatepulse.functions.json import object_entries, to_json_record
from gatepulse.functions.long_json import parse_long_object
from gatepulse.operators.rows import with_columns_no_pushdown, get_latest_per_key
from gatepulse.operators.running import ScanFn, count, highest, running
from gatepulse.workspace import cache_or_materialize

TOPIC_PARTITIONS = 12
DIGEST_ALGORITHMS = {"md5_hex": "MD5", "sha1_hex": "SHA-1", "sha256_hex": "SHA-256"}


def explode_attributes(messages: DataFrame) -> DataFrame:
    """Explode each JSON object payload into one row per top-level field, with string values."""
    payload = col("payload")
    entries = col("_entries")
    parsed = with_columns_no_pushdown(messages, _entries=object_entries(payload))
    resolved_entries = coalesce(
        entries, map_entries(parse_long_object(payload, entries)["fields"])
    )
    entries_df = parsed.select("seq", resolved_entries.alias("_entries"))
    return entries_df.select(
        "seq", inline_outer(entries).alias("attr_name", "attr_value")
    ).where("attr_name IS NOT NULL")


def compute_fingerprints(messages: DataFrame) -> DataFrame:
    """Compute hex digests of each raw payload."""
    payload = col("payload")
    digests = (
        hex_digest(payload, algorithm).alias(name)
        for name, algorithm in DIGEST_ALGORITHMS.items()
    )
    return messages.select("seq", *digests)


def get_latest_offsets(messages: DataFrame) -> DataFrame:
    """Return the highest offset per topic partition and that message's arrival time."""
    latest = F.max(struct("msg_offset", "received_at"))
    return messages.groupBy("topic", "partition_id").agg(
        latest["msg_offset"].alias("last_offset"),
        unix_millis(latest["received_at"]).alias("last_received_ms"),
    )


def build_offset_entries(messages: DataFrame, separator: str = "") -> DataFrame:
    """Return the latest message's offset per store key, with a processing-time timestamp.

    Without a ``separator``, the keys for topic ``t1`` partition 11 and topic ``t11`` partition 1
    collide.
    """
    store_key = concat_ws(separator, "topic", "partition_id").alias("store_key")
    offsets = messages.select(store_key, "topic", "partition_id", "msg_offset", "seq")
    latest = get_latest_per_key(offsets, ["store_key"], "seq")
    return latest.withColumn("stored_at", unix_millis(current_timestamp()))


def align_seq_to_broker_time(messages: DataFrame, scan: ScanFn = running) -> DataFrame:
    """Advance each ``seq`` to at least the message's broker time in nanoseconds, plus its offset.

    This is a hybrid logical clock: ordering is preserved, but ``seq`` no longer resets with each
    consumer, so a store can use it as a version. Future timestamps are clamped to the current time.
    """
    broker_time_us = greatest(
        unix_micros(least("received_at", current_timestamp())), lit(0)
    )
    max_lead = highest(broker_time_us * 1000 + col("msg_offset") - col("seq"))
    with_lead = scan(messages, [], ["seq"], {"lead": max_lead})
    return with_lead.withColumn("seq", col("seq") + col("lead")).drop("lead")


def reassign_partitions(
    messages: DataFrame, num_partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Compute the partition a producer would choose for each message, given ``num_partitions``."""
    assigned = _with_partition(messages, col("payload"), num_partitions)
    return assigned.selectExpr("seq", "msg_key", "partition_id AS target_partition")


def build_outgoing_messages(
    readings: DataFrame,
    num_partitions: int = TOPIC_PARTITIONS,
    scan: ScanFn | None = None,
) -> DataFrame:
    """Build keyed messages from named readings, keeping the latest per key in each publish batch.

    If ``scan`` is given, also assign ``msg_offset`` within each partition in ``seq`` order.
    """
    # Group by the key's source string so that only numeric columns are aggregated, avoiding a sort.
    ct_str = col("ct").cast("string")
    deduplicated = readings.groupBy(
        "batch_id", concat("name", ct_str).alias("_text")
    ).agg(*(max_by(name, "seq").alias(name) for name in ("seq", "age", "temp", "ct")))
    with_name = deduplicated.withColumn(
        "name", left("_text", length("_text") - length(ct_str))
    )
    key = message_key(col("name"), col("ct"))
    # Use a placeholder: every reading gets a payload, and its content doesn't affect the partition.
    assigned = _with_partition(
        with_name.withColumn("msg_key", key), lit(""), num_partitions
    )
    columns = ["batch_id", "msg_key", "seq", "partition_id", "payload"]
    if scan:
        # Assigning offsets rescans and shuffles the rows, so add the large key and JSON afterwards.
        projected = assigned.select(
            "batch_id", "seq", "name", "age", "temp", "ct", "partition_id"
        )
        numbered = scan(
            cache_or_materialize(projected, "messages"),
            ["partition_id"],
            ["seq"],
            {"end": count()},
        )
        assigned = numbered.withColumns({"msg_key": key, "msg_offset": col("end") - 1})
        columns.append("msg_offset")
    keyed = assigned.withColumn("KAFKA_ID", col("msg_key"))
    payload = to_json_record(keyed, ["name", "age", "temp", "ct", "KAFKA_ID"])
    return keyed.withColumn("payload", payload).select(columns)


def _with_partition(
    messages: DataFrame, payload: Column, num_partitions: int
) -> DataFrame:
    partition = digest_partition(col("_digest"), payload, num_partitions)
    return messages.withColumn("_digest", md5("msg_key")).withColumn(
        "partition_id", partition
    )
