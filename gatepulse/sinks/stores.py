"""Key-value stores that jobs upsert into. Jobs accept a store instance or one of these locations:

- ``PATH``: a ``KeyedTable`` in that directory
- ``redis://HOST:PORT/DB#PREFIX``: one JSON string per key; for a set, the hash named ``PREFIX``
- ``elasticsearch+https://HOST:PORT/INDEX``: one document per key

Each task opens one connection and writes in bulk. Client libraries are imported lazily.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import batched
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, struct, to_json

from gatepulse import schemas
from gatepulse.functions.json import parse_records, to_json_record
from gatepulse.sinks.tables import KeyedTable, reserve_batch_number

BULK_SIZE = 1_000
DEFAULT_MEMBER_HASH = "PersonName"
_VERSION_CONFLICT = 409


class Store(Protocol):
    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert rows with unique keys. Must be idempotent when a batch is replayed."""

    def read(self) -> DataFrame:
        """Return the current row for each key."""


@dataclass(frozen=True)
class FolderStore:
    """A store backed by a ``KeyedTable``. Like the other stores, it can be reused across jobs."""

    table: KeyedTable

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        next_batch_id = self.table.next_batch_id()
        self.table.upsert(
            df, reserve_batch_number(spark, self.table.path, batch_id, next_batch_id)
        )

    def read(self) -> DataFrame:
        return self.table.read()


@dataclass(frozen=True)
class RedisValueStore:
    """Stores rows as JSON strings in Redis. Upserts skip keys stored with a higher ``version``."""

    spark: SparkSession
    connect: Callable[[], Any]
    schema: str
    key: str
    version: str
    prefix: str = ""

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        connect, version_col = self.connect, self.version

        def write_partition(rows):
            with connect() as client:
                for chunk in batched(rows, BULK_SIZE):
                    stored_values = client.mget([row.key for row in chunk])
                    updates = {
                        row.key: row.body
                        for row, stored in zip(chunk, stored_values, strict=True)
                        if stored is None
                        or int(json.loads(stored)[version_col]) <= row.version
                    }
                    if updates:
                        client.mset(updates)

        df.select(
            concat(lit(self.prefix), self.key).alias("key"),
            col(version_col).alias("version"),
            to_json_record(df, schemas.column_names(self.schema)).alias("body"),
        ).foreachPartition(write_partition)

    def read(self) -> DataFrame:
        """Scan keys in one task, since Redis has a single cursor, then fetch values in parallel."""
        connect, pattern = self.connect, f"{self.prefix}*"

        def scan_keys(_partition_ids):
            with connect() as client:
                yield from client.scan_iter(
                    match=pattern, count=BULK_SIZE, _type="string"
                )

        def fetch_values(keys):
            with connect() as client:
                for chunk in batched(keys, BULK_SIZE):
                    yield from filter(None, client.mget(chunk))

        keys_df = _fetch_in_batches(self.spark.range(1), scan_keys).distinct()
        return parse_records(
            _fetch_in_batches(keys_df, fetch_values), schemas.parsed(self.schema)
        )


@dataclass(frozen=True)
class RedisSetStore:
    """Stores a set of strings as the fields of a single Redis hash."""

    spark: SparkSession
    connect: Callable[[], Any]
    key: str
    hash_name: str = DEFAULT_MEMBER_HASH

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        connect, hash_name = self.connect, self.hash_name

        def write_partition(rows):
            with connect() as client:
                for chunk in batched(rows, BULK_SIZE):
                    client.hset(
                        hash_name, mapping={member: hash_name for (member,) in chunk}
                    )

        df.select(self.key).foreachPartition(write_partition)

    def read(self) -> DataFrame:
        connect, hash_name = self.connect, self.hash_name

        def scan_members(_partition_ids):
            with connect() as client:
                yield from (
                    member
                    for member, _ in client.hscan_iter(hash_name, count=BULK_SIZE)
                )

        return (
            _fetch_in_batches(self.spark.range(1), scan_members)
            .distinct()
            .toDF(self.key)
        )

    def size(self) -> int:
        """Return the number of members without fetching them."""
        with self.connect() as client:
            return client.hlen(self.hash_name)


@dataclass(frozen=True)
class ElasticsearchStore:
    """Stores rows as Elasticsearch documents. External versioning keeps the highest ``version``."""

    spark: SparkSession
    connect: Callable[[], Any]
    index: str
    schema: str
    key: str
    version: str
    read_slices: int = 8

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        connect, index = self.connect, self.index

        def write_partition(documents):
            with connect() as client:
                for chunk in batched(documents, BULK_SIZE):
                    operations = []
                    for doc_id, version, body in chunk:
                        metadata = {
                            "_id": doc_id,
                            "version": version,
                            "version_type": "external_gte",
                        }
                        operations += [{"index": metadata}, body]
                    for item in client.bulk(index=index, operations=operations)[
                        "items"
                    ]:
                        result = item["index"]
                        if "error" in result and result["status"] != _VERSION_CONFLICT:
                            raise RuntimeError(
                                f"Index {index} refused a document: {result}"
                            )

        fields = struct(*schemas.column_names(self.schema))
        body = to_json(fields, {"ignoreNullFields": "false"})
        df.select(self.key, self.version, body).foreachPartition(write_partition)

    def read(self) -> DataFrame:
        connect = self.connect
        index = self.index
        num_slices = self.read_slices

        def scroll_slices(slice_ids):
            with connect() as client:
                client.indices.refresh(index=index)
                for slice_id in slice_ids:
                    slice_spec = {"id": int(slice_id), "max": num_slices}
                    page = client.search(
                        index=index, slice=slice_spec, scroll="5m", size=BULK_SIZE
                    )
                    while hits := page["hits"]["hits"]:
                        yield from (json.dumps(hit["_source"]) for hit in hits)
                        page = client.scroll(scroll_id=page["_scroll_id"], scroll="5m")
                    client.clear_scroll(scroll_id=page["_scroll_id"])

        documents_df = _fetch_in_batches(
            self.spark.range(0, num_slices, 1, num_slices), scroll_slices
        )
        return parse_records(documents_df, schemas.parsed(self.schema))


def open_store(
    spark: SparkSession,
    location: Store | str,
    schema: str,
    key_col: str,
    version_col: str,
    file_format: str = "parquet",
) -> Store:
    """Open the store at ``location``, which keeps the highest-version row for each key."""
    if not isinstance(location, str):
        return location
    if _is_redis_url(location):
        url, _, prefix = location.partition("#")
        return RedisValueStore(
            spark, _redis_client_factory(url), schema, key_col, version_col, prefix
        )
    if location.startswith("elasticsearch+"):
        url, _, index = location.removeprefix("elasticsearch+").rpartition("/")
        return ElasticsearchStore(
            spark,
            _elasticsearch_client_factory(url),
            index,
            schema,
            key_col,
            version_col,
        )
    return FolderStore(
        KeyedTable(spark, location, schema, [key_col], version_col, file_format)
    )


def open_set_store(spark: SparkSession, location: Store | str, key_col: str) -> Store:
    """Open the string set at ``location`` as a store with the single column ``key_col``."""
    if not isinstance(location, str):
        return location
    if _is_redis_url(location):
        url, _, hash_name = location.partition("#")
        return RedisSetStore(
            spark, _redis_client_factory(url), key_col, hash_name or DEFAULT_MEMBER_HASH
        )
    return FolderStore(KeyedTable(spark, location, f"{key_col} string", [key_col]))


def _is_redis_url(location: str) -> bool:
    return location.startswith(("redis://", "rediss://"))


def _redis_client_factory(url: str) -> Callable[[], Any]:
    def connect():
        import redis

        return redis.Redis.from_url(url, decode_responses=True)

    return connect


def _elasticsearch_client_factory(url: str) -> Callable[[], Any]:
    def connect():
        import elasticsearch

        return elasticsearch.Elasticsearch(url)

    return connect


def _fetch_in_batches(
    requests_df: DataFrame, fetch: Callable[[Iterable], Iterable[str]]
) -> DataFrame:
    """Apply ``fetch`` to the single column of ``requests_df``, emitting its strings in chunks."""

    def fetch_partition(batches):
        import pandas as pd

        for batch in batches:
            for chunk in batched(fetch(batch.iloc[:, 0]), BULK_SIZE):
                yield pd.DataFrame({"text": chunk})

    return requests_df.mapInPandas(fetch_partition, "text string")
