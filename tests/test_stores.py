"""Tests for the Redis and Elasticsearch stores, using file-backed fake clients."""

from __future__ import annotations

import json
import sys
from fnmatch import fnmatchcase
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from gatepulse import schemas
from gatepulse.jobs import delivery
from gatepulse.plans import dashboards, messages
from gatepulse.plans.inputs import table_path
from gatepulse.sinks.stores import (
    RedisSetStore,
    RedisValueStore,
    ElasticsearchStore,
    open_set_store,
    open_store,
)
from gatepulse.sinks.tables import KeyedTable
from tests import awkward
from tests.support import (
    add_parquet_file,
    assert_results_equal,
    bag,
    create_df,
    run_sql,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FileBackedClient:
    def __init__(self, folder: Path):
        self.folder = folder
        folder.mkdir(exist_ok=True)

    def __enter__(self):
        return self

    def __exit__(self, *_):
        return False

    def get(self, key):
        path = self.folder / f"k{key.encode().hex()}"
        return path.read_text() if path.exists() else None

    def put(self, key, value):
        (self.folder / f"k{key.encode().hex()}").write_text(value)

    def keys(self):
        return sorted(
            bytes.fromhex(path.name[1:]).decode() for path in self.folder.iterdir()
        )


class FakeRedis(FileBackedClient):
    """Fake Redis client whose scans return duplicates, as real SCAN and HSCAN cursors can."""

    def mget(self, keys):
        return [self.get(key) for key in keys]

    def mset(self, mapping):
        for key, value in mapping.items():
            self.put(key, value)

    def scan_iter(self, match, count, _type):
        return [key for key in self.keys() * 2 if fnmatchcase(key, match)]

    def hset(self, name, mapping):
        self.mset(mapping)

    def hscan_iter(self, name, count):
        return [(key, self.get(key)) for key in self.keys() * 2]

    def hlen(self, name):
        return len(self.keys())


class FakeSearchClient(FileBackedClient):
    indices = SimpleNamespace(refresh=lambda index: None)

    def bulk(self, index, operations):
        pairs = zip(operations[::2], operations[1::2], strict=True)
        return {
            "items": [
                {"index": self._index(action["index"], body)} for action, body in pairs
            ]
        }

    def _index(self, metadata, body):
        if len(metadata["_id"].encode()) > 512:
            return {"status": 400, "error": "id is too long"}
        existing = self.get(metadata["_id"])
        if existing and json.loads(existing)["version"] > metadata["version"]:
            return {"status": 409, "error": "version conflict"}
        document = {"version": metadata["version"], "_source": json.loads(body)}
        self.put(metadata["_id"], json.dumps(document))
        return {"status": 200}

    def search(self, index, slice, scroll, size):
        return self.scroll(self.keys()[slice["id"] :: slice["max"]], scroll)

    def scroll(self, scroll_id, scroll):
        hits = [json.loads(self.get(key)) for key in scroll_id[:5]]
        return {"hits": {"hits": hits}, "_scroll_id": scroll_id[5:]}

    def clear_scroll(self, scroll_id):
        assert not scroll_id


def write_out_of_order_messages(folder):
    """Write the messages as two out-of-order micro-batches and return the source URI."""
    rows = awkward.TABLES["temp_messages"]
    for batch_rows in (rows[150:], rows[:150]):
        add_parquet_file(folder, schemas.MESSAGES, batch_rows)
    return f"parquet:{folder}?maxFilesPerTrigger=1"


def test_redis_value_store_keeps_latest_offsets(spark, tmp_path):
    client = FakeRedis(tmp_path / "redis")
    client.put("unrelated", "text")
    store = RedisValueStore(
        spark,
        lambda: client,
        delivery.OFFSET_ENTRY_SCHEMA,
        "store_key",
        "seq",
        "offset:",
    )
    source = write_out_of_order_messages(tmp_path / "source")
    job = delivery.start_offset_store(
        spark, source, store, str(tmp_path / "job"), separator="/"
    )

    latest = {f"{row[1]}/{row[2]}": row[1:4] for row in awkward.TABLES["temp_messages"]}
    assert bag(job.wait().drop("stored_at")) == bag(
        (key, *entry) for key, entry in latest.items()
    )
    assert json.loads(client.get("offset:t1/11"))["msg_offset"] == str(
        latest["t1/11"][2]
    )


def test_redis_set_store_keeps_distinct_visitors(spark, tmp_path, awkward_dir):
    store = RedisSetStore(spark, lambda: FakeRedis(tmp_path / "redis"), "name")
    source = table_path(awkward_dir, "readings")
    result = delivery.start_visitor_set(
        spark, source, store, str(tmp_path / "job")
    ).wait()
    expected = run_sql(awkward_dir, dashboards.VISITOR_SET_SQL)
    assert_results_equal(result, expected)
    assert store.size() == expected.num_rows


def test_elasticsearch_store_indexes_readings(spark, tmp_path, awkward_dir):
    schema = delivery.INDEXED_READING_SCHEMA
    client = FakeSearchClient(tmp_path / "index")
    store = ElasticsearchStore(
        spark, lambda: client, "readings", schema, "doc_id", "seq"
    )
    source = write_out_of_order_messages(tmp_path / "source")
    result = delivery.start_reading_index(
        spark, source, store, str(tmp_path / "job")
    ).wait()
    assert_results_equal(result, run_sql(awkward_dir, messages.INDEXED_READINGS_SQL))


def test_file_store_is_reusable_across_jobs(spark, tmp_path, awkward_dir):
    rows = awkward.TABLES["temp_messages"]
    index_path = str(tmp_path / "index")
    for job_name, job_rows in (("first", rows[100:]), ("second", rows[:200])):
        source = add_parquet_file(
            tmp_path / job_name / "source", schemas.MESSAGES, job_rows
        )
        job = delivery.start_reading_index(
            spark, source, index_path, str(tmp_path / job_name / "job")
        )
        result = job.wait()
    assert_results_equal(result, run_sql(awkward_dir, messages.INDEXED_READINGS_SQL))


def test_rejected_document_fails_batch(spark, tmp_path):
    schema = "doc_id string, seq bigint"
    client = FakeSearchClient(tmp_path / "index")
    store = ElasticsearchStore(
        spark, lambda: client, "readings", schema, "doc_id", "seq"
    )
    with pytest.raises(Exception, match="refused a document"):
        store.upsert(create_df(spark, schema, [("x" * 513, 1)]), 0)


def test_store_backend_is_selected_by_uri(spark, tmp_path):
    def open_test_store(uri):
        return open_store(spark, uri, "key string, seq bigint", "key", "seq")

    assert isinstance(open_test_store(str(tmp_path)).table, KeyedTable)
    assert open_test_store("redis://cache.example:6379/1#offset:").prefix == "offset:"
    assert (
        open_test_store("elasticsearch+https://search.example:9200/readings").index
        == "readings"
    )
    assert (
        open_set_store(spark, "redis://cache.example/0#visitors", "name").hash_name
        == "visitors"
    )
