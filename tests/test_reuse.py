"""Tests for source scan counts in streaming jobs, and for null and duplicate rows in reused data."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import StreamingQueryException

from gatepulse import schemas
from gatepulse.jobs import delivery, monitor
from gatepulse.plans.inputs import table_path
from gatepulse.plans.messages import PUBLISHED_READINGS_SQL
from gatepulse.sinks import topics
from gatepulse.sinks.tables import read_table
from gatepulse.streaming import state
from gatepulse.streaming.runner import StreamJob
from gatepulse.streaming.steps import QUARANTINE_OUT_OF_ORDER_SETTING, STEP_ROWS_SETTING
from tests.support import add_parquet_file, assert_results_equal, bag, run_sql, settings

pytestmark = pytest.mark.usefixtures("as_if_large")


def count_input_rows(job: StreamJob) -> int:
    """Return the number of source rows read by the job's first query, counting every rescan."""
    return sum(progress.numInputRows for progress in job.queries[0].recentProgress)


def get_cached_rdd_ids(spark) -> set[int]:
    return set(spark.sparkContext._jsc.getPersistentRDDs())


def start_classification(spark, work_dir, readings, updates, rules) -> StreamJob:
    return monitor.start_live_classification(
        spark,
        add_parquet_file(work_dir / "readings", schemas.READING_FIELDS, readings),
        add_parquet_file(work_dir / "updates", schemas.RULE_UPDATES, updates),
        add_parquet_file(work_dir / "rules", schemas.RULES, rules),
        str(work_dir / "output"),
    )


def test_classification_scans_once_for_order_check_and_once_per_branch(spark, tmp_path):
    readings = [(seq, "a", 30, 37, 0) for seq in range(100)]
    updates = [(50, 1, 30, 40, "new")]
    cached_before = get_cached_rdd_ids(spark)
    job = start_classification(spark, tmp_path, readings, updates, [(1, 30, 40, "old")])

    assert bag(job.wait()) == bag(
        (*row, "old" if row[0] < 50 else "new") for row in readings
    )
    assert count_input_rows(job) == 3 * len(readings + updates)
    assert get_cached_rdd_ids(spark) <= cached_before


def test_classification_preserves_null_and_duplicate_rows(spark, tmp_path):
    expected = [
        (1, None, None, 37, None, "old"),
        (2, "", 30, None, 0, None),
        (3, "a", 30, 37, 0, "new"),
        (5, "a", 30, 37, 0, None),
    ] * 2
    updates = [
        (2, None, 30, 40, "no id"),
        (3, 1, 30, 40, "new"),
        (4, 1, None, 40, "no bound"),
        (6, 1, 30, 40, "not due"),
    ] * 2
    readings = [row[:-1] for row in expected]
    job = start_classification(
        spark, tmp_path, readings, updates, [(1, 30, 40, "old")] * 2
    )
    assert bag(job.wait()) == bag(expected)


def start_delivery(spark, work_dir, readings) -> StreamJob:
    source = add_parquet_file(work_dir / "readings", schemas.READINGS, readings)
    sink_args = f"{work_dir}/broker", "gate", f"{work_dir}/index", f"{work_dir}/output"
    return delivery.start_reading_delivery(spark, source, *sink_args, partitions=1)


def test_offsets_are_computed_without_key_and_payload_columns(
    spark, tmp_path, monkeypatch
):
    original_running = state.running
    string_columns = []

    def record_string_columns(df, *args, **kwargs):
        string_columns.extend(name for name, dtype in df.dtypes if dtype == "string")
        return original_running(df, *args, **kwargs)

    monkeypatch.setattr(state, "running", record_string_columns)
    job = start_delivery(
        spark, tmp_path, [(i, "a", 30, 37, i, 0, 0) for i in range(100)]
    )
    assert bag(job.wait().select("ct", "msg_offset")) == bag((i, i) for i in range(100))
    assert string_columns == ["name"]


def test_delivery_handles_null_and_duplicate_rows(spark, tmp_path):
    null_name_rows = [
        (1, None, 30, 37, 5, 0, 7),
        (1, None, None, None, None, None, None),
    ] * 2
    named_rows = [
        (2, "", None, None, 5, None, None),
        (3, "no time", 30, 37, None, 0, 0),
        (4, "é1", 30, 36, 5, 0, 0),
        (5, "é", 30, 37, 15, 0, 0),
    ] * 2
    for readings in (null_name_rows + named_rows, [], [(6, "é", 30, 38, 15, 1, 0)]):
        index_df = start_delivery(spark, tmp_path, readings).wait()

    expected_documents = [
        ("5", "", 0, 0, 5, 0, 0),
        ("null0", None, 30, 37, 0, None, 0),
        ("é15", "é", 30, 38, 15, 0, 2),
    ]
    assert bag(index_df) == bag(expected_documents)
    sent_df = read_table(spark, f"{tmp_path}/broker/gate")
    expected_offsets = [(2, 0, 0), (3, None, 0), (5, 0, 1), (6, 0, 2)]
    assert bag(sent_df.select("seq", "partition_id", "msg_offset")) == bag(
        expected_offsets
    )
    null_key_payload = json.loads(sent_df.where("msg_key IS NULL").first().payload)
    assert null_key_payload == {
        "name": None,
        "age": 30,
        "temp": 37,
        "ct": None,
        "KAFKA_ID": None,
    }
    quarantine_df = read_table(spark, f"{tmp_path}/output/producer/quarantine")
    assert bag(quarantine_df) == bag((*row, "no_name") for row in null_name_rows)


def test_kafka_sink_receives_serialized_messages_without_offsets(
    spark, tmp_path, awkward_dir, monkeypatch
):
    sent = []
    expected = run_sql(awkward_dir, PUBLISHED_READINGS_SQL)
    monkeypatch.setattr(topics, "send", lambda messages, *_: sent.append(bag(messages)))
    source = table_path(awkward_dir, "readings")
    broker = "kafka://broker.invalid:9092"
    job = delivery.start_reading_publisher(spark, source, broker, "gate", str(tmp_path))
    assert_results_equal(job.wait(), expected)
    assert sent == [bag(expected)]


def start_publisher(spark, work_dir, readings) -> StreamJob:
    source = add_parquet_file(work_dir / "readings", schemas.READINGS, readings)
    sink_args = f"{work_dir}/broker", "gate", f"{work_dir}/output"
    return delivery.start_reading_publisher(spark, source, *sink_args)


def test_order_check_and_quarantine_share_one_scan(spark, tmp_path):
    readings = [
        (seq, "a" if seq % 10 else None, 30, 37, seq, 0, 0) for seq in range(100)
    ]
    job = start_publisher(spark, tmp_path, readings)
    assert job.wait().count() == 90
    assert read_table(spark, f"{tmp_path}/output/quarantine").count() == 10
    assert count_input_rows(job) == 2 * len(readings)


def test_null_name_readings_are_order_checked_and_late_rows_go_only_to_out_of_order_table(
    spark, tmp_path
):
    first, late, last = ((seq, None, 30, 37, 0, 0, 0) for seq in (5, 4, 6))
    start_publisher(spark, tmp_path, [first]).wait()
    with pytest.raises(StreamingQueryException, match="OutOfOrderInput"):
        start_publisher(spark, tmp_path, [late, last]).wait()
    with settings(spark, {QUARANTINE_OUT_OF_ORDER_SETTING: "true"}):
        assert start_publisher(spark, tmp_path, []).wait().count() == 0

    quarantine_df = read_table(spark, f"{tmp_path}/output/quarantine")
    assert bag(quarantine_df.drop("reason")) == bag([first, last])
    assert bag(read_table(spark, f"{tmp_path}/output/out_of_order")) == bag([late])
