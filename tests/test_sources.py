"""Tests for feed and database sources, using mock Kafka records and embedded Derby for JDBC."""

from __future__ import annotations

import gzip
from dataclasses import dataclass

import pytest

from gatepulse import schemas
from gatepulse.jobs import (
    dashboards,
    delivery,
    departments,
    devices,
    registry,
    salaries,
    words,
)
from gatepulse.plans import departments as department_plans
from gatepulse.plans import devices as device_plans
from gatepulse.plans.inputs import table_path
from gatepulse.sinks.tables import read_table
from gatepulse.sources.feeds import (
    SocketFeed,
    TableFeed,
    TextFeed,
    TopicFeed,
    open_feed,
)
from tests import awkward
from tests.support import add_parquet_file, assert_results_equal, bag, run_sql, settings

KAFKA_RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


@dataclass(frozen=True)
class FileBackedTopics(TopicFeed):
    """Fake topic feed that reads Kafka records from the directory passed as ``servers``."""

    def load(self, spark, streaming):
        return self.from_records(
            TableFeed(self.servers, KAFKA_RECORD_SCHEMA).load(spark, streaming)
        )


def write_text(path, rows):
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{row[-1]}\n" for row in rows))
    return f"text:{path}"


def test_open_feed_selects_feed_type_from_uri():
    assert (
        open_feed("s3a://lake/r?.parquet", schemas.READINGS).path
        == "s3a://lake/r?.parquet"
    )
    assert open_feed("text:hdfs:///in?maxFilesPerTrigger=2", schemas.LINES) == TextFeed(
        "hdfs:///in", {"maxFilesPerTrigger": "2"}
    )
    socket_feed = open_feed("socket://gate.example:9999", schemas.LINES)
    assert socket_feed == SocketFeed("gate.example", 9999)
    topic_feed = open_feed(
        "kafka://a:9092,b:9092/t1,t2?startingOffsets=latest", schemas.MESSAGES
    )
    assert topic_feed.consumer_options() == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "t1,t2",
        "startingOffsets": "latest",
    }
    with pytest.raises(ValueError, match="can't deliver"):
        open_feed("text:/in", schemas.READINGS)


def test_socket_feed_streams_lines_and_rejects_batch_reads(spark):
    feed = SocketFeed("gate.example", 9999)
    assert feed.stream(spark).dtypes == [("line", "string")]
    with pytest.raises(ValueError, match="only be read as a stream"):
        feed.read(spark)


@pytest.mark.usefixtures("as_if_large")
def test_text_feed_preserves_line_order_across_files_and_splits(spark, tmp_path):
    lines = ["" if n % 7 == 0 else f"line {n * 31 % 1000}" for n in range(3000)]
    write_text(tmp_path / "a.txt", zip(lines[:100]))
    write_text(tmp_path / "b.txt", zip(lines[100:2900]))
    (tmp_path / "c.txt.gz").write_bytes(
        gzip.compress("\r\n".join(lines[2900:]).encode())
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        rows = TextFeed(str(tmp_path)).read(spark).orderBy("seq").collect()
    assert [(row.seq, row.line) for row in rows] == list(enumerate(lines, start=1))


def test_episode_report_from_text_files(spark, tmp_path, awkward_dir):
    meters = write_text(tmp_path / "meters.txt", awkward.TABLES["device_lines"])
    owners = write_text(tmp_path / "owners.txt", awkward.TABLES["owner_lines"])
    report_df = devices.report_episodes(spark, meters, owners, str(tmp_path / "output"))
    expected = run_sql(awkward_dir, device_plans.EPISODE_REPORT_SQL)
    assert_results_equal(
        report_df.drop("start_seq"), expected.drop_columns("start_seq")
    )


def test_device_states_from_text_file(spark, tmp_path, awkward_dir):
    meters = write_text(tmp_path / "meters.txt", awkward.TABLES["device_lines"])
    states_df = devices.report_device_states(spark, meters, str(tmp_path / "output"))
    expected = run_sql(awkward_dir, device_plans.DEVICE_STATES_SQL)
    assert_results_equal(states_df.drop("seq"), expected.drop_columns("seq"))


def test_lookup_from_text_file(spark, tmp_path, awkward_dir):
    lookup = write_text(tmp_path / "remarks.txt", awkward.TABLES["remark_lines"])
    employees = table_path(awkward_dir, "employees")
    result = departments.enrich_from_file(
        spark, employees, lookup, str(tmp_path / "output")
    )
    assert_results_equal(
        result, run_sql(awkward_dir, department_plans.FILE_REMARKS_SQL)
    )


@pytest.mark.usefixtures("as_if_large")
def test_episodes_span_streamed_text_files(spark, tmp_path, awkward_dir):
    lines = awkward.TABLES["device_lines"]
    source = f"text:{tmp_path}/meters"
    for filename, batch in (("z.txt", lines[:150]), ("a.txt", lines[150:])):
        write_text(tmp_path / "meters" / filename, batch)
        result = devices.start_episode_alerts(
            spark, source, str(tmp_path / "output")
        ).wait()
    expected = run_sql(awkward_dir, device_plans.CLOSED_EPISODES_SQL)
    assert_results_equal(result.drop("start_seq"), expected.drop_columns("start_seq"))


def test_word_count_from_single_text_file(spark, tmp_path):
    source = write_text(tmp_path / "poem.txt", [("tick tock,tick",), ("tick",)])
    counts_df = words.start_word_count(spark, source, str(tmp_path / "output")).wait()
    assert bag(counts_df) == bag([("tick", 3), ("tock", 1)])


def test_topic_messages_are_ordered_by_batch_timestamp_partition_and_offset(
    spark, tmp_path
):
    def make_record(name, partition, offset, timestamp):
        payload = f'{{"name":"{name}","temp":{offset}}}'
        return None, payload.encode(), "gate", partition, offset, timestamp

    feed = FileBackedTopics(str(tmp_path / "topics"), "gate")
    output = str(tmp_path / "output")
    batches = [
        [
            make_record("b", 1, 30, 5),
            make_record("a", 0, 21, 5),
            make_record("a", 0, 20, 5),
            make_record("a", 2, 10, 4),
        ],
        [make_record("c", 0, 22, 1), (None, None, "gate", 1, 31, 9)],
    ]
    for batch in batches:
        add_parquet_file(tmp_path / "topics", KAFKA_RECORD_SCHEMA, batch)
        job = dashboards.start_dashboard(
            spark, feed, f"{output}/all", f"{output}/abnormal", output
        )
        documents_df = job.wait().select("pv", "uv", "max_temp")
    assert bag(documents_df) == bag(
        [(1, 1, 10), (2, 1, 20), (3, 1, 21), (4, 2, 30), (5, 3, 30)]
    )


def test_sequence_numbers_continue_from_previous_batch(spark, tmp_path):
    for filename, lines in (("z.txt", "ab"), ("a.txt", "cad")):
        write_text(tmp_path / "texts" / filename, lines)
        job = words.start_running_counts(
            spark, f"text:{tmp_path}/texts", str(tmp_path / "output")
        )
        counts_df = job.wait().drop("token_pos")
    assert bag(counts_df) == bag(
        zip(range(1, 6), "abcad", [1, 1, 1, 2, 1], strict=True)
    )


def consume_batches(spark, start_job, work_dir, store, *batches):
    """Run a separate job in ``work_dir`` over the batches and return the stored offset.

    Each batch holds (partition, offset, timestamp) tuples that all update the same reading.
    """
    for batch in batches:
        records = [
            (None, b'{"name":"a","temp":%d}' % metadata[1], "gate", *metadata)
            for metadata in batch
        ]
        feed = FileBackedTopics(
            add_parquet_file(work_dir / "topics", KAFKA_RECORD_SCHEMA, records), "gate"
        )
        result = start_job(spark, feed, str(store), str(work_dir / "output")).wait()
    return result.first()["msg_offset"]


def test_offset_store_keeps_max_partition_offset_regardless_of_timestamp_or_job(
    spark, tmp_path
):
    def run_offset_store(job_name, *records):
        start_job = delivery.start_offset_store
        return consume_batches(
            spark, start_job, tmp_path / job_name, tmp_path / "store", records
        )

    assert run_offset_store("first", (0, 10, 9_000), (0, 11, 5_000)) == 11
    assert run_offset_store("second", (0, 500, 0)) == 500
    assert run_offset_store("replay", (0, 10, 9_000)) == 500


def test_later_message_overwrites_document_across_batches_and_jobs(spark, tmp_path):
    def run_reading_index(job_name, *batches):
        start_job = delivery.start_reading_index
        return consume_batches(
            spark, start_job, tmp_path / job_name, tmp_path / "index", *batches
        )

    assert (
        run_reading_index("first", [(0, 10, 9_000), (0, 11, 5_000)], [(0, 12, 1_000)])
        == 12
    )
    assert run_reading_index("second", [(1, 3, 10_000)]) == 3
    assert run_reading_index("replay", [(0, 10, 9_000)]) == 3


def test_salary_lines_from_topic(spark, tmp_path):
    seconds = [1, 12, 3, 16, 4, 5]
    lines = [f"X,n,197001010000{second:02},{second}".encode() for second in seconds]
    records = [(None, line, "pay", 0, offset, 0) for offset, line in enumerate(lines)]
    add_parquet_file(tmp_path / "topics", KAFKA_RECORD_SCHEMA, records)
    feed = FileBackedTopics(str(tmp_path / "topics"), "pay", as_lines=True)
    windows_df = salaries.start_corrected_salary_windows(
        spark, feed, str(tmp_path / "output")
    ).wait()
    assert bag(windows_df) == bag(
        [("X", 0, 10_000, 3, 2, 1), ("X", 10_000, 20_000, 16, 2, 0)]
    )


REGISTRY_ROWS = [
    *awkward.TABLES["registry"],
    (-(2**63), "low"),
    (2**63 - 1, "high"),
    (None, "no id"),
]
