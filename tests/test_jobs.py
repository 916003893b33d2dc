"""Tests for job side outputs, job parameters, streaming runs and the CLI."""

from __future__ import annotations

import csv
import json
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext

from gatepulse import cli, files, schemas
from gatepulse.jobs import (
    dashboards,
    delivery,
    departments,
    devices,
    exports,
    hourly_maxima,
    ingest,
    monitor,
    salaries,
    words,
)
from gatepulse.plans import messages, readings
from gatepulse.plans import salaries as salary_plans
from gatepulse.plans.inputs import table_path
from gatepulse.sinks import console, topics
from gatepulse.sinks.tables import read_table
from gatepulse.streaming.steps import STEP_ROWS_SETTING
from tests import awkward
from tests.support import (
    add_parquet_file,
    assert_results_equal,
    bag,
    create_df,
    run_sql,
)


def make_message(seq, **fields):
    return seq, "gate", 0, seq, None, json.dumps(fields), 0


def read_lines(folder, pattern):
    texts = (path.read_bytes().decode() for path in Path(folder).rglob(pattern))
    return [line for text in texts for line in text.split("\n")[:-1]]


@pytest.mark.parametrize(
    ("spread", "shares"),
    [("even", [0.25] * 4), ("random", [0.25] * 4), ("single", [1])],
)
def test_readings_are_redistributed_without_data_loss(spark, tmp_path, spread, shares):
    rows = [(seq * 4, "a", 30, 36, 0) for seq in range(4000)]
    source = create_df(spark, schemas.READING_FIELDS, rows)
    result = bag(
        exports.redistribute_readings(spark, source, str(tmp_path), spread=spread)
    )
    assert bag(row[:5] for row in result.elements()) == bag(rows)
    counts = Counter(row[5] for row in result)
    assert [counts[n] / len(rows) for n in range(len(shares))] == pytest.approx(
        shares, abs=0.02
    )
    assert len(list(tmp_path.glob("readings/run=0/writer_id=*"))) == len(shares)


def test_running_counts_are_written_as_headerless_csv(spark, tmp_path):
    source = create_df(spark, schemas.LINES, [(1, 'tick "tock", tick')])
    words.export_running_counts(spark, source, str(tmp_path), writers=3)
    written = csv.reader(read_lines(tmp_path, "*.csv"))
    assert sorted(written) == [["", "1"], ['"tock"', "1"], ["tick", "1"], ["tick", "2"]]


def test_exported_lines_match_returned_json(spark, tmp_path, awkward_dir):
    source = table_path(awkward_dir, "readings")
    result = exports.export_readings(
        spark, source, str(tmp_path), older_than=59
    ).collect()
    assert sorted(read_lines(tmp_path, "*.txt")) == sorted(
        row.json_text for row in result
    )
    assert len(result) == sum(row[2] > 59 for row in awkward.TABLES["readings"])


def test_wide_routes_are_written_as_json_and_as_typed_rows(
    spark, tmp_path, awkward_dir
):
    exports.split_wide_readings(
        spark, table_path(awkward_dir, "readings"), str(tmp_path)
    )
    records = [json.loads(line) for line in read_lines(tmp_path / "main", "*.txt")]
    main = [
        (rec | {"seq": int(rec["seq"]), "ct": int(rec["ct"])}).values()
        for rec in records
    ]
    side = bag(read_table(spark, str(tmp_path / "abnormal")))
    written = [("main", *row) for row in main] + [
        ("specificTemp", *row) for row in side.elements()
    ]
    assert bag(written) == bag(run_sql(awkward_dir, readings.WIDE_ROUTES_SQL))


def test_task_retry_does_not_double_count_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("Made-up failure after all rows have passed.")

    rows = awkward.TABLES["employees"]
    flaky_df = create_df(spark, schemas.EMPLOYEES, rows).mapInArrow(
        fail_first_attempt, schemas.EMPLOYEES
    )
    report = departments.export_employees(spark, flaky_df, str(tmp_path))
    assert bag(report) == bag([("ACC_PV", len(rows), len(rows))])
    written = (json.loads(line).values() for line in read_lines(tmp_path, "*.txt"))
    assert bag(written) == bag(row[1:] for row in rows)


@pytest.mark.parametrize(
    ("job", "good", "bad", "reason"),
    [
        (
            salaries.load_salary_lines,
            "X,n,20240229000000,5",
            "X,n,20230229000000,5",
            "bad_time",
        ),
        (devices.load_device_lines, "d,1,", " d,1,high ", "bad_value"),
        (devices.load_owner_lines, "u,d", "u, ", "no_device"),
    ],
)
def test_invalid_lines_are_quarantined_with_raw_text(
    spark, tmp_path, job, good, bad, reason
):
    job(spark, create_df(spark, schemas.LINES, [(1, good), (2, bad)]), str(tmp_path))
    quarantine = read_table(spark, str(tmp_path / "quarantine"))
    assert bag(quarantine.select("line", "reason")) == bag([(bad, reason)])


def test_publish_writes_partitions_and_quarantines_null_names(
    spark, tmp_path, awkward_dir
):
    source = table_path(awkward_dir, "readings")
    broker = str(tmp_path / "broker")
    sent = delivery.publish_readings(
        spark, source, broker, "gate", str(tmp_path), partitions=3
    )
    partition_dirs = {
        path.name for path in tmp_path.glob("broker/gate/run=0/partition_id=*")
    }
    assert partition_dirs == {f"partition_id={n}" for n in range(3)}
    assert topics.to_producer_records(sent).columns == ["key", "value", "partition"]
    quarantine = read_table(spark, str(tmp_path / "quarantine"))
    assert quarantine.count() == sum(
        row[1] is None for row in awkward.TABLES["readings"]
    )


def test_corrections_are_published_once_after_the_original(
    spark, tmp_path, monkeypatch
):
    sent_temps = []

    def fake_send(messages, _broker, _topic):
        records = topics.to_producer_records(messages).collect()
        sent_temps.extend(json.loads(record.value)["temp"] for record in records)

    monkeypatch.setattr(topics, "send", fake_send)
    # Each (seq, temp, publish batch) tuple is a version of the same measurement.
    for batch in ([(3, 38, 1), (1, 36, 0), (2, 37, 0)], [(4, 39, 0)], []):
        rows = [(seq, "a", 30, temp, 0, batch_id, 0) for seq, temp, batch_id in batch]
        source = add_parquet_file(tmp_path / "source", schemas.READINGS, rows)
        sink_args = "kafka://broker.example:9092", "gate", str(tmp_path / "output")
        result = delivery.start_reading_publisher(spark, source, *sink_args).wait()
    assert sent_temps == [37, 38, 39]
    assert bag(result.select("batch_id", "seq")) == bag([(0, 4), (1, 3)])


@pytest.mark.parametrize(
    "job", [delivery.publish_readings, delivery.start_reading_publisher]
)
@pytest.mark.parametrize("topic", ["", " ", "..", "a/b", None])
def test_invalid_topic_name_is_rejected_before_any_write(
    spark, tmp_path, awkward_dir, topic, job
):
    source = table_path(awkward_dir, "readings")
    with pytest.raises(ValueError, match="topic name"):
        job(spark, source, str(tmp_path), topic, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_merge_is_atomic_and_idempotent(spark, tmp_path, awkward_dir, monkeypatch):
    original_commit = files.commit

    def failing_commit(session, staged, target):
        if "/documents/" in target:
            raise OSError("Simulated crash.")
        original_commit(session, staged, target)

    history = table_path(awkward_dir, "readings")
    topic = table_path(awkward_dir, "temp_messages")
    loaded = bag(delivery.load_reading_table(spark, history, str(tmp_path)))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="Simulated"):
        patch.setattr(files, "commit", failing_commit)
        delivery.merge_messages(spark, topic, str(tmp_path))
    assert bag(delivery.load_reading_table(spark, history, str(tmp_path))) == loaded

    for _ in range(2):
        merged = delivery.merge_messages(spark, topic, str(tmp_path))
        assert_results_equal(merged, run_sql(awkward_dir, messages.MERGED_READINGS_SQL))


def test_dashboard_applies_custom_temperature_limit(spark, tmp_path):
    rows = [
        make_message(1, name="a", age=30, temp=36),
        make_message(2, name="b", age=70, temp=35),
    ]
    source = add_parquet_file(tmp_path / "source", schemas.MESSAGES, rows)
    output_paths = [str(tmp_path / name) for name in ("visits", "abnormal", "job")]
    documents = dashboards.start_dashboard(
        spark, source, *output_paths, temp_limit=35
    ).wait()
    assert bag(documents) == bag(
        [
            ("allcount", "011", 1, "01", 1, 1, 36),
            ("allcount", "022", 2, "02", 2, 2, 36),
            ("specificcount", "19700101001", 1, "1970010100", 1, None, 36),
        ]
    )


def test_salary_windows_keep_one_row_per_window_and_evict_closed_windows_from_state(
    spark, tmp_path, awkward_dir
):
    lines = awkward.TABLES["salary_lines"]
    output = str(tmp_path / "output")
    for batch in (lines[:100], lines[100:200], lines[200:]):
        source = add_parquet_file(tmp_path / "source", schemas.LINES, batch)
        result = salaries.start_salary_windows(spark, source, output).wait()
        assert bag(read_table(spark, f"{output}/windows")) == bag(result)
    assert_results_equal(result, run_sql(awkward_dir, salary_plans.SALARY_WINDOWS_SQL))
    open_windows = spark.read.parquet(f"{output}/_checkpoint/state/open_windows")
    assert open_windows.select("batch", "window_start").distinct().count() == 3


def test_alerts_are_rewritten_only_when_changed(spark, tmp_path):
    minute_us = 60 * 10**6
    output = str(tmp_path / "output")
    batches = [
        {n: n * minute_us for n in range(1, 8)},
        {8: -28 * 60 * minute_us},
        {9: 390 * 10**6},
    ]
    for arrival_times in batches:
        rows = [(seq, "a", 30, 38, 0, 0, time) for seq, time in arrival_times.items()]
        source = add_parquet_file(tmp_path / "source", schemas.READINGS, rows)
        monitor.start_fever_alerts(spark, source, output).wait()
    written = spark.read.parquet(f"{output}/alerts/level-0").select("batch", "last_seq")
    assert bag(written) == bag([(0, 5), (0, 6), (0, 7), (2, 9), (2, 7)])
    assert bag(read_table(spark, f"{output}/alerts")) == bag(
        [("a", 5, 1, 5), ("a", 6, 1, 6), ("a", 9, 1, 7), ("a", 7, 1, 8)]
    )


@pytest.mark.parametrize("step_rows", [3, 100])
def test_lists_are_paginated_by_row_count_regardless_of_step_size(
    concurrently, spark, tmp_path_factory, step_rows
):
    def check(step_rows):
        base_dir = tmp_path_factory.mktemp("lists")
        session = spark.newSession()
        session.conf.set(STEP_ROWS_SETTING, step_rows)
        temps = {
            1: 50,
            2: 50,
            99_999: 40,
            100_000: 40,
            100_001: 50,
            10**9: 50,
            10**10: 50,
        }
        rows = [make_message(seq, temp=temp) for seq, temp in temps.items()]
        source = add_parquet_file(base_dir / "source", schemas.MESSAGES, rows)
        rules = add_parquet_file(
            base_dir / "rules", schemas.RULES, [(1, 40, 41, "high")]
        )
        monitor.start_monitor(
            session, source, rules, f"{base_dir}/output", page_size=3
        ).wait()
        pages = read_table(spark, f"{base_dir}/output/unusual_lists")
        assert bag(
            pages.select("classify", "page", "person_count", "persons.seq")
        ) == bag(
            [
                ("high", 0, 2, [99_999, 100_000]),
                (None, 0, 3, [1, 2, 100_001]),
                (None, 1, 2, [10**9, 10**10]),
            ]
        )

    concurrently(check)


def test_rows_are_printed_with_label_prefix():
    # The session's worker processes print the rows, so capturing them requires a new session.
    script = """if True:
        from gatepulse.session import build_session
        from gatepulse.sinks.console import print_rows
        print_rows(build_session(master="local[1]").range(3).selectExpr("int(id) AS n"), "gate")
    """
    root = Path(cli.__file__).parents[1]
    proc = subprocess.run(
        [sys.executable, "-c", script], cwd=root, capture_output=True, check=True
    )
    lines = (proc.stdout + proc.stderr).decode().splitlines()
    assert [line for line in lines if "gate>" in line] == [
        f'gate> {{"n":{n}}}' for n in range(3)
    ]


def test_multi_input_jobs_quarantine_invalid_rows_from_each_input(spark, tmp_path):
    def create_lines_df(*texts):
        return create_df(spark, schemas.LINES, enumerate(texts))

    def read_quarantine(subdir, text_col="line"):
        return bag(read_table(spark, str(tmp_path / subdir)).select(text_col, "reason"))

    visits = create_df(spark, schemas.EMPLOYEES, [])
    readings = create_df(spark, schemas.READING_FIELDS, [])
    meters = create_lines_df("d,1,230", "d,x,230")
    topic = create_df(
        spark, schemas.MESSAGES, [make_message(1, age=3), make_message(2, age="old")]
    )
    departments.enrich_from_file(
        spark, visits, create_lines_df("a b", "lonely"), str(tmp_path / "lookup")
    )
    devices.report_device_states(spark, meters, str(tmp_path / "states"))
    devices.report_episodes(
        spark, meters, create_lines_df("u,d", "u"), str(tmp_path / "episodes")
    )
    ingest.combine_readings(spark, readings, topic, str(tmp_path / "union"))
    delivery.merge_messages(spark, topic, str(tmp_path / "merge"))

    assert read_quarantine("lookup/quarantine") == bag([("lonely", "too_few_tokens")])
    assert read_quarantine("episodes/quarantine/owners") == bag([("u", "no_device")])
    for subdir in ("states/quarantine", "episodes/quarantine/meters"):
        assert read_quarantine(subdir) == bag([("d,x,230", "bad_dt")])
    for subdir in ("union/quarantine", "merge/quarantine"):
        assert read_quarantine(subdir, "payload") == bag(
            [('{"age": "old"}', "bad_age")]
        )


def test_live_tail_skips_initial_backlog_but_catches_up_after_restart(spark, tmp_path):
    def append_messages(*rows):
        return add_parquet_file(tmp_path / "topic", schemas.MESSAGES, rows)

    source = append_messages(make_message(1, name="old"))
    output = str(tmp_path / "output")
    tail = ingest.start_live_tail(spark, source, output, label="gate", every=0.1)
    try:
        append_messages(make_message(2, name="new"), make_message(3, name=5))
        tail.queries[0].processAllAvailable()
    finally:
        tail.stop()
    append_messages(make_message(4, name="meanwhile"))
    log = ingest.start_live_tail(spark, source, output, label="gate", every=None).wait()

    assert bag(log.select("label", "name")) == bag(
        [("gate", "new"), ("gate", "meanwhile")]
    )
    lines = console.format_labelled_lines(
        log.where("seq = 2").select("name", "ct"), "gate"
    )
    assert bag(lines) == bag([('gate> {"name":"new","ct":"0"}',)])


def test_open_windows_are_published_on_every_tick_without_new_input(spark, tmp_path):
    hour_ms = 3_600_000
    rows = [
        make_message(1, age=30, temp=41, ct=5),
        make_message(2, age=30, temp=38, ct=hour_ms),
    ]
    source = add_parquet_file(tmp_path / "source", schemas.MESSAGES, rows)
    job = hourly_maxima.start_hourly_maxima(
        spark,
        source,
        str(tmp_path / "output"),
        interval_ms=1000,
        offset_ms=250,
        every=0.1,
    )
    try:
        job.await_ticks(2)
    finally:
        job.stop()

    early_rows = job.early_results.read().collect()
    assert {(row.age, row.window_start, row.max_temp) for row in early_rows} == {
        (30, hour_ms, 38)
    }
    assert len(early_rows) == len({row.tick_ms for row in early_rows}) >= 2
    assert {row.tick_ms % 1000 for row in early_rows} == {250}
    assert bag(job.result().select("window_start", "max_temp")) == bag(
        [(0, 41), (hour_ms, 38)]
    )


def test_cli_runs_job_with_options(spark, tmp_path):
    (tmp_path / "pay.txt").write_text("X,a,19700101000000,1\nX,b,19700101000050,2\n")
    options = [
        "--source",
        f"text:{tmp_path}/pay.txt",
        "--output",
        str(tmp_path / "output"),
    ]
    cli.main(["salary-sessions", *options, "--gap-ms", "60000", "--catch-up"], spark)
    sessions = read_table(spark, str(tmp_path / "output/sessions"))
    assert bag(sessions.select("session_end", "salary_sum")) == bag([(110_000, 3)])
