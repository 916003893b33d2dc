"""Restart and crash-recovery tests for streaming jobs that receive their input in batches.

Each job's final result must match the reference SQL run over the full input.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass
from itertools import batched, groupby, pairwise

import pytest
from pyspark.errors import StreamingQueryException

from gatepulse import files
from gatepulse.jobs import (
    dashboards,
    delivery,
    departments,
    devices,
    exports,
    hourly_maxima,
    ingest,
    monitor,
    people,
    salaries,
    words,
)
from gatepulse.jobs.common import create_typed_intake
from gatepulse.plans import dashboards as dashboard_plans
from gatepulse.plans import departments as department_plans
from gatepulse.plans import devices as device_plans
from gatepulse.plans import messages as message_plans
from gatepulse.plans import monitor as monitor_plans
from gatepulse.plans import patterns as pattern_plans
from gatepulse.plans import readings as reading_plans
from gatepulse.plans import salaries as salary_plans
from gatepulse.plans import words as word_plans
from gatepulse.plans.inputs import TABLE_SCHEMAS, table_path
from gatepulse.sinks.tables import COMPACTION_INTERVAL, read_table
from gatepulse.streaming.runner import StreamJob
from gatepulse.streaming.steps import QUARANTINE_OUT_OF_ORDER_SETTING, STEP_ROWS_SETTING
from tests import awkward
from tests.support import add_parquet_file, assert_results_equal, bag, run_sql, settings


@dataclass(frozen=True)
class RestartCase:
    table: str
    # Starts the job. Takes the session, source, output path and lookup table directory.
    start: Callable[..., StreamJob]
    sql: str


def _make_starter(job):
    return lambda spark, source, output, _tables: job(spark, source, output)


def _make_starter_with_table(job, table_name):
    return lambda spark, source, output, tables: job(
        spark, source, table_path(tables, table_name), output
    )


def _make_starter_with_store(job):
    return lambda spark, source, output, _tables: job(
        spark, source, f"{output}/store", output
    )


def _make_dashboard_starter(per_label):
    return lambda spark, source, output, _tables: dashboards.start_dashboard(
        spark,
        source,
        f"{output}/visits",
        f"{output}/abnormal",
        output,
        per_label=per_label,
    )


def _start_ingest(spark, source, output, _tables):
    return ingest.start_reading_ingest(
        spark, source, output, f"{output}-progress", every=None
    )


def _start_publisher(spark, source, output, _tables):
    return delivery.start_reading_publisher(
        spark, source, f"{output}-broker", "gate", output
    )


CASES = {
    "decoding": RestartCase(
        "temp_messages",
        _make_starter(ingest.start_message_decoding),
        message_plans.DECODED_MESSAGES_SQL,
    ),
    "ingest": RestartCase(
        "temp_messages",
        _start_ingest,
        f"SELECT seq, name, age, temp, ct FROM ({message_plans.DECODED_MESSAGES_SQL})",
    ),
    "reading_index": RestartCase(
        "temp_messages",
        _make_starter_with_store(delivery.start_reading_index),
        message_plans.INDEXED_READINGS_SQL,
    ),
    "site_dashboard": RestartCase(
        "temp_messages",
        _make_dashboard_starter(False),
        dashboard_plans.SITE_DASHBOARD_SQL,
    ),
    "band_dashboard": RestartCase(
        "temp_messages",
        _make_dashboard_starter(True),
        dashboard_plans.BAND_DASHBOARD_SQL,
    ),
    "sliding_stats": RestartCase(
        "temp_messages",
        _make_starter_with_table(monitor.start_sliding_stats, "temp_rules"),
        monitor_plans.STREAMED_SLIDING_STATS_SQL,
    ),
    "monitor": RestartCase(
        "temp_messages",
        _make_starter_with_table(monitor.start_monitor, "temp_rules"),
        monitor_plans.MONITOR_OUTPUTS_SQL,
    ),
    "hourly_maxima": RestartCase(
        "temp_messages",
        _make_starter(hourly_maxima.start_hourly_maxima),
        monitor_plans.AGE_MAXIMA_SQL,
    ),
    "visitor_set": RestartCase(
        "readings",
        _make_starter_with_store(delivery.start_visitor_set),
        dashboard_plans.VISITOR_SET_SQL,
    ),
    "band_totals": RestartCase(
        "readings",
        _make_starter(dashboards.start_band_totals),
        dashboard_plans.BAND_TOTALS_SQL,
    ),
    "abnormal_hours": RestartCase(
        "readings",
        _make_starter(dashboards.start_abnormal_hours),
        dashboard_plans.ABNORMAL_HOURS_SQL,
    ),
    "count_windows": RestartCase(
        "readings",
        _make_starter_with_table(monitor.start_count_windows, "temp_rules"),
        monitor_plans.COUNT_WINDOWS_SQL,
    ),
    "busy_windows": RestartCase(
        "readings",
        _make_starter_with_table(monitor.start_busy_windows, "temp_rules"),
        monitor_plans.BUSY_WINDOWS_SQL,
    ),
    "fever_alerts": RestartCase(
        "readings",
        _make_starter(monitor.start_fever_alerts),
        pattern_plans.PERSON_FEVER_ALERTS_SQL,
    ),
    "age_stats": RestartCase(
        "readings", _make_starter(people.start_age_stats), reading_plans.AGE_STATS_SQL
    ),
    "age_sums": RestartCase(
        "readings", _make_starter(people.start_age_sums), reading_plans.AGE_SUMS_SQL
    ),
    "name_runs": RestartCase(
        "readings", _make_starter(people.start_name_runs), pattern_plans.NAME_RUNS_SQL
    ),
    "run_readings": RestartCase(
        "readings",
        _make_starter(people.start_name_run_readings),
        pattern_plans.STREAMED_RUN_READINGS_SQL,
    ),
    "publisher": RestartCase(
        "readings", _start_publisher, message_plans.PUBLISHED_READINGS_SQL
    ),
    "running_counts": RestartCase(
        "text_lines",
        _make_starter(words.start_running_counts),
        word_plans.STREAMED_COUNTS_SQL,
    ),
    "salary_windows": RestartCase(
        "salary_lines",
        _make_starter(salaries.start_salary_windows),
        salary_plans.SALARY_WINDOWS_SQL,
    ),
    "corrected_windows": RestartCase(
        "salary_lines",
        _make_starter(salaries.start_corrected_salary_windows),
        salary_plans.CORRECTED_WINDOWS_SQL,
    ),
    "sessions": RestartCase(
        "salary_lines",
        _make_starter(salaries.start_salary_sessions),
        salary_plans.SALARY_SESSIONS_SQL,
    ),
    "episodes": RestartCase(
        "device_lines",
        _make_starter(devices.start_episode_alerts),
        device_plans.CLOSED_EPISODES_SQL,
    ),
    "device_states": RestartCase(
        "device_lines",
        _make_starter(devices.start_device_states),
        device_plans.DEVICE_STATES_SQL,
    ),
    "word_count": RestartCase(
        "text_lines", _make_starter(words.start_word_count), word_plans.WORD_COUNTS_SQL
    ),
    "enrichment": RestartCase(
        "employees",
        _make_starter_with_table(departments.start_employee_enrichment, "departments"),
        department_plans.LATEST_REMARKS_SQL,
    ),
    "visit_counts": RestartCase(
        "employees",
        _make_starter(departments.start_visit_counts),
        department_plans.VISIT_COUNTS_SQL,
    ),
}


def split_into_batches(table_name):
    """Split a table into four batches in arrival order, one of which has a single row."""
    rows = awkward.TABLES[table_name]
    third = len(rows) // 3
    return [
        rows[start:end]
        for start, end in pairwise([0, third, third + 1, 2 * third, len(rows)])
    ]


# Maps each directory with crash injection enabled to a lock that allows one more commit.
CRASH_LOCKS: dict[str, threading.Lock] = {}


@pytest.fixture(scope="module", autouse=True)
def crashing_commits():
    original_commit = files.commit

    def commit_or_crash(spark, staged, target):
        locks = [
            lock
            for directory, lock in CRASH_LOCKS.copy().items()
            if target.startswith(f"{directory}/")
        ]
        if not locks or locks[0].acquire(blocking=False):
            original_commit(spark, staged, target)
        if locks:
            raise OSError("Simulated crash.")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "commit", commit_or_crash)
        yield


def run_with_crashes(directory, start_job: Callable[[], StreamJob]):
    """Crash the job after every commit under ``directory`` and restart it until it completes."""
    for crash_count in range(20):
        CRASH_LOCKS[str(directory)] = threading.Lock()
        try:
            result = start_job().wait()
        except StreamingQueryException as exc:
            assert "Simulated crash" in str(exc)
        else:
            assert crash_count > 0
            return result
        finally:
            del CRASH_LOCKS[str(directory)]
    raise AssertionError("The job made no progress across restarts.")


@pytest.mark.parametrize("name", CASES)
def test_result_is_unaffected_by_batches_and_crashes(
    concurrently, large_spark, tmp_path_factory, awkward_dir, name
):
    def check(name):
        case = CASES[name]
        work_dir = tmp_path_factory.mktemp(name)

        def start_job():
            return case.start(
                large_spark, f"{work_dir}/source", f"{work_dir}/output", awkward_dir
            )

        for batch_index, rows in enumerate(split_into_batches(case.table)):
            add_parquet_file(work_dir / "source", TABLE_SCHEMAS[case.table], rows[::-1])
            if batch_index == 2:
                run_with_crashes(work_dir, start_job)
            else:
                start_job().wait()
        assert_results_equal(start_job().wait(), run_sql(awkward_dir, case.sql))

    concurrently(check)


@pytest.mark.parametrize("name", CASES)
def test_job_starts_with_empty_source(
    concurrently, spark, tmp_path_factory, awkward_dir, name
):
    def check(name):
        source, output = (
            str(tmp_path_factory.mktemp(f"{name}-{suffix}"))
            for suffix in ("source", "output")
        )
        assert CASES[name].start(spark, source, output, awkward_dir).wait().count() == 0

    concurrently(check)


@pytest.mark.parametrize(
    "name", ["reading_index", "sliding_stats", "sessions", "band_totals"]
)
def test_order_insensitive_jobs_accept_out_of_order_batches(
    concurrently, spark, tmp_path_factory, awkward_dir, name
):
    def check(name):
        case = CASES[name]
        work_dir = tmp_path_factory.mktemp(name)
        for rows in reversed(split_into_batches(case.table)):
            source = add_parquet_file(
                work_dir / "source", TABLE_SCHEMAS[case.table], rows
            )
        rate_limited_source = f"parquet:{source}?maxFilesPerTrigger=1"
        result = case.start(
            spark, rate_limited_source, f"{work_dir}/output", awkward_dir
        ).wait()
        assert_results_equal(result, run_sql(awkward_dir, case.sql))

    concurrently(check)


@pytest.mark.parametrize("name", ["sessions", "episodes", "visit_counts"])
def test_state_is_preserved_across_compaction(
    concurrently, spark, tmp_path_factory, awkward_dir, name
):
    def check(name):
        case = CASES[name]
        work_dir = tmp_path_factory.mktemp(name)
        rows = awkward.TABLES[case.table]
        for batch in batched(rows, len(rows) // (COMPACTION_INTERVAL + 2)):
            source = add_parquet_file(
                work_dir / "source", TABLE_SCHEMAS[case.table], batch
            )
        rate_limited_source = f"parquet:{source}?maxFilesPerTrigger=1"
        result = case.start(
            spark, rate_limited_source, f"{work_dir}/output", awkward_dir
        ).wait()
        assert_results_equal(result, run_sql(awkward_dir, case.sql))
        assert list(work_dir.rglob("level-1/batch=*"))

    concurrently(check)


def test_ordered_job_fails_on_out_of_order_input_unless_quarantine_is_enabled(
    spark, tmp_path
):
    earlier, _, later, latest = split_into_batches("employees")
    source = add_parquet_file(tmp_path / "source", TABLE_SCHEMAS["employees"], later)
    before = bag(
        departments.start_visit_counts(spark, source, str(tmp_path / "output")).wait()
    )
    add_parquet_file(tmp_path / "source", TABLE_SCHEMAS["employees"], earlier)

    job = departments.start_visit_counts(spark, source, str(tmp_path / "output"))
    with pytest.raises(StreamingQueryException, match="OutOfOrderInput"):
        job.wait()
    assert bag(job.result()) == before

    add_parquet_file(tmp_path / "source", TABLE_SCHEMAS["employees"], latest)
    with settings(spark, {QUARANTINE_OUT_OF_ORDER_SETTING: "true"}):
        after = departments.start_visit_counts(
            spark, source, str(tmp_path / "output")
        ).wait()
    assert before <= bag(after)
    assert bag(after.select("seq")) == bag(row[:1] for row in later + latest)
    assert bag(read_table(spark, str(tmp_path / "output/out_of_order"))) == bag(earlier)


ORDER_SENSITIVE_CASES = [
    "site_dashboard",
    "monitor",
    "hourly_maxima",
    "fever_alerts",
    "name_runs",
    "run_readings",
    "publisher",
    "salary_windows",
    "episodes",
    "age_sums",
]


@pytest.mark.parametrize("name", ORDER_SENSITIVE_CASES)
def test_files_with_overlapping_seq_are_processed_in_bounded_steps(
    concurrently, spark, tmp_path_factory, awkward_dir, name
):
    def check(name):
        case = CASES[name]
        work_dir = tmp_path_factory.mktemp(name)
        for file_index in range(3):
            rows = awkward.TABLES[case.table][file_index::3]
            source = add_parquet_file(
                work_dir / "source", TABLE_SCHEMAS[case.table], rows
            )
        rate_limited_source = f"parquet:{source}?maxFilesPerTrigger=1"
        result = case.start(
            spark, rate_limited_source, f"{work_dir}/output", awkward_dir
        ).wait()
        assert_results_equal(result, run_sql(awkward_dir, case.sql))
        assert list(work_dir.rglob("batch=2"))

    concurrently(check)


def test_restart_resumes_from_failed_step(spark, tmp_path, awkward_dir):
    calls = []

    def record_step(df, step):
        calls.append((step, sorted(seq for (seq,) in bag(df.select("seq")))))
        if len(calls) == 3:
            raise OSError("Simulated crash.")

    source = table_path(awkward_dir, "employees")
    schema = TABLE_SCHEMAS["employees"]
    intake = create_typed_intake(spark, source, schema, str(tmp_path), None)
    with settings(spark, {STEP_ROWS_SETTING: 70}), pytest.raises(
        StreamingQueryException
    ):
        intake.each_batch(record_step, in_order=True)[0].awaitTermination()
    intake.each_batch(record_step, in_order=True)[0].awaitTermination()

    assert [step for step, _ in calls] == [0, 1, 2, 2, 3]
    assert calls.pop(2) == calls[2]
    assert max(len(seqs) for _, seqs in calls) <= 70
    assert [seq for _, seqs in calls for seq in seqs] == [
        r[0] for r in awkward.TABLES["employees"]
    ]


def test_delivery_keeps_latest_correction_and_sends_no_duplicates(
    spark, tmp_path, awkward_dir
):
    broker, index, output = (
        str(tmp_path / name) for name in ("broker", "index", "output")
    )

    def start_job():
        source = str(tmp_path / "source")
        return delivery.start_reading_delivery(
            spark, source, broker, "gate", index, output
        )

    rows = awkward.TABLES["readings"]
    add_parquet_file(tmp_path / "source", TABLE_SCHEMAS["readings"], rows[:200])
    start_job().wait()
    add_parquet_file(tmp_path / "source", TABLE_SCHEMAS["readings"], rows[200:])
    run_with_crashes(tmp_path, start_job)
    sent = bag(
        spark.read.parquet(f"{broker}/gate").select("partition_id", "msg_offset", "seq")
    )

    expected = run_sql(awkward_dir, message_plans.DELIVERED_READINGS_SQL)
    assert_results_equal(
        start_job().wait().drop("msg_offset"), expected.drop_columns("msg_offset")
    )
    assert spark.read.parquet(f"{broker}/gate").count() == len(
        {seq for *_, seq in sent}
    )
    for _, messages in groupby(sorted(sent), key=lambda message: message[0]):
        _, offsets, seqs = zip(*messages, strict=True)
        assert offsets == tuple(range(len(seqs))) and seqs == tuple(sorted(seqs))
    for role, reason in {"producer": "no_name", "consumer": "bad_ct"}.items():
        quarantine_df = read_table(spark, f"{output}/{role}/quarantine")
        assert set(bag(quarantine_df.select("reason"))) == {(reason,)}


def test_feed_export_makes_progress_while_either_feed_is_idle(
    spark, tmp_path, awkward_dir
):
    sources = [tmp_path / name for name in ("readings", "temp_messages")]

    def start_job():
        return exports.start_feed_export(
            spark, *map(str, sources), str(tmp_path / "output")
        )

    for source in sources:
        source.mkdir()
    row_counts = [0]
    for row_slice in (slice(100, None), slice(100)):
        for source in sources:
            add_parquet_file(
                source,
                TABLE_SCHEMAS[source.name],
                awkward.TABLES[source.name][row_slice],
            )
            row_counts.append(run_with_crashes(tmp_path, start_job).count())
    assert row_counts == sorted(set(row_counts))
    assert_results_equal(
        start_job().wait(), run_sql(awkward_dir, message_plans.EXPORTED_FEEDS_SQL)
    )
    quarantine_df = read_table(spark, str(tmp_path / "output/quarantine"))
    assert_results_equal(
        quarantine_df, run_sql(awkward_dir, message_plans.REJECTED_MESSAGES_SQL)
    )


def test_each_rejected_message_is_quarantined_once(spark, tmp_path, awkward_dir):
    source = str(tmp_path / "source")
    output = str(tmp_path / "output")
    for rows in split_into_batches("temp_messages"):
        add_parquet_file(tmp_path / "source", TABLE_SCHEMAS["temp_messages"], rows)
        run_with_crashes(
            tmp_path, lambda: ingest.start_message_decoding(spark, source, output)
        )
    quarantine_df = spark.read.parquet(f"{output}/quarantine").drop("batch")
    assert_results_equal(
        quarantine_df, run_sql(awkward_dir, message_plans.REJECTED_MESSAGES_SQL)
    )


@pytest.mark.parametrize(
    "options", ["", "?maxFilesPerTrigger=1"], ids=["by_rows", "by_files"]
)
def test_each_null_name_reading_is_quarantined_once_across_steps(
    spark, tmp_path, options
):
    rows = [(seq, "a" if seq % 3 else None, 30, 37, seq, 0, 0) for seq in range(12)]
    for file_rows in (rows[::2], rows[1::2]):
        source = add_parquet_file(
            tmp_path / "source", TABLE_SCHEMAS["readings"], file_rows
        )
    source, output = f"parquet:{source}{options}", str(tmp_path / "output")
    with settings(spark, {STEP_ROWS_SETTING: 6}):
        result = run_with_crashes(
            tmp_path, lambda: _start_publisher(spark, source, output, None)
        )

    assert (tmp_path / "output-broker/gate/batch=1").exists()
    assert bag(result.select("seq")) == bag(row[:1] for row in rows if row[1])
    quarantine_df = read_table(spark, f"{output}/quarantine")
    assert bag(quarantine_df) == bag((*row, "no_name") for row in rows if not row[1])


def test_side_outputs_stay_consistent_across_restarts(spark, tmp_path, awkward_dir):
    for rows in split_into_batches("readings"):
        source = add_parquet_file(tmp_path / "source", TABLE_SCHEMAS["readings"], rows)
        result = exports.start_side_outputs(
            spark, source, str(tmp_path / "output")
        ).wait()
    assert_results_equal(result, run_sql(awkward_dir, reading_plans.SIDE_OUTPUTS_SQL))
    partition_dirs = {
        path.name for path in (tmp_path / "output/routes").glob("route=*")
    }
    assert partition_dirs == {"route=main", "route=OldPerson", "route=ErrorTemp"}


def _start_live_classification(spark, readings, updates, output, tables):
    rules_path = table_path(tables, "temp_rules")
    return monitor.start_live_classification(
        spark, readings, updates, rules_path, output
    )


# Maps each fact table to (update table, job starter, reference SQL).
LIVE_UPDATE_CASES = {
    "employees": (
        "departments",
        lambda spark, *paths: departments.start_live_enrichment(spark, *paths[:-1]),
        department_plans.LIVE_REMARKS_SQL,
    ),
    "readings": (
        "rule_updates",
        _start_live_classification,
        monitor_plans.LIVE_CLASSES_SQL,
    ),
}


@pytest.mark.parametrize("lead", [0, 1], ids=["in_step", "updates_ahead"])
@pytest.mark.parametrize("facts", LIVE_UPDATE_CASES)
def test_updates_apply_across_restarts(
    concurrently, large_spark, tmp_path_factory, awkward_dir, facts, lead
):
    def check(facts, lead):
        (updates, job, sql), work_dir = LIVE_UPDATE_CASES[
            facts
        ], tmp_path_factory.mktemp(facts)
        batches = split_into_batches(facts)
        upper_bounds = [rows[-1][0] for rows in batches[lead:-1]] + [
            awkward.LONG_MAX
        ] * (1 + lead)

        def start_job():
            paths = (str(work_dir / name) for name in (facts, updates, "output"))
            return job(large_spark, *paths, awkward_dir)

        for batch_index, (lower, upper) in enumerate(
            pairwise([-awkward.LONG_MAX, *upper_bounds])
        ):
            update_rows = [
                row for row in awkward.TABLES[updates] if lower < row[0] <= upper
            ]
            add_parquet_file(
                work_dir / facts, TABLE_SCHEMAS[facts], batches[batch_index]
            )
            add_parquet_file(work_dir / updates, TABLE_SCHEMAS[updates], update_rows)
            result = (
                run_with_crashes(work_dir, start_job)
                if batch_index == 2
                else start_job().wait()
            )
        assert_results_equal(result, run_sql(awkward_dir, sql))

    concurrently(check)


def test_available_updates_are_read_first_and_records_do_not_wait_for_later_updates(
    spark, tmp_path
):
    records = [(seq, "d", "", 1) for seq in (5, 9)]
    visits = add_parquet_file(tmp_path / "visits", TABLE_SCHEMAS["employees"], records)
    for update in ((1, "d", "old"), (7, "d", "new")):
        updates = add_parquet_file(
            tmp_path / "updates", TABLE_SCHEMAS["departments"], [update]
        )
    rate_limited_updates = f"parquet:{updates}?maxFilesPerTrigger=1"
    job = departments.start_live_enrichment(
        spark, visits, rate_limited_updates, str(tmp_path / "output")
    )
    assert bag(job.wait().select("seq", "remark")) == bag([(5, "old"), (9, "new")])


def test_rejects_existing_output_with_new_checkpoint(spark, tmp_path, awkward_dir):
    source = table_path(awkward_dir, "temp_messages")
    output = str(tmp_path / "output")
    ingest.start_reading_ingest(
        spark, source, output, str(tmp_path / "one"), every=None
    ).wait()
    with pytest.raises(ValueError, match="no progress to resume from"):
        ingest.start_reading_ingest(spark, source, output, str(tmp_path / "another"))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", ["corrected_windows", "episodes", "count_windows"])
def test_recovers_from_cached_block_loss_mid_batch(
    spark, tmp_path, awkward_dir, monkeypatch, name
):
    original_commit = files.commit
    java_context = spark.sparkContext._jsc
    evicted = []
    block_manager = java_context.env().blockManager()

    def commit_and_evict_blocks(*args):
        original_commit(*args)
        for rdd_id in java_context.getPersistentRDDs():
            block_id = spark._jvm.org.apache.spark.storage.RDDBlockId(rdd_id, 0)
            was_cached = block_manager.getStatus(block_id).isDefined()
            block_manager.removeRdd(rdd_id)
            evicted.append(was_cached and block_manager.getStatus(block_id).isEmpty())

    monkeypatch.setattr(files, "commit", commit_and_evict_blocks)
    case = CASES[name]
    job = case.start(
        spark, table_path(awkward_dir, case.table), str(tmp_path), awkward_dir
    )
    assert_results_equal(job.wait(), run_sql(awkward_dir, case.sql))
    assert any(evicted)


def test_stored_offsets_never_decrease(spark, tmp_path):
    first, second, third, fourth = split_into_batches("temp_messages")
    for rows in (first, fourth, third + second, awkward.TABLES["temp_messages"]):
        source = add_parquet_file(
            tmp_path / "source", TABLE_SCHEMAS["temp_messages"], rows
        )
        store = str(tmp_path / "store")
        offsets_df = delivery.start_offset_store(
            spark, source, store, str(tmp_path / "job")
        ).wait()
        if rows is not first:
            latest_offsets = {
                f"{row[1]}{row[2]}": row[1:4] for row in awkward.TABLES["temp_messages"]
            }
            assert "t111" in latest_offsets
            assert bag(offsets_df.drop("stored_at")) == bag(
                (k, *v) for k, v in latest_offsets.items()
            )
    assert offsets_df.where("stored_at IS NULL").count() == 0


def test_watermarked_windows_include_all_lines_within_allowed_lateness(
    spark, tmp_path, awkward_dir
):
    for rows in split_into_batches("salary_lines"):
        source = add_parquet_file(
            tmp_path / "source", TABLE_SCHEMAS["salary_lines"], rows
        )
        job = salaries.start_watermarked_salary_windows(
            spark, source, str(tmp_path / "output")
        )
        result = job.wait()

    def get_metrics_by_window(rows):
        return {row[:3]: row[3:5] for row in bag(rows)}

    actual = get_metrics_by_window(result)
    lower_bounds = get_metrics_by_window(
        run_sql(awkward_dir, salary_plans.CORRECTED_WINDOWS_SQL)
    )
    upper_bounds = get_metrics_by_window(
        run_sql(awkward_dir, salary_plans.BACKFILLED_WINDOWS_SQL)
    )
    assert lower_bounds.keys() <= actual.keys() <= upper_bounds.keys()
    for window, values in actual.items():
        for low, value, high in zip(
            lower_bounds.get(window, (0, 1)), values, upper_bounds[window], strict=True
        ):
            assert low <= value <= high
    assert job.queries[0].lastProgress.stateOperators[0].numRowsTotal < len(actual) / 10
    parsed = run_sql(awkward_dir, salary_plans.PARSED_SALARIES_SQL)
    rejected_count = parsed["is_valid"].to_pylist().count(False)
    assert (
        spark.read.parquet(str(tmp_path / "output/quarantine")).count()
        == rejected_count
    )
