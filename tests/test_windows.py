"""Tests for windows, late events and episodes, using hand-computed cases and non-default sizes."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, session_window, timestamp_millis, unix_millis

from gatepulse.operators import classes, episodes, salaries, windows
from gatepulse.operators.decoding import DEVICE_DECODER, SALARY_DECODER
from tests.support import bag, create_df


def create_events_df(spark, event_times_sec):
    rows = [
        (seq, "X", f"n{seq}", second * 1000, 10 + seq)
        for seq, second in enumerate(event_times_sec)
    ]
    return create_df(spark, SALARY_DECODER.record_schema, rows)


@pytest.mark.parametrize(("size", "step"), [(10, 10), (10, 1), (10, 4), (7, 3)])
def test_sliding_stats_supports_arbitrary_size_and_step(spark, size, step):
    rng = Random(size)
    rows = [
        (rng.choice(["01", None]), rng.randint(-30, 30), rng.randint(-9, 5))
        for _ in range(80)
    ]
    temps_by_window = defaultdict(list)
    for label, event_time, temp in rows:
        for start in range(event_time - size + 1, event_time + 1):
            if start % step == 0:
                temps_by_window[label, start, start + size].append(temp)

    source_df = create_df(spark, "classify string, ct bigint, temp int", rows)
    assert bag(classes.sliding_stats(source_df, col("ct"), size, step)) == bag(
        (*window, len(temps), max(0, *temps), sum(temps), int(sum(temps) / len(temps)))
        for window, temps in temps_by_window.items()
    )


def test_late_event_updates_window_only_within_allowed_lateness(spark):
    events_df = create_events_df(spark, [1, 12, 3, 16, 4, 5])
    assert bag(salaries.compute_late_corrections(events_df)) == bag(
        [(2, "X", 0, 10_000, 12, 2)]
    )
    assert bag(salaries.backfill_windows(events_df)) == bag(
        [("X", 0, 10_000, 15, 4, 3), ("X", 10_000, 20_000, 13, 2, 0)]
    )


def test_late_corrections_handle_min_bigint_seq(spark):
    events_df = create_df(
        spark, SALARY_DECODER.record_schema, [(-(2**63), "X", "n", -1000, 3)]
    )
    assert bag(salaries.compute_late_corrections(events_df)) == bag(
        [(-(2**63), "X", -10_000, 0, 3, 1)]
    )


def test_window_bound_overflow_does_not_fail_job(spark):
    df = create_df(
        spark,
        "classify string, ct bigint, temp int",
        [("a", 15 - 2**63, 1), ("b", 0, 1)],
    )
    stats = classes.sliding_stats(df, col("ct"), 100, 10).collect()
    assert [row.classify for row in stats] == ["b"] * 10


@pytest.mark.usefixtures("as_if_large")
def test_sessions_match_native_session_window(spark):
    rng = Random(5)
    events_df = create_events_df(
        spark, [0, 10, 21, *(rng.randrange(100, 1500) for _ in range(200))]
    )
    sessions_df = salaries.aggregate_sessions(events_df, gap_ms=10_000)
    actual = bag(sessions_df.select("session_start", "session_end", "salary_sum"))

    native_sessions = events_df.groupBy(
        "country", session_window(timestamp_millis("ct"), "10 seconds")
    )
    bounds = (unix_millis(f"session_window.{field}") for field in ("start", "end"))
    assert actual == bag(
        native_sessions.agg(F.sum("salary").alias("total")).select(*bounds, "total")
    )
    assert {(0, 20_000, 21), (21_000, 31_000, 12)} <= set(actual)


@pytest.mark.usefixtures("as_if_large")
def test_block_counts_ignore_seq_gaps_and_flag_partial_block(spark):
    df = create_df(
        spark, "seq bigint, label string", [(n**3, "ab"[n % 5 == 0]) for n in range(45)]
    )
    full_blocks = [
        (block, label, n, True)
        for block in range(4)
        for label, n in (("a", 8), ("b", 2))
    ]
    partial_block = [(4, "a", 4, False), (4, "b", 1, False)]
    assert bag(windows.count_labels_per_block(df, "label", 10)) == bag(
        full_blocks + partial_block
    )


def test_device_states_and_episodes(spark):
    values = ["220", "230", "240", "210", "250", "", "220", "221"]
    lines = [(dt, f"d,{dt},{value}") for dt, value in enumerate(values, start=1)]
    readings_df = DEVICE_DECODER.records(
        create_df(spark, DEVICE_DECODER.raw_schema, lines)
    )

    states = episodes.device_states(readings_df).orderBy("seq").collect()
    assert [row.abnormal_count for row in states] == [0, 1, 2, 2, 3, 3, 0, 1]
    assert [row.stop_time for row in states] == ["", "", "", "", "", "5", "", ""]
    assert bag(episodes.find_episodes(readings_df)) == bag(
        [("d", 2, 2, 5, 3), ("d", 8, 8, None, 1)]
    )
