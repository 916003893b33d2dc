"""Tests for row pattern matching against a brute-force reference implementation."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from gatepulse import schemas
from gatepulse.jobs.monitor import start_fever_alerts
from gatepulse.jobs.people import report_name_runs, start_name_runs
from gatepulse.operators.patterns import (
    find_burst_matches,
    find_burst_members,
    expand_match_members,
)
from gatepulse.operators.readings import find_name_runs
from gatepulse.sinks.tables import read_table
from tests.support import add_parquet_file, bag, create_df

SCHEMA = "seq bigint, name string, received_at timestamp"


def make_rows(seed):
    """Return random rows sorted by (received_at, seq).

    Timestamps are coarse, so ties and gaps exactly at the time limit are common.
    """
    rng = Random(seed)
    names = [*"aaaaaaaabbbc", None, "x"]
    rows = [
        (seq, rng.choice(names), rng.randrange(-20, 20) * 250_000)
        for seq in range(-60, 60)
    ]
    return sorted(rows, key=lambda row: (row[2], row[0]))


def create_readings_df(spark, rows):
    readings = [(seq, name, 1, 2, 3, 4, time) for seq, name, time in rows]
    return create_df(spark, schemas.READINGS, readings)


def find_expected_bursts(rows, keyed, min_length, limit_ms):
    keys = {row[1] if keyed else () for row in rows}
    for key in keys:
        key_rows = [row for row in rows if not keyed or row[1] == key]
        for start, end in combinations(range(len(key_rows) + 1), 2):
            if (
                end - start >= min_length
                and key_rows[end - 1][2] - key_rows[start][2] < limit_ms * 1000
            ):
                yield key_rows[start:end]


def runs(rows, names, min_length, limit_ms):
    for start, end in combinations(range(len(rows)), 2):
        run = rows[start:end]
        within_limit = rows[end][2] - run[0][2] < limit_ms * 1000
        if (
            len(run) >= min_length
            and within_limit
            and all(row[1] in names for row in run)
        ):
            yield run, rows[end]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("min_length", "limit_ms"), [(1, 1), (2, 2000), (5, 1001)])
@pytest.mark.parametrize("keys", [[], ["name"]], ids=["whole", "keyed"])
def test_bursts_match_reference(concurrently, spark, keys, min_length, limit_ms):
    def check(keys, min_length, limit_ms):
        rows = make_rows(min_length)
        expected = list(find_expected_bursts(rows, bool(keys), min_length, limit_ms))
        counts_by_end = Counter(match[-1] for match in expected)
        longest_by_end = {match[-1]: match for match in sorted(expected, key=len)}
        counts_by_member = Counter(row for match in expected for row in match)

        source = create_df(spark, SCHEMA, rows[::-1])
        assert bag(find_burst_matches(source, keys, min_length, limit_ms)) == bag(
            (*row, match[0][0], len(match), counts_by_end[row])
            for row, match in longest_by_end.items()
        )
        assert bag(find_burst_members(source, keys, min_length, limit_ms)) == bag(
            (*row, count) for row, count in counts_by_member.items()
        )

    concurrently(check)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("names", "min_length", "limit_ms"),
    [("abc", 2, 1000), ("a", 1, 250), ("abcx", 4, 2001)],
)
def test_name_runs_match_reference(concurrently, spark, names, min_length, limit_ms):
    def check(names, min_length, limit_ms):
        rows = make_rows(limit_ms)
        expected = list(runs(rows, set(names), min_length, limit_ms))
        assert expected

        result = find_name_runs(
            create_readings_df(spark, rows[::-1]), f"[{names}]", min_length, limit_ms
        )
        matches = result.matches()
        members = result.members()
        assert bag(
            matches.select("first_seq", "last_seq", "next_seq", "run_length")
        ) == bag(
            (run[0][0], run[-1][0], next_row[0], len(run)) for run, next_row in expected
        )
        assert bag(members.select("seq", "match_count")) == bag(
            Counter(row[0] for run, _ in expected for row in run).items()
        )
        assert bag(
            expand_match_members(matches, members).select(
                "first_seq", "last_seq", "seq"
            )
        ) == bag((run[0][0], run[-1][0], row[0]) for run, _ in expected for row in run)

    concurrently(check)


def test_streaming_jobs_update_matches_on_out_of_order_timestamps(spark, tmp_path):
    rows = make_rows(9)
    for low in (-60, -20, 20):
        batch = [
            (seq, name, 1, 38, 3, 4, time)
            for seq, name, time in rows
            if low <= seq < low + 40
        ]
        source = add_parquet_file(tmp_path / "source", schemas.READINGS, batch)
        matches = start_name_runs(spark, source, str(tmp_path / "runs")).wait()
        alerts = start_fever_alerts(
            spark, source, str(tmp_path / "fever"), limit_ms=2000
        ).wait()

    assert bag(matches) == bag(
        (run[0][0], run[-1][0], next_row[0], len(run))
        for run, next_row in runs(rows, set("abc"), 2, 1000)
    )
    longest_by_end = {
        match[-1]: match
        for match in sorted(find_expected_bursts(rows, True, 5, 2000), key=len)
    }
    assert bag(alerts) == bag(
        (name, seq, match[0][0], len(match))
        for (seq, name, _), match in longest_by_end.items()
        if name
    )


def test_burst_members_count_overlapping_matches(spark):
    source = create_df(spark, SCHEMA, [(n, "p", n * 60_000_000) for n in range(6)])
    members = find_burst_members(source, [], 5, 600_000).orderBy("seq").collect()
    assert [row.match_count for row in members] == [2, 3, 3, 3, 3, 2]


def test_dense_burst_is_counted_without_enumerating_matches(spark):
    size = 200_000
    source = spark.range(size).selectExpr(
        "id AS seq", "timestamp_micros(0) AS received_at"
    )
    total = (
        find_burst_matches(source, [], 5, 1000).groupBy().sum("match_count").first()[0]
    )
    assert total == (size - 4) * (size - 3) // 2


def test_report_name_runs_writes_matches_and_their_readings(spark, tmp_path):
    source = create_readings_df(
        spark, [(n, name, n * 100_000) for n, name in enumerate("abcx")]
    )
    matches = report_name_runs(spark, source, str(tmp_path), list_per_match=True)

    def read_output(name):
        return read_table(spark, str(tmp_path / name))

    expected = [(0, 1, 2, 2, 1, 2), (0, 2, 3, 3, 1, 3), (1, 2, 3, 2, 2, 3)]
    assert bag(matches) == bag((*match, match[2] * 100_000) for match in expected)
    readings = read_output("match_readings").select("name", "position", "match_count")
    assert bag(readings) == bag([("a", 1, 2), ("b", 2, 3), ("c", 3, 2)])
    assert read_output("readings_per_match").count() == 7
