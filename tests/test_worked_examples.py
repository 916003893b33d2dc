"""Reports on a handful of rows, with results that were worked out by hand."""

from __future__ import annotations

import pytest

from gatepulse.plans import (
    dashboards,
    departments,
    devices,
    messages,
    monitor,
    patterns,
    words,
)
from gatepulse.plans.inputs import TABLE_SCHEMAS
from tests.support import bag, write_tables

HOUR_MS, SECOND_US = 3_600_000, 1_000_000
HOUR_US = 1000 * HOUR_MS


def make_reading(seq, name="a", age=30, temp=36, ct=0, at=0):
    return seq, name, age, temp, ct, 0, at


def make_message(seq, topic="t", partition=0, offset=0, payload="{}", at=0):
    return seq, topic, partition, offset, None, payload, at


# Device d has a closed episode of two lines and an open one of one; e and f have an open one each.
METER_LINES = ["d,1,230", "d,2,219", "d,3,240", "e,3,221", "d,4,", "d,5,300", "f,6,999"]
DEVICE_OWNER_TABLES = {
    "device_lines": list(enumerate(METER_LINES)),
    "owner_lines": list(zip(["bo,d", "bo, d", "bo,e", "al,e", "cy,silent"])),
}

EXAMPLES = {
    messages.latest_offsets: (
        {
            "temp_messages": [
                make_message(1, "t1", 11, offset=9, at=1_999),
                make_message(2, "t1", 11, offset=4, at=7_000),
                make_message(3, "t11", 1, offset=2, at=-1),
            ]
        },
        [("t1", 11, 9, 1), ("t11", 1, 2, -1)],
    ),
    messages.feed_quality: (
        {
            "temp_messages": [
                make_message(1),
                make_message(2, payload=None),
                make_message(3, payload='{"ct":-1}'),
            ],
            "salary_lines": [(1, "X,n,20240229000000,5"), (2, None)],
            "owner_lines": [("u,d",), ("u,d",), ("u, ",)],
        },
        [
            ("temp_messages", 3, 1, 2),
            ("salary_lines", 2, 1, 1),
            ("device_lines", 0, 0, 0),
            ("owner_lines", 3, 2, 1),
        ],
    ),
    devices.owner_summary: (
        DEVICE_OWNER_TABLES,
        [("bo", 2, 3, 2, 4, 2), ("al", 1, 1, 1, 1, 1), ("cy", 1, 0, 0, 0, 0)],
    ),
    departments.visit_summary: (
        {
            "employees": [
                (1, "d", "al", 30),
                (2, "d", "al", 31),
                (3, "d", " ", 40),
                (4, "d", "", 70),
                (5, None, None, 0),
            ],
            "departments": [
                (1, "d", "old"),
                (9, "d", None),
                (10, None, "none"),
                (11, "e", "idle"),
            ],
        },
        [("d", None, 3, 2, 30, 70), (None, "unknown", 0, 0, 0, 0)],
    ),
    dashboards.visitor_growth: (
        {
            "readings": [
                *(
                    make_reading(seq, name)
                    for seq, name in enumerate(["a", "a", "", None])
                ),
                *(
                    make_reading(seq, name, at=2 * HOUR_US)
                    for seq, name in enumerate("aA", start=4)
                ),
            ]
        },
        [(0, 4, 2, 2, 2), (2 * HOUR_MS, 2, 2, 1, 3)],
    ),
    dashboards.hourly_dashboard: (
        {
            "readings": [
                make_reading(1, temp=37),
                make_reading(2, temp=38, ct=HOUR_MS - 1),
                make_reading(3, None, 60, temp=-3, ct=-1),
                make_reading(4, None, 61, temp=-4, ct=-2),
            ],
            "temp_rules": [(1, 30, 40, "low id"), (2, 37, 39, "high id")],
        },
        [(0, "01", "high id", 2, 1, 1, 38, 37), (-HOUR_MS, "02", None, 2, 0, 0, 0, -3)],
    ),
    monitor.early_maxima: (
        {
            "readings": [
                make_reading(1, temp=-5, at=1 * SECOND_US),
                make_reading(2, temp=39, at=2 * SECOND_US),
                make_reading(3, temp=37, ct=HOUR_MS - 1, at=11 * SECOND_US),
                make_reading(4, temp=45, at=30 * SECOND_US),
            ]
        },
        [
            (30, 0, HOUR_MS, 2_000, False, -5),
            (30, 0, HOUR_MS, 12_000, False, 39),
            (30, 0, HOUR_MS, None, True, 39),
        ],
    ),
    monitor.live_classes: (
        {
            "readings": [make_reading(seq) for seq in (1, 2, 4, 6, 8)],
            "temp_rules": [(1, 30, 40, "first")],
            "rule_updates": [
                (2, 5, 36, 37, "added"),
                (3, 1, 30, 40, "replaced"),
                (5, 5, None, 37, "off"),
                (7, 1, 30, 36, "too low"),
            ],
        },
        [
            (seq, "a", 30, 36, 0, name)
            for seq, name in {
                1: "first",
                2: "added",
                4: "added",
                6: "replaced",
                8: None,
            }.items()
        ],
    ),
    patterns.streamed_run_readings: (
        {
            "readings": [
                make_reading(1, "a", at=9 * SECOND_US),
                make_reading(2, "b", at=0),
                make_reading(3, "c", at=0),
                make_reading(4, "x", at=SECOND_US),
            ]
        },
        [
            (1, end, seq, "abc"[seq - 1], 30, 36, 0)
            for end in (2, 3)
            for seq in range(1, end + 1)
        ],
    ),
    words.numbered_occurrences: (
        {"text_lines": [(7, "b a,"), (2, "a, b a")]},
        [
            *[(2, 0, "a", 1), (2, 1, "", 1), (2, 2, "b", 1), (2, 3, "a", 2)],
            *[(7, 0, "b", 2), (7, 1, "a", 3)],
        ],
    ),
}


def write_example_tables(tmp_path_factory, tables):
    all_tables = dict.fromkeys(TABLE_SCHEMAS, ()) | tables
    return write_tables(tmp_path_factory.mktemp("example"), all_tables)


@pytest.mark.parametrize("query", EXAMPLES, ids=lambda query: query.__name__)
def test_worked_example(concurrently, spark, tmp_path_factory, query):
    def check(query):
        tables, expected = EXAMPLES[query]
        assert bag(query(spark, write_example_tables(tmp_path_factory, tables))) == bag(
            expected
        )

    concurrently(check)


def test_an_episode_is_reported_once_to_its_group_of_owners(spark, tmp_path_factory):
    report = devices.group_report(
        spark, write_example_tables(tmp_path_factory, DEVICE_OWNER_TABLES)
    )
    assert bag(report.select("group_uid", "device_id", "start_seq", "duration")) == bag(
        [("al", "d", 0, 2), ("al", "d", 5, 1), ("al", "e", 3, 1), (None, "f", 6, 1)]
    )
