"""Small input tables covering edge cases, as tuples in arrival order.

All data is synthetic, including the deliberately malformed payloads and lines.
"""

from __future__ import annotations

import json
from datetime import UTC, datetime
from itertools import accumulate
from random import Random

INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1
# Shortly before daylight saving time starts in the test session's time zone.
START_MS = 1_710_046_800_000

NAMES = [
    *"aaaaaabbc",
    None,
    "",
    " ",
    "A",
    "a ",
    "a\n",
    "ab",
    "a1",
    "null",
    "7",
    "{",
    'é🌿"\\',
]
AGES = [-1, 0, 10, 11, 30, 30, 59, 60, 60, 999, INT_MAX]
TEMPS = [
    -INT_MAX - 1,
    -7,
    -1,
    33,
    35,
    36,
    36,
    37,
    37,
    38,
    38,
    39,
    40,
    41,
    45,
    50,
    INT_MAX,
]

EDGE_CASE_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "true",
    "17",
    '""',
    '"text"',
    "plain text",
    "{}",
    " \t{ }\r\n",
    "[]",
    '[{"name":"a"}]',
    '{"name":"a"',
    '{"name":"a"} trailing',
    '{"name":"a"}{"name":"b"}',
    '{"name":"a"},{"name":"b"}',
    '{"name":"a"}]',
    '{"name":"a"}],"other":[1',
    '{"name":"a"}],"items":[{"name":"b"}',
    '{"name":"a"}],"seal":0}',
    '{"name":"a",}',
    "{'name':'a'}",
    '{name:"a"}',
    '{"name":"a"/* note */}',
    '{"name":"a\\q,"age":1}',
    '{"name":"raw\ttab"}',
    '{"other":"raw\nbreak"}',
    '\ufeff{"name":"a"}',
    '{"other":NaN}',
    '{"age":01}',
    '{"age":+1}',
    '{"name":5}',
    '{"name":-1.5}',
    '{"name":true}',
    '{"name":"true","age":"007","temp":"-0"}',
    '{"name":"[1]"}',
    '{"name":["a"]}',
    '{"name":{"a":1,"a":2},"age":"x"}',
    '{"name":{"a":1,"a":2},"name":"9"}',
    '{"name":"a","name":null,"age":"x","age":3}',
    '{"Name":5,"AGE":"x"}',
    '{"n\\u0061me":"\\u00e9\\ud83c\\udf3f\\/","\\u0061ge":"\\u0034"}',
    '{"name":null,"age":null,"temp":null,"ct":null}',
    '{"age":""}',
    '{"age":" 1"}',
    '{"age":"1\\n"}',
    '{"age":"+1"}',
    '{"age":"٣"}',
    '{"age":36.0}',
    '{"age":true}',
    '{"age":[1]}',
    '{"age":2147483648}',
    '{"age":-2147483648,"temp":"2147483647"}',
    '{"temp":36.5,"ct":-1}',
    '{"temp":{}}',
    '{"ct":-1}',
    '{"ct":253402300800000}',
    '{"ct":99999999999999999999999}',
    '{"":1,"a.b":null,"items":[ 1 , {"x" : "a ]} 🌿\\" b"} ],"corrupt":false,"seal":-12}',
]

EDGE_CASE_SALARY_LINES = [
    None,
    "",
    ",,,",
    "country,name,time,salary",
    "X,n,20240310050000",
    "X,n,20240310050000,",
    "X,n,20240310050000, 5",
    "X,n,20240310050000,5\n",
    "X,n,20240310050000,5.0",
    "X,n,20240310050000,+5,extra,fields",
    "X,n,20240310050000,9223372036854775808",
    'X,"n,m",20240310050000,5',
    "X,n, 20240310050000,5",
    "X,n,20240230050000,5",
    "X,n,20230229050000,5",
    "X,n,20240310240000,5",
    "X,n,20240310235960,5",
    "X,n,00000101000000,5",
    "X,n,00010101000000,-5",
    "X,n,15821010000000,5",
    "X,n,20240310023000,5",
    "X,n,２0240310050000,5",
    "X,n,202403100500,5",
    "X,n,2024031005,5",
    "X,n,2024031025,5",
    "X,n,20240310,5",
    "X,n,2024-03-10,5",
    "X,n,2024-3-10,5",
    "X,n,2024-03-10 02:30:00,5",
    "X,n,2024-03-10T02:30:00,5",
    f"Rich,n,20240310050001,{LONG_MAX}",
    f"Rich,m,20240310050002,{LONG_MAX}",
    f"Even,n,20240310050001,{LONG_MAX}",
    f"Even,m,20240310050002,{LONG_MAX}",
    f"Even,o,20240310050003,-{LONG_MAX + 1}",
]

EDGE_CASE_DEVICE_LINES = [
    "",
    ",,",
    "deviceID,dt,value",
    "hot,5",
    "hot,,230",
    "hot,1.0,230",
    "hot,2147483648,230",
    "hot,5,230.5",
    "hot,5,230\x7f",
    "hot,5,\u00a0230",
    "hot,5,99999999999",
    "\x01hot\t, +5 ,\x0b230 ,extra",
    "hot,-2147483648, ",
    ",1,230",
]

TEXT_LINES = [
    "",
    "",
    " ",
    ",,",
    " ,\t, ",
    "a, b,,",
    " a",
    ",a ,b",
    "a\x0bb\x0cc\rd\ne\n",
    "a\u00a0b a\u3000b a，b a\u2028b a\x85b a\x1cb",
    'A "a" "" " \\ \\" a\\ \'a\' #a null NULL \\N \ufeffa a\x00b',
    "🌿 é é",
    "java go python go java java",
    "a " * 300,
]


def _add_sequence_numbers(rows, rng, start=-500):
    """Prepend an increasing seq to each row, with gaps of widely varying size."""
    gaps = (
        rng.choice([1, 1, 2, 9, 10**12]) if i % 50 == 49 else 2
        for i in range(len(rows))
    )
    return [
        (start + seq, *row) for seq, row in zip(accumulate(gaps), rows, strict=True)
    ]


def _mix_in_edge_cases(base_rows, edge_cases, rng):
    rows = list(base_rows)
    for row in edge_cases:
        rows.insert(rng.randrange(len(rows)), row)
    return rows


def _generate_arrival_times(count, rng):
    """Generate epoch microseconds with ties, gaps exactly at a time limit, and backward jumps."""
    deltas = [
        0,
        0,
        0,
        1,
        -1,
        250_000,
        250_000,
        500_000,
        500_000,
        -750_000,
        10**6,
        6 * 10**7,
    ]
    gaps = (
        600 * 10**6 if i % 40 == 39 else rng.choice(deltas) for i in range(count - 1)
    )
    return list(accumulate(gaps, initial=START_MS * 1000))


def _generate_event_time(index, rng):
    lag = rng.choice([0, 0, 0, 1, 65_000, 65_001, 3_600_000])
    return rng.choice(
        [START_MS + index // 2 * 60_000 - lag] * 12 + [0, 1, 11, START_MS // 1000]
    )


def _generate_readings(rng):
    rows = [
        (
            rng.choice(NAMES),
            rng.choice(AGES),
            rng.choice(TEMPS),
            _generate_event_time(i, rng),
            i // 30,
            time,
        )
        for i, time in enumerate(_generate_arrival_times(360, rng))
    ]
    before_1970 = [("b", 30, 38, -1, 0, -1), ("b", 30, 38, -3_600_001, 0, -1_500)]
    far_future = [
        ("z", 70, 38, 253_402_300_799_999 + offset, 99, rows[-1][-1])
        for offset in (0, 1)
    ]
    return _add_sequence_numbers(before_1970 + rows + far_future + rows[-3:], rng)


def _generate_messages(rng):
    def make_payload(index):
        fields = {
            "name": rng.choice(NAMES),
            "age": rng.choice(AGES),
            "temp": rng.choice([int, str])(rng.choice(TEMPS)),
            "ct": rng.choice([int, str])(_generate_event_time(index, rng)),
        }
        sampled_fields = dict(
            rng.sample(sorted(fields.items()), rng.choice([3, 4, 4, 4]))
        )
        return json.dumps(
            sampled_fields, ensure_ascii=index % 2 == 0, indent=rng.choice([None, 1])
        )

    payloads = _mix_in_edge_cases(
        map(make_payload, range(240)), EDGE_CASE_PAYLOADS, rng
    ) + ['{"ct":253402300799999}']
    topic_partitions = [("t1", 11), ("t11", 1), ("T1", 11), ("t1", 0), ("", 0)]
    keys = [None, "", "a", "b", "é🌿"]
    rows = [
        (
            *rng.choice(topic_partitions),
            2**33 + i * rng.choice([1, -1]),
            rng.choice(keys),
            text,
            time,
        )
        for i, (text, time) in enumerate(
            zip(payloads, _generate_arrival_times(len(payloads), rng), strict=True)
        )
    ]
    return _add_sequence_numbers(rows, rng)


def _generate_salary_lines(rng):
    def make_line(second):
        lag = rng.choice([0, 0, 0, 0, 1, 4, 5, 6, 14, 15, 30, 200, 400])
        time = datetime.fromtimestamp(START_MS // 1000 + second - lag, UTC)
        country = rng.choice(["X", "X", "X", "x", "X ", "", "Y"])
        return f"{country},{rng.choice(['n', 'm', ''])},{time:%Y%m%d%H%M%S},{rng.randint(-90, 60)}"

    seconds = accumulate(rng.choice([0, 0, 1, 1, 1, 2, 5, 30, 31]) for _ in range(300))
    lines = [
        "X,n,19691231235955,3",
        *_mix_in_edge_cases(map(make_line, seconds), EDGE_CASE_SALARY_LINES, rng),
    ]
    return _add_sequence_numbers([(text,) for text in lines], rng)


def _generate_device_lines(rng):
    def make_line(index):
        device = rng.choice(
            ["hot", "hot", " hot", "HOT", "d1", "d2", "d3", "ownerless", "u1"]
        )
        tick = index - rng.choice([0, 0, 50])
        return f"{device},{tick},{rng.choice([220, '', 219, *[221, 300] * 4])}"

    lines = _mix_in_edge_cases(map(make_line, range(300)), EDGE_CASE_DEVICE_LINES, rng)
    return _add_sequence_numbers([(text,) for text in lines], rng)


def _generate_owner_lines():
    chain = [
        f"c{owner * 7 % 23},link{owner + offset}"
        for owner in range(23)
        for offset in (0, 1)
    ]
    hot_device = [f"o{owner},hot" for owner in range(40)]
    hot_owner = [f"boss,d{device}" for device in range(40)]
    edge_cases = [
        "",
        "u1",
        "u1,",
        "u1, \t",
        ",d1",
        "u1,u2",
        " u1 , u2 ,x",
        "u2,u1",
        "🌿,HOT",
        "￮,HOT",
    ]
    return [(text,) for text in chain + hot_device + hot_owner + edge_cases]


def _generate_employees_and_departments(rng):
    codes = ["hot", "hot", "hot", "HOT", "hot ", "", None, "d1", "d2"]
    visits = [
        (rng.choice([*codes, "d9"]), rng.choice(NAMES), rng.choice(AGES))
        for _ in range(240)
    ]
    employees = _add_sequence_numbers(
        visits + [("nameless", None, 5), ("nameless", "", 6)], rng
    )
    seqs = {seq + rng.choice([0, 1]) for seq, *_ in rng.sample(employees[20:], 60)}
    updates = [
        (seq, rng.choice(codes), rng.choice([None, "", f"r{seq}"]))
        for seq in sorted(seqs)
    ]
    last_seq = employees[-1][0]
    return employees, [
        *updates,
        (last_seq + 5, "d1", None),
        (last_seq + 6, "unvisited", "r"),
    ]


def _generate_rule_updates(readings):
    """Generate rule updates with a seq at, between and after the readings. Some disable a rule."""
    rng = Random(9)
    bounds = [None, -INT_MAX - 1, -1, 33, 36, 37, 38, 41, 50, INT_MAX]
    seqs = {seq + rng.choice([0, 1]) for seq, *_ in rng.sample(readings[20:-20], 50)}
    rule_ids = [1, 2, 3, 11, 20]
    return [
        (
            seq,
            rng.choice(rule_ids),
            *rng.choices(bounds, k=2),
            rng.choice([None, f"c{seq}"]),
        )
        for seq in [*sorted(seqs), readings[-1][0] + 1]
    ]


def _generate_tables():
    rng = Random(7)
    employees, departments = _generate_employees_and_departments(rng)
    remarks = [
        "hot first",
        "",
        "d1",
        "d2, gone",
        " d9 shifted",
        "hot,second third",
        "HOT\tloud ,",
    ]
    readings = _generate_readings(rng)
    return {
        "readings": readings,
        "rule_updates": _generate_rule_updates(readings),
        "temp_messages": _generate_messages(rng),
        "temp_rules": [
            (1, 34, 38, "01"),
            (2, 32, 36, "02"),
            (3, 38, 42, "03"),
            (10, 40, 46, "04"),
            (11, 41, 42, None),
            (12, 45, None, "05"),
            (13, 39, 37, "06"),
            (-4, -INT_MAX - 1, 0, ""),
        ],
        "salary_lines": _generate_salary_lines(rng),
        "device_lines": _generate_device_lines(rng),
        "owner_lines": _generate_owner_lines(),
        "employees": employees,
        "departments": departments,
        "remark_lines": _add_sequence_numbers([(text,) for text in remarks], rng),
        "text_lines": _add_sequence_numbers([(text,) for text in TEXT_LINES], rng),
        "registry": _add_sequence_numbers(
            [(name,) for name in NAMES * 5 + ["x" * 40_000]], rng
        ),
    }


TABLES = _generate_tables()
