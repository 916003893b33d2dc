"""Test column functions against known values and Python's standard library."""

from __future__ import annotations

import hashlib
import json
from datetime import UTC, datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, md5

from gatepulse.functions import digests, text, times
from gatepulse.functions.json import object_entries, parse_records, to_json_record
from tests.support import bag, create_df


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="string"):
        df = create_df(spark, f"at int, value {data_type}", enumerate(values))
        return [
            row[1]
            for row in sorted(df.select("at", column_fn(F.col("value"))).collect())
        ]

    return evaluate


def test_tokens(apply):
    cases = {
        "a, b,,": ["a", "", "b"],
        "": [""],
        " a": ["", "a"],
        ",,": [],
        "a\n": ["a"],
    }
    assert apply(text.tokens, [*cases, None]) == [*cases.values(), None]


def test_parse_strict_integer(apply):
    cases = {"+7": 7, "-007": -7, "2147483647": 2**31 - 1}
    cases |= dict.fromkeys(
        ["", "-", " 7", "7\n", "7.0", "1e1", "٧", "2147483648", None]
    )
    assert apply(lambda value: text.parse_strict_integer(value, "int"), cases) == list(
        cases.values()
    )


def test_full_match_anchors_every_alternative(apply):
    names = ["a", "bc", "ab", "a\n", None]
    assert (
        apply(lambda name: text.is_full_match(name, "a|bc"), names)
        == [True] * 2 + [False] * 3
    )


@pytest.mark.parametrize(
    ("time_format", "pattern"),
    list(
        zip(
            times.FORMATS,
            [
                "%Y%m%d%H%M%S",
                "%Y%m%d%H%M",
                "%Y%m%d%H",
                "%Y%m%d",
                "%Y-%m-%d %H:%M:%S",
                "%Y-%m-%d",
            ],
            strict=True,
        )
    ),
)
def test_formats_and_parses_times_in_utc(apply, time_format, pattern):
    rng = Random(1)
    midnights = [
        rng.randrange(1, times.MAX_EPOCH_MS // times.DAY) * times.DAY for _ in range(50)
    ]
    instants = [0, times.MAX_EPOCH_MS, *midnights, *(ms - 1 for ms in midnights)]
    instants += [rng.randrange(times.MAX_EPOCH_MS) for _ in range(200)]
    epoch = datetime.fromtimestamp(0, UTC)
    texts = [(epoch + timedelta(milliseconds=ms)).strftime(pattern) for ms in instants]
    floored = [
        datetime.strptime(t, pattern).replace(tzinfo=UTC).timestamp() * 1000
        for t in texts
    ]

    invalid = [-1, times.MAX_EPOCH_MS + 1, -(2**63), 2**63 - 1, None]
    formatted = apply(
        lambda ms: times.format_time(ms, time_format), instants + invalid, "bigint"
    )
    assert formatted == texts + [None] * len(invalid)
    assert apply(lambda col: times.parse_time(col, time_format), texts) == floored


def test_rejects_unknown_time_format(spark):
    with pytest.raises(ValueError, match="Unknown time format"):
        times.format_time(lit(0), "dd.MM.yyyy")


def test_next_tick_is_strictly_after_input(apply):
    arrival_times = [1000, 2000, 11_000, -9000]
    ticks = apply(
        lambda ms: times.next_tick(ms, 10_000, 2_000), arrival_times, "bigint"
    )
    assert ticks == [2000, 12_000, 12_000, -8000]


@pytest.mark.parametrize(
    "algorithm", ["MD5", "SHA-1", "SHA-224", "SHA-256", "SHA-384", "SHA-512"]
)
def test_hex_digest_matches_hashlib(apply, algorithm):
    texts = ["", "é🌿"]
    hashlib_name = algorithm.replace("-", "")
    expected = [
        hashlib.new(hashlib_name, value.encode()).hexdigest() for value in texts
    ]
    assert apply(lambda col: digests.hex_digest(col, algorithm), texts) == expected


def test_message_key_and_key_hash(apply):
    keys = apply(
        lambda name: digests.message_key(name, lit(1_700_000_000_000)), ["Ana", None]
    )
    assert keys == [hashlib.md5(b"Ana1700000000000").hexdigest(), None]
    hashes = apply(lambda key: digests.digest_hash(md5(key)), "abc")
    assert hashes == [1561023766, 2092918604, 1673356035]


def test_key_hash_matches_producer_string_hash(apply):
    def compute_reference_hash(key):
        hash_code = 0
        for character in hashlib.md5(key.encode()).hexdigest():
            hash_code = (31 * hash_code + ord(character) + 2**31) % 2**32 - 2**31
        return abs(hash_code)

    keys = ["", "é🌿", *map(str, range(200))]
    hashes = apply(lambda key: digests.digest_hash(md5(key)), [*keys, None])
    assert hashes == [*map(compute_reference_hash, keys), None]


def test_key_hash_slices_digest_as_binary(spark):
    hashed_df = create_df(spark, "digest string", []).select(
        digests.digest_hash(F.col("digest"))
    )
    assert hashed_df.columns[0].count("substr(CAST(digest AS BINARY)") == 32


def test_records_round_trip_through_json(spark):
    records = [(None, -1, 2**63 - 1), ('\x00\x1f"\\\n <é🌿', None, None)]
    df = create_df(spark, "name string, age int, ct bigint", records)
    json_df = df.select(to_json_record(df, df.columns))
    assert json.loads(json_df.first()[0]) == {
        "name": None,
        "age": -1,
        "ct": str(2**63 - 1),
    }
    assert bag(parse_records(json_df, df.schema)) == bag(records)


def test_object_entries_preserves_json_literals(apply):
    cases = {
        '{"a":1.50,"b":-0,"c":1E+400,"d":123456789012345678901234567890}': {
            "a": "1.50",
            "b": "-0",
            "c": "1E+400",
            "d": "123456789012345678901234567890",
        },
        '{"n" : { "z" : [ 1.0, "\\u00e9 🌿\\\\" ], "a" : { } }, "s":"7 [\\"{", "t":true}': {
            "n": '{"z":[1.0,"\\u00e9 🌿\\\\"],"a":{}}',
            "s": '7 ["{',
            "t": "true",
        },
        '{"a":[],"b":1,"a":null}': {"a": None, "b": "1"},
        json.dumps({"long": ['\\"' * 50_000]}): {"long": json.dumps(['\\"' * 50_000])},
    }
    results = apply(object_entries, cases)
    assert [sorted(map(tuple, entries)) for entries in results] == [
        sorted(fields.items()) for fields in cases.values()
    ]
