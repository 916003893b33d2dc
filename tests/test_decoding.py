"""Test the message decoder against Python's JSON parser on fuzzed synthetic payloads."""

from __future__ import annotations

import json
import re
from random import Random

from gatepulse import schemas
from gatepulse.functions.times import MAX_EPOCH_MS
from gatepulse.operators.decoding import MESSAGE_DECODER
from gatepulse.operators.messages import explode_attributes
from tests.awkward import EDGE_CASE_PAYLOADS
from tests.support import bag, create_df

VALID_FIELD_RANGES = {
    "age": range(-(2**31), 2**31),
    "temp": range(-(2**31), 2**31),
    "ct": range(MAX_EPOCH_MS + 1),
}


def decode(payload):
    """Return the reading's four fields, or the rejection reason if the payload is invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    if payload is None:
        return "no_payload"
    try:
        fields = json.loads(payload, parse_constant=reject_constant)
    except ValueError:
        return "not_object"
    if not isinstance(fields, dict):
        return "not_object"
    if not isinstance(fields.get("name"), str | None):
        return "bad_name"
    numbers = []
    for field, valid_range in VALID_FIELD_RANGES.items():
        text = "0" if fields.get(field) is None else str(fields[field])
        if not re.fullmatch("-?[0-9]+", text) or int(text) not in valid_range:
            return f"bad_{field}"
        numbers.append(int(text))
    return (fields.get("name"), *numbers)


def generate_corrupted_payloads(count):
    rng = Random(3)
    valid_payloads = [
        '{"ct":"1709101993000","temp":36,"name":"Ana \\"B\\" \\u00e9","age":76}',
        '{ "name" : "12", "x" : {"y":[1.5e3,true,null]}, "temp" : "-3", "ct" : 0 }',
    ]
    noise = '{}[]",:\\ \n\x0c0-+.eé/\x00'
    for _ in range(count):
        characters = list(rng.choice(valid_payloads))
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(characters) + 1)
            characters[pos : pos + rng.randint(0, 2)] = rng.sample(
                noise, rng.randint(0, 1)
            )
        yield "".join(characters)


def create_messages_df(spark, payloads):
    rows = [(seq, "t", 0, 0, None, text, 0) for seq, text in enumerate(payloads)]
    return create_df(spark, schemas.MESSAGES, rows)


def decoded(spark, payloads):
    messages_df = create_messages_df(spark, payloads)
    records, rejects = map(bag, MESSAGE_DECODER.split(messages_df))
    assert records == bag(MESSAGE_DECODER.records(messages_df))
    assert rejects == bag(MESSAGE_DECODER.rejects(messages_df))
    results_by_seq = {row[0]: row[1:5] for row in records} | {
        row[0]: row[-1] for row in rejects
    }
    return [results_by_seq[seq] for seq in range(len(payloads))]


def test_decoder_matches_strict_json_parser(spark):
    payloads = [*EDGE_CASE_PAYLOADS, *generate_corrupted_payloads(20_000)]
    for text, actual in zip(payloads, decoded(spark, payloads), strict=True):
        assert actual == decode(text), text


def test_oversized_payloads_match_strict_json_parser(spark):
    oversized_prefix = '{"big":' + "7" * 1001 + ","
    payloads = [
        text.replace("{", oversized_prefix, 1) for text in EDGE_CASE_PAYLOADS if text
    ]
    payloads += [
        oversized_prefix + text[1:] for text in generate_corrupted_payloads(5_000)
    ]
    assert decoded(spark, payloads) == list(map(decode, payloads))


def test_ignored_fields_may_exceed_fast_parser_limits(spark):
    fields = [
        ("number", "9" * 5001),
        ("nested", "[" * 998 + "]" * 998),
        ("deeper", '{"a":[' * 20_000 + '"x y"' + "]}" * 20_000),
        ("n" * 50_001, "1.50"),
    ]
    payloads = [
        f'{{"name":"\\u00e9", "{name}": {value}, "age":3}}' for name, value in fields
    ]
    assert decoded(spark, payloads) == [("é", 3, 0, 0)] * len(fields)
    assert bag(explode_attributes(create_messages_df(spark, payloads))) == bag(
        (seq, *entry)
        for seq, ignored_field in enumerate(fields)
        for entry in [ignored_field, ("name", "é"), ("age", "3")]
    )
    oversized_payloads = [f'{{"{field}":{"1" * 1001}}}' for field in ("age", "name")]
    assert decoded(spark, oversized_payloads) == ["bad_age", "bad_name"]


def test_optimized_plan_parses_payload_once(spark, sample_dir):
    df = spark.read.parquet(f"{sample_dir}/temp_messages.parquet")
    plan = (
        MESSAGE_DECODER.records(df)
        .where("age > 10")
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert plan.toString().count("StructField(items") == 1
