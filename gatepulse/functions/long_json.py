"""Strict fallback parser for JSON objects that exceed the limits of Spark's parser.

Spark rejects very long numbers, field names and strings, as well as deep nesting. This parser uses
an explicit stack and never converts numbers, so it has no such limits. It runs as a Python UDF, so
pass it only the few values that need it, and null for the rest.
"""

from __future__ import annotations

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, octet_length, when
from pyspark.sql.pandas.types import from_arrow_type

# Shorter input cannot hit any of Spark's parser limits, the lowest of which are 1,000 characters
# per number and 1,000 levels of nesting.
MIN_LONG_JSON_BYTES = 1000

_JSON_WHITESPACE = " \t\r\n"
_TOKEN_PATTERN = re.compile(
    r"""[ \t\r\n]*+(?:
        (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
        |(?P<scalar>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)
        |(.))""",
    re.VERBOSE | re.DOTALL,
)
_VALUE_START_TOKENS = {"string", "scalar", "{", "["}
_CLOSING_BRACKETS = {"{": "}", "[": "]"}
_PARSED_OBJECT_TYPE = pa.struct(
    {"fields": pa.map_(pa.string(), pa.string()), "strings": pa.list_(pa.string())}
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def may_exceed_limits(text: Column) -> Column:
    return octet_length(text) >= MIN_LONG_JSON_BYTES


def null_parsed_object() -> Column:
    """Return a null with the result type of ``parse_long_object``, for plans that skip the UDF."""
    return lit(None).cast(from_arrow_type(_PARSED_OBJECT_TYPE))


def parse_long_object(text: Column, native_result: Column) -> Column:
    """Reparse long JSON strings for which Spark's own parse, ``native_result``, is null.

    Returns a struct of ``fields``, a map of the top-level values as strings, and ``strings``, the
    keys whose values are JSON strings. The result is null for all other rows and for non-objects.
    """

    def parse(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return pa.nulls(len(texts), _PARSED_OBJECT_TYPE)
        raw_values = texts.cast(pa.large_binary()).to_pylist()
        objects = [
            raw and _parse_json_object(raw.decode(errors="replace"))
            for raw in raw_values
        ]
        return pa.array(objects, _PARSED_OBJECT_TYPE)

    needs_fallback = native_result.isNull() & may_exceed_limits(text)
    return arrow_udf(parse, from_arrow_type(_PARSED_OBJECT_TYPE))(
        when(needs_fallback, text)
    )


def _parse_json_object(text: str) -> dict | None:
    members = _members(text)
    if members is None:
        return None
    string_keys = [name for name, value in members.items() if value.startswith('"')]
    fields = {
        name: None if value == "null" else value for name, value in members.items()
    }
    fields |= {name: _unescape_string(fields[name]) for name in string_keys}
    return {"fields": fields, "strings": string_keys}


def _members(text: str) -> dict[str, str] | None:
    """Map each top-level key to its last value as minified JSON.

    Returns None unless ``text`` is exactly one JSON object.
    """
    members: dict[str, list[str]] = {}
    bracket_stack, expected_types, expects_key, tokens = [], {"{"}, False, []
    for match in _TOKEN_PATTERN.finditer(text.rstrip(_JSON_WHITESPACE)):
        token = match[match.lastindex]
        token_type = match.lastgroup or token
        is_top_level = len(bracket_stack) == 1
        if token_type not in expected_types:
            return None
        if expects_key and token_type == "string" and is_top_level:
            tokens = members[_unescape_string(token)] = []
        elif not (is_top_level and token_type in (":", ",", "}")):
            tokens.append(token)

        if token_type in ("{", "[", ","):
            bracket_stack += _CLOSING_BRACKETS.get(token_type, "")
            expects_key = bracket_stack[-1] == "}"
            expected_types = ({"string"} if expects_key else _VALUE_START_TOKENS) | {
                _CLOSING_BRACKETS.get(token_type)
            }
        elif token_type == ":":
            expected_types = _VALUE_START_TOKENS
        elif expects_key and token_type == "string":
            expected_types, expects_key = {":"}, False
        else:
            if token_type in ("}", "]"):
                bracket_stack.pop()
            expected_types = {",", bracket_stack[-1]} if bracket_stack else set()
            expects_key = False
    return (
        None
        if expected_types
        else {name: "".join(tokens) for name, tokens in members.items()}
    )


def _unescape_string(literal: str) -> str:
    """Decode a JSON string literal, replacing unpaired surrogates with ``?`` as the JVM does."""
    return json.loads(literal).encode(errors="replace").decode()
