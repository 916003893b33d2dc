"""Strict JSON parsing, and JSON serialisation of published records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    col,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def to_json_record(df: DataFrame, columns: Sequence[str]) -> Column:
    """Serialise the given columns as a JSON object.

    Null fields are included, and 64-bit integers are quoted so consumers don't lose precision.
    """
    dtypes = dict(df.dtypes)
    fields = [
        col(name).cast("string").alias(name) if dtypes[name] == "bigint" else name
        for name in columns
    ]
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def parse_records(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse a single-column DataFrame of flat JSON into ``schema``. Numbers may be quoted."""
    fields_df = lines_df.select(
        from_json(lines_df[0], "map<string,string>").alias("fields")
    )
    typed_cols = (
        col("fields")[field.name].cast(field.dataType).alias(field.name)
        for field in schema
    )
    return fields_df.select(*typed_cols)


def parse_object(text: Column, fields: Sequence[str] = ()) -> Column:
    """Parse a JSON object into a struct of string ``fields``, or a string map if none are given.

    Returns null unless ``text`` is exactly one standard JSON object. ``from_json`` ignores trailing
    content, so the input is wrapped in an array between two sentinels containing its hash. The
    sentinels parse as the first and third elements only if the input is a single complete value.
    """
    text_hash = xxhash64(text).cast("string")
    envelope = concat(
        *(lit('{"items":[{"_seal":"'), text_hash, lit('"},')),
        text,
        *(lit(',{"_seal":"'), text_hash, lit('"}]}')),
    )
    fields_ddl = ", ".join(f"`{name}`: string" for name in (*fields, "_seal"))
    item_type = f"struct<{fields_ddl}>" if fields else "map<string, string>"

    def extract_payload(parsed: Column) -> Column:
        items = parsed["items"]
        sentinels_match = (get(items, 0)["_seal"] == text_hash) & (
            get(items, 2)["_seal"] == text_hash
        )
        return when(parsed["corrupt"].isNull() & sentinels_match, items[1])

    parsed = from_json(
        envelope, f"items array<{item_type}>, corrupt string", _STANDARD_JSON
    )
    return _evaluate_once(parsed, extract_payload)


def is_string_field(text: Column, field: str, value: Column) -> Column:
    """Check whether ``field`` of the JSON object ``text``, parsed as ``value``, is a JSON string.

    Spark can read any JSON value as a string. The object only needs to be reparsed when ``value``
    could be a number, a boolean or a nested value.
    """
    field_type = schema_of_variant(from_json(text, f"`{field}` variant")[field])
    return ~value.rlike(r'\A(?:[-0-9"\[{]|true\z|false\z)') | field_type.eqNullSafe(
        "STRING"
    )


def object_entries(text: Column) -> Column:
    """Return a JSON object's top-level fields as a (key, value) array, or null for other input.

    Strings are unescaped. Numbers and nested values are preserved verbatim, except for whitespace
    between tokens. For duplicate keys, the last value is kept.
    """
    needs_quoting = text.rlike(r":\s*+(?:[\[{]|-0|-?[0-9]++[.eE])")

    def to_entries(fields: Column) -> Column:
        verbatim = from_json(_quote_values(text), "map<string,string>")
        return map_entries(
            when(fields.isNotNull() & needs_quoting, verbatim).otherwise(fields)
        )

    parsed = _evaluate_once(parse_object(text), to_entries)
    return _evaluate_once(parsed, _deduplicate_map_entries)


def _evaluate_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return transform(array(value), func)[0]


def _deduplicate_map_entries(entries: Column) -> Column:
    keys = entries["key"]
    num_keys = size(keys)
    deduplicated = F.filter(
        entries,
        lambda entry, i: ~array_contains(F.slice(keys, i + 2, num_keys), entry["key"]),
    )
    return when(size(array_distinct(keys)) < num_keys, deduplicated).otherwise(entries)


def _quote_values(text: Column) -> Column:
    """Quote the numbers and nested values in a valid JSON object so they are parsed verbatim."""

    def append_chunk(acc: Column, chunk: Column) -> Column:
        depth_delta = (
            when(chunk.isin("{", "["), 1).when(chunk.isin("}", "]"), -1).otherwise(0)
        )
        depth = acc["depth"]
        minified = regexp_replace(chunk, rf"({_JSON_STRING_PATTERN})|\s++", "$1")
        number_pattern = (
            rf'\G((?:{_JSON_STRING_PATTERN}|[^"0-9-])*+)([0-9-][0-9.eE+-]*+)'
        )
        quoted = (
            when((depth == 1) & (depth_delta == 1), concat(lit('"'), chunk))
            .when((depth == 2) & (depth_delta == -1), concat(chunk, lit('"')))
            .when(depth >= 2, regexp_replace(minified, r'["\\]', r"\\$0"))
            .otherwise(regexp_replace(chunk, number_pattern, '$1"$2"'))
        )
        return struct(
            (depth + depth_delta).alias("depth"),
            concat(acc["text"], quoted).alias("text"),
        )

    bracket_or_text_pattern = rf'[\[\]{{}}]|(?:{_JSON_STRING_PATTERN}|[^"\[\]{{}}])++'
    chunks = regexp_extract_all(text, lit(bracket_or_text_pattern), 0)
    initial_value = struct(lit(0).alias("depth"), lit("").alias("text"))
    return aggregate(chunks, initial_value, append_chunk, lambda acc: acc["text"])
