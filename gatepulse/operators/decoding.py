"""Parse raw messages and lines into typed records, with a reject reason for each invalid row."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    when,
)

from gatepulse import schemas
from gatepulse.functions import json, times
from gatepulse.functions.long_json import (
    may_exceed_limits,
    parse_long_object,
    null_parsed_object,
)
from gatepulse.functions.text import (
    split_comma_fields,
    parse_strict_integer,
    tokens,
    trimmed,
)
from gatepulse.operators.rows import with_columns_no_pushdown
from gatepulse.workspace import cache_or_materialize

# The level that a meter reports in normal operation. Meters may omit it.
DEFAULT_DEVICE_LEVEL = 220

_NEEDS_REPARSE = "unsure"


@dataclass(frozen=True)
class Decoder:
    """Parses and validates one type of raw row. Supports batch and streaming DataFrames."""

    # Adds the typed columns and ``reason``, which is null for a valid row.
    check: Callable[[DataFrame], DataFrame]
    raw_schema: str
    record_schema: str
    reject_schema: str
    # Fast path for ``check``. The few rows that it can't validate get the reason _NEEDS_REPARSE.
    quick_check: Callable[[DataFrame], DataFrame] | None = None

    @property
    def columns(self) -> list[str]:
        """The record columns, followed by the reject-only columns."""
        combined_schema = schemas.concat_schemas(self.record_schema, self.reject_schema)
        return list(dict.fromkeys(schemas.column_names(combined_schema)))

    def keeping(self, *columns: str) -> Decoder:
        """Return a decoder with the same validation that projects its records to ``columns``."""
        return replace(
            self, record_schema=schemas.select_fields(self.record_schema, columns)
        )

    def records(self, raw: DataFrame) -> DataFrame:
        """Return the valid rows as typed records."""
        return self._records(self.check(raw))

    def rejects(self, raw: DataFrame) -> DataFrame:
        """Return the invalid rows with their raw text and the first applicable reject reason."""
        return self._rejects(self.check(raw))

    def split(self, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return records and rejects from a single decoding pass, persisted for reuse."""
        record_columns = schemas.column_names(self.record_schema)
        reject_columns = [
            when(isnotnull("reason"), col(name)).alias(name)
            for name in self.columns[len(record_columns) :]
        ]

        def persist_decoded(validated: DataFrame) -> DataFrame:
            return cache_or_materialize(
                validated.select(*record_columns, *reject_columns), "decoded"
            )

        decoded = persist_decoded((self.quick_check or self.check)(raw))
        needs_reparse = col("reason").eqNullSafe(_NEEDS_REPARSE)
        if self.quick_check and decoded.where(needs_reparse).count():
            to_reparse = decoded.where(needs_reparse).select(
                [name for name in raw.columns if name in decoded.columns]
            )
            decoded = decoded.where(~needs_reparse).union(
                persist_decoded(self.check(to_reparse))
            )
        return self._records(decoded), self._rejects(decoded)

    def _records(self, validated: DataFrame) -> DataFrame:
        return validated.where("reason IS NULL").select(
            schemas.column_names(self.record_schema)
        )

    def _rejects(self, validated: DataFrame) -> DataFrame:
        return validated.where("reason IS NOT NULL").select(
            schemas.column_names(self.reject_schema)
        )


def _first_reject_reason(**conditions: Column) -> Column:
    return coalesce(
        *(when(condition, reason) for reason, condition in conditions.items())
    )


def _validate_messages(messages: DataFrame, reads_long: bool = True) -> DataFrame:
    """Parse JSON object payloads with a string ``name`` and integer ``age``, ``temp`` and ``ct``.

    Integers may be quoted. Missing or null fields default to null for the name and 0 for numbers.
    """
    payload = col("payload")
    body = col("_body")
    long_body = col("_long_body")
    fields = ("name", "age", "temp", "ct")
    name, age, temp, ct = (
        coalesce(body[field], long_body["fields"][field]) for field in fields
    )
    parsed = with_columns_no_pushdown(
        messages, _body=json.parse_object(payload, fields)
    )
    fallback_body = (
        parse_long_object(payload, body) if reads_long else null_parsed_object()
    )
    typed = with_columns_no_pushdown(
        parsed.withColumn("_long_body", fallback_body),
        age=parse_strict_integer(coalesce(age, lit("0")), "int", signs="-"),
        temp=parse_strict_integer(coalesce(temp, lit("0")), "int", signs="-"),
        ct=parse_strict_integer(coalesce(ct, lit("0")), "bigint", signs="-"),
    )
    name_is_string = coalesce(
        array_contains(long_body["strings"], "name"),
        json.is_string_field(payload, "name", name),
    )
    reason = _first_reject_reason(
        no_payload=payload.isNull(),
        not_object=body.isNull() & long_body.isNull(),
        bad_name=name.isNotNull() & ~name_is_string,
        bad_age=isnull("age"),
        bad_temp=isnull("temp"),
        bad_ct=isnull("ct") | ~col("ct").between(0, times.MAX_EPOCH_MS),
    )
    return typed.withColumns({"name": name, "reason": reason}).drop(
        "_body", "_long_body"
    )


def _validate_messages_in_jvm(messages: DataFrame) -> DataFrame:
    """Validate in the JVM only, flagging payloads that may have hit a size limit for reparsing."""
    needs_reparse = (col("reason") == "not_object") & may_exceed_limits(col("payload"))
    validated = _validate_messages(messages, reads_long=False)
    return validated.withColumn(
        "reason", when(needs_reparse, _NEEDS_REPARSE).otherwise(col("reason"))
    )


def _validate_salary_lines(lines: DataFrame) -> DataFrame:
    """Parse ``country,name,yyyyMMddHHmmss,salary`` lines in UTC, without trimming or quoting."""
    country, name, time, salary = split_comma_fields(col("line"), 4)
    fields = with_columns_no_pushdown(
        lines, country=country, name=name, _time=time, _salary=salary
    )
    typed = with_columns_no_pushdown(
        fields,
        ct=times.parse_time(col("_time"), times.COMPACT_SECOND),
        salary=parse_strict_integer(col("_salary"), "bigint"),
    )
    reason = _first_reject_reason(
        too_few_fields=isnull("_salary"),
        bad_time=isnull("ct"),
        bad_salary=isnull("salary"),
    )
    return typed.withColumn("reason", reason).drop("_time", "_salary")


def _validate_device_lines(lines: DataFrame) -> DataFrame:
    """Parse and trim ``device,tick,value`` fields. An empty value defaults to the normal level."""
    device, tick, value = map(trimmed, split_comma_fields(col("line"), 3))
    fields = with_columns_no_pushdown(lines, device_id=device, _tick=tick, _value=value)
    level = col("_value")
    typed = with_columns_no_pushdown(
        fields,
        dt=parse_strict_integer(col("_tick"), "int"),
        device_value=when(level == "", DEFAULT_DEVICE_LEVEL).otherwise(
            parse_strict_integer(level, "int")
        ),
    )
    reason = _first_reject_reason(
        too_few_fields=level.isNull(),
        bad_dt=isnull("dt"),
        bad_value=isnull("device_value"),
    )
    return typed.withColumn("reason", reason).drop("_tick", "_value")


def _validate_owner_lines(lines: DataFrame) -> DataFrame:
    """Parse and trim ``owner,device`` fields. The device must not be empty."""
    uid, device = map(trimmed, split_comma_fields(col("line"), 2))
    reason = _first_reject_reason(
        no_device=isnull("device_id") | (col("device_id") == "")
    )
    return with_columns_no_pushdown(lines, uid=uid, device_id=device).withColumn(
        "reason", reason
    )


def _validate_remark_lines(lines: DataFrame) -> DataFrame:
    """Parse the first two tokens of each line as a code and its remark."""
    words = col("_tokens")
    typed = with_columns_no_pushdown(lines, _tokens=tokens(col("line"))).withColumns(
        {"code": get(words, 0), "remark": get(words, 1)}
    )
    reason = _first_reject_reason(too_few_tokens=isnull("remark"))
    return typed.withColumn("reason", reason).drop("_tokens")


MESSAGE_DECODER = Decoder(
    _validate_messages,
    raw_schema=schemas.MESSAGES,
    record_schema=f"{schemas.READING_FIELDS}, {schemas.MESSAGE_ORIGIN_FIELDS}, received_at timestamp",
    reject_schema=f"seq bigint, {schemas.MESSAGE_ORIGIN_FIELDS}, payload string, reason string",
    quick_check=_validate_messages_in_jvm,
)
SALARY_DECODER = Decoder(
    _validate_salary_lines,
    raw_schema=schemas.LINES,
    record_schema="seq bigint, country string, name string, ct bigint, salary bigint",
    reject_schema=f"{schemas.LINES}, reason string",
)
DEVICE_DECODER = Decoder(
    _validate_device_lines,
    raw_schema=schemas.LINES,
    record_schema="seq bigint, device_id string, dt int, device_value int",
    reject_schema=f"{schemas.LINES}, reason string",
)
OWNER_DECODER = Decoder(
    _validate_owner_lines,
    raw_schema=schemas.UNORDERED_LINES,
    record_schema="uid string, device_id string",
    reject_schema=f"{schemas.UNORDERED_LINES}, reason string",
)
REMARK_DECODER = Decoder(
    _validate_remark_lines,
    raw_schema=schemas.LINES,
    record_schema="seq bigint, code string, remark string",
    reject_schema=f"{schemas.LINES}, reason string",
)
