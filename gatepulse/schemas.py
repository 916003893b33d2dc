"""Schema definitions for the input feeds and their decoded records.

``seq`` is a row's sequence number within its feed: unique and increasing, with gaps allowed. It
alone defines arrival order, since DataFrame rows are unordered. ``ct`` is event time in epoch
milliseconds.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

READING_FIELDS = "seq bigint, name string, age int, temp int, ct bigint"
READING_COLUMNS = ("seq", "name", "age", "temp", "ct")
MESSAGE_ORIGIN_FIELDS = "topic string, partition_id int, msg_offset bigint"

READINGS = f"{READING_FIELDS}, batch_id bigint, received_at timestamp"
MESSAGES = f"seq bigint, {MESSAGE_ORIGIN_FIELDS}, msg_key string, payload string, received_at timestamp"
RULES = "id bigint, min_temp int, max_temp int, classify string"
RULE_UPDATES = "seq bigint, rule_id bigint, min_temp int, max_temp int, classify string"
LINES = "seq bigint, line string"
UNORDERED_LINES = "line string"
EMPLOYEES = "seq bigint, dep string, name string, age int"
DEPARTMENTS = "seq bigint, dep string, remark string"
REGISTRY = "id bigint, name string"


@cache
def parsed(schema: str) -> StructType:
    """Parse a DDL string into a ``StructType``."""
    return StructType.fromDDL(schema)


def of(df: DataFrame) -> str:
    """Return a DataFrame's schema as a DDL string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)


def column_names(schema: str) -> list[str]:
    return parsed(schema).fieldNames()


def select_fields(schema: str, columns: Collection[str]) -> str:
    """Return a DDL string containing only the fields named in ``columns``."""
    fields = (field for field in parsed(schema) if field.name in columns)
    return concat_schemas(
        *(f"{field.name} {field.dataType.simpleString()}" for field in fields)
    )


def concat_schemas(*schemas: str) -> str:
    """Concatenate DDL strings into a single schema, skipping empty ones."""
    return ", ".join(schema for schema in schemas if schema)


def empty(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    null_exprs = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in parsed(schema)
    ]
    return spark.range(1).selectExpr(*null_exprs).where("false")
