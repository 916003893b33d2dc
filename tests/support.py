"""Helpers for building input tables and comparing results."""

from __future__ import annotations

import os
import time
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from gatepulse.plans.inputs import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def create_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples. Timestamps are given in epoch microseconds."""
    fields = [field.split() for field in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[data_type])
            for i, (name, data_type) in enumerate(fields)
        }
    )


def create_df(spark, schema: str, rows):
    return spark.createDataFrame(create_arrow_table(schema, list(rows)))


def add_parquet_file(directory: Path, schema: str, rows) -> str:
    """Atomically add a Parquet file to a directory and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    existing_mtimes = [path.stat().st_mtime for path in directory.iterdir()]
    filename = f"part-{len(existing_mtimes):03}.parquet"
    pq.write_table(create_arrow_table(schema, list(rows)), directory / f"_{filename}")
    # The file stream source orders files by modification time, so each mtime must be unique.
    mtime = max(time.time(), max(existing_mtimes, default=0) + 0.01)
    os.utime(directory / f"_{filename}", (mtime, mtime))
    (directory / f"_{filename}").rename(directory / filename)
    return str(directory)


def write_tables(directory: Path, tables) -> str:
    """Write each table as two Parquet files, both with rows out of arrival order."""
    for name, rows in tables.items():
        for part in (rows[::-2], rows[-2::-2]):
            add_parquet_file(directory / f"{name}.parquet", TABLE_SCHEMAS[name], part)
    return str(directory)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def bag(rows) -> Counter:
    """Return the rows of a DataFrame, Arrow table or list as a multiset of tuples."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = [row.values() for row in rows.to_pylist()]
    return Counter(tuple(map(_to_comparable, row)) for row in rows)


def _to_comparable(value):
    if isinstance(value, datetime):
        return (value - datetime.fromtimestamp(0, UTC)) // timedelta(microseconds=1)
    return repr(value) if isinstance(value, list) else value


def assert_results_equal(result_df, expected: pa.Table) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    actual = result_df.toArrow()
    assert actual.column_names == expected.column_names
    for left, right in zip(actual.schema.types, expected.schema.types, strict=True):
        assert left == right or (pa.types.is_list(left) and pa.types.is_list(right))
    extra = bag(actual) - bag(expected)
    missing = bag(expected) - bag(actual)
    assert (
        not extra and not missing
    ), f"surplus {list(extra)[:5]}, missing {list(missing)[:5]}"


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
