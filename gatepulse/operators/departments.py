"""Employee visit metrics and department remark lookups. Department codes must match exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
)

from gatepulse.operators.joins import DimensionLookup, join_as_of
from gatepulse.operators.running import ScanFn, count, running

UNKNOWN_REMARK = "unknown"


def _has_name() -> Column:
    return col("name") != ""


def _resolve_remark(default: str = UNKNOWN_REMARK) -> Column:
    """Return the matched update's remark, even if null, or ``default`` if there is no match."""
    return (
        when(isnull("update"), default).otherwise(col("update.remark")).alias("remark")
    )


def get_latest_updates(updates: DataFrame, key: str = "dep") -> DataFrame:
    """Return the latest remark for each code, wrapped in the ``update`` struct."""
    valid_updates = updates.where(isnotnull(key))
    return valid_updates.groupBy(key).agg(
        max_by(struct("remark"), "seq").alias("update")
    )


def join_latest_remark(
    employees: DataFrame, remarks: DimensionLookup, default: str = UNKNOWN_REMARK
) -> DataFrame:
    """Add ``remark`` from a lookup built on ``get_latest_updates``."""
    return remarks.enrich(employees).select(
        *employees.columns, _resolve_remark(default)
    )


def join_remark_as_of(
    employees: DataFrame, updates: DataFrame, scan: ScanFn = running
) -> DataFrame:
    """Add the ``remark`` in effect when each record arrived, and the ``update_seq`` that set it."""
    joined = join_as_of(employees, updates, "dep", ["remark"], scan)
    return joined.select(
        *employees.columns, _resolve_remark(), col("update.seq").alias("update_seq")
    )


def running_visits(employees: DataFrame, scan: ScanFn = running) -> DataFrame:
    """Emit the department's running count of named visits for every record, named or not."""
    visits = employees.select("seq", "dep", _has_name().alias("_named"))
    return scan(visits, ["dep"], ["seq"], {"pv": count(col("_named"))}).drop("_named")


def summarize_visits(employees: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each department's named visits, distinct visitors, age range and latest remark."""
    visitors = employees.withColumn("visitor", when(_has_name(), col("name")))
    metrics = visitors.groupBy("dep").agg(
        F.count("visitor").alias("pv"),
        count_distinct("visitor").alias("uv"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
    )
    joined = metrics.join(get_latest_updates(updates), "dep", "left")
    return joined.select("dep", _resolve_remark(), "pv", "uv", "min_age", "max_age")
