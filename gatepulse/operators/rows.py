"""Generic DataFrame helpers for routing, unions, deduplication and range expansion."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

RANGE_CHUNK_SIZE = 100_000


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, blocking predicate pushdown so that each is evaluated once per row.

    The optimizer inlines a projected expression into every filter that references it. It can't
    push such a filter below a generator, so a single-row generator prevents the re-evaluation.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))


def route(rows: DataFrame, routes: Mapping[str, Column]) -> DataFrame:
    """Emit one copy of each row per matching route, with the route name in the ``route`` column."""
    matched_routes = array(
        *(when(condition, name) for name, condition in routes.items())
    )
    return rows.select(explode(matched_routes).alias("route"), "*").where(
        "route IS NOT NULL"
    )


def union_feeds(
    feeds: Mapping[str, DataFrame], fill: Mapping[str, object] | None = None
) -> DataFrame:
    """Union feeds by column name, keeping duplicates, with each row's source in the ``feed`` column.

    ``fill`` gives default values for columns missing from a feed; existing nulls are preserved.
    """

    def tag_feed(name: str, rows: DataFrame) -> DataFrame:
        missing = {
            key: value for key, value in (fill or {}).items() if key not in rows.columns
        }
        default_cols = (lit(value).alias(key) for key, value in missing.items())
        return rows.select(lit(name).alias("feed"), "*", *default_cols)

    return reduce(
        DataFrame.unionByName, (tag_feed(name, rows) for name, rows in feeds.items())
    )


def get_latest_per_key(rows: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order``.

    Partial aggregation means that each task shuffles only one row per key.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    if not value_cols:
        return rows.distinct()
    sort_key = order[0] if len(order) == 1 else struct(*order)
    latest = max_by(struct(*value_cols), sort_key).alias("_winner")
    return (
        rows.groupBy(*keys).agg(latest).select(*keys, "_winner.*").select(*rows.columns)
    )


def semi_join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key occurs in ``other``, using null-safe equality."""
    distinct_keys = (
        other.select(*keys).distinct().select(struct(*keys).alias("_wanted"))
    )
    join_condition = [col(key).eqNullSafe(col("_wanted")[key]) for key in keys]
    return rows.join(distinct_keys, join_condition, "left_semi")


def explode_range(
    rows: DataFrame,
    low: Column,
    high: Column,
    output_col: str,
    chunk: int = RANGE_CHUNK_SIZE,
) -> DataFrame:
    """Explode each row into one row per integer from ``low`` to ``high``, stored in ``output_col``.

    Both bounds are inclusive. Long ranges are split into chunks and repartitioned before exploding.
    """
    chunk_starts = sequence(low.cast("bigint"), high.cast("bigint"), lit(chunk))
    chunks = rows.where(low <= high).withColumn("_from", explode(chunk_starts))
    # Use an explicit partition count, or AQE would coalesce these few rows that are costly to expand.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = chunks.repartition(num_partitions, *chunks.columns)
    values = sequence("_from", least(col("_from") + (chunk - 1), high))
    return repartitioned.withColumn(output_col, explode(values)).drop("_from")


def assign_writers(
    rows: DataFrame, num_writers: int, strategy: str = "even"
) -> DataFrame:
    """Add ``writer_id``, the target output for each row, without shuffling.

    ``even`` assigns rows round-robin within each task, ``random`` assigns them by a hash of ``seq``
    (so that task retries are deterministic), and ``single`` assigns all rows to output 0.
    """
    if num_writers < 1:
        raise ValueError("At least one writer is needed.")
    index_in_partition = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    strategies = {
        "even": index_in_partition + spark_partition_id(),
        "random": xxhash64("seq"),
        "single": lit(0),
    }
    if strategy not in strategies:
        raise ValueError(
            f"Unknown spread {strategy!r}; choose from {sorted(strategies)}."
        )
    return rows.withColumn(
        "writer_id", pmod(strategies[strategy], lit(num_writers)).cast("int")
    )
