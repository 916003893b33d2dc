"""Skew-tolerant running aggregates over ordered rows.

A standard window sends all rows for a key to one task. Here, each hot key is split into slices by
its sort order. Each slice computes its own window and combines the result with the totals of the
preceding slices. The rows are shuffled once, and only one total per slice is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from gatepulse.operators.skew import SLICE_COLUMN, SlicePlan, plan_slices

# Sentinel order value for initial-state rows, which sort before all data rows.
MIN_ORDER_VALUE = -(2**63)

# Operators accept ``running`` as an argument of this type, so that streaming jobs can inject a
# stateful version that resumes from previous micro-batches.
ScanFn = Callable[..., DataFrame]


@dataclass(frozen=True)
class Measure:
    """An associative aggregate of ``value``. Null values are ignored."""

    value: Column
    # Aggregate function for ordered rows.
    in_order: Callable[[Column], Column]
    # Equivalent aggregate function for unordered rows, given their sort position.
    by_position: Callable[[Column, Column], Column]
    # Merges an earlier and a later partial result; either may be null.
    combine: Callable[[Column, Column], Column]
    includes_row: bool = True

    def before(self) -> Measure:
        """Return this measure over the preceding rows only, excluding the current row."""
        return replace(self, includes_row=False)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _null_safe_add(earlier: Column, later: Column) -> Column:
    return zeroifnull(earlier) + zeroifnull(later)


def total(value: Column | str) -> Measure:
    """Return a measure for the 64-bit sum, which is 0 over no rows."""
    return Measure(
        _to_column(value).cast("bigint"), F.sum, lambda v, _: F.sum(v), _null_safe_add
    )


def count(condition: Column | None = None) -> Measure:
    """Return a measure that counts all rows, or only those that satisfy ``condition``."""
    return total(lit(1) if condition is None else condition)


def lowest(value: Column | str) -> Measure:
    return Measure(_to_column(value), F.min, lambda v, _: F.min(v), least)


def highest(value: Column | str) -> Measure:
    return Measure(_to_column(value), F.max, lambda v, _: F.max(v), greatest)


def first(value: Column | str) -> Measure:
    """Return a measure for the first non-null value."""
    return Measure(
        _to_column(value),
        lambda v: F.first(v, ignorenulls=True),
        lambda v, position: min_by(v, when(v.isNotNull(), position)),
        coalesce,
    )


def last(value: Column | str) -> Measure:
    """Return a measure for the last non-null value. Wrap the value in a struct to include nulls."""
    return Measure(
        _to_column(value),
        lambda v: F.last(v, ignorenulls=True),
        lambda v, position: max_by(v, when(v.isNotNull(), position)),
        lambda earlier, later: coalesce(later, earlier),
    )


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *stages: Mapping[str, Measure],
    start: DataFrame | None = None,
) -> DataFrame:
    """Add one column per measure, containing its running value within each key.

    Null keys form their own group. ``order`` names non-null integer or string columns that are
    unique within a key. Later stages may reference the results of earlier stages, and reuse the
    same slices. ``start`` holds the initial value of each measure, with at most one row per key;
    if it is given, the first order column must be a ``bigint``.

    ``rows`` is scanned up to four times, so use ``cache_or_materialize`` if it is expensive to
    compute.
    """
    slice_plan = plan_slices(rows, keys, order)
    measure_names = [name for stage in stages for name in stage]
    df = rows
    if start is not None:
        df, stages = _prepend_initial_state(rows, keys, order, stages, start)
    df = slice_plan.assign(df)
    for stage in stages:
        df = _compute_running_measures(df, slice_plan, stage)
    if start is not None:
        df = df.where("_seed IS NULL")
    return df.select(
        *(name for name in rows.columns if name not in measure_names), *measure_names
    )


def totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, Measure],
    start: DataFrame | None = None,
) -> DataFrame:
    """Return the final value of each measure per key, usable as ``start`` for subsequent rows."""
    if start is not None:
        rows, (measures,) = _prepend_initial_state(rows, keys, order, [measures], start)
    position = col(order[0]) if len(order) == 1 else struct(*order)
    return rows.groupBy(*keys).agg(
        *(
            measure.by_position(measure.value, position).alias(name)
            for name, measure in measures.items()
        )
    )


def _prepend_initial_state(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    stages: Sequence[Mapping[str, Measure]],
    start: DataFrame,
) -> tuple[DataFrame, list[dict[str, Measure]]]:
    """Prepend each key's initial state as a seed row, and adapt the measures to use it directly."""
    initial_values = struct(*(name for stage in stages for name in stage)).alias(
        "_seed"
    )
    seeds = start.select(*keys, lit(MIN_ORDER_VALUE).alias(order[0]), initial_values)
    seed = col("_seed")
    seeded_stages = [
        {
            name: replace(
                measure, value=when(seed.isNull(), measure.value).otherwise(seed[name])
            )
            for name, measure in stage.items()
        }
        for stage in stages
    ]
    return rows.unionByName(seeds, allowMissingColumns=True), seeded_stages


def _compute_running_measures(
    rows: DataFrame, slice_plan: SlicePlan, measures: Mapping[str, Measure]
) -> DataFrame:
    window = Window.partitionBy(*slice_plan.keys, SLICE_COLUMN).orderBy(
        *slice_plan.order
    )
    slice_aggs = {
        name: measure.in_order(measure.value).over(
            window.rowsBetween(
                Window.unboundedPreceding, 0 if measure.includes_row else -1
            )
        )
        for name, measure in measures.items()
    }
    if not slice_plan.cuts:
        return rows.withColumns(
            {
                name: measure.combine(lit(None), slice_aggs[name])
                for name, measure in measures.items()
            }
        )

    # Safe to broadcast: every hot key has a split point, so there are at most two rows per split point.
    prefix_totals = broadcast(_aggregate_preceding_slices(rows, slice_plan, measures))
    join_condition = [
        expr(f"`{name}` <=> _group.`{name}`")
        for name in (*slice_plan.keys, SLICE_COLUMN)
    ]
    combined_aggs = {
        name: measure.combine(col("_earlier")[name], col(name))
        for name, measure in measures.items()
    }
    joined = rows.withColumns(slice_aggs).join(prefix_totals, join_condition, "left")
    return joined.withColumns(combined_aggs).drop("_group", "_earlier")


def _aggregate_preceding_slices(
    rows: DataFrame, slice_plan: SlicePlan, measures: Mapping[str, Measure]
) -> DataFrame:
    """For each slice of a hot key, aggregate the measures over that key's preceding slices."""
    group_cols = [*slice_plan.keys, SLICE_COLUMN]
    slice_totals = totals(
        rows.where(slice_plan.is_hot), group_cols, slice_plan.order, measures
    )
    preceding_window = (
        Window.partitionBy(*slice_plan.keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = [
        measure.in_order(col(name)).over(preceding_window).alias(name)
        for name, measure in measures.items()
    ]
    return slice_totals.select(
        struct(*group_cols).alias("_group"), struct(*prefix_aggs).alias("_earlier")
    )
