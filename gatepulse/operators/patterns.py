"""Row pattern matching within a time limit, based on arrival time.

Rows are ordered by ``received_at``, then ``seq``. Overlapping matches all count, so a burst of n
rows contains O(n^2) matches. Rather than being enumerated, matches are counted from each row's
range counts: the number of preceding and following rows within the time limit. The work is linear
in the number of rows, regardless of their density.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    desc,
    expr,
    greatest,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from gatepulse.operators.rows import explode_range
from gatepulse.operators.running import count, last, lowest, running, total
from gatepulse.operators.skew import plan_slices
from gatepulse.workspace import cache_or_materialize

RUN_MATCH_COLUMNS = ("first_seq", "last_seq", "next_seq", "run_length")

# Timeline entry types, in tie-break order for a descending scan over equal timestamps. This order
# makes both probes exclusive: rows exactly one time limit away are not counted.
_LOOK_BACK, _ROW, _LOOK_AHEAD = 0, 1, 2


def find_burst_matches(
    df: DataFrame, keys: Sequence[str], min_length: int, limit_ms: int
) -> DataFrame:
    """Return rows that end a sequence of at least ``min_length`` rows spanning under ``limit_ms``.

    Adds ``first_seq`` and ``longest_length`` for the longest such sequence, and ``match_count``,
    the number of sequences that end at the row.
    """
    range_counts = _reach(df, keys, limit_ms, look_ahead=False)
    return range_counts.where(col("_behind") >= min_length).select(
        *df.columns,
        "first_seq",
        col("_behind").alias("longest_length"),
        _match_count(col("_behind"), min_length).alias("match_count"),
    )


def find_burst_members(
    df: DataFrame, keys: Sequence[str], min_length: int, limit_ms: int
) -> DataFrame:
    """Return rows in any ``find_burst_matches`` match, with the number of matches containing each."""
    range_counts = _reach(df, keys, limit_ms, look_ahead=True).drop("first_seq")
    members = _members(
        cache_or_materialize(range_counts, "burst-reach"),
        keys,
        min_length,
        counts_last_row=True,
    )
    return members.select(*df.columns, "match_count")


@dataclass(frozen=True)
class RunResult:
    """The result of ``find_runs``. ``position`` is the 1-based row number over all input rows."""

    columns: Sequence[str]
    reach: DataFrame
    min_length: int

    def matches(self) -> DataFrame:
        """Return one row per match, with its first, last and next rows, length and positions."""
        match_ends = self.reach.selectExpr(
            "_previous AS last_seq",
            "seq AS next_seq",
            "received_at AS next_at",
            "position - 1 AS last_position",
            "_behind",
        )
        lengths = explode_range(
            match_ends, lit(self.min_length), col("_behind") - 1, "run_length"
        )
        spans = lengths.withColumn(
            "first_position", expr("last_position - run_length + 1")
        )
        match_starts = self.reach.selectExpr(
            "position AS first_position", "seq AS first_seq"
        )
        return spans.join(match_starts, "first_position").select(
            *RUN_MATCH_COLUMNS, "first_position", "last_position", "next_at"
        )

    def members(self) -> DataFrame:
        """Return each matched row once, with the number of matches containing it."""
        members = _members(
            self.reach, ["_run"], self.min_length + 1, counts_last_row=False
        )
        return members.select(*self.columns, "position", "match_count")


def find_runs(
    df: DataFrame, predicate: Column, min_length: int, limit_ms: int
) -> RunResult:
    """Find runs of at least ``min_length`` consecutive matching rows followed by another row.

    The following row need not satisfy ``predicate``, but must arrive less than ``limit_ms`` after
    the first row of the match. ``predicate`` must not evaluate to null.
    """
    if min_length < 1:
        raise ValueError("A run must hold at least one row.")
    with_time = df.withColumn("_time", unix_micros("received_at"))
    candidates = cache_or_materialize(
        assign_run_ids(with_time, predicate, ["_time", "seq"]).drop("_time"), "runs"
    )
    range_counts = _reach(candidates, ["_run"], limit_ms, look_ahead=True).drop(
        "first_seq"
    )
    eligible = range_counts.where(col("_behind") + col("_ahead") > min_length + 1)
    return RunResult(
        df.columns, cache_or_materialize(eligible, "run-reach"), min_length
    )


def assign_run_ids(df: DataFrame, predicate: Column, order: Sequence[str]) -> DataFrame:
    """Assign run IDs to the rows that satisfy ``predicate`` or directly follow one that does.

    A run shares its ID, ``_run``, with the row that terminates it, so a match and its next row are
    consecutive rows with the same ID. ``position`` is the row number by ``order``, and
    ``_previous`` is the previous row's ``seq``.
    """
    numbered = running(
        df.withColumn("_qualifies", predicate),
        [],
        order,
        {
            "position": count(),
            "_run": count(~col("_qualifies")).before(),
            "_previous": last("seq").before(),
            "_follows_run": last("_qualifies").before(),
        },
    )
    run_rows = numbered.where("_qualifies OR _follows_run")
    return run_rows.select(*df.columns, "position", "_run", "_previous")


def run_readings(runs: DataFrame, min_length: int, limit_ms: int) -> DataFrame:
    """Return one row per match and member for ``assign_run_ids`` output, even if not in time order.

    A match is at least ``min_length`` rows of a run whose next row arrived before the first row or
    less than ``limit_ms`` after it. A probe finds the earliest valid start for each next row, and
    only starts from there on are checked. The earliest match has at least as many members as there
    are candidate starts, so the work is bounded by the output size.
    """
    if min_length < 1:
        raise ValueError("A run must hold at least one row.")
    time_us = unix_micros("received_at")
    limit_us = limit_ms * 1000
    entries = [
        struct(lit(kind).alias("_kind"), (offset - time_us).alias("_time_desc"))
        for kind, offset in ((_LOOK_BACK, limit_us), (_ROW, 0))
    ]
    timeline = runs.select("position", "_run", "_previous", inline(array(*entries)))
    measures = {"_earliest": lowest(when(col("_kind") == _ROW, col("position")))}
    scanned = running(timeline, ["_run"], ["_time_desc", "_kind", "position"], measures)
    match_ends = scanned.where(col("_kind") == _LOOK_BACK).selectExpr(
        "_earliest",
        "_previous AS last_seq",
        "position - 1 AS last_position",
        "-_time_desc AS _after",
    )
    latest_start = col("last_position") - (min_length - 1)
    candidates = explode_range(
        match_ends, col("_earliest"), latest_start, "first_position"
    )
    match_starts = runs.select("position", "seq", time_us).toDF(
        "first_position", "first_seq", "_time"
    )
    matches = candidates.join(match_starts, "first_position").where("_time > _after")
    return expand_match_members(matches, runs).drop("position", "_run", "_previous")


def expand_match_members(matches: DataFrame, members: DataFrame) -> DataFrame:
    """Expand any subset of ``RunResult.matches`` into one row per match and member.

    A run of n rows expands to O(n^3) rows, so filter the matches first.
    """
    positions = explode_range(
        matches, col("first_position"), col("last_position"), "position"
    )
    return positions.join(members, "position").select(
        "first_seq", "last_seq", *members.columns
    )


def _reach(
    df: DataFrame, keys: Sequence[str], limit_ms: int, look_ahead: bool
) -> DataFrame:
    """Count the rows within the time limit before each row, and optionally after it.

    Adds the counts ``_behind`` and ``_ahead``, which both include the current row, and
    ``first_seq``, the ``seq`` of the earliest row in the look-back range.
    """
    if limit_ms <= 0:
        raise ValueError("The time limit must be positive.")
    limit_us = limit_ms * 1000
    if not keys:
        return _count_in_range_by_probes(df, keys, limit_us, look_ahead)
    slice_plan = plan_slices(df, keys)
    range_counts = _count_in_range_by_window(
        df.where(~slice_plan.is_hot), keys, limit_us
    )
    if slice_plan.cuts:
        range_counts = range_counts.union(
            _count_in_range_by_probes(
                df.where(slice_plan.is_hot), keys, limit_us, look_ahead
            )
        )
    return range_counts


def _count_in_range_by_window(
    df: DataFrame, keys: Sequence[str], limit_us: int
) -> DataFrame:
    """Compute range counts with window functions, for keys that fit in a single task.

    Uses only expanding frames, because a sliding frame is rescanned for every row.
    """
    time_us = unix_micros("received_at")
    key_window = Window.partitionBy(*keys)
    row_number = F.row_number().over(key_window.orderBy(desc("_time"), desc("seq")))
    desc_window = key_window.orderBy(desc("_time"))
    from_lower_bound = desc_window.rangeBetween(Window.unboundedPreceding, limit_us - 1)
    from_upper_bound = desc_window.rangeBetween(Window.unboundedPreceding, -limit_us)
    return df.withColumn("_time", time_us).select(
        *df.columns,
        (F.count("*").over(from_lower_bound) - row_number + 1).alias("_behind"),
        (row_number - F.count("*").over(from_upper_bound)).alias("_ahead"),
        F.min(struct("_time", "seq")).over(from_lower_bound)["seq"].alias("first_seq"),
    )


def _count_in_range_by_probes(
    df: DataFrame, keys: Sequence[str], limit_us: int, look_ahead: bool
) -> DataFrame:
    """Compute range counts with probe rows, for keys of any size.

    Each row emits a probe at the boundary of its time range. A single running count over rows and
    probes then gives the number of rows between a row and its probe.
    """
    offsets = {_LOOK_BACK: -limit_us, _ROW: 0} | (
        {_LOOK_AHEAD: limit_us} if look_ahead else {}
    )
    time_us = unix_micros("received_at")
    entries = [
        struct(lit(kind).alias("_kind"), (-time_us - offset).alias("_time_desc"))
        for kind, offset in offsets.items()
    ]
    seq_desc = bitwise_not("seq").alias("_seq_desc")
    is_row = col("_kind") == _ROW
    scanned = running(
        df.select("*", inline(array(*entries)), seq_desc),
        keys,
        ["_time_desc", "_kind", "_seq_desc"],
        {"_passed": count(is_row), "_nearest": last(when(is_row, col("seq")))},
    )

    def value_at(kind: int, column: str) -> Column:
        return F.max(when(col("_kind") == kind, col(column)))

    return scanned.groupBy(*df.columns).agg(
        (value_at(_LOOK_BACK, "_passed") - value_at(_ROW, "_passed") + 1).alias(
            "_behind"
        ),
        (value_at(_ROW, "_passed") - value_at(_LOOK_AHEAD, "_passed")).alias("_ahead"),
        value_at(_LOOK_BACK, "_nearest").alias("first_seq"),
    )


def _match_count(rows_in_range: Column, min_length: int) -> Column:
    return greatest(rows_in_range - (min_length - 1), lit(0))


def _members(
    range_counts: DataFrame, keys: Sequence[str], min_length: int, counts_last_row: bool
) -> DataFrame:
    """Return matched rows, with ``match_count`` as matches started so far minus matches ended."""
    ended_count = total(_match_count(col("_behind"), min_length))
    cumulative = running(
        range_counts.withColumn("_time", unix_micros("received_at")),
        keys,
        ["_time", "seq"],
        {
            "_begun": total(_match_count(col("_ahead"), min_length)),
            "_ended": ended_count.before() if counts_last_row else ended_count,
        },
    )
    return cumulative.withColumn("match_count", expr("_begun - _ended")).where(
        "match_count > 0"
    )
