"""Temperature classification using a rule table whose ranges may overlap or have gaps.

A rule matches if ``min_temp <= temp < max_temp``, so a rule with a null bound or an inverted range
matches nothing. The matching rule with the highest ID takes precedence. If no rule matches, the
class is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    expr,
    lead,
    max_by,
    shiftright,
)

from gatepulse.operators.joins import DimensionLookup, join_as_of
from gatepulse.operators.running import MIN_ORDER_VALUE, last, running
from gatepulse.workspace import cache_or_materialize

NORMAL_CLASS = "01"

# Disjoint ranges are split at multiples of 2**_BLOCK_BITS, so that lookups can use an equi-join.
_BLOCK_BITS = 20
_MAX_SEQ = 2**63 - 1


class RuleClassifier:
    """A snapshot of the rule table at construction time, resolved into disjoint ranges."""

    def __init__(self, rules: DataFrame):
        ranges = _rules_to_ranges(rules)
        blocks = f"sequence(shiftright(_low, {_BLOCK_BITS}), shiftright(_high, {_BLOCK_BITS}))"
        boundaries = f"concat(array(_low, _high + 1), transform({blocks}, b -> b << {_BLOCK_BITS}))"
        starts = ranges.selectExpr(f"explode({boundaries}) AS _from")
        starts = starts.withColumn("_block", shiftright("_from", _BLOCK_BITS))
        resolved = _resolve_matching_rules(
            starts.repartition("_block").distinct(), "_from", ranges, bits=32
        )
        range_end = (
            lead("_from")
            .over(Window.partitionBy("_block").orderBy("_from"))
            .alias("_until")
        )
        self._ranges = DimensionLookup(
            resolved.select("_block", "_from", range_end, "classify"), "_block"
        )

    def classify(self, readings: DataFrame) -> DataFrame:
        """Add the ``classify`` column to a batch or streaming DataFrame. The join never fans out."""
        in_block = col("_block") == shiftright("temp", _BLOCK_BITS)
        in_range = expr("temp >= _from AND (temp < _until) IS NOT FALSE")
        joined = readings.drop("classify").join(
            self._ranges.side, in_block & in_range, "left"
        )
        return joined.drop("_block", "_from", "_until")


def match_rules(temps: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``matching_rules`` and the selected rule's ``rule_id`` and ``classify`` to distinct temps."""
    return _resolve_matching_rules(temps, "temp", _rules_to_ranges(rules), bits=32)


def classify_as_of(
    readings: DataFrame, rules: DataFrame, updates: DataFrame
) -> DataFrame:
    """Add ``classify`` using the rules in effect as of each reading's ``seq``.

    ``rules`` is the initial rule set. Each row of ``updates`` upserts a rule by ID, effective from
    its ``seq``. The updates are first resolved into one classification history per observed
    temperature, so each reading joins to at most one row.
    """
    versions = rules.selectExpr(
        "*", f"{MIN_ORDER_VALUE}L AS seq", "1 AS _age"
    ).unionByName(updates.selectExpr(*rules.columns, "seq", "0 AS _age"))
    with_seq_desc = versions.withColumn("_back", bitwise_not("seq"))
    with_next_seq = running(
        with_seq_desc, ["id"], ["_back", "_age"], {"_next": last("seq").before()}
    )
    effective_ranges = _rules_to_ranges(
        with_next_seq.where("(seq < _next) IS NOT FALSE")
    )
    matches = _range_join(
        readings.select("temp").distinct(), "temp", effective_ranges, (), 32
    )
    last_seq = f"coalesce(_next - 1, {_MAX_SEQ}) AS _high"
    periods = matches.where("id IS NOT NULL").selectExpr(
        "temp", "id", "classify", "_next", "seq AS _low", last_seq
    )
    periods = cache_or_materialize(periods, "rule-periods")

    change_points = periods.selectExpr(
        "temp", "explode(array_compact(array(_low, _next))) AS seq"
    )
    history = cache_or_materialize(
        _resolve_matching_rules(change_points.distinct(), "seq", periods, 64, ["temp"]),
        "class-history",
    )
    joined = join_as_of(readings, history, "temp", ["classify"])
    return joined.select(*readings.columns, "update.classify")


def _rules_to_ranges(rules: DataFrame) -> DataFrame:
    valid_rules = rules.where("min_temp < max_temp")
    return valid_rules.selectExpr("*", "min_temp AS _low", "max_temp - 1 AS _high")


def _resolve_matching_rules(
    points: DataFrame,
    point_col: str,
    ranges: DataFrame,
    bits: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """For each distinct point, count the ranges containing it and select the highest rule ID."""
    return (
        _range_join(points, point_col, ranges, keys, bits)
        .groupBy(*points.columns)
        .agg(
            count("id").alias("matching_rules"),
            F.max("id").alias("rule_id"),
            max_by("classify", "id").alias("classify"),
        )
    )


def _range_join(
    points: DataFrame, point_col: str, ranges: DataFrame, keys: Sequence[str], bits: int
) -> DataFrame:
    """Left-join ``bits``-bit integer points to the ``[_low, _high]`` ranges that contain them.

    Binning turns the range join into an equi-join. Each range is assigned to a grid level whose
    cells are about as wide as the range, so it overlaps at most three cells. Each point probes its
    cell at every level.
    """
    grid_level = f"least(int(log2(decimal(0) + _high - _low + 1)), {bits - 1})"
    binned = ranges.withColumnsRenamed({key: f"_own_{key}" for key in keys})
    binned = binned.withColumn("_grid", expr(grid_level)).withColumn(
        "_cell", expr("explode(sequence(_low >> _grid, _high >> _grid))")
    )
    probes = points.withColumn("_probed", expr(f"explode(sequence(0, {bits - 1}))"))
    conditions = [
        *(f"{key} = _own_{key}" for key in keys),
        f"_grid = _probed AND _cell = {point_col} >> _probed AND {point_col} BETWEEN _low AND _high",
    ]
    return probes.join(binned, expr(" AND ".join(conditions)), "left")
