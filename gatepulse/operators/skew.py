"""Detect hot keys and range-partition them into slices, so no task processes a whole large group.

Slice boundaries come from a bounded sample, as in a distributed sort. Sampling affects only load
balancing: every row is processed, and results do not depend on the boundaries.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, lit

from gatepulse.operators.rows import with_columns_no_pushdown

SLICE_COLUMN = "_slice"

# Spark session config key for the minimum number of rows per slice.
MIN_SLICE_ROWS_SETTING = "spark.gatepulse.minSliceRows"
MIN_SLICE_ROWS = 4_000
TARGET_SLICE_ROWS = 4_000_000
SLICES_PER_CORE = 16
MAX_SLICES = 65_536
SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class SlicePlan:
    """Slice boundaries for a table's hot keys. With no keys, the whole table is one hot key."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    # Boundaries as ascending (key hash, *order) tuples; at most MAX_SLICES entries.
    cuts: tuple[tuple, ...]

    @property
    def is_hot(self) -> Column:
        """A predicate that is true for rows with a hot key."""
        hot_key_hashes = ", ".join(
            f"{key_hash}L"
            for key_hash in sorted({boundary[0] for boundary in self.cuts})
        )
        return expr(
            f"{_key_hash_sql(self.keys)} IN ({hot_key_hashes})"
            if hot_key_hashes
            else "false"
        )

    @property
    def widest(self) -> int:
        """The maximum number of slices for any one key."""
        return 1 + max(
            Counter(boundary[0] for boundary in self.cuts).values(), default=0
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``, a slice ID that is non-decreasing in each key's sort order."""
        if not self.cuts:
            return rows.withColumn(SLICE_COLUMN, lit(0))
        rows = rows.selectExpr(
            "*", f"{_key_hash_sql(self.keys)} AS _hash", "0 AS _node"
        )
        columns = self._deciding_columns()
        dtypes = dict(rows.dtypes)
        tree = {
            name: _build_search_tree_levels([boundary[index] for boundary in self.cuts])
            for index, name in columns
        }
        tree_schema = ", ".join(
            f"`{name}` array<array<{dtypes[name]}>>" for name in tree
        )
        rows = rows.withColumn("_cuts", from_json(lit(json.dumps(tree)), tree_schema))
        # Unroll the binary search over plain columns so that it runs efficiently under codegen.
        for level in range(len(self.cuts).bit_length()):
            exceeds_sql = "false"
            for name in reversed(tree):
                boundary_sql = f"_cuts.`{name}`[{level}][_node]"
                exceeds_sql = f"(`{name}` > {boundary_sql} OR `{name}` = {boundary_sql} AND {exceeds_sql})"
            rows = rows.withColumn("_node", expr(f"2 * _node + int({exceeds_sql})"))
        # Stop the optimizer from inlining the levels, which would grow the expression exponentially.
        return with_columns_no_pushdown(
            rows.drop("_hash", "_cuts"), **{SLICE_COLUMN: col("_node")}
        ).drop("_node")

    def _deciding_columns(self) -> list[tuple[int, str]]:
        """Return (tuple index, name) for the leading columns needed to distinguish the boundaries."""
        columns = list(enumerate(["_hash", *self.order]))
        prefix_len = 2
        while len({boundary[:prefix_len] for boundary in self.cuts}) < len(
            self.cuts
        ) and prefix_len < len(columns):
            prefix_len += 1
        return columns[0 if self.keys else 1 : prefix_len]


def _build_search_tree_levels(values: list) -> list[list]:
    """Arrange sorted values into complete binary search tree levels, padding with the last value."""
    depth = len(values).bit_length()
    padded = values + values[-1:] * (2**depth - 1 - len(values))
    strides = (2 ** (depth - level) for level in range(depth))
    return [padded[stride // 2 - 1 :: stride] for stride in strides]


def plan_slices(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> SlicePlan:
    """Sample ``rows`` and choose slice boundaries for the keys too large for a single slice.

    The ``order_by`` columns must be non-null integers or strings.
    """
    spark = rows.sparkSession
    row_count = rows.count()
    min_slice_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))
    num_cores = spark.sparkContext.defaultParallelism
    target_slices = max(SLICES_PER_CORE * num_cores, row_count // TARGET_SLICE_ROWS)
    num_slices = min(target_slices, row_count // min_slice_rows, MAX_SLICES)
    if num_slices < 2:
        return SlicePlan(tuple(keys), tuple(order_by), ())

    fraction = min(1.0, num_slices * SAMPLES_PER_SLICE / row_count)
    sort_keys_df = rows.select(expr(_key_hash_sql(keys)), *order_by)
    sample = sorted(map(tuple, sort_keys_df.sample(fraction, seed=0).collect()))
    stride = len(sample) // num_slices + 1
    hash_counts = Counter(sort_key[0] for sort_key in sample)
    hot_samples = [sort_key for sort_key in sample if hash_counts[sort_key[0]] > stride]
    return SlicePlan(
        tuple(keys), tuple(order_by), tuple(hot_samples[stride - 1 :: stride])
    )


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})" if keys else "0L"
