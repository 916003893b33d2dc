"""Best-fit packing of documents into training sequences of several allowed lengths.

Implements best-fit decreasing for bins of variable size and cost; see Kang and Park, "Algorithms
for the variable sized bin packing problem" (EJOR 2003). A document is split only if it exceeds the
maximum sequence length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from gatepulse.llm.frames import materialize_and_free_shuffles
from gatepulse.llm.words import word_count
from gatepulse.operators.rows import explode_range

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
# Average number of pieces packed together. Each shard wastes about one partially filled sequence.
PIECES_PER_SHARD = 4096

_PIECE_COLUMNS = ("doc_id", "size", "copy", "start", "length")
_PLACEMENT_COLUMNS = ("sequence_id", "position", "capacity", "filled")


def training_costs(
    lengths: Sequence[int] = SEQUENCE_LENGTHS,
    overhead: float = 128,
    attention: float = 32_768,
) -> dict[int, float]:
    """Return the cost of each sequence length: fixed overhead plus linear and attention terms."""
    return {length: overhead + length + length**2 / attention for length in lengths}


def pack_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    size: Column | None = None,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign every token of ``docs`` to a sequence, keeping the total cost low.

    ``costs`` maps each allowed sequence length to its cost and defaults to ``training_costs()``.
    ``size`` is a document's token count and defaults to its word count. Texts are never shuffled:
    only sizes are hash-partitioned into shards of bounded size. The result is deterministic.

    Returns one row per piece; ``doc_id`` is the only input column retained. A piece is ``length``
    tokens at offset ``start`` of a document with ``size`` tokens. It is placed at ``position`` in
    sequence ``sequence_id``, which uses ``filled`` of its ``capacity``. Rows with the same id
    (including null) and size are all packed, and are distinguished by the zero-based ``copy``.
    A document whose size is null or not positive yields one row of length 0 with null placement
    columns. Empty input yields no rows.
    """
    costs = dict(training_costs() if costs is None else costs)
    if not costs or min(costs) < 1 or shard_pieces < 1:
        raise ValueError(
            "Packing needs positive sequence lengths and a positive shard size."
        )
    max_length = max(costs)
    token_count = greatest(
        (word_count("text") if size is None else size).cast("bigint"), lit(0)
    )
    sizes = docs.select(col("doc_id").cast("bigint"), token_count.alias("size"))
    sizes = materialize_and_free_shuffles(
        sizes.groupBy("doc_id", "size").agg(count("*").alias("copies")), "sizes"
    )
    n_pieces = (
        sizes.agg(F.sum(ceil(col("size") / max_length) * col("copies"))).first()[0] or 0
    )

    copies = explode_range(sizes, lit(0), col("copies") - 1, "copy")
    starts = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(max_length))
    pieces = copies.withColumn("start", explode(starts)).withColumn(
        "length", least(col("size") - col("start"), lit(max_length))
    )
    shard = pmod(xxhash64(*_PIECE_COLUMNS), lit(n_pieces // shard_pieces + 1)).alias(
        "shard"
    )
    schema = ", ".join(
        f"{name} bigint" for name in (*_PIECE_COLUMNS, *_PLACEMENT_COLUMNS)
    )
    shards = pieces.where("size > 0").select(*_PIECE_COLUMNS, shard).groupBy("shard")
    packed = shards.applyInArrow(lambda table: _pack_shard(table, costs), schema)
    return packed.unionByName(
        pieces.where("size = 0").select(*_PIECE_COLUMNS), allowMissingColumns=True
    )


def build_sequences(
    docs: DataFrame,
    tokens: Column,
    padding: int,
    costs: Mapping[int, float] | None = None,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Build padded training sequences from ``tokens``, an array of each document's token ids.

    Each row has a ``sequence_id``, the ``input_ids`` padded with ``padding`` to an allowed length,
    and the ordered ``pieces``, from which an attention mask can be derived. Each piece is
    ``length`` tokens at offset ``start`` of document ``doc_id``, placed at ``position``.

    Rows with null or duplicate ids are packed too; rows with no tokens are skipped. No other
    columns are returned. The result is deterministic for a given input partitioning.
    """
    costs = dict(training_costs() if costs is None else costs)
    rows = docs.select(
        col("doc_id").alias("origin"), tokens.cast("array<int>").alias("ids")
    )
    rows = materialize_and_free_shuffles(
        rows.withColumn("doc_id", monotonically_increasing_id()), "token-ids"
    )
    rows = rows.where("size(ids) > 0")
    placements = pack_sequences(rows, costs, F.size("ids"), shard_pieces)

    max_length = max(costs)
    starts_sql = f"sequence(0, size(ids) - 1, {max_length})"
    pieces_sql = f"transform({starts_sql}, start -> struct(start, slice(ids, start + 1, {max_length}) AS ids))"
    pieces = rows.selectExpr("doc_id", "origin", f"inline({pieces_sql})").join(
        placements, ["doc_id", "start"]
    )
    piece = struct("position", col("origin").alias("doc_id"), "start", "length", "ids")
    sequences = pieces.groupBy("sequence_id", "capacity", "filled").agg(
        sort_array(collect_list(piece)).alias("pieces")
    )
    pad_tokens = array_repeat(lit(padding), expr("int(capacity - filled)"))
    return sequences.select(
        "sequence_id",
        concat(flatten("pieces.ids"), pad_tokens).alias("input_ids"),
        transform("pieces", lambda x: x.dropFields("ids")).alias("pieces"),
    )


def _pack_shard(pieces: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    sort_keys = [
        ("length", "descending"),
        *((name, "ascending") for name in _PIECE_COLUMNS[:-1]),
    ]
    pieces = pieces.sort_by(sort_keys)
    bins, positions, loads = map(
        np.array, pack_best_fit(pieces["length"].to_pylist(), costs)
    )
    capacities = np.array([cheapest_length(load, costs) for load in loads])
    placement = (
        (pieces["shard"].to_numpy() << 32) + bins,
        positions,
        capacities[bins],
        loads[bins],
    )
    return pa.table(
        [*pieces.select(_PIECE_COLUMNS).columns, *placement],
        names=[*_PIECE_COLUMNS, *_PLACEMENT_COLUMNS],
    )


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Return each piece's bin index, each piece's position in its bin, and each bin's load.

    Each piece goes into the open bin, of any size, that would have the least free space left. If
    it fits in none, a new bin is opened with the size that has the lowest cost per token, counting
    only the unpacked tokens available to fill it.
    """
    bins, positions, loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    remaining_tokens = sum(lengths)
    for length in lengths:
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_index = open_bins.pop(best_fit_index)
        else:
            _, free_space = min(
                (cost / min(n, remaining_tokens), n)
                for n, cost in costs.items()
                if n >= length
            )
            bin_index = len(loads)
            loads.append(0)
        bins.append(bin_index)
        positions.append(loads[bin_index])
        loads[bin_index] += length
        remaining_tokens -= length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return bins, positions, loads


def cheapest_length(load: int, costs: Mapping[int, float]) -> int:
    """Return the cheapest allowed length that fits ``load`` tokens; ties go to the shorter."""
    return min((cost, length) for length, cost in costs.items() if length >= load)[1]
