"""Connected components by randomised contraction.

Each iteration merges every node into its lowest-hash neighbour. This shrinks any graph by a
constant factor in expectation, so even a long chain converges in O(log n) iterations. See
Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from gatepulse.operators.joins import DimensionLookup
from gatepulse.workspace import materialize, materializing


def lower_ends(edges: DataFrame, seed: int) -> DataFrame:
    """Propose each edge's lower-hash endpoint as the merge target for both of its endpoints."""
    endpoints = [
        f"struct(xxhash64({seed}, {endpoint}) AS rank, {endpoint} AS target)"
        for endpoint in ("a", "b")
    ]
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({', '.join(endpoints)}) AS offer"
    )
    return candidates.select("node", "offer.*")


@materializing()
def connected_components(
    links: DataFrame, offers: Callable[[DataFrame, int], DataFrame] = lower_ends
) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node that it is connected to.

    ``links`` must have two non-null columns of the same type. Nodes with only self-loops are
    omitted. In each iteration, ``offers`` returns merge candidates for each ``node``: connected
    nodes (``target``) with a random ``rank``. Proposing candidates beyond a node's direct
    neighbours reduces the number of iterations.
    """
    edges = _normalize_edges(links.toDF("a", "b"))
    merge_maps = []
    while not edges.isEmpty():
        best_target = F.min(struct("rank", "target"))["target"].alias("target")
        merge_maps.append(
            DimensionLookup(
                offers(edges, len(merge_maps)).groupBy("node").agg(best_target), "node"
            )
        )
        edges = _normalize_edges(
            _relabel(_relabel(edges, "a", merge_maps[-1]), "b", merge_maps[-1])
        )
    if not merge_maps:
        return edges.toDF("node", "component")

    roots = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        roots = DimensionLookup(_relabel(merge_map.rows, "target", roots), "node")
    component_ids = roots.rows.groupBy("target").agg(F.min("node").alias("component"))
    return (
        DimensionLookup(component_ids, "target")
        .enrich(roots.rows, "inner")
        .select("node", "component")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.where("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(ordered.distinct(), "edges")


def _relabel(df: DataFrame, column: str, targets: DimensionLookup) -> DataFrame:
    """Replace each node in ``column`` with its target, leaving unmapped nodes unchanged."""
    (other_column,) = set(df.columns) - {column}
    keyed = df.select(col(column).alias("node"), col(other_column).alias("_other"))
    relabeled = targets.enrich(keyed).select(
        coalesce("target", "node").alias(column), col("_other").alias(other_column)
    )
    return relabeled.select(*df.columns)
