"""Exact Jaccard self-join on word shingles, using prefix filtering under multiple global orderings.

Under any global token ordering, two sufficiently similar sets must share a token in their prefixes.
Candidate pairs come from an inverted index on the prefixes under the first ordering. They must also
pass the prefix filter under every additional ordering before their texts are fetched and compared.
See Rong, Lu, Wang, Du, Chen and Tung, "Efficient and scalable processing of string similarity
join" (TKDE 2013).

Identical sets are deduplicated before the join. Large near-duplicate groups are first linked through
one leader per token, so only pairs that could still connect two components are enumerated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrays_overlap,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    size,
    struct,
)

from gatepulse.llm.arrays import (
    counts_to_offsets,
    to_list_array,
    mix_hash,
    split_by_offsets,
)
from gatepulse.llm.frames import (
    DOC_KEY_COLUMN,
    WORK_COLUMN,
    join_doc_results,
    document_key,
    materialize_and_free_shuffles,
    prepare_for_join,
    make_text_udf,
)
from gatepulse.llm.shingles import (
    compute_frequency_levels,
    compute_sort_keys,
    build_shingle_sets,
)
from gatepulse.operators.components import connected_components
from gatepulse.operators.joins import DimensionLookup

_HASHES_TYPE = pa.list_(pa.int64())
# Node ids fit in this many bits for up to two million input partitions.
_NODE_BITS = 54


class JaccardJoin:
    """Index over a corpus for finding documents with similar shingle sets.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words has one shingle. A
    text that is null or has no words has no shingles and matches nothing. Two documents are linked
    if their Jaccard similarity is at least ``threshold``, compared using integer arithmetic.
    Duplicate rows are linked like any other copies. ``num_orders`` is the number of global
    orderings and affects only performance.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        num_orders: int = 3,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1 or num_orders < 2:
            raise ValueError(
                "Need a shingle size, a threshold in (0, 1] and at least two orders."
            )
        self._docs, self._width = docs, shingle_words
        self._texts = docs.select(document_key(), "text")
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._further_orders = [f"prefix_{order}" for order in range(1, num_orders)]
        self._profiles = self._profile()
        # Represent each distinct shingle set by its smallest node id.
        distinct_sets = (
            self._profiles.where("size > 0")
            .groupBy("digest")
            .agg(F.min("node").alias("first"))
        )
        joined = self._profiles.join(
            materialize_and_free_shuffles(distinct_sets, "distinct-sets"),
            "digest",
            "left",
        )
        members = joined.select(
            DOC_KEY_COLUMN, "node", "size", coalesce("first", "node").alias("first")
        )
        self._members = materialize_and_free_shuffles(members, "members")
        self._postings = self._shared_postings()

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

        ``component_id`` is the smallest id in the connected component, or null if all ids are null.
        """
        members = self._labelled_members()
        component_ids = members.groupBy("label").agg(
            F.min(col(DOC_KEY_COLUMN)["doc_id"]).alias("component_id")
        )
        enriched = DimensionLookup(component_ids, "label").enrich(members, "inner")
        return enriched.selectExpr(
            f"{DOC_KEY_COLUMN}.doc_id", "size AS n_shingles", "component_id"
        )

    def deduplicated(self) -> DataFrame:
        """Deduplicate the input, keeping the row with the smallest id (nulls last) in each group.

        Rows without shingles belong to no group and are always kept.
        """
        members = self._labelled_members().where("size > 0")
        canonical_key = F.min(
            struct(col(DOC_KEY_COLUMN)["doc_id"].isNull(), DOC_KEY_COLUMN)
        )[DOC_KEY_COLUMN].alias("keeper")
        duplicate_groups = (
            members.groupBy("label")
            .agg(canonical_key, F.count("*").alias("n"))
            .where("n > 1")
        )
        group_members = DimensionLookup(duplicate_groups, "label").enrich(
            members, "inner"
        )
        keep_flags = group_members.groupBy(
            DOC_KEY_COLUMN, (col(DOC_KEY_COLUMN) == col("keeper")).alias(WORK_COLUMN)
        ).count()
        # Unflagged documents are kept as is; a canonical document with duplicate rows keeps one row.
        keep_flags = materialize_and_free_shuffles(
            keep_flags.where(~col(WORK_COLUMN) | (col("count") > 1)), "fates"
        )
        flagged_docs = join_doc_results(self._docs, keep_flags)
        result = flagged_docs.where(col(WORK_COLUMN).isNull())
        if not keep_flags.where(col(WORK_COLUMN)).isEmpty():
            result = result.union(
                flagged_docs.where(col(WORK_COLUMN)).dropDuplicates(["doc_id", "text"])
            )
        return result.drop(WORK_COLUMN)

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``class_id``, the smallest id with the same shingle set."""
        enriched = self._class_ids().enrich(self._members, "inner")
        return enriched.select(
            col(DOC_KEY_COLUMN)["doc_id"].alias("doc_id"), "class_id"
        )

    def links(self) -> DataFrame:
        """Return all linked pairs of ``classes`` as ``class_a``, ``class_b`` and ``similarity``.

        The output is quadratic in the size of a near-duplicate group, so prefer ``groups`` when
        individual pairs are not needed.
        """
        postings = self._postings.withColumns({"label": col("node"), "main": lit(None)})
        links = self._verified(self._crossing_pairs(postings))
        class_ids = self._class_ids().rows
        for side in ("a", "b"):
            links = links.join(class_ids.toDF(side, f"id_{side}"), side)
        sorted_ids = array_sort(array("id_a", "id_b"))
        return links.select(
            sorted_ids[0].alias("class_a"), sorted_ids[1].alias("class_b"), "similarity"
        )

    def _class_ids(self) -> DimensionLookup:
        min_doc_id = F.min(col(DOC_KEY_COLUMN)["doc_id"]).alias("class_id")
        return DimensionLookup(self._members.groupBy("first").agg(min_doc_id), "first")

    def _profile(self) -> DataFrame:
        """Assign each document a node id and compute its shingle set's size, digest and prefixes."""
        width, threshold = self._width, self._threshold
        sc = self._texts.sparkSession.sparkContext
        broadcast_levels = sc.broadcast(compute_frequency_levels(self._texts, width))
        fields = {"size": pa.int64(), "digest": pa.binary(), "prefix": _HASHES_TYPE}
        result_type = pa.struct(
            fields | dict.fromkeys(self._further_orders, pa.list_(pa.int32()))
        )
        profile_udf = make_text_udf(
            lambda t: _profile(
                t, width, threshold, broadcast_levels.value, result_type
            ),
            result_type,
        )
        profiles = self._texts.select(
            DOC_KEY_COLUMN, profile_udf("text").alias(WORK_COLUMN)
        ).select(DOC_KEY_COLUMN, f"{WORK_COLUMN}.*")
        return materialize_and_free_shuffles(
            profiles.withColumn("node", monotonically_increasing_id()), "profiles"
        )

    def _shared_postings(self) -> DataFrame:
        """Build the inverted index for the first ordering, dropping tokens with a single posting."""
        duplicate_nodes = prepare_for_join(
            self._members.where("node <> first").select("node"), "node"
        )
        postings = self._profiles.join(duplicate_nodes, "node", "left_anti").select(
            "node", "size", posexplode("prefix").alias("position", "token")
        )
        shared_tokens = (
            postings.groupBy("token").count().where("count > 1").select("token")
        )
        return materialize_and_free_shuffles(
            postings.join(
                materialize_and_free_shuffles(shared_tokens, "shared-tokens"), "token"
            ),
            "postings",
        )

    def _labelled_members(self) -> DataFrame:
        """Return every document with a ``label`` that identifies its connected component."""
        star_pairs = materialize_and_free_shuffles(self._star_pairs(), "star-pairs")
        links = self._verified(star_pairs).select("a", "b")
        labels = _build_component_lookup(links)

        remaining_pairs = self._crossing_pairs(
            _filter_unresolved_postings(
                _add_component_label(self._postings, "node", labels)
            )
        )
        pair_key = struct(least("a", "b"), greatest("a", "b")).alias("ends")
        remaining_pairs = remaining_pairs.select("*", pair_key).join(
            star_pairs.select(pair_key), "ends", "left_anti"
        )
        extra_links = self._verified(
            remaining_pairs.dropDuplicates(["ends"]).drop("ends")
        ).select("a", "b")
        if not extra_links.isEmpty():
            labels = _build_component_lookup(labels.rows.union(extra_links))
        return _add_component_label(self._members, "first", labels)

    def _star_pairs(self) -> DataFrame:
        """Pair each set (``a``) with the leaders (``b``) of its prefix tokens."""
        leader_aggs = map(_leader_value, ["node", "size", "position"])
        leaders = materialize_and_free_shuffles(
            self._postings.groupBy("token").agg(*leader_aggs), "leaders"
        ).alias("b")
        pairs = (
            self._postings.alias("a").join(leaders, "token").where("a.node <> b.node")
        )
        return (
            pairs.where(self._can_reach())
            .selectExpr("a.node AS a", "b.node AS b")
            .distinct()
        )

    def _crossing_pairs(self, postings: DataFrame) -> DataFrame:
        """Pair sets that share a token but not a ``label``; ``b`` never has the ``main`` label."""
        non_main_postings = postings.where("label IS DISTINCT FROM main").alias("b")
        pair_condition = (
            "a.label <> b.label AND (a.label <=> a.main OR a.node < b.node)"
        )
        pairs = (
            postings.alias("a").join(non_main_postings, "token").where(pair_condition)
        )
        return (
            pairs.where(self._can_reach())
            .selectExpr("a.node AS a", "b.node AS b")
            .distinct()
        )

    def _least_overlap(self) -> Column:
        """Return the minimum number of shingles ``a`` and ``b`` must share to meet the threshold."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return expr(
            f"({numerator} * (a.size + b.size) + {numerator + denominator - 1}) div {numerator + denominator}"
        )

    def _can_reach(self) -> Column:
        """Return the positional filter: enough shingles remain if this is the first shared token."""
        return (
            expr("least(a.size - a.position, b.size - b.position)")
            >= self._least_overlap()
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that pass the additional prefix filters and the exact Jaccard check."""
        pairs = materialize_and_free_shuffles(pairs, "candidates")
        if pairs.isEmpty():
            return pairs.withColumn("similarity", lit(0.0))
        profiles = self._profiles.select(
            "node", DOC_KEY_COLUMN, "size", *self._further_orders
        )
        nodes = pairs.selectExpr("explode(array(a, b)) AS node").distinct()
        profile_pairs = _join_pair_sides(
            pairs, profiles.join(prepare_for_join(nodes, "node"), "node")
        )

        def slice_prefix(side: str, order: str) -> Column:
            length = col(side)["size"] - self._least_overlap() + 1
            return F.slice(col(side)[order], 1, greatest(length, lit(0)).cast("int"))

        overlap_conditions = (
            arrays_overlap(slice_prefix("a", o), slice_prefix("b", o))
            for o in self._further_orders
        )
        side_columns = (
            col(side).dropFields("size", *self._further_orders).alias(side)
            for side in "ab"
        )
        filtered_pairs = materialize_and_free_shuffles(
            profile_pairs.where(reduce(and_, overlap_conditions)).select(*side_columns),
            "filtered-pairs",
        )

        width = self._width
        shingles_udf = make_text_udf(
            lambda texts: to_list_array(build_shingle_sets(texts, width)), _HASHES_TYPE
        )
        candidate_keys = prepare_for_join(
            filtered_pairs.select(inline(array("a", "b"))).distinct(), DOC_KEY_COLUMN
        )
        texts = (
            self._texts.join(candidate_keys, DOC_KEY_COLUMN)
            .select("node", "text")
            .dropDuplicates(["node"])
        )
        shingle_sets = texts.select("node", shingles_udf("text").alias("shingles"))
        shingle_sets = materialize_and_free_shuffles(
            shingle_sets.withColumn("size", size("shingles").cast("bigint")), "sets"
        )
        compared_pairs = _join_pair_sides(
            filtered_pairs.selectExpr("a.node AS a", "b.node AS b"), shingle_sets
        ).select(
            col("a.node").alias("a"),
            col("b.node").alias("b"),
            expr("a.size + b.size AS total"),
            self._least_overlap().alias("needed"),
            expr("size(array_intersect(a.shingles, b.shingles)) AS common"),
        )
        matched_pairs = materialize_and_free_shuffles(
            compared_pairs, "compared-pairs"
        ).where("common >= needed")
        return matched_pairs.selectExpr(
            "a", "b", "common / (total - common) AS similarity"
        )


def _profile(
    texts: pa.Array,
    width: int,
    threshold: Fraction,
    levels: np.ndarray,
    result_type: pa.StructType,
) -> pa.Array:
    shingle_sets = build_shingle_sets(texts, width)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    numerator, denominator = threshold.as_integer_ratio()
    prefix_lengths = (sizes * (denominator - numerator) // denominator + 1).tolist()
    columns = [
        sizes,
        [
            hashlib.blake2b(shingles, digest_size=16).digest()
            for shingles in shingle_sets
        ],
    ]
    num_orders = result_type.num_fields - len(columns)
    for order, keys in enumerate(
        compute_sort_keys(np.concatenate(shingle_sets), levels, num_orders)
    ):
        keys_by_doc = split_by_offsets(keys, counts_to_offsets(sizes))
        prefixes = [
            _smallest_keys(doc_keys, n)
            for doc_keys, n in zip(keys_by_doc, prefix_lengths, strict=True)
        ]
        # Additional orderings are only compared within a pair, where 32 bits distinguish tokens.
        columns.append(to_list_array(prefixes, np.int32 if order else np.int64))
    return pa.StructArray.from_arrays(columns, fields=list(result_type))


def _smallest_keys(keys: np.ndarray, count: int) -> np.ndarray:
    return np.sort(np.partition(keys, count)[:count] if count < len(keys) else keys)


def _leader_value(column: str) -> Column:
    """Aggregate ``column`` to its value for the token's leader.

    The leader is the set with the token earliest in its prefix, so it has the fewest rarer shingles.
    """
    rank = shiftleft(least("position", lit(511)).cast("bigint"), _NODE_BITS) + col(
        "node"
    )
    return min_by(column, rank).alias(column)


def _filter_unresolved_postings(postings: DataFrame) -> DataFrame:
    """Keep postings of tokens that span multiple labels, adding the leader's label as ``main``."""
    is_mixed = (F.min("label") < F.max("label")).alias("is_mixed")
    tokens = postings.groupBy("token").agg(
        _leader_value("label").alias("main"), is_mixed
    )
    mixed_tokens = materialize_and_free_shuffles(
        tokens.where("is_mixed"), "mixed-tokens"
    )
    return materialize_and_free_shuffles(
        postings.join(mixed_tokens, "token"), "undecided-postings"
    )


def _join_pair_sides(pairs: DataFrame, node_attributes: DataFrame) -> DataFrame:
    """Replace both node ids of each pair with their rows from ``node_attributes``.

    ``b`` can be a hot key. It is joined last, when the rows are at their widest, so that adaptive
    query execution detects the skew and splits the affected partitions.
    """
    for side in ("a", "b"):
        side_df = node_attributes.select(
            col("node").alias(side), struct("*").alias(WORK_COLUMN)
        )
        pairs = (
            pairs.join(side_df, side)
            .withColumn(side, col(WORK_COLUMN))
            .drop(WORK_COLUMN)
        )
    return pairs


def _add_component_label(
    df: DataFrame, node_column: str, labels: DimensionLookup
) -> DataFrame:
    """Add the component ``label`` for ``node_column``. An isolated node uses its own id."""
    enriched = labels.enrich(df.withColumn("node", col(node_column)))
    return enriched.withColumn("label", coalesce("component", "node")).drop("component")


def _build_component_lookup(links: DataFrame) -> DimensionLookup:
    def find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
        schema = "node bigint, rank bigint, target bigint"
        return edges.mapInArrow(lambda batches: _batch_roots(batches, seed), schema)

    return DimensionLookup(connected_components(links, find_local_roots), "node")


def _batch_roots(
    batches: Iterable[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node reachable through the edges in its batch."""
    for batch in batches:
        endpoints = np.concatenate([batch["a"].to_numpy(), batch["b"].to_numpy()])
        ranks, first_indices, inverse_indices, _ = np.unique_all(
            mix_hash(endpoints, seed).view(np.int64)
        )
        roots = np.arange(len(ranks))
        a, b = inverse_indices.reshape(2, -1)
        while (a != b).any():
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            a, b = roots[a], roots[b]
        nodes = endpoints[first_indices]
        yield pa.record_batch(
            {"node": nodes, "rank": ranks[roots], "target": nodes[roots]}
        )
