"""Mix sources according to target weights, meeting each source's token budget exactly.

Documents are ordered pseudo-randomly within each source by a hash key. Prefix sums of their sizes
in that order locate the cutoff at which the budget runs out. The hash space is partitioned into
ranges that are sorted and summed independently, so even a very large source is distributed across
the cluster. Only keys and sizes are sorted, not texts: each document compares its key with its
source's cutoff key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gatepulse.llm.frames import (
    DOC_KEY_COLUMN,
    WORK_COLUMN,
    materialize_and_free_shuffles,
    prepare_for_join,
)
from gatepulse.llm.words import WORD_PATTERN, word_count
from gatepulse.operators.running import count, running

# A function that adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

_RANGES_PER_TASK = 4
_NEXT_WORD_PATTERN = rf"\G\s*+{WORD_PATTERN}"


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Weight sources by name (``None`` is the null source), falling back to ``default_weight``."""
    _validate_weights([*weights.values(), default_weight])

    def add_weights(sources: DataFrame) -> DataFrame:
        source_equals = col("source").eqNullSafe
        cases = (
            when(source_equals(name), float(weight)) for name, weight in weights.items()
        )
        return sources.withColumn(
            "weight", coalesce(*cases, lit(float(default_weight)))
        )

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources in code point order, with null last."""
    _validate_weights(weights)

    def add_weights(sources: DataFrame) -> DataFrame:
        with_sort_key = sources.withColumn(
            "sort_key", expr("coalesce(concat('0', source), '1')")
        )
        ranked = running(with_sort_key, [], ["sort_key"], {"rank": count().before()})
        weight_array = array(*(lit(float(weight)) for weight in weights))
        weight = weight_array[(col("rank") % len(weights)).cast("int")]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < float("inf") for weight in weights):
        raise ValueError("Weights must be finite and not negative.")


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_epochs: float = 3.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many tokens to sample from each document.

    The total budget is ``share`` times the corpus token count, allocated by weight across the
    values of ``source`` (including null). Each source is capped at ``max_epochs`` epochs and its
    excess is redistributed to the others by weight, so the mix falls short of the budget only if
    every source with a positive weight is exhausted.

    Adds ``size`` (the ``size`` argument, by default the word count; 0 if null or negative), the
    source's ``source_size`` and ``target``, and ``taken``, the tokens sampled across all epochs.
    Per source, ``taken`` sums to the rounded target: every document for each full epoch, then the
    documents before the cutoff, and a prefix of the document at the cutoff. Duplicate rows count
    separately. The result is deterministic.
    """
    if share < 0 or max_epochs <= 0:
        raise ValueError(
            "The share can't be negative, and max_epochs must be positive."
        )
    token_count = greatest(
        (word_count("text") if size is None else size).cast("bigint"), lit(0)
    )
    key = xxhash64(lit(seed), "doc_id", "text")
    cutoff = col(WORK_COLUMN)
    # Wrap the source in a struct to make the join key null-safe.
    docs = docs.drop(WORK_COLUMN).withColumn(DOC_KEY_COLUMN, struct("source"))
    key_sizes = docs.select(
        DOC_KEY_COLUMN, key.alias("key"), token_count.alias("size")
    ).groupBy(DOC_KEY_COLUMN, "key")
    key_sizes = materialize_and_free_shuffles(
        key_sizes.agg(F.sum("size").alias("size"), F.count("*").alias("rows")),
        "mix-keys",
    )
    sources = key_sizes.groupBy(f"{DOC_KEY_COLUMN}.source").agg(
        F.sum("size").alias("source_size")
    )
    targets = _compute_token_targets(
        materialize_and_free_shuffles(
            weighting(materialize_and_free_shuffles(sources, "sources")), "weights"
        ),
        share,
        max_epochs,
    )
    cutoffs = prepare_for_join(_cuts(key_sizes, targets), DOC_KEY_COLUMN)

    joined = docs.join(cutoffs, DOC_KEY_COLUMN)
    if not cutoffs.where(cutoff["rows"] > 1).isEmpty():
        is_tied = key.eqNullSafe(cutoff["key"]) & (cutoff["rows"] > 1)
        joined = joined.where(~is_tied).union(
            _split_cutoff_ties(joined.where(is_tied), token_count)
        )
    doc_size = col("size")
    cutoff_tokens = least(greatest(cutoff["left"], lit(0)), doc_size)
    partial_epoch_tokens = (
        when(key < cutoff["key"], doc_size)
        .when(key == cutoff["key"], cutoff_tokens)
        .otherwise(0)
    )
    sampled_tokens = cutoff["epochs"] * doc_size + partial_epoch_tokens
    result_columns = {
        "source_size": cutoff["source_size"],
        "target": cutoff["target"],
        "taken": sampled_tokens,
    }
    return (
        joined.withColumn("size", token_count)
        .withColumns(result_columns)
        .drop(DOC_KEY_COLUMN, WORK_COLUMN)
    )


def _cuts(key_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each source's number of full ``epochs`` and the cutoff ``key`` of its partial epoch.

    ``left`` is the token budget remaining for the ``rows`` with that key. The key is null for a
    source with no tokens.
    """
    budget = "bigint(round(target))"
    epoch_size = "greatest(source_size, 1)"
    epoch_exprs = (
        f"{budget} div {epoch_size} AS epochs",
        f"{budget} % {epoch_size} AS rest",
    )
    budgets = targets.selectExpr(
        f"struct(source) AS {DOC_KEY_COLUMN}", "source_size", "target", *epoch_exprs
    )
    prefix_sums = _add_prefix_sums(key_sizes).join(
        budgets.select(DOC_KEY_COLUMN, "rest"), DOC_KEY_COLUMN
    )
    cutoff_rows = prefix_sums.where("before <= rest AND rest < before + size")
    cutoffs = budgets.join(
        cutoff_rows.selectExpr(DOC_KEY_COLUMN, "key", "rows", "rest - before AS left"),
        DOC_KEY_COLUMN,
        "left",
    )
    return cutoffs.select(
        DOC_KEY_COLUMN,
        struct(*cutoffs.drop(DOC_KEY_COLUMN, "rest").columns).alias(WORK_COLUMN),
    )


def _split_cutoff_ties(tied_rows: DataFrame, token_count: Column) -> DataFrame:
    """Order duplicate rows at a cutoff by unique keys and allocate the remaining budget in turn."""
    key = xxhash64(monotonically_increasing_id()).alias("key")
    rows = tied_rows.select(
        struct("*").alias("row"), DOC_KEY_COLUMN, key, token_count.alias("size")
    )
    remaining = col("row")[WORK_COLUMN]["left"] - col("before")
    prefix_sums = _add_prefix_sums(materialize_and_free_shuffles(rows, "tied-rows"))
    return prefix_sums.withColumn(
        "row", col("row").withField(f"{WORK_COLUMN}.left", remaining)
    ).select("row.*")


def _add_prefix_sums(key_sizes: DataFrame) -> DataFrame:
    """Add ``before``, the total ``size`` of the source's rows with a lower ``key``."""
    n_partitions = int(key_sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = (n_partitions * _RANGES_PER_TASK).bit_length()
    bucketed = key_sizes.withColumn("range", shiftright("key", 64 - range_bits))
    range_sizes = bucketed.groupBy(DOC_KEY_COLUMN, "range").agg(
        F.sum("size").alias("size")
    )
    range_offset = _sum_preceding_sizes(
        Window.partitionBy(DOC_KEY_COLUMN).orderBy("range")
    ).alias("before")
    offset_in_range = _sum_preceding_sizes(
        Window.partitionBy(DOC_KEY_COLUMN, "range").orderBy("key")
    )
    with_offsets = bucketed.join(
        range_sizes.select(DOC_KEY_COLUMN, "range", range_offset),
        [DOC_KEY_COLUMN, "range"],
    )
    return with_offsets.withColumn("before", col("before") + offset_in_range)


def _sum_preceding_sizes(window) -> Column:
    return zeroifnull(
        F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _compute_token_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Add each source's token ``target``, allocated by water-filling.

    The tokens per unit of weight are increased until the uncapped sources cover the rest of the
    budget.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    tokens_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * tokens_per_weight > cap
        total_size, capped_size, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            zeroifnull(F.sum(when(is_capped, col("source_size")))),
            F.sum(when(~is_capped, weight.cast("decimal(38, 18)"))).cast("double"),
            count_if(is_capped),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * tokens_per_weight, cap))
        tokens_per_weight = (
            share * total_size - max_epochs * capped_size
        ) / uncapped_weight
        prev_n_capped = n_capped


def mix_documents(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with one row per document and ``epoch`` in which it is sampled.

    Rows come from ``plan_mix``, with sizes measured in words. The text at a source's cutoff is
    truncated after its last sampled word. Documents with no words are never sampled.
    """
    plan = plan_mix(docs, weighting, share, max_epochs, seed=seed)
    # Avoid filtering on ``taken``: predicate pushdown would compute the word count twice.
    epochs = expr("CASE WHEN taken > 0 THEN sequence(0L, (taken - 1) div size) END")
    epoch_rows = plan.withColumn("epoch", explode(epochs))
    remaining_words = col("taken") - col("epoch") * col("size")
    # Truncate in the JVM: a second Python UDF in this stage would double its Python workers.
    words = regexp_extract_all("text", lit(_NEXT_WORD_PATTERN), 0)
    truncated_text = array_join(F.slice(words, 1, remaining_words.cast("int")), "")
    return epoch_rows.withColumn(
        "text",
        when(remaining_words < col("size"), truncated_text).otherwise(col("text")),
    )
