"""Reject documents whose text statistics are outliers for their language and source.

Everything here runs in the JVM: the statistics are per-row array expressions, and the estimates
are aggregations over a narrow table of those statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    sqrt,
    struct,
    when,
)

from gatepulse.llm.covariance import fit_robust, squared_distance
from gatepulse.llm.frames import materialize_and_free_shuffles
from gatepulse.llm.words import WORD_PATTERN
from gatepulse.operators.joins import DimensionLookup

REPEAT_WINDOW = 8
# Character classes to count, keyed by output column.
CHAR_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
}

# Maps each feature expression to its noise floor: the spread tolerated even if a source has zero
# variance. Lengths are log-transformed and ratios square-rooted to stabilise their variance.
QUALITY_FEATURES = {
    "ln(word_chars / n_words)": 0.03,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.04,
    "sqrt(n_digits / word_chars)": 0.08,
    "sqrt(n_dup_lines / n_lines)": 0.12,
    "sqrt(n_repeat_words / n_words)": 0.12,
    "sqrt(n_stutters / n_words)": 0.04,
}


def compute_text_statistics(docs: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return ``passthrough_columns`` plus counts over the full text, which are all 0 for null text.

    ``word_chars`` counts the code points in words. ``n_lines`` counts the lines containing a word,
    and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by 8-grams that occur more than once in the text, and ``n_stutters`` the words equal to
    the preceding word.
    """
    text = coalesce("text", lit(""))
    char_counts = (
        regexp_count(text, lit(pattern)).alias(name)
        for name, pattern in CHAR_COUNT_PATTERNS.items()
    )
    df = docs.select(
        struct(*passthrough_columns).alias("kept"),
        *char_counts,
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    count_exprs = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_stutters": expr(
            "size(filter(words, (word, i) -> word = get(words, i - 1)))"
        ),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
    }
    df = _count_repeated_words(df.withColumns(count_exprs))
    stat_columns = [*count_exprs, *CHAR_COUNT_PATTERNS, "n_repeat_words"]
    return df.select("kept.*", *(col(name).cast("bigint") for name in stat_columns))


def _count_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of words covered by repeated n-grams.

    Each intermediate array is referenced more than once by the next step, so the optimizer
    computes it once instead of inlining it.
    """
    df = df.withColumn("grams", col("words"))
    width = 1
    while width < REPEAT_WINDOW:
        count_sql = f"greatest(size(grams) - {width}, 0)"
        slices_sql = (
            f"slice(grams, 1, {count_sql}), slice(grams, {width + 1}, {count_sql})"
        )
        df = df.withColumn(
            "grams", expr(f"zip_with({slices_sql}, (a, b) -> xxhash64(a, b))")
        )
        width *= 2
    steps = {
        "ranked": """
            CASE WHEN size(array_distinct(grams)) < size(grams)
            THEN sort_array(transform(grams, (gram, start) -> struct(gram, start))) END""",
        "starts": """
            sort_array(filter(ranked, (own, i) ->
                own.gram = get(ranked, i - 1).gram OR own.gram = get(ranked, i + 1).gram).start)""",
        "n_repeat_words": f"""
            coalesce(aggregate(
                transform(starts, (own, i) -> least(get(starts, i + 1) - own, {REPEAT_WINDOW})),
                0, (total, covered) -> total + covered), 0)""",
    }
    for name, sql in steps.items():
        df = df.withColumn(name, expr(sql))
    return df


def evaluate_quality(
    docs: DataFrame,
    max_distance: float = 7.0,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_stable_words: int = 100,
    min_group_size: int = 50,
    support: float = 0.6,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, text statistics and these columns for each row.

    - ``base_failed``: the text has fewer than ``min_words`` words (including null and empty
      texts), or more than ``max_repeat_percent`` percent of its words are repeated.
    - ``distance``: the Mahalanobis distance of its ``QUALITY_FEATURES`` from a robust estimate
      fitted on all documents of the same language and source that pass the base rules. Ratios are
      noisy in short texts, so below ``min_stable_words`` the distance is scaled by
      ``sqrt(n_words / min_stable_words)``.
    - ``kept``: the document passes the base rules and its distance does not exceed
      ``max_distance``.

    Null is treated as a regular language or source, and duplicate rows all count. A group with
    fewer than ``min_group_size`` documents falls back to the estimate for its language, then to
    the one for the whole corpus. The distance is null if the corpus is also too small or the text
    has no words. No other input columns are read or returned.
    """
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    statistics = compute_text_statistics(docs, "doc_id", "lang", "source")
    statistics = materialize_and_free_shuffles(statistics, "statistics").withColumn(
        "base_failed", (col("n_words") < max(min_words, 1)) | too_repetitive
    )
    feature_vector = when(col("n_words") > 0, array(*map(expr, QUALITY_FEATURES)))
    features = statistics.withColumns({"point": feature_vector, "own": _levels()[0]})
    group_members = features.where("NOT base_failed").withColumn(
        "group", explode(array(*_levels()))
    )

    reference_groups = DimensionLookup(
        _assign_reference_groups(statistics, group_members, min_group_size), "own"
    )
    required_groups = DimensionLookup(
        reference_groups.rows.select("group").distinct(), "group"
    )
    noise_floors = list(QUALITY_FEATURES.values())
    training_points = required_groups.enrich(
        group_members.select("group", "point"), "inner"
    )
    estimates = fit_robust(training_points, noise_floors, support)

    scored = DimensionLookup(estimates, "group").enrich(
        reference_groups.enrich(features)
    )
    length_factor = least(col("n_words") / min_stable_words, lit(1.0))
    distance = F.round(sqrt(length_factor * squared_distance(len(noise_floors))), 6)
    is_inlier = coalesce(col("distance") <= max_distance, lit(True))
    scored = scored.select(*statistics.columns, distance.alias("distance"))
    return scored.withColumn("kept", ~col("base_failed") & is_inlier)


def _levels() -> list[Column]:
    """Return a row's grouping keys, most specific first: language and source, language, corpus."""
    wildcard = lit(None).cast("string")
    group_keys = [
        (col("lang"), col("source")),
        (col("lang"), wildcard),
        (wildcard, wildcard),
    ]
    return [
        struct(lit(level).alias("level"), lang.alias("lang"), source.alias("source"))
        for level, (lang, source) in enumerate(group_keys)
    ]


def _assign_reference_groups(
    statistics: DataFrame, group_members: DataFrame, min_group_size: int
) -> DataFrame:
    """Map each language and source (``own``) to the most specific ``group`` with enough rows."""
    eligible_groups = (
        group_members.groupBy("group").count().where(col("count") >= min_group_size)
    )
    lang_sources = statistics.select("lang", "source").distinct()
    candidates = lang_sources.select(
        _levels()[0].alias("own"), explode(array(*_levels())).alias("group")
    )
    return (
        candidates.join(eligible_groups, "group")
        .groupBy("own")
        .agg(F.min("group").alias("group"))
    )
