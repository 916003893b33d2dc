"""Tokenization and final, running and approximate word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    posexplode,
    spark_partition_id,
)

from gatepulse.functions.text import tokens
from gatepulse.operators.rows import explode_range
from gatepulse.operators.running import ScanFn, count, running

_SKETCH_MERGE_GROUPS = 256


def tokenize(lines: DataFrame) -> DataFrame:
    """Return one row per token, with its line's ``seq`` and its position in the line."""
    return lines.select(
        "seq", posexplode(tokens(col("line"))).alias("token_pos", "token")
    )


def _explode_words(lines: DataFrame) -> DataFrame:
    return lines.select(explode(tokens(col("line"))).alias("word"))


def count_words(lines: DataFrame) -> DataFrame:
    """Count the occurrences of each word in a batch or streaming DataFrame."""
    return _explode_words(lines).groupBy("word").agg(F.count("*").alias("word_count"))


def running_counts(lines: DataFrame) -> DataFrame:
    """Return one row for each value of each word's running count.

    A word that occurs n times has running counts 1 to n regardless of line order, so they are
    generated from the final counts to avoid sorting the tokens.
    """
    counts_df = explode_range(
        count_words(lines), lit(1), col("word_count"), "running_count"
    )
    return counts_df.select("word", "running_count")


def add_running_counts(lines: DataFrame, scan: ScanFn = running) -> DataFrame:
    """Return each token with its position and running occurrence count."""
    return scan(
        tokenize(lines), ["token"], ["seq", "token_pos"], {"running_count": count()}
    )


def find_frequent_words(lines: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find words that make up at least ``1 / inverse_support`` of all tokens, in fixed memory.

    There are no false negatives, and no word below half that threshold is reported. Each count's
    error is less than half the threshold times the total number of tokens.
    """
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the token count.
    num_counters = 20 * inverse_support
    merge_group = spark_partition_id() % _SKETCH_MERGE_GROUPS
    sketches_df = (
        _explode_words(lines)
        .withColumn("merge_group", merge_group)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(word, {num_counters}) AS sketch"),
            F.count("*").alias("tokens"),
        )
    )
    # Combining zero sketches fails; grouping by a constant skips the aggregate on empty input.
    merged_df = sketches_df.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("tokens").alias("total_tokens"),
    )
    candidates_df = merged_df.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {2 * inverse_support})) AS (word, count_estimate)",
        "total_tokens",
    )
    return candidates_df.where(
        col("count_estimate") >= col("total_tokens") * (0.75 / inverse_support)
    )
