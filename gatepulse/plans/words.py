"""Tokenization and word count queries on lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatepulse.jobs import words as jobs
from gatepulse.operators import words
from gatepulse.plans.inputs import LINE_TOKENS_EXPR, table_path, table
from gatepulse.workspace import new_temp_path

_TOKENS_CTE = f"""
tokens AS (
    SELECT seq, (generate_subscripts(list, 1) - 1)::INTEGER AS token_pos, unnest(list) AS token
    FROM (SELECT seq, {LINE_TOKENS_EXPR} AS list FROM text_lines)
)"""


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each line into one row per token, with its position."""
    return words.tokenize(table(spark, data_dir, "text_lines"))


LINE_TOKENS_SQL = f"WITH {_TOKENS_CTE} SELECT * FROM tokens"


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all lines and return the final count for each word."""
    output = new_temp_path(spark, "word-counts")
    return jobs.start_word_count(
        spark, table_path(data_dir, "text_lines"), output
    ).wait()


WORD_COUNTS_SQL = f"""
WITH {_TOKENS_CTE} SELECT token AS word, count(*) AS word_count FROM tokens GROUP BY token
"""


def exported_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export running word counts to CSV files and read them back."""
    output = new_temp_path(spark, "exported-counts")
    return jobs.export_running_counts(spark, table_path(data_dir, "text_lines"), output)


EXPORTED_COUNTS_SQL = f"""
WITH {_TOKENS_CTE}
SELECT token AS word, row_number() OVER (PARTITION BY token) AS running_count FROM tokens
"""


def numbered_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token with its position and running occurrence count."""
    return words.add_running_counts(table(spark, data_dir, "text_lines"))


NUMBERED_OCCURRENCES_SQL = f"""
WITH {_TOKENS_CTE}
SELECT *, row_number() OVER (PARTITION BY token ORDER BY seq, token_pos) AS running_count
FROM tokens
"""


def streamed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream running word counts to CSV files and read them back."""
    output = new_temp_path(spark, "streamed-counts")
    return jobs.start_running_counts(
        spark, table_path(data_dir, "text_lines"), output
    ).wait()


STREAMED_COUNTS_SQL = f"""
SELECT seq, token_pos, token AS word, running_count FROM ({NUMBERED_OCCURRENCES_SQL})
"""


def frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that account for at least 0.1% of all tokens, with approximate counts."""
    return words.find_frequent_words(table(spark, data_dir, "text_lines"))
