"""Event-time sessionization that stays parallel even when one key is continuously active.

A session starts at its first event and ends one gap after its last. Events exactly one gap apart
belong to the same session.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from gatepulse.functions.times import floor_to
from gatepulse.operators.running import highest, running
from gatepulse.operators.windows import Aggregator
from gatepulse.workspace import cache_or_materialize


def session_pieces(
    df: DataFrame, keys: Sequence[str], gap_ms: int, aggregator: Aggregator
) -> DataFrame:
    """Pre-aggregate events into partial sessions by ``gap_ms`` bucket, which never spans sessions."""
    return (
        df.groupBy(*keys, floor_to(col("ct"), gap_ms).alias("_stretch"))
        .agg(
            F.min("ct").alias("session_start"),
            (F.max("ct") + gap_ms).alias("session_end"),
            F.min("seq").alias("first_seq"),
            *aggregator.of_rows(),
        )
        .drop("_stretch")
    )


def assign_sessions(partial_sessions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``merged_start``, the start of the session that each partial session belongs to.

    The input may include previously merged sessions. A row begins a new session if it starts after
    the end of every preceding row for its key.
    """
    session_start = col("session_start")
    is_new_session = isnull("_reach") | (session_start > col("_reach"))
    return running(
        cache_or_materialize(partial_sessions_df, "session-pieces"),
        keys,
        ["session_start", "first_seq"],
        {"_reach": highest("session_end").before()},
        {"merged_start": highest(when(is_new_session, session_start))},
    ).drop("_reach")


def merge_partial_sessions(
    sessionized_df: DataFrame, keys: Sequence[str], aggregator: Aggregator
) -> DataFrame:
    """Merge partial sessions into one row per session, keeping the partial-session schema."""
    return sessionized_df.groupBy(
        *keys, col("merged_start").alias("session_start")
    ).agg(
        F.max("session_end").alias("session_end"),
        F.min("first_seq").alias("first_seq"),
        *aggregator.of_summaries(),
    )
