"""Running aggregates per person and detection of consecutive readings from shared badges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gatepulse import schemas
from gatepulse.functions.text import is_full_match
from gatepulse.jobs.common import create_typed_intake
from gatepulse.operators.patterns import expand_match_members
from gatepulse.operators.readings import (
    BADGE_PATTERN,
    RUN_LENGTH,
    RUN_LIMIT_MS,
    find_name_runs,
    running_age_stats,
    running_age_sum,
)
from gatepulse.sinks.tables import AppendTable, write_run
from gatepulse.sources.feeds import Source, read_feed
from gatepulse.streaming.patterns import RunMatches, RunReadings
from gatepulse.streaming.runner import StreamJob

AGE_STATS_SCHEMA = (
    "seq bigint, name string, min_age int, max_age int, reading_count bigint"
)
AGE_SUM_SCHEMA = (
    "seq bigint, name string, age_sum bigint, first_temp int, first_ct bigint"
)


def report_age_stats(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Write each person's running min age, max age and reading count after every reading."""
    stats_df = running_age_stats(read_feed(spark, source, schemas.READING_FIELDS))
    return write_run(stats_df, f"{output}/age_stats")


def start_age_stats(
    spark: SparkSession, source: Source, output: str, *, every: float | None = None
) -> StreamJob:
    """Stream readings and write each person's running age statistics after every reading."""
    ingestor = create_typed_intake(
        spark, source, schemas.READING_FIELDS, output, every
    ).only("seq", "name", "age")
    stats_table = AppendTable(spark, f"{output}/age_stats", AGE_STATS_SCHEMA)
    handler = ingestor.tracer(running_age_stats, stats_table)
    return StreamJob(ingestor.each_batch(handler, in_order=True), stats_table.read)


def start_age_sums(
    spark: SparkSession, source: Source, output: str, *, every: float | None = None
) -> StreamJob:
    """Stream readings and write each person's running sum of ages after every reading."""
    ingestor = create_typed_intake(spark, source, schemas.READING_FIELDS, output, every)
    sums_table = AppendTable(spark, f"{output}/age_sums", AGE_SUM_SCHEMA)
    handler = ingestor.tracer(running_age_sum, sums_table)
    return StreamJob(ingestor.each_batch(handler, in_order=True), sums_table.read)


def report_name_runs(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    pattern: str = BADGE_PATTERN,
    min_length: int = RUN_LENGTH,
    limit_ms: int = RUN_LIMIT_MS,
    list_per_match: bool = False,
) -> DataFrame:
    """Write each run of consecutive names matching ``pattern`` within ``limit_ms``, and its readings.

    Matches overlap, so ``match_readings`` stores each reading once, and a match covers the readings
    from its ``first_position`` to its ``last_position``. With ``list_per_match``, readings are also
    written once per match, which produces far more rows for long runs.
    """
    readings_df = read_feed(spark, source, schemas.READINGS)
    runs = find_name_runs(readings_df, pattern, min_length, limit_ms)
    matches_df = write_run(runs.matches(), f"{output}/matches")
    members_df = write_run(runs.members(), f"{output}/match_readings")
    if list_per_match:
        write_run(
            expand_match_members(matches_df, members_df), f"{output}/readings_per_match"
        )
    return matches_df


def start_name_runs(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    pattern: str = BADGE_PATTERN,
    min_length: int = RUN_LENGTH,
    limit_ms: int = RUN_LIMIT_MS,
    every: float | None = None,
) -> StreamJob:
    """Emit each run of matching names within ``limit_ms`` as soon as the next reading arrives."""
    ingestor = create_typed_intake(spark, source, schemas.READINGS, output, every)
    state_path = ingestor.state_path("readings")
    matches = RunMatches(spark, f"{output}/matches", state_path, min_length, limit_ms)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        name_matches = is_full_match(col("name"), pattern)
        matches.add(batch_df.withColumn("qualifies", name_matches), batch_id)

    queries = ingestor.only("seq", "name", "received_at").each_batch(
        process_batch, in_order=True
    )
    return StreamJob(queries, matches.read)


def start_name_run_readings(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    pattern: str = BADGE_PATTERN,
    min_length: int = RUN_LENGTH,
    limit_ms: int = RUN_LIMIT_MS,
    every: float | None = None,
) -> StreamJob:
    """Write the readings of each run of matching names within ``limit_ms`` once the next one arrives.

    Readings are consecutive in ``seq`` order, so written rows never change. All overlapping matches
    are emitted, each with its own readings, identified by its ``first_seq`` and ``last_seq``.
    """
    ingestor = create_typed_intake(spark, source, schemas.READINGS, output, every)
    paths = f"{output}/readings", ingestor.state_path("open_run")
    runs = RunReadings(spark, *paths, schemas.READING_FIELDS, min_length, limit_ms)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        runs.add(batch_df, is_full_match(col("name"), pattern), batch_id)

    return StreamJob(ingestor.each_batch(process_batch, in_order=True), runs.read)
