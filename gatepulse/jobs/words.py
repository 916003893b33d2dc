"""Word count jobs for text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from gatepulse import schemas
from gatepulse.jobs.common import create_typed_intake
from gatepulse.operators.running import ScanFn
from gatepulse.operators.words import count_words, add_running_counts, running_counts
from gatepulse.sinks.tables import AppendTable, KeyedTable, write_run
from gatepulse.sources.feeds import Source, read_feed
from gatepulse.streaming.runner import StreamJob

RUNNING_COUNT_SCHEMA = "seq bigint, token_pos int, word string, running_count bigint"

# Standard CSV options that round-trip every word unchanged. Words never contain spaces, so using a
# space as the null marker distinguishes the empty string from null.
_LOSSLESS_CSV_OPTIONS = {
    "header": "false",
    "escape": '"',
    "quoteAll": "true",
    "nullValue": " ",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def start_word_count(
    spark: SparkSession, source: Source, output: str, *, every: float | None = None
) -> StreamJob:
    """Count words in a stream of lines and upsert the counts that change."""
    counts_table = KeyedTable(
        spark, f"{output}/counts", "word string, word_count bigint", ["word"]
    )
    ingestor = create_typed_intake(
        spark, source, schemas.UNORDERED_LINES, output, every
    )
    return StreamJob(ingestor.each_update(count_words, counts_table), counts_table.read)


def start_running_counts(
    spark: SparkSession, source: Source, output: str, *, every: float | None = None
) -> StreamJob:
    """Stream lines and append each word, with its position and running count, to headerless CSV."""

    def compute_running_counts(lines_df: DataFrame, scan: ScanFn) -> DataFrame:
        return add_running_counts(lines_df, scan).withColumnRenamed("token", "word")

    counts_table = AppendTable(
        spark, f"{output}/counts", RUNNING_COUNT_SCHEMA, "csv", _LOSSLESS_CSV_OPTIONS
    )
    ingestor = create_typed_intake(spark, source, schemas.LINES, output, every)
    handler = ingestor.tracer(compute_running_counts, counts_table)
    return StreamJob(ingestor.each_batch(handler, in_order=True), counts_table.read)


def export_running_counts(
    spark: SparkSession, source: Source, output: str, *, writers: int = 2
) -> DataFrame:
    """Write every word's running count as headerless CSV, partitioned by writer.

    All counts for a word hash to one output partition, which multiple tasks can write in parallel.
    """
    if writers < 1:
        raise ValueError("At least one writer is needed.")
    counts_df = running_counts(read_feed(spark, source, schemas.UNORDERED_LINES))
    assigned_df = counts_df.withColumn("writer_id", pmod(F.hash("word"), lit(writers)))
    written_df = write_run(
        assigned_df, f"{output}/counts", "csv", ["writer_id"], _LOSSLESS_CSV_OPTIONS
    )
    return written_df.drop("writer_id")
