"""Console sink that prints rows with a label prefix."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from gatepulse.functions.json import to_json_record


def format_labelled_lines(df: DataFrame, label: str) -> DataFrame:
    """Format each row as the string ``label> {json}``."""
    return df.select(
        concat(lit(f"{label}> "), to_json_record(df, df.columns)).alias("line")
    )


def print_rows(df: DataFrame, label: str) -> None:
    """Print every row to stdout from the task that processes its partition.

    On a cluster, the output appears in the executor logs. Spark's built-in console sink would
    instead collect each batch to the driver and show only its first rows.
    """

    def print_batches(batches):
        for batch in batches:
            sys.stdout.write("".join(f"{line}\n" for line in batch["line"].to_pylist()))
            sys.stdout.flush()
        yield from ()

    sink_df = format_labelled_lines(df, label).mapInArrow(print_batches, "line string")
    sink_df.write.format("noop").mode("append").save()
