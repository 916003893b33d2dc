"""Employee jobs: enrichment with department remarks, visit counts and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from gatepulse import schemas
from gatepulse.functions.json import to_json_record
from gatepulse.jobs.common import (
    decode,
    create_typed_intake,
    create_intake_with_updates,
)
from gatepulse.operators import departments
from gatepulse.operators.decoding import REMARK_DECODER
from gatepulse.operators.joins import DimensionLookup
from gatepulse.operators.rows import union_feeds
from gatepulse.sinks.tables import AppendTable, write_lines, write_run
from gatepulse.sources.feeds import Source, open_feed, read_feed
from gatepulse.streaming.runner import StreamJob
from gatepulse.streaming.state import make_stateful_scan, split_facts_and_due_updates
from gatepulse.workspace import caching

ENRICHED_EMPLOYEE_SCHEMA = f"{schemas.EMPLOYEES}, remark string"
EXPORT_COUNTER = "ACC_PV"
# Defaults for codes missing from the lookup file and for columns missing from a unioned feed.
UNMATCHED_REMARK = "Unknown"
NULL_FILL_VALUES = {"age": -1, "remark": "nothing"}


def start_employee_enrichment(
    spark: SparkSession,
    employees: Source,
    updates: Source,
    output: str,
    *,
    every: float | None = None,
) -> StreamJob:
    """Enrich each employee record with its department's latest remark as of job startup."""
    latest_updates_df = departments.get_latest_updates(
        read_feed(spark, updates, schemas.DEPARTMENTS)
    )
    remark_lookup = DimensionLookup(latest_updates_df, "dep")
    enriched_table = AppendTable(spark, f"{output}/employees", ENRICHED_EMPLOYEE_SCHEMA)

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_table.append(
            departments.join_latest_remark(batch_df, remark_lookup), batch_id
        )

    ingestor = create_typed_intake(spark, employees, schemas.EMPLOYEES, output, every)
    return StreamJob(ingestor.each_batch(enrich_batch), enriched_table.read)


def start_live_enrichment(
    spark: SparkSession,
    employees: Source,
    updates: Source,
    output: str,
    *,
    every: float | None = None,
) -> StreamJob:
    """Enrich employee records through an as-of join with a stream of department updates.

    Both streams share one ``seq`` ordering, and all available updates are read before the records
    that follow them. Updates ahead of the employee stream are buffered until it catches up. Records
    never wait for updates that have not arrived, and emitted rows are never revised.
    """
    feeds = open_feed(employees, schemas.EMPLOYEES), open_feed(
        updates, schemas.DEPARTMENTS
    )
    ingestor = create_intake_with_updates(spark, *feeds, output, every)
    enriched_table = AppendTable(spark, f"{output}/employees", ENRICHED_EMPLOYEE_SCHEMA)

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        employees_df, updates_df = split_facts_and_due_updates(
            batch_df, ingestor.state_path("updates"), batch_id
        )
        scan = make_stateful_scan(ingestor.state_path("remarks"), batch_id)
        enriched_df = departments.join_remark_as_of(
            employees_df.drop("feed", "remark"), updates_df, scan
        )
        enriched_table.append(enriched_df, batch_id)

    return StreamJob(
        ingestor.each_batch(enrich_batch, in_order=True), enriched_table.read
    )


def start_visit_counts(
    spark: SparkSession, source: Source, output: str, *, every: float | None = None
) -> StreamJob:
    """Write each department's running count of named visits after every record."""
    ingestor = create_typed_intake(spark, source, schemas.EMPLOYEES, output, every)
    counts_table = AppendTable(
        spark, f"{output}/visits", "seq bigint, dep string, pv bigint"
    )
    handler = ingestor.tracer(departments.running_visits, counts_table)
    return StreamJob(ingestor.each_batch(handler, in_order=True), counts_table.read)


@caching()
def enrich_from_file(
    spark: SparkSession, employees: Source, lookup: Source, output: str
) -> DataFrame:
    """Join remarks from a manually maintained lookup file, using the last line for each code."""
    lookup_df = decode(spark, lookup, REMARK_DECODER, f"{output}/quarantine")
    remark_lookup = DimensionLookup(
        departments.get_latest_updates(lookup_df, "code"), "code"
    )
    employees_df = read_feed(spark, employees, schemas.EMPLOYEES)
    keyed_df = employees_df.selectExpr("seq", "dep AS code", "name")
    enriched_df = departments.join_latest_remark(
        keyed_df, remark_lookup, UNMATCHED_REMARK
    )
    return write_run(enriched_df.withColumnRenamed("code", "num"), f"{output}/records")


def connect_feeds(
    spark: SparkSession, employees: Source, updates: Source, output: str
) -> DataFrame:
    """Write the union of employee records and department updates, without joining them."""
    feeds = {
        "employees": read_feed(spark, employees, schemas.EMPLOYEES).drop("name"),
        "departments": read_feed(spark, updates, schemas.DEPARTMENTS),
    }
    return write_run(union_feeds(feeds, NULL_FILL_VALUES), f"{output}/records")


def export_employees(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Write employee records as JSON lines and return the observed and written row counts.

    The metric is collected in the write tasks, where Spark counts only successful task attempts.
    """
    observation = Observation(EXPORT_COUNTER)
    employees_df = read_feed(spark, source, schemas.EMPLOYEES).observe(
        observation, count("*").alias("pv")
    )
    json_df = employees_df.select(to_json_record(employees_df, ["dep", "name", "age"]))
    return write_lines(json_df, f"{output}/records").agg(
        lit(EXPORT_COUNTER).alias("counter_name"),
        lit(observation.get["pv"]).cast("bigint").alias("pv"),
        count("*").alias("written_rows"),
    )
