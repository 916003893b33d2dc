"""Dashboard jobs for visits, unique visitors and abnormal readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from gatepulse import schemas
from gatepulse.jobs.common import create_decoded_intake, create_typed_intake
from gatepulse.operators import visitors
from gatepulse.operators.decoding import MESSAGE_DECODER
from gatepulse.operators.readings import (
    ELDERLY_BAND,
    TEMP_THRESHOLD,
    YOUNGER_BAND,
    age_band,
    hour_label,
    is_abnormal,
    clamped_temp,
)
from gatepulse.operators.rows import union_feeds
from gatepulse.operators.rules import RuleClassifier
from gatepulse.sinks.stores import Store, open_store
from gatepulse.sinks.tables import KeyedTable, write_run
from gatepulse.sources.feeds import Source, read_feed
from gatepulse.streaming.runner import StreamJob
from gatepulse.streaming.state import make_stateful_scan

VISIT_INDEX = "allcount"
ABNORMAL_INDEX = "specificcount"

BAND_TOTALS_SCHEMA = (
    "age_range string, pv bigint, band_uv bigint, uv bigint, max_temp int"
)
ABNORMAL_HOUR_SCHEMA = "hour_label string, abnormal_count bigint, max_temp int"


def start_dashboard(
    spark: SparkSession,
    source: Source,
    visit_index: Store | str,
    abnormal_index: Store | str,
    output: str,
    *,
    per_label: bool = False,
    temp_limit: int = TEMP_THRESHOLD,
    every: float | None = None,
) -> StreamJob:
    """Stream running visit metrics and abnormal readings to two indexes, one document per message.

    Metrics are site-wide by default. With ``per_label`` they are grouped by age band in the visit
    index and by measurement hour in the abnormal index. Unique visitors are always counted
    site-wide, deduplicated against the names in ``output/visitors``.
    """
    ingestor = create_decoded_intake(spark, source, MESSAGE_DECODER, output, every)
    visitors_table = KeyedTable(
        spark, f"{output}/visitors", "name string, seq bigint", ["name"]
    )
    visit_store, abnormal_store = (
        open_store(spark, location, visitors.DOCUMENT_SCHEMA, "doc_id", "seq")
        for location in (visit_index, abnormal_index)
    )

    def index_visits(batch_df: DataFrame, batch_id: int) -> None:
        new_visitors_df = visitors_table.insert_new(
            visitors.find_first_visits(batch_df), batch_id
        )
        scan = make_stateful_scan(ingestor.state_path("visits"), batch_id)
        visit_store.upsert(
            visitors.build_visit_documents(batch_df, new_visitors_df, per_label, scan),
            batch_id,
        )

    def index_abnormal(batch_df: DataFrame, batch_id: int) -> None:
        abnormal_df = batch_df.where(is_abnormal(temp_limit))
        scan = make_stateful_scan(ingestor.state_path("abnormal"), batch_id)
        abnormal_store.upsert(
            visitors.build_abnormal_documents(abnormal_df, per_label, scan), batch_id
        )

    def read_result() -> DataFrame:
        combined_df = union_feeds(
            {VISIT_INDEX: visit_store.read(), ABNORMAL_INDEX: abnormal_store.read()}
        )
        return combined_df.withColumnRenamed("feed", "index_name")

    reading_ingestor = ingestor.only(*schemas.READING_COLUMNS)
    return StreamJob(
        reading_ingestor.each_batch(index_visits, index_abnormal, in_order=True),
        read_result,
    )


def start_band_totals(
    spark: SparkSession, source: Source, output: str, *, every: float | None = None
) -> StreamJob:
    """Maintain a table of visits, exact unique visitors and maximum temperature per age band.

    ``band_uv`` is the band's unique visitor count, and ``uv`` is the site-wide count. Previously
    seen names are held in Spark's state store, so each micro-batch looks up only its own names.
    """
    totals_table = KeyedTable(
        spark, f"{output}/bands", BAND_TOTALS_SCHEMA, ["age_range"]
    )

    def aggregate_by_band(readings_df: DataFrame) -> DataFrame:
        visits_df = readings_df.select(
            "name", age_band().alias("band"), clamped_temp().alias("temp")
        )
        # Deduplicate visitors both per band and site-wide. A null band represents the whole site.
        scopes = explode(array("band", lit(None))).alias("band")
        new_visitors_df = (
            visits_df.where("name IS NOT NULL").select("name", scopes).dropDuplicates()
        )
        events_df = visits_df.drop("name").unionByName(
            new_visitors_df, allowMissingColumns=True
        )

        def build_metrics(band: str) -> Column:
            temp, name = (when(col("band") == band, col(c)) for c in ("temp", "name"))
            return struct(
                lit(band).alias("age_range"),
                count(temp).alias("pv"),
                count(name).alias("band_uv"),
                count_if(isnull("band")).alias("uv"),
                F.max(temp).alias("max_temp"),
            )

        bands_df = events_df.agg(
            array(build_metrics(YOUNGER_BAND), build_metrics(ELDERLY_BAND)).alias(
                "bands"
            )
        )
        return bands_df.select(inline("bands")).where("pv > 0")

    ingestor = create_typed_intake(spark, source, schemas.READINGS, output, every)
    return StreamJob(
        ingestor.each_update(aggregate_by_band, totals_table), totals_table.read
    )


def start_abnormal_hours(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    temp_limit: int = TEMP_THRESHOLD,
    every: float | None = None,
) -> StreamJob:
    """Maintain a table of abnormal readings aggregated by measurement hour.

    No watermark is used: late readings always update their hour, and state grows by only one row
    per hour.
    """
    hourly_table = KeyedTable(
        spark, f"{output}/hours", ABNORMAL_HOUR_SCHEMA, ["hour_label"]
    )

    def aggregate_by_hour(readings_df: DataFrame) -> DataFrame:
        return (
            readings_df.where(is_abnormal(temp_limit))
            .groupBy(hour_label().alias("hour_label"))
            .agg(count("*").alias("abnormal_count"), F.max("temp").alias("max_temp"))
        )

    ingestor = create_typed_intake(spark, source, schemas.READINGS, output, every)
    return StreamJob(
        ingestor.each_update(aggregate_by_hour, hourly_table), hourly_table.read
    )


def build_hourly_dashboard(
    spark: SparkSession, source: Source, rules: Source, output: str
) -> DataFrame:
    """Write metrics by hour, age band and class. A rerun overwrites the table."""
    classifier = RuleClassifier(read_feed(spark, rules, schemas.RULES))
    classified_df = classifier.classify(
        read_feed(spark, source, schemas.READING_FIELDS)
    )
    return write_run(visitors.hourly_dashboard(classified_df), f"{output}/dashboard")
