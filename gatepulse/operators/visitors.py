"""Visit counts (``pv``) and exact or approximate distinct visitor counts (``uv``).

Each reading counts as one visit. Visitors are identified by exact match on a non-null name.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    when,
)

from gatepulse.functions.times import HOUR, floor_to
from gatepulse.operators.readings import (
    ELDERLY_BAND,
    YOUNGER_BAND,
    age_band,
    arrival_ms,
    hour_label,
    is_abnormal,
    clamped_temp,
)
from gatepulse.operators.running import Measure, ScanFn, count, highest, running, total
from gatepulse.operators.windows import Aggregator
from gatepulse.workspace import cache_or_materialize

DOCUMENT_SCHEMA = (
    "doc_id string, seq bigint, label string, pv bigint, uv bigint, max_temp int"
)

# 2 ** 14 HyperLogLog registers give a standard error of about 0.8 percent.
HLL_LG_CONFIG_K = 14

VISITOR_AGGREGATOR = Aggregator(
    of_rows=lambda: [
        F.count("*").alias("pv"),
        # Prefix the name: the sketch ignores empty strings, but an empty name is a valid visitor.
        hll_sketch_agg(concat(lit("."), "name"), HLL_LG_CONFIG_K).alias("visitors"),
    ],
    of_summaries=lambda: [
        F.sum("pv").alias("pv"),
        hll_union_agg("visitors").alias("visitors"),
        hll_sketch_estimate(hll_union_agg("visitors")).alias("uv_estimate"),
    ],
)


def _arrival_hour() -> Column:
    return floor_to(arrival_ms(), HOUR)


def hourly_dashboard(classified_df: DataFrame) -> DataFrame:
    """Aggregate visits, visitors and temperatures by event-time hour, age band and class."""
    hour_start = floor_to(col("ct"), HOUR).alias("hour_start")
    return classified_df.groupBy(
        hour_start, age_band().alias("age_range"), "classify"
    ).agg(
        F.count("*").alias("pv"),
        count_distinct("name").alias("uv"),
        count_if(is_abnormal()).alias("abnormal_count"),
        F.max(clamped_temp()).alias("max_temp"),
        expr("sum(temp) div count(*)").alias("avg_temp"),
    )


def compute_visitor_growth(readings_df: DataFrame) -> DataFrame:
    """Count visits and distinct, new and cumulative visitors per arrival hour."""
    visits_df = readings_df.groupBy("name", _arrival_hour().alias("hour_start")).count()
    first_hour = F.min("hour_start").over(Window.partitionBy("name"))
    is_new = isnotnull("name") & (col("hour_start") == first_hour)
    hourly_df = (
        visits_df.withColumn("is_new", is_new)
        .groupBy("hour_start")
        .agg(
            F.sum("count").alias("pv"),
            F.count("name").alias("uv"),
            count_if("is_new").alias("new_visitors"),
        )
    )
    return running(
        cache_or_materialize(hourly_df, "visitor-hours"),
        [],
        ["hour_start"],
        {"total_uv": total("new_visitors")},
    )


def estimate_visitors(readings_df: DataFrame) -> DataFrame:
    """Estimate hourly and cumulative distinct visitors per age band and arrival hour."""
    keyed_df = readings_df.withColumns(
        {"age_range": age_band(), "hour_start": _arrival_hour()}
    )
    hourly_df = VISITOR_AGGREGATOR.summarize(keyed_df, ["age_range", "hour_start"])
    # Each window partition holds one sketch per hour, regardless of the number of readings.
    cumulative_sketch = hll_union_agg("visitors").over(
        Window.partitionBy("age_range").orderBy("hour_start")
    )
    return hourly_df.select(
        "age_range",
        "hour_start",
        "pv",
        hll_sketch_estimate("visitors").alias("uv_estimate"),
        hll_sketch_estimate(cumulative_sketch).alias("total_uv_estimate"),
    )


def find_first_visits(readings_df: DataFrame) -> DataFrame:
    """Return each visitor's ``name`` and the ``seq`` of their first visit."""
    return (
        readings_df.where("name IS NOT NULL")
        .groupBy("name")
        .agg(F.min("seq").alias("seq"))
    )


def build_visit_documents(
    readings_df: DataFrame,
    first_visits_df: DataFrame,
    per_band: bool,
    scan: ScanFn = running,
) -> DataFrame:
    """Build a dashboard document for each reading, labelled with its age band.

    Documents hold the running visit count, visitor count and maximum temperature. With
    ``per_band``, visits and temperature are scoped to the reading's band; the visitor count always
    covers both bands. ``first_visits_df`` holds the ``seq`` of each visitor's first reading.
    """
    visits_df = readings_df.select(
        "seq", age_band().alias("label"), "temp", lit(1).alias("_is_visit")
    )
    # Insert a marker row just before each first visit to count visitors in one pass without a join.
    markers_df = first_visits_df.select("seq", lit(0).alias("_is_visit"))
    timeline_df = visits_df.unionByName(markers_df, allowMissingColumns=True)

    is_visit = col("_is_visit") == 1
    band_conditions = {
        band: col("label") == band for band in (YOUNGER_BAND, ELDERLY_BAND)
    }
    scopes = band_conditions if per_band else {"all": is_visit}
    measures: dict[str, Measure] = {"uv": count(~is_visit)}
    for scope, condition in scopes.items():
        measures[f"pv_{scope}"] = count(condition)
        measures[f"max_temp_{scope}"] = highest(when(condition, clamped_temp()))
    running_df = scan(timeline_df, [], ["seq", "_is_visit"], measures).where(is_visit)
    return _to_documents(
        running_df.withColumns(
            {name: _scoped_measure(name, scopes) for name in ("pv", "max_temp")}
        )
    )


def build_abnormal_documents(
    abnormal_df: DataFrame, per_hour: bool, scan: ScanFn = running
) -> DataFrame:
    """Build a dashboard document for each abnormal reading, labelled with its event-time hour.

    Documents hold the running count and maximum temperature, globally or, with ``per_hour``, by hour.
    """
    labelled_df = abnormal_df.select("seq", hour_label().alias("label"), "temp")
    measures = {"pv": count(), "max_temp": highest(clamped_temp())}
    running_df = scan(labelled_df, ["label"] if per_hour else [], ["seq"], measures)
    return _to_documents(running_df.withColumn("uv", lit(None).cast("bigint")))


def _scoped_measure(measure_name: str, scopes: Mapping[str, Column]) -> Column:
    """Return the measure's value for the scope that the row belongs to."""
    return coalesce(
        *(
            when(condition, col(f"{measure_name}_{scope}"))
            for scope, condition in scopes.items()
        )
    )


def _to_documents(metrics_df: DataFrame) -> DataFrame:
    """Format metrics as documents. ``doc_id`` includes the count, so the index retains history."""
    doc_id = concat("label", col("pv").cast("string")).alias("doc_id")
    return metrics_df.select(doc_id, "seq", "label", "pv", "uv", "max_temp")
