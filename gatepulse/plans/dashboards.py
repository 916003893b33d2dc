"""Queries on visits and visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatepulse.jobs import dashboards, delivery
from gatepulse.operators import visitors
from gatepulse.plans.inputs import (
    AGE_BAND_EXPR,
    ARRIVAL_MS_EXPR,
    HOUR_LABEL_EXPR,
    MESSAGES_CTE,
    classified_cte,
    floor_sql,
    table_path,
    table,
)
from gatepulse.workspace import new_temp_path


def _run_dashboard(spark: SparkSession, data_dir: str, per_label: bool) -> DataFrame:
    source_path = table_path(data_dir, "temp_messages")
    output_path = new_temp_path(spark, "dashboard")
    index_paths = (
        f"{output_path}/{dashboards.VISIT_INDEX}",
        f"{output_path}/{dashboards.ABNORMAL_INDEX}",
    )
    return dashboards.start_dashboard(
        spark, source_path, *index_paths, output_path, per_label=per_label
    ).wait()


def _dashboard_sql(partition_by: str) -> str:
    return f"""
WITH {MESSAGES_CTE},
entries AS (
    SELECT 'allcount' AS index_name, seq, {AGE_BAND_EXPR} AS label, temp,
           count(DISTINCT name) OVER (ORDER BY seq) AS uv
    FROM messages
    UNION ALL
    SELECT 'specificcount', seq, {HOUR_LABEL_EXPR}, temp, NULL FROM messages WHERE temp > 37
)
SELECT index_name, label || count(*) OVER w AS doc_id, seq, label, count(*) OVER w AS pv, uv,
       greatest(0, max(temp) OVER w) AS max_temp
FROM entries WINDOW w AS (PARTITION BY {partition_by} ORDER BY seq)
"""


def site_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both dashboard indexes, with site-wide running metrics."""
    return _run_dashboard(spark, data_dir, per_label=False)


SITE_DASHBOARD_SQL = _dashboard_sql("index_name")


def band_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both dashboard indexes, with running metrics per age band and per hour."""
    return _run_dashboard(spark, data_dir, per_label=True)


BAND_DASHBOARD_SQL = _dashboard_sql("index_name, label")


def band_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming visit counts, exact visitor counts and maximum temperature per age band."""
    output_path = new_temp_path(spark, "band-totals")
    return dashboards.start_band_totals(
        spark, table_path(data_dir, "readings"), output_path
    ).wait()


BAND_TOTALS_SQL = f"""
SELECT {AGE_BAND_EXPR} AS age_range, count(*) AS pv, count(DISTINCT name) AS band_uv,
       (SELECT count(DISTINCT name) FROM readings) AS uv, greatest(0, max(temp)) AS max_temp
FROM readings GROUP BY age_range
"""


def abnormal_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming aggregates of abnormal readings per event-time hour."""
    output_path = new_temp_path(spark, "abnormal-hours")
    return dashboards.start_abnormal_hours(
        spark, table_path(data_dir, "readings"), output_path
    ).wait()


ABNORMAL_HOURS_SQL = f"""
SELECT {HOUR_LABEL_EXPR} AS hour_label, count(*) AS abnormal_count, max(temp) AS max_temp
FROM readings WHERE temp > 37 GROUP BY hour_label
"""


def visitor_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored set of distinct visitors and its size."""
    source_path = table_path(data_dir, "readings")
    output_path = new_temp_path(spark, "visitor-set")
    return delivery.start_visitor_set(
        spark, source_path, f"{output_path}/store", output_path
    ).wait()


VISITOR_SET_SQL = """
SELECT name, count(*) OVER () AS uv FROM (SELECT DISTINCT name FROM readings WHERE name IS NOT NULL)
"""


def hourly_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits, visitors and temperatures by event-time hour, age band and class."""
    source_paths = table_path(data_dir, "readings"), table_path(data_dir, "temp_rules")
    return dashboards.build_hourly_dashboard(
        spark, *source_paths, new_temp_path(spark, "hourly-dashboard")
    )


HOURLY_DASHBOARD_SQL = f"""
WITH {classified_cte("readings")}
SELECT {floor_sql("ct", 3600000)} AS hour_start, {AGE_BAND_EXPR} AS age_range, classify,
       count(*) AS pv, count(DISTINCT name) AS uv, count(*) FILTER (temp > 37) AS abnormal_count,
       greatest(0, max(temp)) AS max_temp, sum(temp)::BIGINT // count(*) AS avg_temp
FROM classified GROUP BY hour_start, age_range, classify
"""


def visitor_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact new and cumulative visitor counts per arrival hour."""
    return visitors.compute_visitor_growth(table(spark, data_dir, "readings"))


VISITOR_GROWTH_SQL = f"""
WITH visits AS (
    SELECT name, {floor_sql(ARRIVAL_MS_EXPR, 3600000)} AS hour_start,
           min(hour_start) OVER (PARTITION BY name) AS first_hour
    FROM readings
),
hours AS (
    SELECT hour_start, count(*) AS pv, count(DISTINCT name) AS uv,
           count(DISTINCT name) FILTER (hour_start = first_hour) AS new_visitors
    FROM visits GROUP BY hour_start
)
SELECT *, (sum(new_visitors) OVER (ORDER BY hour_start))::BIGINT AS total_uv FROM hours
"""


def visitor_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and cumulative distinct visitors per age band."""
    return visitors.estimate_visitors(table(spark, data_dir, "readings"))
