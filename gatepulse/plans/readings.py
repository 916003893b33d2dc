"""Queries on typed readings: time labels, exports, routing, running aggregates and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatepulse.jobs import exports, people
from gatepulse.operators import lateness, readings, risk
from gatepulse.plans.inputs import (
    AGE_BAND_EXPR,
    HOUR_LABEL_EXPR,
    table_path,
    table,
    format_time_sql,
)
from gatepulse.workspace import new_temp_path


def time_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each reading's event time at day, hour, minute and second granularity."""
    return readings.add_time_labels(table(spark, data_dir, "readings"))


TIME_LABELS_SQL = f"""
SELECT seq,
       {format_time_sql("ct", "%Y%m%d")} AS day_label,
       {format_time_sql("ct", "%Y-%m-%d")} AS date_text,
       {format_time_sql("ct", "%Y%m%d%H")} AS hour_label,
       {format_time_sql("ct", "%Y%m%d%H%M")} AS minute_label,
       {format_time_sql("ct", "%Y%m%d%H%M%S")} AS second_label,
       {format_time_sql("ct", "%Y-%m-%d %H:%M:%S")} AS time_text
FROM readings
"""


def exported_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export readings with age over 10 and return the exported JSON lines."""
    output = new_temp_path(spark, "exported-readings")
    return exports.export_readings(spark, table_path(data_dir, "readings"), output)


EXPORTED_READINGS_SQL = """
SELECT seq,
       json_object('name', name, 'age', age, 'temp', temp, 'ct', ct::VARCHAR)::VARCHAR AS json_text
FROM readings WHERE age > 10
"""


def wide_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all readings with age band and hour, and copy abnormal ones to a side output."""
    output = new_temp_path(spark, "wide-routes")
    return exports.split_wide_readings(spark, table_path(data_dir, "readings"), output)


WIDE_ROUTES_SQL = f"""
WITH wide AS (
    SELECT seq, name, age, temp, ct, {AGE_BAND_EXPR} AS age_range, {HOUR_LABEL_EXPR} AS format_ct
    FROM readings
)
SELECT 'main' AS route, * FROM wide
UNION ALL
SELECT 'specificTemp', * FROM wide WHERE temp > 37
"""


def side_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route readings to the main output and the elderly and abnormal-temperature side outputs."""
    output = new_temp_path(spark, "side-outputs")
    return exports.start_side_outputs(
        spark, table_path(data_dir, "readings"), output
    ).wait()


SIDE_OUTPUTS_SQL = """
SELECT 'main' AS route, seq, name, age, temp, ct FROM readings
UNION ALL
SELECT 'OldPerson', seq, name, age, temp, ct FROM readings WHERE age >= 60
UNION ALL
SELECT 'ErrorTemp', seq, name, age, temp, ct FROM readings WHERE temp > 37
"""


def spread_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition readings evenly across four writers."""
    output = new_temp_path(spark, "spread-readings")
    return exports.redistribute_readings(
        spark, table_path(data_dir, "readings"), output
    )


def temperature_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket readings into three outputs by temperature modulo 3."""
    output = new_temp_path(spark, "temperature-buckets")
    return exports.bucket_by_temperature(
        spark, table_path(data_dir, "readings"), output
    )


TEMPERATURE_BUCKETS_SQL = """
SELECT seq, name, age, temp, ct, (temp % 3 + 3) % 3 AS bucket_id FROM readings
"""


def age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's running min age, max age and reading count."""
    output = new_temp_path(spark, "age-stats")
    return people.report_age_stats(spark, table_path(data_dir, "readings"), output)


def streamed_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of ``age_stats``."""
    output = new_temp_path(spark, "streamed-age-stats")
    return people.start_age_stats(
        spark, table_path(data_dir, "readings"), output
    ).wait()


AGE_STATS_SQL = """
SELECT seq, name, min(age) OVER w AS min_age, max(age) OVER w AS max_age,
       count(*) OVER w AS reading_count
FROM readings WINDOW w AS (PARTITION BY name ORDER BY seq)
"""
STREAMED_AGE_STATS_SQL = AGE_STATS_SQL


def age_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's running age sum, with their first reading's temperature and time."""
    return readings.running_age_sum(table(spark, data_dir, "readings"))


def streamed_age_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of ``age_sums``."""
    output = new_temp_path(spark, "streamed-age-sums")
    return people.start_age_sums(spark, table_path(data_dir, "readings"), output).wait()


AGE_SUMS_SQL = """
SELECT seq, name, (sum(age) OVER w)::BIGINT AS age_sum,
       first_value(temp) OVER w AS first_temp, first_value(ct) OVER w AS first_ct
FROM readings WINDOW w AS (PARTITION BY name ORDER BY seq)
"""
STREAMED_AGE_SUMS_SQL = AGE_SUMS_SQL


def lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's watermark lag and flag it as late with and without a 5-second delay."""
    return lateness.audit_lateness(table(spark, data_dir, "readings"))


WATERMARKED_READINGS_CTE = """
marked AS (
    SELECT *, greatest(0, max(ct) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW))
              AS watermark_ms
    FROM readings
)"""

LATENESS_AUDIT_SQL = f"""
WITH {WATERMARKED_READINGS_CTE}
SELECT seq, ct, watermark_ms, greatest(watermark_ms - ct, 0) AS lag_ms,
       lag_ms > 0 AS is_late, lag_ms > 5000 AS is_late_with_delay
FROM marked
"""


def abnormal_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the probability of an abnormal reading from age and the person's previous reading."""
    return risk.fit_risk_model(table(spark, data_dir, "readings"))
