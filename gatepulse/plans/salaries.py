"""Queries on salary lines: parsing, tumbling windows, late data and session windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatepulse.jobs import salaries as jobs
from gatepulse.operators import salaries
from gatepulse.operators.decoding import SALARY_DECODER
from gatepulse.plans.inputs import (
    SALARIES_CTE,
    floor_sql,
    table_path,
    parse_time_sql,
    table,
)
from gatepulse.workspace import new_temp_path, cache_or_materialize

_WINDOWED_SALARIES_CTE = f"""{SALARIES_CTE},
placed AS (
    SELECT *, {floor_sql("ct", 10000)} AS window_start, window_start + 10000 AS window_end,
           greatest(0, max(ct) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW))
               - (window_end - 1) AS overdue_ms
    FROM salaries
)"""
_WINDOW_SELECT_LIST = """
country, window_start, window_end,
greatest(0, max(salary)) AS max_salary, count(*) AS total_count"""


def _source(data_dir: str) -> str:
    return table_path(data_dir, "salary_lines")


def _load_salary_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events_df = SALARY_DECODER.records(table(spark, data_dir, "salary_lines"))
    return cache_or_materialize(events_df.drop("name"), "salary-events")


def parsed_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each salary line into typed columns, which are null for invalid lines."""
    return jobs.load_salary_lines(
        spark, _source(data_dir), new_temp_path(spark, "parsed-salaries")
    )


PARSED_SALARIES_SQL = f"""
WITH {SALARIES_CTE}
SELECT seq, ct IS NOT NULL AS is_valid, country, name, ct, salary
FROM salary_lines LEFT JOIN salaries USING (seq)
"""


def normalized_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's time string, with its format and parsed value if a known format matches."""
    return salaries.normalize_times(table(spark, data_dir, "salary_lines"))


NORMALIZED_TIMES_SQL = f"""
WITH attempts AS (
    SELECT seq, string_split(line, ',')[3] AS time_text,
           [{parse_time_sql("time_text", "%Y%m%d%H%M%S")},
            {parse_time_sql("time_text", "%Y%m%d%H%M")},
            {parse_time_sql("time_text", "%Y%m%d%H")},
            {parse_time_sql("time_text", "%Y%m%d")},
            {parse_time_sql("time_text", "%Y-%m-%d %H:%M:%S")},
            {parse_time_sql("time_text", "%Y-%m-%d")}] AS times
    FROM salary_lines
)
SELECT seq, time_text,
       ['yyyyMMddHHmmss', 'yyyyMMddHHmm', 'yyyyMMddHH', 'yyyyMMdd', 'yyyy-MM-dd HH:mm:ss',
        'yyyy-MM-dd'][list_position([t IS NOT NULL FOR t IN times], true)] AS time_format,
       list_max(times) AS ct
FROM attempts
"""


def salary_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the max salary and count per country and 10-second window, dropping late events."""
    output = new_temp_path(spark, "salary-windows")
    return jobs.start_salary_windows(spark, _source(data_dir), output).wait()


SALARY_WINDOWS_SQL = f"""
WITH {_WINDOWED_SALARIES_CTE}
SELECT {_WINDOW_SELECT_LIST} FROM placed WHERE overdue_ms < 0 GROUP BY ALL
"""


def corrected_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the salary windows with an allowed lateness of five seconds."""
    output = new_temp_path(spark, "corrected-windows")
    return jobs.start_corrected_salary_windows(spark, _source(data_dir), output).wait()


CORRECTED_WINDOWS_SQL = f"""
WITH {_WINDOWED_SALARIES_CTE}
SELECT {_WINDOW_SELECT_LIST}, count(*) FILTER (overdue_ms >= 0) AS late_count
FROM placed WHERE overdue_ms < 5000 GROUP BY ALL
"""


def watermarked_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the salary windows using a watermark to bound state.

    Events more than five seconds late may or may not be counted.
    """
    output = new_temp_path(spark, "watermarked-windows")
    return jobs.start_watermarked_salary_windows(
        spark, _source(data_dir), output
    ).wait()


def backfilled_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the salary windows from the full history and count events the live job dropped."""
    return salaries.backfill_windows(_load_salary_events(spark, data_dir))


BACKFILLED_WINDOWS_SQL = f"""
WITH {_WINDOWED_SALARIES_CTE}
SELECT {_WINDOW_SELECT_LIST}, count(*) FILTER (overdue_ms >= 0) AS missed_count FROM placed GROUP BY ALL
"""


def late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updated window aggregate for each late event within the allowed lateness."""
    return salaries.compute_late_corrections(_load_salary_events(spark, data_dir))


LATE_CORRECTIONS_SQL = f"""
WITH {_WINDOWED_SALARIES_CTE}
SELECT seq, country, window_start, window_end,
       greatest(0, max(salary) OVER w) AS max_salary, count(*) OVER w AS total_count
FROM placed WINDOW w AS (PARTITION BY country, window_start ORDER BY seq)
QUALIFY overdue_ms BETWEEN 0 AND 4999
"""


def salary_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum streamed salaries per country and session window, using a 30-second gap."""
    output = new_temp_path(spark, "salary-sessions")
    return jobs.start_salary_sessions(spark, _source(data_dir), output).wait()


def backfilled_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute ``salary_sessions`` in batch from the stored salary lines."""
    return salaries.aggregate_sessions(
        SALARY_DECODER.records(table(spark, data_dir, "salary_lines"))
    )


SALARY_SESSIONS_SQL = f"""
WITH {SALARIES_CTE},
gaps AS (
    SELECT *, ct - lag(ct) OVER (PARTITION BY country ORDER BY ct, seq) AS gap FROM salaries
),
numbered AS (
    SELECT *, count(CASE WHEN gap > 30000 THEN 1 END)
              OVER (PARTITION BY country ORDER BY ct, seq) AS session
    FROM gaps
)
SELECT country, min(ct) AS session_start, max(ct) + 30000 AS session_end,
       first(name ORDER BY seq) AS name, first(ct ORDER BY seq) AS ct,
       try_cast(sum(salary) AS BIGINT) AS salary_sum
FROM numbered GROUP BY country, session
"""
BACKFILLED_SESSIONS_SQL = SALARY_SESSIONS_SQL
