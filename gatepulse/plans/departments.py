"""Queries on employee visits and department remarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatepulse.jobs import departments as jobs
from gatepulse.operators import departments
from gatepulse.plans.inputs import LINE_TOKENS_EXPR, table_path, table
from gatepulse.workspace import new_temp_path

_LATEST_REMARKS_CTE = """
latest AS (SELECT dep AS code, last(remark ORDER BY seq) AS remark FROM departments GROUP BY dep)"""


def _source_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "employees"), table_path(data_dir, "departments")


def _load_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, "employees"), table(spark, data_dir, "departments")


def latest_remarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streamed employee record with its department's latest remark."""
    output_path = new_temp_path(spark, "latest-remarks")
    return jobs.start_employee_enrichment(
        spark, *_source_paths(data_dir), output_path
    ).wait()


LATEST_REMARKS_SQL = f"""
WITH {_LATEST_REMARKS_CTE}
SELECT employees.*, CASE WHEN code IS NULL THEN 'unknown' ELSE remark END AS remark
FROM employees LEFT JOIN latest ON dep = code
"""


def remarks_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each employee record to its department's remark as of the record's arrival."""
    return departments.join_remark_as_of(*_load_tables(spark, data_dir))


REMARKS_AS_OF_SQL = """
SELECT e.*, CASE WHEN d.seq IS NULL THEN 'unknown' ELSE d.remark END AS remark, d.seq AS update_seq
FROM employees AS e ASOF LEFT JOIN departments AS d ON e.dep = d.dep AND e.seq >= d.seq
"""


def live_remarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same remarks as ``remarks_as_of`` from two streams."""
    output_path = new_temp_path(spark, "live-remarks")
    return jobs.start_live_enrichment(
        spark, *_source_paths(data_dir), output_path
    ).wait()


LIVE_REMARKS_SQL = f"SELECT * EXCLUDE (update_seq) FROM ({REMARKS_AS_OF_SQL})"


def file_remarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each employee record with its department's remark from the lookup file."""
    source_paths = table_path(data_dir, "employees"), table_path(
        data_dir, "remark_lines"
    )
    return jobs.enrich_from_file(
        spark, *source_paths, new_temp_path(spark, "file-remarks")
    )


FILE_REMARKS_SQL = f"""
WITH entries AS (
    SELECT list[1] AS code, last(list[2] ORDER BY seq) AS remark
    FROM (SELECT seq, {LINE_TOKENS_EXPR} AS list FROM remark_lines)
    WHERE len(list) >= 2 GROUP BY code
)
SELECT seq, dep AS num, name, coalesce(remark, 'Unknown') AS remark
FROM employees LEFT JOIN entries ON dep = code
"""


def visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each streamed record, its department's running count of visits with a name."""
    output_path = new_temp_path(spark, "visit-counts")
    return jobs.start_visit_counts(
        spark, table_path(data_dir, "employees"), output_path
    ).wait()


VISIT_COUNTS_SQL = """
SELECT seq, dep, count(nullif(name, '')) OVER (PARTITION BY dep ORDER BY seq) AS pv
FROM employees
"""


def visit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's visits, distinct visitors, age range and latest remark."""
    return departments.summarize_visits(*_load_tables(spark, data_dir))


VISIT_SUMMARY_SQL = f"""
WITH {_LATEST_REMARKS_CTE}
SELECT dep, CASE WHEN code IS NULL THEN 'unknown' ELSE remark END AS remark,
       count(*) FILTER (name <> '') AS pv, count(DISTINCT name) FILTER (name <> '') AS uv,
       min(age) AS min_age, max(age) AS max_age
FROM employees LEFT JOIN latest ON dep = code
GROUP BY ALL
"""


def connected_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union employee records and department updates under a common schema."""
    return jobs.connect_feeds(
        spark, *_source_paths(data_dir), new_temp_path(spark, "connected-feeds")
    )


CONNECTED_FEEDS_SQL = """
SELECT 'employees' AS feed, seq, dep, age, 'nothing' AS remark FROM employees
UNION ALL
SELECT 'departments', seq, dep, -1, remark FROM departments
"""


def export_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export employee records and return the number counted during export and the number written."""
    output_path = new_temp_path(spark, "export-count")
    return jobs.export_employees(spark, table_path(data_dir, "employees"), output_path)


EXPORT_COUNT_SQL = """
SELECT 'ACC_PV' AS counter_name, count(*) AS pv, count(*) AS written_rows FROM employees
"""
