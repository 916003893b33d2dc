"""Input table schemas and readers, plus reference DuckDB SQL for parsing their records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatepulse import schemas
from gatepulse.sources.feeds import read_feed

TABLE_SCHEMAS = {
    "readings": schemas.READINGS,
    "temp_messages": schemas.MESSAGES,
    "temp_rules": schemas.RULES,
    "rule_updates": schemas.RULE_UPDATES,
    "salary_lines": schemas.LINES,
    "device_lines": schemas.LINES,
    "owner_lines": schemas.UNORDERED_LINES,
    "employees": schemas.EMPLOYEES,
    "departments": schemas.DEPARTMENTS,
    "remark_lines": schemas.LINES,
    "text_lines": schemas.LINES,
    "registry": schemas.REGISTRY,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def floor_sql(ms_expr: str, size_ms: int) -> str:
    return f"({ms_expr} - (({ms_expr}) % {size_ms} + {size_ms}) % {size_ms})"


def format_time_sql(ms_expr: str, pattern: str) -> str:
    in_range = f"{ms_expr} BETWEEN 0 AND 253402300799999"
    return f"strftime(make_timestamp_ms(CASE WHEN {in_range} THEN {ms_expr} END), '{pattern}')"


def parse_time_sql(text_expr: str, pattern: str) -> str:
    timestamp_expr = f"try_strptime({text_expr}, '{pattern}')"
    is_valid = f"strftime({timestamp_expr}, '{pattern}') = {text_expr} AND year({timestamp_expr}) BETWEEN 1 AND 9999"
    return f"CASE WHEN {is_valid} THEN epoch_ms({timestamp_expr}) END"


def _parse_integer_sql(
    text_expr: str, data_type: str, allowed_signs: str = "+-"
) -> str:
    is_integer = f"regexp_full_match({text_expr}, '[{allowed_signs}]?[0-9]+')"
    return f"CASE WHEN {is_integer} THEN try_cast({text_expr} AS {data_type}) END"


AGE_BAND_EXPR = "CASE WHEN age < 60 THEN '01' ELSE '02' END"
HOUR_LABEL_EXPR = format_time_sql("ct", "%Y%m%d%H")
ARRIVAL_MS_EXPR = f"({floor_sql('epoch_us(received_at)', 1000)} // 1000)"
LINE_TOKENS_EXPR = r"""
CASE WHEN regexp_full_match(line, '[ \t\n\v\f\r,]+') THEN []
     ELSE string_split_regex(regexp_replace(line, '[ \t\n\v\f\r,]+$', ''), '[ \t\n\v\f\r]+|,+')
END"""
_TRIMMED_FIELDS_EXPR = r"""
[regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR f IN string_split(line, ',')]"""

# Common table expressions (CTEs) for use in a WITH clause.

# Reject trailing commas, NaN and Infinity explicitly: DuckDB accepts them but standard JSON doesn't.
MESSAGE_FIELDS_CTE = r"""
message_objects AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                    AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'),
                                           '(?i),\s*[\]}]|nan|inf')
                   THEN payload END AS object
    FROM temp_messages
),
message_fields AS (
    SELECT seq, f.key AS field, f.value ->> '$' AS text, f.type AS kind
    FROM message_objects, json_each(object) AS f
    QUALIFY row_number() OVER (PARTITION BY seq, f.key ORDER BY f.id DESC) = 1
)"""

MESSAGES_CTE = f"""{MESSAGE_FIELDS_CTE},
message_texts AS (
    SELECT seq,
           max(text) FILTER (field = 'name') AS name,
           bool_or(field = 'name' AND kind NOT IN ('VARCHAR', 'NULL')) AS odd_name,
           coalesce(max(text) FILTER (field = 'age'), '0') AS age_text,
           coalesce(max(text) FILTER (field = 'temp'), '0') AS temp_text,
           coalesce(max(text) FILTER (field = 'ct'), '0') AS ct_text
    FROM temp_messages LEFT JOIN message_fields USING (seq)
    GROUP BY seq
),
checked_messages AS (
    SELECT message_objects.*, name,
           {_parse_integer_sql("age_text", "INTEGER", "-")} AS age,
           {_parse_integer_sql("temp_text", "INTEGER", "-")} AS temp,
           {_parse_integer_sql("ct_text", "BIGINT", "-")} AS ct,
           CASE WHEN payload IS NULL THEN 'no_payload'
                WHEN object IS NULL THEN 'not_object'
                WHEN odd_name THEN 'bad_name'
                WHEN age IS NULL THEN 'bad_age'
                WHEN temp IS NULL THEN 'bad_temp'
                WHEN ct IS NULL OR ct NOT BETWEEN 0 AND 253402300799999 THEN 'bad_ct'
           END AS reason
    FROM message_objects JOIN message_texts USING (seq)
),
messages AS (SELECT * FROM checked_messages WHERE reason IS NULL)"""

SALARIES_CTE = f"""
salaries AS (
    SELECT seq, f[1] AS country, f[2] AS name,
           {parse_time_sql("f[3]", "%Y%m%d%H%M%S")} AS ct,
           {_parse_integer_sql("f[4]", "BIGINT")} AS salary
    FROM (SELECT seq, string_split(line, ',') AS f FROM salary_lines)
    WHERE ct IS NOT NULL AND salary IS NOT NULL
)"""

METERS_CTE = f"""
meters AS (
    SELECT seq, f[1] AS device_id, {_parse_integer_sql("f[2]", "INTEGER")} AS dt,
           CASE WHEN f[3] = '' THEN 220 ELSE {_parse_integer_sql("f[3]", "INTEGER")} END AS device_value
    FROM (SELECT seq, {_TRIMMED_FIELDS_EXPR} AS f FROM device_lines)
    WHERE dt IS NOT NULL AND device_value IS NOT NULL
)"""

OWNERSHIPS_CTE = f"""
ownerships AS (
    SELECT f[1] AS uid, f[2] AS device_id, count(*) AS line_count
    FROM (SELECT {_TRIMMED_FIELDS_EXPR} AS f FROM owner_lines)
    WHERE f[2] <> ''
    GROUP BY ALL
)"""


def classified_cte(source_table: str) -> str:
    """Build the ``classified`` CTE, which adds the temperature class to ``source_table`` rows."""
    return f"""
classified AS (
    SELECT s.*, (SELECT classify FROM temp_rules
                 WHERE min_temp <= s.temp AND s.temp < max_temp
                 ORDER BY id DESC LIMIT 1) AS classify
    FROM {source_table} AS s
)"""
