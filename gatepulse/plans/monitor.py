"""Queries for temperature classification and windowed aggregations of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gatepulse.jobs import hourly_maxima, monitor
from gatepulse.operators import classes, maxima, windows
from gatepulse.operators.rules import RuleClassifier
from gatepulse.plans.inputs import (
    ARRIVAL_MS_EXPR,
    MESSAGES_CTE,
    classified_cte,
    floor_sql,
    table_path,
    table,
)
from gatepulse.plans.readings import WATERMARKED_READINGS_CTE
from gatepulse.schemas import READING_COLUMNS
from gatepulse.workspace import new_temp_path

BLOCK_SIZE = 10_000


def _load_classified_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    classifier = RuleClassifier(table(spark, data_dir, "temp_rules"))
    return classifier.classify(table(spark, data_dir, "readings"))


def _source_and_rules_paths(data_dir: str, table_name: str) -> tuple[str, str]:
    return table_path(data_dir, table_name), table_path(data_dir, "temp_rules")


def classified_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its temperature class."""
    return _load_classified_readings(spark, data_dir).select(
        *READING_COLUMNS, "classify"
    )


CLASSIFIED_READINGS_SQL = f"""
WITH {classified_cte("readings")}
SELECT seq, name, age, temp, ct, classify FROM classified
"""


def live_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each streamed reading using the rule versions in effect when it arrived."""
    sources = (
        table_path(data_dir, name)
        for name in ("readings", "rule_updates", "temp_rules")
    )
    output = new_temp_path(spark, "live-classes")
    return monitor.start_live_classification(spark, *sources, output).wait()


LIVE_CLASSES_SQL = """
WITH versions AS (
    SELECT *, lead(since) OVER (PARTITION BY id ORDER BY since NULLS FIRST) AS replaced_at
    FROM (SELECT NULL AS since, * FROM temp_rules UNION ALL FROM rule_updates)
)
SELECT seq, name, age, temp, ct,
       (SELECT classify FROM versions
        WHERE min_temp <= temp AND temp < max_temp
          AND coalesce(since <= seq, true) AND coalesce(seq < replaced_at, true)
        ORDER BY id DESC LIMIT 1) AS classify
FROM readings
"""


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings and matching rules for each distinct temperature."""
    readings_df = table(spark, data_dir, "readings")
    rules_df = table(spark, data_dir, "temp_rules")
    return classes.compute_rule_coverage(readings_df, rules_df)


RULE_COVERAGE_SQL = """
SELECT temp, reading_count, count(id) AS matching_rules, max(id) AS rule_id,
       last(classify ORDER BY id) AS classify
FROM (SELECT temp, count(*) AS reading_count FROM readings GROUP BY temp)
LEFT JOIN temp_rules ON min_temp <= temp AND temp < max_temp
GROUP BY temp, reading_count
"""


def _sliding_stats_sql(time_ms_expr: str) -> str:
    return f"""
SELECT classify, {floor_sql(time_ms_expr, 60000)} - 60000 * back AS window_start,
       window_start + 600000 AS window_end, count(*) AS reading_count,
       greatest(0, max(temp)) AS max_temp, sum(temp)::BIGINT // count(*) AS avg_temp
FROM (SELECT *, unnest(range(10)) AS back FROM classified)
GROUP BY classify, window_start
"""


def sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, max and mean per class over 10-minute event-time windows (1-minute slide)."""
    return classes.sliding_stats(
        _load_classified_readings(spark, data_dir), col("ct")
    ).drop("temp_sum")


SLIDING_STATS_SQL = f"WITH {classified_cte('readings')} {_sliding_stats_sql('ct')}"


def streamed_sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sliding-window statistics for streamed messages by arrival time."""
    sources = _source_and_rules_paths(data_dir, "temp_messages")
    output = new_temp_path(spark, "sliding-stats")
    return monitor.start_sliding_stats(spark, *sources, output).wait()


STREAMED_SLIDING_STATS_SQL = f"WITH {MESSAGES_CTE}, {classified_cte('messages')} {_sliding_stats_sql(ARRIVAL_MS_EXPR)}"


def sliding_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per class over 10-minute arrival-time windows (1-minute slide)."""
    sources = _source_and_rules_paths(data_dir, "readings")
    output = new_temp_path(spark, "sliding-visitors")
    return monitor.start_sliding_visitors(spark, *sources, output).wait()


def unusual_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect readings outside the normal class into a list per class and 10-second window."""
    return classes.unusual_lists(_load_classified_readings(spark, data_dir))


UNUSUAL_LISTS_SQL = f"""
WITH {classified_cte("readings")}
SELECT classify, {floor_sql(ARRIVAL_MS_EXPR, 10000)} AS window_start,
       window_start + 10000 AS window_end, count(*) AS person_count,
       list(struct_pack(seq, name, age, temp, ct) ORDER BY seq) AS persons
FROM classified WHERE classify IS DISTINCT FROM '01'
GROUP BY classify, window_start
"""


def count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete count-based windows of 10 streamed readings for each class."""
    sources = _source_and_rules_paths(data_dir, "readings")
    output = new_temp_path(spark, "count-windows")
    return monitor.start_count_windows(spark, *sources, output).wait()


COUNT_WINDOWS_SQL = f"""
WITH {classified_cte("readings")}
SELECT classify, window_no, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS reading_count
FROM (SELECT *, (row_number() OVER (PARTITION BY classify ORDER BY seq) - 1) // 10 AS window_no
      FROM classified)
GROUP BY classify, window_no HAVING count(*) = 10
"""


def block_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per class in each block of 10,000 readings."""
    return windows.count_labels_per_block(
        _load_classified_readings(spark, data_dir), "classify", BLOCK_SIZE
    )


BLOCK_MIX_SQL = f"""
WITH {classified_cte("readings")}
SELECT block_no, classify, count(*) AS reading_count,
       sum(count(*)) OVER (PARTITION BY block_no) = 10000 AS is_complete
FROM (SELECT *, (row_number() OVER (ORDER BY seq) - 1) // 10000 AS block_no FROM classified)
GROUP BY block_no, classify
"""


def busy_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count and max per class and 10-minute window, from its 10th reading on."""
    return classes.busy_window_updates(_load_classified_readings(spark, data_dir))


def streamed_busy_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of ``busy_windows``, emitting updates as readings arrive."""
    sources = _source_and_rules_paths(data_dir, "readings")
    output = new_temp_path(spark, "busy-windows")
    return monitor.start_busy_windows(spark, *sources, output).wait()


BUSY_WINDOWS_SQL = f"""
WITH {classified_cte("readings")}
SELECT seq, classify, window_start, window_start + 600000 AS window_end,
       count(*) OVER w AS reading_count, greatest(0, max(temp) OVER w) AS max_temp
FROM (SELECT *, {floor_sql(ARRIVAL_MS_EXPR, 600000)} AS window_start FROM classified)
WINDOW w AS (PARTITION BY classify, window_start ORDER BY seq)
QUALIFY reading_count >= 10
"""
STREAMED_BUSY_WINDOWS_SQL = BUSY_WINDOWS_SQL


def monitor_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per class in each of the monitor job's four outputs."""
    sources = _source_and_rules_paths(data_dir, "temp_messages")
    output = new_temp_path(spark, "monitor")
    return monitor.start_monitor(spark, *sources, output).wait()


MONITOR_OUTPUTS_SQL = f"""
WITH {MESSAGES_CTE}, {classified_cte("messages")},
timed AS (
    SELECT classify, temp, {ARRIVAL_MS_EXPR} AS ms,
           epoch_us(received_at) - lag(epoch_us(received_at), 4)
               OVER (PARTITION BY temp >= 37 ORDER BY received_at, seq) AS span_of_five
    FROM classified
)
SELECT classify, count(*) // 10 AS reading_count,
       count(DISTINCT {floor_sql("ms", 60000)} - 60000 * back) AS sliding_windows,
       count(DISTINCT {floor_sql("ms", 10000)}) FILTER (classify IS DISTINCT FROM '01')
           AS abnormal_lists,
       reading_count // 10 AS count_windows,
       count(*) FILTER (back = 0 AND temp >= 37 AND span_of_five < 600000000) AS fever_alerts
FROM (SELECT *, unnest(range(10)) AS back FROM timed)
GROUP BY classify
"""


def age_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the max temperature per age and hour from streamed messages, dropping late data."""
    source = table_path(data_dir, "temp_messages")
    output = new_temp_path(spark, "age-maxima")
    return hourly_maxima.start_hourly_maxima(spark, source, output).wait()


AGE_MAXIMA_SQL = f"""
WITH {MESSAGES_CTE},
marked AS (
    SELECT *, {floor_sql("ct", 3600000)} AS window_start, window_start + 3600000 AS window_end,
           greatest(0, max(ct) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW))
               AS watermark_ms
    FROM messages
)
SELECT age, window_start, window_end, first(name ORDER BY seq) AS name,
       first(ct ORDER BY seq) AS ct, max(temp) AS max_temp
FROM marked WHERE watermark_ms < window_end - 1
GROUP BY age, window_start, window_end
"""


def ticked_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the early maxima that a live job emits for open hourly windows on wall-clock ticks.

    The job keeps running for two ticks after the last message. The second tick has no new data.
    """
    source = table_path(data_dir, "temp_messages")
    output = new_temp_path(spark, "ticked-maxima")
    job = hourly_maxima.start_hourly_maxima(spark, source, output, every=0.5)
    try:
        job.await_ticks(2)
    finally:
        job.stop()
    return job.early_results.read().drop("first_seq")


def early_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the hourly maxima per age: early results for ticks with new data, plus final ones."""
    return maxima.replay_early_results(table(spark, data_dir, "readings"))


EARLY_MAXIMA_SQL = f"""
WITH {WATERMARKED_READINGS_CTE},
kept AS (
    SELECT age, temp, {floor_sql("ct", 3600000)} AS window_start,
           window_start + 3600000 AS window_end,
           {floor_sql(f"{ARRIVAL_MS_EXPR} - 2000", 10000)} + 12000 AS tick_ms
    FROM marked WHERE watermark_ms < window_end - 1
)
SELECT DISTINCT age, window_start, window_end, tick_ms, false AS is_final,
       max(temp) OVER (PARTITION BY age, window_start ORDER BY tick_ms) AS max_temp
FROM kept
UNION ALL
SELECT age, window_start, window_end, NULL, true, max(temp)
FROM kept GROUP BY age, window_start, window_end
"""
