"""Row pattern matching queries: consecutive shared-badge readings and bursts of fever readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatepulse.jobs import monitor, people
from gatepulse.operators.classes import FEVER_LIMIT_MS, FEVER_READINGS
from gatepulse.operators.patterns import (
    RUN_MATCH_COLUMNS,
    find_burst_matches,
    find_burst_members,
)
from gatepulse.operators.readings import find_name_runs, has_fever
from gatepulse.operators.rules import RuleClassifier
from gatepulse.plans.inputs import classified_cte, table_path, table
from gatepulse.schemas import READING_COLUMNS
from gatepulse.workspace import new_temp_path


def _name_runs_cte(order_by: str = "received_at, seq") -> str:
    return f"""
placed AS (
    SELECT *, coalesce(name IN ('a', 'b', 'c'), false) AS qualifies, row_number() OVER w AS place,
           count(CASE WHEN NOT qualifies THEN 1 END) OVER w AS run,
           lead(seq) OVER w AS next_seq, lead(epoch_us(received_at)) OVER w AS next_time
    FROM readings WINDOW w AS (ORDER BY {order_by})
),
name_runs AS (
    SELECT a.run, a.place AS first_place, z.place AS last_place,
           a.seq AS first_seq, z.seq AS last_seq, z.next_seq
    FROM placed AS a JOIN placed AS z ON a.run = z.run AND a.place < z.place
    WHERE a.qualifies AND z.next_time - epoch_us(a.received_at) < 1000000
)"""


def name_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of two or more consecutive readings with the name a, b or c.

    A run matches only if the next reading arrives within one second of the run's first reading.
    """
    output = new_temp_path(spark, "name-runs")
    matches_df = people.report_name_runs(
        spark, table_path(data_dir, "readings"), output
    )
    return matches_df.select(*RUN_MATCH_COLUMNS)


def streamed_name_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of ``name_runs``, emitting matches as readings arrive."""
    output = new_temp_path(spark, "streamed-name-runs")
    return people.start_name_runs(
        spark, table_path(data_dir, "readings"), output
    ).wait()


NAME_RUNS_SQL = f"""
WITH {_name_runs_cte()}
SELECT first_seq, last_seq, next_seq, last_place - first_place + 1 AS run_length FROM name_runs
"""
STREAMED_NAME_RUNS_SQL = NAME_RUNS_SQL


def streamed_run_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match name runs on a stream in ``seq`` order and emit each match's readings on completion."""
    output = new_temp_path(spark, "streamed-run-readings")
    return people.start_name_run_readings(
        spark, table_path(data_dir, "readings"), output
    ).wait()


STREAMED_RUN_READINGS_SQL = f"""
WITH {_name_runs_cte("seq")}
SELECT first_seq, last_seq, seq, name, age, temp, ct
FROM placed JOIN name_runs USING (run) WHERE place BETWEEN first_place AND last_place
"""


def name_run_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings in name runs, each with the number of matches that contain it."""
    members_df = find_name_runs(table(spark, data_dir, "readings")).members()
    return members_df.select(*READING_COLUMNS, "match_count")


NAME_RUN_MEMBERS_SQL = f"""
WITH {_name_runs_cte()}
SELECT seq, name, age, temp, ct, count(*) AS match_count
FROM placed JOIN name_runs USING (run)
WHERE place BETWEEN first_place AND last_place
GROUP BY ALL
"""


def _load_fever_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "readings").where(has_fever())


def _fever_ends_cte(partition_expr: str) -> str:
    """Build the ``fevers`` and ``fever_ends`` CTEs.

    ``fevers`` numbers the fever readings in each partition by arrival order. ``fever_ends`` keeps
    those preceded by at least four others within 10 minutes.
    """
    return f"""
fevers AS (
    SELECT *, {partition_expr} AS scope, epoch_us(received_at) AS us,
           row_number() OVER (PARTITION BY scope ORDER BY received_at, seq) AS place
    FROM readings WHERE temp >= 37 AND scope IS NOT NULL
),
fever_ends AS (
    SELECT name, place, seq AS last_seq, arg_min(seq, place) OVER w AS first_seq,
           place - min(place) OVER w + 1 AS longest_length
    FROM fevers
    WINDOW w AS (PARTITION BY scope ORDER BY us RANGE 599999999 PRECEDING)
    QUALIFY longest_length >= 5
)"""


def fever_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that end a site-wide burst of at least five fever readings in 10 minutes."""
    fever_df = _load_fever_readings(spark, data_dir).select("seq", "received_at")
    matches_df = find_burst_matches(fever_df, [], FEVER_READINGS, FEVER_LIMIT_MS)
    return matches_df.drop("received_at").withColumnRenamed("seq", "last_seq")


FEVER_MATCHES_SQL = f"""
WITH {_fever_ends_cte("'site'")}
SELECT last_seq, first_seq, longest_length, longest_length - 4 AS match_count FROM fever_ends
"""


def fever_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings in site-wide fever bursts, each with its class and match count."""
    fever_df = _load_fever_readings(spark, data_dir).select(
        *READING_COLUMNS, "received_at"
    )
    members_df = find_burst_members(fever_df, [], FEVER_READINGS, FEVER_LIMIT_MS)
    classified_df = RuleClassifier(table(spark, data_dir, "temp_rules")).classify(
        members_df
    )
    return classified_df.select(*READING_COLUMNS, "classify", "match_count")


FEVER_MEMBERS_SQL = f"""
WITH {_fever_ends_cte("'site'")}, {classified_cte("fevers")},
held AS (
    SELECT place - back AS place, sum(longest_length - greatest(back, 4))::BIGINT AS match_count
    FROM (SELECT place, longest_length, unnest(range(longest_length)) AS back FROM fever_ends)
    GROUP BY 1
)
SELECT seq, name, age, temp, ct, classify, match_count FROM classified JOIN held USING (place)
"""


def person_fever_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alerts for people with at least five fever readings within 10 minutes."""
    output = new_temp_path(spark, "fever-alerts")
    return monitor.start_fever_alerts(
        spark, table_path(data_dir, "readings"), output
    ).wait()


PERSON_FEVER_ALERTS_SQL = f"""
WITH {_fever_ends_cte("name")}
SELECT name, last_seq, first_seq, longest_length FROM fever_ends
"""
