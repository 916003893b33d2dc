"""Queries on meter readings, abnormal episodes and device owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatepulse.jobs import devices
from gatepulse.operators import episodes, owners
from gatepulse.operators.decoding import DEVICE_DECODER, OWNER_DECODER
from gatepulse.plans.inputs import METERS_CTE, OWNERSHIPS_CTE, table_path, table
from gatepulse.workspace import new_temp_path, cache_or_materialize

_SEGMENTS_CTE = f"""{METERS_CTE},
segments AS (
    SELECT *, count(CASE WHEN device_value = 220 THEN 1 END) OVER (
                  PARTITION BY device_id ORDER BY seq ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW
              ) AS segment
    FROM meters
)"""
_EPISODES_CTE = f"""{_SEGMENTS_CTE},
episodes AS (
    SELECT device_id, min(seq) FILTER (device_value > 220) AS start_seq,
           arg_min(dt::BIGINT, seq) FILTER (device_value > 220) AS start_time,
           max(dt::BIGINT - 1) FILTER (device_value = 220) AS stop_time,
           count(*) FILTER (device_value > 220) AS duration
    FROM segments GROUP BY device_id, segment HAVING duration > 0
)"""
_OWNER_GROUPS_CTE = f"""{OWNERSHIPS_CTE},
reachable (uid, other) AS (
    SELECT uid, uid FROM ownerships
    UNION
    SELECT theirs.uid, other
    FROM reachable JOIN ownerships AS mine USING (uid) JOIN ownerships AS theirs USING (device_id)
    WHERE other < theirs.uid
),
owner_groups AS (SELECT uid, min(other) AS group_uid FROM reachable GROUP BY uid)"""


def _load_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    readings_df = DEVICE_DECODER.records(table(spark, data_dir, "device_lines"))
    return episodes.find_episodes(cache_or_materialize(readings_df, "meter-readings"))


def _load_ownerships(spark: SparkSession, data_dir: str) -> DataFrame:
    return owners.ownerships(
        OWNER_DECODER.records(table(spark, data_dir, "owner_lines"))
    )


def parsed_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every meter line, with typed fields for the valid ones."""
    output_path = new_temp_path(spark, "parsed-meters")
    return devices.load_device_lines(
        spark, table_path(data_dir, "device_lines"), output_path
    )


PARSED_METERS_SQL = f"""
WITH {METERS_CTE}
SELECT seq, dt IS NOT NULL AS is_valid, device_id, dt, device_value
FROM device_lines LEFT JOIN meters USING (seq)
"""


def parsed_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (owner, device) pairs and the number of input lines for each."""
    output_path = new_temp_path(spark, "parsed-owners")
    return devices.load_owner_lines(
        spark, table_path(data_dir, "owner_lines"), output_path
    )


PARSED_OWNERS_SQL = f"WITH {OWNERSHIPS_CTE} SELECT * FROM ownerships"


def device_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each meter reading, how long its device has been abnormal."""
    output_path = new_temp_path(spark, "device-states")
    return devices.report_device_states(
        spark, table_path(data_dir, "device_lines"), output_path
    )


def streamed_device_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same result as ``device_states`` with a streaming job."""
    output_path = new_temp_path(spark, "streamed-device-states")
    return devices.start_device_states(
        spark, table_path(data_dir, "device_lines"), output_path
    ).wait()


DEVICE_STATES_SQL = f"""
WITH {_SEGMENTS_CTE},
counted AS (
    SELECT *, count(CASE WHEN device_value > 220 THEN 1 END)
              OVER (PARTITION BY device_id, segment ORDER BY seq) AS abnormal_count
    FROM segments
)
SELECT seq, device_id, '' AS start_time,
       CASE WHEN device_value = 220 AND abnormal_count > 0 THEN (dt::BIGINT - 1)::VARCHAR
            ELSE '' END AS stop_time,
       abnormal_count
FROM counted
"""
STREAMED_DEVICE_STATES_SQL = DEVICE_STATES_SQL


def device_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's abnormal episodes, including open ones."""
    return _load_episodes(spark, data_dir)


DEVICE_EPISODES_SQL = f"WITH {_EPISODES_CTE} SELECT * FROM episodes"


def closed_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed episodes detected in the stream of meter lines."""
    output_path = new_temp_path(spark, "closed-episodes")
    return devices.start_episode_alerts(
        spark, table_path(data_dir, "device_lines"), output_path
    ).wait()


CLOSED_EPISODES_SQL = (
    f"WITH {_EPISODES_CTE} SELECT * FROM episodes WHERE stop_time IS NOT NULL"
)


def episode_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per episode and device owner."""
    source_paths = table_path(data_dir, "device_lines"), table_path(
        data_dir, "owner_lines"
    )
    return devices.report_episodes(
        spark, *source_paths, new_temp_path(spark, "episode-report")
    )


EPISODE_REPORT_SQL = f"""
WITH {_EPISODES_CTE}, {OWNERSHIPS_CTE}
SELECT uid, episodes.* FROM episodes LEFT JOIN ownerships USING (device_id)
"""


def owner_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episode metrics per owner, including owners with no episodes."""
    return owners.summarize_owners(
        _load_episodes(spark, data_dir), _load_ownerships(spark, data_dir)
    )


OWNER_SUMMARY_SQL = f"""
WITH {_EPISODES_CTE}, {OWNERSHIPS_CTE}
SELECT uid, count(DISTINCT device_id) AS device_count, count(start_seq) AS episode_count,
       count(start_seq) - count(stop_time) AS open_count,
       coalesce(sum(duration), 0)::BIGINT AS total_duration,
       coalesce(max(duration), 0) AS max_duration
FROM ownerships LEFT JOIN episodes USING (device_id) GROUP BY uid
"""


def owner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group owners into connected components linked by shared devices."""
    return owners.group_owners(_load_ownerships(spark, data_dir))


OWNER_GROUPS_SQL = f"""
WITH RECURSIVE {_OWNER_GROUPS_CTE},
sizes AS (
    SELECT group_uid, count(DISTINCT uid) AS owner_count, count(DISTINCT device_id) AS device_count
    FROM owner_groups JOIN ownerships USING (uid) GROUP BY group_uid
)
SELECT uid, group_uid, owner_count, device_count FROM owner_groups JOIN sizes USING (group_uid)
"""


def group_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per episode, with the owner group that its device belongs to."""
    source_paths = table_path(data_dir, "device_lines"), table_path(
        data_dir, "owner_lines"
    )
    output_path = new_temp_path(spark, "group-report")
    return devices.report_episodes(spark, *source_paths, output_path, per_group=True)


GROUP_REPORT_SQL = f"""
WITH RECURSIVE {_EPISODES_CTE}, {_OWNER_GROUPS_CTE}
SELECT DISTINCT group_uid, episodes.*
FROM episodes LEFT JOIN ownerships USING (device_id) LEFT JOIN owner_groups USING (uid)
"""
