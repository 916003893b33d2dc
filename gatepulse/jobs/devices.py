"""Device jobs: meter and owner file parsing, device states and abnormal episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatepulse.jobs.common import decode, create_decoded_intake, load_lines
from gatepulse.operators import episodes
from gatepulse.operators.decoding import DEVICE_DECODER, OWNER_DECODER
from gatepulse.operators.owners import episodes_by_group, episodes_by_owner, ownerships
from gatepulse.sinks.tables import write_run
from gatepulse.sources.feeds import Source
from gatepulse.streaming.runner import StreamJob
from gatepulse.streaming.sequences import ClosedEpisodes, DeviceStates
from gatepulse.workspace import caching


def load_device_lines(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Write valid meter lines to a typed table, quarantine invalid ones and return both."""
    return load_lines(spark, source, DEVICE_DECODER, output)


@caching()
def load_owner_lines(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Write distinct owner-device pairs and quarantine lines without a device."""
    owners_df = decode(spark, source, OWNER_DECODER, f"{output}/quarantine")
    return write_run(ownerships(owners_df), f"{output}/ownerships")


@caching()
def report_device_states(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Write, for every meter reading, how long its device has been abnormal."""
    readings_df = decode(spark, source, DEVICE_DECODER, f"{output}/quarantine")
    return write_run(episodes.device_states(readings_df), f"{output}/states")


@caching()
def report_episodes(
    spark: SparkSession,
    meters: Source,
    owners: Source,
    output: str,
    *,
    per_group: bool = False,
) -> DataFrame:
    """Write one row per abnormal episode and device owner.

    With ``per_group``, write each episode once, attributed to the device's group of linked owners.
    """
    readings_df = decode(spark, meters, DEVICE_DECODER, f"{output}/quarantine/meters")
    ownerships_df = ownerships(
        decode(spark, owners, OWNER_DECODER, f"{output}/quarantine/owners")
    )
    join_owners = episodes_by_group if per_group else episodes_by_owner
    return write_run(
        join_owners(episodes.find_episodes(readings_df), ownerships_df),
        f"{output}/report",
    )


def start_device_states(
    spark: SparkSession, source: Source, output: str, *, every: float | None = None
) -> StreamJob:
    """Stream meter readings and write, for each one, how long its device has been abnormal."""
    ingestor = create_decoded_intake(spark, source, DEVICE_DECODER, output, every)
    states = DeviceStates(
        spark, f"{output}/states", ingestor.state_path("open_episodes")
    )
    return StreamJob(ingestor.each_batch(states.add, in_order=True), states.read)


def start_episode_alerts(
    spark: SparkSession, source: Source, output: str, *, every: float | None = None
) -> StreamJob:
    """Write each abnormal episode as soon as it closes."""
    ingestor = create_decoded_intake(spark, source, DEVICE_DECODER, output, every)
    closed_episodes = ClosedEpisodes(
        spark, f"{output}/episodes", ingestor.state_path("open_episodes")
    )
    return StreamJob(
        ingestor.each_batch(closed_episodes.add, in_order=True), closed_episodes.read
    )
