"""Device ownership, owner groups linked by shared devices, and episode metrics per owner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, zeroifnull

from gatepulse.operators.components import connected_components
from gatepulse.operators.joins import DimensionLookup
from gatepulse.workspace import cache_or_materialize


def ownerships(owner_records: DataFrame) -> DataFrame:
    """Return the distinct (``uid``, ``device_id``) pairs with the source line count for each."""
    return owner_records.groupBy("uid", "device_id").agg(count("*").alias("line_count"))


def episodes_by_owner(
    episodes: DataFrame, pairs: DataFrame, owner: str = "uid"
) -> DataFrame:
    """Left-join episodes to device owners: one row per owner, or a null owner if there is none."""
    owner_lookup = DimensionLookup(pairs.select(owner, "device_id"), "device_id")
    return owner_lookup.enrich(cache_or_materialize(episodes, "episodes")).select(
        owner, *episodes.columns
    )


def summarize_owners(episodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Aggregate episode metrics per owner, with zeros for owners that have no episodes.

    A shared device counts in full for each of its owners.
    """
    device_stats = episodes.groupBy("device_id").agg(
        count("*").alias("episodes"),
        count_if(isnull("stop_time")).alias("open"),
        F.sum("duration").alias("total"),
        F.max("duration").alias("longest"),
    )
    enriched = DimensionLookup(device_stats, "device_id").enrich(
        pairs.select("uid", "device_id")
    )
    return enriched.groupBy("uid").agg(
        count("*").alias("device_count"),
        zeroifnull(F.sum("episodes")).alias("episode_count"),
        zeroifnull(F.sum("open")).alias("open_count"),
        zeroifnull(F.sum("total")).alias("total_duration"),
        zeroifnull(F.max("longest")).alias("max_duration"),
    )


def group_owners(pairs: DataFrame) -> DataFrame:
    """Group owners who share devices, directly or transitively, under their smallest ``uid``."""
    grouped = _with_groups(pairs)
    # Count each device for its first owner only, so that the group sum doesn't double-count it.
    device_count = count_if(col("uid") == col("first_owner")).alias("devices")
    owners = cache_or_materialize(
        grouped.groupBy("uid", "group_uid").agg(device_count), "grouped-owners"
    )
    group_sizes = owners.groupBy("group_uid").agg(
        count("*").alias("owner_count"), F.sum("devices").alias("device_count")
    )
    enriched = DimensionLookup(group_sizes, "group_uid").enrich(owners, "inner")
    return enriched.select("uid", "group_uid", "owner_count", "device_count")


def episodes_by_group(episodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each episode once, with its device's owner group (see ``group_owners``), if any."""
    device_groups = _with_groups(pairs).where("uid = first_owner")
    return episodes_by_owner(episodes, device_groups, owner="group_uid")


def _with_groups(pairs: DataFrame) -> DataFrame:
    """Add the device's ``first_owner`` and the owner's ``group_uid`` to each pair."""
    pairs = cache_or_materialize(pairs.select("uid", "device_id"), "ownerships")
    first_owners = pairs.groupBy("device_id").agg(F.min("uid").alias("first_owner"))
    edges = DimensionLookup(first_owners, "device_id").enrich(pairs, "inner")
    # An edge from each owner to the device's first owner connects them all without pairwise edges.
    components = connected_components(edges.select("uid", "first_owner")).toDF(
        "uid", "group_uid"
    )
    grouped = DimensionLookup(components, "uid").enrich(edges)
    return grouped.withColumn("group_uid", coalesce("group_uid", "uid"))
