"""Fact-to-dimension joins that handle dimensions of any size and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from gatepulse.operators.running import ScanFn, last, running
from gatepulse.operators.skew import plan_slices
from gatepulse.workspace import cache_or_materialize

# Session config key for the broadcast threshold: the maximum dimension size in uncompressed bytes.
BROADCAST_BYTES_SETTING = "spark.gatepulse.broadcastBytes"
BROADCAST_BYTES = 32 * 1024 * 1024
_BYTES_PER_FIELD = 16


class DimensionLookup:
    """A dimension table that is persisted and sized once, then joined to any number of batches.

    Small dimensions are broadcast. Larger ones use a shuffle join: a hot key is salted on the side
    where it is skewed, and only that key's rows are replicated on the other side.
    """

    def __init__(self, dimension: DataFrame, key: str):
        self.key = key
        self.rows = cache_or_materialize(dimension.where(isnotnull(key)), "lookup")
        broadcast_threshold = dimension.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES)
        )
        self.is_small = _size_in_bytes(self.rows) <= int(broadcast_threshold)

    @property
    def side(self) -> DataFrame:
        """The dimension for custom joins, broadcast if small. Skew handling is left to AQE."""
        return broadcast(self.rows) if self.is_small else self.rows

    def enrich(self, facts: DataFrame, how: str = "left") -> DataFrame:
        """Left- or inner-join the dimension's columns onto ``facts``. Null keys never match."""
        if how not in ("left", "inner"):
            raise ValueError(f"A lookup is a left or an inner join, not {how!r}.")
        if self.is_small:
            return facts.join(self.side, self.key, how)
        num_fact_salts = _salt_count(facts, self.key)
        num_dim_salts = _salt_count(self.rows, self.key)
        fact_salt_columns = {
            "_fact_salt": _hash_salt(facts, num_fact_salts),
            "_own_salt": _explode_salts(num_dim_salts),
        }
        dim_salt_columns = {
            "_fact_salt": _explode_salts(num_fact_salts),
            "_own_salt": _hash_salt(self.rows, num_dim_salts),
        }
        dimension = self.rows.withColumns(dim_salt_columns).withColumn(
            "_found", lit(True)
        )
        joined = facts.withColumns(fact_salt_columns).join(
            dimension, [self.key, *fact_salt_columns], how
        )
        # Drop unmatched replicas: a hot dimension key always matches, but maybe not for every salt.
        return joined.where(col("_found") | (num_dim_salts == 1)).drop(
            *fact_salt_columns, "_found"
        )


def _salt_count(df: DataFrame, key: str) -> Column:
    """Return the number of salt buckets for each key in ``df``, which is 1 unless it is hot."""
    skew_plan = plan_slices(df, [key])
    return when(skew_plan.is_hot, skew_plan.widest).otherwise(1)


def _hash_salt(df: DataFrame, num_salts: Column) -> Column:
    return pmod(F.hash(*df.columns), num_salts)


def _explode_salts(num_salts: Column) -> Column:
    return explode(sequence(lit(0), num_salts - 1))


def _size_in_bytes(df: DataFrame) -> int:
    row_bytes = lit(_BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += zeroifnull(octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += zeroifnull(octet_length(to_json(field.name)))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def join_as_of(
    facts: DataFrame,
    updates: DataFrame,
    key: str,
    value_columns: Sequence[str],
    scan: ScanFn = running,
) -> DataFrame:
    """As-of join each fact to its key's latest update, as the ``update`` struct (null if none).

    Both inputs share the same ``seq`` ordering, and updates sort first on ties. They are unioned
    and forward-filled rather than joined, so a key with n facts and m updates yields n + m
    intermediate rows instead of n * m. For streaming, pass the stateful variant of ``running`` as
    ``scan``.
    """
    update_events = updates.where(col(key).isNotNull()).select(
        key,
        "seq",
        lit(0).alias("_is_fact"),
        struct("seq", *value_columns).alias("_news"),
    )
    timeline = facts.withColumn("_is_fact", lit(1)).unionByName(
        update_events, allowMissingColumns=True
    )
    forward_filled = scan(
        timeline, [key], ["seq", "_is_fact"], {"update": last("_news")}
    )
    return forward_filled.where("_is_fact = 1").select(*facts.columns, "update")
