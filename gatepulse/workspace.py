"""Scratch space on shared storage, for intermediate data that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

_cached_dfs: ContextVar[list[DataFrame] | None] = ContextVar("held", default=None)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="gatepulse-")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session, whose tasks all see one disk, may leave it unset.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return f"file:{_get_local_temp_dir().name}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, namespaced by application ID."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_dir(spark)}/gatepulse/{app_id}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back.

    This truncates the lineage, snapshots the data, and enables column pruning in later passes.
    """
    spark = df.sparkSession
    path = new_temp_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def cache_or_materialize(df: DataFrame, label: str) -> DataFrame:
    """Prepare ``df`` for reuse: cache it inside a ``caching`` scope, otherwise materialize it."""
    cached = _cached_dfs.get()
    if cached is None:
        return materialize(df, label)
    cached.append(df.persist())
    return df


@contextmanager
def caching() -> Iterator[None]:
    """Cache reused DataFrames instead of materializing them, and unpersist them on exit.

    Use as a context manager or decorator around code that writes all its results before it exits.
    Partitions lost to an executor failure are recomputed from their lineage.
    """
    cached: list[DataFrame] = []
    token = _cached_dfs.set(cached)
    try:
        yield
    finally:
        _cached_dfs.reset(token)
        for df in reversed(cached):
            df.unpersist()


@contextmanager
def materializing() -> Iterator[None]:
    """Materialize reused DataFrames, even inside a ``caching`` scope.

    Use as a context manager or decorator around iterative algorithms. A cached DataFrame keeps its
    plan and broadcasts in memory, and the plan string doubles in size with each nested cache.
    """
    token = _cached_dfs.set(None)
    try:
        yield
    finally:
        _cached_dfs.reset(token)
