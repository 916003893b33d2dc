"""Tables stored as numbered partition directories, for outputs that survive retries and restarts.

Spark writes each partition to a hidden staging directory, which is committed by a rename once it
is complete. Readers therefore never see a partial write, and a replayed micro-batch finds its
partition and skips the write. Data is never overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    col,
    is_valid_utf8,
    lit,
)

from gatepulse import files, schemas
from gatepulse.operators.rows import semi_join_null_safe, get_latest_per_key

COMPACTION_INTERVAL = 16
_COMPACTION_LEVELS = 5
_MAX_IN_LIST_VALUES = 256
_LAYOUT_FILE = "_layout.json"


def _list_partition_numbers(
    spark: SparkSession, path: str, partition_col: str, before: int | None = None
) -> list[int]:
    """Return the numbers of the ``partition_col=N`` directories in ``path``, in ascending order."""
    name_parts = (name.partition("=") for name in files.list_directory(spark, path))
    numbers = (
        int(number) for prefix, _, number in name_parts if prefix == partition_col
    )
    return sorted(number for number in numbers if before is None or number < before)


def _write_folder(
    spark: SparkSession, writer: DataFrameWriter, path: str, dir_name: str
) -> str:
    staging_path = f"{path}/_staged-{uuid.uuid4().hex}"
    writer.save(staging_path)
    files.commit(spark, staging_path, f"{path}/{dir_name}")
    return f"{path}/{dir_name}"


def write_run(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a batch job's output to the next ``run=N`` partition of ``path`` and read it back.

    The latest run holds the table's current contents, so a rerun replaces all rows atomically.
    """
    spark = df.sparkSession
    options = dict(options or {})
    run_number = max(_list_partition_numbers(spark, path, "run"), default=-1) + 1
    writer = df.write.format(file_format).options(**options).partitionBy(*partition_by)
    run_path = _write_folder(spark, writer, path, f"run={run_number}")
    reader = spark.read.format(file_format).options(**options).schema(df.schema)
    return reader.load(run_path).select(*df.columns)


def write_lines(lines_df: DataFrame, path: str) -> DataFrame:
    """Write a single-column DataFrame as text with ``write_run`` and read it back as ``value``."""
    return write_run(lines_df.toDF("value"), path, "text")


def get_latest_run_path(spark: SparkSession, path: str) -> str:
    """Return the path of the latest run of a table written by ``write_run``."""
    run_numbers = _list_partition_numbers(spark, path, "run")
    if not run_numbers:
        raise FileNotFoundError(f"No finished run in {path}.")
    return f"{path}/run={run_numbers[-1]}"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of any keyed table or Parquet table written by a job."""
    if files.exists(spark, f"{path}/{_LAYOUT_FILE}"):
        return KeyedTable(
            spark, path, **files.read_json(spark, f"{path}/{_LAYOUT_FILE}")
        ).read()
    if _list_partition_numbers(spark, path, "batch"):
        return spark.read.parquet(path).drop("batch")
    return spark.read.parquet(get_latest_run_path(spark, path))


def reserve_batch_number(
    spark: SparkSession, path: str, batch_id: int, min_batch_number: int = 0
) -> int:
    """Reserve the batch number for a write to a table that is reused across jobs.

    Batch ids restart from 0 in each job, so a write reserves the table's next number under its
    query id and batch id. A replayed batch reuses its reservation, which keeps writes idempotent.
    """
    claims_path = f"{path}/_claims"
    query_id = (
        spark.sparkContext.getLocalProperty("sql.streaming.queryId") or uuid.uuid4().hex
    )
    reserved_numbers = (
        int(name) for name in files.list_directory(spark, claims_path) if name.isdigit()
    )
    batch_number = max(reserved_numbers, default=-1)
    if batch_number < 0 or files.read_json(spark, f"{claims_path}/{batch_number}") != [
        query_id,
        batch_id,
    ]:
        batch_number = max(batch_number + 1, min_batch_number)
        files.write_json(spark, f"{claims_path}/{batch_number}", [query_id, batch_id])
    return batch_number


def build_pushdown_filter(values_df: DataFrame, col_name: str) -> Column:
    """Build a pushdown predicate that matches at least every ``col_name`` value in ``values_df``.

    Uses an IN list at low cardinality, so that a single outlier does not force a wide range scan,
    and min/max bounds otherwise.
    """
    column = col(col_name)
    invalid_utf8_agg = bool_or(~is_valid_utf8(column.cast("string")))
    aggregates = (
        approx_count_distinct(col_name),
        F.min(col_name),
        F.max(col_name),
        invalid_utf8_agg,
    )
    distinct_count, min_value, max_value, has_invalid_utf8 = values_df.agg(
        *aggregates
    ).first()
    if has_invalid_utf8:
        # Spark alters invalid UTF-8 when it pushes a filter down to the file reader.
        return lit(True)
    if distinct_count <= _MAX_IN_LIST_VALUES:
        predicate = column.isin(
            [value for (value,) in values_df.select(col_name).distinct().collect()]
        )
    else:
        predicate = column.between(min_value, max_value)
    return predicate | column.isNull()


class AppendTable:
    """An append-only table that writes one ``batch=N`` partition per micro-batch, exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._format = file_format
        self._options = dict(options or {})

    def append(
        self,
        df: DataFrame,
        batch_id: int,
        partition_cols: Mapping[str, Column] | None = None,
    ) -> None:
        """Write a batch unless it already exists, optionally partitioned by ``partition_cols``."""
        if not self.has_batch(batch_id):
            output_df = df.select(schemas.column_names(self.schema)).withColumns(
                partition_cols or {}
            )
            writer = output_df.write.format(self._format).options(**self._options)
            _write_folder(
                self.spark,
                writer.partitionBy(*partition_cols or ()),
                self.path,
                f"batch={batch_id}",
            )

    def has_batch(self, batch_id: int) -> bool:
        return files.exists(self.spark, f"{self.path}/batch={batch_id}")

    def batch_ids(self, before: int | None = None) -> list[int]:
        return _list_partition_numbers(self.spark, self.path, "batch", before)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an id lower than ``before``."""
        return self.read_batches(self.batch_ids(before))

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            return schemas.empty(self.spark, self.schema)
        batch_paths = [f"{self.path}/batch={batch_id}" for batch_id in batch_ids]
        return self.spark.read.load(
            batch_paths, self._format, self.schema, **self._options
        )


class KeyedTable:
    """A merge-on-read table with one current row per key. Micro-batches append their changes.

    The current row for a key is the one with the highest ``version``, if that column is given, with
    ties broken by the latest batch. Every ``merge_every`` partitions are compacted into one on the
    next level, so reads touch few partitions and a row is rewritten at most once per level.
    Compacted partitions are sorted by key, ``*_start`` columns first, so that reads filtered to a
    few timestamps or keys can skip most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        version: str | None = None,
        file_format: str = "parquet",
        merge_every: int = COMPACTION_INTERVAL,
    ):
        self.path, self.keys = path, list(keys)
        self._spark = spark
        self._merge_every = merge_every
        self._order = sorted(self.keys, key=lambda key: not key.endswith("_start"))
        self._layout = {
            "schema": schema,
            "keys": self.keys,
            "version": version,
            "file_format": file_format,
        }
        self._precedence = [version, "_batch"] if version else ["_batch"]
        storage_schema = f"{schema}, _batch bigint, _deleted boolean"
        self._levels = [
            AppendTable(spark, f"{path}/level-{level}", storage_schema, file_format)
            for level in range(_COMPACTION_LEVELS)
        ]
        self._changes = self._levels[0]

    def upsert(
        self, df: DataFrame, batch_id: int, deleted: DataFrame | None = None
    ) -> None:
        """Write a batch's upserts and deletes. Keys must be unique across both inputs."""
        self._confirm_layout()
        changes_df = df.withColumn("_deleted", lit(False))
        if deleted is not None:
            tombstones_df = deleted.withColumn("_deleted", lit(True))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._changes.append(
            changes_df.withColumn("_batch", lit(batch_id).cast("bigint")), batch_id
        )
        self._merge_folders(batch_id)

    def insert_new(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Insert and return the rows whose key is in no earlier batch. Keys must not be null."""
        if batch_id:
            existing_df = self.written(batch_id).where(
                build_pushdown_filter(df, self._order[0])
            )
            df = df.join(existing_df, self.keys, "anti")
        self.upsert(df, batch_id)
        return self.changes(batch_id)

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by the given batch."""
        return _drop_tombstones(self._changes.read_batches([batch_id]))

    def written(self, before: int) -> DataFrame:
        """Return rows written before a batch, without a shuffle. May include superseded rows."""
        return _drop_tombstones(self._stacked(self._unmerged(before)))

    def read(
        self,
        before: int | None = None,
        keys_of: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the current rows, or a snapshot of the table just before batch ``before``.

        ``keys_of`` restricts the result to the keys in that DataFrame. ``where`` is applied at scan
        time, before deduplication, so if it matches a row it must match that key's later rows too.
        """
        batches_by_level = self._unmerged(before)
        df = self._stacked(batches_by_level)
        num_batches = sum(map(len, batches_by_level.values()))
        if where is not None:
            df = df.where(where)
        if keys_of is not None and self.keys and num_batches:
            df = semi_join_null_safe(
                df.where(build_pushdown_filter(keys_of, self._order[0])),
                keys_of,
                self.keys,
            )
        if num_batches > 1:
            df = get_latest_per_key(df, self.keys, *self._precedence)
        return _drop_tombstones(df)

    def has_batch(self, batch_id: int) -> bool:
        return self._changes.has_batch(batch_id)

    def next_batch_id(self) -> int:
        """Return the next unused batch id, which a batch job can use to write its changes."""
        return max(chain.from_iterable(self._unmerged().values()), default=-1) + 1

    def _confirm_layout(self) -> None:
        """Write the layout metadata used by ``read_table``, or validate it if it already exists."""
        layout_path = f"{self.path}/{_LAYOUT_FILE}"
        if not files.exists(self._spark, layout_path):
            files.write_json(self._spark, layout_path, self._layout)
        elif (
            stored_layout := files.read_json(self._spark, layout_path)
        ) != self._layout:
            raise ValueError(f"{layout_path} describes another table: {stored_layout}.")

    def _unmerged(self, before: int | None = None) -> dict[AppendTable, list[int]]:
        """Return each level's uncompacted batch ids. A compaction takes its last batch's id."""
        batches_by_level, max_compacted_id = {}, -1
        for level in reversed(self._levels):
            batches_by_level[level] = [
                batch_id
                for batch_id in level.batch_ids(before)
                if batch_id > max_compacted_id
            ]
            max_compacted_id = max(batches_by_level[level], default=max_compacted_id)
        return batches_by_level

    def _stacked(
        self, batches_by_level: Mapping[AppendTable, Sequence[int]]
    ) -> DataFrame:
        level_dfs = [
            level.read_batches(ids) for level, ids in batches_by_level.items() if ids
        ]
        return (
            reduce(DataFrame.union, level_dfs)
            if level_dfs
            else self._changes.read_batches([])
        )

    def _merge_folders(self, batch_id: int) -> None:
        for level_index, (level, next_level) in enumerate(pairwise(self._levels)):
            batches_by_level = self._unmerged(batch_id + 1)
            if len(batches_by_level[level]) < self._merge_every:
                return
            df = get_latest_per_key(
                level.read_batches(batches_by_level[level]),
                self.keys,
                *self._precedence,
            )
            # Retain tombstones for as long as an older partition may still contain their keys.
            has_older_batches = any(
                batches_by_level[higher_level]
                for higher_level in self._levels[level_index + 1 :]
            )
            df = df if has_older_batches else df.where("NOT _deleted")
            next_level.append(df.orderBy(self._order) if self.keys else df, batch_id)


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.where("NOT _deleted").drop("_batch", "_deleted")
