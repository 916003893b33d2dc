"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from gatepulse.llm.arrays import counts_to_offsets, run_start_mask
from gatepulse.operators.joins import DimensionLookup
from gatepulse.workspace import materialize

# Document join key that handles null and duplicate ids. Only identical documents share a key.
DOC_KEY_COLUMN = "_doc"
DOC_KEY_TYPE = pa.struct({"doc_id": pa.int64(), "version": pa.int64()})
# Temporary column that holds an operator's intermediate values alongside the caller's columns.
WORK_COLUMN = "_work"

# Tasks process text in chunks of about this size to bound memory use and fit the CPU cache.
CHUNK_BYTES = 256 * 1024
_BYTES_PER_ROW = 32
# Arrow batch size for text sent to Python, unless the session sets its own. Each batch is held in
# several off-heap copies, so Spark's 64 MiB default would exhaust the executor memory overhead.
BATCH_BYTES = 8 * 1024 * 1024
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key() -> Column:
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("version")).alias(DOC_KEY_COLUMN)


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices of about ``CHUNK_BYTES`` of text, never splitting a text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + np.int64(_BYTES_PER_ROW)
    starts = np.flatnonzero(
        run_start_mask(counts_to_offsets(sizes)[:-1] // CHUNK_BYTES)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def _limit_arrow_batch_size() -> None:
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in chunks. Its first column must be the text."""

    def run(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk] for column in columns))
            for chunk in iter_chunk_slices(columns[0])
        )
        return pa.concat_arrays([result.cast(return_type) for result in results])

    _limit_arrow_batch_size()
    return arrow_udf(run, from_arrow_type(return_type))


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches into chunks based on the byte size of their ``text`` column."""
    return (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    )


def flat_map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Mapping]],
    schema: pa.Schema,
) -> DataFrame:
    """Flat-map chunks of ``df`` with ``func``, which yields mappings of column name to values."""

    def run(batches):
        for chunk in split_text_batches(batches):
            for columns in func(chunk):
                yield pa.record_batch(columns, schema=schema)

    _limit_arrow_batch_size()
    return df.mapInArrow(run, from_arrow_schema(schema))


def expand_struct_fields(
    df: DataFrame, struct_col: Column, struct_type: pa.StructType
) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column and drop ``WORK_COLUMN``."""
    return df.withColumns({name: struct_col[name] for name in struct_type.names}).drop(
        WORK_COLUMN
    )


@contextmanager
def _with_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as each query finishes. Use for queries whose result is written out."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_and_free_shuffles(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to the shared directory and delete its shuffle files to free disk space.

    Materialize an aggregate before joining it back on a potentially skewed key. Adaptive query
    execution splits a skewed join only if both sides come directly from a shuffle.
    """
    with _with_shuffle_cleanup(df.sparkSession):
        return materialize(df, label)


def prepare_for_join(df: DataFrame, join_key: str) -> DataFrame:
    """Materialize and size ``df`` for a join on ``join_key``: broadcast if small, else shuffle."""
    with _with_shuffle_cleanup(df.sparkSession):
        return DimensionLookup(df, join_key).side


def join_doc_results(docs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join ``WORK_COLUMN`` from ``results_df`` onto the documents by ``DOC_KEY_COLUMN``."""
    keyed_df = docs_df.drop(WORK_COLUMN).withColumn(DOC_KEY_COLUMN, document_key())
    return keyed_df.join(
        prepare_for_join(
            results_df.select(DOC_KEY_COLUMN, WORK_COLUMN), DOC_KEY_COLUMN
        ),
        DOC_KEY_COLUMN,
        "left",
    ).drop(DOC_KEY_COLUMN)


def sample_by_label(
    df: DataFrame, label_col: str, label_counts: Mapping[object, int], limit: int
) -> DataFrame:
    """Sample at most ``limit`` distinct rows per label, given approximate ``label_counts``.

    Rows are ranked by a content hash, returned as ``draw``, so the sample is deterministic. Rows
    that are very unlikely to be selected are filtered out before the shuffle.
    """
    oversample_size = 2 * limit + 50
    label_fractions = (
        lit(item)
        for label, n in label_counts.items()
        for item in (label, oversample_size / n)
    )
    hashed_df = df.withColumn("draw", shiftrightunsigned(xxhash64(*df.columns), 1))
    candidates_df = hashed_df.where(
        col("draw") / 2.0**63 <= create_map(*label_fractions)[col(label_col)]
    )
    row_number = F.row_number().over(Window.partitionBy(label_col).orderBy("draw"))
    return (
        candidates_df.distinct()
        .withColumn(WORK_COLUMN, row_number)
        .where(col(WORK_COLUMN) <= limit)
        .drop(WORK_COLUMN)
    )
