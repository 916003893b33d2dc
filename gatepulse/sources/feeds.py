"""Feeds: input sources that can be read in batch or streaming mode.

Jobs accept a feed, a DataFrame, or one of these locations:

- ``PATH``: a Parquet file or directory with the job's input schema
- ``parquet:PATH?maxFilesPerTrigger=100``: the same, with reader options
- ``text:PATH``: text files, ordered by file name and line number; also accepts reader options
- ``kafka://HOST:PORT/TOPIC,TOPIC?startingOffsets=latest``: Kafka topics, with any consumer options
- ``socket://HOST:PORT``: lines from a socket, for ad hoc testing
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from gatepulse import files, schemas
from gatepulse.operators.running import count, highest, running
from gatepulse.workspace import cache_or_materialize

# Default micro-batch size per core, used when order doesn't matter and no limit is configured.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024
BATCH_MESSAGES_PER_CORE = 4_000_000

_MAX_FILES = "maxFilesPerTrigger"
_MAX_BYTES = "maxBytesPerTrigger"


class Feed(ABC):
    """An ordered input source. ``numbered`` exposes the arrival order as the ``seq`` column."""

    # Helper columns that define the arrival order; empty if the rows already have a seq column.
    arrival: Sequence[str] = ()
    # Column that identifies each row's source when independently ordered inputs are combined.
    lane: str | None = None
    # If set, the approximate number of files per step for jobs that consume this feed in order.
    files_per_step: int | None = None

    @abstractmethod
    def load(self, spark: SparkSession, streaming: bool) -> DataFrame:
        """Load the raw source rows without assigning sequence numbers."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available rows as a batch."""
        return self.numbered(self.load(spark, streaming=False))

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.load(spark, streaming=True)

    def ordered_stream(self, spark: SparkSession) -> DataFrame:
        """Return a stream whose micro-batches never skip an earlier row that is available."""
        return self.stream(spark)

    def bounded_stream(self, spark: SparkSession) -> DataFrame:
        """Return a stream with size-limited micro-batches and no ordering guarantee."""
        return self.stream(spark)

    def numbered(self, df: DataFrame, after: int = 0) -> DataFrame:
        """Assign ``seq`` to a batch DataFrame in arrival order, starting at ``after + 1``."""
        if not self.arrival:
            return df
        numbered_df = running(df, [], self.arrival, {"seq": count()}).drop(
            *self.arrival
        )
        return numbered_df.withColumn("seq", col("seq") + after)


@dataclass(frozen=True)
class TableFeed(Feed):
    """Parquet files with an explicit schema. ``options`` can limit the micro-batch size."""

    path: str
    schema: str
    options: Mapping[str, str] = field(default_factory=dict)

    def load(self, spark: SparkSession, streaming: bool) -> DataFrame:
        return _load_files(
            spark, streaming, "parquet", self.schema, self.path, self.options
        )

    @property
    def files_per_step(self) -> int | None:
        limit = _get_file_limit_options(self.options).get(_MAX_FILES.lower())
        return limit and int(limit)

    def ordered_stream(self, spark: SparkSession) -> DataFrame:
        # Any file may contain the next row, so limits can only be applied after sorting.
        limits = _get_file_limit_options(self.options)
        other_options = {
            key: value
            for key, value in self.options.items()
            if key.lower() not in limits
        }
        return replace(self, options=other_options).stream(spark)

    def bounded_stream(self, spark: SparkSession) -> DataFrame:
        return replace(
            self, options=_with_default_file_limit(spark, self.options)
        ).stream(spark)


@dataclass(frozen=True)
class TextFeed(Feed):
    """Lines of text files. Line order is preserved even when large files are split across tasks."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    arrival = ("_file", "_split", "_row")

    def load(self, spark: SparkSession, streaming: bool) -> DataFrame:
        lines_df = _load_files(
            spark, streaming, "text", "line string", self.path, self.options
        )
        return lines_df.selectExpr(
            "line",
            "_metadata.file_path AS _file",
            "_metadata.file_block_start AS _split",
        )

    def bounded_stream(self, spark: SparkSession) -> DataFrame:
        return replace(
            self, options=_with_default_file_limit(spark, self.options)
        ).stream(spark)

    def read(self, spark: SparkSession) -> DataFrame:
        # Materialize first: numbering takes several passes, and only micro-batches have stable splits.
        lines_df = _with_row_ids(self.load(spark, streaming=False))
        return super().numbered(cache_or_materialize(lines_df, "text-lines"))

    def numbered(self, df: DataFrame, after: int = 0) -> DataFrame:
        return super().numbered(_with_row_ids(df), after)


@dataclass(frozen=True)
class TopicFeed(Feed):
    """Kafka topics, read as messages or as lines. Requires Spark's Kafka connector.

    Offset order is preserved within each partition. Within a micro-batch, partitions are
    interleaved by the running maximum of their broker timestamps.
    """

    servers: str
    topics: str
    as_lines: bool = False
    options: Mapping[str, str] = field(default_factory=dict)
    arrival = ("_time", "_topic", "_partition", "_offset")

    def load(self, spark: SparkSession, streaming: bool) -> DataFrame:
        reader = (spark.readStream if streaming else spark.read).format("kafka")
        # Let Spark split a hot topic partition across several tasks.
        reader = reader.option("minPartitions", spark.sparkContext.defaultParallelism)
        return self.from_records(reader.options(**self.consumer_options()).load())

    def bounded_stream(self, spark: SparkSession) -> DataFrame:
        limit = BATCH_MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
        options = {"maxOffsetsPerTrigger": str(limit), **self.options}
        return replace(self, options=options).stream(spark)

    def numbered(self, df: DataFrame, after: int = 0) -> DataFrame:
        running_max_df = running(
            df, ["_topic", "_partition"], ["_offset"], {"_latest": highest("_time")}
        )
        monotonic_df = running_max_df.withColumn("_time", col("_latest")).drop(
            "_latest"
        )
        return super().numbered(cache_or_materialize(monotonic_df, "messages"), after)

    def consumer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topics,
            "startingOffsets": "earliest",
            **self.options,
        }

    def from_records(self, records_df: DataFrame) -> DataFrame:
        """Convert Kafka connector records to this feed's schema."""
        message_exprs = (
            "topic",
            "partition AS partition_id",
            "offset AS msg_offset",
            "string(key) AS msg_key",
            "string(value) AS payload",
            "timestamp AS received_at",
        )
        return records_df.selectExpr(
            *(["string(value) AS line"] if self.as_lines else message_exprs),
            "unix_micros(timestamp) AS _time",
            "topic AS _topic",
            "partition AS _partition",
            "offset AS _offset",
        )


@dataclass(frozen=True)
class SocketFeed(Feed):
    """Lines from a socket. Sockets are not replayable, so in-flight lines are lost on restart."""

    host: str
    port: int
    arrival = ("_row",)

    def load(self, spark: SparkSession, streaming: bool) -> DataFrame:
        if not streaming:
            raise ValueError("A socket can only be read as a stream.")
        # Use a single partition to preserve the connection's line order.
        reader = spark.readStream.format("socket")
        return (
            reader.options(host=self.host, port=self.port, numPartitions=1)
            .load()
            .toDF("line")
        )

    def numbered(self, df: DataFrame, after: int = 0) -> DataFrame:
        return super().numbered(_with_row_ids(df), after)


@dataclass(frozen=True)
class DataFrameFeed(Feed):
    """Wraps a DataFrame, such as an inline rule table or a stream from another connector."""

    rows: DataFrame
    schema: str

    def load(self, spark: SparkSession, streaming: bool) -> DataFrame:
        if self.rows.isStreaming != streaming:
            raise ValueError(
                f"This input must be {'a stream' if streaming else 'bounded'}."
            )
        fields = schemas.parsed(self.schema)
        return self.rows.select(*(col(f.name).cast(f.dataType) for f in fields))


@dataclass(frozen=True)
class UnionFeed(Feed):
    """A union of feeds that share one ``seq``. The ``feed`` column identifies each row's source."""

    feeds: Mapping[str, Feed]
    lane = "feed"

    def load(self, spark: SparkSession, streaming: bool) -> DataFrame:
        return self._stacked(
            [feed.load(spark, streaming) for feed in self.feeds.values()]
        )

    @property
    def files_per_step(self) -> int | None:
        limits = (feed.files_per_step for feed in self.feeds.values())
        return min(filter(None, limits), default=None)

    def ordered_stream(self, spark: SparkSession) -> DataFrame:
        return self._stacked(
            [feed.ordered_stream(spark) for feed in self.feeds.values()]
        )

    def _stacked(self, dfs: Sequence[DataFrame]) -> DataFrame:
        named_dfs = zip(self.feeds, dfs, strict=True)
        tagged_dfs = (df.withColumn(self.lane, lit(name)) for name, df in named_dfs)
        return reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs
        )


Source = Feed | DataFrame | str


def open_feed(source: Source, schema: str) -> Feed:
    """Resolve ``source`` to a feed for a job with the given input schema."""
    if isinstance(source, Feed):
        return source
    if isinstance(source, DataFrame):
        return DataFrameFeed(source, schema)
    is_line_schema = schema in (schemas.LINES, schemas.UNORDERED_LINES)
    url = urlsplit(source)
    path = source.partition(":")[2].partition("?")[0]
    options = dict(parse_qsl(url.query))
    if url.scheme == "parquet":
        return TableFeed(path, schema, options)
    if url.scheme == "kafka" and (is_line_schema or schema == schemas.MESSAGES):
        return TopicFeed(url.netloc, url.path.strip("/"), is_line_schema, options)
    if url.scheme == "text" and is_line_schema:
        return TextFeed(path, options)
    if url.scheme == "socket" and is_line_schema:
        return SocketFeed(url.hostname, url.port)
    if url.scheme in ("kafka", "text", "socket"):
        raise ValueError(f"A {url.scheme} source can't deliver records of ({schema}).")
    return TableFeed(source, schema)


def read_feed(spark: SparkSession, source: Source, schema: str) -> DataFrame:
    """Read all rows from ``source``, selecting exactly the columns in ``schema``."""
    columns = schemas.column_names(schema)
    feed = open_feed(source, schema)
    df = feed.read(spark) if "seq" in columns else feed.load(spark, streaming=False)
    return df.select(columns)


def _get_file_limit_options(options: Mapping[str, str]) -> dict[str, str]:
    """Return the options that limit a file source's micro-batch size, with lowercased keys."""
    limit_keys = _MAX_FILES.lower(), _MAX_BYTES.lower()
    return {
        key.lower(): value
        for key, value in options.items()
        if key.lower() in limit_keys
    }


def _with_default_file_limit(
    spark: SparkSession, options: Mapping[str, str]
) -> Mapping[str, str]:
    limit = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        options
        if _get_file_limit_options(options)
        else {**options, _MAX_BYTES: str(limit)}
    )


def _with_row_ids(df: DataFrame) -> DataFrame:
    return df.withColumn("_row", monotonically_increasing_id())


def _load_files(
    spark: SparkSession,
    streaming: bool,
    file_format: str,
    schema: str,
    path: str,
    options: Mapping[str, str],
) -> DataFrame:
    if streaming and files.is_file(spark, path):
        # File streams require a directory or a glob, so express a single file as a glob.
        directory, separator, filename = path.rpartition("/")
        path = f"{directory}{separator}{{{filename}}}"
    reader = spark.readStream if streaming else spark.read
    return reader.format(file_format).schema(schema).options(**options).load(path)
