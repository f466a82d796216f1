"""Message topics backed by Kafka or a folder of Parquet files. Both are read as log entries."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal, NamedTuple, Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    get,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    shiftright,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tocsin.frames import create_empty_df
from tocsin.operators.skew import lookup_join
from tocsin.schemas import LOG_SCHEMA, WIDE_SEQ_TYPE, struct_of
from tocsin.scratch import cached, materialize
from tocsin.sources import files

StartingOffsets = Literal["earliest", "latest"]

# Producer settings: wait for all replicas and retry five times, then fail the task. Messages wait
# up to 10 ms to fill a batch.
_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.enable.idempotence": "true",
    "kafka.linger.ms": "10",
}
# Decimal digits reserved in a Kafka message's msg_seq, after its timestamp in microseconds.
_PARTITION_DIGITS = 5
_OFFSET_DIGITS = 16

# Messages compress well and are expensive to decode, so use small row groups for finer splits.
_SEGMENT_WRITE_OPTIONS = {"parquet.block.size": 2 << 20}
# Every folder that Spark writes has exactly one matching file, even if it has no rows.
_FIRST_FILE_GLOB = "part-00000-*-c000.*"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# Spark numbers the rows of one task in the low 33 bits of monotonically_increasing_id.
_ROW_BITS = 33


class OrderedStream(NamedTuple):
    """A stream of in-order micro-batches, and a function mapping a batch to its log entries."""

    stream: DataFrame
    entries: Callable[[DataFrame], DataFrame] = lambda df: df


class Topic(Protocol):
    """The topic interface used by jobs. ``schema`` has the columns of ``LOG_SCHEMA``."""

    spark: SparkSession
    schema: StructType

    def publish(
        self,
        messages: DataFrame,
        order_by: Sequence[str] = (),
        label: str | None = None,
    ) -> None:
        """Publish rows of ``key`` and ``value``. Raises if the write fails.

        Messages with the same key are written in ``order_by`` order. Where supported, ``label``
        is an idempotency key: a repeated label is written only once.
        """

    def read(self) -> DataFrame:
        """Read the entire current log as a batch DataFrame."""

    def subscribe(
        self, checkpoint: str, starting: StartingOffsets, limit: int | None
    ) -> DataFrame:
        """Read the log as a stream. ``starting`` is ignored once a checkpoint exists."""

    def subscribe_in_order(
        self, checkpoint: str, starting: StartingOffsets, limit: int | None
    ) -> OrderedStream:
        """Read the log as an ordered stream. Raises ValueError if ``limit`` would break order."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package; ``limit`` counts messages.

    Messages are ordered by timestamp, so the topic must use broker timestamps
    (``message.timestamp.type=LogAppendTime``). Set ``keyed`` only if all producers key by id, as
    ``publish`` does. ``options`` are passed through to the connector.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    keyed: bool = False
    schema = struct_of(
        **{f.name: f.dataType for f in LOG_SCHEMA} | {"msg_seq": WIDE_SEQ_TYPE}
    )

    def publish(
        self,
        messages: DataFrame,
        order_by: Sequence[str] = (),
        label: str | None = None,
    ) -> None:
        writer = to_kafka_records(messages, order_by).write.format("kafka")
        writer.options(**_PRODUCER_OPTIONS | self._connection(), topic=self.name).save()

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            **self._connection(), subscribe=self.name
        )
        return from_kafka_records(reader.load())

    def subscribe(
        self, checkpoint: str, starting: StartingOffsets, limit: int | None
    ) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self._connection(), subscribe=self.name, startingOffsets=starting
        )
        if limit:
            reader = reader.option("maxOffsetsPerTrigger", limit)
        return from_kafka_records(reader.load())

    def subscribe_in_order(
        self, checkpoint: str, starting: StartingOffsets, limit: int | None
    ) -> OrderedStream:
        # A rate limit cuts each partition off at a different timestamp, which is safe only if all
        # messages for an id are in one partition.
        if limit and not self.keyed:
            raise ValueError(
                "this job needs messages in order; only a keyed topic takes a limit"
            )
        return OrderedStream(self.subscribe(checkpoint, starting, limit))

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def to_kafka_records(messages: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Prepare rows for the Kafka sink. Empty keys become null to spread them across partitions."""
    records = messages.withColumn("key", when(length("key") > 0, col("key")))
    if order_by:
        # Kafka preserves per-key order only if one producer sends all of that key's messages,
        # even for a hot key.
        null_key_salt = when(col("key").isNull(), xxhash64(*order_by))
        records = records.repartition("key", null_key_salt).sortWithinPartitions(
            *order_by
        )
    return records.select("key", "value")


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to log entries. ``msg_seq`` orders by timestamp, partition and offset.

    Offsets alone are not enough, because they are not comparable across partitions.
    """
    timestamp_micros = unix_micros("timestamp").cast(WIDE_SEQ_TYPE)
    msg_seq = (
        timestamp_micros * 10**_PARTITION_DIGITS + col("partition")
    ) * 10**_OFFSET_DIGITS
    return records.select(
        (msg_seq + col("offset")).cast(WIDE_SEQ_TYPE).alias("msg_seq"),
        col("partition").alias("topic_partition"),
        col("offset").alias("topic_offset"),
        col("timestamp").alias("broker_ts"),
        "key",
        "value",
    )


def _compute_offset_shifts(messages: DataFrame, next_offsets: list[int]) -> DataFrame:
    """Compute the shift from ``row`` number to message offset for each task and topic partition.

    A task's messages for one partition have consecutive row numbers, and their offsets continue
    from those of the preceding tasks.
    """
    row_ranges = messages.groupBy("topic_partition", "task").agg(
        F.min("row").alias("first_row"), count("*").alias("n")
    )
    n_prior = F.sum("n").over(
        Window.partitionBy("topic_partition").orderBy("task")
    ) - col("n")
    first_offset = get(lit(next_offsets), "topic_partition") + n_prior
    return row_ranges.select(
        "topic_partition", "task", (first_offset - col("first_row")).alias("shift")
    )


@dataclass(frozen=True)
class FolderTopic:
    """A file-based topic that appends one numbered segment to a folder per write.

    Supports one writer at a time. An archived log, either one Parquet file or a folder of them,
    can be read and subscribed to in place. ``limit`` counts files, or whole segments for ordered
    subscriptions, since the files within a segment are unordered.
    """

    spark: SparkSession
    location: str
    partitions: int = 3
    schema = LOG_SCHEMA

    def publish(
        self,
        messages: DataFrame,
        order_by: Sequence[str] = (),
        label: str | None = None,
    ) -> None:
        next_seq, next_offsets = self._next_positions()
        sequenced = (messages.orderBy(*order_by) if order_by else messages).select(
            (next_seq + monotonically_increasing_id()).alias("msg_seq"),
            pmod(F.hash("key"), lit(self.partitions)).alias("topic_partition"),
            "key",
            "value",
        )
        by_partition = sequenced.sortWithinPartitions("topic_partition", "msg_seq")
        staged = materialize(
            by_partition.withColumn("row", monotonically_increasing_id()), "outbox"
        )
        staged = staged.withColumn("task", shiftright("row", _ROW_BITS))
        with cached(_compute_offset_shifts(staged, next_offsets)) as shifts:
            entries = lookup_join(
                staged, shifts, ["topic_partition", "task"]
            ).withColumns(
                {
                    "topic_offset": col("row") + col("shift"),
                    "broker_ts": current_timestamp(),
                }
            )
            self.append(entries.select(*LOG_SCHEMA.names), label)

    def append(self, entries: DataFrame, label: str | None = None) -> None:
        """Append entries that already have sequence numbers and offsets, e.g. from an archive."""
        label = label or uuid.uuid4().hex
        segments = self._segments()
        if all(name.partition("-")[2] != label for name in segments):
            segment_no = _last_segment_number(segments) + 1
            files.write_atomically(
                entries,
                f"{self.location}/{segment_no:010d}-{label}",
                **_SEGMENT_WRITE_OPTIONS,
            )

    def read(self) -> DataFrame:
        return self._read(self._pattern())

    def subscribe(
        self, checkpoint: str, starting: StartingOffsets, limit: int | None
    ) -> DataFrame:
        reader = self.spark.readStream.format("parquet").schema(LOG_SCHEMA)
        return self._follow(reader, checkpoint, starting, limit)

    def subscribe_in_order(
        self, checkpoint: str, starting: StartingOffsets, limit: int | None
    ) -> OrderedStream:
        if _is_archive(files.list_child_names(self.spark, self.location)):
            if limit:
                raise ValueError(
                    "this job needs messages in order, so an archive takes no limit"
                )
            return OrderedStream(self.subscribe(checkpoint, starting, None))
        reader = self.spark.readStream.format("binaryFile").option(
            "pathGlobFilter", _FIRST_FILE_GLOB
        )
        first_files = self._follow(
            reader.schema(_FILE_SCHEMA), checkpoint, starting, limit
        )
        return OrderedStream(first_files.select("path"), self._segments_of)

    def _segments_of(self, first_files: DataFrame) -> DataFrame:
        folders = [row.path.rpartition("/")[0] for row in first_files.collect()]
        if not folders:
            return create_empty_df(self.spark, LOG_SCHEMA)
        return self._read(*map(files.literal_glob, folders))

    def _follow(
        self,
        reader: DataStreamReader,
        checkpoint: str,
        starting: StartingOffsets,
        limit: int | None,
    ) -> DataFrame:
        if limit:
            reader = reader.option("maxFilesPerTrigger", limit)
        stream = reader.load(self._pattern(), recursiveFileLookup=True)
        last_skipped = self._skipped_segments(checkpoint, starting)
        if not last_skipped:
            return stream
        # Filter on the file path so that backlog files are pruned without being opened.
        segment_no = regexp_extract("_metadata.file_path", "/([0-9]+)-[^/]*/[^/]*$", 1)
        return stream.filter(segment_no.try_cast("bigint") > last_skipped)

    def _skipped_segments(self, checkpoint: str, starting: StartingOffsets) -> int:
        """Return the last segment number to skip, saving it in the checkpoint on the first run."""
        marker_dir = f"{checkpoint}/skipped_segments"
        if markers := files.list_child_names(self.spark, marker_dir):
            return int(markers[0])
        last_skipped = (
            _last_segment_number(self._segments()) if starting == "latest" else 0
        )
        files.make_folder(self.spark, f"{marker_dir}/{last_skipped}")
        return last_skipped

    def _pattern(self) -> str:
        """Return the path pattern to read. Streaming reads accept a single file only as a glob."""
        pattern = files.literal_glob(self.location)
        if files.is_file(self.spark, self.location):
            parent, slash, name = pattern.rpartition("/")
            return f"{parent}{slash}{{{name}}}"
        if not files.exists(self.spark, self.location):
            files.make_folder(self.spark, self.location)
        return pattern

    def _read(self, *patterns: str) -> DataFrame:
        return self.spark.read.schema(LOG_SCHEMA).parquet(
            *patterns, recursiveFileLookup=True
        )

    def _segments(self) -> list[str]:
        names = files.list_child_names(self.spark, self.location)
        if _is_archive(names):
            raise ValueError(
                f"{self.location} is an archive: it can only be read from its start"
            )
        return names

    def _next_positions(self) -> tuple[int, list[int]]:
        """Find the next ``msg_seq`` and each partition's next offset from the latest segments."""
        next_seq, offsets = 0, {}
        for name in reversed(self._segments()):
            segment = self._read(files.literal_glob(f"{self.location}/{name}"))
            max_positions = segment.groupBy("topic_partition").max(
                "msg_seq", "topic_offset"
            )
            for partition, msg_seq, offset in max_positions.collect():
                next_seq = max(next_seq, msg_seq + 1)
                offsets.setdefault(partition, offset + 1)
            if offsets.keys() >= set(range(self.partitions)):
                break
        return next_seq, [
            offsets.get(partition, 0) for partition in range(self.partitions)
        ]


def _is_archive(names: list[str]) -> bool:
    return not all(name.partition("-")[0].isdigit() for name in names)


def _last_segment_number(segments: list[str]) -> int:
    return int(segments[-1].partition("-")[0]) if segments else 0


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open the topic at ``address``: ``kafka://host:port[,host:port]/name`` or a folder path.

    Connector options and ``keyed=true`` go in the query string, e.g. ``?kafka.batch.size=65536``.
    """
    if not address.startswith("kafka://"):
        return FolderTopic(spark, address)
    url = urlsplit(address)
    name = url.path.removeprefix("/")
    options = dict(parse_qsl(url.query))
    if not url.netloc or not name:
        raise ValueError(f"expected kafka://host:port/topic, got {address}")
    keyed = options.pop("keyed", "false") == "true"
    return KafkaTopic(spark, url.netloc, name, options, keyed)
