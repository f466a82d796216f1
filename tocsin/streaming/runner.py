"""Helpers to start, await and stop streaming queries."""

import threading
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tocsin.scratch import short_lived_scratch
from tocsin.sources.topic import StartingOffsets, Topic

DEFAULT_INTERVAL = "30 seconds"
_FILES_PER_CORE = 8
_POLL_SECONDS = 0.2
_QUERY_ID_KEY = "sql.streaming.queryId"


class Batch(NamedTuple):
    """Micro-batch identifier. Stable across restarts; a new checkpoint gets a new stream ID."""

    stream_id: str
    number: int

    @property
    def label(self) -> str:
        return f"{self.stream_id}-{self.number:010d}"


BatchHandler = Callable[[DataFrame, Batch], object]


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    checkpoint: dedicated directory for the job's progress and state, shared by all executors.
    interval: trigger interval, such as ``"30 seconds"``. Every job has a default.
    until_caught_up: exit once the backlog is processed, instead of running until stopped.
    starting: starting offsets for a job without a checkpoint, ``"earliest"`` or ``"latest"``.
    limit: maximum input per batch, in messages for a Kafka topic or files for a directory. Jobs
        that require ordered messages read that many whole segments from a directory instead.
    stop: event that can be set from any thread to stop the job after the current batch.
    after_batch: callback invoked after a batch is written, before the checkpoint commit.
    """

    checkpoint: str
    interval: str | None = None
    until_caught_up: bool = False
    starting: StartingOffsets = "earliest"
    limit: int | None = None
    stop: threading.Event = field(default_factory=threading.Event)
    after_batch: Callable[[Batch], None] | None = None

    def __post_init__(self) -> None:
        if self.starting not in ("earliest", "latest"):
            raise ValueError(
                f"starting must be 'earliest' or 'latest', not {self.starting!r}"
            )


def build_backfill_options(spark: SparkSession, base_path: str) -> StreamOptions:
    """Build options to backfill from a directory in batches sized to use the whole cluster."""
    limit = _FILES_PER_CORE * spark.sparkContext.defaultParallelism
    return StreamOptions(f"{base_path}/checkpoint", until_caught_up=True, limit=limit)


def read_event_stream(topic: Topic, options: StreamOptions) -> DataFrame:
    """Subscribe to ``topic``. With a limit set, messages may be out of order across batches."""
    return topic.subscribe(options.checkpoint, options.starting, options.limit)


def start_stream(
    writer: DataStreamWriter, options: StreamOptions, interval: str = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Start a query, or resume it from its checkpoint, without blocking."""
    writer = writer.option("checkpointLocation", options.checkpoint)
    if options.until_caught_up:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=options.interval or interval).start()


def _last_completed_batch_id(query: StreamingQuery) -> int | None:
    progress = query.lastProgress
    return progress.batchId if progress else None


def _await_end_of_batch(query: StreamingQuery) -> None:
    last_batch_id = _last_completed_batch_id(query)
    while (
        query.status["isTriggerActive"]
        and _last_completed_batch_id(query) == last_batch_id
    ):
        if query.awaitTermination(_POLL_SECONDS):
            return


def await_stream(
    query: StreamingQuery,
    options: StreamOptions,
    meanwhile: Callable[[], None] | None = None,
) -> None:
    """Block until the query catches up or a stop is requested, propagating any query failure."""
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            if options.stop.is_set():
                _await_end_of_batch(query)
                return
            if meanwhile:
                meanwhile()
    finally:
        query.stop()


def run_stream(
    writer: DataStreamWriter, options: StreamOptions, interval: str = DEFAULT_INTERVAL
) -> None:
    await_stream(start_stream(writer, options, interval), options)


def build_batch_writer(
    stream: DataFrame, handler: BatchHandler, options: StreamOptions
) -> DataStreamWriter:
    """Build a writer that calls ``handler`` per micro-batch, replaying the last one after a failure."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(
            batch_df.sparkSession.sparkContext.getLocalProperty(_QUERY_ID_KEY), batch_id
        )
        with short_lived_scratch():
            handler(batch_df, batch)
        if options.after_batch:
            options.after_batch(batch)

    return stream.writeStream.foreachBatch(process_batch)


def run_batches(
    stream: DataFrame,
    handler: BatchHandler,
    options: StreamOptions,
    interval: str = DEFAULT_INTERVAL,
) -> None:
    run_stream(build_batch_writer(stream, handler, options), options, interval)


def run_in_order(
    topic: Topic,
    handler: BatchHandler,
    options: StreamOptions,
    interval: str = DEFAULT_INTERVAL,
) -> None:
    """Process the topic's log entries with ``handler``, preserving order across batches."""
    stream, read_entries = topic.subscribe_in_order(
        options.checkpoint, options.starting, options.limit
    )
    run_batches(
        stream,
        lambda batch_df, batch: handler(read_entries(batch_df), batch),
        options,
        interval,
    )
