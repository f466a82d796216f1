"""Continuous ingestion of CSV exports as they arrive.

Spark tasks list the directory tree and append new exports to a manifest table in the checkpoint
directory. The manifest is the stream's source, so no single node has to hold the full file listing.
"""

import math
import time
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import LongType, StringType

from tocsin.frames import create_single_row_df
from tocsin.jobs.ingest import publish_records
from tocsin.operators.ingest import count_outcomes
from tocsin.schemas import INGEST_FIELDS, struct_of
from tocsin.scratch import materialize, short_lived_scratch
from tocsin.sources import files
from tocsin.sources.exports import ExportFolder
from tocsin.sources.listing import LISTING_SCHEMA
from tocsin.sources.topic import Topic
from tocsin.streaming.outputs import append_once, read_appended
from tocsin.streaming.runner import (
    DEFAULT_INTERVAL,
    Batch,
    StreamOptions,
    await_stream,
    build_batch_writer,
    start_stream,
)

LEDGER_SCHEMA = struct_of(file_path=StringType(), sent=LongType(), errors=LongType())
FILES_PER_BATCH = 10_000


def _register_new_exports(
    exports: ExportFolder, manifest_path: str, files_per_batch: int
) -> None:
    """Append unregistered exports to the manifest, writing one manifest file per micro-batch."""
    with short_lived_scratch():
        registered = read_appended(exports.spark, manifest_path, LISTING_SCHEMA)
        new_files = materialize(
            exports.listing().join(registered, "relative", "left_anti"), "arrivals"
        )
        if num_batches := math.ceil(new_files.count() / files_per_batch):
            files.write_atomically(
                new_files.repartitionByRange(num_batches, "relative"),
                f"{manifest_path}/{uuid.uuid4().hex}",
                maxRecordsPerFile=files_per_batch,
            )


def _interval_to_seconds(spark: SparkSession, interval: str) -> float:
    return (
        create_single_row_df(spark, length=expr(f"INTERVAL '{interval}'"))
        .first()[0]
        .total_seconds()
    )


def watch_exports(
    exports: ExportFolder,
    topic: Topic,
    ledger: str,
    options: StreamOptions,
    now: datetime | None = None,
) -> DataFrame:
    """Publish each new export once, and return the ledger of sent and failed record counts.

    An export must be fully written before it gets its final name; later changes are not detected.
    """
    spark, manifest_path = exports.spark, f"{options.checkpoint}/arrivals"
    interval = options.interval or DEFAULT_INTERVAL
    poll_seconds = (
        math.inf if options.until_caught_up else _interval_to_seconds(spark, interval)
    )
    next_poll_time = 0.0

    def poll_if_due() -> None:
        nonlocal next_poll_time
        if time.monotonic() >= next_poll_time:
            _register_new_exports(
                exports, manifest_path, options.limit or FILES_PER_BATCH
            )
            next_poll_time = time.monotonic() + poll_seconds

    def publish_batch(listing: DataFrame, batch: Batch) -> None:
        records = materialize(exports.read(INGEST_FIELDS, listing), "records")
        publish_records(records, topic, now, batch.label)
        append_once(count_outcomes(records, ["file_path"]), ledger, batch)

    files.make_folder(spark, manifest_path)
    poll_if_due()
    reader = spark.readStream.schema(LISTING_SCHEMA).option("maxFilesPerTrigger", 1)
    stream = reader.parquet(files.literal_glob(manifest_path), recursiveFileLookup=True)
    query = start_stream(build_batch_writer(stream, publish_batch, options), options)
    await_stream(query, options, meanwhile=poll_if_due)
    return read_appended(spark, ledger, LEDGER_SCHEMA)
