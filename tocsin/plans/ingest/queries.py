"""Named queries for ingesting CSV exports and publishing them to the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from tocsin.jobs import ingest as jobs
from tocsin.jobs.end_to_end import run_end_to_end
from tocsin.operators import ingest, messages
from tocsin.operators.reports import region_summary
from tocsin.plans.archives import (
    REPLAY_CLOCK,
    archived_exports,
    archived_topic,
    split_into_batches,
)
from tocsin.schemas import MESSAGE_FIELDS
from tocsin.scratch import create_scratch_folder
from tocsin.sources.csv_records import MALFORMED_HEADER
from tocsin.sources.exports import new_export_folder, unpack_archive
from tocsin.sources.tables import load_documents, load_table, save_table
from tocsin.sources.topic import FolderTopic
from tocsin.streaming.exports import watch_exports
from tocsin.streaming.runner import StreamOptions


def read_incident_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert a folder of CSV exports with differing headers into one raw table of strings."""
    raw = save_table(
        archived_exports(spark, data_dir).read(),
        f"{create_scratch_folder(spark, 'raw')}/rows",
    )
    return raw.filter(~col("defect").eqNullSafe(MALFORMED_HEADER)).drop(
        "position", "defect"
    )


def clean_incident_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid raw rows, with the nine ingest fields cast to their types."""
    return ingest.clean_incident_rows(
        load_table(spark, data_dir, "csv_rows"), keep=["row_id"]
    )


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw rows into clean and quarantine tables, and return the quarantined rows."""
    scratch_dir = create_scratch_folder(spark, "quarantine")
    _, quarantine = jobs.quarantine_rejects(
        load_table(spark, data_dir, "csv_rows"),
        clean=f"{scratch_dir}/clean",
        quarantine=f"{scratch_dir}/quarantine",
        keep=("row_id", "source_file"),
    )
    return quarantine.select(
        "row_id", "source_file", "eventid", "bad_field", "bad_value"
    )


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows sent and rejected during ingestion, per export and in total."""
    return ingest.ingest_audit(load_table(spark, data_dir, "csv_rows"))


def ingest_csv_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV exports' clean records, and read the messages back."""
    scratch_dir = create_scratch_folder(spark, "ingest")
    topic = FolderTopic(spark, f"{scratch_dir}/topic")
    jobs.ingest_exports(
        archived_exports(spark, data_dir), topic, f"{scratch_dir}/rejects", REPLAY_CLOCK
    )
    return messages.decode_events(topic.read()).select(*MESSAGE_FIELDS)


def stream_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exports as they arrive, restarting the stream halfway, and return the ledger."""
    scratch_dir = create_scratch_folder(spark, "watch")
    exports = new_export_folder(spark)
    topic = FolderTopic(spark, f"{scratch_dir}/topic")
    options = StreamOptions(f"{scratch_dir}/checkpoint", until_caught_up=True)
    archive = load_table(spark, data_dir, "csv_files")
    for batch in split_into_batches(archive, unix_micros("modified_at"), 0.5):
        unpack_archive(batch, exports)
        ledger = watch_exports(
            exports, topic, f"{scratch_dir}/ledger", options, REPLAY_CLOCK
        )
    return ledger


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a topic from the store, and read the messages back."""
    topic = FolderTopic(spark, create_scratch_folder(spark, "topic"))
    jobs.publish_events(load_documents(spark, data_dir), topic, REPLAY_CLOCK)
    return messages.decode_events(topic.read()).select(
        col("key").cast("string").alias("message_key"),
        messages.payload_text().alias("value"),
        *MESSAGE_FIELDS,
    )


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the archived topic in one batch, and flag the corrupt payloads."""
    decoded = messages.decode_events(archived_topic(spark, data_dir).read())
    return decoded.select(
        "msg_seq", *MESSAGE_FIELDS, messages.is_corrupt().alias("is_corrupt")
    )


def csv_to_report_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the exports to a topic, stream it into a new store, and return totals by region."""
    scratch_dir = create_scratch_folder(spark, "end-to-end")
    store = run_end_to_end(archived_exports(spark, data_dir), scratch_dir, REPLAY_CLOCK)
    return region_summary(store.read())
