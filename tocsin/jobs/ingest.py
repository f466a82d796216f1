"""Jobs that publish records to the topic."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation

from tocsin.operators import ingest
from tocsin.operators.messages import encode_events, with_ingest_timestamp
from tocsin.schemas import INGEST_FIELDS
from tocsin.scratch import materialize
from tocsin.sources.exports import ExportFolder
from tocsin.sources.tables import save_table
from tocsin.sources.topic import Topic

log = logging.getLogger(__name__)


class IngestCounts(NamedTuple):
    sent: int
    errors: int


def publish_records(
    records_df: DataFrame, topic: Topic, now: datetime | None, label: str | None = None
) -> None:
    """Publish the valid records from an ``ExportFolder``, ordered by file path and position."""
    order_cols = ("file_path", "position")
    clean_df = ingest.clean_incident_rows(records_df, keep=order_cols)
    topic.publish(
        encode_events(with_ingest_timestamp(clean_df, now), keep=order_cols),
        order_cols,
        label,
    )


def ingest_exports(
    exports: ExportFolder, topic: Topic, rejects_path: str, now: datetime | None = None
) -> IngestCounts:
    """Publish all valid export records, ordered by file path and position within the file.

    Records with an unparseable date part and corrupt files don't fail the job; they are appended
    to the table at ``rejects_path`` with the rejection reason.
    """
    raw_df = exports.read(INGEST_FIELDS)
    observation = Observation()
    records_df = materialize(
        raw_df.observe(observation, *ingest.outcome_counts(raw_df)), "records"
    )
    publish_records(records_df, topic, now)
    ingest.rejected_rows(records_df).write.mode("append").parquet(rejects_path)
    counts = IngestCounts(**observation.get)
    log.info(
        "sent %d records from %s and rejected %d",
        counts.sent,
        exports.root,
        counts.errors,
    )
    return counts


def publish_events(
    records_df: DataFrame, topic: Topic, now: datetime | None = None
) -> None:
    """Publish typed records, such as stored documents, keyed by id with a new ingest timestamp."""
    topic.publish(encode_events(with_ingest_timestamp(records_df, now)))


def quarantine_rejects(
    raw_df: DataFrame, clean: str, quarantine: str, keep: tuple[str, ...] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into a new clean table and a new quarantine table, and return both."""
    valid_df, rejected_df = ingest.split_rejects(raw_df, keep)
    return save_table(valid_df, clean), save_table(rejected_df, quarantine)
