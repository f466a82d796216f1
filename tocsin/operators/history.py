"""Incident version history and point-in-time snapshots, rebuilt from the topic log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tocsin.operators.messages import decode_events_with_id
from tocsin.operators.ranking import latest_by_key
from tocsin.operators.sequences import collapse_runs
from tocsin.schemas import MESSAGE_DATA_FIELDS
from tocsin.scratch import materialize


def revision_history(log: DataFrame) -> DataFrame:
    """Return one row per incident version with its validity interval (SCD Type 2).

    A message starts a new version if it is the incident's first or changes any data field.
    """
    boundary_cols = ("msg_seq", "broker_ts")
    decoded = decode_events_with_id(log).select(
        "eventid", *MESSAGE_DATA_FIELDS, *boundary_cols
    )
    messages = materialize(decoded, "messages")
    versions = collapse_runs(
        messages, "eventid", "msg_seq", MESSAGE_DATA_FIELDS, boundary_cols
    )
    return versions.select(
        "eventid",
        col("run_no").alias("version_no"),
        "state.*",
        col("opened.msg_seq").alias("from_seq"),
        col("closed.msg_seq").alias("to_seq"),
        col("opened.broker_ts").alias("valid_from"),
        col("closed.broker_ts").alias("valid_to"),
        col("rows").alias("messages"),
    )


def incidents_as_of(log: DataFrame, as_of: datetime) -> DataFrame:
    """Return each incident's latest state from messages with ``broker_ts`` before ``as_of``."""
    events = decode_events_with_id(log.filter(col("broker_ts") < as_of))
    return latest_by_key(events, ["eventid"], ["msg_seq"]).select(
        "eventid", *MESSAGE_DATA_FIELDS, "msg_seq"
    )
