"""Production job that upserts the latest document for each incident."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tocsin.functions.coercion import is_present
from tocsin.jobs.store import verify_store
from tocsin.operators.enrich import enrich
from tocsin.operators.messages import (
    dead_letter_reason,
    decode_events,
    decode_events_with_id,
)
from tocsin.operators.ranking import latest_by_key
from tocsin.operators.serving import conform_to_serving_schema
from tocsin.schemas import LOG_SCHEMA, MESSAGE_DATA_FIELDS
from tocsin.scratch import cached
from tocsin.sources.keyed_table import KeyedTable
from tocsin.sources.search_engine import SearchEngineIndex
from tocsin.sources.topic import Topic
from tocsin.streaming.outputs import append_once
from tocsin.streaming.runner import (
    Batch,
    StreamOptions,
    read_event_stream,
    run_batches,
    run_in_order,
)

UPSERT_INTERVAL = "30 seconds"


def upsert_incidents(
    topic: Topic, store: KeyedTable, dead_letter_path: str, options: StreamOptions
) -> None:
    """Upsert the topic's messages into the store, replacing each incident's whole document.

    The highest ``msg_seq`` per ID is kept, so replayed or out-of-order batches don't affect the
    result. Messages without an ID are written to ``dead_letter_path`` with their raw payload.
    """
    verify_store(store)
    has_id = is_present(col("eventid"))
    # After decoding, only rejected messages still need the raw payload.
    messages = decode_events(read_event_stream(topic, options)).withColumn(
        "value", when(~has_id, col("value"))
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            documents = enrich(
                conform_to_serving_schema(batch_df.filter(has_id), ["msg_seq"])
            )
            store.upsert(documents, col("msg_seq"), feed=batch.stream_id)
            rejected = batch_df.filter(~has_id).withColumn(
                "reason", dead_letter_reason()
            )
            append_once(
                rejected.select(*LOG_SCHEMA.names, "reason"), dead_letter_path, batch
            )
        store.tidy()

    run_batches(messages, write_batch, options, UPSERT_INTERVAL)


def mirror_incidents(
    topic: Topic, index: SearchEngineIndex, options: StreamOptions
) -> None:
    """Stream the topic into a search index, writing the same documents that the store receives."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        messages = decode_events_with_id(batch_df, (*MESSAGE_DATA_FIELDS, "timestamp"))
        latest_messages = latest_by_key(messages, ["eventid"], ["msg_seq"])
        index.put(enrich(conform_to_serving_schema(latest_messages)))

    run_in_order(topic, write_batch, options, UPSERT_INTERVAL)
