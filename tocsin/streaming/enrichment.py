"""Stateless streaming jobs that decode and enrich each message."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tocsin.functions.casualties import report_casualties
from tocsin.operators.enrich import enrich
from tocsin.operators.lookups import filter_by_keys
from tocsin.operators.messages import (
    dead_letter_reason,
    decode_events,
    decode_events_with_id,
)
from tocsin.operators.skew import salted_join
from tocsin.schemas import (
    COUNT_FIELDS,
    DERIVED_FIELDS,
    LOG_POSITION_FIELDS,
    LOG_SCHEMA,
    MESSAGE_FIELDS,
)
from tocsin.scratch import cached, materialize
from tocsin.sources.topic import Topic
from tocsin.streaming.outputs import append_once, read_appended
from tocsin.streaming.runner import (
    Batch,
    StreamOptions,
    read_event_stream,
    run_batches,
    run_stream,
)

PREVIEW_INTERVAL = "10 seconds"


def enrich_stream(messages: DataFrame) -> DataFrame:
    """Return one row per log entry with its position, ten message fields and three derived fields."""
    return enrich(decode_events(messages)).select(
        *LOG_POSITION_FIELDS, *MESSAGE_FIELDS, *DERIVED_FIELDS
    )


def preview_stream(
    topic: Topic,
    options: StreamOptions,
    num_rows: int = 20,
    transcript: str | None = None,
) -> DataFrame | None:
    """Print the first ``num_rows`` rows of each enriched batch without truncating values.

    Spark's console sink collects the whole batch to the driver; this fetches only the displayed
    rows. If a ``transcript`` directory is given, all rows are also written there and returned.
    """
    enriched = enrich_stream(read_event_stream(topic, options)).drop(
        *LOG_POSITION_FIELDS
    )

    def show_batch(batch_df: DataFrame, batch: Batch) -> None:
        if transcript:
            append_once(batch_df, transcript, batch)
        print(f"Batch {batch.number}")
        batch_df.show(num_rows, truncate=False)

    run_batches(enriched, show_batch, options, PREVIEW_INTERVAL)
    return (
        read_appended(topic.spark, transcript, enriched.schema) if transcript else None
    )


def append_enriched(
    topic: Topic, output: str, options: StreamOptions, run_no: int = 1
) -> DataFrame:
    """Append every enriched message to the ``output`` table exactly once, and return the table.

    ``run_no`` is stored with each row to identify the job run that wrote it.
    """
    enriched = enrich_stream(read_event_stream(topic, options)).withColumn(
        "run_no", lit(run_no)
    )
    run_stream(enriched.writeStream.format("parquet").option("path", output), options)
    return topic.spark.read.schema(enriched.schema).parquet(output)


def route_dead_letters(
    topic: Topic, valid_path: str, dead_letter_path: str, options: StreamOptions
) -> tuple[DataFrame, DataFrame]:
    """Write decoded valid messages to ``valid_path`` and invalid ones to ``dead_letter_path``.

    Dead letters include the raw payload and a rejection reason. Returns both tables.
    """
    messages = decode_events(read_event_stream(topic, options))
    validated = messages.withColumn("reason", dead_letter_reason())

    def split_by_validity(df: DataFrame) -> dict[str, DataFrame]:
        is_valid = col("reason").isNull()
        return {
            valid_path: df.filter(is_valid).select(
                *LOG_POSITION_FIELDS, "broker_ts", *MESSAGE_FIELDS
            ),
            dead_letter_path: df.filter(~is_valid).select(*LOG_SCHEMA.names, "reason"),
        }

    def route_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            for path, split_df in split_by_validity(batch_df).items():
                append_once(split_df, path, batch)

    run_batches(validated, route_batch, options)
    valid_df, dead_letter_df = (
        read_appended(topic.spark, path, split_df.schema)
        for path, split_df in split_by_validity(validated).items()
    )
    return valid_df, dead_letter_df


def _select_lookup_columns(joined: DataFrame) -> DataFrame:
    return joined.select(
        "msg_seq",
        "eventid",
        col("stored_toll").isNotNull().alias("in_store"),
        "city",
        "gname",
        (col("toll") - col("stored_toll")).alias("casualty_change"),
    )


def look_up_in_store(
    topic: Topic, documents: DataFrame, output: str, options: StreamOptions
) -> DataFrame:
    """Append each message with its stored incident's city and group and the change in casualties.

    ``documents`` is a static snapshot. The lookup columns are sorted by ID once at startup, so a
    small batch reads only the data pages that contain its incidents.
    """
    casualties = report_casualties()
    details = documents.select(
        "eventid", "city", "gname", casualties.alias("stored_toll")
    )
    lookup_df = materialize(details.orderBy("eventid"), "stored-details")
    messages = decode_events_with_id(read_event_stream(topic, options), COUNT_FIELDS)
    messages = messages.select("msg_seq", "eventid", casualties.alias("toll"))

    def enrich_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            matching_incidents = filter_by_keys(lookup_df, batch_df, ["eventid"])
            joined = salted_join(batch_df, matching_incidents, ["eventid"], "left")
            append_once(_select_lookup_columns(joined), output, batch)

    run_batches(messages, enrich_batch, options)
    schema = _select_lookup_columns(messages.join(lookup_df, "eventid", "left")).schema
    return read_appended(topic.spark, output, schema)
