"""Deduplication of messages resent by producer retries."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, pmod, struct, unix_micros, xxhash64
from pyspark.sql.types import BinaryType, LongType

from tocsin.functions.timestamps import to_microseconds
from tocsin.schemas import struct_of
from tocsin.scratch import cached
from tocsin.sources import files
from tocsin.sources.topic import Topic
from tocsin.streaming.outputs import append_once, read_appended
from tocsin.streaming.runner import Batch, StreamOptions, run_in_order

_SEEN_SCHEMA = struct_of(value=BinaryType(), seen_at=LongType())
_ENVELOPE_COLUMNS = ("broker_ts", "msg_seq", "topic_partition", "topic_offset", "key")


def _group_by_time_slot(
    entries: DataFrame, previous_state: DataFrame, gap_micros: int
) -> DataFrame:
    """Return the first entry and last-seen time per payload and time slot of width ``gap_micros``.

    Every later occurrence in a slot is a resend, so partial aggregation reduces duplicates to one
    row per slot before the shuffle. A first entry with a null envelope is from an earlier batch.
    """
    occurrences = entries.filter(col("value").isNotNull()).select(
        "value",
        unix_micros("broker_ts").alias("seen_at"),
        struct(*_ENVELOPE_COLUMNS).alias("envelope"),
    )
    slot_start = col("seen_at") - pmod("seen_at", lit(gap_micros))
    return (
        occurrences.unionByName(previous_state, allowMissingColumns=True)
        # Payloads share a common prefix, so a leading hash key speeds up sort comparisons.
        .groupBy(
            xxhash64("value").alias("hash"), "value", slot_start.alias("slot")
        ).agg(
            F.min(struct("seen_at", "envelope")).alias("first"),
            F.max("seen_at").alias("last"),
        )
    )


def _drop_resends(slots: DataFrame, gap_micros: int) -> DataFrame:
    """Return each slot's first entry, unless its payload was seen in the preceding ``gap_micros``."""
    payload_window = Window.partitionBy("hash", "value").orderBy("slot")
    elapsed_micros = col("first.seen_at") - lag("last").over(payload_window)
    return (
        slots.withColumn("is_resend", (elapsed_micros <= gap_micros).eqNullSafe(True))
        .filter(~col("is_resend") & col("first.envelope").isNotNull())
        .select("first.envelope.*", "value")
    )


def _get_unexpired_payloads(slots: DataFrame, gap_micros: int) -> DataFrame:
    """Return the payloads still needed to deduplicate later messages."""
    max_seen_at = slots.agg(F.max("last")).scalar()
    unexpired = slots.filter(col("last") >= max_seen_at - gap_micros)
    return unexpired.select("value", col("last").alias("seen_at"))


def drop_resends(
    topic: Topic,
    output: str,
    options: StreamOptions,
    within: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Append deduplicated log entries to ``output``, and return that table.

    An entry is a resend if the same payload was last seen at most ``within`` earlier, even as a
    resend itself. ``dropDuplicatesWithinWatermark`` cannot express this: it measures from the first
    occurrence and depends on batch boundaries. Instead, each batch saves its unexpired payloads in
    the checkpoint directory. The next batch reads that state, and the one after deletes it.
    """
    spark = topic.spark
    gap_micros = to_microseconds(within)
    state_manager = files.AtomicFolderManager()

    def state_path(batch_number: int) -> str:
        return f"{options.checkpoint}/recent/{batch_number}"

    def deduplicate_batch(batch_df: DataFrame, batch: Batch) -> None:
        previous_state = read_appended(
            spark, state_path(batch.number - 1), _SEEN_SCHEMA
        )
        with cached(_group_by_time_slot(batch_df, previous_state, gap_micros)) as slots:
            without_payload = batch_df.filter(col("value").isNull())
            append_once(
                without_payload.unionByName(_drop_resends(slots, gap_micros)),
                output,
                batch,
            )
            if not files.exists(spark, state_path(batch.number)):
                state_manager.write(
                    _get_unexpired_payloads(slots, gap_micros), state_path(batch.number)
                )
        state_manager.keep_only(
            spark, [state_path(batch.number - 1), state_path(batch.number)]
        )

    run_in_order(topic, deduplicate_batch, options)
    return read_appended(spark, output, topic.schema)
