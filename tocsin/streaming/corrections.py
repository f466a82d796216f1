"""Stateful jobs that compare each message with its incident's previous state.

Per-incident state is stored in a keyed table alongside the checkpoint, versioned by batch. Each
batch reads the state as of the previous batch, so replays are deterministic. A batch reads only
the pages that contain its incidents, and the job deletes superseded state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from tocsin.functions.casualties import (
    casualties,
    report_casualties,
    severity_name,
    severity_rank,
)
from tocsin.operators.messages import decode_events_with_id
from tocsin.operators.ranking import latest_by_key
from tocsin.operators.sequences import with_previous
from tocsin.schemas import COUNT_FIELDS, WIDE_SEQ_TYPE, struct_of
from tocsin.scratch import cached
from tocsin.sources.topic import Topic
from tocsin.streaming.outputs import (
    append_once,
    open_derived_table,
    read_appended,
    upsert_batch,
)
from tocsin.streaming.runner import (
    Batch,
    StreamOptions,
    read_event_stream,
    run_batches,
    run_in_order,
)

REGION_TOTALS_SCHEMA = struct_of(
    region_txt=StringType(), incidents=LongType(), casualties=LongType()
)

_ALERT_SCHEMA = struct_of(
    eventid=StringType(),
    old_level=StringType(),
    new_level=StringType(),
    casualties=LongType(),
)
_CONTRIBUTION_SCHEMA = struct_of(region_txt=StringType(), casualties=LongType())
_CONTRIBUTION_STATE_SCHEMA = struct_of(
    eventid=StringType(),
    msg_seq=WIDE_SEQ_TYPE,
    share=_CONTRIBUTION_SCHEMA,
    old_share=_CONTRIBUTION_SCHEMA,
)
_BAND_STATE_SCHEMA = struct_of(
    eventid=StringType(), msg_seq=WIDE_SEQ_TYPE, band=IntegerType()
)


def _get_updated_contributions(
    messages: DataFrame, prior_state: DataFrame
) -> DataFrame:
    """Return the new and previous region contributions of incidents with a newer message."""
    previous = prior_state.select(
        "eventid", col("msg_seq").alias("old_seq"), col("share").alias("old_share")
    )
    return (
        latest_by_key(messages, ["eventid"], ["msg_seq"])
        .join(previous, "eventid", "left")
        .filter(col("old_seq").isNull() | (col("msg_seq") > col("old_seq")))
    )


def _sum_by_region(df: DataFrame) -> DataFrame:
    return (
        df.dropna(subset="region_txt")
        .groupBy("region_txt")
        .agg(
            F.sum("incidents").alias("incidents"),
            F.sum("casualties").alias("casualties"),
        )
    )


def _compute_region_deltas(updates: DataFrame) -> DataFrame:
    """Compute each region's net change: new contributions minus previous ones."""
    signed_contributions = [
        struct(
            col(col_name)["region_txt"].alias("region_txt"),
            lit(sign).alias("incidents"),
            (sign * col(col_name)["casualties"]).alias("casualties"),
        )
        for col_name, sign in (("share", 1), ("old_share", -1))
    ]
    return _sum_by_region(updates.select(inline(array(*signed_contributions))))


def live_region_totals(topic: Topic, output: str, options: StreamOptions) -> DataFrame:
    """Maintain incident and casualty totals per region, and return the regions with incidents.

    Each incident is counted once, using its message with the highest ``msg_seq``, regardless of
    batch order. A correction retracts the previous contribution, even if the region has changed.
    """
    spark = topic.spark
    checkpoint = options.checkpoint
    state_table = open_derived_table(
        spark,
        f"{checkpoint}/shares",
        _CONTRIBUTION_STATE_SCHEMA,
        ["eventid"],
        checkpoint,
    )
    totals_table = open_derived_table(
        spark, output, REGION_TOTALS_SCHEMA, ["region_txt"], checkpoint
    )
    contribution = struct("region_txt", report_casualties().alias("casualties"))
    messages = decode_events_with_id(
        read_event_stream(topic, options), ("region_txt", *COUNT_FIELDS)
    )

    def update_totals(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            prior_state = state_table.lookup(batch_df, before=batch.number)
            updates = upsert_batch(
                state_table, _get_updated_contributions(batch_df, prior_state), batch
            )
        with cached(_compute_region_deltas(updates)) as deltas:
            prior_totals = totals_table.lookup(deltas, before=batch.number)
            upsert_batch(
                totals_table, _sum_by_region(deltas.unionByName(prior_totals)), batch
            )
        state_table.retire()

    run_batches(
        messages.select("eventid", "msg_seq", contribution.alias("share")),
        update_totals,
        options,
    )
    return totals_table.read().filter(col("incidents") > 0)


def _assign_severity_bands(entries: DataFrame) -> DataFrame:
    """Return the messages that have an id and known casualty counts, with a severity ``band``."""
    return (
        decode_events_with_id(entries, COUNT_FIELDS)
        .select("eventid", "msg_seq", casualties().alias("casualties"))
        .dropna(subset="casualties")
        .withColumns({"band": severity_rank(col("casualties")), "is_new": lit(True)})
    )


def _detect_escalations(messages: DataFrame) -> DataFrame:
    """Return new messages with a higher severity band than their incident's previous message."""
    lagged = with_previous(messages, "eventid", "msg_seq", "band")
    return lagged.filter(col("is_new") & (col("band") > col("previous"))).select(
        "msg_seq",
        "eventid",
        severity_name(col("previous")).alias("old_level"),
        severity_name(col("band")).alias("new_level"),
        "casualties",
    )


def severity_escalations(
    topic: Topic, output: str, options: StreamOptions
) -> DataFrame:
    """Append an alert whenever an incident's severity band increases, and return all alerts.

    Messages with an unknown casualty count are skipped, as their band cannot be determined.
    """
    spark = topic.spark
    checkpoint = options.checkpoint
    state_table = open_derived_table(
        spark, f"{checkpoint}/bands", _BAND_STATE_SCHEMA, ["eventid"], checkpoint
    )
    alert_schema = StructType([topic.schema["msg_seq"], *_ALERT_SCHEMA])

    def emit_alerts(entries: DataFrame, batch: Batch) -> None:
        with cached(_assign_severity_bands(entries)) as messages:
            prior_state = state_table.lookup(messages, before=batch.number).withColumn(
                "is_new", lit(False)
            )
            with cached(
                messages.unionByName(prior_state, allowMissingColumns=True)
            ) as history:
                append_once(
                    _detect_escalations(history).to(alert_schema), output, batch
                )
                upsert_batch(
                    state_table, latest_by_key(history, ["eventid"], ["msg_seq"]), batch
                )
        state_table.retire()

    run_in_order(topic, emit_alerts, options)
    return read_appended(spark, output, alert_schema)
