"""Named runs of the streaming jobs over an archived topic.

Most jobs read the archive in place. Where a run is about order, restarts or late subscription,
the archive is replayed into a new topic in instalments.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from tocsin.jobs.store import load_snapshot, setup_store
from tocsin.operators.messages import payload_text
from tocsin.plans.archives import (
    END_OF_FIRST_DAY,
    SUBSCRIBED_AT,
    archived_topic,
    split_into_batches,
)
from tocsin.schemas import DERIVED_FIELDS, LOG_POSITION_FIELDS, MESSAGE_FIELDS
from tocsin.scratch import create_scratch_folder
from tocsin.sources.store import open_incident_store
from tocsin.sources.tables import load_documents
from tocsin.sources.topic import FolderTopic, Topic
from tocsin.streaming import corrections, enrichment, resends, windows
from tocsin.streaming.runner import Batch, StreamOptions, build_backfill_options
from tocsin.streaming.upsert import upsert_incidents

Job = Callable[[Topic, str, StreamOptions], DataFrame]


class DrillCrash(RuntimeError):
    """The failure that the recovery drill causes on purpose."""


def _run_in_place(job: Job, spark: SparkSession, data_dir: str) -> DataFrame:
    home = create_scratch_folder(spark, "stream")
    return job(
        archived_topic(spark, data_dir),
        f"{home}/output",
        build_backfill_options(spark, home),
    )


def _run_with_restart(
    job: Job, spark: SparkSession, data_dir: str, order: Column
) -> DataFrame:
    """Run a job over the first half of the log by ``order``, and restart it for the second."""
    home = create_scratch_folder(spark, "stream")
    topic = FolderTopic(spark, f"{home}/topic")
    options = StreamOptions(f"{home}/checkpoint", until_caught_up=True, limit=1)
    for arrived in split_into_batches(
        archived_topic(spark, data_dir).read(), order, 0.5
    ):
        topic.append(arrived)
        output = job(topic, f"{home}/output", options)
    return output


def stream_enrich_to_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the enriched stream batch by batch, and return all of its rows."""
    home = create_scratch_folder(spark, "preview")
    return enrichment.preview_stream(
        archived_topic(spark, data_dir),
        build_backfill_options(spark, home),
        transcript=f"{home}/transcript",
    )


def stream_upsert_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an empty store, and read the store back."""
    home = create_scratch_folder(spark, "upsert")
    store = open_incident_store(spark, f"{home}/store")
    setup_store(store)
    topic = archived_topic(spark, data_dir)
    upsert_incidents(
        topic, store, f"{home}/rejects", build_backfill_options(spark, home)
    )
    return store.read().select(*MESSAGE_FIELDS, *DERIVED_FIELDS)


def resume_stream_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver every message exactly once over three runs, of which the last finds nothing new."""
    home = create_scratch_folder(spark, "resume")
    log = archived_topic(spark, data_dir).read()
    topic = FolderTopic(spark, f"{home}/topic")
    is_early = col("broker_ts") < END_OF_FIRST_DAY

    def run(run_no: int) -> DataFrame:
        return enrichment.append_enriched(
            topic, f"{home}/output", build_backfill_options(spark, home), run_no
        )

    topic.append(log.filter(is_early))
    run(1)
    topic.append(log.filter(~is_early))
    run(2)
    return run(3).select(
        *LOG_POSITION_FIELDS, "eventid", "casualties", "severity_level", "run_no"
    )


def resume_upserts_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """A recovery drill: crash the upserts between a write and its checkpoint, and restart them."""
    home = create_scratch_folder(spark, "recovery")
    store = open_incident_store(spark, f"{home}/store")
    topic = FolderTopic(spark, f"{home}/topic")
    load_snapshot(store, load_documents(spark, data_dir))
    first, second = split_into_batches(
        archived_topic(spark, data_dir).read(), col("msg_seq"), 0.2
    )
    options = build_backfill_options(spark, home)

    def crash(batch: Batch) -> None:
        raise DrillCrash(f"batch {batch.number} is written but not recorded")

    topic.append(first)
    try:
        upsert_incidents(
            topic, store, f"{home}/rejects", replace(options, after_batch=crash)
        )
    except StreamingQueryException as failure:
        if DrillCrash.__name__ not in str(failure):
            raise
    topic.append(second)
    upsert_incidents(topic, store, f"{home}/rejects", options)
    return store.read_versioned().select(
        *("eventid", "iyear", "country_txt", "city", "nkill", "nwound"),
        col("write_seq").cast("bigint").alias("last_msg_seq"),
    )


def stream_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe behind a backlog, and enrich all that arrives afterwards, across a restart."""
    home = create_scratch_folder(spark, "latest")
    log = archived_topic(spark, data_dir).read()
    topic = FolderTopic(spark, f"{home}/topic")
    options = replace(build_backfill_options(spark, home), starting="latest")
    is_backlog = col("broker_ts") < SUBSCRIBED_AT
    for arrived in (log.filter(is_backlog), log.filter(~is_backlog)):
        topic.append(arrived)
        output = enrichment.append_enriched(topic, f"{home}/output", options)
    return output.select("msg_seq", "eventid", "casualties", "severity_level")


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the unusable messages away from the good ones, and list them with their reason."""
    home = create_scratch_folder(spark, "routing")
    _, dead = enrichment.route_dead_letters(
        archived_topic(spark, data_dir),
        f"{home}/good",
        f"{home}/dead",
        build_backfill_options(spark, home),
    )
    return dead.select(*LOG_POSITION_FIELDS, "reason", payload_text().alias("payload"))


def stream_lookup_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message with its stored incident's city and group, and the change in casualties."""
    home = create_scratch_folder(spark, "lookup")
    topic = archived_topic(spark, data_dir)
    documents = load_documents(spark, data_dir)
    return enrichment.look_up_in_store(
        topic, documents, f"{home}/output", build_backfill_options(spark, home)
    )


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages that are no resend of one in the 15 minutes before."""
    kept = _run_with_restart(
        resends.drop_resends, spark, data_dir, unix_micros("broker_ts")
    )
    return kept.select("msg_seq", "broker_ts", payload_text().alias("payload"))


def stream_severity_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alert for every correction that moves an incident into a higher severity band."""
    return _run_with_restart(
        corrections.severity_escalations, spark, data_dir, col("msg_seq")
    )


def stream_live_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents and casualties per region, kept current as incidents are corrected."""
    return _run_in_place(corrections.live_region_totals, spark, data_dir)


def stream_severity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly messages and casualties per severity band, by the sender's time."""
    return _run_in_place(windows.severity_windows, spark, data_dir)


def stream_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten countries with the most incidents reported in an hour, for every quarter hour."""
    return _run_in_place(windows.country_leaderboard, spark, data_dir)


def stream_ingest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each partition's ingest runs, told apart by pauses, with their throughput."""
    return _run_in_place(windows.ingest_runs, spark, data_dir)


def stream_approx_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly percentiles of the delay from sender to broker, and the late messages."""
    return _run_in_place(windows.delivery_latency, spark, data_dir)
