"""Tests for streaming jobs across micro-batch boundaries, crashes and restarts."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from tests.awkward_data import write_edge_case_dataset
from tests.builders import make_log_entry, make_df, message, collect_sorted_tuples
from tests.comparison import assert_same_rows, run_sql
from tests.streams import make_catch_up_options, crash_before_commit
from tocsin.jobs.store import merge_requests, setup_store
from tocsin.operators.messages import payload_text
from tocsin.plans.archives import archived_topic, split_into_batches
from tocsin.plans.catalog import discover_queries, load_reference_sql
from tocsin.sources import keyed_table
from tocsin.sources.store import open_incident_store
from tocsin.sources.tables import load_documents
from tocsin.sources.topic import (
    FolderTopic,
    KafkaTopic,
    OrderedStream,
    from_kafka_records,
)
from tocsin.streaming import corrections, enrichment, resends, windows
from tocsin.streaming.runner import StreamOptions
from tocsin.streaming.upsert import upsert_incidents


def upsert_job(topic, output, options):
    store = open_incident_store(topic.spark, output)
    setup_store(store)
    upsert_incidents(topic, store, f"{output}-rejects", options)
    return store.read()


def dead_letter_job(topic, output, options):
    valid_df, dead_letter_df = enrichment.route_dead_letters(
        topic, f"{output}-good", output, options
    )
    routed_df = valid_df.select("msg_seq").union(dead_letter_df.select("msg_seq"))
    assert collect_sorted_tuples(routed_df) == collect_sorted_tuples(
        topic.read(), "msg_seq"
    )
    return dead_letter_df


def lookup_job(topic, output, options):
    snapshot_df = load_documents(topic.spark, str(Path(output).parent))
    return enrichment.look_up_in_store(topic, snapshot_df, output, options)


# Query name -> (job, arrival order expression). Order-independent jobs get a pseudo-random order.
JOBS = {
    "stream_upsert_to_store": (upsert_job, "hash(msg_seq)"),
    "stream_dead_letters": (dead_letter_job, "hash(msg_seq)"),
    "stream_lookup_store": (lookup_job, "hash(msg_seq)"),
    "stream_live_region_totals": (corrections.live_region_totals, "hash(msg_seq)"),
    "stream_severity_windows": (windows.severity_windows, "hash(msg_seq)"),
    "stream_top_countries": (windows.country_leaderboard, "hash(msg_seq)"),
    "stream_ingest_runs": (windows.ingest_runs, "hash(msg_seq)"),
    "stream_severity_escalations": (corrections.severity_escalations, "msg_seq"),
    "stream_drop_resends": (resends.drop_resends, "unix_micros(broker_ts) + msg_seq"),
}


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"), seed=2)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def output(tmp_path, awkward_dir):
    """Return the job's output path, with a store snapshot copied into its parent directory."""
    shutil.copy(Path(awkward_dir, "incident_docs.parquet"), tmp_path)
    return str(tmp_path / "output")


def append_to_topic(topic, *entries):
    topic.append(make_df(topic.spark, "topic_messages", entries).coalesce(1))


@pytest.mark.parametrize("name", JOBS)
def test_output_matches_reference_after_batching_crash_and_compaction(
    spark, awkward_dir, topic, output, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER", 1)
    job, order_expr = JOBS[name]
    log_df = archived_topic(spark, awkward_dir).read()
    first_batch, second_batch, third_batch = split_into_batches(
        log_df, expr(order_expr), 0.3, 0.7
    )
    topic.append(first_batch)
    job(topic, output, make_catch_up_options(tmp_path))
    topic.append(second_batch)
    crash_before_commit(lambda options: job(topic, output, options), tmp_path)
    topic.append(third_batch)
    result_df = job(topic, output, make_catch_up_options(tmp_path))
    expected = run_sql(load_reference_sql(discover_queries()[name]), awkward_dir)
    if "payload" in expected.column_names:
        result_df = result_df.withColumn("payload", payload_text())
    assert_same_rows(result_df.select(expected.column_names).toArrow(), expected)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_batch_with_no_valid_messages(topic, output, tmp_path, name):
    job, _ = JOBS[name]
    append_to_topic(topic, make_log_entry(1, None))
    assert job(topic, output, make_catch_up_options(tmp_path)).count() <= 1


def test_messages_without_id_are_rejected_with_raw_payload(
    spark, topic, output, tmp_path
):
    append_to_topic(
        topic,
        message(1, eventid="a"),
        message(2, eventid=""),
        make_log_entry(3, b"\xff"),
    )
    assert collect_sorted_tuples(
        upsert_job(topic, output, make_catch_up_options(tmp_path)), "eventid"
    ) == [("a",)]
    rejects_df = spark.read.parquet(f"{output}-rejects", recursiveFileLookup=True)
    assert collect_sorted_tuples(rejects_df, "msg_seq", "value", "reason") == [
        (2, b'{"eventid": ""}', "missing_id"),
        (3, b"\xff", "not_object"),
    ]


def test_resend_deduplication_state_survives_unrelated_batches(topic, output, tmp_path):
    for batch in (
        [make_log_entry(1, b"x", minute=0), make_log_entry(2, b"x", minute=15)],
        [make_log_entry(3, None, minute=16), make_log_entry(4, None, minute=16)],
        [make_log_entry(5, b"x", minute=30), make_log_entry(6, b"x", minute=45.001)],
    ):
        append_to_topic(topic, *batch)
        deduplicated_df = resends.drop_resends(
            topic, output, make_catch_up_options(tmp_path)
        )
    assert collect_sorted_tuples(deduplicated_df, "msg_seq") == [(1,), (3,), (4,), (6,)]


def test_merge_between_crash_and_restart_is_preserved(spark, topic, output, tmp_path):
    append_to_topic(topic, message(1, eventid="a", nkill=1))
    crash_before_commit(lambda options: upsert_job(topic, output, options), tmp_path)
    correction_df = make_df(
        spark, "index_requests", [{"request_seq": 1, "eventid": "a", "nkill": "9"}]
    )
    merge_requests(
        open_incident_store(spark, output), correction_df, str(tmp_path / "unusable")
    )
    assert collect_sorted_tuples(
        upsert_job(topic, output, make_catch_up_options(tmp_path)), "eventid", "nkill"
    ) == [("a", 9)]


class FakeKafkaTopic(FolderTopic):
    """A folder-backed topic that assigns sequence numbers the same way as KafkaTopic."""

    schema = KafkaTopic.schema

    def subscribe(self, *args):
        renames = {
            "topic_partition": "partition",
            "topic_offset": "offset",
            "broker_ts": "timestamp",
        }
        return from_kafka_records(super().subscribe(*args).withColumnsRenamed(renames))

    def subscribe_in_order(self, *args):
        return OrderedStream(self.subscribe(*args))


@pytest.mark.parametrize(
    "name, column, expected",
    [
        ("stream_upsert_to_store", "nkill", [(60,)]),
        ("stream_live_region_totals", "casualties", [(60,)]),
        ("stream_severity_escalations", "new_level", [("Critical",)]),
        ("stream_drop_resends", "topic_offset", [(1,), (900,)]),
    ],
)
def test_kafka_messages_are_applied_in_timestamp_order(
    spark, output, tmp_path, name, column, expected
):
    topic = FakeKafkaTopic(spark, str(tmp_path / "topic"))
    common_fields = {"eventid": "a", "region_txt": "North", "nwound": 0}
    later_message = message(1, minute=2, nkill=60, **common_fields) | {
        "topic_partition": 1
    }
    append_to_topic(
        topic, message(900, minute=1, nkill=0, **common_fields), later_message
    )
    assert (
        collect_sorted_tuples(
            JOBS[name][0](topic, output, make_catch_up_options(tmp_path)), column
        )
        == expected
    )


def test_starting_latest_skips_backlog_only_on_first_start(topic, output, tmp_path):
    for seq in (1, 2, 3):
        append_to_topic(topic, message(seq))
        enriched_df = enrichment.append_enriched(
            topic, output, make_catch_up_options(tmp_path, starting="latest")
        )
    assert collect_sorted_tuples(enriched_df, "msg_seq") == [(2,), (3,)]


def test_rate_limit_splits_backlog_into_batches(topic, tmp_path, capsys):
    long_name = "Made-up Land " * 10
    append_to_topic(topic, message(1, country_txt=long_name))
    append_to_topic(topic, message(2))
    enrichment.preview_stream(topic, make_catch_up_options(tmp_path, limit=1))
    stdout = capsys.readouterr().out
    assert stdout.count("Batch") == 2
    assert long_name in stdout


def test_ordered_job_rejects_rate_limit_on_archive(
    spark, awkward_dir, output, tmp_path
):
    with pytest.raises(ValueError, match="in order"):
        resends.drop_resends(
            archived_topic(spark, awkward_dir),
            output,
            make_catch_up_options(tmp_path, limit=1),
        )


def test_ordered_job_reads_whole_segments_and_cleans_up_old_state(
    spark, topic, output, tmp_path
):
    for start_seq in range(0, 20, 4):
        duplicates = [
            make_log_entry(seq, b"x", minute=seq * 10)
            for seq in reversed(range(start_seq, start_seq + 4))
        ]
        topic.append(make_df(spark, "topic_messages", duplicates).repartition(3))
    batches = []
    options = make_catch_up_options(tmp_path, limit=1, after_batch=batches.append)
    assert collect_sorted_tuples(
        resends.drop_resends(topic, output, options), "msg_seq"
    ) == [(0,)]
    assert len(batches) == 5
    assert sorted(
        path.name for path in (tmp_path / "checkpoint" / "recent").iterdir()
    ) == ["3", "4"]


def test_leaderboard_deduplicates_ids_and_reads_only_nearby_days(
    spark, topic, output, tmp_path
):
    for seq in (1, 2):
        append_to_topic(
            topic, *[message(seq, 600, eventid="a", country_txt="Alba")] * 3
        )
        windows.country_leaderboard(topic, output, make_catch_up_options(tmp_path))
    state_dir = tmp_path / "checkpoint" / "sightings"
    assert spark.read.parquet(str(state_dir)).count() == 1
    for file in state_dir.rglob("*.parquet"):
        file.write_text("corrupted on purpose: reading this would fail")
    append_to_topic(topic, message(3, 3 * 24 * 60, eventid="a", country_txt="Alba"))
    assert (
        windows.country_leaderboard(
            topic, output, make_catch_up_options(tmp_path)
        ).count()
        == 8
    )


def test_graceful_shutdown_commits_current_batch(topic, output, tmp_path):
    options = StreamOptions(str(tmp_path / "checkpoint"), interval="100 milliseconds")
    options = replace(options, after_batch=lambda batch: options.stop.set())
    with ThreadPoolExecutor() as pool:
        future = pool.submit(upsert_job, topic, output, options)
        try:
            append_to_topic(topic, message(1, eventid="a"))
            assert collect_sorted_tuples(future.result(timeout=120), "eventid") == [
                ("a",)
            ]
        finally:
            options.stop.set()
    assert (tmp_path / "checkpoint" / "commits" / "0").exists()


def test_new_checkpoint_rebuilds_derived_table(topic, output, tmp_path):
    append_to_topic(topic, message(1, eventid="a", region_txt="North", nkill=2))
    for folder in ("one", "another"):
        totals_df = corrections.live_region_totals(
            topic, output, make_catch_up_options(tmp_path / folder)
        )
    assert collect_sorted_tuples(totals_df) == [("North", 1, 2)]


def test_other_job_cannot_overwrite_store(topic, output, tmp_path):
    append_to_topic(topic, message(1, eventid="a"))
    upsert_job(topic, output, make_catch_up_options(tmp_path / "one"))
    with pytest.raises(ValueError, match="another job"):
        windows.severity_windows(
            topic, output, make_catch_up_options(tmp_path / "another")
        )
    assert open_incident_store(topic.spark, output).read().count() == 1


def test_latency_percentiles_are_observed_values(topic, output, tmp_path):
    sent_at = "2024-03-01T00:00:00"
    for batch_delays in (range(1, 3000, 2), range(2, 3001, 2)):
        append_to_topic(
            topic,
            *[
                message(seconds, seconds / 60, timestamp=sent_at)
                for seconds in batch_delays
            ],
        )
        crash_before_commit(
            lambda options: windows.delivery_latency(topic, output, options), tmp_path
        )
        windows.delivery_latency(topic, output, make_catch_up_options(tmp_path))
    append_to_topic(
        topic,
        message(4000, 60, timestamp="0001-01-01T00:00:00.000001"),
        message(4001, 60, timestamp="2024-03-01"),
    )
    hourly_df = windows.delivery_latency(topic, output, make_catch_up_options(tmp_path))
    (_, n_messages, n_late, p50, p99), (_, *outlier_stats) = collect_sorted_tuples(
        hourly_df
    )
    assert (n_messages, n_late) == (3000, 2400)
    assert p50 in range(1484_000_000, 1517_000_000, 1_000_000)
    assert p99 in range(2954_000_000, 2987_000_000, 1_000_000)
    assert outlier_stats == [1, 1, 63844851599999999, 63844851599999999]
