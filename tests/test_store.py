"""Tests for KeyedTable and the jobs that set up and update the store."""

import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StringType

from tests.builders import documents, make_df, collect_sorted_tuples
from tests.comparison import get_physical_plan, count_scanned_rows
from tocsin.jobs import store as jobs
from tocsin.jobs.report import build_store_report
from tocsin.schemas import struct_of
from tocsin.session import setting
from tocsin.sources import keyed_table
from tocsin.sources.keyed_table import KeyedTable
from tocsin.sources.store import open_incident_store, scan_incidents


@pytest.fixture
def table(spark, tmp_path):
    schema = struct_of(key=StringType(), value=LongType())
    empty_table = KeyedTable(spark, str(tmp_path / "it's [all] 100%"), schema, ["key"])
    empty_table.reset()
    return empty_table


@pytest.fixture
def store(spark, tmp_path):
    incident_store = open_incident_store(spark, str(tmp_path / "store"))
    jobs.load_snapshot(
        incident_store, documents(spark, {"city": "A", "nkill": 20, "nwound": 1}, {})
    )
    return incident_store


def upsert(table, *rows, feed="feed"):
    updates_df = table.spark.createDataFrame(
        rows, "key string, value bigint, seq bigint"
    )
    table.upsert(updates_df, col("seq"), feed)


def test_upsert_replaces_entire_row_and_replay_is_idempotent(table):
    first_batch = [("a", 1, 1), ("b", 2, 2)]
    upsert(table, *first_batch)
    upsert(table, ("a", 5, 3), ("a", None, 4), ("c", 0, 5))
    upsert(table, *first_batch)
    assert collect_sorted_tuples(table.read()) == [("a", None), ("b", 2), ("c", 0)]


def test_last_write_wins_across_feeds(table):
    upsert(table, ("a", 1, 900), feed="one")
    upsert(table, ("a", 2, 5), feed="another")
    assert collect_sorted_tuples(table.read()) == [("a", 2)]


def test_compaction_preserves_rows_versions_and_reader_snapshots(table):
    upsert(table, ("a", 1, 1), ("b", 1, 2))
    snapshot_df = table.read()
    upsert(table, ("a", 2, 3))
    table.compact()
    assert "Exchange" not in get_physical_plan(table.read())
    upsert(table, ("a", 1, 1), ("b", 3, 4))
    assert collect_sorted_tuples(table.read()) == [("a", 2), ("b", 3)]
    assert collect_sorted_tuples(snapshot_df) == [("a", 1), ("b", 1)]
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "0000000001"
    ]


@pytest.mark.parametrize(
    "between_writes", [lambda table: None, KeyedTable.compact, KeyedTable.tidy]
)
def test_interleaved_writes_preserve_per_feed_ordering(
    table, monkeypatch, between_writes
):
    monkeypatch.setattr(keyed_table, "FOLD_AFTER", 2)
    batch = [("corrected", 1, 50), ("unrelated", 0, 51)]
    for feed, rows in [
        ("stream", batch),
        ("requests", [("corrected", 9, 10), ("merged", 10, 10)]),
        ("stream", batch),
        ("requests", [("merged", 3, 3), ("late", 3, 3)]),
    ]:
        upsert(table, *rows, feed=feed)
        between_writes(table)
    assert collect_sorted_tuples(table.read()) == [
        ("corrected", 9),
        ("late", 3),
        ("merged", 10),
        ("unrelated", 0),
    ]


def populate_table(table, n_rows):
    table.reset(
        table.spark.range(n_rows).selectExpr("string(id) AS key", "id AS value")
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("compacted", [False, True])
def test_read_shuffles_only_deltas(table, compacted):
    populate_table(table, 50_000)
    if compacted:
        table.compact()
    upsert(table, ("7", -1, 1), ("new", -2, 2))
    current_df = table.read()
    plan_tree = get_physical_plan(current_df).partition("\n\n")[0]
    base_branch, delta_branch = plan_tree.split("Exchange")
    assert (
        "Scan parquet spark_catalog" in base_branch
        and "spark_catalog" not in delta_branch
    )
    assert collect_sorted_tuples(current_df.filter("key IN ('7', '8', 'new')")) == [
        ("7", -1),
        ("8", 8),
        ("new", -2),
    ]
    assert current_df.count() == 50_001


def test_small_upserts_are_merged_without_rewriting_base(table, monkeypatch):
    monkeypatch.setattr(keyed_table, "FOLD_AFTER", 2)
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER", 1)
    populate_table(table, 50_000)
    base_files = set(table.read().inputFiles())
    for i in range(4):
        upsert(table, ("7", -i, -i), (f"new{i}", 0, 0), feed=None)
        table.tidy()
    changed_files = set(table.read().inputFiles()) ^ base_files
    assert {Path(file).parent.name for file in changed_files} == {
        "0000000001-0000000004"
    }
    assert len(table.superseded_folders()) == 6
    table.retire()
    assert table.superseded_folders() == []
    assert collect_sorted_tuples(table.read().filter("key = '7'")) == [("7", -3)]
    assert table.read().count() == 50_004


def test_retire_skips_folders_written_by_other_instances(spark, table):
    upsert(table, ("a", 1, 1))
    reopened = KeyedTable(spark, table.location, table.schema, table.keys)
    reopened.compact()
    reopened.retire()
    assert len(reopened.superseded_folders()) == 1


@pytest.mark.parametrize("compacted", [False, True])
def test_point_lookup_scan_is_bounded_as_table_grows(spark, table, compacted):
    keys_df = spark.createDataFrame([("17",), ("99999",)], "key string")
    for n_rows in (100_000, 300_000):
        table.reset()
        df = spark.range(n_rows).selectExpr("string(id) AS key", "id AS value")
        with setting(spark, "spark.sql.shuffle.partitions", 1):
            table.upsert(df, lit(0), "feed")
        if compacted:
            table.compact()
        with setting(spark, "spark.sql.adaptive.enabled", False):
            result_df = table.lookup(keys_df, before=1)
            assert count_scanned_rows(result_df) <= 2 * 20_000 + 2
        assert collect_sorted_tuples(result_df) == [("17", 17), ("99999", 99_999)]


def test_failed_write_leaves_table_unchanged(spark, table):
    upsert(table, ("a", 1, 1))
    failing_df = spark.range(8).selectExpr(
        "string(id) AS key", "7 div (id - 7) AS value"
    )
    for write in (table.reset, lambda df: table.upsert(df, lit(2))):
        with pytest.raises(PySparkException):
            write(failing_df)
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    table.reset()
    assert table.read().isEmpty()


def test_setup_creates_preserves_or_replaces_store(spark, store, tmp_path):
    assert not jobs.setup_store(store)
    assert store.read().count() == 2
    assert jobs.setup_store(store, replace=True)
    assert store.read().count() == 0
    assert jobs.setup_store(open_incident_store(spark, str(tmp_path / "new")))


def test_setup_rejects_schema_mismatch_and_unrelated_files(spark, table):
    with pytest.raises(jobs.StoreError, match="instead of"):
        jobs.setup_store(open_incident_store(spark, table.location))
    Path(table.location, "notes.txt").write_text("not ours")
    with pytest.raises(ValueError, match="something other"):
        jobs.setup_store(open_incident_store(spark, table.location), replace=True)


def test_merge_requests_is_idempotent(spark, store, tmp_path):
    requests_df = make_df(
        spark,
        "index_requests",
        [
            {"request_seq": 2, "eventid": "e000", "nkill": "3"},
            {"request_seq": 1, "eventid": "e000", "city": "B"},
            {"request_seq": 3, "eventid": " e000"},
            {"request_seq": 4, "eventid": ""},
        ],
    )
    expected = [(" e000", None, None), ("e000", None, 3), ("e001", None, None)]
    actions_df = jobs.merge_requests(store, requests_df, str(tmp_path / "rejects"))
    assert collect_sorted_tuples(actions_df, "eventid", "action", "request_seq") == [
        (" e000", "inserted", 3),
        ("e000", "replaced", 2),
        ("e001", "kept", None),
    ]
    assert (
        len(
            re.findall(
                r"(?m)^\(\d+\) Scan parquet spark_catalog",
                get_physical_plan(actions_df),
            )
        )
        == 1
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "rejects")), "request_seq"
    ) == [(4,)]
    assert collect_sorted_tuples(store.read(), "eventid", "city", "nkill") == expected
    replay_actions_df = jobs.merge_requests(
        store, requests_df, str(tmp_path / "rejects")
    )
    assert collect_sorted_tuples(replay_actions_df, "action") == [("kept",)] * 3
    assert collect_sorted_tuples(store.read(), "eventid", "city", "nkill") == expected


def test_compaction_fails_if_documents_would_change(store, monkeypatch):
    start_generation = KeyedTable._start_generation

    def start_corrupt_generation(table, df, *args):
        start_generation(
            table, df.filter("city = 'A'").withColumn("nkill", lit(0)), *args
        )

    monkeypatch.setattr(KeyedTable, "_start_generation", start_corrupt_generation)
    with pytest.raises(jobs.StoreError, match="changed 2 documents"):
        jobs.compact_store(store)
    assert collect_sorted_tuples(store.read(), "eventid", "nkill") == [
        ("e000", 20),
        ("e001", None),
    ]


def test_backfill_is_idempotent_except_for_processed_timestamp(spark, store, tmp_path):
    first_store, second_store = (
        open_incident_store(spark, str(tmp_path / name)) for name in ("once", "twice")
    )
    assert (
        jobs.backfill_severity(scan_incidents(spark, store.location), first_store) == 2
    )
    jobs.backfill_severity(first_store.read(), second_store)
    assert collect_sorted_tuples(first_store.read(), "city", "severity_level") == [
        (None, "Critical"),
        ("A", "High"),
    ]
    results = [
        collect_sorted_tuples(target.read().drop("processed_timestamp"))
        for target in (first_store, second_store)
    ]
    assert results[0] == results[1]
    with pytest.raises(jobs.StoreError, match="already"):
        jobs.backfill_severity(first_store.read(), store)


def test_empty_store_returns_empty_report_and_logs_notice(spark, store, caplog):
    jobs.setup_store(store, replace=True)
    assert build_store_report(spark, store.location).isEmpty()
    assert "is empty" in caplog.text
