"""Test batch and streaming reads of CSV exports from a folder on disk."""

import csv
import io
import os
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest

from tests.builders import START, make_df, collect_sorted_tuples
from tests.streams import make_catch_up_options, crash_before_commit
from tocsin.jobs.end_to_end import run_end_to_end
from tocsin.jobs.ingest import ingest_exports
from tocsin.operators.messages import decode_events
from tocsin.session import CSV_BLOCK_BYTES, setting
from tocsin.sources import csv_records, listing
from tocsin.sources.exports import ExportFolder, read_incident_csv, unpack_archive
from tocsin.sources.topic import FolderTopic
from tocsin.streaming.exports import watch_exports
from tocsin.streaming.runner import StreamOptions


def put(root: Path, folder: str, content: str, name: str = "incidents.csv") -> Path:
    path = root / folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())
    return path


@pytest.fixture
def root(tmp_path):
    return tmp_path / "down loads [new] 100%"


@pytest.mark.parametrize("block_bytes", [1, 30, 1 << 20])
def test_each_file_is_parsed_with_its_own_header(spark, root, block_bytes):
    extra_columns = ",".join(f"extra{i}" for i in range(150))
    cases = {
        "plain": ("eventid,city\n1,A\n", [("1", "A")]),
        "swapped": ('"city",note,eventid\r\nB,x,2', [("2", "B")]),
        "lacking": ("eventid,City\n3,C\n", [("3", None)]),
        "ragged": (
            "eventid,city\n4\r\n5,E,surplus\n,\n",
            [("4", None), ("5", "E"), (None, None)],
        ),
        "blank": ("\r\n\neventid,city\r\n\r\n6,\r\n\n", [("6", None)]),
        "quoted": ('eventid,city\r\n"7\\","a,""b""\r\nc"\r\n', [("7\\", 'a,"b"\r\nc')]),
        "stray": ('eventid,city\n5" nail,x\n12,"y"\n', [('5" nail', "x"), ("12", "y")]),
        "untrimmed": ("eventid,city\n# 8 , \n", [("# 8 ", " ")]),
        "repeated": ("eventid,city\neventid,city\n", [("eventid", "city")]),
        "marked": ("\ufeffeventid,city\n9,霧\n", [("9", "霧")]),
        "wide": (
            f"eventid,{extra_columns},city\n10,{extra_columns},W\n",
            [("10", "W")],
        ),
        "leading-cr": (
            "eventid\na\n\rb\nc\rd\r",
            [("a", None), ("\rb", None), ("c\rd\r", None)],
        ),
        "quoted-cr": (
            'eventid,city\na,"x\r"\n"y\r",\r\n',
            [("a", "x\r"), ("y\r", None)],
        ),
        "unclosed": ('eventid,city\na,b\nc,"d\ne,f\n', [("a", "b"), ("c", "d\ne,f\n")]),
        "after-quote": ('eventid,city\n"a"b"c,""\n', [('ab"c', None)]),
        "_under/.dot": ("eventid\n13\n", [("13", None)]),
        "header-only": ("eventid,city\n", []),
        "empty": ("", []),
    }
    for folder, (content, _) in cases.items():
        put(root, folder, content)
    put(root, "plain", "eventid\nignored\n", name="old_incidents.csv")
    with setting(spark, CSV_BLOCK_BYTES, block_bytes):
        records = read_incident_csv(spark, str(root)).orderBy("file_path", "position")
    assert [(row.file_path, row.eventid, row.city) for row in records.collect()] == [
        (f"{folder}/incidents.csv", *record)
        for folder in sorted(cases, key=lambda folder: f"{folder}/")
        for record in cases[folder][1]
    ]


def test_large_file_is_parsed_when_split_inside_quoted_fields(spark, root):
    rng = random.Random(4)
    tokens = ["a", "é", ",", '"', "\n", "\n", "\r\n", " "]

    def make_random_field():
        return (
            "".join(rng.choices(tokens, k=rng.choice([0, 1, 3, 8, 8, 8, 400]))) or None
        )

    rows = [(str(i), make_random_field(), make_random_field()) for i in range(200)]
    rows.append(("long", "x" * 200_000, None))
    content = io.StringIO()
    csv.writer(content).writerows([("eventid", "city", "summary"), *rows])
    put(root, "large", "\n" * 600 + content.getvalue())
    with setting(spark, CSV_BLOCK_BYTES, 256):
        records = read_incident_csv(spark, str(root))
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            records, "position", "eventid", "city", "summary"
        )
    ] == rows


def test_unpack_archive_prevents_path_traversal(spark, tmp_path):
    row = {
        "file_path": "../incidents.csv",
        "modified_at": START,
        "content": "eventid\n1\n",
    }
    folder = ExportFolder(spark, str(tmp_path / "inner"), escaped=True)
    unpack_archive(make_df(spark, "csv_files", [row]), folder)
    assert os.listdir(tmp_path) == ["inner"]
    assert collect_sorted_tuples(folder.read(), "file_path", "eventid") == [
        ("../incidents.csv", "1")
    ]


def test_ingest_counts_and_writes_rejected_rows(spark, root, tmp_path):
    put(root, "a", "eventid,iyear\n1,1999\n1,1999\n2,soon\n,\n")
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    rejects_path = str(tmp_path / "rejects")
    assert ingest_exports(ExportFolder(spark, str(root)), topic, rejects_path) == (3, 1)
    assert collect_sorted_tuples(decode_events(topic.read()), "eventid", "iyear") == [
        ("", 0),
        *[("1", 1999)] * 2,
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(rejects_path), "file_path", "eventid", "bad_value"
    ) == [("a/incidents.csv", "2", "soon")]


@pytest.mark.parametrize("block_bytes", [700, 1 << 20])
def test_ingest_rejects_malformed_csv_and_publishes_valid_records(
    spark, root, tmp_path, monkeypatch, block_bytes
):
    monkeypatch.setattr(csv_records, "MOST_RECORD_BYTES", 300_000)
    put(root, "good", "eventid\n1\n")
    # Deliberately malformed: an unclosed quote, and one that closes past the record size limit.
    put(root, "header", 'eventid,"iyear\n' + f"{'9' * 999}\n" * 200)
    put(root, "record", 'eventid\n2\n"' + f"{'9' * 999}\n" * 400 + '"\n3\n')
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    rejects_path = str(tmp_path / "rejects")
    with setting(spark, CSV_BLOCK_BYTES, block_bytes):
        assert ingest_exports(ExportFolder(spark, str(root)), topic, rejects_path) == (
            3,
            2,
        )
    assert collect_sorted_tuples(decode_events(topic.read()), "eventid") == [
        ("1",),
        ("2",),
        ("3",),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(rejects_path), "file_path", "position", "bad_field"
    ) == [
        ("header/incidents.csv", 0, "header"),
        ("record/incidents.csv", 10, "record"),
    ]


def test_large_directory_tree_is_listed_in_parallel(spark, root, monkeypatch):
    monkeypatch.setattr(listing, "_FURTHER_FOLDERS", 2)
    folders = [f"{n % 5}/_{n % 3}/{n}" for n in range(60)]
    for folder in folders:
        put(root, folder, "x")
    result = ExportFolder(spark, str(root)).listing()
    assert collect_sorted_tuples(result) == sorted(
        (f"{folder}/incidents.csv", 1) for folder in folders
    )


def test_end_to_end_keeps_last_record_and_is_idempotent(spark, root, tmp_path):
    put(root, "b", "eventid,nkill\n1,3\n1,4\n2,5\n")
    put(root, "a", "eventid,nkill\n" + "1,9\n" * 50 + "3,6\n")
    for _ in range(2):
        store = run_end_to_end(ExportFolder(spark, str(root)), str(tmp_path / "home"))
        assert collect_sorted_tuples(store.read(), "eventid", "nkill") == [
            ("1", 4),
            ("2", 5),
            ("3", 6),
        ]


def test_watch_exports_publishes_each_file_exactly_once(spark, root, tmp_path):
    exports = ExportFolder(spark, str(root))
    topic = FolderTopic(spark, str(tmp_path / "topic"))

    def run_watcher(options):
        return watch_exports(exports, topic, str(tmp_path / "ledger"), options)

    put(root, "new", "eventid,iday\n1,1\n2,x\n")
    crash_before_commit(run_watcher, tmp_path)
    os.utime(put(root, "old/_hidden", "eventid\n3\n"), (1e9, 1e9))
    ledger = run_watcher(make_catch_up_options(tmp_path))
    assert collect_sorted_tuples(ledger) == [
        ("new/incidents.csv", 1, 1),
        ("old/_hidden/incidents.csv", 1, 0),
    ]
    assert collect_sorted_tuples(decode_events(topic.read()), "eventid") == [
        ("1",),
        ("3",),
    ]


def test_watch_exports_detects_files_added_while_running(spark, root, tmp_path):
    exports = ExportFolder(spark, str(root))
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    options = StreamOptions(str(tmp_path / "checkpoint"), interval="1 second")

    def after_batch(batch):
        if batch.number:
            options.stop.set()
        else:
            put(root, "later", "eventid\n2\n", "unfinished").rename(
                root / "later" / "incidents.csv"
            )

    put(root, "first", "eventid\n1\n")
    with ThreadPoolExecutor() as pool:
        watch_options = replace(options, after_batch=after_batch)
        future = pool.submit(
            watch_exports, exports, topic, str(tmp_path / "ledger"), watch_options
        )
        try:
            assert collect_sorted_tuples(future.result(timeout=180), "sent") == [
                (1,),
                (1,),
            ]
        finally:
            options.stop.set()
