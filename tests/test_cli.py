"""End-to-end tests for the command-line interface."""

import json

import pytest

from tests.builders import collect_sorted_tuples, write_data_folder
from tocsin import cli
from tocsin.sources.store import scan_incidents


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    monkeypatch.setattr(cli, "get_session", lambda name: spark)
    export_path = tmp_path / "exports" / "dump.csv"
    export_path.parent.mkdir()
    export_path.write_text("eventid,region_txt,nkill\n1,North,3\n2,South,60\n")
    return lambda command: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_ingest_to_report_workflow(spark, run, tmp_path, capsys):
    for command in (
        "setup --store @store",
        "ingest --exports @exports --file-name dump.csv --topic @topic --rejects @bad-rows",
        "preview --topic @topic --checkpoint @c1 --until-caught-up",
        "upsert --topic @topic --store @store --rejects @bad --checkpoint @c2 --until-caught-up",
        "compact --store @store",
        "terms --store @store --field severity_level --output @terms",
        "report --store @store",
    ):
        assert run(command) == 0
    assert "region_casualties" in capsys.readouterr().out
    buckets = spark.read.parquet(str(tmp_path / "terms"))
    assert collect_sorted_tuples(buckets, "bucket_key", "doc_count") == [
        ("Critical", 1),
        ("Medium", 1),
    ]


def test_run_all_and_streaming_commands(spark, run, tmp_path):
    export_args = "--exports @exports --file-name dump.csv"
    stream_args = "--topic @topic --until-caught-up"
    for command in (
        f"run-all {export_args} --home @home",
        f"watch {export_args} {stream_args} --ledger @ledger --checkpoint @c1 --clock 2024-04-01",
        f"route {stream_args} --table @good --rejects @dead --checkpoint @c2",
        f"lookup {stream_args} --store @home/store --table @details --checkpoint @c3",
        f"monitor {stream_args} --kind region-totals --table @live --checkpoint @c4 --output @totals",
    ):
        assert run(command) == 0
    totals = spark.read.parquet(str(tmp_path / "totals"))
    assert collect_sorted_tuples(totals) == [("North", 1, 3), ("South", 1, 60)]


def test_bulk_and_search_commands(spark, run, tmp_path):
    write_data_folder(
        tmp_path,
        csv_rows=[{"row_id": 1, "eventid": "a", "summary": "the port"}],
        index_requests=[{"request_seq": 1, "eventid": "b", "summary": "a fire"}],
        saved_searches=[{"search_id": 1, "query_text": "fire"}],
    )
    index_args = "--index @index --stop-words @stop_words.parquet"
    for command in (
        "load --rows @csv_rows.parquet --store @store --rejects @bad-rows",
        "merge --requests @index_requests.parquet --store @store --rejects @bad-requests",
        "backfill --store @store --target @copy",
        "republish --store @copy --topic @topic",
        f"index --store @copy {index_args}",
        f"search {index_args} --searches @saved_searches.parquet --output @hits",
        "find --store @copy --searches @saved_searches.parquet --stop-words @stop_words.parquet",
        "index-fields --store @copy --index @live --stop-words @stop_words.parquet",
        "update-index --requests @index_requests.parquet --index @live"
        " --stop-words @stop_words.parquet",
        "query --name ingest_audit --data @",
    ):
        assert run(command) == 0
    assert collect_sorted_tuples(
        scan_incidents(spark, str(tmp_path / "copy")), "eventid"
    ) == [("a",), ("b",)]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "hits")), "eventid"
    ) == [("b",)]


def test_passes_connector_options_to_topic_and_search_engine(run, monkeypatch):
    captured_args = []
    monkeypatch.setattr(
        cli, "mirror_incidents", lambda *args: captured_args.extend(args)
    )
    topic = "kafka://a:1/t?minPartitions=9"
    engine_args = "--nodes n --engine-index i"
    assert (
        run(
            f"mirror --topic {topic} {engine_args} --engine-option es.x=a=b --checkpoint @c"
        )
        == 0
    )
    assert [connector.options for connector in captured_args[:2]] == [
        {"minPartitions": "9"},
        {"es.x": "a=b"},
    ]


def test_missing_store_logs_error_and_exits_nonzero(run, caplog):
    assert run("report --store @nowhere") == 1
    assert "nowhere" in caplog.text


def test_search_engine_mapping_matches_schema(run, capsys):
    assert run("mapping") == 0
    fields = json.loads(capsys.readouterr().out)["mappings"]["properties"]
    assert len(fields) == 23
    assert fields["location"] == {"type": "geo_point"}
    assert fields["city"] == {
        "type": "text",
        "fields": {"keyword": {"type": "keyword"}},
    }
    assert set(fields["summary"]) == {"type", "analyzer"}
