"""Tests for the search engine sink. A fake connector records writes, so no server is needed."""

import json
import uuid

from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from tests.builders import make_df, message
from tests.streams import make_catch_up_options
from tocsin.sources.search_engine import SearchEngineIndex
from tocsin.sources.topic import FolderTopic
from tocsin.streaming.upsert import mirror_incidents


def test_sends_latest_document_per_id(spark, tmp_path):
    class Writer(DataSourceWriter):
        def __init__(self, id_field):
            self.id_field = id_field

        def write(self, rows):
            sent_rows = [[row[self.id_field], row.severity_level] for row in rows]
            (tmp_path / f"{uuid.uuid4()}.sent").write_text(json.dumps(sent_rows))
            return WriterCommitMessage()

    class Recorder(DataSource):
        def writer(self, schema, overwrite):
            assert not overwrite and self.options["es.resource"] == "incidents"
            assert self.options["es.batch.write.refresh"] == "false"
            assert self.options["es.batch.size.entries"] == "50"
            return Writer(self.options["es.mapping.id"])

    spark.dataSource.register(Recorder)
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    entries = [
        message(2, eventid="a", nkill=0, nwound=0),
        message(1, eventid="a"),
        message(3),
    ]
    topic.append(make_df(spark, "topic_messages", entries))
    connector_options = {"es.batch.size.entries": "50"}
    index = SearchEngineIndex(
        "nowhere", "incidents", connector_options, connector=Recorder.name()
    )
    mirror_incidents(topic, index, make_catch_up_options(tmp_path))
    sent_rows = [
        row for file in tmp_path.glob("*.sent") for row in json.loads(file.read_text())
    ]
    assert sent_rows == [["a", "Low"]]
