"""Tests for topics. No broker is started, so Kafka is tested only at the connector boundary."""

from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.builders import START, collect_sorted_tuples
from tocsin.operators.messages import decode_events_with_id
from tocsin.operators.serving import conform_to_serving_schema
from tocsin.plans.archives import archived_topic
from tocsin.sources.store import open_incident_store
from tocsin.sources.topic import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
    open_topic,
)


def messages(spark, values):
    return spark.createDataFrame(
        [(b"key", value) for value in values], "key binary, value binary"
    )


def test_publish_assigns_increasing_sequence_numbers_and_is_idempotent_per_label(
    spark, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    topic.publish(messages(spark, [b"a", b"b"]), label="first")
    topic.publish(messages(spark, []))
    topic.publish(messages(spark, [b"a", b"b"]), label="first")
    topic.publish(messages(spark, [b"c"]))
    seq_numbers, values = zip(*collect_sorted_tuples(topic.read(), "msg_seq", "value"))
    assert values == (b"a", b"b", b"c")
    assert len(set(seq_numbers)) == 3


def test_failed_write_raises_and_publishes_nothing(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    failing_df = spark.range(8).selectExpr(
        "binary('k') AS key", "binary(string(7 / id)) AS value"
    )
    with pytest.raises(PySparkException):
        topic.publish(failing_df)
    assert topic.read().isEmpty()


def test_open_topic_parses_uris(spark):
    assert open_topic(spark, "kafka://a:1,b:2/events") == KafkaTopic(
        spark, "a:1,b:2", "events"
    )
    configured_topic = open_topic(
        spark, "kafka://a:1/events?keyed=true&kafka.batch.size=9"
    )
    assert configured_topic == KafkaTopic(
        spark, "a:1", "events", {"kafka.batch.size": "9"}, keyed=True
    )
    assert open_topic(spark, "hdfs:///topics/x") == FolderTopic(
        spark, "hdfs:///topics/x"
    )
    with pytest.raises(ValueError, match="expected kafka"):
        open_topic(spark, "kafka://a:1")


def test_converts_kafka_records_to_log_entries(spark):
    rows = [
        (None, b"v", partition, offset, START)
        for partition in (0, 1)
        for offset in (5, 6)
    ]
    rows.append((None, b"v", 2, 10**15, START - timedelta(milliseconds=1)))
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    log_df = from_kafka_records(spark.createDataFrame(rows, schema))
    assert log_df.schema.simpleString() == KafkaTopic.schema.simpleString()
    sorted_rows = collect_sorted_tuples(
        log_df, "msg_seq", "topic_partition", "topic_offset"
    )
    assert [position for _, *position in sorted_rows] == [
        [2, 10**15],
        [0, 5],
        [0, 6],
        [1, 5],
        [1, 6],
    ]


def test_upsert_from_unkeyed_kafka_log_matches_original_order(
    spark, data_dir, tmp_path
):
    def upsert_and_collect(log_df, store_name):
        store = open_incident_store(spark, str(tmp_path / store_name))
        store.reset()
        docs_df = conform_to_serving_schema(decode_events_with_id(log_df), ["msg_seq"])
        store.upsert(docs_df, col("msg_seq"), "topic")
        return collect_sorted_tuples(store.read())

    log_df = archived_topic(spark, data_dir).read()
    kafka_df = log_df.withColumnsRenamed(
        {
            "topic_partition": "partition",
            "topic_offset": "offset",
            "broker_ts": "timestamp",
        }
    )
    assert upsert_and_collect(
        from_kafka_records(kafka_df.drop("msg_seq")), "kafka"
    ) == upsert_and_collect(log_df, "true")


def test_ordered_subscription_rejects_rate_limit_on_unkeyed_kafka_topic(spark):
    with pytest.raises(ValueError, match="in order"):
        KafkaTopic(spark, "a:1", "events").subscribe_in_order("", "earliest", limit=5)


def test_messages_with_same_key_are_ordered_in_one_partition(spark):
    rows = [(b"a", bytes([n]), n) for n in reversed(range(20))] + [(b"", b"x", 20)]
    unsorted_df = spark.createDataFrame(rows, "key binary, value binary, n bigint")
    records_df = to_kafka_records(unsorted_df, ["n"])
    output_rows = records_df.selectExpr("*", "spark_partition_id() AS task").collect()
    keyed_rows = [row for row in output_rows if row.key is not None]
    assert [row.value[0] for row in keyed_rows] == list(range(20))
    assert len({row.task for row in keyed_rows}) == 1
