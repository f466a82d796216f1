"""Named queries that create, load and rewrite the incident store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit, map_from_arrays

from tocsin.functions.casualties import report_casualties
from tocsin.jobs import store as jobs
from tocsin.operators import history, serving
from tocsin.plans.archives import END_OF_FIRST_DAY, archived_topic, split_into_batches
from tocsin.schemas import COUNT_FIELDS, DATE_FIELDS, FLAG_FIELDS, LABEL_FIELDS
from tocsin.scratch import create_scratch_folder
from tocsin.sources.store import open_incident_store
from tocsin.sources.tables import load_documents, load_table, save_table
from tocsin.sources.topic import FolderTopic
from tocsin.streaming.runner import build_backfill_options
from tocsin.streaming.upsert import upsert_incidents

_LEADING_FIELDS = ("eventid", *DATE_FIELDS, *LABEL_FIELDS, *COUNT_FIELDS)
_TRAILING_FIELDS = ("location.lat", "location.lon", "summary", *FLAG_FIELDS)


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "index_requests")


def setup_incident_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run setup on a populated store, without and then with ``replace``, and list its fields."""
    store = open_incident_store(spark, create_scratch_folder(spark, "store"))
    jobs.load_snapshot(store, load_documents(spark, data_dir))
    jobs.setup_store(store)
    rows_before = store.read().count()
    jobs.setup_store(store, replace=True)
    schema = store.stored_schema()
    data_types = [field.dataType.simpleString() for field in schema]
    return (
        store.read()
        .agg(count("*").alias("rows_after"))
        .select(
            explode(map_from_arrays(lit(schema.names), lit(data_types))).alias(
                "field", "data_type"
            ),
            lit(rows_before).cast("bigint").alias("rows_before"),
            "rows_after",
        )
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each index request's ingest timestamp and report its source format."""
    raw_df = _load_requests(spark, data_dir).select(
        "request_seq", col("timestamp").alias("raw_text")
    )
    return serving.parse_timestamps(serving.deduplicate_requests(raw_df), "raw_text")


def conform_to_serving_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the index requests to the store's schema."""
    requests_df = serving.deduplicate_requests(_load_requests(spark, data_dir))
    return serving.conform_to_serving_schema(requests_df, keep=["request_seq"]).select(
        "request_seq", *_LEADING_FIELDS, "casualties", "timestamp", *_TRAILING_FIELDS
    )


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the index request log into a table with the latest request per incident."""
    compacted_df = serving.compact_requests(_load_requests(spark, data_dir))
    return save_table(
        compacted_df, f"{create_scratch_folder(spark, 'compacted')}/requests"
    )


def backfill_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the store with casualties, severity and processing time."""
    store = open_incident_store(spark, create_scratch_folder(spark, "store"))
    jobs.backfill_severity(load_documents(spark, data_dir), store)
    return store.read().select(
        "eventid",
        *COUNT_FIELDS,
        "casualties",
        report_casualties().alias("report_casualties"),
        "severity_level",
        "processed_timestamp",
    )


def load_full_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the raw rows into a new store, including fields absent from the message schema."""
    scratch_dir = create_scratch_folder(spark, "load")
    store = open_incident_store(spark, f"{scratch_dir}/store")
    raw_df = load_table(spark, data_dir, "csv_rows")
    jobs.load_full_records(store, raw_df, f"{scratch_dir}/rejects", order="row_id")
    return store.read().select(*_LEADING_FIELDS, *_TRAILING_FIELDS)


def merge_requests_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the index requests into a copy of the store and report the action per incident."""
    scratch_dir = create_scratch_folder(spark, "merge")
    store = open_incident_store(spark, f"{scratch_dir}/store")
    jobs.load_snapshot(store, load_documents(spark, data_dir))
    merged_df = jobs.merge_requests(
        store, _load_requests(spark, data_dir), f"{scratch_dir}/rejects"
    )
    return merged_df.select(
        "eventid",
        "iyear",
        "country_txt",
        "city",
        *COUNT_FIELDS,
        "summary",
        "action",
        "request_seq",
    )


def compact_incident_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a copy of the store, compact it, and flag the unchanged rows."""
    scratch_dir = create_scratch_folder(spark, "compaction")
    store = open_incident_store(spark, f"{scratch_dir}/store")
    topic = FolderTopic(spark, f"{scratch_dir}/topic")
    jobs.load_snapshot(store, load_documents(spark, data_dir))
    log_df = archived_topic(spark, data_dir).read()
    for batch_df in split_into_batches(log_df, col("msg_seq"), 1 / 3, 2 / 3):
        topic.append(batch_df)
        upsert_incidents(
            topic,
            store,
            f"{scratch_dir}/rejects",
            build_backfill_options(spark, scratch_dir),
        )
    pre_compaction_df = store.read()
    jobs.compact_store(store)
    last_msg_seq = col("write_seq").cast("bigint").alias("last_msg_seq")
    compared_df = jobs.with_unchanged_flag(store.read_versioned(), pre_compaction_df)
    return compared_df.select(
        *_LEADING_FIELDS, *_TRAILING_FIELDS, last_msg_seq, "unchanged"
    )


def store_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes that the index requests would make to stored incidents."""
    return serving.change_feed(
        load_documents(spark, data_dir), _load_requests(spark, data_dir)
    )


def incident_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each incident on the topic, with its validity interval."""
    return history.revision_history(archived_topic(spark, data_dir).read())


def incidents_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents as of the end of 1 March 2024, to reproduce a historical report."""
    return history.incidents_as_of(
        archived_topic(spark, data_dir).read(), END_OF_FIRST_DAY
    )
