"""End-to-end pipeline that loads a folder of exports into the store."""

from datetime import datetime

from tocsin.jobs.ingest import ingest_exports
from tocsin.jobs.store import setup_store
from tocsin.sources.exports import ExportFolder
from tocsin.sources.keyed_table import KeyedTable
from tocsin.sources.store import open_incident_store
from tocsin.sources.topic import FolderTopic
from tocsin.streaming.runner import build_backfill_options
from tocsin.streaming.upsert import upsert_incidents


def run_end_to_end(
    exports: ExportFolder, base_dir: str, now: datetime | None = None
) -> KeyedTable:
    """Set up a store, publish the exports, stream the messages into the store and return it.

    The topic, store, reject tables and checkpoint are all under ``base_dir``. Rerunning the job
    there resumes from the checkpoint, and the same exports produce the same incidents.
    """
    store = open_incident_store(exports.spark, f"{base_dir}/store")
    topic = FolderTopic(exports.spark, f"{base_dir}/topic")
    setup_store(store)
    ingest_exports(exports, topic, f"{base_dir}/rejected_records", now)
    upsert_incidents(
        topic,
        store,
        f"{base_dir}/rejected_messages",
        build_backfill_options(exports.spark, base_dir),
    )
    return store
