"""Jobs that set up, load and rewrite the incident store."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from tocsin.functions.coercion import is_missing, is_present
from tocsin.operators.enrich import enrich
from tocsin.operators.ingest import clean_full_records, rejected_rows
from tocsin.operators.serving import conform_to_serving_schema
from tocsin.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)


class StoreError(RuntimeError):
    """Raised when a store is not in the state a job expects."""


def verify_store(store: KeyedTable) -> None:
    """Check that the store exists and that its files match the declared schema."""
    if not store.exists():
        raise StoreError(f"there is no store at {store.location}")
    actual = store.stored_schema().simpleString()
    expected = store.schema.simpleString()
    if actual != expected:
        raise StoreError(
            f"the store at {store.location} holds {actual} instead of {expected}"
        )


def setup_store(store: KeyedTable, replace: bool = False) -> bool:
    """Create an empty store, verify it and return whether it was created.

    An existing store is left unchanged unless ``replace`` is set, which drops its documents.
    """
    should_create = replace or not store.exists()
    if should_create:
        store.reset()
    verify_store(store)
    log.info(
        "store at %s %s and verified",
        store.location,
        "created" if should_create else "kept",
    )
    return should_create


def load_snapshot(store: KeyedTable, documents_df: DataFrame) -> None:
    """Load documents with unique ids, such as another store's snapshot, into a new store."""
    if store.exists():
        raise StoreError(f"there is a store at {store.location} already")
    store.reset(conform_to_serving_schema(documents_df))


def load_full_records(
    store: KeyedTable, raw_df: DataFrame, rejects_path: str, order: str
) -> None:
    """Bulk-load raw rows with all their fields, keeping the row with the highest ``order`` per id.

    Rows with a missing id or an unparseable date part are appended to ``rejects_path``.
    """
    setup_store(store)
    rejected_rows(raw_df, need_id=True).write.mode("append").parquet(rejects_path)
    documents_df = conform_to_serving_schema(
        clean_full_records(raw_df, [order]), [order]
    )
    store.upsert(enrich(documents_df), col(order))


def merge_requests(
    store: KeyedTable, requests_df: DataFrame, rejects_path: str
) -> DataFrame:
    """Upsert full-document write requests, keeping the one with the highest ``request_seq`` per id.

    Requests without an id are appended to ``rejects_path``. Returns the merged store, with each
    document's ``action`` and the ``request_seq`` that caused it. The action is ``inserted``,
    ``replaced``, or ``kept`` if there was no request or an equal or higher ``request_seq`` had
    already been merged.
    """
    verify_store(store)
    requests_df.filter(is_missing(col("eventid"))).write.mode("append").parquet(
        rejects_path
    )
    valid_df = requests_df.filter(is_present(col("eventid")))
    documents_df = enrich(conform_to_serving_schema(valid_df, ["request_seq"]))
    store.upsert(documents_df, col("request_seq"), feed="requests")
    action = col("last_effect")
    request_seq = when(action != "kept", col("write_seq")).cast("bigint")
    return store.read_versioned().select(
        *store.schema.names, action.alias("action"), request_seq.alias("request_seq")
    )


def with_unchanged_flag(after_df: DataFrame, before_df: DataFrame) -> DataFrame:
    """Add an ``unchanged`` column indicating whether all fields match ``before_df``.

    Ids that are missing from ``after_df`` also get a row.
    """
    row_struct = struct(*before_df.columns)
    joined_df = after_df.withColumn("_now", row_struct).join(
        before_df.select("eventid", row_struct.alias("_then")), "eventid", "full"
    )
    return joined_df.select(
        *after_df.columns, col("_now").eqNullSafe(col("_then")).alias("unchanged")
    )


def compact_store(store: KeyedTable) -> None:
    """Compact the store's upserts into one table, committing it only if no document changed.

    Concurrent readers are unaffected, and a failure leaves the store unchanged.
    """
    verify_store(store)
    before_df = store.read()

    def verify_unchanged(after_df: DataFrame) -> None:
        if (
            changed_count := with_unchanged_flag(after_df, before_df)
            .filter(~col("unchanged"))
            .count()
        ):
            raise StoreError(
                f"compacting {store.location} would have changed {changed_count} documents"
            )

    store.compact(verify=verify_unchanged)


def backfill_severity(
    documents_df: DataFrame, target: KeyedTable, now: datetime | None = None
) -> int:
    """Copy all documents into the new store ``target``, recomputing the derived fields.

    Returns the document count after checking that the source and target counts match.
    """
    load_snapshot(target, enrich(documents_df, now))
    source_count = documents_df.count()
    target_count = target.read().count()
    if source_count != target_count:
        raise StoreError(
            f"the backfill wrote {target_count} of {source_count} documents"
        )
    log.info("backfilled %d documents into %s", target_count, target.location)
    return target_count
