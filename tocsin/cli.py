"""Command-line interface with one subcommand per job."""

import json
import logging
import signal
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tocsin.jobs import ingest as ingest_jobs
from tocsin.jobs import store as store_jobs
from tocsin.jobs.end_to_end import run_end_to_end
from tocsin.jobs.index import build_index, open_index
from tocsin.jobs.report import build_store_report
from tocsin.operators.reports import terms_buckets
from tocsin.operators.search import search_index, search_labels
from tocsin.plans.catalog import discover_queries
from tocsin.session import get_session
from tocsin.sources.exports import EXPORT_NAME, ExportFolder
from tocsin.sources.live_index import LiveIndex
from tocsin.sources.search_engine import SearchEngineIndex, build_index_definition
from tocsin.sources.store import open_incident_store, scan_incidents
from tocsin.sources.tables import read_stop_words
from tocsin.sources.topic import open_topic
from tocsin.streaming import corrections, enrichment, resends, windows
from tocsin.streaming.exports import watch_exports
from tocsin.streaming.runner import StreamOptions
from tocsin.streaming.upsert import mirror_incidents, upsert_incidents

log = logging.getLogger("tocsin")

# Streaming jobs that only need a source topic and an output table.
MONITORS = {
    "enriched": enrichment.append_enriched,
    "without-resends": resends.drop_resends,
    "escalations": corrections.severity_escalations,
    "region-totals": corrections.live_region_totals,
    "severity-windows": windows.severity_windows,
    "top-countries": windows.country_leaderboard,
    "ingest-runs": windows.ingest_runs,
    "latency": windows.delivery_latency,
}

# Options are required unless they have a default or are flags.
_OPTIONS = {
    "store": {"help": "the store's folder"},
    "target": {"help": "the folder of the new store"},
    "replace": {
        "action": "store_true",
        "help": "drop the documents of an existing store",
    },
    "topic": {"help": "kafka://host:port/name[?option=value&...], or a folder"},
    "exports": {"help": "the folder that holds the CSV exports, at any depth"},
    "file-name": {
        "default": EXPORT_NAME,
        "help": "the exports' name (default: %(default)s)",
    },
    "clock": {
        "default": None,
        "type": datetime.fromisoformat,
        "help": "the stamp (default: now)",
    },
    "rejects": {"help": "the table for rows that are set aside"},
    "ledger": {"help": "the table for sent and failed rows per file"},
    "table": {"help": "the table to keep"},
    "rows": {"help": "a Parquet table of raw records"},
    "order": {"default": "row_id", "help": "the column that is greater on later rows"},
    "requests": {"help": "a Parquet table of write requests"},
    "home": {"help": "the folder for topic, store, rejects and checkpoint"},
    "field": {"help": "a field of the store"},
    "size": {
        "default": 10,
        "type": int,
        "help": "how many to list (default: %(default)s)",
    },
    "index": {"help": "the term index's folder"},
    "stop-words": {"help": "a Parquet table with the column word"},
    "searches": {"help": "a Parquet table of saved searches"},
    "nodes": {"help": "the search engine's servers, as host:port"},
    "engine-index": {"help": "the name of the search engine's index"},
    "engine-option": {
        "action": "append",
        "default": [],
        "type": lambda setting: setting.partition("=")[::2],
        "metavar": "NAME=VALUE",
        "help": "an option for the search engine's connector; may be repeated",
    },
    "kind": {"choices": MONITORS},
    "name": {
        "choices": discover_queries(),
        "metavar": "NAME",
        "help": "see the command 'queries'",
    },
    "data": {"help": "the folder that holds the tables"},
    "output": {
        "default": None,
        "help": "write a new Parquet table here instead of printing",
    },
    "show": {
        "default": 200,
        "type": int,
        "help": "the most rows to print (default: %(default)s)",
    },
    "checkpoint": {"help": "the job's own folder for progress and state"},
    "interval": {
        "default": None,
        "help": "the time between batches, such as '30 seconds'",
    },
    "until-caught-up": {"action": "store_true", "help": "end once the backlog is done"},
    "starting": {"default": "earliest", "choices": ("earliest", "latest")},
    "limit": {
        "default": None,
        "type": int,
        "help": "the most messages, or files, per batch",
    },
}
_EXPORT_OPTIONS = ("exports", "file-name", "clock")
_MICRO_BATCH_OPTIONS = ("checkpoint", "interval", "until-caught-up", "limit")
_STREAM_OPTIONS = (*_MICRO_BATCH_OPTIONS, "starting")
_OUTPUT_OPTIONS = ("output", "show")


def _open_exports(spark: SparkSession, args: Namespace) -> ExportFolder:
    return ExportFolder(spark, args.exports, args.file_name)


def _open_live_index(spark: SparkSession, args: Namespace) -> LiveIndex:
    return LiveIndex(spark, args.index, read_stop_words(spark, args.stop_words))


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


@contextmanager
def _graceful_stream_options(args: Namespace) -> Iterator[StreamOptions]:
    """Yield stream options that stop the query after the current batch on SIGINT or SIGTERM."""
    option_names = {field.name for field in fields(StreamOptions)} & vars(args).keys()
    options = StreamOptions(**{name: getattr(args, name) for name in option_names})
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: options.stop.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield options
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def setup(spark: SparkSession, args: Namespace) -> None:
    """Create an empty store and verify its schema."""
    store_jobs.setup_store(open_incident_store(spark, args.store), args.replace)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Clean the CSV exports and publish their records."""
    topic = open_topic(spark, args.topic)
    ingest_jobs.ingest_exports(
        _open_exports(spark, args), topic, args.rejects, args.clock
    )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Publish CSV exports continuously as they land."""
    topic = open_topic(spark, args.topic)
    with _graceful_stream_options(args) as options:
        watch_exports(
            _open_exports(spark, args), topic, args.ledger, options, args.clock
        )


def preview(spark: SparkSession, args: Namespace) -> None:
    """Print the enriched stream."""
    with _graceful_stream_options(args) as options:
        enrichment.preview_stream(open_topic(spark, args.topic), options)


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into the store."""
    topic = open_topic(spark, args.topic)
    store = open_incident_store(spark, args.store)
    with _graceful_stream_options(args) as options:
        upsert_incidents(topic, store, args.rejects, options)


def mirror(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into an Elasticsearch index."""
    engine_index = SearchEngineIndex(
        args.nodes, args.engine_index, dict(args.engine_option)
    )
    with _graceful_stream_options(args) as options:
        mirror_incidents(open_topic(spark, args.topic), engine_index, options)


def route(spark: SparkSession, args: Namespace) -> None:
    """Stream valid messages into one table and invalid ones into a dead-letter table."""
    topic = open_topic(spark, args.topic)
    with _graceful_stream_options(args) as options:
        enrichment.route_dead_letters(topic, args.table, args.rejects, options)


def lookup(spark: SparkSession, args: Namespace) -> None:
    """Stream messages into a table, enriching each from the matching stored incident."""
    topic = open_topic(spark, args.topic)
    documents_df = scan_incidents(spark, args.store)
    with _graceful_stream_options(args) as options:
        enrichment.look_up_in_store(topic, documents_df, args.table, options)


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Maintain a continuously updated table from the topic."""
    with _graceful_stream_options(args) as options:
        result_df = MONITORS[args.kind](
            open_topic(spark, args.topic), args.table, options
        )
    _write_or_show(result_df, args)


def load(spark: SparkSession, args: Namespace) -> None:
    """Bulk-load raw records into the store, with all their fields."""
    store = open_incident_store(spark, args.store)
    raw_df = spark.read.parquet(args.rows)
    store_jobs.load_full_records(store, raw_df, args.rejects, args.order)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Apply a table of write requests to the store."""
    store = open_incident_store(spark, args.store)
    requests_df = spark.read.parquet(args.requests)
    store_jobs.merge_requests(store, requests_df, args.rejects).groupBy(
        "action"
    ).count().show()


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Copy the store into a new one, recomputing casualties and severity."""
    documents_df = scan_incidents(spark, args.store)
    store_jobs.backfill_severity(documents_df, open_incident_store(spark, args.target))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the store and list the folders that are no longer needed."""
    store = open_incident_store(spark, args.store)
    store_jobs.compact_store(store)
    print(*store.superseded_folders(), sep="\n")


def republish(spark: SparkSession, args: Namespace) -> None:
    """Republish the store's documents to a topic."""
    documents_df = scan_incidents(spark, args.store)
    ingest_jobs.publish_events(documents_df, open_topic(spark, args.topic), args.clock)


def report(spark: SparkSession, args: Namespace) -> None:
    """Generate the overview and the six grouped reports."""
    _write_or_show(build_store_report(spark, args.store), args)


def terms(spark: SparkSession, args: Namespace) -> None:
    """List the most frequent values of a field."""
    _write_or_show(
        terms_buckets(scan_incidents(spark, args.store), {args.field: args.size}), args
    )


def index(spark: SparkSession, args: Namespace) -> None:
    """Write a term index of the store's summaries."""
    stop_words = read_stop_words(spark, args.stop_words)
    build_index(scan_incidents(spark, args.store), stop_words, args.index)


def search(spark: SparkSession, args: Namespace) -> None:
    """Run saved searches against a term index."""
    stop_words = read_stop_words(spark, args.stop_words)
    searches_df = spark.read.parquet(args.searches)
    _write_or_show(
        search_index(open_index(spark, args.index), searches_df, stop_words, args.size),
        args,
    )


def find(spark: SparkSession, args: Namespace) -> None:
    """Find incidents by keyword in their group, location, or attack, target or weapon type."""
    documents_df = scan_incidents(spark, args.store)
    searches_df = spark.read.parquet(args.searches)
    _write_or_show(
        search_labels(
            documents_df, searches_df, read_stop_words(spark, args.stop_words)
        ),
        args,
    )


def index_fields(spark: SparkSession, args: Namespace) -> None:
    """Build an index of all text fields that supports incremental updates."""
    _open_live_index(spark, args).build(scan_incidents(spark, args.store))


def update_index(spark: SparkSession, args: Namespace) -> None:
    """Apply a table of write requests to an index of all text fields."""
    _open_live_index(spark, args).apply(spark.read.parquet(args.requests))


def run_all(spark: SparkSession, args: Namespace) -> None:
    """Run the setup, ingest, streaming and report stages end to end."""
    store = run_end_to_end(_open_exports(spark, args), args.home, args.clock)
    _write_or_show(build_store_report(spark, store.location), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a data folder."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args)


def queries() -> None:
    """List the named queries."""
    print(
        "\n".join(
            f"{name:30} {func.__doc__}" for name, func in discover_queries().items()
        )
    )


def mapping() -> None:
    """Print the request body that creates the Elasticsearch index."""
    print(json.dumps(build_index_definition(), indent=2))


_JOBS: dict[Callable[[SparkSession, Namespace], None], Sequence[str]] = {
    setup: ("store", "replace"),
    ingest: (*_EXPORT_OPTIONS, "topic", "rejects"),
    watch: (*_EXPORT_OPTIONS, "topic", "ledger", *_MICRO_BATCH_OPTIONS),
    preview: ("topic", *_STREAM_OPTIONS),
    upsert: ("topic", "store", "rejects", *_STREAM_OPTIONS),
    mirror: ("topic", "nodes", "engine-index", "engine-option", *_STREAM_OPTIONS),
    route: ("topic", "table", "rejects", *_STREAM_OPTIONS),
    lookup: ("topic", "store", "table", *_STREAM_OPTIONS),
    monitor: ("kind", "topic", "table", *_STREAM_OPTIONS, *_OUTPUT_OPTIONS),
    load: ("rows", "order", "store", "rejects"),
    merge: ("requests", "store", "rejects"),
    backfill: ("store", "target"),
    compact: ("store",),
    republish: ("store", "topic", "clock"),
    report: ("store", *_OUTPUT_OPTIONS),
    terms: ("store", "field", "size", *_OUTPUT_OPTIONS),
    index: ("store", "stop-words", "index"),
    search: ("index", "searches", "stop-words", "size", *_OUTPUT_OPTIONS),
    find: ("store", "searches", "stop-words", *_OUTPUT_OPTIONS),
    index_fields: ("store", "stop-words", "index"),
    update_index: ("requests", "stop-words", "index"),
    run_all: (*_EXPORT_OPTIONS, "home", *_OUTPUT_OPTIONS),
    query: ("name", "data", *_OUTPUT_OPTIONS),
}
_NON_SPARK_COMMANDS = (queries, mapping)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tocsin", description="Jobs on incident records.")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler in (*_JOBS, *_NON_SPARK_COMMANDS):
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in _JOBS.get(handler, ()):
            option_kwargs = _OPTIONS[option]
            required = "default" not in option_kwargs and "action" not in option_kwargs
            subparser.add_argument(f"--{option}", required=required, **option_kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    if args.run in _NON_SPARK_COMMANDS:
        args.run()
        return 0
    try:
        args.run(get_session(f"tocsin {args.run.__name__}"), args)
    except (store_jobs.StoreError, FileNotFoundError) as exc:
        log.error("%s", exc)
        return 1
    return 0
