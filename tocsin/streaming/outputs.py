"""Idempotent table sinks for streaming jobs: replaying a batch leaves the output unchanged."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tocsin.frames import create_empty_df
from tocsin.session import SHUFFLE_PARTITIONS, setting, shuffle_partitions
from tocsin.sources import files
from tocsin.sources.keyed_table import KeyedTable
from tocsin.streaming.runner import (
    Batch,
    StreamOptions,
    await_stream,
    build_batch_writer,
    start_stream,
)


def append_once(rows: DataFrame, location: str, batch: Batch) -> None:
    """Write a batch's rows to an append-only table, unless the batch was already written."""
    batch_path = f"{location}/{batch.label}"
    if not files.exists(rows.sparkSession, batch_path):
        files.write_atomically(rows, batch_path)


def read_appended(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read all rows that ``append_once`` has written to ``location``."""
    if not files.exists(spark, location):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(
        files.literal_glob(location), recursiveFileLookup=True
    )


def open_derived_table(
    spark: SparkSession,
    location: str,
    schema: StructType,
    keys: Sequence[str],
    checkpoint: str,
) -> KeyedTable:
    """Open a keyed table owned by one stream, resetting it if the checkpoint has no offsets."""
    table = KeyedTable(spark, location, schema, keys)
    if not files.list_child_names(spark, f"{checkpoint}/offsets"):
        if table.exists() and table.stored_schema().names != schema.names:
            raise ValueError(f"{location} holds another job's table")
        table.reset()
    return table


def upsert_batch(table: KeyedTable, rows: DataFrame, batch: Batch) -> DataFrame:
    """Upsert rows into a derived table, versioned by batch number, and return the written rows."""
    table.tidy(before=batch.number)
    return table.upsert(rows, lit(batch.number), feed="stream")


def materialize_window_aggregates(
    aggregates: DataFrame, keys: Sequence[str], location: str, options: StreamOptions
) -> DataFrame:
    """Materialize a windowed streaming aggregation as a table, and return that table.

    There is no watermark, so windows accept arbitrarily late messages at the cost of one small
    state row per window. Each batch writes only the windows it updated.
    """
    spark = aggregates.sparkSession
    table = open_derived_table(
        spark, location, aggregates.schema, keys, options.checkpoint
    )
    writer = build_batch_writer(
        aggregates, partial(upsert_batch, table), options
    ).outputMode("update")
    # The number of state partitions is fixed when a stream first starts, and every batch commits
    # all of them. The aggregation state is small, so one wave of tasks is enough.
    num_partitions = min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    with setting(spark, SHUFFLE_PARTITIONS, num_partitions):
        query = start_stream(writer, options)
    await_stream(query, options)
    return table.read()
