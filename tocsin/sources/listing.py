"""Distributed file listing for folder trees of any size, returned as a DataFrame.

Spark's built-in listing would collect every path on one machine and skip folders whose names
start with ``_`` or ``.``.
"""

from collections import deque
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull
from pyspark.sql.types import LongType, StringType

from tocsin.frames import create_single_row_df
from tocsin.schemas import struct_of
from tocsin.scratch import materialize
from tocsin.sources.files import resolve_arrow_path

LISTING_SCHEMA = struct_of(relative=StringType(), length=LongType())

# A task lists up to this many folders beyond each input batch, and defers the rest to new tasks.
_FURTHER_FOLDERS = 2000


def _walk(
    root: str, file_name: str, given: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield matching files under the given folders, plus unvisited folders with a null length."""
    file_system, base_path = resolve_arrow_path(root)
    for batch in given:
        pending = deque(batch["relative"].to_pylist())
        file_sizes = {}
        for _ in range(len(batch) + _FURTHER_FOLDERS):
            if not pending:
                break
            folder = pending.popleft()
            selector = FileSelector(f"{base_path}/{folder}", allow_not_found=True)
            for entry in file_system.get_file_info(selector):
                if entry.type == FileType.Directory:
                    pending.append(f"{folder}{entry.base_name}/")
                elif entry.is_file and entry.base_name == file_name:
                    file_sizes[f"{folder}{file_name}"] = entry.size
        lengths = file_sizes | dict.fromkeys(pending)
        yield pa.record_batch(
            {
                "relative": pa.array(lengths.keys(), pa.string()),
                "length": pa.array(lengths.values(), pa.int64()),
            }
        )


def list_files(spark: SparkSession, root: str, file_name: str) -> DataFrame:
    """List the ``relative`` path and ``length`` of each file named ``file_name`` under ``root``."""
    folders = create_single_row_df(spark, relative="")
    file_dfs = []
    while True:
        entries = folders.mapInArrow(partial(_walk, root, file_name), LISTING_SCHEMA)
        listing = materialize(entries, "listing")
        file_dfs.append(listing.filter(isnotnull("length")))
        unvisited = listing.filter(isnull("length"))
        if not (n_unvisited := unvisited.count()):
            return reduce(DataFrame.union, file_dfs)
        n_partitions = min(n_unvisited, spark.sparkContext.defaultParallelism)
        folders = unvisited.repartition(n_partitions, "relative")
