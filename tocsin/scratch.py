"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tocsin.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    If none is set, a local session falls back to a temporary directory; any other session raises.
    """
    context = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tocsin-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder on shared storage, deleted on application exit at the latest."""
    path = f"{get_shared_folder(spark)}/tocsin-{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    if cleanup := _cleanup.get():
        cleanup.callback(file_system.delete, hadoop_path, True)
    else:
        file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete scratch folders created in this context on exit. Intended for long-running jobs."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back to truncate the lineage."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across several actions, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
