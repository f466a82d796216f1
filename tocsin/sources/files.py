"""File and folder operations on any file system that Spark is configured to use."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import lru_cache
from urllib.parse import quote

from py4j.java_gateway import JavaClass, JavaObject
from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tocsin.session import setting

# Spark's readers ignore files and folders with these name prefixes.
HIDDEN_PREFIXES = ("_", ".")

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple[JavaClass, JavaObject]:
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute ``path`` with its scheme, as it appears in Spark's file listings."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_arrow_path(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a ``qualify_path`` result to a PyArrow file system and path for Python tasks."""
    return FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", qualified_path), safe=":/@")
    )


def literal_glob(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches only ``path``."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit parallel file listing to one task per core instead of one per path."""
    return setting(
        spark, _LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or ``[]`` if it doesn't exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(HIDDEN_PREFIXES))


def total_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


@contextmanager
def appearing_whole(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path next to ``path``, and rename it to ``path`` on success.

    An existing path is never overwritten.
    """
    staging_name = f"_writing-{uuid.uuid4().hex}"
    staging_path = f"{path.rpartition('/')[0]}/{staging_name}"
    yield staging_path
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"another writer has created {path}")
    renamed = file_system.rename(
        resolve_hadoop_path(spark, staging_path)[1], hadoop_path
    )
    # If the target was created after the check, the rename moves the staging folder inside it.
    if not renamed or exists(spark, f"{path}/{staging_name}"):
        raise OSError(f"could not commit {path}")


def write_atomically(rows: DataFrame, path: str, **options: object) -> None:
    """Write a new Parquet folder atomically."""
    with appearing_whole(rows.sparkSession, path) as staging_path:
        rows.write.options(**options).parquet(staging_path)


class AtomicFolderManager:
    """Creates folders atomically and tracks them for cleanup. Only deletes folders it created."""

    def __init__(self) -> None:
        self._made: list[str] = []

    @contextmanager
    def appearing(self, spark: SparkSession, path: str) -> Iterator[str]:
        with appearing_whole(spark, path) as staging_path:
            yield staging_path
        self._made.append(path)

    def write(self, rows: DataFrame, path: str) -> None:
        with self.appearing(rows.sparkSession, path) as staging_path:
            rows.write.parquet(staging_path)

    def keep_only(self, spark: SparkSession, retained_paths: Sequence[str]) -> None:
        """Delete each tracked folder unless it equals or contains one of ``retained_paths``."""
        for path in list(self._made):
            if not any(
                f"{retained_path}/".startswith(f"{path}/")
                for retained_path in retained_paths
            ):
                file_system, hadoop_path = resolve_hadoop_path(spark, path)
                file_system.delete(hadoop_path, True)
                self._made.remove(path)
