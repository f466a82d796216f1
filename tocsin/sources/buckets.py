"""Read and write Parquet folders bucketed and sorted by key to avoid shuffles.

Spark keeps bucketing metadata only in its catalog. A folder is registered as an external table
just long enough to write or plan a read; dropping the table leaves the files intact.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tocsin.sources import files

# Controls glob expansion of paths. This module always treats paths as literals.
_GLOB_PATHS_OPTION = "__globPaths__"


def clamp_bucket_count(n_buckets: int) -> int:
    """Clamp the count to the range where Spark accepts it and aligns shuffles with the buckets."""
    return min(max(n_buckets, 2), 100_000)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"tocsin_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], n_buckets: int
) -> None:
    """Write a new folder with one sorted file per bucket."""
    write_prepartitioned(
        df.repartition(n_buckets, *keys), path, keys, n_buckets, order=keys
    )


def write_prepartitioned(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    n_buckets: int,
    order: Sequence[str] = (),
) -> None:
    """Write data already partitioned by bucket, without a shuffle. Sort each file by ``order``."""
    spark = df.sparkSession
    writer = df.write.bucketBy(n_buckets, *keys)
    if order:
        writer = writer.sortBy(*order)
    writer = writer.option(_GLOB_PATHS_OPTION, False).option(
        "path", files.qualify_path(spark, path)
    )
    with _temporary_table(spark) as table_name:
        writer.saveAsTable(table_name, format="parquet")


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    n_buckets: int,
) -> DataFrame:
    """Read the output of ``write_bucketed``. The keys and bucket count must match the write."""
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet OPTIONS ({_GLOB_PATHS_OPTION} false)"
            f" CLUSTERED BY ({', '.join(f'`{key}`' for key in keys)}) INTO {n_buckets} BUCKETS"
            " LOCATION :folder",
            {"folder": files.qualify_path(spark, path)},
        )
        return spark.table(table_name)
