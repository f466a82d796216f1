"""Helpers for applying Python functions to Arrow batches of bounded byte size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Text processing uses many times the input size in memory, so stay below Spark's default.
_MAX_BATCH_BYTES = 4 << 20


def _limit_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(_MAX_BATCH_BYTES))


def batch_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that calls ``func`` on Arrow arrays.

    The UDF is marked non-deterministic only to stop Catalyst from inlining it into a filter or
    into each use of its result, which would evaluate it more than once.
    """
    _limit_batch_size(spark)
    return arrow_udf(func, return_type).asNondeterministic()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a bounded batch size."""
    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def rebatch_by_group(batches: Batches, key: str, batch_size: int) -> Batches:
    """Rebatch input sorted by ``key`` so that no group is split across batches.

    Each output batch has at most ``batch_size`` rows beyond those of its first group.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        for offset in range(0, len(batch), batch_size):
            combined = pa.concat_batches([*buffered, batch.slice(offset, batch_size)])
            keys = combined[key].to_numpy()
            last_group_start = np.searchsorted(keys, keys[-1])
            if last_group_start:
                yield combined.slice(0, last_group_start)
            buffered = [combined.slice(last_group_start)]
    yield from buffered
