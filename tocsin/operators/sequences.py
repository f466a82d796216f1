"""Ordered per-key window operations that avoid sorting a hot key in a single task.

Regular keys use a plain window. The rows of hot keys are range-partitioned into slices, and the
same window runs within each slice. Only a slice's first and last rows depend on other slices, so
only those are then grouped per key, in a separate boundary partition.

These operators scan their input several times, so pass a table or a cached DataFrame.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    when,
)

from tocsin.operators.skew import find_hot_keys, is_hot_key
from tocsin.session import HOT_KEY_ROWS, get_limit, shuffle_partitions

_SLICE_COLUMN = "slice"
_BOUNDARY_PARTITION = -1


def with_slices(df: DataFrame, order_by: str) -> DataFrame:
    """Add ``slice``, the row's quantile bucket for the numeric column ``order_by``."""
    spark = df.sparkSession
    min_tasks = math.ceil(df.count() / get_limit(spark, HOT_KEY_ROWS))
    num_slices = 4 * min(min_tasks, shuffle_partitions(spark))
    discretizer = QuantileDiscretizer(
        numBuckets=num_slices,
        inputCol=order_by,
        outputCol=_SLICE_COLUMN,
        relativeError=0.25 / num_slices,
    )
    return (
        discretizer.fit(df)
        .transform(df)
        .withColumn(_SLICE_COLUMN, col(_SLICE_COLUMN).cast("int"))
    )


def _split_hot_keys(
    df: DataFrame, key: str, order_by: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular-key rows and sliced hot-key rows (None if no key is hot)."""
    hot_keys = find_hot_keys(df, [key])
    if not hot_keys:
        return df, None
    is_hot = is_hot_key(hot_keys, [key])
    return df.filter(~is_hot), with_slices(df.filter(is_hot), order_by)


def _lane(is_boundary: Column) -> Column:
    return when(is_boundary, _BOUNDARY_PARTITION).otherwise(col(_SLICE_COLUMN))


def _previous_across_slices(
    sliced: DataFrame, key: str, order_by: str, value: str
) -> DataFrame:
    slice_window = Window.partitionBy(key, _SLICE_COLUMN).orderBy(order_by)
    boundary_window = Window.partitionBy(key, "_lane").orderBy(order_by)
    is_first = row_number().over(slice_window) == 1
    is_last = lead(order_by).over(slice_window).isNull()
    lagged = sliced.withColumns(
        {
            "previous": lag(value).over(slice_window),
            "_first": is_first,
            "_lane": _lane(is_first | is_last),
        }
    )
    prev = when(col("_first"), lag(value).over(boundary_window)).otherwise(
        col("previous")
    )
    return lagged.withColumn("previous", prev).drop("_first", "_lane", _SLICE_COLUMN)


def with_previous(df: DataFrame, key: str, order_by: str, value: str) -> DataFrame:
    """Add ``previous``, the ``value`` of the key's preceding row, or null for its first row."""
    regular, sliced = _split_hot_keys(df, key, order_by)
    key_window = Window.partitionBy(key).orderBy(order_by)
    lagged = regular.withColumn("previous", lag(value).over(key_window))
    if sliced is None:
        return lagged
    return lagged.unionByName(_previous_across_slices(sliced, key, order_by, value))


def _aggregate_runs(df: DataFrame, *group_keys: str) -> DataFrame:
    """Return one row per run of consecutive equal states within each group."""
    group_window = Window.partitionBy(*group_keys)
    ordered_window = group_window.orderBy("_order")
    run_starts = df.withColumns(
        {
            "_row": row_number().over(ordered_window),
            "_rows": count("*").over(group_window),
            "_opens": ~col("state").eqNullSafe(lag("state").over(ordered_window)),
        }
    ).filter("_opens")
    end_row = coalesce(lead("_row").over(ordered_window), col("_rows") + 1)
    return run_starts.withColumns(
        {
            "run_no": row_number().over(ordered_window).cast("bigint"),
            "rows": end_row - col("_row"),
            "closed": lead("opened").over(ordered_window),
        }
    )


def _runs_across_slices(sliced: DataFrame, key: str) -> DataFrame:
    """Find the partial runs within each slice, then merge and renumber them across slices."""
    partial_no = col("piece")
    boundary_window = Window.partitionBy(key, "_lane").orderBy("_order")
    run_window = Window.partitionBy(key, "_lane", "run_no")
    slice_window = Window.partitionBy(key, _SLICE_COLUMN).orderBy(partial_no)
    continues_run = (partial_no == 1) & col("state").eqNullSafe(
        lag("state").over(boundary_window)
    )
    # A slice's last partial run also counts the interior ones, which are in another partition.
    new_runs = when(partial_no == 1, (~col("goes_on")).cast("int")).otherwise(
        partial_no - 1
    )
    return (
        _aggregate_runs(sliced, key, _SLICE_COLUMN)
        .withColumnRenamed("run_no", "piece")
        .withColumn("_lane", _lane((partial_no == 1) | col("closed").isNull()))
        .withColumns(
            {
                "goes_on": continues_run,
                "closed": coalesce("closed", lead("opened").over(boundary_window)),
            }
        )
        .withColumn("run_no", F.sum(new_runs).over(boundary_window))
        .withColumns(
            {
                "rows": F.sum("rows").over(run_window),
                "closed": max_by("closed", "_order").over(run_window),
            }
        )
        .withColumn("run_no", first("run_no").over(slice_window) + partial_no - 1)
        .filter(~col("goes_on"))
    )


def collapse_runs(
    df: DataFrame, key: str, order_by: str, state: Sequence[str], marks: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``state`` columns into one row.

    ``order_by`` must be unique within a key. The result has the key; a 1-based ``run_no``; the
    struct ``state``; ``rows``, the run length; and the structs ``opened`` and ``closed``, which
    hold the ``marks`` columns of the first row of this run and of the next run, if any.
    """
    projected = df.select(
        key,
        col(order_by).alias("_order"),
        struct(*state).alias("state"),
        struct(*marks).alias("opened"),
    )
    columns = (key, "run_no", "state", "rows", "opened", "closed")
    regular, sliced = _split_hot_keys(projected, key, "_order")
    runs = _aggregate_runs(regular, key).select(*columns)
    if sliced is None:
        return runs
    return runs.unionByName(_runs_across_slices(sliced, key).select(*columns))
