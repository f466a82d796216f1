"""Joins and group aggregates that keep partitions balanced under data skew."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tocsin.frames import unique_column_name
from tocsin.session import BROADCAST_BYTES, HOT_KEY_ROWS, get_limit, shuffle_partitions

_WORD_BYTES = 8
_MAX_TRACKED_KEYS = 1000


def _size_expressions(expr: str, data_type: DataType) -> Iterator[str]:
    """Yield SQL expressions that sum to the in-memory bytes of ``expr``, or slightly more."""
    yield f"{2 * _WORD_BYTES}L"
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _size_expressions(f"{expr}.`{field.name}`", field.dataType)
    elif isinstance(data_type, StringType | BinaryType):
        yield f"coalesce(octet_length({expr}), 0)"
    elif isinstance(data_type, ArrayType):
        item_size = " + ".join(_size_expressions("item", data_type.elementType))
        yield f"coalesce(aggregate({expr}, 0L, (total, item) -> total + {item_size}), 0)"
    elif isinstance(data_type, MapType):
        yield f"coalesce({_WORD_BYTES}L * octet_length(to_json({expr})), 0)"


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` fits the broadcast limit. This evaluates ``df``, so keep it cheap."""
    size_exprs = [
        expr for f in df.schema for expr in _size_expressions(f"`{f.name}`", f.dataType)
    ]
    size_bytes = df.agg(F.expr(f"sum({' + '.join(size_exprs)})")).collect()[0][0]
    return (size_bytes or 0) <= get_limit(df.sparkSession, BROADCAST_BYTES)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size of ``df`` fits; otherwise a join shuffles it."""
    return broadcast(df) if fits_broadcast(df) else df


def salt(columns: Sequence[str | Column], num_salts: Column) -> Column:
    """Hash ``columns`` to a salt in ``[0, num_salts)`` that is deterministic across retries."""
    # Keep the salt non-nullable, or a join on it adds a null filter that recomputes ``columns``.
    return coalesce(pmod(xxhash64(*columns), num_salts), lit(0)).cast("int")


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return estimated row counts by key hash for keys with too many rows for one task.

    Only the top 1,000 keys are considered; any other key has less than 0.1% of the rows.
    """
    hashes = df.select(xxhash64(*keys).alias("key"))
    top_keys = hashes.agg(F.expr(f"approx_top_k(key, {_MAX_TRACKED_KEYS})")).first()[0]
    threshold = get_limit(df.sparkSession, HOT_KEY_ROWS)
    return {key_hash: count for key_hash, count in top_keys or () if count > threshold}


def is_hot_key(hot_keys: Mapping[int, int], keys: Sequence[str]) -> Column:
    """Check whether a row's key is among those returned by ``find_hot_keys``. Never null."""
    return xxhash64(*keys).isin(list(hot_keys))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str | Column] = (),
) -> DataFrame:
    """Shuffle-join on ``keys``, salting the hot keys of ``left`` to distribute them across tasks.

    Only the hot-key rows of ``right`` are replicated. Hot key detection affects partition balance,
    never the result. The salt is hashed from ``spread_by`` (default: all columns of ``left``), so
    these columns must vary across a hot key's rows.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    hot_keys = find_hot_keys(left, keys)
    if not hot_keys:
        return left.join(right, list(keys), how)
    min_tasks = math.ceil(
        max(hot_keys.values()) / get_limit(left.sparkSession, HOT_KEY_ROWS)
    )
    is_hot = is_hot_key(hot_keys, keys)
    num_salts = when(
        is_hot, 4 * min(min_tasks, shuffle_partitions(left.sparkSession))
    ).otherwise(1)
    salt_column = unique_column_name(left, "salt")
    salted_left = left.withColumn(
        salt_column, salt(spread_by or left.columns, num_salts)
    )
    replicated_right = right.withColumn(
        salt_column, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_left.join(replicated_right, [*keys, salt_column], how).drop(
        salt_column
    )


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str | Column] = (),
) -> DataFrame:
    """Use a broadcast join if the measured size of ``right`` fits, otherwise a salted join."""
    if fits_broadcast(right):
        return left.join(broadcast(right), list(keys), how)
    return salted_join(left, right, keys, how, spread_by)


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    aggs: Mapping[str, tuple[Callable[[str], Column], str]],
) -> DataFrame:
    """Add group aggregates to each row, like a window, without shuffling a group to one task.

    ``aggs`` maps each output column to ``F.sum``, ``F.min`` or ``F.max`` and its input column.
    Groups are salted into a fixed number of buckets by ``spread_by``. Keys must not be null.
    """
    num_salts = 4 * shuffle_partitions(df.sparkSession)
    salted = df.withColumn("_salt", salt([spread_by], lit(num_salts)))
    group_window = Window.partitionBy(*keys)
    group_totals = (
        salted.groupBy(*keys, "_salt")
        .agg(*[agg_fn(column).alias(name) for name, (agg_fn, column) in aggs.items()])
        .withColumns(
            {
                name: agg_fn(name).over(group_window)
                for name, (agg_fn, _) in aggs.items()
            }
        )
    )
    return salted.join(group_totals, [*keys, "_salt"]).drop("_salt")
