"""Key lookups that use predicate pushdown to avoid a full scan of a large table."""

import math
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tocsin.operators.skew import broadcast_if_small

# Above this limit, the keys span so many pages that a full scan costs about the same.
_MAX_PUSHDOWN_KEYS = 2000
_MAX_PUSHDOWN_RANGES = 256


def _any_of(conditions: list[Column]) -> Column:
    """Build a balanced OR tree, since a chain of hundreds would overflow the planner's stack."""
    middle = len(conditions) // 2
    return (
        _any_of(conditions[:middle]) | _any_of(conditions[middle:])
        if middle
        else conditions[0]
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join ``df`` with ``keys_df`` on ``keys``. ``keys_df`` is read more than once.

    Small key sets are pushed down to the scan as range predicates. If the files are sorted by the
    first key, Parquet's page index then skips all but about one page per value.
    """
    key_col = col(keys[0])
    key_rows = (
        keys_df.select(key_col).distinct().limit(_MAX_PUSHDOWN_KEYS + 1).collect()
    )
    if not key_rows:
        return df.limit(0)
    if len(key_rows) <= _MAX_PUSHDOWN_KEYS:
        chunks = batched(
            sorted(row[0] for row in key_rows),
            math.ceil(len(key_rows) / _MAX_PUSHDOWN_RANGES),
        )
        predicates = [
            key_col.between(chunk[0], chunk[-1]) if chunk[1:] else key_col == chunk[0]
            for chunk in chunks
        ]
        df = df.filter(_any_of(predicates))
    return df.join(
        broadcast_if_small(keys_df.select(*keys).distinct()), list(keys), "left_semi"
    )
