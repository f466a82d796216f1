"""Top-k selection, globally or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows per group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so each input task emits at most ``k``
    rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the highest ``order_by``. Nulls rank lowest."""
    descending_order = [desc(column) for column in order_by]
    return top_per_group(df, keys, descending_order, 1, "_newest").drop("_newest")


def top_rows(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1 in ``position``, without a full sort of ``df``."""
    top_k = df.orderBy(*order_by).limit(k)
    return top_k.withColumn("position", F.row_number().over(Window.orderBy(*order_by)))
