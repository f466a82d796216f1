"""Helpers for keying texts by content hash and joining results back to their source rows.

Operators work per distinct text rather than per id, so duplicate texts add no extra work and null
or duplicate ids cannot conflate two documents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    spark_partition_id,
    struct,
    substring,
    unhex,
)

from tocsin.frames import unique_column_name
from tocsin.operators.skew import lookup_join

_DIGEST_HEX_DIGITS = 32


def text_or_empty(column: str) -> Column:
    """Sanitize text for Python, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def bytes_or_empty(column: str) -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return coalesce(col(column).cast("binary"), lit(b""))


def digest(text: Column | str) -> Column:
    """Return the first 128 bits of a text's SHA-256 for use as a join key. Null stays null."""
    return unhex(substring(sha2(text, 256), 1, _DIGEST_HEX_DIGITS))


def join_lookup(
    df: DataFrame, key: Column, lookup: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join ``key`` to the first column of ``lookup``, adding its other columns as a struct.

    Returns the joined DataFrame and the struct column's name, which does not collide with any
    column of ``df``. ``lookup`` should be materialized because its size is measured. If it is too
    large to broadcast, hot keys are salted by input partition id, which distributes even rows
    that are identical in every column.
    """
    key_col = unique_column_name(df, "key")
    match_col = unique_column_name(df, "match")
    lookup_key, *value_cols = lookup.columns
    packed = lookup.select(
        col(lookup_key).alias(key_col), struct(*value_cols).alias(match_col)
    )
    keyed = df.withColumn(key_col, key)
    joined = lookup_join(
        keyed, packed, [key_col], how, spread_by=[spark_partition_id()]
    )
    return joined.drop(key_col), match_col


def join_first_copy_text(texts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``text`` to each row of ``lookup`` (``digest``, ``first_id``, ...).

    ``texts`` has columns ``id``, ``digest`` and ``text``. Duplicate texts are filtered to those
    whose id is ``first_id`` right after the join, then deduplicated to one row per digest.
    """
    joined, match_col = join_lookup(texts, col("digest"), lookup, "inner")
    first_copies = joined.filter(col("id").eqNullSafe(col(match_col)["first_id"]))
    return first_copies.select("digest", f"{match_col}.*", "text").dropDuplicates(
        ["digest"]
    )
