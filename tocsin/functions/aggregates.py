"""Aggregate expressions shared by several reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, when


def weighted_mode(value: Column, count: Column) -> Column:
    """Return the non-null value with the highest precomputed count; ties go to the smallest."""
    sort_key = struct((-count).alias("rarity"), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]


def sum_if(condition: Column, amount: Column) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, amount)), lit(0))
