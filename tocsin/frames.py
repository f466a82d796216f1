"""Helpers for naming columns and building small literal DataFrames without a Python worker."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0, numPartitions=1).drop("id").to(schema.toNullable()).limit(0)


def create_single_row_df(spark: SparkSession, **constants: object) -> DataFrame:
    """Create a one-row DataFrame. Union it into an aggregation's input to guarantee a total row."""
    columns = [lit(value).alias(name) for name, value in constants.items()]
    return spark.range(1, numPartitions=1).select(*columns)


def create_df_from_values(
    spark: SparkSession, name: str, values: Iterable[object]
) -> DataFrame:
    """Create a DataFrame with a single column ``name`` and one row per value."""
    return create_single_row_df(spark, values=list(values)).select(
        explode("values").alias(name)
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name
