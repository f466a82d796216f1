"""Shared helpers that split incidents into training and scoring sets for the supervised models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, StringType

from tocsin.schemas import struct_of

# Incidents from this year onwards are held out of training to evaluate models on unseen data.
HOLDOUT_START_YEAR = 2018

PREDICTION_SCHEMA = struct_of(
    eventid=StringType(),
    actual=StringType(),
    predicted=StringType(),
    confidence=DoubleType(),
)


def split_examples(
    documents: DataFrame, train_condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Split into training rows (non-null ``actual``, matching ``train_condition``) and the rest."""
    is_training_row = (col("actual").isNotNull() & train_condition).eqNullSafe(True)
    return documents.filter(is_training_row), documents.filter(~is_training_row)


def split_by_year(
    documents: DataFrame, held_out_from: int
) -> tuple[DataFrame, DataFrame]:
    return split_examples(documents, col("iyear") < held_out_from)
