"""Derived incident columns, shared by the batch and streaming pipelines."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, when

from tocsin.functions.casualties import casualties, report_casualties, severity_level
from tocsin.functions.timestamps import PRODUCER_FORMATS, format_job_time, to_instant


def with_casualties(records: DataFrame, nulls_as_zero: bool = False) -> DataFrame:
    """Add ``casualties`` (killed plus wounded). By default it is null if either count is null."""
    return records.withColumn(
        "casualties", report_casualties() if nulls_as_zero else casualties()
    )


def with_severity(records: DataFrame, unknown_label: str | None = None) -> DataFrame:
    """Add ``severity_level``. Null casualties map to ``unknown_label`` if set, else Critical."""
    total = col("casualties")
    level = severity_level(total)
    if unknown_label is not None:
        level = when(total.isNull(), unknown_label).otherwise(level)
    return records.withColumn("severity_level", level)


def with_processed_timestamp(
    records: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Set ``processed_timestamp`` to ``now``, defaulting to the query or micro-batch start time."""
    processed_at = (
        to_instant(lit(format_job_time(now)), PRODUCER_FORMATS)
        if now
        else current_timestamp()
    )
    return records.withColumn("processed_timestamp", processed_at)


def enrich(records: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add or overwrite ``casualties``, ``severity_level`` and ``processed_timestamp``."""
    return with_processed_timestamp(with_severity(with_casualties(records)), now)
