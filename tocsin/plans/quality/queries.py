"""Named data quality audits and repairs for the exports, topic, pending writes and store."""

from pyspark.sql import DataFrame, SparkSession

from tocsin.operators import quality, repairs
from tocsin.plans.archives import archived_topic
from tocsin.sources.tables import load_documents, load_table


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's missing values, padding, distinct values, length and mode."""
    return quality.raw_column_profile(load_table(spark, data_dir, "csv_rows"))


def count_coercion_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the killed and wounded counts that ingestion coerces to 0, per export."""
    return quality.count_coercion_loss(load_table(spark, data_dir, "csv_rows"))


def mapping_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pending values that do not match the store's declared type, per typed field."""
    return quality.mapping_violations(load_table(spark, data_dir, "index_requests"))


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of stored incidents with a usable value in each field, per year."""
    return quality.field_completeness(load_documents(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List spelling variants that split a label across report groups, with its canonical form."""
    return quality.label_variants(load_documents(spark, data_dir))


def label_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the per-incident spelling corrections needed to group labels consistently in reports."""
    return repairs.label_corrections(load_documents(spark, data_dir))


def fill_missing_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the city's typical coordinates for each incident with a missing location."""
    return repairs.missing_location_fills(load_documents(spark, data_dir))


def repair_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair dead-letter messages whose only defect is a badly formatted integer."""
    return repairs.repaired_dead_letters(archived_topic(spark, data_dir).read())
