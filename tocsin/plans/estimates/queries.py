"""Named queries for sketches, samples and models. These estimates have no reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from tocsin.models import (
    anomalies,
    attack_type,
    attribution,
    casualties,
    centres,
    forecast,
    topics,
)
from tocsin.operators import sketches
from tocsin.sources.tables import load_documents, load_stop_words


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of countries, cities and groups, per year and overall."""
    return sketches.approx_distinct_counts(load_documents(spark, data_dir))


def approx_casualty_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of casualties per attack type."""
    return sketches.approx_casualty_percentiles(load_documents(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent cities, provinces and groups, with a bounded count error."""
    return sketches.approx_frequent_values(load_documents(spark, data_dir))


def stratified_preview_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a small weighted sample, stratified to cover every region and severity band."""
    return sketches.stratified_preview_sample(load_documents(spark, data_dir))


def location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit twenty location clusters and assign each incident to the nearest centre."""
    return centres.location_clusters(load_documents(spark, data_dir))


def classify_attack_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the attack type of recent and unlabelled incidents, training on earlier summaries."""
    return attack_type.classify_attack_type(load_documents(spark, data_dir))


def attribute_unknown_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely known group for each unattributed incident."""
    return attribution.attribute_unknown_groups(load_documents(spark, data_dir))


def predict_severe_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of High or Critical severity without using casualty counts."""
    return casualties.predict_severe_incidents(load_documents(spark, data_dir))


def estimate_missing_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate casualties for recent incidents and for those without usable counts."""
    return casualties.estimate_missing_casualties(load_documents(spark, data_dir))


def forecast_monthly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each region's monthly incidents for 2023, alongside the actual counts."""
    return forecast.forecast_monthly_incidents(load_documents(spark, data_dir))


def summary_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ten topics from the summaries and return their shares by year and region."""
    return topics.summary_topics(
        load_documents(spark, data_dir), load_stop_words(spark, data_dir)
    )


def unusual_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents with an anomalous combination of location, type, group and casualties."""
    return anomalies.unusual_incidents(load_documents(spark, data_dir))
