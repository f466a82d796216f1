"""Named reports and trends over the stored incidents."""

from pyspark.sql import DataFrame, SparkSession

from tocsin.jobs.report import build_store_report
from tocsin.operators import reports, trends
from tocsin.sources.tables import load_documents, table_path


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the overview and all six grouped reports from a single snapshot of the store."""
    return build_store_report(spark, table_path(data_dir, "incident_docs"))


def terms_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifty most frequent years and ten most frequent countries, plus the remainder."""
    return reports.terms_buckets(
        load_documents(spark, data_dir), {"iyear": 50, "country_txt": 10}
    )


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, year range and distinct country, region and attack type counts."""
    return reports.dataset_overview(load_documents(spark, data_dir))


def incidents_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per year."""
    return reports.incidents_by_year(load_documents(spark, data_dir))


def incidents_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per calendar month, across all years."""
    return reports.incidents_by_month(load_documents(spark, data_dir))


def casualties_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum killed and wounded per region, in descending order."""
    return reports.casualties_by_region(load_documents(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten countries with the most incidents."""
    return reports.top_countries(load_documents(spark, data_dir))


def attack_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight most frequent attack types and each one's share of their combined total."""
    return reports.attack_type_share(load_documents(spark, data_dir))


def deadliest_attack_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five attack types with the most killed and wounded."""
    return reports.deadliest_attack_types(load_documents(spark, data_dir))


def severity_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of severity bands per region and year."""
    return reports.severity_by_region_year(load_documents(spark, data_dir))


def place_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up incidents, killed and wounded at every level from city to global total."""
    return reports.place_rollup(load_documents(spark, data_dir))


def worst_incidents_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five incidents with the most casualties in each country."""
    return reports.worst_incidents_per_country(load_documents(spark, data_dir))


def group_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each named group's activity, casualties, years, reach and most common attack type."""
    return reports.group_profiles(load_documents(spark, data_dir))


def attack_target_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate attack and target types, with marginal totals and rates of the three flags."""
    return reports.attack_target_crosstab(load_documents(spark, data_dir))


def incident_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's date range, allowing for unknown months and days."""
    return trends.incident_dates(load_documents(spark, data_dir))


def country_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a yearly series per country, with year-over-year change, running total and rank."""
    return trends.country_year_trend(load_documents(spark, data_dir))


def monthly_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly series per region, with a twelve-month moving average."""
    return trends.monthly_histogram(load_documents(spark, data_dir))


def country_month_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which a country's incident count spikes above its prior twelve-month mean."""
    return trends.country_month_spikes(load_documents(spark, data_dir))


def group_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each named group's incidents into campaigns, split at gaps of over 90 days."""
    return trends.group_campaigns(load_documents(spark, data_dir))
