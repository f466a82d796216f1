"""Named geospatial queries on incident locations."""

from pyspark.sql import DataFrame, SparkSession

from tocsin.operators import geo, proximity, watch_areas
from tocsin.sources.tables import load_documents, load_table


def geo_grid_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incident counts, casualties and centres per grid cell at three zoom levels."""
    return geo.geo_grid_heatmap(load_documents(spark, data_dir))


def geo_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge dense grid cells into hotspots of arbitrary shape."""
    return geo.geo_hotspots(load_documents(spark, data_dir))


def misplaced_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents located more than 200 km from their city's typical coordinates."""
    return geo.misplaced_coordinates(load_documents(spark, data_dir))


def watch_area_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incidents and casualties within each watch area."""
    areas = load_table(spark, data_dir, "watch_areas")
    return watch_areas.watch_area_totals(load_documents(spark, data_dir), areas)


def nearest_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five incidents nearest to the centre of each watch area."""
    areas = load_table(spark, data_dir, "watch_areas")
    return watch_areas.nearest_incidents(load_documents(spark, data_dir), areas)


def near_repeat_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each incident to those within 5 km in the preceding fourteen days."""
    return proximity.near_repeat_incidents(load_documents(spark, data_dir))


def same_incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records with different ids that probably describe the same incident or episode."""
    return proximity.same_incident_clusters(load_documents(spark, data_dir))
