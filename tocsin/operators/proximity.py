"""Spatiotemporal proximity: near-repeat analysis and incident clustering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    date_from_unix_date,
    length,
    unix_date,
)

from tocsin.functions import geo
from tocsin.functions.coercion import or_zero
from tocsin.functions.dates import incident_date
from tocsin.operators.close_sites import ProximityCriteria, aggregate_nearby_records
from tocsin.operators.geo import filter_valid_locations
from tocsin.operators.graph import connected_components
from tocsin.operators.skew import lookup_join, with_group_totals
from tocsin.scratch import materialize

_SITE_KEYS = ("day", "lat", "lon")


def _select_dated_points(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    dated = filter_valid_locations(documents).withColumn(
        "day", unix_date(incident_date())
    )
    return dated.select("eventid", *keep, "day", "lat", "lon").dropna()


def _total_and_latest(matches: DataFrame) -> DataFrame:
    return matches.groupBy(*_SITE_KEYS).agg(
        F.sum("records").alias("records"), F.max("label").alias("label")
    )


def near_repeat_incidents(
    documents: DataFrame, radius_km: float = 5.0, lookback_days: int = 14
) -> DataFrame:
    """Count nearby incidents in the ``lookback_days`` before each dated, geocoded incident.

    ``days_since_last`` is the number of days since the most recent match.
    """
    points = _select_dated_points(documents)
    site_counts = points.groupBy(*_SITE_KEYS).agg(count("*").alias("records"))
    sites = materialize(site_counts.withColumns(geo.position()), "sites")
    criteria = ProximityCriteria(radius_km, min_days=1, max_days=lookback_days)
    repeats = aggregate_nearby_records(
        sites, criteria, ["lat", "lon"], label="day", summarise=_total_and_latest
    )
    return lookup_join(
        points, materialize(repeats, "repeats"), _SITE_KEYS, "left"
    ).select(
        "eventid",
        date_from_unix_date("day").alias("incident_date"),
        or_zero("records").alias("forerunners"),
        (col("day") - col("label")).alias("days_since_last"),
    )


def _distinct_links(matches: DataFrame) -> DataFrame:
    return (
        matches.filter(col("node") != col("label")).select("node", "label").distinct()
    )


def _clique_key(match_cols: Sequence[str], radius_km: float) -> Column:
    """Build a node ID from the day, a grid cube smaller than the radius, and ``match_cols``.

    Records sharing this key are all linked to each other, so they collapse into a single node.
    The day comes first so that the IDs of linked nodes sort close together.
    """
    key_parts = [part for name in match_cols for part in (length(name), col(name))]
    return concat_ws(" ", "day", geo.cube(radius_km / 2).cast("string"), *key_parts)


def same_incident_clusters(
    documents: DataFrame, radius_km: float = 1.5, max_days: int = 1
) -> DataFrame:
    """Cluster records that probably describe the same incident or episode.

    Two records are linked if they have the same attack and target type and are at most
    ``max_days`` and ``radius_km`` apart. Each cluster is a connected component, identified by its
    minimum event ID. Single-record clusters are omitted.
    """
    match_cols = ("attacktype1_txt", "targtype1_txt")
    points = _select_dated_points(documents, match_cols).withColumns(geo.position())
    points = points.withColumn("node", _clique_key(match_cols, radius_km))
    sites = materialize(
        points.groupBy("node", *match_cols, "day", *geo.AXES).agg(
            count("*").alias("records"), F.min("eventid").alias("first_id")
        ),
        "sites",
    )
    criteria = ProximityCriteria(
        radius_km, min_days=0, max_days=max_days, same=match_cols
    )
    edges = aggregate_nearby_records(
        sites, criteria, ["node"], label="node", summarise=_distinct_links
    )
    components = connected_components(materialize(edges.toDF("node", "other"), "links"))
    nodes = (
        sites.groupBy("node")
        .agg(F.sum("records").alias("records"), F.min("first_id").alias("first_id"))
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    aggregations = {
        "cluster_id": (F.min, "first_id"),
        "cluster_size": (F.sum, "records"),
    }
    clustered = materialize(
        with_group_totals(nodes, ["component"], "node", aggregations)
        .filter(col("cluster_size") > 1)
        .select("node", *aggregations),
        "clusters",
    )
    return lookup_join(points.select("eventid", "node"), clustered, ["node"]).drop(
        "node"
    )
