"""Test spatial searches against brute force at the poles, the antimeridian and in dense areas."""

import math
import random

import pytest

from tests.builders import documents, make_df, make_point, collect_sorted_tuples
from tocsin.operators import close_sites, geo, proximity, watch_areas

PLACES = [(10.0, 20.0), (-17.0, 180.0), (90.0, 0.0), (0.0, 0.0)]


def distance_km(a, b):
    lat_a, lat_b, delta_lon = map(
        math.radians, (a["lat"], b["lat"], b["lon"] - a["lon"])
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin(delta_lon / 2) ** 2
    return (
        2
        * 6371
        * math.asin(math.sqrt(min(1, math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)))
    )


def is_within(a, b, radius_km):
    return distance_km(a["location"], b["location"]) <= radius_km


@pytest.fixture(scope="module")
def crowds():
    """Generate incidents around four locations on a few dates, about a third at the same point."""
    rng = random.Random(5)

    def make_random_location():
        if rng.random() < 1 / 3:
            return make_point(*PLACES[0])
        lat, lon = rng.choice(PLACES)
        stddev = rng.choice([0.002, 0.03, 0.1])
        lon = rng.uniform(-180, 180) if lat == 90 else lon + rng.gauss(0, stddev)
        return make_point(lat - abs(rng.gauss(0, stddev)), (lon + 180) % 360 - 180)

    return [
        {
            "eventid": f"e{i:03d}",
            "iyear": 2020,
            "imonth": 1,
            "iday": rng.choice([1, 2, 3, 15, 16, 30]),
            "attacktype1_txt": rng.choice(["a", "a", "a b"]),
            "targtype1_txt": rng.choice(["b c", "b c", "c"]),
            "location": make_random_location(),
        }
        for i in range(900)
    ]


@pytest.fixture(
    params=[(1000, 1000), (3, 1000), (3, 6)], ids=["joined", "in blocks", "split"]
)
def cell_sizes(request, monkeypatch):
    monkeypatch.setattr(close_sites, "SPARSE_SITES", request.param[0])
    monkeypatch.setattr(close_sites, "BLOCK_SITES", request.param[1])


def test_near_repeats_match_brute_force(spark, crowds, cell_sizes):
    expected = []
    for incident in crowds:
        day_gaps = [
            incident["iday"] - other["iday"]
            for other in crowds
            if is_within(incident, other, 5)
        ]
        day_gaps = [gap for gap in day_gaps if 1 <= gap <= 14]
        expected.append(
            (incident["eventid"], len(day_gaps), min(day_gaps, default=None))
        )
    result = proximity.near_repeat_incidents(documents(spark, *crowds))
    assert (
        collect_sorted_tuples(result, "eventid", "forerunners", "days_since_last")
        == expected
    )


def test_same_incident_clusters_match_brute_force(spark, crowds, cell_sizes):
    def is_linked(a, b):
        same_types = all(
            a[field] == b[field] for field in ("attacktype1_txt", "targtype1_txt")
        )
        return same_types and abs(a["iday"] - b["iday"]) <= 1 and is_within(a, b, 1.5)

    expected, unvisited = [], list(crowds)
    while unvisited:
        cluster = [unvisited.pop(0)]
        for member in cluster:
            cluster += [other for other in unvisited if is_linked(member, other)]
            unvisited = [other for other in unvisited if not is_linked(member, other)]
        if len(cluster) > 1:
            expected += [
                (m["eventid"], cluster[0]["eventid"], len(cluster)) for m in cluster
            ]
    result = proximity.same_incident_clusters(documents(spark, *crowds))
    assert collect_sorted_tuples(result) == sorted(expected)


@pytest.fixture(scope="module")
def areas():
    centres = [*PLACES, (-17.0, -179.95), (89.9, 170.0), (-10.0, -160.0), (-90.0, 0.0)]
    radii = [0.0, 0.3, 4.0, 17.0, 3000.0, 25_000.0]
    circles = [
        make_point(*centre) | {"radius_km": radius}
        for centre in centres
        for radius in radii
    ]
    return [circle | {"area_id": area_id} for area_id, circle in enumerate(circles)]


def test_watch_area_totals_match_brute_force_for_any_radius(spark, crowds, areas):
    areas_df = make_df(spark, "watch_areas", areas)
    result = watch_areas.watch_area_totals(documents(spark, *crowds), areas_df)
    assert collect_sorted_tuples(result, "area_id", "incidents") == [
        (
            a["area_id"],
            sum(distance_km(a, i["location"]) <= a["radius_km"] for i in crowds),
        )
        for a in areas
    ]


@pytest.mark.parametrize("stored", [3, 900])
def test_nearest_incidents_match_brute_force_at_any_distance(
    spark, crowds, areas, stored
):
    incidents, expected = crowds[:stored], []
    for area in areas:
        ranked = sorted(
            (round(distance_km(area, incident["location"]), 6), incident["eventid"])
            for incident in incidents
        )
        expected += [
            (area["area_id"], rank, eventid)
            for rank, (_, eventid) in enumerate(ranked[:5], 1)
        ]
    areas_df = make_df(spark, "watch_areas", areas)
    result = watch_areas.nearest_incidents(documents(spark, *incidents), areas_df)
    assert collect_sorted_tuples(result, "area_id", "position", "eventid") == expected


def test_hotspot_connects_diagonal_cells_across_antimeridian(spark):
    hotspot_points = [(0.1, 179.9), (0.3, 180.0), (0.3, -179.6), (0.3, -179.1)]
    rows = [
        {"location": make_point(*point)}
        for point in hotspot_points * 3 + [(0.3, -179.3)] * 2
    ]
    assert collect_sorted_tuples(geo.geo_hotspots(documents(spark, *rows))) == [
        (0, 719, 3, 0, 719, 3, 9),
        (1, -720, 3, 0, 719, 3, 9),
        (1, -719, 3, 0, 719, 3, 9),
        (1, -717, 3, 1, -717, 1, 3),
    ]
