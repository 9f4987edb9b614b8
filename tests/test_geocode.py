"""Nearest-place lookup: reference example, edge positions, ties, and agreement with brute force."""

import numpy as np
import pandas as pd
import pytest

from eventlake.operators import geocode

# A made-up gazetteer for the test: a few capitals, twin places and places near the poles and
# on both sides of longitude 180.
PLACES = [
    (1, "Paris", "FR", 48.8566, 2.3522),
    (2, "London", "GB", 51.5074, -0.1278),
    (3, "Berlin", "DE", 52.52, 13.405),
    (4, "Madrid", "ES", 40.4168, -3.7038),
    (10, "West of 180", "QA", 0.0, 179.9),
    (11, "East of -180", "QB", 0.0, -179.8),
    (20, "North", "QN", 89.9, 10.0),
    (30, "Twin high id", "QT", -30.0, 30.0),
    (29, "Twin low id", "QS", -30.0, 30.0),
    (40, "No code", None, -60.0, -60.0),
]


@pytest.fixture(scope="module")
def places(spark):
    return spark.createDataFrame(PLACES, "place_id long, name string, cc string, lat double, lon double")


def _codes(spark, places, points, metric="great_circle"):
    """(place_id, cc) for each point in turn; None for one that is not looked up."""
    df = spark.createDataFrame(points, "latitude double, longitude double")
    found = {(r.latitude, r.longitude): (r.place_id, r.cc) for r in geocode.nearest_places(df, places, metric).collect()}
    return [found.get(point) for point in points]


def test_a_point_south_of_paris_is_in_france(spark, places):
    assert _codes(spark, places, [(48.25, 2.5)]) == [(1, "FR")]


def test_edges(spark, places):
    points = [(None, 2.0), (0.0, -179.95), (0.0, 179.95), (90.0, -170.0), (-30.0, 30.0), (-61.0, -61.0),
              (91.0, 0.0), (0.0, 181.5)]
    got = _codes(spark, places, points)
    assert got[0] is None
    assert got[1][0] == 10 or got[1][0] == 11  # both sides of 180 are searched
    assert got[2][0] == 10
    assert got[3] == (20, "QN")               # at the pole longitude does not matter
    assert got[4] == (29, "QS")               # twins: the smaller place_id
    assert got[5] == (40, None)               # a place without a code still matches
    assert got[6] is None and got[7] is None


def test_wrap_across_180(spark, places):
    # 179.95 E is 0.05 degrees from 179.9 E and 0.25 degrees from 179.8 W.
    assert _codes(spark, places, [(0.0, 179.95)])[0][0] == 10
    # 179.85 W is 0.05 from 179.8 W but 0.25 from 179.9 E across the antimeridian.
    assert _codes(spark, places, [(0.0, -179.85)])[0][0] == 11


def test_planar_has_no_wrap(spark, places):
    # Flat distance does not wrap: 179.95 W is nearer to 179.8 W than to 179.9 E.
    assert _codes(spark, places, [(0.0, -179.95)], "planar")[0][0] == 11


def _brute(lat, lon, places, metric):
    if metric == "great_circle":
        key = np.floor(geocode.haversine_term(lat, lon, places["lat"], places["lon"]) * 1e12 + 0.5)
    else:
        key = np.sqrt((lat - places["lat"]) ** 2 + (lon - places["lon"]) ** 2)
    return places["place_id"].to_numpy()[np.lexsort((places["place_id"], key))[0]]


@pytest.mark.parametrize("metric", ["great_circle", "planar"])
def test_search_over_many_blocks_equals_brute_force(spark, monkeypatch, metric):
    monkeypatch.setattr(geocode, "BLOCK_PLACES", 100)
    monkeypatch.setattr(geocode, "TASK_POSITIONS", 200)
    rng = np.random.default_rng(7)
    spread, crowd = rng.uniform(-1, 1, (1500, 2)) * [90, 180], rng.normal([40, 179.99], 0.01, (500, 2)).clip(-180, 180)
    edges = np.array([[90, 0], [90, 50], [-90, 180], [0, 180], [0, -180], [40, -180]], dtype=float)
    at = np.concatenate([spread.round(1), crowd.round(3), edges, crowd[:50].round(3)])
    places = pd.DataFrame({"place_id": rng.permutation(len(at)), "cc": "QX", "lat": at[:, 0], "lon": at[:, 1]})
    asked = np.concatenate([rng.uniform(-1, 1, (800, 2)) * [90, 180], rng.normal([40, 179.9], 0.1, (800, 2)).clip(-180, 180),
                            at[:100], edges])
    got = geocode.nearest_places(spark.createDataFrame(pd.DataFrame(asked, columns=["latitude", "longitude"])),
                                 spark.createDataFrame(places), metric).collect()
    assert len(got) == len(np.unique(asked, axis=0))
    assert [r.place_id for r in got] == [_brute(r.latitude, r.longitude, places, metric) for r in got]


def test_country_code_keeps_every_row(spark, places):
    rows = spark.createDataFrame([(1, 48.8, 2.3), (2, 48.8, 2.3), (3, None, 2.3), (4, 95.0, 2.3), (5, -61.0, -61.0)],
                                 "id int, latitude double, longitude double")
    got = {r.id: r.country_code for r in geocode.with_country_code(rows, places).collect()}
    assert got == {1: "FR", 2: "FR", 3: None, 4: None, 5: None}
    assert {r.country_code for r in geocode.with_country_code(rows, places.limit(0)).collect()} == {None}


def test_a_search_looks_only_at_places_nearby(monkeypatch):
    rng = np.random.default_rng(5)
    scattered = lambda n: (np.degrees(np.arcsin(rng.uniform(-1, 1, n))), rng.uniform(-180, 180, n))
    (lat, lon), (at_lat, at_lon) = scattered(20_000), scattered(3_000)
    places = pd.DataFrame({"place_id": range(len(lat)), "lat": lat, "lon": lon, "cc": "XA", "curve": (lat // 5 + 90) * 1000 + lon // 5})
    compared, distances = [], geocode.box_distances
    monkeypatch.setattr(geocode, "box_distances", lambda p, low, high: compared.append(len(p) * len(low)) or distances(p, low, high))
    found = geocode.search_block(pd.DataFrame({"latitude": at_lat, "longitude": at_lon}), places, "great_circle")
    nearest = {at: int(geocode.haversine_term(*at, lat, lon).argmin()) for at in zip(at_lat, at_lon)}
    assert {(r.latitude, r.longitude): r.place_id for r in found.itertuples()} == nearest
    assert sum(compared) < len(at_lat) * len(lat) / geocode.LEAF / 3
