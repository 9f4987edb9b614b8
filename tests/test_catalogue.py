"""Catalogue studies on small frames, against plain versions. All events and places are made up."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlake.operators.completeness import completeness, magnitude_counts
from eventlake.operators.components import connected_components
from eventlake.operators.declustering import declustered
from eventlake.operators.exposure import with_exposure
from eventlake.operators.history import catalogue_as_of, event_history
from eventlake.operators.proximity import SphereGrid
from eventlake.operators.sequences import event_sequences
from eventlake.operators import exposure
from eventlake.plans.layers import lake_latest_overall, lake_validated

START = dt.datetime(2024, 5, 1)
EVENTS = "event_id string, event_ts timestamp, latitude double, longitude double, mag double"


def distances(lat, lon, other_lat, other_lon):
    p, q = np.radians(lat)[:, None], np.radians(other_lat)[None]
    turn = np.radians(np.asarray(other_lon)[None] - np.asarray(lon)[:, None])
    term = np.sin((q - p) / 2) ** 2 + np.cos(p) * np.cos(q) * np.sin(turn / 2) ** 2
    return 2 * 6371 * np.arcsin(np.sqrt(np.clip(term, 0, 1)))


@pytest.fixture(scope="module")
def scattered():
    """A dense swarm, events on both sides of longitude 180 and around both poles, and chains of single ones."""
    rng = random.Random(11)
    hour = lambda h: START + dt.timedelta(seconds=round(h * 3600))
    rows = [(hour(rng.uniform(0, 30)), 10 + rng.gauss(0, 0.1), 20 + rng.gauss(0, 0.1)) for _ in range(1500)]
    rows += [(hour(rng.uniform(0, 900)), rng.uniform(-0.6, 0.6), rng.choice([-180.0, 180.0, 179.9, -179.8, 179.6])) for _ in range(200)]
    rows += [(hour(rng.uniform(0, 900)), side * rng.choice([90.0, 89.9, 89.7, 89.2]), rng.uniform(-180, 180)) for side in (1, -1) for _ in range(100)]
    rows += [(hour(i * 47.9), 50.0, i * 0.35) for i in range(40)] + [(hour(i * 48), -50.0, 5.0) for i in range(9)]
    return [(f"e{i}" if i else "", *row, rng.choice([None, round(rng.uniform(0, 6), 1)])) for i, row in enumerate(rows)]


def test_sequences_equal_all_pairs(spark, scattered):
    got = {r.event_id: tuple(r)[1:] for r in event_sequences(spark.createDataFrame(scattered, EVENTS)).collect()}
    lat, lon = (np.array([e[i] for e in scattered]) for i in (2, 3))
    time = np.array([e[1].timestamp() for e in scattered])
    close = (distances(lat, lon, lat, lon) <= 30) & (np.abs(time[:, None] - time) <= 48 * 3600)
    left, expected = set(range(len(scattered))), {}
    while left:
        group, edge = set(), {left.pop()}
        while edge:
            group |= edge
            edge = {int(j) for i in edge for j in np.flatnonzero(close[i])} - group
        left -= group
        mags = [m for i in group if (m := scattered[i][4]) is not None]
        names = [scattered[i][0] for i in group]
        expected |= dict.fromkeys(names, (min(names), len(names), max(mags, default=None)))
    assert got == expected
    assert len({v[0] for v in got.values()}) > 20


def test_a_circle_reaches_few_blocks_of_its_many_cells(spark):
    grid = SphereGrid(21.2)
    places = [(float(lat), float(lon)) for lat in range(-75, 76, 5) for lon in (*range(-180, 181, 9), 179.99)]
    cells = F.transform(grid.cells_around(F.col("lat"), F.col("lon"), 41.25), lambda c: grid.block(c["band"], c["cell"], 8))
    reached = spark.createDataFrame(places, "lat double, lon double").select(F.size(cells), F.size(F.array_distinct(cells))).collect()
    assert max(blocks for _, blocks in reached) <= 6
    assert sum(many for many, _ in reached) > 8 * sum(blocks for _, blocks in reached)


@pytest.mark.parametrize("task_positions", [7, 4096])
def test_exposure_equals_all_pairs(spark, scattered, monkeypatch, task_positions):
    monkeypatch.setattr(exposure, "TASK_POSITIONS", task_positions)
    rng = random.Random(2)
    places = [(rng.gauss(10, 0.3), rng.gauss(20, 0.3), rng.choice([None, 5, 1000])) for _ in range(60)]
    places += [(90.0, 0.0, 7), (90.0, 50.0, 8), (-89.9, -170.0, 1), (0.0, 180.0, 2), (0.0, 180.0, 3), (0.1, -179.9, 4), (95.0, 0.0, 9)]
    events = scattered[::6] + [("none", START, None, None, 1.0)]
    found = with_exposure(spark.createDataFrame(events, EVENTS), spark.createDataFrame(places, "lat double, lon double, population long"))
    got = {r.event_id: (r.place_count, r.population) for r in found.collect()}
    near = distances(*(np.array([e[i] for e in events[:-1]]) for i in (2, 3)), *(np.array([p[i] for p in places[:-1]]) for i in (0, 1))) <= 50
    expected = {e[0]: (int(n.sum()), sum(places[j][2] or 0 for j in np.flatnonzero(n))) for e, n in zip(events, near)}
    assert got == expected | {"none": (0, 0)}
    assert with_exposure(spark.createDataFrame(events, EVENTS), spark.createDataFrame([], "lat double, lon double, population long")
                         ).where("place_count = 0").count() == len(events)


def feature(event_id, run_date, updated, mag, sig=1, time=1_700_000_000_000):
    place = {"type": "Point", "coordinates": [1.0, 2.0, 3.0]}
    properties = {"mag": mag, "place": None, "time": time, "updated": updated, "sig": sig, "magType": None, "title": None}
    return event_id, place, properties, dt.date.fromisoformat(run_date)


FEATURES = ("id string, geometry struct<type string, coordinates array<double>>, properties struct<mag double, place string, "
            "time long, updated long, sig int, magType string, title string>, run_date date")


def test_a_revision_with_an_unreadable_time_never_wins(spark):
    rows = [feature("a", "2024-01-01", 1_700_000_000_000, 1.0), feature("a", "2024-01-01", 10**17, 2.0), feature("a", "2024-01-02", None, 3.0)]
    assert [r.mag for r in lake_latest_overall(spark.createDataFrame(rows, FEATURES)).collect()] == [1.0]


def test_history_shows_each_day_what_was_known(spark):
    rows = [feature("a", "2024-01-01", 100_000, 1.0), feature("a", "2024-01-02", 300_000, 1.0), feature("a", "2024-01-04", 200_000, 9.0),
            feature("a", "2024-01-05", 400_000, 2.0), feature("a", "2024-01-05", 400_000, 2.0), feature("a", "2024-01-07", 500_000, 1.0),
            feature("b", "2024-01-03", None, None), feature(None, "2024-01-01", 1, 1.0), feature("c", "2024-01-01", 1, 1.0, time=None)]
    day = lambda n: n and dt.date(2024, 1, n)
    history = event_history(lake_validated(spark.createDataFrame(rows, FEATURES))).cache()
    assert sorted((r.event_id, r.valid_from, r.valid_to, r.mag) for r in history.collect()) == [
        ("a", day(1), day(5), 1.0), ("a", day(5), day(7), 2.0), ("a", day(7), None, 1.0), ("b", day(3), None, None)]
    known = lambda n: sorted((r.event_id, r.mag) for r in catalogue_as_of(history, day(n)).collect())
    assert (known(2), known(4), known(6), known(9)) == (
        [("a", 1.0)], [("a", 1.0), ("b", None)], [("a", 2.0), ("b", None)], [("a", 1.0), ("b", None)])


def test_completeness_of_merged_counts(spark):
    mags = [1.15, 1.2, 1.24, 1.9, 1.9, 1.94, 2.5, -0.25, 4.0, None]
    parts = [magnitude_counts(spark.createDataFrame([(None, m) for m in part], "country string, mag double"), ["country"]) for part in (mags[::2], mags[1::2])]
    merged = parts[0].unionByName(parts[1]).groupBy("country", "magnitude").sum("events").withColumnRenamed("sum(events)", "events")
    (row,) = completeness(merged, ["country"]).collect()
    assert (row.country, row.event_count, row.completeness_mag, row.complete_count) == (None, 9, 1.9, 5)
    assert math.isclose(row.b_value, math.log10(math.e) / ((1.9 * 3 + 2.5 + 4.0) / 5 - 1.9 + 0.05))


def test_components_of_a_long_chain(spark):
    links = [(f"n{i:03}", f"n{i + 1:03}") for i in range(200)] + [("x", "x"), ("z", "y"), ("y", "z")]
    random.Random(1).shuffle(links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a string, b string")).collect()}
    assert got == {f"n{i:03}": "n000" for i in range(201)} | {"y": "y", "z": "y"}
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_declustering_equals_the_sequential_rule(spark, scattered):
    rng = random.Random(4)
    events = [(*e[:4], e[4] and rng.choice([e[4], 2.0, 6.5, 7.1 if rng.random() < 0.05 else 1.0])) for e in scattered[::2]]
    got = {r.event_id: r.mainshock_id for r in declustered(spark.createDataFrame(events, EVENTS)).collect()}
    events.sort(key=lambda e: (e[4] is None, -(e[4] or 0), e[1], e[0]))
    lat, lon = (np.array([e[i] for e in events]) for i in (2, 3))
    time, apart = np.array([e[1].timestamp() for e in events]), distances(lat, lon, lat, lon)
    expected = {}
    for i, (name, *_, mag) in enumerate(events):
        if name in expected:
            continue
        expected[name] = name
        if mag is not None:
            days = 10 ** (0.5409 * mag - 0.547) if mag < 6.5 else 10 ** (0.032 * mag + 2.7389)
            later = time - time[i]
            for j in np.flatnonzero((apart[i] <= 10 ** (0.1238 * mag + 0.983)) & (later >= 0) & (later <= days * 86_400)):
                expected.setdefault(events[j][0], name)
    assert got == expected
    assert 50 < len(set(got.values())) < len(got) / 2
