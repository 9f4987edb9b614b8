"""Swarm alerts for any order of arrival and after restarts, on made-up reports."""

import datetime as dt
import os
import random
import tempfile

from eventlake.streaming.jobs import StreamPaths
from eventlake.streaming.swarms import alerts, merged_groups, read_alerts, watch_swarms

HOUR = 3_600_000
FEATURES = ("id string, geometry struct<type string, coordinates array<double>>, properties struct<mag double, place string, "
            "time long, updated long, sig int, magType string, title string>, run_date date")


def report(event_id, hour, mag=None, lat=0.5, lon=180.0):
    properties = {"mag": mag, "place": None, "time": round(hour * HOUR), "updated": None, "sig": None, "magType": None, "title": None}
    return event_id, {"type": "Point", "coordinates": [lon, lat]}, properties, dt.date(1970, 1, 1)


def test_alerts_follow_late_reports_and_survive_restarts(spark):
    folder = tempfile.mkdtemp(prefix="eventlake-swarms-")
    paths = StreamPaths(f"{folder}/features", f"{folder}/alerts", f"{folder}/checkpoint")
    schema = spark.createDataFrame([], FEATURES).schema

    def after(*reports):
        spark.createDataFrame(list(reports), FEATURES).coalesce(1).write.mode("append").parquet(paths.source)
        watch_swarms(spark, paths, schema, least_events=3)  # a new start each time, on the kept progress
        hours = lambda ts: (ts - dt.datetime(1970, 1, 1)).total_seconds() / 3600
        return sorted((r.cell_lat, r.cell_lon, hours(r.start_ts), hours(r.end_ts), hours(r.alert_ts), r.event_count, r.max_mag)
                      for r in read_alerts(spark, paths.sink).collect())

    assert after(report("a", 1), report("b", 2), report("b", 3, 9.0), report("far", 2, lat=1.0)) == []
    assert after(report("c", 27), report("x", 90), report("y", 91), report("z", 92, 1.5)) == [
        (0, -180, 1, 27, 27, 3, 9.0), (0, -180, 90, 92, 92, 3, 1.5)]
    assert after(report("c", 27), report(None, 50), report("bad", 50, lat=91.0)) == [(0, -180, 1, 27, 27, 3, 9.0), (0, -180, 90, 92, 92, 3, 1.5)]
    assert after(report("d", 51), report("e", 70, lon=-180.0), report("c", 1.5)) == [(0, -180, 1, 92, 2, 8, 9.0)]
    assert os.listdir(paths.sink)


def test_groups_do_not_depend_on_the_order_of_reports():
    rng = random.Random(6)
    reports = [(second, second, {f"e{rng.randrange(60)}": second}, rng.choice([None, 1.0, 2.5])) for second in rng.sample(range(5000), 200)]
    whole = alerts(merged_groups(reports, 30), 4)
    for _ in range(5):
        rng.shuffle(reports)
        groups = []
        for start in range(0, 200, 17):
            groups = merged_groups(groups + reports[start:start + 17], 30)
        assert alerts(groups, 4) == whole
    assert whole
