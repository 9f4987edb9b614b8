"""The package job with its fetch, magnitude summaries, merged gold and the field profile, on made-up rows."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventlake.operators.schema_profile import line_fields, schema_profile
from eventlake.plans.magnitude_summaries import percentiles, read_summaries, store_summaries
from eventlake.plans.served_merge import COLUMNS, merge_served

DAY = dt.date(2024, 3, 5)


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="eventlake-reports-")


def answer(*mags):
    midnight = 1_709_510_400_000  # 2024-03-04
    features = [{"id": f"e{i}", "properties": {"mag": m, "time": midnight + i}} for i, m in enumerate(mags)]
    return [(200, json.dumps({"features": features}))]


def requests(spark, *rows):
    """Package requests (id, day, answers), made one hour after the other."""
    made = [(i, "package", day, None, dt.datetime(2024, 3, 6, i), answers) for i, day, answers in rows]
    return spark.createDataFrame(made, "request_id long, profile string, today date, lookback_days int, requested_at timestamp, "
                                       "answers array<struct<status int, body string>>")


def test_summaries_merge_and_a_reloaded_run_replaces_its_own(spark, folder):
    event = lambda day, country, mag: (dt.date(2024, 1 + day // 28, 1 + day % 28), country, mag)
    rows = [event(day, country, float(i % 1000)) for day in (0, 1, 30) for country in ("XA", None) for i in range(3000)]
    frame = lambda rows: spark.createDataFrame(rows, "run_date date, country_code string, mag double")
    store_summaries(frame([*rows, event(0, "XA", None), event(0, "XA", float("nan"))]), folder)
    monthly = lambda: {(r.month.month, r.country_code): tuple(r)[2:] for r in percentiles(
        read_summaries(spark, folder), month=F.trunc("run_date", "month")).collect()}
    first = monthly()
    assert {k: v[0] for k, v in first.items()} == {(1, "XA"): 6000, (1, None): 6000, (2, "XA"): 3000, (2, None): 3000}
    for _, *found in first.values():
        assert all(abs(value - 1000 * share) <= 10 for value, share in zip(found, (0.5, 0.95, 0.99)))
    store_summaries(frame([event(30, "XA", 5.0)]), folder, runs=[event(30, None, None)[0]])
    second = monthly()
    assert second.pop((2, "XA")) == (1, 5.0, 5.0, 5.0)
    assert second == {k: v for k, v in first.items() if k[0] == 1}


def test_merged_gold_and_quarantine(spark, folder):
    at = dt.datetime(2024, 1, 1, 12, 0, 0, 900_000)
    row = lambda key, day, loader="lake", time=at, lat=1.0, lon=2.0, mag=3.0, label=" MEDIUM ": (
        key, time, None, lon, lat, mag, "XA", label, loader, dt.date(2024, 1, day))
    rows = [row("a", 1), row("a", 2, "append"), row("a", 2, mag=4.0), row("a", 2, mag=4.0), row("", 1, label="other", mag=float("nan")),
            row(None, 1), row("b", 1, time=dt.datetime(1970, 1, 1, 0, 0, 0, 5)), row("c", 1, lat=90.01), row("d", 1, "append", lat=0.0, lon=0.0),
            row("e", 1, lat=0.0, lon=0.0)]
    served = spark.createDataFrame(rows, "event_id string, event_ts timestamp, event_date date, longitude double, latitude double, mag double, "
                                         "country_code string, sig_class string, loader string, run_date date")
    report = merge_served(served, folder)
    assert (report.read, report.rejected, report.superseded, report.kept) == (10, 4, 3, 3)
    events = spark.read.parquet(f"{folder}/events")
    assert events.columns == COLUMNS
    got = {r.event_id: (r.mag, r.sig_class, r.loader, r.event_ts.microsecond, r.event_date) for r in events.collect()}
    day = dt.date(2024, 1, 1)
    assert got == {"a": (4.0, "Moderate", "lake", 0, day), "": (None, None, "lake", 0, day), "e": (3.0, "Moderate", "lake", 0, day)}
    reasons = {r.reason: r.sig_class for r in spark.read.parquet(f"{folder}/quarantine").collect()}
    assert reasons == dict.fromkeys(["null_id", "zero_time", "bad_position", "filled_position"], " MEDIUM ")
    again = os.path.join(folder, "again")
    assert merge_served(events, again).superseded == 0
    assert sorted(map(str, spark.read.parquet(f"{again}/events").collect())) == sorted(map(str, events.collect()))


def test_field_profile(spark):
    line = '{"a": [1, 2.0, [true, {"B": null}]], "a": "1", "c.d": {}, "e": 1e3, "f": -0}'
    fields = {("a", "array"), ("a", "string"), ("a[]", "integer"), ("a[]", "decimal"), ("a[]", "array"), ("a[][]", "boolean"),
              ("a[][]", "object"), ("a[][].B", "null"), ("c.d", "object"), ("e", "decimal"), ("f", "integer")}
    assert line_fields(line) == fields
    assert not any(map(line_fields, [None, "", "[]", "null", '{"a": NaN}', '{"a": 1', "<html>", '"{}"', "{}"]))
    days = [dt.date(2024, 1, d) for d in (3, 1, 2)]
    rows = [(days[0], line), (days[1], '{"e": 5e0, "e": 6.5}'), (days[2], '{"e": 5e0}'), (days[2], '{"e": 5e0}'), (days[0], "[]")]
    got = {(r.path, r.json_type): tuple(r)[2:] for r in schema_profile(spark.createDataFrame(rows, "run_date date, line string").repartition(3)).collect()}
    assert got == dict.fromkeys(fields, (1, days[0], days[0])) | {("e", "decimal"): (4, days[1], days[0])}
