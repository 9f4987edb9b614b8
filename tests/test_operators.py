"""Operator-level tests on small frames built here, including the odd rows each rule exists for."""

import datetime as dt
import json

from pyspark.sql import functions as F

from eventlake.functions import classes, jsontext, numbers, times
from eventlake.operators import flatten, revisions, validate
from eventlake.plans import layers
from eventlake.sources.features import explode_features, features_from_lines

FEATURE = {  # made up
    "id": "zz0000042",
    "type": "Feature",
    "properties": {"mag": 3.7, "time": 1_706_000_400_000, "sig": 211, "title": "Tremor off Port Vale", "place": "Port Vale"},
    "geometry": {"type": "Point", "coordinates": [151.25, -6.5, 33.0]},
}


def _payload(spark, features):
    return spark.createDataFrame([(json.dumps({"type": "FeatureCollection", "features": features}),
                                   dt.date(2024, 10, 27))], "body string, run_date date")


def test_empty_features_give_no_rows(spark):
    entries = explode_features(_payload(spark, []), keep=["run_date"])
    out = layers.package_silver_from_lines(entries, "feature")
    assert out.count() == 0 and len(out.columns) == 11


def test_feature_count_of_bodies(spark):
    bodies = [json.dumps({"features": [1, 2]}), json.dumps([1, 2, 3]), "{}", None, "{\"features\": [1,", "<html>"]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [r[0] for r in df.select(jsontext.feature_count("body")).collect()] == [2, 3, 0, 0, 0, 0]


def test_significance_classes(spark):
    df = spark.createDataFrame([(v,) for v in [0, 100, 101, 500, 501, None]], "sig int")
    upper = [r[0] for r in df.select(classes.sig_class("sig", closed="upper")).collect()]
    lower = [r[0] for r in df.select(classes.sig_class("sig", closed="lower")).collect()]
    assert upper == ["Low", "Low", "Moderate", "Moderate", "High", None]
    assert lower == ["Low", "Moderate", "Moderate", "High", "High", "High"]


def test_class_labels(spark):
    labels = ["LOW", "Medium", "moderate", "High", " High", "", "Unknown", None]
    df = spark.createDataFrame([(v,) for v in labels], "sig_class string")
    assert [r[0] for r in df.select(classes.class_match("sig_class")).collect()] == [
        "low", "medium", "medium", "high", None, None, None, None]


def test_time_texts(spark):
    df = spark.createDataFrame([(1730000000000,), (1730000000123,), (None,), (-1,)], "ms long")
    out = df.select(times.epoch_ms_to_iso("ms"), times.epoch_ms_to_date("ms")).collect()
    assert out[0][0] == "2024-10-27T03:33:20+00:00"
    assert out[1][0] == "2024-10-27T03:33:20.123000+00:00"
    assert out[2][0] is None
    assert out[3] == ("1969-12-31T23:59:59.999000+00:00", dt.date(1969, 12, 31))
    far = spark.createDataFrame([(253402300800000,), (-62135596800001,)], "ms long")
    assert [r[0] for r in far.select(times.epoch_ms_to_iso("ms")).collect()] == [None, None]


def test_seconds_truncate_toward_zero(spark):
    df = spark.createDataFrame([(1730000000999,), (-1500,)], "ms long")
    out = [r[0] for r in df.select(F.unix_millis(times.epoch_ms_to_seconds("ms"))).collect()]
    assert out == [1730000000000, -1000]


def test_lenient_numbers(spark):
    raw = ["4.2", " 4.2 ", "n/a", "", None, "1e3", "1d", "NaN", "Infinity", "1e400", "-.5"]
    df = spark.createDataFrame([(v,) for v in raw], "raw string")
    got = [r[0] for r in df.select(numbers.to_number("raw")).collect()]
    assert got == [4.2, 4.2, None, None, None, 1000.0, None, None, None, None, -0.5]
    ints = ["250", "250.9", "-250.9", "2147483648", "x"]
    df = spark.createDataFrame([(v,) for v in ints], "raw string")
    assert [r[0] for r in df.select(numbers.to_int("raw")).collect()] == [250, 250, -250, None, None]


def _lines(spark, objs, run="2024-01-02"):
    rows = [(json.dumps(o) if not isinstance(o, str) else o, dt.date.fromisoformat(run)) for o in objs]
    return spark.createDataFrame(rows, "line string, run_date date")


def _feature(i, updated, lat=34.2, time=1730000000000, mag=4.2):
    f = json.loads(json.dumps(FEATURE))
    f["id"] = i
    f["geometry"]["coordinates"][1] = lat
    f["properties"].update(updated=updated, time=time, mag=mag)
    return f


def test_lake_silver_rules(spark):
    objs = [
        _feature("a", 1000, mag="4.2"),              # numeric text magnitude is read
        _feature("a", 2000, lat=91.0),               # newer but invalid: the older revision wins
        _feature("b", None),
        _feature("b", 5000),                          # a revision time beats a missing one
        _feature("c", 7100), _feature("c", 7900),     # same second: the greater milliseconds win
        _feature(None, 1), _feature("", 1),           # null id drops, empty id stays
        _feature("d", 1, time=None),                  # no event time: dropped
        "[]", "{\"truncated\": ", "null",
    ]
    silver = layers.lake_silver_from_lines(_lines(spark, objs))
    got = {r.event_id: r for r in silver.collect()}
    assert set(got) == {"a", "b", "c", ""}
    assert got["a"].latitude == 34.2 and got["a"].mag == 4.2
    assert got["b"].updated_ts is not None
    assert got["c"].updated_ts == dt.datetime(1970, 1, 1, 0, 0, 7)
    again = revisions.latest_revision_per_run(
        layers.lake_validated(features_from_lines(_lines(spark, objs), "line", keep=["run_date"])))
    assert again.count() == 4


def test_rejection_reasons(spark):
    objs = [_feature(None, 1, lat=95.0), _feature("x", 1, lat=95.0), _feature("y", 1, time=None), _feature("z", 1)]
    flat = flatten.flatten_lake(features_from_lines(_lines(spark, objs), "line", keep=["run_date"]))
    reasons = {r.event_id: r.reason for r in validate.rejected_rows(flat).collect()}
    assert reasons == {None: "null_id", "x": "bad_position", "y": "null_time"}


def test_window_law(spark):
    df = spark.createDataFrame([(ms,) for ms in range(0, 5 * 86_400_000, 3_600_000)] + [(None,)], "time long")
    a, b, c = "1970-01-01", "1970-01-03", "1970-01-05"
    left = validate.events_in_window(df, a, b, "time").collect()
    right = validate.events_in_window(df, b, c, "time").collect()
    whole = validate.events_in_window(df, a, c, "time").collect()
    assert sorted(left + right) == sorted(whole) and not set(left) & set(right)


def test_magnitude_floor(spark):
    df = spark.createDataFrame([(0.0,), (-1.0,), (None,), (float("nan"),), (2.5,)], "mag double")
    assert sorted(r[0] for r in validate.min_magnitude(df, 0, "mag").collect()) == [0.0, 2.5]
    assert validate.min_magnitude(df, None, "mag").count() == 5


def test_events_since_excludes_midnight(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 7, 1),), (dt.datetime(2024, 7, 1, 0, 0, 1),),
                                (dt.datetime(1970, 1, 1),)], "event_ts timestamp")
    assert validate.events_since(df, "2024-07-01").count() == 1


def test_fill_missing(spark):
    df = spark.createDataFrame([("a", None, None, None, None, None)],
                               "id string, longitude double, latitude double, elevation double, time long, updated long")
    r = flatten.fill_missing(df).collect()[0]
    assert (r.longitude, r.latitude, r.time, r.updated, r.elevation) == (0.0, 0.0, 0, None, None)
