"""Jobs over several loads: the keyed event table, reloaded runs that become empty, absurd times."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventlake.functions.times import epoch_ms_to_seconds, epoch_ms_to_timestamp
from eventlake.plans import event_table, feed_run, lake
from eventlake.plans.layers import lake_validated
from eventlake.sources.features import features_from_lines
from eventlake.sources.files import read_text_lines
from eventlake.streaming.jobs import StreamPaths, archive_latest_payloads, read_archive_sink

DAY = 86_400_000
T0 = 1_704_067_200_000  # 2024-01-01


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="eventlake-jobs-")


def line(key, updated, mag=1.0, time=T0, lat=10.0):
    """A made-up feature."""
    return json.dumps({"type": "Feature", "id": key, "properties": {"mag": mag, "time": time, "updated": updated, "sig": 50},
                       "geometry": {"type": "Point", "coordinates": [20.0, lat, 5.0]}})


def lines(spark, rows):
    return spark.createDataFrame(rows, "run_date string, line string").withColumn("run_date", F.col("run_date").cast("date"))


def test_event_table_takes_many_batches(spark, folder):
    table = os.path.join(folder, "events")
    batches = [
        [("2024-01-01", line(f"e{i}", T0, 1.0)) for i in range(5)],
        [("2024-01-02", line(f"e{i}", T0 + DAY, 2.0)) for i in range(3, 40)],
        [("2024-01-03", line("e0", T0 - DAY, 9.0)), ("2024-01-03", line("e50", T0, 3.0))],  # a late, older revision
        [("2024-01-02", line(f"e{i}", T0 + DAY, 2.0)) for i in range(3, 40)],  # once more
    ]
    for rows in batches:
        event_table.merge_events(spark, table, lake_validated(features_from_lines(lines(spark, rows), "line", keep=["run_date"])))
    got = {r.event_id: (r.mag, r.run_date) for r in event_table.read_event_table(spark, table).collect()}
    want = {f"e{i}": (1.0, "2024-01-01") for i in range(3)} | {f"e{i}": (2.0, "2024-01-02") for i in range(3, 40)} | {"e50": (3.0, "2024-01-03")}
    assert got == want


def test_event_table_survives_a_stop_at_any_step(spark, folder, monkeypatch):
    table = os.path.join(folder, "events")
    batch = lambda n: lake_validated(features_from_lines(lines(spark, [
        ("2024-01-01", line(f"e{n}", T0)), ("2024-01-01", line("shared", T0 + n, mag=float(n)))]), "line", keep=["run_date"]))
    content = lambda: sorted((r.event_id, r.mag) for r in event_table.read_event_table(spark, table).collect())
    assert content() == []
    for n in range(5):
        before = content()
        with monkeypatch.context() as stopped:
            stopped.setattr(event_table.VersionFiles, "commit", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                event_table.merge_events(spark, table, batch(n), fanout=2)
        assert content() == before
        event_table.merge_events(spark, table, batch(n), fanout=2)
        assert content() == [(f"e{i}", 1.0) for i in range(n + 1)] + [("shared", float(n))]
    assert [len(level) for level in event_table.VersionFiles(spark, table).latest()[1]] == [1, 0, 1]


def test_two_jobs_cannot_write_the_same_version(spark, folder):
    versions = event_table.VersionFiles(spark, os.path.join(folder, "events"))
    versions.commit(1, [["first"]])
    with pytest.raises(RuntimeError, match="another job"):
        versions.commit(1, [["second"]])
    assert versions.latest() == (1, [["first"]])


def test_reloaded_run_without_valid_rows_is_cleared(spark, folder):
    first = [("2024-01-01", line("a", T0)), ("2024-01-01", line("bad", T0, lat=95.0)), ("2024-01-02", line("b", T0))]
    lake.run_lake_silver(spark, lines(spark, first), folder)
    lake.run_lake_silver(spark, lines(spark, [("2024-01-01", line("bad", T0, lat=95.0))]), folder)
    assert [r.event_id for r in lake.read_layer(spark, folder, "silver").collect()] == ["b"]
    lake.run_lake_silver(spark, lines(spark, [("2024-01-01", line("a", T0))]), folder)
    assert spark.read.parquet(f"{folder}/silver_rejects").count() == 0


def test_absurd_times_are_null(spark):
    times = spark.createDataFrame([(10**17,), (-(10**18),), (T0 + 1,), (None,)], "ms long")
    got = times.select(epoch_ms_to_timestamp("ms").cast("double"), epoch_ms_to_seconds("ms").cast("double")).collect()
    assert [tuple(r) for r in got] == [(None, None), (None, None), (T0 / 1000 + 0.001, T0 / 1000), (None, None)]
    silver = lake.lake_silver_from_lines(lines(spark, [("2024-01-01", line("a", T0, time=10**17)), ("2024-01-01", line("b", 10**17))]))
    assert [(r.event_id, r.updated_ts) for r in silver.collect()] == [("b", None)]


PLACES = [(1, "Near", "QA", 10.0, 20.0), (2, "Far", "QB", -10.0, 20.0)]
PLACE_SCHEMA = "place_id long, name string, cc string, lat double, lon double"


def body(*features):
    """A made-up response."""
    return '{"type": "FeatureCollection", "features": [' + ", ".join(features) + "]}"


def test_requests_to_gold(spark, folder):
    day = "2024-01-0{}".format
    requests = spark.createDataFrame([
        (1, day(1), day(1), None, [(503, "busy"), (None, None), (200, body(line("a", T0), line("a", T0, 2.0)))]),
        (2, day(2), day(1), None, [(200, body(line("b", T0)))]),             # replaces the first load of this day
        (3, day(3), day(1), None, [(200, "[]")]),                            # a failure changes nothing
        (4, day(1), day(2), None, [(500, "")] * 6 + [(200, body(line("c", T0)))]),  # one failure too many
        (5, day(1), day(3), None, [(500, "")] * 5 + [(200, body(line("d", T0), line("d", T0, 2.0)))]),
        (6, day(1), day(4), "big", [(200, body(line("e", T0)))]),            # rejected
        (7, day(1), day(5), None, None),
    ], "request_id long, made string, start string, min_magnitude string, answers array<struct<status int, body string>>")
    requests = requests.select(
        "request_id", F.col("made").cast("timestamp").alias("requested_at"), F.lit("lake").alias("profile"),
        F.lit("2024-02-01").cast("date").alias("today"), F.col("start").cast("date").alias("start_date"),
        F.date_add(F.col("start").cast("date"), 1).alias("end_date"), F.lit(1).alias("lookback_days"), "min_magnitude", "answers")
    run = feed_run.run_feed_to_gold(spark, requests, spark.createDataFrame(PLACES, PLACE_SCHEMA), folder, "feed", recorded="answers")
    gold = lake.read_layer(spark, folder, "gold").collect()
    assert {(r.run_date, r.event_id, r.mag, r.country_code, r.sig_class) for r in gold} == {
        ("2024-01-01", "b", 1.0, "QA", "Low"), ("2024-01-03", "d", 2.0, "QA", "Low")}
    assert run.counts("gold") == {"2024-01-01": 1, "2024-01-03": 1}
    assert sorted(r.request_id for r in spark.read.parquet(f"{folder}/refused").collect()) == [3, 4, 6, 7]
    kpis = lake.read_kpis(spark, folder, ["2024-01-03"]).collect()
    assert [(r.country_code, r.event_count, r.max_mag) for r in kpis] == [("QA", 1, 2.0)]


def test_backfill_equals_days_loaded_one_by_one(spark, folder):
    days = ["2024-01-01", "2024-01-02", "2024-01-03"]
    payloads = spark.createDataFrame(
        [(i, day, 1, body(line(f"e{i}", T0), line("shared", T0 + i))) for i, day in enumerate(days)]
        + [(9, days[0], 2, body(line("two days", T0)))],  # answers no single day
        "payload_id long, day string, length int, body string").selectExpr(
        "payload_id", "date(day) window_start", "date_add(date(day), length) window_end", "timestamp(day) fetched_at", "200 status", "body")

    def requests(*windows):
        return spark.createDataFrame([(i, *w) for i, w in enumerate(windows)], "request_id long, a string, b string").selectExpr(
            "request_id", "'lake' profile", "date'2024-02-01' today", "date(a) start_date", "date(b) end_date", "1 lookback_days",
            "cast(null as string) min_magnitude")

    def silver(root):
        return sorted((r.run_date, r.event_id) for r in lake.read_layer(spark, root, "silver").collect())

    lake.run_lake_backfill(spark, requests(("2024-01-01", "2024-01-04"), ("2024-01-03", "2024-01-01")), payloads, f"{folder}/whole")
    for start, end in (("2024-01-03", "2024-01-04"), ("2024-01-01", "2024-01-02"), ("2024-01-01", "2024-01-03")):
        lake.run_lake_backfill(spark, requests((start, end)), payloads, f"{folder}/days")
    assert silver(f"{folder}/whole") == silver(f"{folder}/days") == sorted((d, e) for i, d in enumerate(days) for e in (f"e{i}", "shared"))
    assert [r.request_id for r in spark.read.parquet(f"{folder}/whole/refused").collect()] == [1]


def test_streamed_archive_keeps_the_latest_response_over_batches(spark, folder):
    paths = StreamPaths(f"{folder}/source", f"{folder}/archive", f"{folder}/progress")
    batches = [
        [(1, "2024-01-01", 5, 200, '{"n": 1}'), (2, "2024-01-02", 5, 200, '{"n": 2}')],
        [(3, "2024-01-01", 4, 200, '{"n": 3}'), (4, "2024-01-02", 6, 500, "down"), (5, "2024-01-03", 1, 200, '{"n": 5}')],  # late, failed, new
        [(6, "2024-01-02", 5, 200, '{"n": 6}')],  # as late as the one held, with a larger id
    ]
    for rows in batches:
        made = spark.createDataFrame(rows, "payload_id long, day string, hour int, status int, body string").selectExpr(
            "payload_id", "date(day) window_start", "timestamp_seconds(hour * 3600) fetched_at", "status", "body")
        made.coalesce(1).write.mode("append").parquet(paths.source)
        archive_latest_payloads(spark, paths, made.schema, max_files=1)
    got = {str(r.run_date): json.loads(r.payload)["n"] for r in read_archive_sink(spark, paths.sink).collect()}
    assert got == {"2024-01-01": 1, "2024-01-02": 6, "2024-01-03": 5}


def test_daily_job_keeps_bronze_lines_compressed(spark, folder):
    rows = [("2024-01-01", line(f"e{i}", T0 + i)) for i in range(2_000)]
    features = features_from_lines(lines(spark, rows), "line", keep=["run_date"])
    places = spark.createDataFrame([(1, "Somewhere", "XA", 10.0, 20.0)], "place_id long, name string, cc string, lat double, lon double")
    lake.run_lake_daily(spark, features, places, folder)
    stored = [r.line for r in read_text_lines(spark, f"{folder}/bronze").collect()]
    assert sorted(json.loads(text)["id"] for text in stored) == sorted(f"e{i}" for i in range(2_000))
    files = [os.path.join(at, name) for at, _, names in os.walk(f"{folder}/bronze") for name in names if name.startswith("part-")]
    assert sum(map(os.path.getsize, files)) < sum(map(len, stored)) / 4
