"""Run-partitioned storage: replacement, empty runs, pruning, append, CSV and JSON round trips."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventlake.sinks import writers
from eventlake.sinks.writers import append_rows, replace_runs, write_csv_runs, write_text_runs
from eventlake.sources.files import read_csv, read_json_arrays, read_run, read_runs, register_table


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="eventlake-store-")


def _rows(spark, rows):
    return spark.createDataFrame(rows, "k string, v long, run_date date")


D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def test_replace_only_the_run(spark, folder):
    path = os.path.join(folder, "t")
    rep = replace_runs(_rows(spark, [("a", 1, D1), ("b", 2, D2)]), path)
    assert rep.per_run == {} and rep.runs == ["2024-01-01", "2024-01-02"] and rep.rows == 2
    rep = replace_runs(_rows(spark, [("c", 3, D1)]), path, runs=["2024-01-01"])
    assert rep.per_run == {"2024-01-01": 1}
    replace_runs(_rows(spark, [("c", 3, D1)]), path, runs=["2024-01-01"])
    back = sorted((r.k, r.run_date) for r in spark.read.parquet(path).collect())
    assert back == [("b", D2), ("c", D1)]


def test_empty_run_clears_and_keeps_schema(spark, folder):
    path = os.path.join(folder, "t")
    replace_runs(_rows(spark, [("a", 1, D1), ("b", 2, D2)]), path)
    rep = replace_runs(_rows(spark, []), path, runs=["2024-01-01"])
    assert rep.per_run == {"2024-01-01": 0}
    assert [r.k for r in spark.read.parquet(path).collect()] == ["b"]
    one = read_runs(spark, path, ["2024-01-01"], schema=_rows(spark, []).schema)
    assert one.count() == 0 and one.columns == ["k", "v", "run_date"]


def test_missing_metrics_never_clear_a_run(spark, folder, monkeypatch):
    from eventlake.sinks import writers

    class Silent:
        """An observation whose metrics cannot be read."""

        def __init__(self, name):
            self.real = writers_observation(name)

        def __getattr__(self, name):
            if name == "get":
                raise RuntimeError("no metrics")
            return getattr(self.real, name)

    writers_observation = writers.Observation
    path = os.path.join(folder, "t")
    monkeypatch.setattr(writers, "_observed", lambda df, run_col, name: (df, Silent(name)))
    with pytest.raises(RuntimeError, match="no metrics"):
        replace_runs(_rows(spark, [("a", 1, D1), ("b", 2, D2)]), path, runs=["2024-01-01", "2024-01-02"])
    assert sorted(r.k for r in spark.read.parquet(path).collect()) == ["a", "b"]


def test_runs_are_counted_in_one_aggregate(spark, folder):
    days = spark.range(4000).select(F.col("id").cast("string").alias("k"), F.col("id").alias("v"),
                                    F.date_add(F.lit("2024-01-01"), (F.col("id") % 40).cast("int")).alias("run_date"))
    runs = [str(D1 + dt.timedelta(days=i)) for i in range(45)]
    rep = replace_runs(days, os.path.join(folder, "t"), runs=runs)
    assert rep.per_run == {r: 100 if i < 40 else 0 for i, r in enumerate(runs)} and rep.rows == 4000


def test_run_read_prunes_other_runs(spark, folder):
    path = os.path.join(folder, "t")
    replace_runs(_rows(spark, [("a", 1, D1), ("b", 2, D2)]), path)
    df = read_run(spark, path, "2024-01-02")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "run_date" in plan
    assert [r.k for r in df.collect()] == ["b"]


def test_append_twice(spark, folder):
    path = os.path.join(folder, "t")
    df = _rows(spark, [("a", 1, D1), ("a", 1, D1)])
    append_rows(df, path)
    append_rows(df, path)
    assert spark.read.parquet(path).count() == 4


def test_csv_round_trip_keeps_text(spark, folder):
    # Made-up text with the characters CSV gets wrong most often.
    texts = ["a,b", 'say "hi"', "  pad  ", "ñandú", "", None, "line\nbreak", '"', "\\\"x\\\""]
    df = spark.createDataFrame([(t, 1.25, "2024-01-01") for t in texts], "s string, x double, run_date string")
    path = os.path.join(folder, "csv")
    write_csv_runs(df, path)
    back = read_csv(spark, path, df.schema).collect()
    assert sorted(map(repr, (r.s for r in back))) == sorted(map(repr, texts))
    with open(next(os.path.join(dp, f) for dp, _, fs in os.walk(path) for f in fs if f.endswith(".csv"))) as fh:
        assert fh.readline().strip() == "s,x"


def test_json_array_files_give_one_row_per_element(spark, folder):
    path = os.path.join(folder, "arrays")
    arr = '[\n  {"id": "a"},\n  {"id": "b"},\n  3\n]'
    df = spark.createDataFrame([(arr, D1)], "value string, run_date date")
    replace_runs(df, path, fmt="text", layout="one_file")
    rows = read_json_arrays(spark, path).collect()
    assert [(r.feature_index, r.run_date) for r in rows] == [(0, D1), (1, D1), (2, D1)]


def test_named_table_sees_new_files(spark, folder):
    path = os.path.join(folder, "named")
    schema = _rows(spark, []).schema
    replace_runs(_rows(spark, [("a", 1, D1)]), path)
    register_table(spark, "named_rows", path, schema)
    assert spark.sql("SELECT count(*) FROM named_rows").first()[0] == 1
    replace_runs(_rows(spark, [("b", 2, D2)]), path)
    assert spark.sql("SELECT count(*) FROM named_rows").first()[0] == 2


def test_ordered_text_lines(spark, folder):
    path = os.path.join(folder, "lines")
    df = spark.createDataFrame([(f"line {i}", i, D1) for i in range(50)], "t string, i long, run_date date")
    write_text_runs(df.orderBy(F.rand(3)), path, "t", order_by=["i"])
    lines = [r.value for r in spark.read.text(path).collect()]
    assert lines == [f"line {i}" for i in range(50)]


def test_an_empty_first_run_keeps_its_columns(spark, tmp_path):
    none = spark.createDataFrame([], "event_id string, magnitude double, run_date string")
    write_csv_runs(none, f"{tmp_path}/silver", runs=["2024-01-01"])
    stored = spark.read.option("header", True).csv(f"{tmp_path}/silver/run_date=2024-01-01")
    assert (stored.columns, stored.count()) == (["event_id", "magnitude"], 0)


def test_more_runs_than_the_sketch_counts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(writers, "MOST_RUNS", 4)
    rows = [(i, f"2024-01-{1 + i % 28:02}") for i in range(280)]
    report = replace_runs(spark.createDataFrame(rows, "n int, run_date string"), f"{tmp_path}/layer", runs=["2024-01-05", "2024-02-01"])
    assert (report.rows, report.per_run, len(report.runs)) == (280, {"2024-01-05": 10, "2024-02-01": 0}, 29)
