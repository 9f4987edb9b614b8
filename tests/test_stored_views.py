"""Views that write or stream a layer and read it back, or show a part of a table, against DuckDB over the same tables."""

from collections import Counter

from conftest import as_multiset, assert_same_rows, tables_dir
from eventlake.plans import gold, silver, storage, streams


def test_each_run_has_its_rows(spark, duck):
    assert_same_rows(storage.feature_run_layout(spark, tables_dir()),
                     duck.execute("SELECT run_date, count(*) FROM quake_features GROUP BY run_date").fetchall())


def test_one_kpi_file_for_each_run(spark, duck):
    assert_same_rows(storage.served_kpi_files(spark, tables_dir()), duck.execute("""
        SELECT run_date, 1, count(*) FROM (SELECT DISTINCT run_date, event_date, country_code, sig_class FROM served_events)
        GROUP BY run_date""").fetchall())


def test_preview_shows_rows_of_the_table(spark, duck):
    rows = Counter(duck.execute("SELECT id, run_date, properties.time FROM quake_features").fetchall())
    assert not as_multiset(silver.preview_rows(spark, tables_dir(), 30).collect()) - rows
    assert silver.preview_rows(spark, tables_dir(), 30).count() == 30


def test_country_codes_of_lines(spark, duck):
    """Each line keeps its place in the table, and only readable, valid positions have a code."""
    number = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
    position = lambda i: (f"CASE WHEN json_valid(line) AND regexp_matches(line ->> '$.geometry.coordinates[{i}]', '{number}') "
                          f"THEN CAST(line ->> '$.geometry.coordinates[{i}]' AS DOUBLE) END")
    duck.execute(f"CREATE OR REPLACE TEMP TABLE located AS SELECT run_date, line, {position(1)} AS latitude, {position(0)} AS longitude FROM feature_lines")
    codes = gold.nearest_sql("SELECT DISTINCT latitude, longitude FROM located WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    expected = duck.execute(f"SELECT run_date, line, cc FROM located LEFT JOIN ({codes}) USING (latitude, longitude)").fetchall()
    got = gold.line_country_codes(spark, tables_dir()).select("run_date", "line", "country_code")
    assert as_multiset(got.collect()) == as_multiset(expected)


def test_streamed_event_table_equals_the_batch_view(spark):
    streamed = streams.streamed_latest_revisions(spark, tables_dir())
    assert as_multiset(streamed.collect()) == as_multiset(silver.latest_overall(spark, tables_dir()).select(streamed.columns).collect())


def test_streamed_kpis(spark, duck):
    assert_same_rows(streams.streamed_kpis(spark, tables_dir()), duck.execute("""
        SELECT event_date, country_code, sig_class, count(*), avg(mag) FILTER (NOT isnan(mag)), max(mag) FILTER (NOT isnan(mag))
        FROM served_events GROUP BY ALL""").fetchall())
