"""Table-level views for studies of the whole catalogue: sequences, exposure, history and completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators.completeness import completeness, magnitude_counts
from eventlake.operators.declustering import declustered
from eventlake.operators.exposure import with_exposure
from eventlake.operators.geocode import with_country_code
from eventlake.operators.history import event_history
from eventlake.operators.sequences import event_sequences
from eventlake.plans.gold import nearest_sql
from eventlake.plans.layers import lake_latest_overall, lake_validated
from eventlake.plans.silver import LAKE_VALID_SQL
from eventlake.session import use_utc
from eventlake.tables import read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest valid revision of each event over all runs."""
    use_utc(spark)
    latest = lake_latest_overall(read_table(spark, tables_dir, "quake_features"))
    return latest.select("event_id", "event_ts", "latitude", "longitude", "mag")


def quake_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The swarm or aftershock sequence of each event: events within 30 km and 48 hours of each other are linked."""
    return event_sequences(_events(spark, tables_dir))


def quake_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places and people within 50 km of each event."""
    exposed = with_exposure(_events(spark, tables_dir), read_table(spark, tables_dir, "places"))
    return exposed.select("event_id", "event_ts", "mag", "place_count", "population")


def event_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state that an event had, with the run dates from and to which it was the known one."""
    use_utc(spark)
    return event_history(lake_validated(read_table(spark, tables_dir, "quake_features")))


def declustered_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event with the main shock that it belongs to, itself if it is one."""
    return declustered(_events(spark, tables_dir)).select("event_id", "event_ts", "mag", "mainshock_id")


def country_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness magnitude and b-value of the events in each country."""
    located = with_country_code(_events(spark, tables_dir), read_table(spark, tables_dir, "places"))
    return completeness(magnitude_counts(located, ["country_code"]), ["country_code"])


# Reference SQL (DuckDB dialect, input tables registered as views under their names).
_EVENTS_SQL = f"""
SELECT event_id, event_ts, latitude, longitude, mag FROM ({LAKE_VALID_SQL})
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_ts DESC NULLS LAST, updated_ms DESC NULLS LAST, run_date DESC,
                           event_ts DESC, latitude DESC, longitude DESC, mag DESC NULLS LAST) = 1
"""


def _distance_sql(a: str, b: str, b_lat: str = "latitude", b_lon: str = "longitude") -> str:
    return (f"2 * 6371 * asin(least(1, sqrt(sin(radians({b}.{b_lat} - {a}.latitude) / 2) ** 2 + cos(radians({a}.latitude)) "
            f"* cos(radians({b}.{b_lat})) * sin(radians({b}.{b_lon} - {a}.longitude) / 2) ** 2)))")


QUAKE_SEQUENCES_SQL = f"""
WITH RECURSIVE events AS MATERIALIZED ({_EVENTS_SQL}),
links AS MATERIALIZED (
  SELECT a.event_id AS a, b.event_id AS b FROM events a JOIN events b
  ON abs(epoch(a.event_ts) - epoch(b.event_ts)) <= 172800 AND abs(a.latitude - b.latitude) < 0.3 AND {_distance_sql("a", "b")} <= 30
), reached AS (
  SELECT a AS event_id, a AS other FROM links
  UNION
  SELECT reached.event_id, links.b FROM reached JOIN links ON reached.other = links.a
), named AS (SELECT event_id, min(other) AS sequence_id FROM reached GROUP BY event_id)
SELECT event_id, sequence_id, count(*) OVER (PARTITION BY sequence_id) AS event_count, max(mag) OVER (PARTITION BY sequence_id) AS max_mag
FROM named JOIN events USING (event_id)
"""

QUAKE_EXPOSURE_SQL = f"""
WITH events AS ({_EVENTS_SQL})
SELECT event_id, any_value(event_ts) AS event_ts, any_value(mag) AS mag, count(p.place_id) AS place_count,
       coalesce(CAST(sum(population) AS BIGINT), 0) AS population
FROM events e LEFT JOIN places p ON {_distance_sql("e", "p", "lat", "lon")} <= 50
GROUP BY event_id
"""

EVENT_STATES_SQL = f"""
WITH revisions AS (
  SELECT event_id, CAST(run_date AS DATE) AS run_day,
         {{'a': updated_ts IS NOT NULL, 'b': updated_ts, 'c': coalesce(updated_ms, 0), 'd': run_date, 'event_ts': event_ts,
          'latitude': latitude, 'longitude': longitude, 'f': mag IS NOT NULL, 'mag': mag, 'g': sig IS NOT NULL, 'sig': sig}} AS state
  FROM ({LAKE_VALID_SQL})
), days AS (SELECT DISTINCT event_id, run_day FROM revisions),
states AS (
  SELECT d.event_id, d.run_day, max(r.state) AS state
  FROM days d JOIN revisions r ON r.event_id = d.event_id AND r.run_day <= d.run_day GROUP BY ALL
), shown AS (
  SELECT event_id, run_day, state, {{'a': state.event_ts, 'b': state.latitude, 'c': state.longitude, 'd': state.mag, 'e': state.sig}} AS seen,
         lag(seen) OVER (PARTITION BY event_id ORDER BY run_day) AS before
  FROM states
)
SELECT event_id, run_day AS valid_from, lead(run_day) OVER (PARTITION BY event_id ORDER BY run_day) AS valid_to,
       state.event_ts, state.latitude, state.longitude, state.mag, state.sig
FROM shown WHERE seen IS DISTINCT FROM before
"""

COUNTRY_COMPLETENESS_SQL = f"""
WITH events AS ({_EVENTS_SQL}), codes AS ({nearest_sql("SELECT DISTINCT latitude, longitude FROM events")}),
rounded AS (
  SELECT cc AS country_code, CAST(round(CAST(CAST(mag AS VARCHAR) AS DECIMAL(20, 10)), 1) AS DOUBLE) AS m
  FROM events e JOIN codes c ON e.latitude = c.latitude AND e.longitude = c.longitude WHERE mag IS NOT NULL
), most AS (
  SELECT country_code, max_by(m, (n, m)) AS mc FROM (SELECT country_code, m, count(*) AS n FROM rounded GROUP BY ALL) GROUP BY ALL
)
SELECT r.country_code, count(*) AS event_count, any_value(mc) AS completeness_mag, count(*) FILTER (m >= mc) AS complete_count,
       log10(exp(1)) / (avg(m) FILTER (m >= mc) - any_value(mc) + 0.05) AS b_value
FROM rounded r JOIN most ON r.country_code IS NOT DISTINCT FROM most.country_code GROUP BY r.country_code
"""
