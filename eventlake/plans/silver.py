"""Table-level silver views: the flatten steps, row filters, revisions and the rejection report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.flatten import fill_missing, flatten_append, flatten_lake, flatten_package
from eventlake.operators.schema_profile import schema_profile
from eventlake.operators.revisions import TIE_BREAK_SQL, latest_revision_per_run
from eventlake.operators.validate import (
    events_in_window,
    events_since,
    min_magnitude,
    rejected_rows,
    require_not_null,
    valid_coordinates,
)
from eventlake.plans.layers import lake_latest_overall, lake_validated
from eventlake.session import fresh_folder, use_utc
from eventlake.sinks.writers import replace_runs
from eventlake.sources.files import read_runs
from eventlake.tables import read_table

# Defaults of the parameterised views; every one can be passed explicitly.
DEFAULT_SINCE = "2024-07-01"
DEFAULT_WINDOW = ("2024-03-01", "2024-04-01")
DEFAULT_MIN_MAGNITUDE = 1.0
DEFAULT_PREVIEW_ROWS = 20


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "quake_features")


def lake_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature flattened to the lake silver's thirteen typed columns (no row dropped)."""
    return flatten_lake(_features(spark, tables_dir))


def package_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature flattened to the package silver's eleven columns with ISO time text."""
    return flatten_package(_features(spark, tables_dir))


def append_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature flattened to the oldest profile's eleven uncast columns."""
    return flatten_append(_features(spark, tables_dir))


def identified_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened lake rows that have an event id and an event time."""
    kept = require_not_null(flatten_lake(_features(spark, tables_dir)))
    return kept.select("run_date", "event_id", "event_ts", "updated_ts", "mag")


def located_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened lake rows with a valid position."""
    kept = valid_coordinates(flatten_lake(_features(spark, tables_dir)))
    return kept.select("run_date", "event_id", "longitude", "latitude", "elevation_km")


def zero_filled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Oldest-profile rows with missing longitude, latitude and time set to zero."""
    filled = fill_missing(flatten_append(_features(spark, tables_dir)))
    return filled.select("id", "longitude", "latitude", "elevation", "time", "updated")


def window_rows(spark: SparkSession, tables_dir: str, start: str = DEFAULT_WINDOW[0],
                end: str = DEFAULT_WINDOW[1]) -> DataFrame:
    """Features whose event time lies in the half-open window [start, end)."""
    qf = _features(spark, tables_dir).select(
        "id", F.col("properties").getField("time").alias("time"), "run_date"
    )
    return events_in_window(qf, start, end, "time")


def magnitude_floor_rows(spark: SparkSession, tables_dir: str, floor: float | None = DEFAULT_MIN_MAGNITUDE) -> DataFrame:
    """Features at or above a magnitude floor (every feature when the floor is None)."""
    qf = _features(spark, tables_dir).select("id", F.col("properties").getField("mag").alias("mag"), "run_date")
    return min_magnitude(qf, floor, "mag")


def served_since(spark: SparkSession, tables_dir: str, start: str = DEFAULT_SINCE) -> DataFrame:
    """Stored gold events strictly after midnight UTC of ``start``."""
    use_utc(spark)
    return events_since(read_table(spark, tables_dir, "served_events"), start)


def latest_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest valid revision of each event within each run."""
    latest = latest_revision_per_run(lake_validated(_features(spark, tables_dir)))
    return latest.select("run_date", "event_id", "updated_ts", "event_ts", "mag", "sig", "latitude", "longitude")


def latest_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest valid revision of each event over all runs."""
    latest = lake_latest_overall(_features(spark, tables_dir))
    return latest.select("event_id", "run_date", "updated_ts", "event_ts", "mag", "sig", "latitude", "longitude")


def rejected_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features the lake rules drop, with the first rule each one fails, stored per run and read back."""
    rejected = rejected_rows(flatten_lake(_features(spark, tables_dir))).select(
        F.col("run_date").cast("date").alias("run_date"), "event_id", "latitude", "longitude", "event_ts", "reason"
    )
    layer = f"{fresh_folder(spark, 'lake_rejects')}/silver_rejects"
    stored = replace_runs(rejected, layer)
    return read_runs(spark, layer, stored.runs, schema=rejected.schema).select(rejected.columns)


def feed_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of the bronze feature lines with its types, how many lines hold it, and its first and last run."""
    use_utc(spark)
    return schema_profile(read_table(spark, tables_dir, "feature_lines"))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = DEFAULT_PREVIEW_ROWS) -> DataFrame:
    """Any ``n`` feature rows, for inspection."""
    qf = _features(spark, tables_dir)
    return qf.select("id", "run_date", F.col("properties").getField("time").alias("time")).limit(n)



# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over the input tables registered as views under their names).
# Each states independently what the view of the same subject returns; tests compare the two.

_LAKE_FLAT_SELECT = """
SELECT id AS event_id,
       geometry.coordinates[1] AS longitude,
       geometry.coordinates[2] AS latitude,
       geometry.coordinates[3] AS elevation_km,
       properties.title AS title,
       properties.place AS place_description,
       properties.sig AS sig,
       CASE WHEN isnan(properties.mag) THEN NULL ELSE properties.mag END AS mag,
       properties.magType AS mag_type,
       make_timestamp((properties.time - properties.time % 1000) * 1000) AS event_ts,
       make_timestamp((properties.updated - properties.updated % 1000) * 1000) AS updated_ts,
       CAST(make_timestamp((properties.time - properties.time % 1000) * 1000) AS DATE) AS event_date,
       CAST(run_date AS VARCHAR) AS run_date,
       properties.updated AS updated_ms
FROM quake_features
"""

LAKE_FLAT_SQL = f"""
SELECT * EXCLUDE (updated_ms) FROM ({_LAKE_FLAT_SELECT})
"""

LAKE_VALID_SQL = f"""
SELECT * FROM ({_LAKE_FLAT_SELECT})
WHERE event_id IS NOT NULL AND event_ts IS NOT NULL
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
"""

PACKAGE_FLAT_SQL = """
WITH f AS (
  SELECT *, properties.time AS t FROM quake_features
), iso AS (
  SELECT *,
         CASE WHEN t IS NULL OR t < -62135596800000 OR t >= 253402300800000 THEN NULL
              ELSE strftime(make_timestamp(t * 1000), '%Y-%m-%dT%H:%M:%S')
                   || CASE WHEN (t % 1000 + 1000) % 1000 = 0 THEN ''
                           ELSE '.' || lpad(CAST((t % 1000 + 1000) % 1000 AS VARCHAR), 3, '0') || '000' END
                   || '+00:00' END AS event_time_utc
  FROM f
)
SELECT id AS event_id, event_time_utc,
       CASE WHEN event_time_utc IS NULL OR event_time_utc = '' THEN NULL
            ELSE split_part(event_time_utc, 'T', 1) END AS event_date,
       CASE WHEN isnan(properties.mag) THEN NULL ELSE properties.mag END AS magnitude,
       properties.place AS place, properties.title AS title, properties.url AS url,
       geometry.coordinates[1] AS longitude, geometry.coordinates[2] AS latitude,
       CASE WHEN isnan(geometry.coordinates[3]) THEN NULL ELSE geometry.coordinates[3] END AS depth_km,
       CAST(run_date AS VARCHAR) AS run_date
FROM iso
"""

APPEND_FLAT_SQL = """
SELECT id, geometry.coordinates[1] AS longitude, geometry.coordinates[2] AS latitude,
       geometry.coordinates[3] AS elevation, properties.title AS title,
       properties.place AS place_description, CAST(properties.sig AS BIGINT) AS sig,
       properties.mag AS mag, properties.magType AS magType,
       properties.time AS time, properties.updated AS updated
FROM quake_features
"""

IDENTIFIED_ROWS_SQL = f"""
SELECT run_date, event_id, event_ts, updated_ts, mag FROM ({LAKE_FLAT_SQL})
WHERE event_id IS NOT NULL AND event_ts IS NOT NULL
"""

LOCATED_ROWS_SQL = f"""
SELECT run_date, event_id, longitude, latitude, elevation_km FROM ({LAKE_FLAT_SQL})
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
"""

ZERO_FILLED_ROWS_SQL = f"""
SELECT id, coalesce(longitude, 0.0) AS longitude, coalesce(latitude, 0.0) AS latitude, elevation,
       coalesce(time, 0) AS time, updated
FROM ({APPEND_FLAT_SQL})
"""

WINDOW_ROWS_SQL = f"""
SELECT id, properties.time AS time, run_date FROM quake_features
WHERE properties.time >= epoch_ms(TIMESTAMP '{DEFAULT_WINDOW[0]}')
  AND properties.time < epoch_ms(TIMESTAMP '{DEFAULT_WINDOW[1]}')
"""

MAGNITUDE_FLOOR_ROWS_SQL = f"""
SELECT id, properties.mag AS mag, run_date FROM quake_features
WHERE NOT isnan(properties.mag) AND properties.mag >= {DEFAULT_MIN_MAGNITUDE}
"""

SERVED_SINCE_SQL = f"""
SELECT event_id, timezone('UTC', event_ts) AS event_ts, event_date, longitude, latitude, mag,
       country_code, sig_class, loader, run_date
FROM served_events
WHERE timezone('UTC', event_ts) > TIMESTAMP '{DEFAULT_SINCE}'
"""

LATEST_PER_RUN_SQL = f"""
SELECT run_date, event_id, updated_ts, event_ts, mag, sig, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY run_date, event_id ORDER BY updated_ts DESC NULLS LAST, updated_ms DESC NULLS LAST,
                               {TIE_BREAK_SQL}) AS rn
  FROM ({LAKE_VALID_SQL})
) WHERE rn = 1
"""

LATEST_OVERALL_SQL = f"""
SELECT event_id, run_date, updated_ts, event_ts, mag, sig, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id
                               ORDER BY updated_ts DESC NULLS LAST, updated_ms DESC NULLS LAST, run_date DESC,
                               {TIE_BREAK_SQL}) AS rn
  FROM ({LAKE_VALID_SQL})
) WHERE rn = 1
"""

REJECTED_FEATURES_SQL = f"""
SELECT CAST(run_date AS DATE) AS run_date, event_id, latitude, longitude, event_ts,
       CASE WHEN event_id IS NULL THEN 'null_id'
            WHEN NOT coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, FALSE)
              THEN 'bad_position'
            WHEN event_ts IS NULL THEN 'null_time' END AS reason
FROM ({LAKE_FLAT_SQL})
WHERE event_id IS NULL OR event_ts IS NULL
   OR NOT coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, FALSE)
"""
