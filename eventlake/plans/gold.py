"""Table-level gold views: geocoding, enrichment and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake import schemas
from eventlake.functions.geometry import valid_position
from eventlake.functions.numbers import to_number
from eventlake.operators.flatten import flatten_lake, flatten_package
from eventlake.operators.geocode import nearest_places, with_country_code
from eventlake.operators.rollups import (
    approx_p95_by,
    class_counts,
    daily_rollup,
    kpi_rollup,
    sort_nulls_last,
    top_kpis,
)
from eventlake.plans.layers import enrich_lake, lake_silver
from eventlake.session import fresh_folder, use_utc
from eventlake.sinks.writers import CSV_OPTIONS
from eventlake.sources.files import read_csv
from eventlake.tables import read_table

KPI_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType()), T.StructField("country_code", T.StringType()),
    T.StructField("sig_class", T.StringType()), T.StructField("event_count", T.LongType()),
    T.StructField("avg_mag", T.DoubleType()), T.StructField("max_mag", T.DoubleType()),
    T.StructField("p95_mag", T.DoubleType()),
])


def _flat_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return flatten_lake(read_table(spark, tables_dir, "quake_features"))


def nearest_place_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct valid feature position with its nearest place by great-circle distance."""
    places = read_table(spark, tables_dir, "places")
    return nearest_places(_flat_positions(spark, tables_dir), places)


def nearest_locality_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct valid feature position with its nearest locality of the large gazetteer."""
    return nearest_places(_flat_positions(spark, tables_dir), read_table(spark, tables_dir, "localities"))


def nearest_place_planar_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct valid feature position with its nearest place by flat distance in degrees."""
    places = read_table(spark, tables_dir, "places")
    return nearest_places(_flat_positions(spark, tables_dir), places, "planar")


def event_country_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country code of every flattened event whose position is null or valid (row count kept)."""
    flat = _flat_positions(spark, tables_dir)
    lat, lon = F.col("latitude"), F.col("longitude")
    rows = flat.where(lat.isNull() | lon.isNull() | valid_position(lat, lon))
    rows = rows.select("run_date", "event_id", "latitude", "longitude")
    return with_country_code(rows, read_table(spark, tables_dir, "places"))


def line_country_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country code of each bronze line from coordinates given as numbers or numeric text; any bad
    input gives null instead of an error."""
    lines = read_table(spark, tables_dir, "feature_lines")
    raw = F.from_json(F.col("line"), schemas.RAW_FEATURE)
    coords = raw.getField("geometry").getField("coordinates")
    lon = to_number(F.get(coords, 0))
    lat = to_number(F.get(coords, 1))
    rows = lines.select("run_date", "line", lat.alias("latitude"), lon.alias("longitude"))
    return with_country_code(rows, read_table(spark, tables_dir, "places")).drop("latitude", "longitude")


def daily_magnitudes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Package gold: per event day, identified events and max, mean, min magnitude."""
    use_utc(spark)
    return daily_rollup(flatten_package(read_table(spark, tables_dir, "quake_features")))


def daily_magnitudes_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily rollup ordered by day, the unknown day last."""
    return sort_nulls_last(daily_magnitudes(spark, tables_dir), "event_date")


def served_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs per (event day, country, class) over the stored gold events, written as one CSV file
    with a header and read back."""
    use_utc(spark)
    kpis = kpi_rollup(read_table(spark, tables_dir, "served_events"))
    out = fresh_folder(spark, "served_kpis")
    writer = kpis.repartition(1).write.mode("overwrite")
    for k, v in CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(out)
    return read_csv(spark, out, KPI_SCHEMA)


def country_p95(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: magnitudes counted and their approximate 95th percentile."""
    return approx_p95_by(read_table(spark, tables_dir, "served_events"), "country_code", "mag")


def lake_gold_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake gold events computed from the nested features and the gazetteer (not stored)."""
    use_utc(spark)
    silver = lake_silver(read_table(spark, tables_dir, "quake_features"))
    return enrich_lake(silver, read_table(spark, tables_dir, "places"))


def gold_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, lake gold events in each significance class."""
    return class_counts(lake_gold_events(spark, tables_dir))


def busiest_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty KPI groups of the stored gold events with the most events."""
    use_utc(spark)
    kpis = kpi_rollup(read_table(spark, tables_dir, "served_events"))
    return top_kpis(kpis, 20).select(*schemas.KPI_KEYS, "event_count")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, input tables registered as views under their names). The nearest
# place is stated by brute force over every place, which is fine for a reference at test scale.

_VALID_POSITIONS = """
SELECT DISTINCT geometry.coordinates[2] AS latitude, geometry.coordinates[1] AS longitude
FROM quake_features
WHERE geometry.coordinates[2] BETWEEN -90 AND 90 AND geometry.coordinates[1] BETWEEN -180 AND 180
"""


def nearest_sql(points: str, metric: str = "great_circle", places: str = "places") -> str:
    """SQL giving each (latitude, longitude) of ``points`` its nearest place."""
    if metric == "great_circle":
        score = ("least(greatest(pow(sin(radians(g.lat - p.latitude) / 2), 2) + cos(radians(p.latitude))"
                 " * cos(radians(g.lat)) * pow(sin(radians(g.lon - p.longitude) / 2), 2), 0), 1)")
        key = "floor(s * 1e12 + 0.5)"
        dist = "2 * 6371.0 * asin(sqrt(m.s))"
    else:
        score = "sqrt(pow(p.latitude - g.lat, 2) + pow(p.longitude - g.lon, 2))"
        key = "s"
        dist = "m.s"
    return f"""
SELECT latitude, longitude, m.place_id, m.cc, {dist} AS distance
FROM (
  SELECT latitude, longitude, min_by(struct_pack(place_id, cc, s), struct_pack(k := {key}, place_id)) AS m
  FROM (SELECT p.latitude, p.longitude, g.place_id, g.cc, {score} AS s
        FROM ({points}) p CROSS JOIN {places} g)
  GROUP BY latitude, longitude
)
"""


NEAREST_PLACE_TABLE_SQL = f"""
SELECT latitude, longitude, place_id, cc, distance AS distance_km FROM ({nearest_sql(_VALID_POSITIONS)})
"""

NEAREST_LOCALITY_TABLE_SQL = f"""
SELECT latitude, longitude, place_id, cc, distance AS distance_km
FROM ({nearest_sql(_VALID_POSITIONS, places="localities")})
"""

NEAREST_PLACE_PLANAR_TABLE_SQL = f"""
SELECT latitude, longitude, place_id, cc, distance AS distance_deg FROM ({nearest_sql(_VALID_POSITIONS, "planar")})
"""

EVENT_COUNTRY_CODES_SQL = f"""
WITH flat AS (
  SELECT CAST(run_date AS VARCHAR) AS run_date, id AS event_id,
         geometry.coordinates[2] AS latitude, geometry.coordinates[1] AS longitude
  FROM quake_features
  WHERE geometry.coordinates[2] IS NULL OR geometry.coordinates[1] IS NULL
     OR (geometry.coordinates[2] BETWEEN -90 AND 90 AND geometry.coordinates[1] BETWEEN -180 AND 180)
), codes AS ({nearest_sql(_VALID_POSITIONS)})
SELECT f.run_date, f.event_id, f.latitude, f.longitude, c.cc AS country_code
FROM flat f LEFT JOIN codes c ON f.latitude = c.latitude AND f.longitude = c.longitude
"""

_PACKAGE_FLAT = """
SELECT id AS event_id,
       CASE WHEN properties.time IS NULL THEN NULL
            ELSE strftime(make_timestamp(properties.time * 1000), '%Y-%m-%d') END AS event_date,
       CASE WHEN isnan(properties.mag) THEN NULL ELSE properties.mag END AS magnitude
FROM quake_features
"""

DAILY_MAGNITUDES_SQL = f"""
SELECT event_date, count(event_id) AS quake_count, max(magnitude) AS max_magnitude,
       avg(magnitude) AS avg_magnitude, min(magnitude) AS min_magnitude
FROM ({_PACKAGE_FLAT}) GROUP BY event_date
"""

DAILY_MAGNITUDES_SORTED_SQL = f"""
SELECT * FROM ({DAILY_MAGNITUDES_SQL}) ORDER BY event_date ASC NULLS LAST
"""

_SERVED_MAG = "CASE WHEN isnan(mag) THEN NULL ELSE mag END"

SERVED_KPIS_SQL = f"""
SELECT event_date, country_code, sig_class, count(*) AS event_count, avg({_SERVED_MAG}) AS avg_mag,
       max({_SERVED_MAG}) AS max_mag, quantile_disc({_SERVED_MAG}, 0.95) AS p95_mag
FROM served_events GROUP BY event_date, country_code, sig_class
"""

COUNTRY_P95_SQL = f"""
SELECT country_code, count({_SERVED_MAG}) AS mag_count, quantile_disc({_SERVED_MAG}, 0.95) AS p95_mag
FROM served_events GROUP BY country_code
"""

_LAKE_SILVER_POSITIONS = """
SELECT run_date, event_id, latitude, longitude, sig FROM (
  SELECT CAST(run_date AS VARCHAR) AS run_date, id AS event_id,
         geometry.coordinates[2] AS latitude, geometry.coordinates[1] AS longitude,
         properties.sig AS sig,
         row_number() OVER (PARTITION BY run_date, id ORDER BY properties.updated DESC NULLS LAST) AS rn
  FROM quake_features
  WHERE id IS NOT NULL AND properties.time IS NOT NULL
    AND geometry.coordinates[2] BETWEEN -90 AND 90 AND geometry.coordinates[1] BETWEEN -180 AND 180
) WHERE rn = 1
"""

GOLD_CLASS_COUNTS_SQL = f"""
WITH silver AS ({_LAKE_SILVER_POSITIONS}),
codes AS ({nearest_sql("SELECT DISTINCT latitude, longitude FROM silver")}),
gold AS (
  SELECT c.cc AS country_code,
         CASE WHEN s.sig < 100 THEN 'Low' WHEN s.sig < 500 THEN 'Moderate' ELSE 'High' END AS sig_class
  FROM silver s JOIN codes c ON s.latitude = c.latitude AND s.longitude = c.longitude
)
SELECT country_code, count_if(lower(sig_class) = 'low') AS low_count,
       count_if(lower(sig_class) IN ('medium', 'moderate')) AS medium_count,
       count_if(lower(sig_class) = 'high') AS high_count
FROM gold GROUP BY country_code
"""
