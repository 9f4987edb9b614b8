"""Declared schemas. Nothing in the package infers a schema: inference costs a pass over the data
and yields a zero-column frame on an empty day."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Typed feature record, as stored in the nested bronze table.
GEOMETRY = _struct(("type", S), ("coordinates", T.ArrayType(D)))
PROPERTIES = _struct(
    ("mag", D), ("place", S), ("time", L), ("updated", L), ("felt", I), ("status", S),
    ("tsunami", I), ("sig", I), ("net", S), ("code", S), ("magType", S), ("type", S),
    ("title", S), ("url", S),
)
FEATURE = _struct(("id", S), ("type", S), ("geometry", GEOMETRY), ("properties", PROPERTIES))

# Feature text read with every scalar leaf as text, so numeric strings survive and can be read
# leniently afterwards (a typed double field would turn "4.2" into null).
RAW_PROPERTIES = _struct(*[(f.name, S) for f in PROPERTIES.fields])
RAW_FEATURE = _struct(
    ("id", S), ("type", S),
    ("geometry", _struct(("type", S), ("coordinates", T.ArrayType(S)))),
    ("properties", RAW_PROPERTIES),
)

# Feature text read strictly: numeric leaves accept only JSON numbers.
STRICT_PROPERTIES = _struct(
    ("mag", D), ("place", S), ("time", D), ("updated", D), ("sig", D), ("magType", S),
    ("title", S), ("url", S),
)
STRICT_FEATURE = _struct(
    ("id", S), ("geometry", _struct(("coordinates", T.ArrayType(D)))), ("properties", STRICT_PROPERTIES),
)

# Parsed bronze feature, flat.
PARSED_FEATURE = _struct(
    ("id", S), ("coordinates", T.ArrayType(D)), ("time", L), ("updated", L), ("mag", D),
    ("sig", I), ("magType", S), ("place", S), ("title", S), ("url", S),
)

SILVER_LAKE = _struct(
    ("event_id", S), ("longitude", D), ("latitude", D), ("elevation_km", D), ("title", S),
    ("place_description", S), ("sig", I), ("mag", D), ("mag_type", S),
    ("event_ts", T.TimestampType()), ("updated_ts", T.TimestampType()), ("event_date", T.DateType()),
    ("run_date", S),
)
SILVER_LAKE_COLUMNS = [f.name for f in SILVER_LAKE.fields]
GOLD_LAKE_COLUMNS = SILVER_LAKE_COLUMNS + ["country_code", "sig_class"]

SILVER_PACKAGE = _struct(
    ("event_id", S), ("event_time_utc", S), ("event_date", S), ("magnitude", D), ("place", S),
    ("title", S), ("url", S), ("longitude", D), ("latitude", D), ("depth_km", D), ("run_date", S),
)
SILVER_PACKAGE_COLUMNS = [f.name for f in SILVER_PACKAGE.fields]

SILVER_APPEND_COLUMNS = [
    "id", "longitude", "latitude", "elevation", "title", "place_description", "sig", "mag",
    "magType", "time", "updated",
]
GOLD_APPEND_COLUMNS = SILVER_APPEND_COLUMNS + ["country_code", "sig_class"]

DAILY_ROLLUP_COLUMNS = ["event_date", "quake_count", "max_magnitude", "avg_magnitude", "min_magnitude"]
KPI_KEYS = ["event_date", "country_code", "sig_class"]
KPI_COLUMNS = KPI_KEYS + ["event_count", "avg_mag", "max_mag", "p95_mag"]

SERVED_EVENTS = _struct(
    ("event_id", S), ("event_ts", T.TimestampType()), ("event_date", T.DateType()), ("longitude", D),
    ("latitude", D), ("mag", D), ("country_code", S), ("sig_class", S), ("loader", S),
    ("run_date", T.DateType()),
)
