"""Flatten nested feature records (``id``, ``geometry``, ``properties``, ``run_date``) into the
silver columns of each profile. Each is a single projection: no row is added or dropped here."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.geometry import coordinate
from eventlake.functions.numbers import nan_to_null
from eventlake.functions.times import (
    date_text,
    epoch_ms_to_date,
    epoch_ms_to_iso,
    epoch_ms_to_seconds,
    epoch_ms_to_timestamp,
    iso_date_part,
    truncate_to_second_ms,
)

# Hidden column carrying the raw revision milliseconds through deduplication.
UPDATED_MS = "_updated_ms"
# An entry's place in its response, carried along where the input has it: the later of tied revisions wins.
ENTRY = "feature_index"


def _coords() -> Column:
    return F.col("geometry").getField("coordinates")


def _prop(name: str) -> Column:
    return F.col("properties").getField(name)


def _run_text(run_date) -> Column:
    if run_date is None:
        return date_text(F.col("run_date"))
    return F.lit(str(run_date)).cast("date").cast("string")


def flatten_lake(features: DataFrame, run_date=None, keep_updated_ms: bool = False) -> DataFrame:
    """Lake silver columns: typed, renamed, times truncated to whole seconds, ``run_date`` as text.

    ``run_date`` overrides the row's own run date. ``keep_updated_ms`` keeps the raw revision
    milliseconds (``_updated_ms``) for tie-breaking between revisions within one second, and the place in
    the response (``feature_index``) if there is one.
    """
    time_ms = _prop("time")
    cols = [
        F.col("id").alias("event_id"),
        coordinate(_coords(), 0).alias("longitude"),
        coordinate(_coords(), 1).alias("latitude"),
        coordinate(_coords(), 2).alias("elevation_km"),
        _prop("title").alias("title"),
        _prop("place").alias("place_description"),
        _prop("sig").cast("int").alias("sig"),
        nan_to_null(_prop("mag")).alias("mag"),
        _prop("magType").alias("mag_type"),
        epoch_ms_to_seconds(time_ms).alias("event_ts"),
        epoch_ms_to_seconds(_prop("updated")).alias("updated_ts"),
        epoch_ms_to_date(truncate_to_second_ms(time_ms)).alias("event_date"),
        _run_text(run_date).alias("run_date"),
    ]
    if keep_updated_ms:
        cols.append(_prop("updated").cast("long").alias(UPDATED_MS))
        cols += [ENTRY] if ENTRY in features.columns else []
    return features.select(*cols)


def flatten_package(features: DataFrame, run_date=None) -> DataFrame:
    """Package silver: eleven columns, ISO time text, nothing dropped, missing parts as nulls."""
    iso = epoch_ms_to_iso(_prop("time"))
    return features.select(
        F.col("id").alias("event_id"),
        iso.alias("event_time_utc"),
        iso_date_part(iso).alias("event_date"),
        nan_to_null(_prop("mag")).alias("magnitude"),
        _prop("place").alias("place"),
        _prop("title").alias("title"),
        _prop("url").alias("url"),
        coordinate(_coords(), 0).alias("longitude"),
        coordinate(_coords(), 1).alias("latitude"),
        nan_to_null(coordinate(_coords(), 2)).alias("depth_km"),
        _run_text(run_date).alias("run_date"),
    )


def flatten_append(features: DataFrame) -> DataFrame:
    """Oldest profile's eleven columns without casts: times stay epoch milliseconds, NaN stays NaN."""
    return features.select(
        F.col("id").alias("id"),
        coordinate(_coords(), 0).alias("longitude"),
        coordinate(_coords(), 1).alias("latitude"),
        coordinate(_coords(), 2).alias("elevation"),
        _prop("title").alias("title"),
        _prop("place").alias("place_description"),
        _prop("sig").cast("long").alias("sig"),
        _prop("mag").alias("mag"),
        _prop("magType").alias("magType"),
        _prop("time").cast("long").alias("time"),
        _prop("updated").cast("long").alias("updated"),
    )


def fill_missing(silver: DataFrame) -> DataFrame:
    """Zero-fill of the oldest profile: null longitude, latitude and time become 0 (time 0 is
    1970-01-01T00:00:00 UTC). ``updated`` and every other column are left alone."""
    return (
        silver.withColumn("longitude", F.coalesce(F.col("longitude"), F.lit(0.0)))
        .withColumn("latitude", F.coalesce(F.col("latitude"), F.lit(0.0)))
        .withColumn("time", F.coalesce(F.col("time"), F.lit(0).cast("long")))
    )


def append_silver(features: DataFrame) -> DataFrame:
    """Oldest profile's silver rows: flattened, zero-filled, epoch times as millisecond timestamps."""
    filled = fill_missing(flatten_append(features))
    return filled.withColumn("time", epoch_ms_to_timestamp(F.col("time"))).withColumn(
        "updated", epoch_ms_to_timestamp(F.col("updated"))
    )


def stamp_run_date(df: DataFrame, run_date=None, column: str = "run_date") -> DataFrame:
    """Label rows with their run date as ``YYYY-MM-DD`` text: the given date for every row, or each
    row's own run date when none is given."""
    return df.withColumn(column, _run_text(run_date))
