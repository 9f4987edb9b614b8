"""Row filters of the silver layer and the report of what they reject."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.geometry import valid_position
from eventlake.functions.numbers import nan_to_null
from eventlake.functions.times import midnight

NULL_ID, BAD_POSITION, NULL_TIME = "null_id", "bad_position", "null_time"


def require_not_null(df: DataFrame, cols=("event_id", "event_ts")) -> DataFrame:
    """Drop rows where any of ``cols`` is null; an empty string is not null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def valid_coordinates(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Keep rows whose latitude is in [-90, 90] and longitude in [-180, 180], ends included."""
    return df.where(valid_position(lat, lon))


def validate_lake(silver: DataFrame) -> DataFrame:
    """The lake silver rules: an id, an event time and a valid position."""
    return valid_coordinates(require_not_null(silver))


def rejection_reason(id_col: str = "event_id", ts_col: str = "event_ts",
                     lat: str = "latitude", lon: str = "longitude"):
    """The first lake rule a row fails, or null when it passes all of them."""
    return (
        F.when(F.col(id_col).isNull(), F.lit(NULL_ID))
        .when(~valid_position(lat, lon), F.lit(BAD_POSITION))
        .when(F.col(ts_col).isNull(), F.lit(NULL_TIME))
    )


def rejected_rows(silver: DataFrame) -> DataFrame:
    """Rows the lake rules drop, each with the first rule it fails, as ``reason``."""
    return silver.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())


def events_since(df: DataFrame, start, ts_col: str = "event_ts") -> DataFrame:
    """Events strictly after midnight UTC of ``start``, with no upper bound (incremental reads)."""
    return df.where(F.col(ts_col) > midnight(start))


def events_in_window(df: DataFrame, start, end, ms_col) -> DataFrame:
    """Events in the half-open window [start, end) of UTC midnights, on epoch milliseconds, so
    consecutive windows never overlap."""
    lo = _midnight_ms(start)
    hi = _midnight_ms(end)
    col = F.col(ms_col) if isinstance(ms_col, str) else ms_col
    return df.where((col >= F.lit(lo)) & (col < F.lit(hi)))


def _midnight_ms(d) -> int:
    day = d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))
    return (day - dt.date(1970, 1, 1)).days * 86_400_000


def min_magnitude(df: DataFrame, floor: float | None, mag_col="mag") -> DataFrame:
    """Optional magnitude floor: with a floor, keep rows with ``mag >= floor`` (null and NaN drop,
    also for a floor of 0); without one, every row passes."""
    if floor is None:
        return df
    col = F.col(mag_col) if isinstance(mag_col, str) else mag_col
    return df.where(nan_to_null(col) >= F.lit(float(floor)))
