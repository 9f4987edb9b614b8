"""Access to positions inside nested feature records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def coordinate(coords: Column, i: int) -> Column:
    """Element ``i`` of a coordinate list; null when the list is null or shorter (never an error)."""
    return F.get(coords, i)


def valid_position(latitude: Column | str, longitude: Column | str) -> Column:
    """Latitude in [-90, 90] and longitude in [-180, 180], ends included; null positions are not valid."""
    lat = F.col(latitude) if isinstance(latitude, str) else latitude
    lon = F.col(longitude) if isinstance(longitude, str) else longitude
    return F.coalesce(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0), F.lit(False))
