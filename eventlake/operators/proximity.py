"""Searches by distance on the sphere: grid cells to join on, and exact distances between points.

The grid cuts the sphere into bands of equal height and each band into cells about as wide as it is high, so a cell
near a pole is as large as one at the equator, and longitude 180 is no border. A circle is covered by the few
cells that it touches, which turns a search by distance into a join on equal cells.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def unit_vector(lat: Column, lon: Column) -> list[Column]:
    """The position as a point of the unit sphere."""
    across = F.cos(F.radians(lat))
    return [across * F.cos(F.radians(lon)), across * F.sin(F.radians(lon)), F.sin(F.radians(lat))]


def squared_chord(km: float) -> float:
    """Squared straight distance, on the unit sphere, between points ``km`` apart along the surface."""
    return 4 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2) ** 2


@dataclass(frozen=True)
class SphereGrid:
    """Cells of at most ``size_km`` in height and width."""

    size_km: float

    @property
    def height(self) -> float:
        return math.degrees(self.size_km / EARTH_RADIUS_KM)

    def _cells_in(self, band: Column) -> Column:
        """How many cells a band has; its edge nearest to the equator is the longest."""
        low = band * self.height - 90
        widest = F.greatest(F.lit(0.0), low, -(low + self.height))
        return F.greatest(F.lit(1), F.ceil(360 * F.cos(F.radians(F.least(widest, F.lit(90.0)))) / self.height)).cast("int")

    def cell(self, lat: Column, lon: Column) -> Column:
        """The cell that holds a position, as ``band`` and ``cell``."""
        band = F.floor((lat + 90) / self.height).cast("int")
        cells = self._cells_in(band)
        return F.struct(band.alias("band"), F.pmod(F.floor((lon + 180) / 360 * cells).cast("int"), cells).alias("cell"))

    def block(self, band: Column, cell: Column, size: int) -> Column:
        """The block that a cell belongs to, about ``size`` cells in height and width, as ``band`` and ``cell`` of its own."""
        row = F.floor(band / size).cast("int")
        blocks = F.greatest(F.lit(1), F.floor(self._cells_in(row * size) / size).cast("int"))
        return F.struct(row.alias("band"), F.floor(cell * blocks / self._cells_in(band)).cast("int").alias("cell"))

    def cells_around(self, lat: Column, lon: Column, radius_km: float | Column) -> Column:
        """All cells that the circle of ``radius_km`` around a position touches."""
        distance = F.lit(float(radius_km)) if isinstance(radius_km, (int, float)) else radius_km
        radius = F.degrees(distance / EARTH_RADIUS_KM) * (1 + 1e-9) + 1e-9
        last_band = math.floor(180 / self.height)
        bands = F.sequence(F.greatest(F.floor((lat - radius + 90) / self.height), F.lit(0)).cast("int"),
                           F.least(F.floor((lat + radius + 90) / self.height), F.lit(last_band)).cast("int"))
        over_pole = F.abs(lat) + radius >= 90
        widest = F.least(F.sin(F.radians(radius)) / F.cos(F.radians(lat)), F.lit(1.0))
        reach = F.when(over_pole, 180.0).otherwise(F.degrees(F.asin(widest)) + 1e-9)

        def in_band(band: Column) -> Column:
            cells = self._cells_in(band)
            first = F.floor((lon - reach + 180) / 360 * cells).cast("int")
            last = F.least(F.floor((lon + reach + 180) / 360 * cells).cast("int"), first + cells - 1)
            return F.transform(F.sequence(first, last), lambda c: F.struct(band.alias("band"), F.pmod(c, cells).alias("cell")))

        return F.flatten(F.transform(bands, in_band))
