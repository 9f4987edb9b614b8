"""Tells main shocks from their aftershocks by windows that grow with the main shock's magnitude.

The rule is sequential: from the strongest event down, each one that is still free becomes a main shock and takes the
free events in its window. It is applied in rounds over the whole table instead. An event that no free stronger event
could take is a main shock, whatever happens elsewhere; what new main shocks can take is free no longer. Rounds only ask whether
such an event exists, and the search for one ends at the first, so a dense swarm needs no list of its pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.operators.proximity import EARTH_RADIUS_KM, SphereGrid, unit_vector
from eventlake.session import ensure_checkpoint_dir

GRID = SphereGrid(60.0)
SLOT_SECONDS = 30 * 86_400
AXES = ["x", "y", "z"]


def window_km(mag: Column) -> Column:
    """How far from a main shock its aftershocks lie (Gardner and Knopoff)."""
    return F.pow(F.lit(10.0), 0.1238 * mag + 0.983)


def window_seconds(mag: Column) -> Column:
    """How long after a main shock its aftershocks occur (Gardner and Knopoff)."""
    days = F.when(mag < 6.5, F.pow(F.lit(10.0), 0.5409 * mag - 0.547)).otherwise(F.pow(F.lit(10.0), 0.032 * mag + 2.7389))
    return days * 86_400


def _reach(shocks: DataFrame) -> DataFrame:
    """Main shocks, or events that may become one, once for each cell and slot that their window touches.

    An event without a magnitude takes none but itself.
    """
    km, seconds = (F.coalesce(window(F.col("mag")), F.lit(0.0)) for window in (window_km, window_seconds))
    slots = F.sequence(F.col("slot"), F.floor((F.col("time") + seconds) / SLOT_SECONDS))
    chord = 2 * F.sin(km / (2 * EARTH_RADIUS_KM))
    return shocks.select(F.col("event_id").alias("by_id"), F.col("mag").alias("by_mag"), F.col("time").alias("by_time"), seconds.alias("by_seconds"),
                         (chord * chord).alias("by_chord"), *[F.col(a).alias(f"by_{a}") for a in AXES],
                         F.explode(GRID.cells_around(F.col("latitude"), F.col("longitude"), km)).alias("by_at"), slots.alias("slots")
                         ).select("*", F.explode("slots").alias("by_slot")).drop("slots")


def _taken(shocks: DataFrame, reach: DataFrame, itself: bool) -> list[Column]:
    """Whether a stronger event of ``reach`` has a row of ``shocks`` in its window; with ``itself``, each also takes itself."""
    apart = sum(((F.col(a) - F.col(f"by_{a}")) * (F.col(a) - F.col(f"by_{a}")) for a in AXES), F.lit(0.0))
    later = F.col("time") - F.col("by_time")
    tie = (F.col("by_mag") == F.col("mag")) & ((later > 0) | (F.col("by_id") < F.col("event_id")))
    stronger = F.col("by_mag").isNotNull() & (F.col("mag").isNull() | (F.col("by_mag") > F.col("mag")) | tie)
    takes = F.coalesce(stronger, F.lit(False)) & (apart <= F.col("by_chord")) & (later >= 0) & (later <= F.col("by_seconds"))
    same = [F.col("at.band") == F.col("by_at.band"), F.col("at.cell") == F.col("by_at.cell"), F.col("slot") == F.col("by_slot")]
    return [*same, takes | (F.col("by_id") == F.col("event_id")) if itself else takes]


def declustered(events: DataFrame) -> DataFrame:
    """``events``, one row for each event, with ``mainshock_id``: the event that it belongs to, itself for a main shock.

    Events are ranked by magnitude, then earlier time, then smaller id. A main shock takes the events in its window that no
    higher-ranked one has taken; its aftershocks take none. Events without a magnitude come last and take none.
    """
    ensure_checkpoint_dir(events.sparkSession)
    lat, lon, time = F.col("latitude"), F.col("longitude"), F.unix_seconds("event_ts")
    shocks = events.select("event_id", "mag", lat, lon, time.alias("time"), *[v.alias(a) for v, a in zip(unit_vector(lat, lon), AXES)],
                           GRID.cell(lat, lon).alias("at"), F.floor(time / SLOT_SECONDS).alias("slot")).checkpoint()
    free, mains = shocks, shocks.where("false")
    while not free.isEmpty():
        stronger = _reach(free.where("mag IS NOT NULL"))
        new = free.join(stronger, _taken(free, stronger, itself=False), "left_anti").checkpoint()
        taking = _reach(new)
        free = free.join(taking, _taken(free, taking, itself=True), "left_anti").checkpoint()
        mains = mains.unionByName(new)
    taking = _reach(mains)
    first = F.min(F.struct((-F.col("by_mag")).alias("rank"), "by_time", "by_id"))["by_id"]
    taken = shocks.join(taking, _taken(shocks, taking, itself=True)).groupBy("event_id").agg(first.alias("mainshock_id"))
    return events.join(taken, "event_id")
