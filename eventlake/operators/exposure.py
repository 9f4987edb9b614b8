"""How many places and people are close to each event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.geometry import valid_position
from eventlake.operators.proximity import SphereGrid, squared_chord, unit_vector
from eventlake.session import ensure_checkpoint_dir

#: Positions of events and of places that one task compares with each other.
TASK_POSITIONS = 4_096


def _shards(rows: DataFrame, name: str) -> DataFrame:
    """How many tasks share the rows of each cell."""
    return rows.groupBy("band", "cell").agg(F.ceil(F.count("*") / TASK_POSITIONS).cast("int").alias(name))


def with_exposure(events: DataFrame, places: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """``events`` with ``place_count`` and ``population``: the places at most ``radius_km`` away and their people.

    Distances are great-circle ones. A null population adds nothing; an event without places near it, or
    without a valid position, has zeros. Positions that several events or several places share are compared once. A crowd of
    either in one cell is dealt to several tasks, each of which compares a part of the events with a part of the places.
    """
    ensure_checkpoint_dir(events.sparkSession)
    grid, limit = SphereGrid(radius_km), squared_chord(radius_km)
    lat, lon = F.col("latitude"), F.col("longitude")
    names = ["x", "y", "z"]
    at = [v.alias(n) for v, n in zip(unit_vector(lat, lon), names)]
    sites = (places.select(F.col("lat").cast("double").alias("latitude"), F.col("lon").cast("double").alias("longitude"), "population")
             .where(valid_position("latitude", "longitude")).groupBy("latitude", "longitude")
             .agg(F.count("*").alias("places"), F.sum("population").alias("people")))
    sites = sites.select("places", "people", *at, grid.cell(lat, lon).alias("at")).select("*", "at.*").drop("at").checkpoint()
    asked = events.select(lat, lon).where(valid_position("latitude", "longitude")).distinct()
    asked = (asked.select(lat, lon, *at, F.explode(grid.cells_around(lat, lon, radius_km)).alias("at"))
             .select("*", "at.*").drop("at").join(sites.select("band", "cell").distinct(), ["band", "cell"]).checkpoint())

    tasks = _shards(sites, "site_tasks").join(_shards(asked, "event_tasks"), ["band", "cell"]).checkpoint()

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row with its own share of the cell, once for every share of the other side."""
        shares = F.sequence(F.lit(0), F.col(f"{other}_tasks") - 1)
        return (rows.join(tasks, ["band", "cell"]).withColumn(f"{own}_task", F.pmod(F.xxhash64(*names), F.col(f"{own}_tasks")))
                .withColumn(f"{other}_task", F.explode(shares)).drop("site_tasks", "event_tasks"))

    key = ["band", "cell", "site_task", "event_task"]
    near = dealt(asked, "event", "site").withColumnsRenamed({n: f"event_{n}" for n in names}).withColumn("site_task", F.col("site_task").cast("long"))
    here = dealt(sites, "site", "event").withColumn("event_task", F.col("event_task").cast("long"))
    apart = sum(((F.col(n) - F.col(f"event_{n}")) * (F.col(n) - F.col(f"event_{n}")) for n in names), F.lit(0.0))
    found = near.join(here, key).where(apart <= limit).groupBy("latitude", "longitude").agg(
        F.sum("places").alias("place_count"), F.sum("people").alias("population"))
    found = found.select(F.col("latitude").alias("near latitude"), F.col("longitude").alias("near longitude"), "place_count", "population")
    same = (lat == F.col("near latitude")) & (lon == F.col("near longitude"))
    return events.join(found, same, "left").select(
        *events.columns, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("place_count", "population")])
