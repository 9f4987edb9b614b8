"""Events that follow each other closely in space and time, grouped into sequences.

A dense swarm has far too many close pairs to list them. So events are first put into cells so small that all events
of a cell are linked with each other, and only the cells have to be connected. Each cell has a few parts. Where
even the farthest corners of two parts are close enough, their cells are linked; where the nearest ones are not, they
may stay apart. Single events are compared only between parts that this leaves open and that
are not connected some other way already.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.operators.components import connected_components
from eventlake.operators.proximity import SphereGrid, squared_chord, unit_vector
from eventlake.session import ensure_checkpoint_dir

AXES = ["x", "y", "z"]
#: A cell has this many parts in each direction, and in time.
PARTS = 4
#: A block of cells has this many in each direction, and in time.
BLOCK = 8
CELL, PART = ["band", "cell", "slot"], ["part_lat", "part_lon", "part_time"]


def _gap(low: str, high: str, farthest: bool) -> Column:
    """Distance between the ranges (low, high) of two boxes on one axis: of their farthest or their nearest ends."""
    a, b = F.col(f"a.{high}") - F.col(f"b.{low}"), F.col(f"b.{high}") - F.col(f"a.{low}")
    return F.greatest(a, b) if farthest else F.greatest(-a, -b, F.lit(0))


def _apart(farthest: bool) -> Column:
    gaps = [_gap(f"low_{axis}", f"high_{axis}", farthest) for axis in AXES]
    return sum((g * g for g in gaps[1:]), gaps[0] * gaps[0])


def event_sequences(events: DataFrame, radius_km: float = 30.0, seconds: int = 48 * 3600) -> DataFrame:
    """``event_id, sequence_id, event_count, max_mag`` for every row of ``events``, which has one row for each event.

    Two events are linked at most ``radius_km`` and ``seconds`` apart, ends included. A sequence holds all events that links
    connect; ``sequence_id`` is its smallest event id, and the other columns are its number of events and greatest magnitude.
    """
    ensure_checkpoint_dir(events.sparkSession)
    limit = squared_chord(radius_km)
    grid = SphereGrid(radius_km / math.sqrt(2) * 0.999)  # the diagonal of a cell is shorter than the radius
    lat, lon, time = F.col("latitude"), F.col("longitude"), F.unix_seconds("event_ts")
    fine = grid.height / PARTS
    points = events.select(
        "event_id", "mag", lat, lon, time.alias("time"), *[v.alias(a) for v, a in zip(unit_vector(lat, lon), AXES)],
        grid.cell(lat, lon).alias("at"), F.floor(time / seconds).alias("slot"),
        F.floor(lat / fine).alias("part_lat"), F.floor(lon * F.cos(F.radians(F.floor(lat / fine) * fine)) / fine).alias("part_lon"),
        F.floor(time / (seconds / PARTS)).alias("part_time")).select("*", "at.*").drop("at").checkpoint()

    extent = [f(a).alias(f"{n}_{a}") for a in [*AXES, "time"] for n, f in (("low", F.min), ("high", F.max))]
    parts = points.groupBy(*CELL, *PART).agg(F.min("event_id").alias("least"), F.count("*").alias("events"), F.max("mag").alias("mag"),
                                             F.first("latitude").alias("latitude"), F.first("longitude").alias("longitude"), *extent)
    parts = parts.checkpoint()
    cells = parts.groupBy(*CELL).agg(
        F.min("least").alias("node"), F.sum("events").alias("events"), F.max("mag").alias("mag"),
        *[f(f"{n}_{a}").alias(f"{n}_{a}") for a in [*AXES, "time"] for n, f in (("low", F.min), ("high", F.max))]).checkpoint()
    parts = parts.join(cells.select(*CELL, "node"), CELL).drop("least", "events", "mag")

    # A part reaches as far as the radius from any of its events, plus the distance of its own events.
    around = grid.cells_around(F.col("latitude"), F.col("longitude"), radius_km * (1 + 1 / PARTS * 1.5))
    # A part is sent to the few blocks of cells that it reaches, and from there only to cells that hold events close enough.
    places = F.array_distinct(F.transform(around, lambda c: grid.block(c["band"], c["cell"], BLOCK)))
    times = F.array_distinct(F.array(*[F.floor((F.col("slot") - back) / BLOCK) for back in (0, 1)]))
    sent = parts.withColumn("place", F.explode(places)).withColumn("period", F.explode(times))
    held = cells.withColumn("place", grid.block(F.col("band"), F.col("cell"), BLOCK)).withColumn("period", F.floor(F.col("slot") / BLOCK))
    same_block = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("place", "period")]
    # Of two parts, the later one searches, or that of the smaller node.
    once = (F.col("a.slot") > F.col("b.slot")) | (F.col("a.slot") == F.col("b.slot")) & (F.col("a.node") < F.col("b.node"))
    possible = (_apart(False) <= limit) & (_gap("low_time", "high_time", False) <= seconds)
    sure = (_apart(True) <= limit) & (_gap("low_time", "high_time", True) <= seconds)
    side = lambda s: F.struct(*[F.col(f"{s}.{c}") for c in [*CELL, *PART]]).alias(f"{s}_part")
    near = sent.alias("a").join(held.alias("b"), same_block).where(once & possible).select(
        *[F.col(f"a.{c}") for c in parts.columns], *[F.col(f"b.{c}").alias(f"near_{c}") for c in CELL])
    pairs = (near.alias("a").join(parts.alias("b"), [F.col(f"a.near_{c}") == F.col(f"b.{c}") for c in CELL]).where(possible)
             .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"), sure.alias("sure"),
                     F.when(~sure, side("a")).alias("a_part"), F.when(~sure, side("b")).alias("b_part")).distinct().checkpoint())

    groups = connected_components(pairs.where("sure").select("a", "b"))
    group_of = lambda s: groups.select(F.col("node").alias(s), F.col("component").alias(f"{s}_group"))
    unsure = pairs.where("NOT sure").join(group_of("a"), "a", "left").join(group_of("b"), "b", "left").select(
        F.coalesce("a_group", "a").alias("a"), F.coalesce("b_group", "b").alias("b"), "a_part", "b_part").where("a <> b")
    members = lambda s: points.select(F.struct(*CELL, *PART).alias(f"{s}_part"), *[F.col(c).alias(f"{s}_{c}") for c in [*AXES, "time"]])
    distance = sum(((F.col(f"a_{c}") - F.col(f"b_{c}")) * (F.col(f"a_{c}") - F.col(f"b_{c}")) for c in AXES), F.lit(0.0))
    close = (distance <= limit) & (F.abs(F.col("a_time") - F.col("b_time")) <= seconds)
    found = unsure.join(members("a"), "a_part").join(members("b"), "b_part").where(close).select("a", "b").distinct()
    merged = connected_components(found).select(F.col("node").alias("group"), "component")

    named = (cells.join(groups.withColumnRenamed("component", "group"), "node", "left").withColumn("group", F.coalesce("group", "node"))
             .join(merged, "group", "left").withColumn("sequence_id", F.coalesce("component", "group")))
    totals = named.groupBy("sequence_id").agg(F.sum("events").alias("event_count"), F.max("mag").alias("max_mag"))
    by_cell = named.select(*CELL, "sequence_id").join(totals, "sequence_id")
    return points.select("event_id", *CELL).join(by_cell, CELL).select("event_id", "sequence_id", "event_count", "max_mag")
