"""Nearest-place lookup: give each position the nearest place of a gazetteer of any size.

The places are sorted along a space-filling curve and cut into blocks that a task can hold. Each distinct
position goes to the blocks that can hold its nearest place, nearly always one: those whose bounding box
is no farther away than the nearest of a few sampled places. Inside a task, the block is searched in the same way,
leaf by leaf. Only the boxes and the sample, both of bounded size, pass through the driver, and a crowd
of positions around one block is spread over several tasks.

Great-circle search measures chords between points on the unit sphere, so neither the poles nor longitude
180 need special care. Places about as near as the best one are then ranked by their haversine term, rounded to 12
decimals, ties going to the smallest ``place_id``. The planar variant does the same with degrees.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.geometry import valid_position
from eventlake.session import ensure_checkpoint_dir

EARTH_RADIUS_KM = 6371.0
#: Places in a block. Gazetteers of more than MOST_BLOCKS times as many get larger blocks instead of more.
BLOCK_PLACES = 8_192
MOST_BLOCKS = 4_096
#: Places sampled for the first estimate: one in SAMPLE_STEP, and about SAMPLE_PLACES at most.
SAMPLE_STEP = 16
SAMPLE_PLACES = 65_536
#: Positions that one task searches a block for.
TASK_POSITIONS = 8_192
#: Places in a leaf, and neighbouring positions looked at together.
LEAF = 32
NEIGHBOURS = 64
#: Squared distances this close may still tie. Equal 12-decimal haversine terms differ by up to 4e-12 here.
TOLERANCE = {"great_circle": 8e-12, "planar": 1e-9}


def _curve(lat: Column, lon: Column) -> Column:
    """Place on a Z-order curve: the bits of both coordinates in turn."""

    def spread(share: Column) -> Column:
        bits = F.least(F.greatest(share, F.lit(0.0)) * 65536, F.lit(65535.0)).cast("long")
        for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
        return bits

    return F.shiftleft(spread((lat + 90) / 180), 1).bitwiseOR(spread((lon + 180) / 360))


def _axes(lat: Column, lon: Column, metric: str) -> list[Column]:
    if metric == "planar":
        return [lat, lon]
    return [F.cos(F.radians(lat)) * F.cos(F.radians(lon)), F.cos(F.radians(lat)) * F.sin(F.radians(lon)), F.sin(F.radians(lat))]


def points(lat: np.ndarray, lon: np.ndarray, metric: str) -> np.ndarray:
    """Positions as points whose straight distance orders them as ``metric`` does."""
    if metric == "planar":
        return np.stack([lat, lon], axis=1)
    phi, lam = np.radians(lat), np.radians(lon)
    return np.stack([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)], axis=1)


def haversine_term(lat1, lon1, lat2, lon2) -> np.ndarray:
    """The haversine term ``h``; the distance is ``2 R asin(sqrt(h))``. Wraps across longitude 180."""
    p1, p2 = np.radians(lat1), np.radians(lat2)
    h = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    return np.clip(h, 0.0, 1.0)


def box_distances(p: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each box, 0 inside it."""
    total = np.zeros((len(p), len(low)))
    for axis in range(p.shape[1]):
        at = p[:, axis, None]
        total += np.maximum(np.maximum(low[:, axis] - at, at - high[:, axis]), 0) ** 2
    return total


def near_each_other(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """An order of positions in which NEIGHBOURS of them in a row lie close together: strips from south to north, each from west to east."""
    strips = max(1, round(math.sqrt(len(lat) / NEIGHBOURS)))
    strip = np.empty(len(lat), np.int64)
    strip[np.argsort(lat, kind="stable")] = np.arange(len(lat)) * strips // max(1, len(lat))
    return np.lexsort((lon, strip))


def boxes_between(some: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances of the box around the points ``some`` to each box: of their nearest and of their farthest ends."""
    first, last = some.min(axis=0), some.max(axis=0)
    nearest = np.maximum(np.maximum(low - last, first - high), 0)
    farthest = np.maximum(high - first, last - low)
    return (nearest ** 2).sum(axis=1), (farthest ** 2).sum(axis=1)


def nearest_points(p: np.ndarray, places: np.ndarray, slack: float) -> Iterator[tuple]:
    """For a few of the points ``p`` at a time: their start, the squared distance of each to the nearest of
    ``places``, and the pairs (point, place) within ``slack`` of it. Points, and places, that follow each other should be close."""
    filled = np.pad(places, ((0, -len(places) % LEAF), (0, 0)), mode="edge").reshape(-1, LEAF, places.shape[1])
    low, high = filled.min(axis=1), filled.max(axis=1)
    for start in range(0, len(p), NEIGHBOURS):
        some = p[start:start + NEIGHBOURS]
        nearest, farthest = boxes_between(some, low, high)
        # Rounding must not lose a leaf, hence a little more than the least distance.
        near = np.flatnonzero(nearest <= farthest.min() * (1 + 1e-9) + slack + 1e-15)
        bounds = box_distances(some, low[near], high[near])
        first = ((filled[near[bounds.argmin(axis=1)]] - some[:, None]) ** 2).sum(axis=2).min(axis=1)
        rows, leaves = np.nonzero(bounds <= first[:, None] + slack)
        leaves = near[leaves]
        away = ((filled[leaves] - some[rows, None]) ** 2).sum(axis=2)
        best = first.copy()
        np.minimum.at(best, rows, away.min(axis=1))
        pair, place = np.nonzero(away <= best[rows, None] + slack)
        yield start, best, rows[pair], np.minimum(leaves[pair] * LEAF + place, len(places) - 1)


def search_block(positions: pd.DataFrame, places: pd.DataFrame, metric: str) -> pd.DataFrame:
    """Each position (``latitude, longitude``) with the nearest of ``places`` (``place_id, lat, lon, cc, curve``):
    ``score`` to compare by, ``place_id, cc, distance``. Without places these are null."""
    if places.empty:
        return positions[["latitude", "longitude"]].assign(score=None, place_id=None, cc=None, distance=None)
    places = places.sort_values(["curve", "lat", "lon"])
    ids, lat, lon = (places[c].to_numpy() for c in ("place_id", "lat", "lon"))
    at_lat, at_lon = positions["latitude"].to_numpy(), positions["longitude"].to_numpy()
    order = near_each_other(at_lat, at_lon)
    at_lat, at_lon = at_lat[order], at_lon[order]
    found = []
    for start, _, rows, cols in nearest_points(points(at_lat, at_lon, metric), points(lat, lon, metric), TOLERANCE[metric]):
        rows = rows + start
        if metric == "planar":
            distance = np.sqrt((at_lat[rows] - lat[cols]) ** 2 + (at_lon[rows] - lon[cols]) ** 2)
            score = distance
        else:
            term = haversine_term(at_lat[rows], at_lon[rows], lat[cols], lon[cols])
            distance, score = 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(term)), np.floor(term * 1e12 + 0.5)
        order = np.lexsort((ids[cols], score, rows))
        best = order[np.unique(rows[order], return_index=True)[1]]
        found.append(pd.DataFrame({
            "latitude": at_lat[rows[best]], "longitude": at_lon[rows[best]], "score": score[best],
            "place_id": ids[cols[best]], "cc": places["cc"].to_numpy()[cols[best]], "distance": distance[best],
        }))
    return pd.concat(found)


def _place_blocks(places: DataFrame) -> tuple[DataFrame, int]:
    """Places cut into blocks along the curve, and how many rows the gazetteer has. Of places at one position,
    only the smallest id can win. The blocks are stored, as a repeated task could cut them elsewhere."""
    rows = places.count()
    lat, lon = F.col("lat").cast("double"), F.col("lon").cast("double")
    usable = places.select(F.col("place_id").cast("long"), lat.alias("lat"), lon.alias("lon"), F.col("cc").cast("string")).where(
        "place_id IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180")
    sites = usable.groupBy("lat", "lon").agg(F.min(F.struct("place_id", "cc")).alias("place"))
    sites = sites.select("place.place_id", "lat", "lon", "place.cc", _curve(F.col("lat"), F.col("lon")).alias("curve"))
    blocks = min(MOST_BLOCKS, math.ceil(rows / BLOCK_PLACES)) or 1
    cut = sites.repartitionByRange(blocks, "curve", "lat", "lon").withColumn("block", F.spark_partition_id())
    return cut.checkpoint(), rows


def nearest_places(positions: DataFrame, places: DataFrame, metric: str = "great_circle",
                   lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Distinct valid positions with their nearest place (``place_id, lat, lon, cc``): ``latitude, longitude,
    place_id, cc`` and ``distance_km`` (great circle) or ``distance_deg`` (planar). Null and invalid positions
    are left out; without any place, the columns of the place are null."""
    if metric not in TOLERANCE:
        raise ValueError(f"unknown metric {metric!r}")
    ensure_checkpoint_dir(positions.sparkSession)
    # The search code travels with the tasks, so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    sites, rows = _place_blocks(places)
    axes = _axes(F.col("lat"), F.col("lon"), metric)
    corners = [bound(axis).alias(f"{name}{i}") for name, bound in (("low", F.min), ("high", F.max)) for i, axis in enumerate(axes)]
    boxes = sites.groupBy("block").agg(*corners).toPandas()
    step = max(SAMPLE_STEP, math.ceil(rows / SAMPLE_PLACES))
    sample = sites.where(F.pmod(F.xxhash64("place_id"), F.lit(step)) == 0).select("lat", "lon", "curve").toPandas().sort_values("curve")
    block_ids = boxes["block"].to_numpy()
    low, high = (boxes[[f"{name}{i}" for i in range(len(axes))]].to_numpy() for name in ("low", "high"))
    known = points(sample["lat"].to_numpy(), sample["lon"].to_numpy(), metric)

    def choose_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(block_ids):
                yield batch.assign(block=-1)
                continue
            batch = batch.iloc[near_each_other(batch["latitude"].to_numpy(), batch["longitude"].to_numpy())]
            p = points(batch["latitude"].to_numpy(), batch["longitude"].to_numpy(), metric)
            reach = np.full(len(p), np.inf)
            for start, best, _, _ in nearest_points(p, known, 0.0) if len(known) else ():
                reach[start:start + len(best)] = best
            rows, blocks = [], []
            for start in range(0, len(p), NEIGHBOURS):
                some, limit = p[start:start + NEIGHBOURS], reach[start:start + NEIGHBOURS] + TOLERANCE[metric]
                near = np.flatnonzero(boxes_between(some, low, high)[0] <= limit.max())
                at, block = np.nonzero(box_distances(some, low[near], high[near]) <= limit[:, None])
                rows.append(at + start)
                blocks.append(block_ids[near[block]])
            if rows:
                yield batch.iloc[np.concatenate(rows)].assign(block=np.concatenate(blocks))

    valid = positions.select(F.col(lat).alias("latitude"), F.col(lon).alias("longitude")).where(valid_position("latitude", "longitude"))
    asked = valid.distinct().mapInPandas(choose_blocks, "latitude double, longitude double, block int").checkpoint()
    # One row per block: small enough to send everywhere.
    tasks = F.broadcast(asked.groupBy("block").agg(F.ceil(F.count("*") / TASK_POSITIONS).alias("tasks")))
    asked = asked.join(tasks, "block").withColumn("task", F.pmod(F.xxhash64("latitude", "longitude"), "tasks")).drop("tasks")
    copies = sites.join(tasks, "block").withColumn("task", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1))).drop("tasks")

    def search(asked: pd.DataFrame, places: pd.DataFrame) -> pd.DataFrame:
        return search_block(asked, places, metric)

    found = asked.groupBy("block", "task").cogroup(copies.groupBy("block", "task")).applyInPandas(
        search, "latitude double, longitude double, score double, place_id long, cc string, distance double")
    best = found.groupBy("latitude", "longitude").agg(F.min(F.struct("score", "place_id", "cc", "distance")).alias("best"))
    distance = "distance_km" if metric == "great_circle" else "distance_deg"
    return best.select("latitude", "longitude", "best.place_id", "best.cc", F.col("best.distance").alias(distance))


def with_country_code(rows: DataFrame, places: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """``rows`` with ``country_code``, that of the nearest place by great-circle distance; null where a
    coordinate is missing or out of range, or the nearest place has no code. Each distinct position is
    looked up once."""
    codes = nearest_places(rows, places, lat=lat, lon=lon).select(
        F.col("latitude").alias("_at_lat"), F.col("longitude").alias("_at_lon"), F.col("cc").alias("country_code"))
    same = (F.col(lat) == F.col("_at_lat")) & (F.col(lon) == F.col("_at_lon"))
    return rows.join(codes, same, "left").drop("_at_lat", "_at_lon")
