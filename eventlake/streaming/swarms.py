"""Alerts for swarms, many events in one area in close succession, kept up to date while reports arrive.

The stream keeps, for each cell of one degree, the groups of reports that follow each other closely: when a group begins and ends, when each
of its events was first reported to have occurred, and its greatest magnitude. A late report extends a group or joins two; repeated reports change
nothing. So the alerts do not depend on the order in which reports arrive, nor on how they are cut into micro-batches.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventlake.plans.layers import lake_validated
from eventlake.streaming.jobs import AVAILABLE_NOW, StreamPaths, _run, _source

CELL = ["cell_lat", "cell_lon"]
ALERT = "cell_lat int, cell_lon int, start_s long, end_s long, alert_s long, event_count long, max_mag double"
TIMES = {"start_ts": "start_s", "end_ts": "end_s", "alert_ts": "alert_s"}
#: A group of reports: first and last second, the first second of each event, greatest magnitude or None.
Group = tuple[int, int, dict[str, int], float | None]


def merged_groups(groups: list[Group], gap: int) -> list[Group]:
    """Groups in order of time, joined where one begins at most ``gap`` seconds after the end of another."""
    joined: list[Group] = []
    for start, end, events, mag in sorted(groups, key=lambda g: g[:2]):
        if joined and start - joined[-1][1] <= gap:
            first, last, known, most = joined.pop()
            for event, second in events.items():
                known[event] = min(second, known.get(event, second))
            joined.append((first, max(last, end), known, max((m for m in (mag, most) if m is not None), default=None)))
        else:
            joined.append((start, end, dict(events), mag))
    return joined


def alerts(groups: list[Group], least_events: int) -> list[tuple]:
    """Start, end, time of the alert, number of events and greatest magnitude of each group with enough events."""
    return [(start, end, sorted(events.values())[least_events - 1], len(events), mag)
            for start, end, events, mag in groups if len(events) >= least_events]


def watch_swarms(spark: SparkSession, paths: StreamPaths, schema: T.StructType, gap_seconds: int = 24 * 3600, least_events: int = 5,
                 trigger: dict | None = None, max_files: int | None = None, wait: bool = True) -> StreamingQuery:
    """Stream nested feature records into swarm alerts below ``paths.sink``; ``read_alerts`` shows the current ones.

    Each micro-batch stores all alerts of every cell where one has changed, in a folder of its own. A batch that is repeated
    after a stop replaces its folder, and the newest folder that names a cell counts.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    reports = lake_validated(_source(spark, paths.source, schema, max_files)).select(
        F.floor("latitude").cast("int").alias("cell_lat"),
        F.when(F.col("longitude") == 180, -180).otherwise(F.floor("longitude")).cast("int").alias("cell_lon"),
        F.unix_seconds("event_ts").alias("second"), "event_id", "mag")

    def update(cell: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before = pickle.loads(state.get[0]) if state.exists else []
        groups = list(before)
        for batch in batches:
            groups += [(second, second, {event: second}, None if np.isnan(mag) else mag)
                       for second, event, mag in zip(batch["second"].tolist(), batch["event_id"], batch["mag"].astype(float).tolist())]
        shown = alerts(before, least_events)
        groups = merged_groups(groups, gap_seconds)
        state.update((pickle.dumps(groups),))
        if (now := alerts(groups, least_events)) != shown:
            yield pd.DataFrame([(*cell, *alert) for alert in now], columns=[part.split()[0] for part in ALERT.split(", ")]).astype({"max_mag": float})

    changed = reports.groupBy(*CELL).applyInPandasWithState(update, ALERT, "groups binary", "update", GroupStateTimeout.NoTimeout)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{paths.sink}/batch={batch_id}")

    query = (changed.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", paths.checkpoint)
             .trigger(**(trigger or AVAILABLE_NOW)).start())
    return _run(query, wait)


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """The current alerts: ``cell_lat, cell_lon, start_ts, end_ts, alert_ts, event_count, max_mag``."""
    stored = spark.read.schema(f"{ALERT}, batch long").parquet(sink)
    newest = stored.withColumn("newest", F.max("batch").over(Window.partitionBy(*CELL))).where("batch = newest")
    return newest.select(*CELL, *[F.timestamp_seconds(second).alias(name) for name, second in TIMES.items()], "event_count", "max_mag")
