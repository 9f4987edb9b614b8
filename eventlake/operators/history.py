"""What each run revealed about an event, as periods during which its values stayed the same."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.operators.flatten import UPDATED_MS

#: The values whose changes start a new period. They also decide, greatest first, between revisions made at one time.
VALUES = ["event_ts", "latitude", "longitude", "mag", "sig"]


def event_history(revisions: DataFrame) -> DataFrame:
    """Periods (``event_id, valid_from, valid_to`` and the values) from validated revisions of all runs.

    An event's state after a run is its newest revision in this and all earlier runs. Runs are first reduced to one
    revision of each event, so the periods of an event are made from at most one row for each run date, whatever the
    number of its revisions. ``valid_to`` is the run date on which other values took over, null for the current state.
    """
    order = ["updated_ts", UPDATED_MS, "run_day", *VALUES]
    daily = revisions.withColumn("run_day", F.col("run_date").cast("date"))
    daily = daily.groupBy("event_id", "run_day").agg(F.max(F.struct(*order)).alias("newest"))
    runs = Window.partitionBy("event_id").orderBy("run_day")
    states = daily.select("event_id", "run_day", F.max("newest").over(runs.rowsBetween(Window.unboundedPreceding, 0)).alias("state"))
    values = F.struct(*[F.col(f"state.{v}").alias(v) for v in VALUES])
    states = states.select("event_id", "run_day", values.alias("state"))
    changed = ~F.col("state").eqNullSafe(F.lag("state").over(runs))
    periods = states.withColumn("changed", changed).where("changed")
    return periods.select("event_id", F.col("run_day").alias("valid_from"), F.lead("run_day").over(runs).alias("valid_to"), "state.*")


def catalogue_as_of(history: DataFrame, day: dt.date | str) -> DataFrame:
    """The events as they were known after the runs up to and including ``day``, one row each."""
    shown = F.lit(str(day)).cast("date")
    current = (F.col("valid_from") <= shown) & (F.col("valid_to").isNull() | (F.col("valid_to") > shown))
    return history.where(current).drop("valid_from", "valid_to")
