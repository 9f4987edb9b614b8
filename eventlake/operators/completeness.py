"""From which magnitude a catalogue is complete, and how small events outnumber large ones."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Magnitudes are counted in steps of a tenth.
STEP = 0.1


def magnitude_counts(events: DataFrame, by: list[str]) -> DataFrame:
    """Events by ``by`` and ``magnitude``, rounded to one decimal as written (1.15 gives 1.2), half away from zero.

    Events without a magnitude are left out. Counts of several loads add up to those of all of them together.
    """
    rounded = F.round(F.col("mag").cast("string").cast("decimal(20,10)"), 1).cast("decimal(12,1)")
    return events.select(*by, rounded.alias("magnitude")).where("magnitude IS NOT NULL").groupBy(*by, "magnitude").agg(
        F.count("*").alias("events"))


def completeness(counts: DataFrame, by: list[str]) -> DataFrame:
    """One row for each group of ``by`` from its ``magnitude_counts``.

    ``completeness_mag`` is the magnitude that most events have, the greatest of several; ``complete_count`` events reach
    it. ``b_value`` is the maximum-likelihood slope of the frequencies above it (Aki, corrected for the width of a step).
    """
    group = Window.partitionBy(*by)  # a group has one row for each tenth of a magnitude
    most = F.max(F.struct("events", "magnitude")).over(group)["magnitude"]
    complete = F.col("magnitude") >= F.col("completeness")
    found = counts.withColumn("completeness", most).groupBy(*by, "completeness").agg(
        F.sum("events").alias("event_count"), F.sum(F.when(complete, F.col("events"))).alias("complete_count"),
        F.sum(F.when(complete, F.col("events") * (F.col("magnitude") - F.col("completeness")))).cast("double").alias("above"))
    slope = math.log10(math.e) / (F.col("above") / F.col("complete_count") + STEP / 2)
    return found.select(*by, "event_count", F.col("completeness").cast("double").alias("completeness_mag"), "complete_count",
                        slope.alias("b_value"))
