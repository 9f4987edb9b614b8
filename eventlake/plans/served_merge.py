"""One clean event table from the gold rows that earlier loaders served.

Loaders wrote times, class labels and missing positions in different ways. Rows are brought into one form, those that name no
real event go to a quarantine with the reason, and of each event the row of the latest run stays.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake import schemas
from eventlake.functions.classes import HIGH, LOW, MODERATE, class_match
from eventlake.functions.geometry import valid_position
from eventlake.functions.numbers import nan_to_null
from eventlake.functions.times import timestamp_to_date
from eventlake.session import fresh_folder, use_utc
from eventlake.tables import read_table

COLUMNS = schemas.SERVED_EVENTS.names
CLASS_LABELS = {"low": LOW, "medium": MODERATE, "high": HIGH}
#: After the run date and the loader, these decide between rows of an event: the greatest wins, null is least.
TIE_BREAK = ["event_ts", "latitude", "longitude", "mag", "country_code", "sig_class", "loader"]


@dataclass
class MergeReport:
    """Rows read, rejected, superseded by another row of their event, and kept."""

    read: int
    rejected: int
    superseded: int
    kept: int


def cleaned(served: DataFrame) -> DataFrame:
    """Served rows with whole-second times, their UTC date, no NaN, and one label for each class (null for others)."""
    matched = class_match(F.trim("sig_class"))
    known = F.coalesce(*[F.when(matched == found, F.lit(label)) for found, label in CLASS_LABELS.items()])
    whole = served.withColumns({"event_ts": F.date_trunc("second", "event_ts"), "mag": nan_to_null(F.col("mag")), "sig_class": known})
    return whole.withColumn("event_date", timestamp_to_date("event_ts"))


def quarantine_reason() -> Column:
    """Why a cleaned row names no real event; null for all others."""
    filled_in = (F.col("loader") == "append") & (F.col("latitude") == 0) & (F.col("longitude") == 0)
    return (F.when(F.col("event_id").isNull(), "null_id").when(F.unix_seconds("event_ts") == 0, "zero_time")
            .when(~valid_position("latitude", "longitude"), "bad_position").when(filled_in, "filled_position"))


def merge_served(served: DataFrame, root: str) -> MergeReport:
    """Write ``<root>/events``, one row for each event, and ``<root>/quarantine``, rejected rows as they were with ``reason``."""
    spark = served.sparkSession
    rows = cleaned(served.select(F.struct(*COLUMNS).alias("stored"), *COLUMNS)).withColumn("reason", quarantine_reason())
    rows.where("reason IS NOT NULL").select("stored.*", "reason").write.mode("overwrite").parquet(f"{root}/quarantine")
    order = F.struct("run_date", (F.col("loader") == "lake").alias("by lake"), *TIE_BREAK, "event_date")
    newest = rows.where("reason IS NULL").groupBy("event_id").agg(F.max(order).alias("row"))
    newest.select("event_id", "row.*").select(COLUMNS).write.mode("overwrite").parquet(f"{root}/events")
    read, rejected, kept = served.count(), spark.read.parquet(f"{root}/quarantine").count(), spark.read.parquet(f"{root}/events").count()
    return MergeReport(read, rejected, read - rejected - kept, kept)


def merged_served_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every served event once, under one set of class labels."""
    use_utc(spark)
    root = fresh_folder(spark, "served_merge")
    merge_served(read_table(spark, tables_dir, "served_events"), root)
    return spark.read.parquet(f"{root}/events")


# Reference SQL (DuckDB dialect, input tables registered as views under their names).
MERGED_SERVED_EVENTS_SQL = """
WITH clean AS (
  SELECT event_id, date_trunc('second', timezone('UTC', event_ts)) AS event_ts, longitude, latitude, country_code, loader, run_date,
         CASE WHEN NOT isnan(mag) THEN mag END AS mag,
         CASE lower(trim(sig_class)) WHEN 'low' THEN 'Low' WHEN 'medium' THEN 'Moderate' WHEN 'moderate' THEN 'Moderate' WHEN 'high' THEN 'High' END AS sig_class
  FROM served_events
)
SELECT event_id, event_ts, CAST(event_ts AS DATE) AS event_date, longitude, latitude, mag, country_code, sig_class, loader, run_date FROM clean
WHERE event_id IS NOT NULL AND event_ts <> TIMESTAMP '1970-01-01' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  AND NOT (loader = 'append' AND latitude = 0 AND longitude = 0)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY run_date DESC, loader = 'lake' DESC, event_ts DESC, latitude DESC, longitude DESC,
                           mag DESC NULLS LAST, country_code DESC NULLS LAST, sig_class DESC NULLS LAST, loader DESC) = 1
"""
