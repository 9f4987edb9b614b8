"""Keep the newest revision of each event.

Ordering: greatest revision time, nulls last (a time outside the calendar counts as null), then greatest raw
revision milliseconds (revisions in the same second), then - across runs - the later run. ``row_number() = 1`` over that ordering is
planned by Spark with a partial ``WindowGroupLimit`` before the shuffle, so each map task sends at
most one row per key: a key with millions of revisions does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.operators.flatten import ENTRY, UPDATED_MS

_TIE_BREAK = ["event_ts", "latitude", "longitude", "mag", "sig", "elevation_km", "title",
              "place_description", "mag_type"]
# The same repeatable tie-break as an SQL ORDER BY fragment, for reference SQL.
TIE_BREAK_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in _TIE_BREAK)


def _order(df: DataFrame, include_run: bool):
    order = [F.col("updated_ts").desc_nulls_last(), F.col(UPDATED_MS).desc_nulls_last()]
    if include_run:
        order.append(F.col("run_date").desc_nulls_last())
    if ENTRY in df.columns:
        order.append(F.col(ENTRY).desc())
    # Remaining ties are exact copies as far as the rules go; ordering on the other columns only
    # makes the pick repeatable.
    order += [F.col(c).desc_nulls_last() for c in _TIE_BREAK if c in df.columns]
    return order


def latest_revision(df: DataFrame, keys=("run_date", "event_id"), include_run: bool = False) -> DataFrame:
    """One row per ``keys``: the newest revision. ``df`` must carry ``_updated_ms``."""
    w = Window.partitionBy(*keys).orderBy(*_order(df, include_run))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_revision_per_run(df: DataFrame) -> DataFrame:
    """Newest revision per (run_date, event_id): one run's view of each event."""
    return latest_revision(df, keys=("run_date", "event_id"))


def latest_revision_across_runs(df: DataFrame) -> DataFrame:
    """Newest revision per event_id over every run; the later run wins a full tie."""
    return latest_revision(df, keys=("event_id",), include_run=True)
