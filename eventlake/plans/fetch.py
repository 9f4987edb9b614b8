"""Fetch planning: which windows and one-day slices each request asks for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators.windows import fetch_slices, rejected_requests
from eventlake.tables import read_table


def fetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per valid request and one-day slice, by the requesting profile's rules."""
    return fetch_slices(read_table(spark, tables_dir, "fetch_requests"))


def fetch_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that cannot run, with the reason."""
    return rejected_requests(read_table(spark, tables_dir, "fetch_requests"))


# Reference SQL (DuckDB dialect): the same rules stated over the request table.
_NUMBER = "'^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$'"

FETCH_PLAN_SQL = f"""
WITH r AS (
  SELECT request_id, profile, trim(min_magnitude) AS mm,
         CASE profile WHEN 'lake' THEN coalesce(start_date, today - CAST(coalesce(lookback_days, 1) AS INTEGER))
                      WHEN 'package' THEN today - CAST(CASE WHEN coalesce(lookback_days, 1) = 0 THEN 1
                                                            ELSE coalesce(lookback_days, 1) END AS INTEGER)
                      WHEN 'append' THEN today - 1 END AS s,
         CASE profile WHEN 'lake' THEN coalesce(end_date, today) ELSE today END AS e
  FROM fetch_requests WHERE profile IN ('lake', 'package', 'append')
), v AS (
  SELECT *, CASE WHEN profile = 'package' THEN e ELSE s END AS run_date,
         CASE WHEN profile = 'lake' AND mm IS NOT NULL AND mm <> '' AND regexp_matches(mm, {_NUMBER})
              THEN TRY_CAST(mm AS DOUBLE) END AS min_magnitude,
         (profile = 'lake' AND e < s)
           OR (profile = 'lake' AND mm IS NOT NULL AND mm <> '' AND NOT regexp_matches(mm, {_NUMBER})) AS rejected
  FROM r
)
SELECT request_id, profile, run_date, CAST(d AS DATE) AS slice_start, CAST(d AS DATE) + 1 AS slice_end,
       min_magnitude
FROM v, unnest(range(CAST(s AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 DAY)) AS t(d)
WHERE NOT rejected AND e > s
"""
