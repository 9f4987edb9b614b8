"""The lake job from request to gold: resolve each request's window, fetch it, archive the response, and
refine the archive into bronze, silver, gold and KPIs per run date.

Beside the layers of ``eventlake.plans.lake`` the root holds::

    <root>/responses/   every fetch of the job, failed ones with the error
    <root>/refused/     requests that loaded nothing: rejected or failed, with the reason
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.windows import resolve_windows
from eventlake.plans.gold import nearest_sql
from eventlake.plans.lake import (
    GOLD_READ,
    LakeRun,
    bronze_entries,
    lake_valid_lines_sql,
    read_layer,
    run_lake_bronze,
    run_lake_gold,
    run_lake_kpis,
    run_lake_silver,
)
from eventlake.session import fresh_folder, use_utc
from eventlake.sources.feed import fetch_windows
from eventlake.tables import read_table


def run_feed_to_gold(spark: SparkSession, requests: DataFrame, places: DataFrame, root: str, base_url: str,
                     **fetching) -> LakeRun:
    """Fetch every valid lake request of ``requests`` and load its run date in every layer.

    Requests apply in the order they were made; a success replaces all that is stored for its run date, a
    failure changes nothing. ``fetching`` goes to ``fetch_windows``; with ``recorded``, that column of
    ``requests`` is replayed instead of asking the service.
    """
    lake_requests = requests.where(F.col("profile") == "lake")
    windows = resolve_windows(lake_requests).drop("profile")
    extra = ["requested_at"] + ([fetching["recorded"]] if fetching.get("recorded") else [])
    due = windows.where("reason IS NULL AND end > start").join(lake_requests.select("request_id", *extra), "request_id")
    due = due.withColumnsRenamed({"start": "window_start", "end": "window_end"})
    fetched = fetch_windows(due, base_url, keep=("request_id", "requested_at"), on_failure="report", **fetching)
    fetched.write.parquet(f"{root}/responses")  # once: every later step reads what is stored here
    responses = spark.read.parquet(f"{root}/responses")

    refused = windows.where("reason IS NOT NULL").select("request_id", "reason").unionByName(
        responses.where("error IS NOT NULL").select("request_id", F.col("error").alias("reason")))
    refused.write.parquet(f"{root}/refused")

    payloads = responses.where("error IS NULL").select(
        F.col("request_id").alias("payload_id"), F.col("requested_at").alias("fetched_at"), "window_start", "status", "body")
    result = run_lake_bronze(spark, payloads, root)
    runs = result.reports["archive"].runs
    if runs:
        result.reports |= run_lake_silver(spark, bronze_entries(spark, root, runs), root, runs).reports
        result.reports["gold"] = run_lake_gold(spark, root, places, runs)
        result.reports["kpis"] = run_lake_kpis(spark, root, runs)
    return result


def with_answers(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """``requests`` with ``answers``, what the service said to each attempt, in order. A request has a handful."""
    attempt = F.struct("answered_at", "answer_id", "status", "body")
    listed = answers.groupBy("request_id").agg(F.array_sort(F.collect_list(attempt)).alias("answers"))
    pairs = F.transform("answers", lambda a: F.struct(a["status"].alias("status"), a["body"].alias("body")))
    return requests.join(listed.select("request_id", pairs.alias("answers")), "request_id", "left")


def recorded_feed_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold events of every lake request, loaded from the answers that the feed service gave to it."""
    use_utc(spark)
    root = fresh_folder(spark, "feed_to_gold")
    requests = with_answers(read_table(spark, tables_dir, "fetch_requests"), read_table(spark, tables_dir, "feed_answers"))
    run = run_feed_to_gold(spark, requests, read_table(spark, tables_dir, "places"), root, "recorded", recorded="answers")
    return read_layer(spark, root, "gold", run.reports["archive"].runs).select(GOLD_READ.names)


# Reference SQL (DuckDB dialect, input tables registered as views under their names).
_NUMBER = r"'^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"

_LOADED_LINES = f"""
SELECT run_date, unnest(CAST(json_extract(body, '$.features') AS JSON[])) AS line FROM (
  SELECT r.run_date, max_by(a.body, (r.requested_at, r.request_id)) AS body
  FROM (
    SELECT request_id, requested_at, coalesce(end_date, today) AS until,
           coalesce(start_date, today - CAST(coalesce(lookback_days, 1) AS INTEGER)) AS run_date
    FROM fetch_requests
    WHERE profile = 'lake' AND (coalesce(trim(min_magnitude), '') = '' OR regexp_matches(trim(min_magnitude), {_NUMBER}))
  ) r JOIN (
    SELECT request_id, min_by(status, attempt) AS status, arg_min_null(body, attempt) AS body, min(attempt) AS attempt
    FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY answered_at, answer_id) AS attempt FROM feed_answers)
    WHERE status NOT IN (429, 500, 502, 503, 504) GROUP BY request_id
  ) a ON r.request_id = a.request_id
  WHERE r.until > r.run_date AND a.attempt <= 6 AND a.status = 200
    AND CASE WHEN json_valid(a.body) THEN json_type(a.body) = 'OBJECT' END
  GROUP BY r.run_date
) WHERE json_type(body, '$.features') = 'ARRAY'
"""

RECORDED_FEED_GOLD_SQL = f"""
WITH silver AS (
  SELECT * FROM ({lake_valid_lines_sql(_LOADED_LINES)})
  QUALIFY row_number() OVER (PARTITION BY run_date, event_id ORDER BY updated_ts DESC NULLS LAST, updated_ms DESC NULLS LAST) = 1
), codes AS ({nearest_sql("SELECT DISTINCT latitude, longitude FROM silver")})
SELECT s.event_id, s.longitude, s.latitude, elevation_km, title, place_description, sig, mag, mag_type, event_ts,
       updated_ts, event_date, run_date, cc AS country_code,
       CASE WHEN sig < 100 THEN 'Low' WHEN sig < 500 THEN 'Moderate' ELSE 'High' END AS sig_class
FROM silver s JOIN codes c ON s.latitude = c.latitude AND s.longitude = c.longitude
"""
