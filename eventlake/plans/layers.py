"""Compositions shared by the jobs: lake silver and gold, package silver, oldest-profile gold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake import schemas
from eventlake.functions.classes import sig_class
from eventlake.operators.flatten import UPDATED_MS, append_silver, flatten_lake, flatten_package
from eventlake.operators.geocode import with_country_code
from eventlake.operators.revisions import latest_revision_across_runs, latest_revision_per_run
from eventlake.operators.validate import validate_lake
from eventlake.sources.features import features_from_lines


def lake_validated(features: DataFrame, run_date=None) -> DataFrame:
    """Flattened lake rows that pass validation, still carrying the raw revision milliseconds."""
    return validate_lake(flatten_lake(features, run_date, keep_updated_ms=True))


def lake_silver(features: DataFrame, run_date=None) -> DataFrame:
    """Lake silver: flatten, drop invalid rows, then keep each event's newest revision per run.
    Validation comes first, so an invalid newer revision lets an older valid one win."""
    latest = latest_revision_per_run(lake_validated(features, run_date))
    return latest.select(*schemas.SILVER_LAKE_COLUMNS)


def lake_silver_from_lines(lines: DataFrame, line_col: str = "line", run_col: str = "run_date") -> DataFrame:
    """Lake silver from bronze feature text; lines that are not JSON objects give no row."""
    features = features_from_lines(lines, line_col, keep=[run_col])
    if run_col != "run_date":
        features = features.withColumnRenamed(run_col, "run_date")
    return lake_silver(features)


def lake_latest_overall(features: DataFrame) -> DataFrame:
    """Newest valid revision of each event over every run, with the raw milliseconds dropped."""
    return latest_revision_across_runs(lake_validated(features)).drop(UPDATED_MS)


def enrich_lake(silver: DataFrame, places: DataFrame) -> DataFrame:
    """Lake gold events: silver plus the nearest place's country code and the significance class."""
    return with_country_code(silver, places).select(
        *schemas.SILVER_LAKE_COLUMNS, "country_code", sig_class(F.col("sig")).alias("sig_class")
    )


def package_silver_from_lines(lines: DataFrame, line_col: str = "feature", run_col: str = "run_date") -> DataFrame:
    """Package silver (eleven columns, nothing dropped) from feature text, leniently parsed."""
    features = features_from_lines(lines, line_col, keep=[run_col])
    return flatten_package(features.withColumnRenamed(run_col, "run_date"))


def enrich_append(silver: DataFrame, places: DataFrame) -> DataFrame:
    """Oldest-profile gold: country code (null when a coordinate is out of range) and class."""
    return with_country_code(silver, places).select(
        *schemas.SILVER_APPEND_COLUMNS, "country_code", sig_class(F.col("sig")).alias("sig_class")
    )


def append_silver_from_text(items: DataFrame, text_col: str = "feature") -> DataFrame:
    """Oldest-profile silver from stored feature text, strictly parsed (numeric text is not a number)."""
    features = features_from_lines(items, text_col, keep=[], strict=True)
    return append_silver(features)
