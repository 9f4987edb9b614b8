"""Table-level views of the streaming jobs: each streams a whole input table through its job
(processing everything available, then stopping) and returns the sink's contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake import schemas
from eventlake.plans.lake import SILVER_COLUMNS_SQL, lake_valid_lines_sql
from eventlake.session import fresh_folder, use_utc
from eventlake.streaming.jobs import (
    StreamPaths,
    archive_latest_payloads,
    ingest_bronze_lines,
    read_archive_sink,
    read_event_sink,
    running_kpis,
    upsert_latest_revisions,
)
from eventlake.tables import read_table, table_path


def _paths(spark: SparkSession, tables_dir: str, table: str, name: str) -> StreamPaths:
    use_utc(spark)
    root = fresh_folder(spark, name)
    return StreamPaths(table_path(tables_dir, table), f"{root}/sink", f"{root}/checkpoint")


def streamed_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated silver rows of every bronze line, streamed into an append-only sink."""
    paths = _paths(spark, tables_dir, "feature_lines", "stream_bronze")
    schema = read_table(spark, tables_dir, "feature_lines").schema
    ingest_bronze_lines(spark, paths, schema)
    return spark.read.parquet(paths.sink).select(*schemas.SILVER_LAKE_COLUMNS)


def streamed_latest_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed event table after streaming every nested feature record through the upsert."""
    paths = _paths(spark, tables_dir, "quake_features", "stream_revisions")
    schema = read_table(spark, tables_dir, "quake_features").schema
    upsert_latest_revisions(spark, paths, schema)
    return read_event_sink(spark, paths.sink).select(
        "event_id", "run_date", "updated_ts", "event_ts", "mag", "sig", "latitude", "longitude"
    )


def streamed_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running KPIs after streaming every stored gold event."""
    paths = _paths(spark, tables_dir, "served_events", "stream_kpis")
    schema = read_table(spark, tables_dir, "served_events").schema
    running_kpis(spark, paths, schema)
    return spark.read.parquet(paths.sink).select(*schemas.KPI_KEYS, "event_count", "avg_mag", "max_mag")


def streamed_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payload archive after streaming every fetched response."""
    paths = _paths(spark, tables_dir, "feed_payloads", "stream_archive")
    schema = read_table(spark, tables_dir, "feed_payloads").schema
    archive_latest_payloads(spark, paths, schema)
    return read_archive_sink(spark, paths.sink).withColumn("run_date", F.col("run_date").cast("date"))


# Reference SQL (DuckDB dialect) of the streams' final results.
STREAMED_SILVER_SQL = f"SELECT {SILVER_COLUMNS_SQL} FROM ({lake_valid_lines_sql('SELECT run_date, line FROM feature_lines')})"
