"""Structured Streaming versions of the pipeline's incremental work.

Each job reads a folder of files as a stream, keeps its progress in a checkpoint under the storage
root and writes through an exactly-once sink, so stopping and restarting at any point neither loses
nor repeats rows. ``trigger`` defaults to ``availableNow`` (process what has arrived, then stop),
which suits scheduled runs; pass ``{"processingTime": "1 minute"}`` for a continuously running job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventlake import schemas
from eventlake.functions.jsontext import single_line
from eventlake.operators.payloads import fetch_order, latest_success
from eventlake.plans.event_table import merge_events, read_event_table
from eventlake.plans.layers import lake_validated
from eventlake.sinks.writers import replace_runs
from eventlake.sources.features import features_from_lines
from eventlake.sources.files import read_text_lines

AVAILABLE_NOW = {"availableNow": True}


@dataclass
class StreamPaths:
    """Source folder, sink folder and checkpoint of one streaming job."""

    source: str
    sink: str
    checkpoint: str


def as_pattern(path: str) -> str:
    """The path as a glob matching exactly itself, so a single file can be a stream source (the file
    source otherwise requires a folder)."""
    head, _, name = path.rstrip("/").rpartition("/")
    if not name or name[0] in "[]{}*?\\":
        return path
    return f"{head}/[{name[0]}]{name[1:]}"


def _source(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(as_pattern(path))


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def ingest_bronze_lines(spark: SparkSession, paths: StreamPaths, schema: T.StructType,
                        trigger: dict | None = None, max_files: int | None = None,
                        wait: bool = True) -> StreamingQuery:
    """Bronze lines (``run_date``, ``line``) to validated lake silver rows, appended to a Parquet
    folder. The file sink commits each micro-batch atomically in its metadata log, so a restart
    replays an unfinished batch without duplicating it. No deduplication here."""
    lines = _source(spark, paths.source, schema, max_files)
    features = features_from_lines(lines.select("run_date", "line"), "line", keep=["run_date"])
    rows = lake_validated(features).select(*schemas.SILVER_LAKE_COLUMNS)
    query = (
        rows.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", paths.checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start(paths.sink)
    )
    return _run(query, wait)


def upsert_latest_revisions(spark: SparkSession, paths: StreamPaths, schema: T.StructType,
                            trigger: dict | None = None, max_files: int | None = None,
                            wait: bool = True) -> StreamingQuery:
    """Nested feature records to a keyed event table holding each event's newest valid revision.

    Every micro-batch is merged into the table (``merge_events``); the merge is idempotent, so a
    batch replayed after a failure changes nothing. Late revisions apply whenever they arrive."""
    features = _source(spark, paths.source, schema, max_files)
    validated = lake_validated(features)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_events(batch.sparkSession, paths.sink, batch)

    query = (
        validated.writeStream.foreachBatch(merge)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    return _run(query, wait)


def running_kpis(spark: SparkSession, paths: StreamPaths, schema: T.StructType,
                 trigger: dict | None = None, max_files: int | None = None,
                 wait: bool = True) -> StreamingQuery:
    """Running event count, mean and max magnitude per (event day, country, class) over a stream of
    gold events. No watermark: a row for an old day updates its group whenever it arrives. The
    aggregation state lives in the checkpoint; each batch rewrites the (small) KPI table whole."""
    gold = _source(spark, paths.source, schema, max_files)
    m = F.when(~F.isnan("mag"), F.col("mag"))
    kpis = gold.groupBy(*schemas.KPI_KEYS).agg(
        F.count(F.lit(1)).alias("event_count"), F.avg(m).alias("avg_mag"), F.max(m).alias("max_mag")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(paths.sink)

    query = (
        kpis.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    return _run(query, wait)


def archive_latest_payloads(spark: SparkSession, paths: StreamPaths, schema: T.StructType,
                            trigger: dict | None = None, max_files: int | None = None,
                            wait: bool = True) -> StreamingQuery:
    """Keep, per run date (``window_start``), the latest successful response: latest ``fetched_at``,
    then larger ``payload_id``, whatever batch it arrived in. Failed fetches never replace an entry.
    Only run dates changed by a batch are rewritten.

    The stream keeps no bodies in its state. A narrow table beside the sink says which response each run date
    holds; it is written after the response, so a batch that is repeated after a stop ends the same.
    """
    payloads = _source(spark, paths.source, schema, max_files)
    held, held_schema = f"{paths.sink}_held", "run_date date, fetched_at timestamp, payload_id long"
    spark.createDataFrame([], held_schema).write.mode("append").parquet(held)

    def publish(batch: DataFrame, batch_id: int) -> None:
        now_held = batch.sparkSession.read.schema(held_schema).parquet(held).groupBy("run_date").agg(F.max(fetch_order()).alias("held"))
        newest = latest_success(batch, {"run_date": F.col("window_start")}).join(now_held, "run_date", "left")
        newer = newest.where(F.col("held").isNull() | (fetch_order() >= F.col("held")))
        replace_runs(newer.select(single_line("body").alias("value"), "run_date"), paths.sink, fmt="text", layout="one_file")
        newer.select("run_date", "fetched_at", "payload_id").coalesce(1).write.mode("append").parquet(held)

    query = (
        payloads.writeStream.foreachBatch(publish)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    return _run(query, wait)


def read_archive_sink(spark: SparkSession, sink: str) -> DataFrame:
    return read_text_lines(spark, sink).select("run_date", F.col("line").alias("payload"))


def read_event_sink(spark: SparkSession, sink: str) -> DataFrame:
    return read_event_table(spark, sink)
