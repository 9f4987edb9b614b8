"""Storage behaviour of the layers: run-partitioned layouts, run replacement, append-only tables,
JSON-lines and CSV round trips, recursive scans and named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake import schemas
from eventlake.operators.flatten import flatten_package
from eventlake.operators.rollups import kpi_rollup
from eventlake.session import fresh_folder, use_utc
from eventlake.sinks.writers import append_rows, replace_runs, write_csv_runs, write_text_runs
from eventlake.sources.features import parsed_feature_columns
from eventlake.sources.files import read_csv, read_parquet_recursive, read_run, read_text_lines, register_table
from eventlake.tables import read_table

DEFAULT_RUN = "2024-06-01"
SERVED_TABLE = "served_events"
SERVED_NO_RUN = T.StructType([f for f in schemas.SERVED_EVENTS.fields if f.name != "run_date"])


def bronze_lines_reloaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze lines written as text per run and read back with the declared feature schema."""
    use_utc(spark)
    root = fresh_folder(spark, "bronze_lines")
    write_text_runs(read_table(spark, tables_dir, "feature_lines"), root, "line")
    return parsed_feature_columns(read_text_lines(spark, root), "line", keep=["run_date"])


def features_by_run(spark: SparkSession, tables_dir: str) -> str:
    root = fresh_folder(spark, "features_by_run")
    replace_runs(read_table(spark, tables_dir, "quake_features"), root)
    return root


def one_run(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """One run of the nested features, stored per run and read back touching only that run."""
    use_utc(spark)
    root = features_by_run(spark, tables_dir)
    schema = T.StructType(read_table(spark, tables_dir, "quake_features").schema.fields)
    return read_run(spark, root, run_date, schema=schema).select("id", "type", "geometry", "properties", "run_date")


def feature_run_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows stored in each run folder of the nested features, read back with partition discovery."""
    use_utc(spark)
    root = features_by_run(spark, tables_dir)
    return spark.read.parquet(root).groupBy("run_date").agg(F.count(F.lit(1)).alias("rows"))


def _served_by_run(spark: SparkSession, tables_dir: str, name: str) -> str:
    root = fresh_folder(spark, name)
    replace_runs(read_table(spark, tables_dir, "served_events"), root)
    return root


def served_files_recursive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Parquet file under a gold folder at any depth (folder-derived run dates not included)."""
    use_utc(spark)
    root = _served_by_run(spark, tables_dir, "served_recursive")
    return read_parquet_recursive(spark, root, SERVED_NO_RUN)


def served_table_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored gold events registered as a named SQL table and selected by name."""
    use_utc(spark)
    root = _served_by_run(spark, tables_dir, "served_named")
    register_table(spark, SERVED_TABLE, root, schemas.SERVED_EVENTS)
    return spark.sql(f"SELECT * FROM {SERVED_TABLE}")


def package_csv_reloaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Package silver written as CSV with a header per run and read back unchanged."""
    use_utc(spark)
    root = fresh_folder(spark, "package_csv")
    silver = flatten_package(read_table(spark, tables_dir, "quake_features"))
    write_csv_runs(silver, root)
    return read_csv(spark, root, schemas.SILVER_PACKAGE).select(*schemas.SILVER_PACKAGE_COLUMNS)


def served_run_reloaded(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Reload one run of the stored gold events with only its rows of magnitude 2 or more (twice,
    to show the reload is repeatable) and read the whole table back. Default run: the earliest."""
    use_utc(spark)
    served = read_table(spark, tables_dir, "served_events")
    root = fresh_folder(spark, "served_reload")
    replace_runs(served, root)
    if run_date is None:
        run_date = str(served.agg(F.min("run_date")).first()[0])
    stored = spark.read.schema(schemas.SERVED_EVENTS).parquet(root)
    replacement = stored.where((F.col("run_date") == F.lit(run_date).cast("date")) & (F.col("mag") >= 2))
    replacement = replacement.checkpoint()  # the write below replaces the files this was read from
    for _ in range(2):
        replace_runs(replacement, root, runs=[run_date])
    return spark.read.schema(schemas.SERVED_EVENTS).parquet(root)


def served_appended_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored gold events appended twice to an empty unpartitioned table."""
    use_utc(spark)
    served = read_table(spark, tables_dir, "served_events")
    path = f"{fresh_folder(spark, 'served_append')}/table"
    append_rows(served, path)
    append_rows(served, path)
    return spark.read.schema(schemas.SERVED_EVENTS).parquet(path)


def served_kpi_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs of each run of the stored gold events written as one CSV file per run: files and KPI
    rows per run, read from the written folders."""
    use_utc(spark)
    served = read_table(spark, tables_dir, "served_events")
    root = fresh_folder(spark, "served_kpi_files")
    write_csv_runs(kpi_rollup(served, extra_keys=("run_date",)), root, layout="one_file")
    files = spark.read.schema("event_date date, run_date date").option("header", True).csv(root)
    per_file = files.select("run_date", F.input_file_name().alias("file"))
    out = per_file.groupBy("run_date").agg(
        F.count_distinct("file").cast("int").alias("kpi_files"), F.count(F.lit(1)).alias("kpi_rows")
    )
    return out
