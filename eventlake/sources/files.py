"""Readers for the stored layers: JSON lines, JSON array files, run-partitioned Parquet, CSV and
named tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_text_lines(spark: SparkSession, path: str, run_col: str = "run_date") -> DataFrame:
    """Text lines of a run-partitioned folder, ``(run_col date, line string)``."""
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField(run_col, T.DateType())])
    return spark.read.schema(schema).text(path).withColumnRenamed("value", "line")


def read_json_arrays(spark: SparkSession, path: str, run_col: str = "run_date") -> DataFrame:
    """Files that each hold one (possibly pretty-printed) JSON array: one row per array element, as
    JSON text with its 0-based position. A malformed element cannot spoil the rest of its file.

    Each file is one task (a JSON array cannot be split), so parallelism comes from many files.
    """
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField(run_col, T.DateType())])
    whole = spark.read.schema(schema).text(path, wholetext=True)
    items = F.from_json(F.col("value"), T.ArrayType(T.StringType()))
    return whole.select(run_col, F.posexplode(items).alias("feature_index", "feature")).withColumn(
        "feature_index", F.col("feature_index").cast("int")
    )


def read_run(spark: SparkSession, path: str, run_date, fmt: str = "parquet",
             schema: T.StructType | None = None, run_col: str = "run_date") -> DataFrame:
    """Read one run of a run-partitioned table. The filter on the partition column prunes every
    other run's folder at planning time, so their files are never opened."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    day = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))
    return df.where(F.col(run_col) == F.lit(day))


def read_runs(spark: SparkSession, root: str, runs: list | None, fmt: str = "parquet",
              schema: T.StructType | None = None, run_col: str = "run_date", options: dict | None = None) -> DataFrame:
    """Read the given runs of a run-partitioned table (all runs when ``runs`` is None).

    Only the named run folders are listed (``basePath`` keeps ``run_col`` as a column), so reading
    today's run of a table with years of history does not list the history.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if runs is None:
        return reader.load(root)
    keys = [str(r)[:10] for r in runs]
    if not keys:
        if schema is not None:
            return spark.createDataFrame([], schema)
        return reader.load(root).limit(0)
    paths = [f"{root}/{run_col}={k}" for k in keys]
    return reader.option("basePath", root).load(paths)


def read_parquet_recursive(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Every Parquet file under ``root`` at any depth. Partition folders are not interpreted, so
    folder-derived columns such as ``run_date`` are not part of the result."""
    reader = spark.read.option("recursiveFileLookup", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


CSV_NULL_SENTINEL = "\u0000<null>\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV written by ``sinks.write_csv``: header row, quotes escaped by doubling, empty strings
    quoted so they stay distinct from nulls."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        # The CSV parser hands an unquoted empty field over as ``nullValue`` and a quoted empty one
        # as the empty string; a sentinel that no text equals keeps the two apart (null vs "").
        .option("nullValue", CSV_NULL_SENTINEL)
        .csv(path)
    )


def register_table(spark: SparkSession, name: str, path: str, schema: T.StructType,
                   fmt: str = "parquet") -> DataFrame:
    """Expose stored files as a named SQL table with a declared schema.

    The view is defined by SQL text over the location (``parquet.`path```), which Spark resolves
    again for every query that reads the name: files added under the location are seen by the next
    query, and re-registering the name replaces the definition.
    """
    if not name.replace("_", "").isalnum():
        raise ValueError(f"table name must be alphanumeric: {name!r}")
    location = path.replace("`", "``")
    cols = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT {cols} FROM {fmt}.`{location}`")
    return spark.table(name)
