"""The serving layer: class counts per country over every stored gold file, by table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake import schemas
from eventlake.session import fresh_folder, use_utc
from eventlake.sinks.writers import replace_runs
from eventlake.sources.files import read_parquet_recursive
from eventlake.tables import read_table

GOLD_VIEW = "gold_events"

# The serving query: per country, events per class, ignoring case; medium and moderate together.
CLASS_COUNTS_QUERY = f"""
SELECT country_code,
       COUNT_IF(LOWER(sig_class) = 'low') AS low_count,
       COUNT_IF(LOWER(sig_class) IN ('medium', 'moderate')) AS medium_count,
       COUNT_IF(LOWER(sig_class) = 'high') AS high_count
FROM {GOLD_VIEW}
GROUP BY country_code
"""


def serve_gold(spark: SparkSession, root: str, name: str = GOLD_VIEW) -> DataFrame:
    """Register every Parquet file under ``root`` (any depth) as the named gold table."""
    schema = schemas.SERVED_EVENTS
    no_run = type(schema)([f for f in schema.fields if f.name != "run_date"])
    gold = read_parquet_recursive(spark, root, no_run)
    gold.createOrReplaceTempView(name)
    return gold


def served_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, stored gold events per significance class, over all gold files under a root."""
    use_utc(spark)
    root = fresh_folder(spark, "serving")
    replace_runs(read_table(spark, tables_dir, "served_events"), root)
    serve_gold(spark, root)
    return spark.sql(CLASS_COUNTS_QUERY)


# Reference SQL (DuckDB dialect) over the stored gold events table.
SERVED_CLASS_COUNTS_SQL = """
SELECT country_code, count_if(lower(sig_class) = 'low') AS low_count,
       count_if(lower(sig_class) IN ('medium', 'moderate')) AS medium_count,
       count_if(lower(sig_class) = 'high') AS high_count
FROM served_events GROUP BY country_code
"""
