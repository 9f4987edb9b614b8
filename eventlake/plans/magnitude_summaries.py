"""Magnitude percentiles for any period, from small summaries stored with each run.

A summary is a quantile sketch of the magnitudes that one run loaded for one country. Sketches merge, so a report over a month or a
year reads the summaries of its run dates and no event. Reloading a run replaces its own summaries only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.session import fresh_folder, use_utc
from eventlake.sinks.writers import WriteReport, replace_runs
from eventlake.sources.files import read_runs
from eventlake.tables import read_table

#: Size of a sketch. Ranks are off by about 0.3 % of all values, merged sketches included; fewer values than this are kept whole.
SKETCH_SIZE = 1_024
#: Size of a merged sketch, the largest there is: merging a period's summaries drops no more values, so the same ones give the same answer.
MERGED_SIZE = 65_535
SHARES = {"p50_mag": 0.5, "p95_mag": 0.95, "p99_mag": 0.99}
SUMMARY = T.StructType([T.StructField("country_code", T.StringType()), T.StructField("mag_count", T.LongType()),
                        T.StructField("sketch", T.BinaryType()), T.StructField("run_date", T.DateType())])


def store_summaries(events: DataFrame, root: str, runs: list | None = None) -> WriteReport:
    """Write a summary for each run date and country of ``events`` (``run_date, country_code, mag``) below ``root``.

    Rows without a magnitude are left out. A run date in ``runs`` that has no other rows loses its earlier summaries.
    """
    measured = events.where(F.col("mag").isNotNull() & ~F.isnan("mag"))
    summaries = measured.groupBy("run_date", "country_code").agg(
        F.count("*").alias("mag_count"), F.kll_sketch_agg_double("mag", F.lit(SKETCH_SIZE)).alias("sketch"))
    return replace_runs(summaries.select(SUMMARY.names), root, runs=runs, layout="one_file")


def read_summaries(spark: SparkSession, root: str, runs: list[str] | None = None) -> DataFrame:
    return read_runs(spark, root, runs, schema=SUMMARY).select(SUMMARY.names)


def percentiles(summaries: DataFrame, **by: Column) -> DataFrame:
    """``mag_count`` and the percentiles of each period and country; ``by`` names the period, an expression on ``run_date``."""
    merged = summaries.groupBy(*[period.alias(name) for name, period in by.items()], "country_code").agg(
        F.sum("mag_count").alias("mag_count"), F.kll_merge_agg_double("sketch", F.lit(MERGED_SIZE)).alias("sketch"))
    return merged.select(*by, "country_code", "mag_count",
                         *[F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in SHARES.items()])


def monthly_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Magnitude percentiles per calendar month of the run date and country, answered from stored summaries."""
    use_utc(spark)
    root = fresh_folder(spark, "magnitude_summaries")
    stored = store_summaries(read_table(spark, tables_dir, "served_events"), root)
    return percentiles(read_summaries(spark, root, stored.runs), month=F.trunc("run_date", "month"))
