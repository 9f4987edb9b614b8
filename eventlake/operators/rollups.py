"""Gold aggregations. All are plain group-bys with partial (map-side) aggregation, so a heavy
group is combined inside each map task before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.classes import class_match
from eventlake.functions.numbers import nan_to_null
from eventlake.schemas import KPI_KEYS

# Relative rank accuracy of the percentile sketch: the answer's rank is within n / 10000 of exact.
PERCENTILE_ACCURACY = 10_000


def daily_rollup(silver: DataFrame, day: str = "event_date", mag: str = "magnitude",
                 extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per event day: events with an id (``quake_count``) and the largest, mean and smallest
    magnitude, skipping nulls. The null day is a group of its own."""
    m = nan_to_null(F.col(mag))
    return silver.groupBy(*extra_keys, day).agg(
        F.count("event_id").alias("quake_count"),
        F.max(m).alias("max_magnitude"),
        F.avg(m).alias("avg_magnitude"),
        F.min(m).alias("min_magnitude"),
    )


def sort_nulls_last(df: DataFrame, col: str = "event_date", *more: str) -> DataFrame:
    """Order by ``more`` then ``col`` ascending, the null value last (Spark's default puts it first)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in more], F.col(col).asc_nulls_last())


def p95(col: str = "mag"):
    """Approximate 95th percentile: always a value of the group, never interpolated."""
    return F.percentile_approx(nan_to_null(F.col(col)), 0.95, PERCENTILE_ACCURACY)


def kpi_rollup(gold: DataFrame, keys=tuple(KPI_KEYS), extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per (event day, country, class) as stored: all rows counted; mean, max and p95 magnitude."""
    m = nan_to_null(F.col("mag"))
    return gold.groupBy(*extra_keys, *keys).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.avg(m).alias("avg_mag"),
        F.max(m).alias("max_mag"),
        p95("mag").alias("p95_mag"),
    )


def approx_p95_by(df: DataFrame, key: str = "country_code", mag: str = "mag") -> DataFrame:
    """Per key: the count of non-null magnitudes and their approximate 95th percentile."""
    m = nan_to_null(F.col(mag))
    return df.groupBy(key).agg(F.count(m).alias("mag_count"), p95(mag).alias("p95_mag"))


def class_counts(gold: DataFrame, key: str = "country_code", label: str = "sig_class") -> DataFrame:
    """Per key, events per class ignoring case (medium and moderate together); other labels count
    nowhere and absent classes count zero."""
    cls = class_match(F.col(label))
    return gold.groupBy(key).agg(
        F.count_if(cls == "low").alias("low_count"),
        F.count_if(cls == "medium").alias("medium_count"),
        F.count_if(cls == "high").alias("high_count"),
    )


def top_kpis(kpis: DataFrame, k: int = 20, keys=tuple(KPI_KEYS)) -> DataFrame:
    """The ``k`` groups with most events (a top-k, planned as ``TakeOrderedAndProject``: each task
    keeps its own k best, so nothing but k rows per task reaches the final merge)."""
    return kpis.orderBy(F.col("event_count").desc(), *[F.col(c).asc_nulls_last() for c in keys]).limit(k)
