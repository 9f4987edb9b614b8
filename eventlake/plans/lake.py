"""The lake profile's jobs: bronze from fetched responses, silver, gold, KPIs, backfills and the
keyed event table.

Every layer is a run-partitioned table under one storage root::

    <root>/archive/run_date=.../   one line per run: the raw response, replayable
    <root>/bronze/run_date=.../    one JSON line per feature
    <root>/silver/run_date=.../    Parquet, validated, newest revision per event
    <root>/silver_rejects/run_date=.../  what validation dropped, with the reason
    <root>/gold/run_date=.../      Parquet, silver plus country code and class
    <root>/kpis/run_date=.../      one CSV file per run

Reloading a run replaces exactly that run in every layer.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake import schemas
from eventlake.functions.jsontext import single_line
from eventlake.operators.flatten import ENTRY, flatten_lake
from eventlake.operators.payloads import latest_success
from eventlake.operators.revisions import TIE_BREAK_SQL, latest_revision_per_run
from eventlake.operators.rollups import kpi_rollup, top_kpis
from eventlake.operators.validate import rejection_reason
from eventlake.operators.windows import fetch_slices, rejected_requests
from eventlake.plans.layers import enrich_lake, lake_silver, lake_silver_from_lines
from eventlake.session import fresh_folder, use_utc
from eventlake.sinks.writers import WriteReport, append_rows, replace_runs, write_csv_runs, write_text_runs
from eventlake.sources.features import explode_features, features_from_lines
from eventlake.sources.files import read_csv, read_runs, read_text_lines
from eventlake.tables import read_table

SILVER_READ = T.StructType([f if f.name != "run_date" else T.StructField("run_date", T.StringType())
                            for f in schemas.SILVER_LAKE.fields])
GOLD_READ = T.StructType(SILVER_READ.fields + [T.StructField("country_code", T.StringType()),
                                               T.StructField("sig_class", T.StringType())])
KPI_RUN_READ = T.StructType([
    T.StructField("event_date", T.DateType()), T.StructField("country_code", T.StringType()),
    T.StructField("sig_class", T.StringType()), T.StructField("event_count", T.LongType()),
    T.StructField("avg_mag", T.DoubleType()), T.StructField("max_mag", T.DoubleType()),
    T.StructField("p95_mag", T.DoubleType()), T.StructField("run_date", T.StringType()),
])
REJECT_COLUMNS = ["event_id", "latitude", "longitude", "event_ts", "reason", "run_date"]


@dataclass
class LakeRun:
    """Where a lake job wrote and how many rows each layer received, per run."""

    root: str
    reports: dict[str, WriteReport] = field(default_factory=dict)
    top: DataFrame | None = None

    def counts(self, layer: str) -> dict[str, int]:
        rep = self.reports.get(layer)
        return dict(rep.per_run) if rep else {}


def _only(df: DataFrame, runs: list[str] | None, col: str = "run_date") -> DataFrame:
    if runs is None:
        return df
    return df.where(F.col(col).cast("string").isin(list(runs)))


def distinct_runs(rows: DataFrame) -> list[str]:
    """The run dates of ``rows``, as ISO text in order: one for each day loaded."""
    return sorted(r[0] for r in rows.select(F.col("run_date").cast("string")).where("run_date IS NOT NULL").distinct().collect())


def read_layer(spark: SparkSession, root: str, layer: str, runs: list[str] | None = None) -> DataFrame:
    """Read a stored Parquet layer (all runs, or the given ones; other runs' folders are pruned)."""
    schema = GOLD_READ if layer == "gold" else SILVER_READ
    return read_runs(spark, f"{root}/{layer}", runs, schema=schema)


def archive_responses(payloads: DataFrame, root: str, run_of=None) -> WriteReport:
    """Archive each run's last successful response as one line of text per run (written before any
    other layer, so everything downstream can be replayed from it)."""
    run_of = run_of if run_of is not None else F.col("window_start")
    winners = latest_success(payloads, {"run_date": run_of})
    lines = winners.select(F.col("run_date"), single_line("body").alias("payload"))
    return write_text_runs(lines, f"{root}/archive", "payload")


def read_archive(spark: SparkSession, root: str, runs: list[str] | None = None) -> DataFrame:
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("run_date", T.DateType())])
    return read_runs(spark, f"{root}/archive", runs, fmt="text", schema=schema).select("run_date", F.col("value").alias("payload"))


def run_lake_bronze(spark: SparkSession, payloads: DataFrame, root: str) -> LakeRun:
    """Archive each run's response, then write one bronze JSON line per feature, in list order.

    A fetch whose status is not 200 or whose body is not a JSON object changes nothing; an object
    without a features list gives an empty bronze run that replaces any earlier one.
    """
    result = LakeRun(root)
    result.reports["archive"] = archive = archive_responses(payloads, root)
    features = explode_features(read_archive(spark, root, archive.runs), "payload", keep=["run_date"])
    result.reports["bronze"] = write_text_runs(
        features, f"{root}/bronze", "feature", runs=archive.runs, order_by=["feature_index"]
    )
    return result


def bronze_entries(spark: SparkSession, root: str, runs: list[str] | None = None) -> DataFrame:
    """Feature entries of the archived responses, ``run_date, feature_index, line``."""
    return explode_features(read_archive(spark, root, runs), "payload", keep=["run_date"]).select(
        "run_date", "feature_index", F.col("feature").alias("line")
    )


def run_lake_silver(spark: SparkSession, lines: DataFrame, root: str, runs: list[str] | None = None,
                    write_rejects: bool = True) -> LakeRun:
    """Bronze feature lines (``run_date``, ``line``) to silver per run, plus the rejected rows.

    Every run of the lines is replaced (or those in ``runs``), also where no row is valid or rejected.
    The flattened rows feed two writes, so they are persisted once instead of parsed twice.
    """
    result = LakeRun(root)
    runs = runs if runs is not None else distinct_runs(lines)
    features = features_from_lines(lines, "line", keep=[c for c in ("run_date", ENTRY) if c in lines.columns])
    flat = flatten_lake(features, keep_updated_ms=True).withColumn("reason", rejection_reason())
    if write_rejects:
        flat = flat.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = flat.where(F.col("reason").isNull()).drop("reason")
        silver = latest_revision_per_run(valid).select(*schemas.SILVER_LAKE_COLUMNS)
        result.reports["silver"] = replace_runs(silver, f"{root}/silver", runs=runs, cluster_by=["event_date"])
        if write_rejects:
            rejects = flat.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
            result.reports["silver_rejects"] = replace_runs(rejects, f"{root}/silver_rejects", runs=runs)
    finally:
        flat.unpersist()
    return result


def run_lake_gold(spark: SparkSession, root: str, places: DataFrame, runs: list[str]) -> WriteReport:
    """Enrich the stored silver runs and replace the same gold runs."""
    gold = enrich_lake(read_layer(spark, root, "silver", runs), places)
    return replace_runs(gold, f"{root}/gold", runs=runs, cluster_by=["event_date"])


def run_lake_kpis(spark: SparkSession, root: str, runs: list[str]) -> WriteReport:
    """KPIs per run, event day, country and class from stored gold; one CSV file per run."""
    kpis = kpi_rollup(read_layer(spark, root, "gold", runs), extra_keys=("run_date",))
    return write_csv_runs(kpis, f"{root}/kpis", runs=runs, layout="one_file")


def read_kpis(spark: SparkSession, root: str, runs: list[str] | None = None) -> DataFrame:
    kpis = read_csv(spark, f"{root}/kpis", KPI_RUN_READ)
    return _only(kpis, runs).select("run_date", *schemas.KPI_COLUMNS)


def run_lake_daily(spark: SparkSession, features: DataFrame, places: DataFrame, root: str,
                   runs: list[str] | None = None) -> LakeRun:
    """The whole daily lake job over nested feature records: bronze JSON lines, silver, gold, KPIs,
    the 20 busiest KPI rows, and rows per layer and run. With ``runs``, only those runs are read and
    replaced, in every layer."""
    result = LakeRun(root)
    features = _only(features, runs)
    bronze = features.select("run_date", F.to_json(F.struct("id", "type", "geometry", "properties")).alias("line"))
    # Field names and much else repeat from line to line, so compressed lines take a fraction of the space.
    result.reports["bronze"] = write_text_runs(bronze, f"{root}/bronze", "line", runs=runs, options={"compression": "gzip"})
    runs = runs if runs is not None else result.reports["bronze"].runs
    silver = lake_silver(features)
    result.reports["silver"] = replace_runs(silver, f"{root}/silver", runs=runs, cluster_by=["event_date"])
    result.reports["gold"] = run_lake_gold(spark, root, places, runs)
    result.reports["kpis"] = run_lake_kpis(spark, root, runs)
    result.top = top_kpis(read_kpis(spark, root, runs), 20, keys=("run_date", *schemas.KPI_KEYS))
    return result


def run_lake_backfill(spark: SparkSession, requests: DataFrame, payloads: DataFrame, root: str,
                      places: DataFrame | None = None) -> LakeRun:
    """Load every day that the lake requests ask for from its own response: archive, bronze and silver, with
    ``places`` also gold and KPIs. Each day is one run, replaced as a whole, so days may be loaded together, one by
    one or again. Days without a response load nothing. Rejected requests are listed under ``<root>/refused``."""
    requests = requests.where(F.col("profile") == "lake")
    append_rows(rejected_requests(requests), f"{root}/refused")
    days = fetch_slices(requests).select(F.col("slice_start").alias("window_start"), F.col("slice_end").alias("window_end")).distinct()
    result = run_lake_bronze(spark, payloads.join(days, ["window_start", "window_end"], "left_semi"), root)
    runs = result.reports["archive"].runs
    if runs:
        result.reports |= run_lake_silver(spark, bronze_entries(spark, root, runs), root, runs).reports
    if runs and places is not None:
        result.reports["gold"] = run_lake_gold(spark, root, places, runs)
        result.reports["kpis"] = run_lake_kpis(spark, root, runs)
    return result


# ---------------------------------------------------------------------------------------------
# Views over a table folder.


def _root(spark: SparkSession, name: str) -> str:
    use_utc(spark)
    return fresh_folder(spark, name)


def lake_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze of every run from the fetched responses: archived payload, then feature lines."""
    root = _root(spark, "lake_bronze")
    run = run_lake_bronze(spark, read_table(spark, tables_dir, "feed_payloads"), root)
    return bronze_entries(spark, root, run.reports["archive"].runs).withColumn(
        "run_date", F.col("run_date").cast("date")
    )


def archived_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive of every run's last successful response, read back."""
    root = _root(spark, "archive")
    report = archive_responses(read_table(spark, tables_dir, "feed_payloads"), root)
    return read_archive(spark, root, report.runs)


def lake_silver_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver of every run of the bronze feature lines, written per run and read back."""
    root = _root(spark, "lake_silver")
    lines = read_table(spark, tables_dir, "feature_lines")
    run = run_lake_silver(spark, lines, root)
    return read_layer(spark, root, "silver", run.reports["silver"].runs)


def lake_gold_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold events of every run of the nested features: silver stored, enriched, stored, read back."""
    root = _root(spark, "lake_gold")
    features = read_table(spark, tables_dir, "quake_features")
    silver = replace_runs(lake_silver(features), f"{root}/silver", cluster_by=["event_date"])
    gold = run_lake_gold(spark, root, read_table(spark, tables_dir, "places"), silver.runs)
    return read_layer(spark, root, "gold", gold.runs)


def lake_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole daily lake job over every run; returns the KPI rows of each run."""
    root = _root(spark, "lake_daily")
    run = run_lake_daily(spark, read_table(spark, tables_dir, "quake_features"),
                         read_table(spark, tables_dir, "places"), root)
    return read_kpis(spark, root, run.reports["kpis"].runs)


def lake_layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows written to bronze, silver and gold for each run of the bronze feature lines, counted
    while writing."""
    root = _root(spark, "lake_counts")
    lines = read_table(spark, tables_dir, "feature_lines")
    runs = distinct_runs(lines)
    bronze = write_text_runs(lines, f"{root}/bronze", "line", runs=runs)
    stored = read_text_lines(spark, f"{root}/bronze")
    silver = run_lake_silver(spark, _only(stored, runs), root, runs=runs, write_rejects=False)
    gold = run_lake_gold(spark, root, read_table(spark, tables_dir, "places"), runs)
    rows = [(r, bronze.per_run.get(r, 0), silver.reports["silver"].per_run.get(r, 0), gold.per_run.get(r, 0))
            for r in runs]
    schema = "run_date string, bronze_count long, silver_count long, gold_count long"
    return spark.createDataFrame(rows, schema).withColumn("run_date", F.col("run_date").cast("date"))


def silver_from_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake silver rebuilt from the response bodies: each run's last successful fetch unpacked."""
    use_utc(spark)
    winners = latest_success(read_table(spark, tables_dir, "feed_payloads"), {"run_date": F.col("window_start")})
    entries = explode_features(winners.select("run_date", "body"), keep=["run_date"])
    return lake_silver_from_lines(entries, line_col="feature")


def lake_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver of every one-day run that the lake requests ask for, loaded from the recorded responses."""
    root = _root(spark, "lake_backfill")
    run = run_lake_backfill(spark, read_table(spark, tables_dir, "fetch_requests"), read_table(spark, tables_dir, "feed_payloads"), root)
    return read_layer(spark, root, "silver", run.reports["archive"].runs)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, input tables registered as views under their names): lake silver
# stated over the JSON text of the bronze lines.

_NUMBER = "'^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$'"


def _num(raw: str) -> str:
    return (f"(CASE WHEN regexp_matches({raw}, {_NUMBER}) AND NOT isinf(TRY_CAST(trim({raw}) AS DOUBLE))"
            f" THEN TRY_CAST(trim({raw}) AS DOUBLE) END)")


def _long(raw: str) -> str:
    return (f"(CASE WHEN regexp_matches({raw}, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim({raw}) AS BIGINT)"
            f" ELSE CAST(trunc({_num(raw)}) AS BIGINT) END)")


def _int(raw: str) -> str:
    v = _num(raw)
    return f"(CASE WHEN {v} > -2147483649 AND {v} < 2147483648 THEN CAST(trunc({v}) AS INTEGER) END)"


def _js(path: str) -> str:
    return f"json_extract_string(line, '{path}')"


def lake_flat_lines_sql(lines: str) -> str:
    """Flattened lake rows (plus ``updated_ms``) of the JSON-object lines of ``lines``
    (columns ``run_date``, ``line``)."""
    return f"""
SELECT event_id, longitude, latitude, elevation_km, title, place_description, sig, mag, mag_type,
       make_timestamp((t - t % 1000) * 1000) AS event_ts,
       make_timestamp((u - u % 1000) * 1000) AS updated_ts,
       CAST(make_timestamp((t - t % 1000) * 1000) AS DATE) AS event_date,
       CAST(run_date AS VARCHAR) AS run_date, u AS updated_ms
FROM (
  SELECT run_date, {_js('$.id')} AS event_id,
         {_num(_js('$.geometry.coordinates[0]'))} AS longitude,
         {_num(_js('$.geometry.coordinates[1]'))} AS latitude,
         {_num(_js('$.geometry.coordinates[2]'))} AS elevation_km,
         {_js('$.properties.title')} AS title, {_js('$.properties.place')} AS place_description,
         {_int(_js('$.properties.sig'))} AS sig, {_num(_js('$.properties.mag'))} AS mag,
         {_js('$.properties.magType')} AS mag_type,
         {_long(_js('$.properties.time'))} AS t, {_long(_js('$.properties.updated'))} AS u
  FROM ({lines}) WHERE json_valid(line) AND json_type(line) = 'OBJECT'
)
"""


def lake_valid_lines_sql(lines: str) -> str:
    return f"""
SELECT * FROM ({lake_flat_lines_sql(lines)})
WHERE event_id IS NOT NULL AND event_ts IS NOT NULL
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
"""


SILVER_COLUMNS_SQL = ("event_id, longitude, latitude, elevation_km, title, place_description, sig, mag, mag_type, "
                   "event_ts, updated_ts, event_date, run_date")

LAKE_SILVER_RUNS_SQL = f"""
SELECT {SILVER_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY run_date, event_id ORDER BY updated_ts DESC NULLS LAST, updated_ms DESC NULLS LAST,
                               {TIE_BREAK_SQL}) AS rn
  FROM ({lake_valid_lines_sql("SELECT run_date, line FROM feature_lines")})
) WHERE rn = 1
"""

LAKE_LAYER_COUNTS_SQL = f"""
WITH silver AS ({LAKE_SILVER_RUNS_SQL}),
s AS (SELECT CAST(run_date AS DATE) AS run_date, count(*) AS n FROM silver GROUP BY 1),
b AS (SELECT run_date, count(*) AS n FROM feature_lines GROUP BY 1)
SELECT b.run_date, b.n AS bronze_count, coalesce(s.n, 0) AS silver_count, coalesce(s.n, 0) AS gold_count
FROM b LEFT JOIN s ON b.run_date = s.run_date
"""
