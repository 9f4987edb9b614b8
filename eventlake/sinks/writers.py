"""Writers for run-partitioned layers.

A layer is a table with one folder per run (``<root>/run_date=YYYY-MM-DD/``). Reloading a run
replaces exactly that folder and leaves every other run alone; Spark's commit protocol stages the
new files and moves them into place only when the job commits, so a stopped load leaves the old run
(or nothing) visible, never a mix.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


@dataclass
class WriteReport:
    """Rows written by one job: in total and per run."""

    path: str
    rows: int
    per_run: dict[str, int] = field(default_factory=dict)
    runs: list[str] = field(default_factory=list)


def _run_key(value) -> str:
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()[:10]
    return str(value)


#: Runs that are counted while they are written; the sketch that does it is exact up to its size.
MOST_RUNS = 50_000


def _observed(df: DataFrame, run_col: str | None, name: str):
    """``df`` that counts its rows, and those of each run, in one aggregate while it is written."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    if run_col is not None:
        run = F.coalesce(F.col(run_col).cast("string"), F.lit(NULL_RUN))
        aggs.append(F.call_function("approx_top_k", run, F.lit(MOST_RUNS), F.lit(2 * MOST_RUNS)).alias("_runs"))
    obs = Observation(name)
    return df.observe(obs, *aggs), obs


#: Spark's folder name for rows without a run.
NULL_RUN = "__HIVE_DEFAULT_PARTITION__"


def _metrics(obs: Observation, df: DataFrame) -> dict:
    """Observed metrics. A plan without partitions has none; any other lack of them is an error."""
    try:
        return dict(obs.get)
    except Exception:  # py4j surfaces the missing metrics row as a failed assertion
        if df.isEmpty():
            return {"_rows": 0}
        raise


def _counts(stats: dict, df: DataFrame, run_col: str) -> dict[str, int]:
    """Rows of each run. A write of more runs than the sketch holds counts them in a pass of its own."""
    counts = {r["item"]: r["count"] for r in stats.get("_runs") or []}
    if sum(counts.values()) != stats["_rows"]:
        run = F.coalesce(F.col(run_col).cast("string"), F.lit(NULL_RUN))
        counts = {r["run"]: r["count"] for r in df.groupBy(run.alias("run")).count().collect()}
    return counts


def _writer(df: DataFrame, fmt: str, options: dict | None):
    w = df.write.format(fmt)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    return w


def replace_runs(df: DataFrame, path: str, fmt: str = "parquet", run_col: str = "run_date",
                 runs: list | None = None, options: dict | None = None,
                 cluster_by: list[str] | None = None, layout: str = "rebalance") -> WriteReport:
    """Replace the runs present in ``df`` (and every run listed in ``runs``) under ``path``.

    * Runs with rows are written with dynamic partition overwrite: only their folders change.
    * Runs listed in ``runs`` that have no rows are replaced by an empty run that keeps the schema,
      so an empty day clears an earlier load instead of silently keeping it.
    * Rows are counted while they are written (``Observation``), never by re-reading.

    ``layout``: ``"rebalance"`` spreads rows of a run over tasks of similar size (adaptive
    execution splits a heavy run), ``"one_file"`` sends each run to one task (small outputs such
    as KPI tables), ``"as_is"`` keeps the caller's partitioning and order. ``cluster_by`` sorts rows
    within files so related rows share row groups.
    """
    observed, obs = _observed(df, run_col, f"write_{uuid.uuid4().hex}")
    if layout == "one_file":
        shaped = observed.repartition(run_col)
    elif layout == "rebalance":
        shaped = observed.hint("rebalance", run_col)
    elif layout == "as_is":
        shaped = observed
    else:
        raise ValueError(f"unknown layout {layout!r}")
    if cluster_by:
        shaped = shaped.sortWithinPartitions(run_col, *cluster_by)
    (
        _writer(shaped, fmt, options)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(run_col)
        .save(path)
    )
    stats = _metrics(obs, df)
    counts = _counts(stats, df, run_col)
    per_run = {k: counts.get(k, 0) for k in map(_run_key, runs or [])}
    _clear_runs(df, [k for k, n in per_run.items() if n == 0], path, fmt, run_col, options)
    written = sorted((set(counts) | set(per_run)) - {NULL_RUN})
    return WriteReport(path=path, rows=int(stats["_rows"]), per_run=per_run, runs=written)


def _clear_runs(df: DataFrame, runs: list[str], path: str, fmt: str, run_col: str, options: dict | None) -> None:
    """Leave each run empty, several at a time: its folder holds one file without rows, which keeps the columns."""
    if not runs:
        return
    empty = df.sparkSession.createDataFrame([], df.drop(run_col).schema).coalesce(1)
    with ThreadPoolExecutor(16) as pool:
        list(pool.map(lambda key: _writer(empty, fmt, options).mode("overwrite").save(f"{path}/{run_col}={key}"), runs))


def append_rows(df: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None) -> WriteReport:
    """Append to an unpartitioned table. Re-running the same batch adds its rows again."""
    observed, obs = _observed(df, None, f"append_{uuid.uuid4().hex}")
    _writer(observed, fmt, options).mode("append").save(path)
    return WriteReport(path=path, rows=int(_metrics(obs, df)["_rows"]))


CSV_OPTIONS = {
    "header": "true", "escape": "\"", "emptyValue": "\"\"", "nullValue": "",
    # The writer trims values by default; keep leading and trailing spaces as they are.
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_csv_runs(df: DataFrame, path: str, run_col: str = "run_date", runs: list | None = None,
                   layout: str = "rebalance") -> WriteReport:
    """CSV with a header row per run folder; quotes are escaped by doubling (RFC 4180), and empty
    strings are written as ``""`` so they read back as empty, not null."""
    return replace_runs(df, path, fmt="csv", run_col=run_col, runs=runs, options=CSV_OPTIONS, layout=layout)


def write_text_runs(df: DataFrame, path: str, text_col: str, run_col: str = "run_date",
                    runs: list | None = None, order_by: list[str] | None = None, options: dict | None = None) -> WriteReport:
    """Write one text column as lines, one folder per run.

    With ``order_by`` each run goes to one task and its lines are written in that order (text files
    keep line order); without it, lines are rebalanced across tasks.
    """
    if order_by:
        body = df.repartition(run_col).sortWithinPartitions(run_col, *order_by)
        layout = "as_is"
    else:
        body, layout = df, "rebalance"
    body = body.select(F.col(text_col).alias("value"), F.col(run_col))
    return replace_runs(body, path, fmt="text", run_col=run_col, runs=runs, layout=layout, options=options)
