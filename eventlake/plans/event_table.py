"""A table keyed by event id that always shows each event's newest valid revision.

The table is a list of immutable Parquet folders on levels, each with one revision of an event at most. A batch is
written as a new folder on the lowest level, so a small batch costs little however large the table is. When a
level holds ``FANOUT`` folders, they are merged into one on the next level. Reading takes the newest revision
over all folders: the greatest in a total order (revision time, raw milliseconds, run date), so merging a batch again
changes nothing and the order of batches does not matter.

A version file lists the folders that count. It is written last, in one step, so a job that stops midway leaves the table as
it was. Folders of earlier versions stay for their readers; those that no version file lists can go when no job runs.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake import schemas
from eventlake.operators.flatten import UPDATED_MS
from eventlake.operators.revisions import TIE_BREAK_SQL, latest_revision_across_runs
from eventlake.plans.lake import SILVER_COLUMNS_SQL, lake_valid_lines_sql
from eventlake.plans.layers import lake_validated
from eventlake.session import fresh_folder, use_utc
from eventlake.sources.features import features_from_lines
from eventlake.tables import read_table

FANOUT = 8
TABLE_COLUMNS = schemas.SILVER_LAKE_COLUMNS + [UPDATED_MS]
TABLE_SCHEMA = T.StructType([*schemas.SILVER_LAKE.fields, T.StructField(UPDATED_MS, T.LongType())])


class VersionFiles:
    """The numbered version files of a table, on any file system that Spark writes to."""

    def __init__(self, spark: SparkSession, table: str):
        self.jvm = spark.sparkContext._jvm
        self.folder = self._path(f"{table}/versions")
        self.files = self.folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(name)

    def latest(self) -> tuple[int, list[list[str]]]:
        """The newest version's number and its folders by level; 0 and none for a new table."""
        entries = self.files.listStatus(self.folder) if self.files.exists(self.folder) else []
        names = sorted(n for e in entries if (n := e.getPath().getName()).endswith(".json"))
        if not names:
            return 0, []
        stream = self.files.open(self._path(f"{self.folder}/{names[-1]}"))
        try:
            text = self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return int(names[-1].removesuffix(".json")), json.loads(text)

    def commit(self, version: int, levels: list[list[str]]) -> None:
        """Make ``levels`` the table's content; fails if another job has written this version."""
        draft, final = self._path(f"{self.folder}/{uuid.uuid4().hex}.draft"), self._path(f"{self.folder}/{version:012}.json")
        stream = self.files.create(draft, False)
        try:
            stream.write(json.dumps(levels).encode("utf-8"))
        finally:
            stream.close()
        if self.files.exists(final) or not self.files.rename(draft, final):
            raise RuntimeError(f"{final}: another job has changed the table")


def _revisions(spark: SparkSession, table: str, folders: list[str]) -> DataFrame:
    """The newest revision of each event over the given folders."""
    if not folders:
        return spark.createDataFrame([], TABLE_SCHEMA)
    return latest_revision_across_runs(spark.read.schema(TABLE_SCHEMA).parquet(*[f"{table}/data/{f}" for f in folders]))


def merge_events(spark: SparkSession, table: str, batch: DataFrame, fanout: int = FANOUT) -> None:
    """Upsert validated silver rows (carrying ``_updated_ms``) into the keyed table at ``table``."""
    versions = VersionFiles(spark, table)
    number, levels = versions.latest()

    def store(revisions: DataFrame, level: int) -> None:
        folder = uuid.uuid4().hex
        revisions.write.parquet(f"{table}/data/{folder}")
        levels.extend([] for _ in range(len(levels), level + 1))
        levels[level].append(folder)

    store(latest_revision_across_runs(batch.select(*TABLE_COLUMNS)), 0)
    level = 0
    while len(levels[level]) >= fanout:
        full, levels[level] = levels[level], []
        store(_revisions(spark, table, full), level + 1)
        level += 1
    versions.commit(number + 1, levels)


def read_event_table(spark: SparkSession, table: str) -> DataFrame:
    """Each event's newest revision, as of the table's newest version."""
    levels = VersionFiles(spark, table).latest()[1]
    return _revisions(spark, table, [f for level in levels for f in level]).select(*schemas.SILVER_LAKE_COLUMNS)


def merged_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the runs of the bronze feature lines into one keyed event table, a quarter year at a time
    in date order, and read it back."""
    use_utc(spark)
    table = f"{fresh_folder(spark, 'event_table')}/events"
    lines = read_table(spark, tables_dir, "feature_lines")
    validated = lake_validated(features_from_lines(lines, "line", keep=["run_date"]))
    quarter = F.date_trunc("quarter", F.col("run_date").cast("date")).cast("date")
    for (start,) in lines.select(quarter.alias("quarter")).distinct().orderBy("quarter").collect():
        merge_events(spark, table, validated.where(quarter == F.lit(start)))
    return read_event_table(spark, table)


# Reference SQL (DuckDB dialect): the table after merging every run of the bronze lines.
MERGED_EVENTS_SQL = f"""
SELECT {SILVER_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY updated_ts DESC NULLS LAST, updated_ms DESC NULLS LAST, run_date DESC,
                               {TIE_BREAK_SQL}) AS rn
  FROM ({lake_valid_lines_sql("SELECT run_date, line FROM feature_lines")})
) WHERE rn = 1
"""
