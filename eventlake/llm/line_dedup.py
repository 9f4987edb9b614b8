"""Removes lines that many documents share, with levelled sorted runs of line hashes.

A run holds, for each line hash, how many documents have the line and which of them is the last, sorted by hash.
Documents arrive in batches. A batch is first merge-anti-joined with the runs, so that lines already known to be
common are not stored again; the rest becomes a run of its own. When a level is full its runs are
merged into one run of the next level, so a line is rewritten once a level and few runs are ever read.

DataFrame functions only: no Python code runs in the tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.session import fresh_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: White space that does not tell lines apart where they begin and end.
WHITE_SPACE = " \t\n\x0b\f\r"
HASHES = ["hash", "other_hash"]


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body reads it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _lower(text: Column) -> Column:
    """A-Z in lower case, all other characters as they are."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


class LineRuns:
    """The lines seen so far: ``fanout`` sorted runs at most on each level."""

    def __init__(self, spark: SparkSession, common: int = 3, fanout: int = 4):
        self.spark, self.common, self.fanout = spark, common, fanout
        self.folder = fresh_folder(spark, "line_runs")
        self.levels: list[list[str]] = []
        self.written = 0

    def _merged(self, runs: list[str]) -> DataFrame:
        return self.spark.read.parquet(*runs).groupBy(*HASHES).agg(F.sum("documents").alias("documents"), F.max("last").alias("last"))

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/{self.written}"
        run.sortWithinPartitions(*HASHES).write.parquet(path)
        self.written += 1
        self.levels += [[] for _ in range(len(self.levels), level + 1)]
        self.levels[level].append(path)

    def common_lines(self) -> DataFrame | None:
        """Hashes of the lines found in ``common`` documents or more, each with the last of these."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).where(F.col("documents") >= self.common).drop("documents") if runs else None

    def add(self, lines: DataFrame) -> None:
        """Take in a batch of lines: the two hashes, ``document``, and ``first`` on one line of each document."""
        batch = lines.groupBy(*HASHES).agg(F.count_if("first").alias("documents"), F.max("document").alias("last"))
        known = self.common_lines()
        if known is not None:
            known = known.withColumnRenamed("last", "known_last").hint("merge")
            batch = batch.join(known, [batch[h] == known[h] for h in HASHES] + [F.col("known_last") >= F.col("last")], "left_anti")
        self._write(batch, 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)
            level += 1


def document_lines(documents: DataFrame, text_column: str, shortest: int) -> DataFrame:
    """``document``, ``place``, two hashes and ``first`` of every line with ``shortest`` characters or more.

    Lines are compared without white space at both ends and without the case of A-Z. ``first`` is true on one
    of a document's equal lines.
    """
    stripped = F.transform(F.split(_lower(F.col(text_column)), "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    hashed = F.transform(stripped, lambda line, place: F.when(F.length(line) >= shortest, F.struct(
        F.xxhash64(line).alias("hash"), F.xxhash64(F.lit(1), line).alias("other_hash"), place.alias("place"))))
    ordered = F.array_sort(F.filter(hashed, lambda line: line.isNotNull()))
    same = lambda a, b: (a["hash"] == b["hash"]) & (a["other_hash"] == b["other_hash"])
    marked = _with(ordered, lambda lines: F.transform(lines, lambda line, i: F.struct(
        line["hash"].alias("hash"), line["other_hash"].alias("other_hash"), line["place"].alias("place"),
        (~F.coalesce(same(line, F.get(lines, i - 1)), F.lit(False))).alias("first"))))
    return documents.select("document", F.explode(marked).alias("line")).select("document", "line.*")


def drop_common_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", common: int = 3,
                      shortest: int = 20, batches: int = 6) -> DataFrame:
    """``documents`` with ``kept_text``, the text without lines that ``common`` documents or more share.

    Such a line stays only in the document with the largest id that holds it, there as often as it occurs. Lines of fewer
    than ``shortest`` characters always stay. Also adds ``n_lines`` (before) and ``n_dropped``; columns with these
    names are replaced. Null texts count as empty, which is one empty line. Documents without an id come before
    all others, and documents with the same id are ordered by their text's hash. Rows that repeat
    a document count as documents, and all keep or lose the same lines.
    """
    spark = documents.sparkSession
    whole = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    document = F.struct(F.col(f"`{id_column}`").alias("id"), F.xxhash64(whole).alias("text_hash"))
    staged = fresh_folder(spark, "lines")
    lines = document_lines(documents.select(document.alias("document"), whole.alias("text")), "text", shortest)
    lines = lines.withColumn("batch", F.pmod(F.xxhash64("document"), F.lit(batches)).cast("int"))
    lines.write.partitionBy("batch").parquet(staged)
    lines = spark.read.schema(lines.schema).parquet(staged)
    runs = LineRuns(spark, common)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))

    dropped = lines.join(runs.common_lines(), HASHES).where("document < last")
    places = dropped.groupBy("document").agg(F.sort_array(F.collect_set("place")).alias("places"))
    places = places.select(F.col("document.id").alias("dropped id"), F.col("document.text_hash").alias("dropped hash"), "places")
    here = F.col("dropped id").eqNullSafe(document["id"]) & (F.col("dropped hash") == document["text_hash"])
    joined = documents.join(places, here, "left")
    # The lines between one dropped line and the next, for each dropped line and the end.
    between = lambda all_lines, cuts: F.flatten(F.transform(cuts, lambda cut, i: F.slice(
        all_lines, F.coalesce(F.get(cuts, i - 1), F.lit(-1)) + 2, cut - F.coalesce(F.get(cuts, i - 1), F.lit(-1)) - 1)))
    kept = _with(F.split(whole, "\n"), lambda all_lines: _with(
        F.concat("places", F.array(F.size(all_lines))), lambda cuts: F.array_join(between(all_lines, cuts), "\n")))
    added = {"kept_text": F.when(F.col("places").isNull(), whole).otherwise(kept),
             "n_lines": (F.length(whole) - F.length(F.replace(whole, F.lit("\n"))) + 1).cast("long"),
             "n_dropped": F.coalesce(F.size("places"), F.lit(0)).cast("long")}
    others = [c for c in documents.columns if c.lower() not in added]
    return joined.select(*[documents[f"`{c}`"] for c in others], *[v.alias(k) for k, v in added.items()])
