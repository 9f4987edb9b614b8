"""Line deduplication against a brute-force version, on made-up texts."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventlake.llm.line_dedup import LineRuns, document_lines, drop_common_lines

WHITE_SPACE = " \t\n\x0b\f\r"


def line_key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE_SPACE))


def expected(rows, common=3, shortest=20):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[line_key(line)].add(doc)
    for doc, text in rows:
        kept = [line for line in (text or "").split("\n")
                if len(key := line_key(line)) < shortest or len(holders[key]) < common or doc == max(holders[key])]
        yield doc, "\n".join(kept)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    lines = [f"Line {i} of the SHARED footer ÄÖ" for i in range(12)] + ["short", "", "  ", "exactly twenty chars", "\tPadded line of a footer \r"]
    rows = [(i, "\n".join(rng.choice(lines) if rng.random() < 0.7 else f"own line {i} {rng.random()}" for _ in range(rng.randrange(9))))
            for i in range(60)]
    return rows + [(60, None), (61, ""), (62, "\n\n"), (63, "\n".join([lines[0], lines[0].upper(), "x", lines[0]])),
                   (64, "\n".join(lines[:2] * 20_000))]


def test_equals_brute_force_and_keeps_other_columns(spark, rows):
    frame = spark.createDataFrame([(i, t, "own", "hash") for i, t in rows], "doc_id long, text string, n_lines string, hash string").repartition(5)
    got = drop_common_lines(frame, batches=7)
    assert got.columns == ["doc_id", "text", "hash", "kept_text", "n_lines", "n_dropped"]
    got = {r.doc_id: r for r in got.collect()}
    for doc, kept in expected(rows):
        text = dict(rows)[doc] or ""
        assert (got[doc].kept_text, got[doc].n_lines) == (kept, text.count("\n") + 1)
        dropped = text.count("\n") - kept.count("\n")
        assert got[doc].n_dropped in (dropped, dropped + 1)  # a text that loses every line still has an empty one


def test_other_thresholds(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.kept_text for r in drop_common_lines(frame, common=2, shortest=5, batches=2).collect()}
    assert got == dict(expected(rows, common=2, shortest=5))


def test_missing_and_repeated_ids_and_empty_tables(spark):
    line = "a line that all of them share"
    frame = spark.createDataFrame([(None, line), (None, line), (1, line), (2, line + "\nend"), (2, line + "\nend")], "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.kept_text) for r in drop_common_lines(frame).collect()))
    assert got == [(0, ""), (0, ""), (1, ""), (2, line + "\nend"), (2, line + "\nend")]
    assert drop_common_lines(frame.where("false")).count() == 0


def test_runs_are_merged_level_by_level(spark):
    runs = LineRuns(spark, common=3, fanout=3)
    for day in range(10):
        texts = spark.createDataFrame([(day, f"the line of every single day\nonly seen on day number {day}")], "id long, text string")
        runs.add(document_lines(texts.select(F.struct("id").alias("document"), "text"), "text", 20))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert [r["last"].id for r in runs.common_lines().collect()] == [9]
