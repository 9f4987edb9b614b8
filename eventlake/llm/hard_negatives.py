"""Hard-negative mining: exact integer similarities from float32 matrix products in residue arithmetic.

Vectors are cut into tiles of rows with neighbouring labels. Anchors meet a tile as one matrix product for
each of a few small primes: the residues are small enough for float32 to hold every sum exactly, and Chinese
remaindering puts the signed scores together again. Positives are searched in the tiles that hold the anchor's
label, negatives in all of them, and each tile returns only its few best rows for each anchor.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventlake.session import ensure_checkpoint_dir

#: Rows of a tile, and anchors that meet it together; scores are held for SCORED_AT_A_TIME anchors.
TILE, SCORED_AT_A_TIME = 8_192, 256
#: Components multiplied before their sum is reduced. float32 holds whole numbers up to 2**24 exactly.
SLAB, EXACT = 1_024, 1 << 24


def centred(values: np.ndarray, prime: int) -> np.ndarray:
    """The residues nearest to zero, as whole numbers in float64."""
    return values - prime * np.rint(values / prime)


class ResidueProduct:
    """Inner products of integer vectors of ``dimensions`` components up to ``largest`` in size."""

    def __init__(self, dimensions: int, largest: int):
        span = 2 * dimensions * largest**2 + 1
        if span >= 1 << 64:
            raise ValueError("the scores of these vectors may not fit 64 bits; use a smaller scale")
        half = math.isqrt(EXACT // max(1, min(dimensions, SLAB)))
        self.primes: list[int] = []
        candidate = 2 * half + 1
        while math.prod(self.primes) < span:
            if all(candidate % d for d in range(3, math.isqrt(candidate) + 1, 2)):
                self.primes.append(candidate)
            candidate -= 2

    def residues(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The vectors modulo each prime."""
        low = [np.remainder(vectors, p) for p in self.primes]
        return [(r - p * (r > p // 2)).astype(np.float32) for r, p in zip(low, self.primes)]

    def scores(self, left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
        """Every inner product of a vector of ``left`` with one of ``right``, both given as residues.

        The digits of a score in the mixed radix of the primes are centred too, so signs need no extra step.
        """
        digits: list[np.ndarray] = []
        total, weight = np.int64(0), 1
        for i, (prime, a, b) in enumerate(zip(self.primes, left, right)):
            parts = [centred((a[:, s:s + SLAB] @ b[:, s:s + SLAB].T).astype(np.float64), prime) for s in range(0, a.shape[1], SLAB)]
            digit = centred(sum(parts), prime) if len(parts) != 1 else parts[0]
            for before, known in zip(self.primes[:i], digits):
                digit = centred((digit - known) * pow(before, -1, prime), prime)
            digits.append(digit)
            total = total + digit.astype(np.int64) * np.uint64(weight % (1 << 64)).astype(np.int64)
            weight *= prime
        return total


def best_of(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``most`` greatest allowed scores of each row, equal scores by smaller id."""
    if not scores.shape[1]:
        return np.zeros(0, int), np.zeros(0, int)
    held = np.where(allowed, scores, np.iinfo(np.int64).min)
    cut = max(0, held.shape[1] - most)
    least = np.partition(held, cut, axis=1)[:, cut]
    row, column = np.nonzero((held >= least[:, None]) & allowed)
    order = np.lexsort((ids[column], ~held[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < most], column[place < most]


def _matrix(table: pa.Table, dimensions: int) -> np.ndarray:
    return table["components"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, dimensions)


def whole_components(vectors: DataFrame, id_column: str, vector_column: str, label_column: str, scale: float) -> DataFrame:
    """``id``, ``label`` and ``components`` of the vectors that take part, one row for each id."""
    usable = F.forall(vector_column, lambda x: F.coalesce(F.abs(x) < F.lit(math.inf), F.lit(False)))
    scaled = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale))
    taking_part = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & usable)
    rows = taking_part.select(F.col(id_column).cast("long").alias("id"),
                              F.struct(F.col(label_column).alias("label"), scaled.alias("components")).alias("row"))
    return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def mine_hard_negatives(vectors: DataFrame, is_anchor: Callable[[Column], Column], id_column: str = "vec_id", vector_column: str = "embedding",
                        label_column: str = "label", scale: float = 256, positives: int = 5, negatives: int = 3,
                        window: tuple[int, int] = (50, 95)) -> DataFrame:
    """For each anchor and each of its positives, the negatives that are hardest without being too alike.

    Components are multiplied by ``scale`` and rounded down; a score is the whole inner product of two rows. An
    anchor's positives are the ``positives`` other rows of its label that score highest. A positive's negatives are
    the ``negatives`` highest-scoring rows of other labels whose score is between the two percentages of ``window``
    of the positive's score. Equal scores go by smaller id. ``is_anchor`` says of an id whether it is an anchor's.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. Rows without an id, label or
    vector, or with a component that is null or not finite, take no part. Of rows with the same id the one with
    the least label, then vector, counts. Shorter vectors are filled up with zeros.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    whole = whole_components(vectors, id_column, vector_column, label_column, scale)
    whole = whole.withColumn("is anchor", F.coalesce(is_anchor(F.col("id")), F.lit(False))).checkpoint()
    size = F.transform("components", lambda x: F.abs(x))
    rows, anchors, dimensions, largest = whole.agg(
        F.count("*"), F.count_if("is anchor"), F.coalesce(F.max(F.size("components")), F.lit(0)),
        F.coalesce(F.max(F.array_max(size)), F.lit(0))).first()
    arithmetic = ResidueProduct(dimensions, largest)
    tiles, chunks = math.ceil(rows / TILE) or 1, math.ceil(anchors / TILE) or 1
    filled = F.concat("components", F.array_repeat(F.lit(0).cast("long"), F.lit(dimensions) - F.size("components")))
    # Stored, as a repeated task could cut the tiles elsewhere.
    tiled = (whole.withColumn("components", filled).repartitionByRange(tiles, "label", F.xxhash64("id"))
             .withColumn("tile", F.spark_partition_id()).checkpoint())
    label_tiles = tiled.select("label", "tile").distinct()
    last_tile = tiled.agg(F.coalesce(F.max("tile"), F.lit(-1))).first()[0]
    asked = tiled.where("`is anchor`").select("id", "label", "components", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int").alias("chunk"))
    meeting = tiled.select("id", "label", "components", "tile", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"))
    meeting = meeting.toDF(*meeting.columns)  # new columns, so that rows can meet rows of the same table

    def scored(left: pa.Table, right: pa.Table):
        """A few anchors at a time with their scores and whether they share the label of each row."""
        known, labels = arithmetic.residues(_matrix(right, dimensions)), right["label"].to_pandas().to_numpy()
        matrix, own = _matrix(left, dimensions), left["label"].to_pandas().to_numpy()
        for start in range(0, left.num_rows, SCORED_AT_A_TIME):
            some = slice(start, start + SCORED_AT_A_TIME)
            yield some, arithmetic.scores(arithmetic.residues(matrix[some]), known), own[some, None] == labels

    def find_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, others, found = left["id"].to_numpy(), right["id"].to_numpy(), []
        for some, scores, alike in scored(left, right) if left.num_rows and right.num_rows else ():
            row, column = best_of(scores, alike & (ids[some, None] != others), others, positives)
            found.append((ids[some][row], others[column], scores[row, column]))
        return pa.table([np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(3)],
                        names=["id", "positive_id", "positive_score"])

    def find_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, others, found = left["id"].to_numpy(), right["id"].to_numpy(), []
        chosen = left["positives"].to_pylist()
        for some, scores, alike in scored(left, right) if left.num_rows and right.num_rows else ():
            for place in range(positives):
                having = [i for i, p in enumerate(chosen[some]) if len(p) > place]
                mine = [chosen[some][i][place] for i in having]
                low = np.array([-(-window[0] * p["positive_score"] // 100) for p in mine], np.int64)
                high = np.array([window[1] * p["positive_score"] // 100 for p in mine], np.int64)
                seen = scores[having]
                inside = ~alike[having] & (seen >= low[:, None]) & (seen <= high[:, None])
                row, column = best_of(seen, inside, others, negatives)
                of = lambda name: np.array([p[name] for p in mine], np.int64)[row]
                found.append((ids[some][having][row], of("positive_id"), of("positive_score"), others[column], seen[row, column]))
        return pa.table([np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(5)],
                        names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    def against(blocks: DataFrame, search, schema: str) -> DataFrame:
        return blocks.groupBy("tile", "chunk").cogroup(meeting.groupBy("tile", "chunk")).applyInArrow(search, schema)

    nearest = against(asked.join(label_tiles, "label"), find_positives, "id long, positive_id long, positive_score long")
    order = W.partitionBy("id").orderBy(F.desc("positive_score"), "positive_id")
    nearest = nearest.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    ranked = F.array_sort(F.collect_list(F.struct("place", "positive_id", "positive_score")))
    listed = nearest.groupBy("id").agg(F.transform(ranked, lambda p: F.struct(
        p["positive_id"].alias("positive_id"), p["positive_score"].alias("positive_score"))).alias("positives"))
    everywhere = asked.join(listed.checkpoint(), "id").withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(max(last_tile, 0)))))
    hard = against(everywhere, find_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = W.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
