"""Aligns the tokens of two tokenizers over a corpus, to carry embeddings or targets from one to the other.

Every distinct text is tokenized and aligned once: texts are shuffled whole, counted, and their measures joined
back to the documents by digest. Two tokens are linked where they end at the same byte. A link's count is how often the
corpus links its two token ids, copies of a text included.

How many id pairs there are follows the corpus, so only the most frequent ones, up to a fixed number, are
sent to the workers. Links of rarer pairs get their counts by a join.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.llm.bpe import BytePairCodec, read_model
from eventlake.llm.texts import TEXTS_AT_A_TIME, add_columns
from eventlake.session import fresh_folder

#: Id pairs whose counts are sent to every worker: 24 bytes each.
MOST_FREQUENT_PAIRS = 500_000
#: Words whose ids a worker remembers for the first tokenizer, about 400 bytes each.
REMEMBERED_WORDS = 60_000
#: Links that a task counts before it hands on their totals.
COUNTED_AT_A_TIME = 1_000_000
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


class Aligner:
    """Both tokenizers with the bytes that each of their ids stands for."""

    def __init__(self, byte_level: str, piece_model: bytes):
        self.a = BytePairCodec(byte_level)
        self.a.marks = None  # strings of special tokens in a text are ordinary text
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode("utf-8") for i, p in pieces]
        self.a_sizes = np.array([len(self.a.pieces.get(i, b"")) for i in range(max(self.a.pieces) + 1)], np.int64)
        self.b_sizes = np.array([len(b) for b in b_bytes], np.int64)
        self.b_flat, self.b_starts = np.frombuffer(b"".join(b_bytes), np.uint8), np.cumsum(self.b_sizes) - self.b_sizes
        # Every id as text, followed by a comma or, for a group's last id, by what comes after it.
        written = lambda ids, end: [f"{i}{mark}".encode() for i in range(ids) for mark in (",", end)]
        self.written = np.array(written(len(self.a_sizes), "|") + written(len(self.b_sizes), ";"))

    def align(self, texts: list[str]) -> list[tuple | None]:
        """For each text both arrays of ids, and the places in them of the tokens that end together.

        None where b does not keep a space and the text byte for byte; a always does.
        """
        if len(self.a.known) > REMEMBERED_WORDS:
            self.a.known.clear()
        spaced, found = [f" {t}" for t in texts], []
        for text, first, b in zip(spaced, self.a.encode(spaced), self.b.encode(texts, num_threads=1, return_type="numpy")):
            whole, b = np.frombuffer(text.encode("utf-8"), np.uint8), b.astype(np.int64)
            b_sizes = self.b_sizes[b]
            b_ends = np.cumsum(b_sizes)
            spelled = self.b_flat[np.arange(b_sizes.sum()) + np.repeat(self.b_starts[b] - (b_ends - b_sizes), b_sizes)]
            if not np.array_equal(spelled, whole):
                found.append(None)
                continue
            a = np.frombuffer(first, "<u4").astype(np.int64)
            a_ends = np.cumsum(self.a_sizes[a])
            ends = np.zeros(len(whole) + 1, bool)
            ends[b_ends] = True
            a_last = np.flatnonzero(ends[a_ends])
            found.append((a, b, a_last, np.searchsorted(b_ends, a_ends[a_last])))
        return found

    def groups(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> bytes:
        """The groups as text: ids joined by commas, those of the two tokenizers by a bar, groups by semicolons."""
        a_sizes, b_sizes = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
        # A group's ids of a stand behind the earlier groups' ids of b, its ids of b behind its own of a.
        a_at = np.arange(len(a)) + np.repeat(b_last + 1 - b_sizes, a_sizes)
        b_at = np.arange(len(b)) + np.repeat(a_last + 1, b_sizes)
        order = np.empty(len(a) + len(b), np.int64)
        order[a_at], order[b_at] = 2 * a, 2 * (b + len(self.a_sizes))
        order[a_at[a_last]] += 1
        order[b_at[b_last]] += 1
        return self.written[order].tobytes().translate(None, b"\0")[:-1]  # shorter ids are filled up with zero bytes


_aligners: dict[int, Aligner] = {}


def _aligner(byte_level: str, piece_model: bytes) -> Aligner:
    """A worker keeps its aligner, and the words it remembers, from one task to the next."""
    key = hash((byte_level, piece_model))
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(byte_level, piece_model)
    return _aligners[key]


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """A small file, read by the driver from a local path or any store that Spark reads."""
    if "://" not in path:
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def align_texts(texts: DataFrame, byte_level: str, piece_model: str, text_column: str = "text") -> DataFrame:
    """``texts`` with the tokens of each text aligned: the numbers of tokens ``n_a`` and ``n_b``, of groups and of links,
    ``groups_sha256``, and ``links``, the linked id pairs as ``a << 32 | b``.

    ``byte_level`` is the path of a byte-level BPE tokenizer's JSON file (a), ``piece_model`` that of a sentencepiece model
    that puts a space before each text (b); a gets the same space. Texts that are null or empty, or that a
    tokenizer does not keep byte for byte, have no tokens: zeros, no links and an empty ``groups_sha256``.
    """
    spark = texts.sparkSession
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    models = spark.sparkContext.broadcast((read_model(spark, byte_level), read_bytes(spark, piece_model)))
    added = T.StructType([*[T.StructField(m, T.LongType()) for m in MEASURES],
                          T.StructField("groups_sha256", T.StringType()), T.StructField("links", T.ArrayType(T.LongType()))])

    def start():
        aligner = _aligner(*models.value)

        def work(some: list[str | None]) -> list[list]:
            columns = [[0] * len(some) for _ in MEASURES] + [[""] * len(some), [np.zeros(0, np.int64)] * len(some)]
            present = [i for i, t in enumerate(some) if t]
            for i, aligned in zip(present, aligner.align([some[i] for i in present])):
                if aligned is None:
                    continue
                a, b, a_last, b_last = aligned
                digest = hashlib.sha256(aligner.groups(*aligned)).hexdigest()
                values = (len(a), len(b), len(a_last), len(a_last), digest, a[a_last] << 32 | b[b_last])
                for column, value in zip(columns, values):
                    column[i] = value
            return columns

        return work

    return add_columns(texts, text_column, added, start)


def _few_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, fewer at a time: each holds all links of a text, and what is computed from them takes several times their space."""
    for batch in batches:
        for first in range(0, batch.num_rows, TEXTS_AT_A_TIME):
            yield batch.slice(first, TEXTS_AT_A_TIME)


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of ``copies`` for each pair in ``links``, a few million links at a time; a pair may have several."""
    pairs, weights, held = [], [], 0

    def flush() -> pa.RecordBatch:
        every, weight = np.concatenate(pairs), np.concatenate(weights)
        once = weight == 1  # most texts have no copies, and counting takes far less time than adding up
        single, count = np.unique(every[once], return_counts=True)
        several, place = np.unique(every[~once], return_inverse=True)
        total = np.zeros(len(several), np.int64)
        np.add.at(total, place, weight[~once])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate([single, several])), pa.array(np.concatenate([count, total]))],
                                          names=["pair", "links"])

    for batch in _few_texts(batches):
        links = batch.column(0)
        pairs.append(links.flatten().to_numpy())
        weights.append(np.repeat(batch.column(1).to_numpy(), links.value_lengths().to_numpy()))
        held += len(pairs[-1])
        if held >= COUNTED_AT_A_TIME:
            yield flush()
            pairs, weights, held = [], [], 0
    if pairs:
        yield flush()


def _frequent(pairs: DataFrame, most: int) -> DataFrame:
    """The pairs with counts from some power of two on, the lowest for which they are at most ``most``."""
    magnitude = F.floor(F.log2("links"))
    above, least = 0, 0
    for power, number in pairs.groupBy(magnitude.alias("power")).count().orderBy(F.desc("power")).collect():  # 64 rows at most
        if above + number > most:
            least = power + 1
            break
        above += number
    return pairs.where(magnitude >= least)


def align_tokenizers(documents: DataFrame, byte_level: str, piece_model: str, id_column: str = "doc_id", text_column: str = "text",
                     most_frequent: int = MOST_FREQUENT_PAIRS) -> DataFrame:
    """One row for each row of ``documents``: its id, the measures of ``align_texts``, ``n_best`` and ``count_sum``.

    ``count_sum`` adds up the counts of the text's links. ``n_best`` is the number of its links whose count is the
    highest that their token of b has with any token of a, ties included. Copies of a text, and rows that
    repeat, count each time.
    """
    spark = documents.sparkSession
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    folder = fresh_folder(spark, "alignment")
    texts = documents.where(F.length(text_column) > 0).groupBy(F.col(text_column).alias("text")).agg(F.count("*").alias("copies"))
    # The text bears the name of a column that replaces it, so that it need not come back from the Python workers.
    texts = texts.select(F.sha2("text", 256).alias("digest"), "copies", F.col("text").alias("links"))
    aligned = align_texts(texts, byte_level, piece_model, "links")
    aligned.write.parquet(f"{folder}/texts")
    aligned = spark.read.parquet(f"{folder}/texts")

    counted = aligned.select("links", "copies").mapInArrow(_totals, "pair long, links long")
    counted = counted.groupBy("pair").agg(F.sum("links").alias("links"))
    counted.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    best = pairs.groupBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).alias("b")).agg(F.max("links").alias("most"))
    highest = best.toPandas().sort_values("b")  # a row for each id of b
    b_ids, b_most = highest["b"].to_numpy(), highest["most"].to_numpy()
    frequent = _frequent(pairs, most_frequent).toPandas().sort_values("pair")
    known = spark.sparkContext.broadcast((frequent["pair"].to_numpy(), frequent["links"].to_numpy(), b_ids, b_most))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over each text's links with frequent pairs, and the pairs of its other links."""
        pair_of, count_of, ids, most = known.value
        for batch in _few_texts(batches):
            links = batch.column(1)
            pair, ends = links.flatten().to_numpy(), np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
            place = np.minimum(np.searchsorted(pair_of, pair), max(0, len(pair_of) - 1))
            found = pair_of[place] == pair if len(pair_of) else np.zeros(len(pair), bool)
            count = np.where(found, count_of[place], 0) if len(pair_of) else np.zeros(len(pair), np.int64)
            best = found & (count == most[np.searchsorted(ids, pair & 0xFFFFFFFF)])
            summed = lambda values: np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[ends])
            rare = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(~found)])[ends], pa.int32()), pa.array(pair[~found]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(summed(best)), pa.array(summed(count)), rare],
                                             names=["digest", "n_best", "count_sum", "rare"])

    scored = aligned.select("digest", "links").mapInArrow(look_up, "digest string, n_best long, count_sum long, rare array<long>")
    scored.write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    rare = scored.select("digest", F.explode("rare").alias("pair")).groupBy("digest", "pair").agg(F.count("*").alias("times"))
    rated = pairs.join(F.broadcast(best), F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)) == F.col("b")).select(
        "pair", "links", (F.col("links") == F.col("most")).alias("is_best"))
    others = rare.join(rated, "pair").groupBy("digest").agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("links")).alias("more_count"))
    measures = (aligned.drop("links", "copies").join(scored.drop("rare"), "digest").join(others, "digest", "left")
                .withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0)))
                .withColumn("count_sum", F.col("count_sum") + F.coalesce("more_count", F.lit(0))).drop("more_best", "more_count"))
    keyed = documents.select(F.col(id_column).alias("id"), F.sha2(text_column, 256).alias("digest"))
    numbers = [*MEASURES, "n_best", "count_sum"]
    return keyed.join(measures, "digest", "left").select(
        F.col("id").alias(id_column), *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers],
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
