"""Cleans and tokenizes a document corpus in stages, each written as Parquet before the next reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import bpe, decontamination, queries, secrets, simhash, toxicity
from eventlake.session import fresh_folder
from eventlake.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that score 0.7 or more for toxicity."""
    scored = toxicity.toxicity_scores(docs, queries.toxicity_model(spark, docs, sf_dir))
    return scored.where("toxicity < 0.7").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest id, if any has one.

    Rows are told apart by a number of their own, stored first so that it stays the same, because
    ids may be missing or repeated.
    """
    folder = fresh_folder(spark, "numbered")
    docs.withColumn("row number", F.monotonically_increasing_id()).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    groups = simhash.near_duplicate_groups(numbered, "row number").join(numbered.select("row number", "doc_id"), "row number")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row number"))["row number"]
    kept = groups.groupBy("component_id").agg(first.alias("row number"))
    return numbered.join(kept, "row number", "left_semi").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those of which a twentieth or more stands in benchmark items."""
    found = decontamination.benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(~decontamination.is_contaminated()).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with live-looking secrets masked; examples that many sources share stay readable.

    Secrets go back to their texts by the text's digest, as ids may be missing or repeated; equal
    texts hold equal secrets.
    """
    keyed = docs.withColumn("text digest", F.sha2("text", 256))
    found = secrets.find_secrets(keyed, "source", "source", "text digest")
    live = found.select("text digest", F.filter("secrets", lambda s: s["live"]).alias("live")).where("size(live) > 0")
    masked = keyed.join(live.dropDuplicates(["text digest"]), "text digest", "left")
    text = F.when(F.col("live").isNull(), F.col("text")).otherwise(secrets.mask(F.col("text"), F.col("live")))
    return masked.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each kept document's token ids (little-endian unsigned 32-bit numbers) and their number."""
    encoded = bpe.encode_texts(docs.select("doc_id", "text"), queries.tokenizer_file())
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each read back from the shared storage folder."""
    folder = fresh_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
