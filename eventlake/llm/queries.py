"""The operators applied to the ``documents`` table of a table folder, with production parameters.

Texts, spans and fingerprints are summarised as counts and digests, so that results stay small.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import (
    alignment,
    bpe,
    decontamination,
    language,
    licenses,
    line_dedup,
    order_minhash,
    packing,
    pii,
    secrets,
    simhash,
    toxicity,
)
from eventlake.tables import read_table


def held_out(id_column: str = "doc_id") -> Column:
    """A third of all documents, kept from every model: those whose id's CRC-32 leaves 1 modulo 3."""
    return F.crc32(F.col(id_column).cast("string")) % 3 == 1


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def documents_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def toxicity_model(spark: SparkSession, documents: DataFrame, tables_dir: str) -> toxicity.ToxicityModel | None:
    """The model fitted on labelled documents that are not held out."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    return toxicity.fit(*toxicity.labelled_sample(documents, labels))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score, and whether it is toxic (a score of 0.7 or more)."""
    documents = documents_of(spark, tables_dir)
    scored = toxicity.toxicity_scores(documents, toxicity_model(spark, documents, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def document_benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in passages of benchmark items, and of which items."""
    found = decontamination.benchmark_passages(documents_of(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.col("passages.item_id")))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        decontamination.is_contaminated().alias("contaminated"))


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's token count and the digests of its ids and of the text they decode to."""
    return bpe.round_trip_digests(documents_of(spark, tables_dir), tokenizer_file()).drop("text")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id in its group of near-duplicates."""
    grouped = simhash.near_duplicate_groups(documents_of(spark, tables_dir))
    return grouped.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's secrets by kind, and how many of them look live: few sources hold them.

    A document's source stands for both the repository and its owner.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    found = secrets.find_secrets(documents, "source", "source")
    count = lambda test: F.size(F.filter("secrets", test)).cast("long")
    of_kind = lambda kind: count(lambda s: s["kind"] == kind)
    kinds = [k[0] for k in secrets.KINDS]
    base = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    return found.select("doc_id", *[of_kind(k).alias(f"n_{k}") for k in kinds],
                        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"),
                        count(lambda s: s["live"]).alias("n_live"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's personal data by kind, and the spans found by patterns and by the trained model."""
    documents = documents_of(spark, tables_dir)
    found = pii.personal_data(documents, pii.train(documents))
    count = lambda kind: F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long")
    rank = F.array(*map(F.lit, pii.KINDS))
    ordered = F.array_sort(F.transform(F.concat("pattern_spans", "added_spans"), lambda s: F.struct(
        F.array_position(rank, s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in pii.KINDS],
                        F.sha2(span_list(F.col("pattern_spans")), 256).alias("base_sha256"), span_list(ordered).alias("spans"),
                        F.size("added_spans").cast("long").alias("n_added"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' tokens in rows of 2,048, for training without padding inside."""
    return packing.pack_texts(documents_of(spark, tables_dir), tokenizer_file())


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's Order MinHash, and how near it stays to the text once the last half is exchanged.

    The exchanged half comes from the start of the next document by descending id, so the likeness
    to the edited text shows what an edit costs, and the likeness to the next document what chance gives.
    """
    named = order_minhash.with_order_minhash(
        documents_of(spark, tables_dir).withColumn("text", F.coalesce("text", F.lit(""))), "text", "fingerprint")
    pairs = order_minhash.with_next(named, "doc_id", ["text", "fingerprint"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.length("text") - half), F.substr("next_text", F.lit(1), half))
    pairs = pairs.select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint")
    return order_minhash.with_order_minhash(pairs, "edited", "edited_fingerprint").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        order_minhash.as_text(F.col("fingerprint")).alias("fingerprint"),
        order_minhash.as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        order_minhash.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        order_minhash.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language as predicted from its text alone."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    known = documents.where(~held_out() & F.col("lang").isNotNull())
    model = language.fit(language.labelled_sample(known), language.inverse_document_frequency(known))
    found = language.identify_languages(documents.drop("lang"), model)
    return found.select("doc_id", held_out().alias("held_out"), F.col("language").alias("lang_pred"), F.col("confidence").alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's license phrases and notices; the score is 1 for a phrase, less for a notice with errors."""
    found = licenses.license_notices(documents_of(spark, tables_dir))
    labels = lambda column: F.array_join(F.array_sort(F.array_distinct(column)), ",")
    words = F.col("phrases.word")
    sure = F.transform("notices", lambda s: F.lit(1.0) - s["errors"] * licenses.CHARACTERS_AN_ERROR / (2 * (s["end"] - s["start"])))
    best = F.when(F.size("phrases") > 0, 1.0).otherwise(F.greatest(F.coalesce(F.array_max(sure), F.lit(0.0)), F.lit(0.0)))
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
                        labels(F.col("phrases.label")).alias("base_labels"),
                        labels(F.concat("phrases.label", "notices.label")).alias("labels"), best.alias("score"))


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses because later documents repeat them, and the digest of what stays."""
    kept = line_dedup.drop_common_lines(documents_of(spark, tables_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document's tokens align between a byte-level BPE and a sentencepiece tokenizer."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.align_tokenizers(documents_of(spark, tables_dir), tokenizer_file(), os.path.join(folder, "piece_bpe_32k.model"))
