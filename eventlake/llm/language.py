"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.llm.texts import add_columns

#: n-grams of one to three characters are counted in so many hashed places.
LONGEST, PLACES = 3, 1 << 15
NO_LANGUAGE = "und"
LETTER = regex.compile(r"\p{L}")


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed character n-gram occurs in the lower-case text."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    mixed = np.zeros(len(chars), np.uint32)
    counts = np.zeros(PLACES, np.int64)
    for n in range(LONGEST):
        mixed = (mixed[:len(chars) - n] * np.uint32(0x01000193)) ^ chars[n:]
        places = (mixed * np.uint32(0x9E3779B1)) >> np.uint32(17)
        counts += np.bincount(places.astype(np.int64), minlength=PLACES)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # a row for each n-gram place (the last for the bias), a column for each language
    temperature: float

    def probabilities(self, counts: list[np.ndarray]) -> np.ndarray:
        logits = np.array([_logits(self.weights, *_features(c, self.idf)) for c in counts]) / self.temperature
        return _softmax(logits.reshape(len(counts), -1))


def _features(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a text's unit-length TF-IDF vector, with a constant 1 for the bias."""
    at = np.flatnonzero(counts)
    values = (1 + np.log(counts[at])) * idf[at]
    norm = np.sqrt((values * values).sum()) or 1.0
    return np.append(at, PLACES), np.append(values / norm, 1.0)


def _logits(weights: np.ndarray, at: np.ndarray, values: np.ndarray) -> np.ndarray:
    return values @ weights[at]


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def inverse_document_frequency(documents: DataFrame, text_column: str = "text") -> np.ndarray:
    """Smoothed IDF of every n-gram place over all documents with text.

    Each task adds its documents up into one vector, so only one row a task is shuffled, in slices.
    """
    def count(batches):
        total, texts = np.zeros(PLACES, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                total += ngram_counts(text.as_py()) > 0
                texts += 1
        parts = np.append(total, texts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(PLACES + 1)), pa.array(parts)], names=["place", "texts"])

    partial = documents.where(F.length(text_column) > 0).select(text_column).mapInArrow(count, "place long, texts long")
    rows = partial.groupBy("place").agg(F.sum("texts").alias("texts")).toPandas()  # PLACES + 1 rows at most
    seen = np.zeros(PLACES + 1)
    seen[rows["place"]] = rows["texts"]
    return np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1


def labelled_sample(documents: DataFrame, most_of_a_language: int = 1000, id_column: str = "doc_id",
                    text_column: str = "text", language_column: str = "lang") -> list[tuple[str, str]]:
    """About ``most_of_a_language`` texts of each language, chosen by a hash of the id: (text, language)."""
    known = documents.where(F.col(language_column).isNotNull() & (F.length(text_column) > 0))
    sizes = {r[0]: r[1] for r in known.groupBy(language_column).count().collect()}
    if not sizes:
        return []
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, most_of_a_language / n)])[F.col(language_column)]
    chosen = known.where(F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) / 1_000_000 < share)
    return sorted((r[0], r[1]) for r in chosen.select(text_column, language_column).collect())


def _pieces(text: str, rng: np.random.Generator) -> list[str]:
    """The text and short pieces of it, so that the model also learns what little text can tell."""
    at = [int(rng.integers(0, max(1, len(text) - size))) for size in (20, 60, 200)]
    return [text, *(text[a:a + size] for a, size in zip(at, (20, 60, 200)))]


def fit(sample: list[tuple[str, str]], idf: np.ndarray, passes: int = 2, alpha: float = 1.0, beta: float = 1.0,
        l1: float = 0.05, l2: float = 0.05) -> LanguageModel | None:
    """Train with follow-the-regularised-leader (per-coordinate rates, elastic-net penalty).

    Every tenth text is left out to calibrate the temperature. None if the sample is empty.
    """
    if not sample:
        return None
    rng = np.random.default_rng(7)
    languages = sorted({lang for _, lang in sample})
    texts = [(_features(ngram_counts(piece), idf), languages.index(lang), i % 10 == 0)
             for i, (text, lang) in enumerate(sample[k] for k in rng.permutation(len(sample))) for piece in _pieces(text, rng)]
    learn = [t[:2] for t in texts if not t[2]] or [t[:2] for t in texts]
    shape = (PLACES + 1, len(languages))
    z, n, weights = np.zeros(shape), np.zeros(shape), np.zeros(shape)
    for _ in range(passes):
        for k in rng.permutation(len(learn)):
            (at, values), label = learn[k]
            zs, ns = z[at], n[at]
            w = np.where(np.abs(zs) <= l1, 0.0, (np.sign(zs) * l1 - zs) / ((beta + np.sqrt(ns)) / alpha + l2))
            error = _softmax((values @ w)[None])[0]
            error[label] -= 1
            gradient = values[:, None] * error
            more = ns + gradient ** 2
            z[at] = zs + gradient - (np.sqrt(more) - np.sqrt(ns)) / alpha * w
            n[at] = more
    weights = np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))
    apart = [t[:2] for t in texts if t[2]] or learn
    logits, labels = np.array([_logits(weights, *f) for f, _ in apart]), np.array([y for _, y in apart])
    loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    return LanguageModel(languages, idf, weights, float(min(np.geomspace(0.05, 20, 60), key=loss)))


def identify_languages(documents: DataFrame, model: LanguageModel | None, text_column: str = "text") -> DataFrame:
    """``documents`` with ``language`` and ``confidence`` (its calibrated probability).

    Texts that are null or hold no letter are ``und`` with confidence 0, as are all without a model.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    added = T.StructType([T.StructField("language", T.StringType()), T.StructField("confidence", T.DoubleType())])

    def start():
        model = shared.value

        def work(texts):
            names, scores = [NO_LANGUAGE] * len(texts), [0.0] * len(texts)
            for i, text in enumerate(texts):
                if model is not None and text and LETTER.search(text):
                    p = model.probabilities([ngram_counts(text)])[0]
                    names[i], scores[i] = model.languages[int(p.argmax())], float(p.max())
            return [names, scores]

        return work

    return add_columns(documents, text_column, added, start)
