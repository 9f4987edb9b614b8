"""Toxicity scores from compression distance to toxic and to ordinary text."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.llm.texts import add_columns, words_of

#: zstandard stores very short inputs as they are and starts no match in an input's last bytes. So a
#: window is compressed between a lead-in that both dictionaries end with and a tail of filler.
LEAD_IN, TAIL = b"\x01\x02before each window\x03\x04", b"\x05\x06\x07\x08\x0e\x0f\x10\x11"
ORDINARY_BYTES, TOXIC_BYTES = 110_000, 4_096
#: Bytes saved at which a window counts as evidence; one feature for each.
STEPS = (2, 3, 4, 5)
MOST_WINDOWS = 6
REMEMBERED_WINDOWS = 500_000


@dataclass(frozen=True)
class ToxicityModel:
    """The two dictionaries, and the calibration from evidence to a probability."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]
    bias: float


class Evidence:
    """Counts the windows of a text that the toxic dictionary compresses better, by bytes saved."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.ordinary, self.toxic = self._compressor(ordinary), self._compressor(toxic)
        self.unmatched = len(self.toxic(b"%b %b %b" % (LEAD_IN, b"\x12\x13\x14\x15", TAIL))) - 4
        self.saved: dict[bytes, int] = {}

    @staticmethod
    def _compressor(content: bytes):
        dictionary = zstandard.ZstdCompressionDict(content + LEAD_IN, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        settings = zstandard.ZstdCompressionParameters.from_level(
            12, source_size=64, dict_size=len(content), strategy=zstandard.STRATEGY_GREEDY, min_match=4,
            write_content_size=False, write_checksum=False, write_dict_id=False)
        dictionary.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress

    def _bytes_saved(self, window: bytes) -> int:
        framed = b"%b %b %b" % (LEAD_IN, window, TAIL)
        toxic = len(self.toxic(framed))
        if toxic >= self.unmatched + len(window):  # no match at all, so nothing can be saved
            return 0
        return min(max(len(self.ordinary(framed)) - toxic, 0), 255)

    def of(self, text: str | None) -> np.ndarray:
        """How many windows (words) save at least so many bytes, for each of STEPS: up to MOST_WINDOWS,
        then in percent of all words, up to 5."""
        words = words_of(text)
        for word in set(words).difference(self.saved):
            self.saved[word] = self._bytes_saved(word)
        saved = np.frombuffer(bytes(map(self.saved.__getitem__, words)), np.uint8)
        if len(self.saved) > REMEMBERED_WINDOWS:
            self.saved.clear()
        counts = [int((saved >= s).sum()) for s in STEPS]
        return np.array([min(n, MOST_WINDOWS) for n in counts] + [min(100 * n / max(len(words), 20), 5.0) for n in counts])


def _recurring(toxic: list[str], ordinary: list[str]) -> list[bytes]:
    """Words far likelier in toxic than in ordinary texts, each repeated by its weight.

    A word counts once for each distinct word before it, so that copies of a text count once.
    """
    def spread(texts):
        pairs = set()
        for text in texts:
            words = words_of(text)
            pairs.update(zip([b"", *words], words))
        return Counter(word for _, word in pairs)

    bad, good = spread(toxic), spread(ordinary)
    share = sum(bad.values()) / max(1, sum(bad.values()) + sum(good.values()))
    telling = []
    for word, n in sorted(bad.items()):
        others = good[word]
        rate = n / (n + others)
        if rate < min(1.0, 2 * share):
            continue
        gain = n * math.log(rate / share) + (others * math.log((1 - rate) / (1 - share)) if others else 0)
        if gain > 12 * min(1.0, len(toxic) / 200):  # a chance find among many thousand words stays below
            telling += [word] * min(n, 20)
    return telling


def _dictionary(size: int, words: list[bytes]) -> bytes:
    """A trained dictionary's content. zstandard refuses to train on little text, which then serves itself."""
    order = np.random.default_rng(7).permutation(len(words))
    samples = [b" ".join(words[i] for i in order[k:k + 10]) for k in range(0, len(words), 10)]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b" ".join([b"", *sorted(set(words)), b""])[-size:]


def fit(texts: list[str], toxic: list[bool]) -> ToxicityModel | None:
    """Train the dictionaries on two thirds of the labelled texts and calibrate on the rest.

    None if either class is missing: there is nothing to tell apart then.
    """
    order = np.random.default_rng(7).permutation(len(texts))
    part = lambda keep, label: [texts[i] for k, i in enumerate(order) if keep(k) and bool(toxic[i]) == label]
    bad, good = part(lambda k: k % 3, True), part(lambda k: k % 3, False)
    if not bad or not good:
        return None
    telling = _recurring(bad, good)
    known = set(telling)
    common = [w for t in good for w in words_of(t) if w not in known]
    common = [common[i] for i in np.random.default_rng(7).permutation(len(common))[:600_000]]
    ordinary, harmful = _dictionary(ORDINARY_BYTES, common), _dictionary(TOXIC_BYTES, telling)
    evidence = Evidence(ordinary, harmful)
    unseen = [(evidence.of(t), y) for y in (True, False) for t in (part(lambda k: k % 3 == 0, y) or part(lambda k: True, y))]
    x, y = np.array([e for e, _ in unseen]), np.array([float(label) for _, label in unseen])
    weights, bias = _calibrate(x, y)
    return ToxicityModel(ordinary, harmful, weights, bias)


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[tuple[float, ...], float]:
    """Logistic regression by Newton steps, with a light ridge so that separable classes converge."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag([0.05] * (x.shape[1] - 1) + [1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(w[:-1].tolist()), float(w[-1])


def labelled_sample(documents: DataFrame, labels: DataFrame, most_of_a_class: int = 3000,
                    id_column: str = "doc_id", text_column: str = "text", label: str = "toxic") -> tuple[list[str], list[bool]]:
    """About ``most_of_a_class`` labelled texts of each class, chosen by a hash of the id.

    Only the chosen ids, whose number is bounded, are sent to the tasks that read the texts.
    """
    known = labels.select(F.col(id_column), F.col(label).cast("int").alias("label")).where("label IN (0, 1)").dropDuplicates([id_column])
    sizes = dict(known.groupBy("label").count().collect())
    place = F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("label") == 1, most_of_a_class / max(sizes.get(1, 0), 1)).otherwise(most_of_a_class / max(sizes.get(0, 0), 1))
    chosen = known.where(place < share)
    rows = (documents.where(F.length(text_column) > 0).join(F.broadcast(chosen), id_column)
            .select(text_column, "label").collect())
    rows.sort(key=lambda r: (r[1], r[0]))
    return [r[0] for r in rows], [r[1] == 1 for r in rows]


def toxicity_scores(documents: DataFrame, model: ToxicityModel | None, text_column: str = "text") -> DataFrame:
    """``documents`` with ``toxicity``, the calibrated probability (0 to 1) that a text is toxic.

    Null and empty texts hold no evidence and get the lowest score; without a model every score is 0.
    Repeated rows stay apart and get equal scores.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value
        if model is None:
            return lambda texts: [[0.0] * len(texts)]
        evidence = _evidence_of(model)
        weights = np.array(model.weights)

        def work(texts):
            raw = np.array([evidence.of(t) for t in texts]).reshape(len(texts), -1) @ weights + model.bias
            return [1 / (1 + np.exp(-np.clip(raw, -30, 30)))]

        return work

    return add_columns(documents, text_column, T.StructType([T.StructField("toxicity", T.DoubleType())]), start)


_kept: dict[ToxicityModel, Evidence] = {}


def _evidence_of(model: ToxicityModel) -> Evidence:
    """A worker keeps the windows it has weighed from one task to the next."""
    if model not in _kept:
        _kept.clear()
        _kept[model] = Evidence(model.ordinary, model.toxic)
    return _kept[model]
