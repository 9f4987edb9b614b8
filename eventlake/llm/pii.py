"""Personal data in texts: plain patterns, and a semi-Markov CRF for what the patterns run together.

Numbers that stand side by side make one long pattern match that fails its check, and both are lost.
The CRF scores whole candidate spans and chooses the boundaries and kinds of a stretch jointly.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.llm.texts import add_columns

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(?:\.[0-9]+){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

# The same matches as above, but numbers and names are tried at their first character only.
_SEARCH = {
    "email": regex.compile(rf"(?:\G|(?<![A-Za-z0-9._%+-])){EMAIL}"),
    "ip": re.compile(rf"(?<![0-9]){IP}"),
    "card": re.compile(CARD),
    "phone": re.compile(PHONE),
}
_WHOLE = {"email": re.compile(EMAIL), "ip": re.compile(IP), "card": re.compile(CARD), "phone": re.compile(rf"(?:{PHONE}|\([0-9]+\)[\x20.0-9-]+[0-9])")}
#: A stretch of space-separated pieces that each hold a digit or an at sign.
_STRETCH = re.compile(r"(?<!\S)[^\s0-9@]*[0-9@]\S*(?:\x20[^\s0-9@]*[0-9@]\S*)*")
_TOKEN = re.compile(r"[0-9]+|[A-Za-z]+|[\s\S]")
#: The longest candidate span, in tokens, and the longest text a candidate may have.
MOST_TOKENS, MOST_CHARACTERS = 24, 120


def luhn(digits: str) -> bool:
    """Whether the digits pass the check that payment card numbers are made to pass."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def is_valid(kind: str, span: str) -> bool:
    """Whether a span that looks like ``kind`` also passes the kind's own check."""
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in span.split("."))
    digits = re.sub(r"[^0-9]", "", span)
    return 8 <= len(digits) <= 15 if kind == "phone" else 16 <= len(digits) <= 19 and luhn(digits)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the plain patterns, by kind and start; failing matches are dropped."""
    kinds = [k for k in KINDS if {"email": "@", "phone": "+"}.get(k, "") in text]
    return [(k, m.start(), m.end()) for k in kinds for m in _SEARCH[k].finditer(text) if is_valid(k, m[0])]


@dataclass(frozen=True)
class Candidate:
    """A span of tokens [first, after) that may be of a kind, and its whole-span features."""

    first: int
    after: int
    kind: str
    features: tuple[str, ...]


def candidates(text: str, tokens: list[tuple[int, int]]) -> list[Candidate]:
    found = []
    side = lambda c: "edge" if not c or c.isspace() else "digit" if c.isdigit() else "letter" if c.isalpha() else "mark"
    for i, (start, _) in enumerate(tokens):
        if not (text[start].isalnum() or text[start] in "+(._%-"):
            continue
        for j in range(i, min(len(tokens), i + MOST_TOKENS)):
            end = tokens[j][1]
            if end - start > MOST_CHARACTERS:
                break
            if end - start < 6 or not text[end - 1].isalnum():
                continue
            span = text[start:end]
            for kind in KINDS:
                if _WHOLE[kind].fullmatch(span) and is_valid(kind, span):
                    groups = re.findall(r"[0-9]+", span)
                    features = (f"{kind}", f"{kind} before={side(text[start - 1:start])}", f"{kind} after={side(text[end:end + 1])}",
                                f"{kind} groups={min(len(groups), 6)}", f"{kind} longest={min(max(map(len, groups), default=0), 12)}",
                                f"{kind} first={'+('.find(span[0])}", f"{kind} digits={sum(map(len, groups)) if kind != 'email' else 0}")
                    found.append(Candidate(i, j + 1, kind, features))
    return found


def best_segmentation(size: int, spans: list[Candidate], weights: dict[str, float]) -> list[Candidate]:
    """The highest-scoring set of spans without overlap among ``size`` tokens, found left to right.

    A token outside all spans scores 0, so a span is chosen only if its score is above that.
    """
    ending: dict[int, list] = {}
    for span in spans:
        ending.setdefault(span.after, []).append((sum(weights.get(f, 0.0) for f in span.features), span))
    best, choice = [0.0] * (size + 1), [None] * (size + 1)
    for at in range(1, size + 1):
        best[at] = best[at - 1]
        for score, span in ending.get(at, ()):
            if best[span.first] + score > best[at]:
                best[at], choice[at] = best[span.first] + score, span
    chosen, at = [], size
    while at:
        chosen += [choice[at]] if choice[at] else []
        at = choice[at].first if choice[at] else at - 1
    return chosen[::-1]


def fit(stretches: list[tuple[str, set[tuple[str, int, int]]]], passes: int = 8, rate: float = 0.5, ridge: float = 1e-3) -> dict[str, float]:
    """Feature weights that make the given spans of each stretch likely (conditional likelihood).

    The gradient is observed less expected feature counts; forward and backward sums over all
    segmentations give the expectation.
    """
    weights: dict[str, float] = {}
    squares: dict[str, float] = {}
    prepared = []
    for text, truth in stretches:
        tokens = [m.span() for m in _TOKEN.finditer(text)]
        spans = candidates(text, tokens)
        right = [(c.kind, tokens[c.first][0], tokens[c.after - 1][1]) in truth for c in spans]
        prepared.append((len(tokens), spans, right))
    rng = np.random.default_rng(7)
    for _ in range(passes):
        for k in rng.permutation(len(prepared)):
            size, spans, right = prepared[k]
            scores = [sum(weights.get(f, 0.0) for f in c.features) for c in spans]
            before, behind = _sums(size, spans, scores)
            for span, score, is_right in zip(spans, scores, right):
                gap = is_right - math.exp(before[span.first] + score + behind[span.after] - before[size])
                for f in span.features:
                    gradient = gap - ridge * weights.get(f, 0.0)
                    squares[f] = squares.get(f, 1e-2) + gradient * gradient
                    weights[f] = weights.get(f, 0.0) + rate * gradient / math.sqrt(squares[f])
    return weights


def _sums(size: int, spans: list[Candidate], scores: list[float]) -> tuple[list[float], list[float]]:
    """Log sums over all segmentations of the tokens before, and from, each place on."""
    ending, starting = {}, {}
    for span, score in zip(spans, scores):
        ending.setdefault(span.after, []).append((span.first, score))
        starting.setdefault(span.first, []).append((span.after, score))
    before, behind = [0.0] * (size + 1), [0.0] * (size + 1)
    for at in range(1, size + 1):
        before[at] = float(np.logaddexp.reduce([before[at - 1], *(before[i] + s for i, s in ending.get(at, ()))]))
    for at in range(size - 1, -1, -1):
        behind[at] = float(np.logaddexp.reduce([behind[at + 1], *(behind[j] + s for j, s in starting.get(at, ()))]))
    return before, behind


def training_stretches(texts: list[str]) -> list[tuple[str, set[tuple[str, int, int]]]]:
    """Stretches whose spans the plain patterns find for certain, alone and run together in pairs."""
    single = []
    for text in texts:
        spans = sorted(pattern_spans(text), key=lambda s: s[1])
        starts = [a for _, a, _ in spans]
        for m in _STRETCH.finditer(text):
            near = spans[bisect_left(starts, m.start()):bisect_left(starts, m.end())]
            inside = {(k, a - m.start(), b - m.start()) for k, a, b in near if b <= m.end()}
            if len(m[0]) <= 4 * MOST_CHARACTERS and (inside or len(single) % 2):
                single.append((m[0], inside))
    pairs = []
    whole = [(text[a:b], k) for text, spans in single for k, a, b in sorted(spans) if len(spans) == 1]
    for (left, a), (right, b) in zip(whole, whole[7:] + whole[:7]):
        pairs.append((f"{left} {right}", {(a, 0, len(left)), (b, len(left) + 1, len(left) + 1 + len(right))}))
    return single + pairs


def mixed_sample(stretches: list, most: int) -> list:
    """At most ``most`` of the stretches, drawn evenly (and repeatably) so that single ones and pairs keep their shares."""
    drawn = np.random.default_rng(7).permutation(len(stretches))[:most]
    return [stretches[i] for i in sorted(drawn)]


def train(documents: DataFrame, most_texts: int = 3000, text_column: str = "text", id_column: str = "doc_id") -> dict[str, float]:
    """Weights learned from about ``most_texts`` texts that hold digits or at signs, chosen by a hash."""
    useful = documents.where(F.col(text_column).rlike(r"[0-9]{3}|@"))
    share = most_texts / max(useful.count(), 1)
    chosen = useful.where(F.pmod(F.xxhash64(id_column, F.lit(1)), F.lit(1_000_000)) / 1_000_000 < share)
    texts = sorted(r[0] for r in chosen.select(text_column).collect())
    return fit(mixed_sample(training_stretches(texts), 2 * most_texts))


def all_spans(text: str, weights: dict[str, float]) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Pattern spans, and the spans that the CRF adds where no pattern span stands."""
    base = pattern_spans(text)
    pieces, at = [], 0
    for a, b in sorted((a, b) for _, a, b in base):  # what a pattern has found is no longer open
        if b > at:
            pieces += [text[at:a], "\n" * (b - max(a, at))]
            at = b
    still_open = "".join([*pieces, text[at:]])
    added = []
    for m in _STRETCH.finditer(text):
        rest = still_open[m.start():m.end()]
        if sum(map(rest.count, "0123456789")) < 4 and "@" not in rest:
            continue
        tokens = [t.span() for t in _TOKEN.finditer(rest)]
        for span in best_segmentation(len(tokens), candidates(rest, tokens), weights):
            added.append((span.kind, m.start() + tokens[span.first][0], m.start() + tokens[span.after - 1][1]))
    return base, added


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def personal_data(documents: DataFrame, weights: dict[str, float], text_column: str = "text") -> DataFrame:
    """``documents`` with ``pattern_spans`` and ``added_spans``: kind, start and end (code points, exclusive).

    The first are those of the plain patterns, ordered by kind and start; the second are what the CRF
    finds beside them. Null and empty texts have neither. Repeated rows stay apart.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def start():
        as_rows = lambda spans: [{"kind": k, "start": a, "end": b} for k, a, b in spans]

        def work(texts):
            found = [all_spans(t or "", shared.value) for t in texts]
            return [[as_rows(f[0]) for f in found], [as_rows(f[1]) for f in found]]

        return work

    return add_columns(documents, text_column, T.StructType([T.StructField("pattern_spans", SPANS), T.StructField("added_spans", SPANS)]), start)
