"""Passages of benchmark items inside documents, found by one Aho-Corasick automaton."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.llm.texts import add_columns, words_of

PASSAGE = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("first_word", T.LongType()),
    T.StructField("last_word", T.LongType()),
    T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()),
])
FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("passages", T.ArrayType(PASSAGE)),
])


def windows(text: str | None, size: int) -> Iterator[str]:
    """Every run of ``size`` words; a shorter text that has words is one run."""
    words = [w.decode("latin-1") for w in words_of(text)]
    for i in range(max(1, len(words) - size + 1) if words else 0):
        yield f" {' '.join(words[i:i + size])} "


def automaton_of(items: list[tuple[str, str | None]], size: int) -> ahocorasick.Automaton:
    """The automaton over the windows of all (id, text) items; each window knows its items."""
    owners = defaultdict(set)
    for item_id, text in items:
        for window in windows(text, size):
            owners[window].add(item_id)
    automaton = ahocorasick.Automaton()
    for window, ids in owners.items():
        automaton.add_word(window, (len(window), tuple(sorted(ids))))
    automaton.make_automaton()
    return automaton


def passages(text: str | None, automaton: ahocorasick.Automaton) -> tuple[int, int, list[tuple]]:
    """Word count, words inside any window, and the runs of words that each item covers.

    The text is scanned once, in its normalised form. Offsets are mapped back to code points of the
    original text, end exclusive.
    """
    words = words_of(text)
    if not words or not len(automaton):
        return len(words), 0, []
    scanned = b" ".join([b"", *words, b""])
    matches = list(automaton.iter(scanned.decode("latin-1")))
    if not matches:
        return len(words), 0, []
    spaces = np.flatnonzero(np.frombuffer(scanned, np.uint8) == 0x20)
    hit = np.zeros(len(words), bool)
    runs: dict[str, list[list[int]]] = defaultdict(list)
    for end, (length, ids) in matches:
        first, after = np.searchsorted(spaces, (end - length + 1, end)).tolist()
        hit[first:after] = True
        for item_id in ids:
            own = runs[item_id]
            if own and first <= own[-1][1]:
                own[-1][1] = max(own[-1][1], after)
                own[-1][0] = min(own[-1][0], first)
            else:
                own.append([first, after])
    raw = np.frombuffer(text.encode("utf-8"), np.uint8)
    inside = np.frombuffer(raw.tobytes().translate(_WORD_MARKS), np.bool_)
    edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
    point = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    found = [(item_id, first, after - 1, int(point[edges[first, 0]]), int(point[edges[after - 1, 1]]))
             for item_id in sorted(runs) for first, after in runs[item_id]]
    return len(words), int(hit.sum()), found


#: Byte table: 1 where a byte belongs to a word, else 0.
_WORD_MARKS = bytes(b >= 0x80 or chr(b).isalnum() for b in range(0x100))


def benchmark_passages(documents: DataFrame, items: DataFrame, text_column: str = "text",
                       item_id: str = "item_id", item_text: str = "text", window: int = 13) -> DataFrame:
    """``documents`` with ``n_words``, ``n_hit`` and ``passages`` of benchmark items.

    A document word is hit if it lies inside an occurrence of ``window`` consecutive words of an
    item (of all words, for a shorter item). ``items`` is the test set, which does not grow with the
    corpus: its texts are read by the driver and the automaton is broadcast to the tasks. Null and
    empty texts have no words and no passages. Items without an id share the empty id.
    Repeated documents stay apart; repeated items count once.
    """
    spark = documents.sparkSession
    rows = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.col(item_text)).distinct()
    shared = spark.sparkContext.broadcast([tuple(r) for r in rows.toLocalIterator()])

    def start():
        automaton = automaton_of(shared.value, window)

        def work(texts):
            found = [passages(t, automaton) for t in texts]
            names = PASSAGE.names
            return [[f[0] for f in found], [f[1] for f in found],
                    [[dict(zip(names, p)) for p in f[2]] for f in found]]

        return work

    return add_columns(documents, text_column, FOUND, start)


def is_contaminated(least_share: int = 20) -> F.Column:
    """Whether at least one word in ``least_share`` lies in a benchmark passage."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * least_share >= F.col("n_words"))
