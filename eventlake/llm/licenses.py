"""License notices in texts: exact phrases, and short notices that may hold a few typing errors."""

from __future__ import annotations

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from eventlake.llm.texts import add_columns, words_of

#: Phrases that name a license by themselves, and the license's label.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)
#: Short notices, looked for with a bounded number of wrong, missing or added characters.
NOTICES = (
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit"),
    ("released under the mit license", "mit"),
    ("licensed under the apache license version 2", "apache-2"),
    ("licensed under cc by nc", "cc-by-nc"),
    ("creative commons attribution noncommercial", "cc-by-nc"),
    ("creative commons attribution sharealike", "cc-by-sa"),
    ("licensed under the gnu general public license", "gpl"),
    ("under the terms of the gnu general public license", "gpl"),
    ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
    ("subject to the terms of the mozilla public license", "mpl"),
    ("redistribution and use in source and binary forms", "bsd"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
)
#: One error is allowed for so many characters of a notice.
CHARACTERS_AN_ERROR = 12

SPAN = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()),
    T.StructField("errors", T.LongType()),
])
FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("phrases", T.ArrayType(T.StructType([
        T.StructField("label", T.StringType()), T.StructField("word", T.LongType())]))),
    T.StructField("notices", T.ArrayType(SPAN)),
])


class NoticeSearch:
    """Finds phrases exactly and notices with errors, in a text's normalised words.

    A notice that may hold k errors is cut into k + 1 pieces, of which one must stand unharmed. So
    one automaton over the pieces (and phrases) finds all places worth a closer look, and a regular
    expression with bounded errors verifies each.
    """

    def __init__(self, phrases=PHRASES, notices=NOTICES):
        seeds: dict[str, list] = {}
        for phrase, label in phrases:
            seeds.setdefault(f" {phrase} ", []).append((None, label, 0))
        self.notices = []
        for notice, label in notices:
            errors = len(notice) // CHARACTERS_AN_ERROR
            pattern = regex.compile(rf"(?b)(?<= )(?:{regex.escape(notice)}){{e<={errors}}}(?= )")
            self.notices.append((pattern, label, len(notice), errors))
            cuts = [len(notice) * i // (errors + 1) for i in range(errors + 2)]
            for a, b in zip(cuts, cuts[1:]):
                seeds.setdefault(notice[a:b], []).append((len(self.notices) - 1, label, a))
        self.automaton = ahocorasick.Automaton()
        for seed, uses in seeds.items():
            self.automaton.add_word(seed, (len(seed), uses))
        self.automaton.make_automaton()

    def of(self, text: str | None) -> tuple[int, list[dict], list[dict]]:
        """Word count, phrases with the place of their first word, and notices with their spans."""
        words = words_of(text)
        if not words:
            return 0, [], []
        joined = b" ".join([b"", *words, b""]).decode("latin-1")
        phrases, places = [], {}
        for end, (size, uses) in self.automaton.iter(joined):
            start = end - size + 1
            for notice, label, offset in uses:
                if notice is None:
                    phrases.append((label, start))
                else:
                    places.setdefault(notice, []).append(start - offset)
        found = set()
        for notice, starts in places.items():
            pattern, label, size, errors = self.notices[notice]
            over = -1
            for start in sorted(starts):
                if start < over:
                    continue
                near = pattern.search(joined, max(0, start - errors - 1), start + size + 2 * errors + 1)
                if near:
                    found.add((near.start(), near.end(), label, sum(near.fuzzy_counts)))
                    over = near.end()
        if not phrases and not found:
            return len(words), [], []
        spaces = np.flatnonzero(np.frombuffer(joined.encode("latin-1"), np.uint8) == 0x20)
        named = [{"label": label, "word": int(word)} for (label, _), word in
                 zip(phrases, np.searchsorted(spaces, [start for _, start in phrases]))]
        return len(words), named, _original_spans(text, spaces, sorted(found)) if found else []


def _original_spans(text: str, spaces: np.ndarray, found: list[tuple]) -> list[dict]:
    """Spans in the joined words, which have a space before each, as code points of the original text, end exclusive."""
    places = [m.span() for m in regex.finditer(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)]
    words = np.searchsorted(spaces, [span[:2] for span in found]) - 1
    return [{"label": label, "start": places[first][0], "end": places[last][1], "errors": errors}
            for (_, _, label, errors), (first, last) in zip(found, words.tolist())]


def license_notices(documents: DataFrame, text_column: str = "text", phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """``documents`` with ``n_words``, exact ``phrases`` and ``notices`` that may hold a few errors.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case; what stands
    between them does not matter. Null and empty texts have no words and no notices. Repeated rows stay apart.
    """
    def start():
        search = NoticeSearch(phrases, notices)

        def work(texts):
            found = [search.of(t) for t in texts]
            return [list(column) for column in zip(*found)] if found else [[], [], []]

        return work

    return add_columns(documents, text_column, FOUND, start)
