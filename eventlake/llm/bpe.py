"""Byte-level BPE encoding and decoding in batched numpy merge rounds."""

from __future__ import annotations

import hashlib
import json
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from eventlake.llm.texts import add_columns

#: Words whose ids a worker remembers; beyond it, it forgets them all and starts anew.
REMEMBERED_WORDS = 400_000
#: Characters split into words at a time.
SPLIT_AT_A_TIME = 1 << 20
NEVER = np.iinfo(np.int32).max
SPACE, LETTER, NUMBER, OTHER = range(4)


@cache
def character_classes() -> np.ndarray:
    """Each code point's class: white space, letter, number or other."""
    every = "".join(map(chr, range(0x110000)))
    classes = np.full(len(every), OTHER, np.uint8)
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, every):
            classes[run.start():run.end()] = kind
    return classes


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def split_words(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """All texts' words in order, as UTF-8, and the number of words before each text (and after the last).

    A word is a run of letters, of numbers or of other characters, with one plain space before it if
    there is one; English contractions after an apostrophe stand alone; white space before a word's
    own space is one word, and so is all white space at a text's end.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    joined = "".join(texts)
    if not joined:
        return pa.array([], pa.binary()), np.zeros(len(texts) + 1, np.int64)
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = character_classes()[chars]
    ends = np.cumsum(lengths)
    fresh = np.zeros(len(chars) + 1, bool)  # where a text starts; the end counts as one
    fresh[0] = True
    fresh[ends] = True
    starts = fresh.copy()
    starts[1:-1] |= kinds[1:] != kinds[:-1]
    spaces = kinds == SPACE
    last = np.flatnonzero(spaces[:-1] & ~spaces[1:] & ~fresh[1:-1])  # white space right before a word
    starts[last] = True
    starts[last[chars[last] == 0x20] + 1] = False
    quotes = np.flatnonzero((chars == 0x27) & starts[:-1])
    for q in quotes[quotes + 1 < len(chars)].tolist():
        if fresh[q + 1] or kinds[q + 1] != LETTER:
            continue
        after = joined[q + 1:q + 3]
        size = 1 if after[0] in "stmd" else 2 if after in ("re", "ve", "ll") and not fresh[q + 2] else 0
        if size:
            starts[q + 1] = False
            starts[q + 1 + size] = True
    cuts = np.flatnonzero(starts)
    content, at = joined.encode("utf-8"), cuts
    if len(content) > len(chars):  # some characters take more than one byte
        widths = 1 + (chars >= 0x80).astype(np.int64) + (chars >= 0x800) + (chars >= 0x10000)
        at = np.concatenate([[0], np.cumsum(widths)])[cuts]
    kind, at = (pa.binary(), at.astype(np.int32)) if len(content) < 1 << 31 else (pa.large_binary(), at.astype(np.int64))
    words = pa.Array.from_buffers(kind, len(cuts) - 1, [None, pa.py_buffer(at), pa.py_buffer(content)])
    return words, np.searchsorted(cuts, np.concatenate([[0], ends]))


class BytePairCodec:
    """Encodes and decodes as the byte-level BPE model in a tokenizer's JSON file does.

    Added tokens (such as an end-of-text mark) found in a text become their own ids. Ids are held as
    little-endian unsigned 32-bit numbers.
    """

    def __init__(self, model: str):
        described = json.loads(model)
        vocabulary = described["model"]["vocab"]
        characters = byte_characters()
        byte_of = {c: b for b, c in enumerate(characters)}
        self.first_ids = np.array([vocabulary[c] for c in characters], np.int32)
        self.size = max(vocabulary.values()) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in described["model"]["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int32)
        self.pieces = {i: bytes(byte_of[c] for c in piece) for piece, i in vocabulary.items()}
        self.added = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.pieces |= {i: content.encode("utf-8") for content, i in self.added.items()}
        self.marks = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))) if self.added else None
        self.known: dict[bytes, bytes] = {}

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of symbols, by binary search over the sorted pair keys."""
        wanted = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NEVER)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each (non-empty) word in UTF-8. All words are merged together, one rank each a round."""
        lengths = np.array([len(w) for w in words])
        symbols = self.first_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        ranks = np.full(len(symbols), NEVER, np.int32)  # of the pair that starts at each symbol
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        ranks[inner] = self._ranks_of(symbols[inner], symbols[inner + 1])
        done = []
        while len(symbols):
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            sizes = np.diff(first, append=len(symbols))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), sizes)
            over = lowest == NEVER
            if over.any():
                done.append((owner[over], symbols[over]))
                symbols, owner, ranks, lowest = symbols[~over], owner[~over], ranks[~over], lowest[~over]
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == lowest)
            if (touching := np.diff(at) == 1).any():  # of overlapping equal pairs, every other one merges
                run = np.concatenate([[0], np.flatnonzero(~touching) + 1])
                place = np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))
                at = at[place % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            at = np.cumsum(kept)[at] - 1
            symbols, owner, ranks = symbols[kept], owner[kept], ranks[kept]
            beside = np.zeros(len(symbols), bool)  # the merged symbols and those before them
            beside[at] = beside[at - 1] = True
            changed = np.flatnonzero(beside)
            ranks[changed] = NEVER
            changed = changed[changed + 1 < len(symbols)]
            changed = changed[owner[changed] == owner[changed + 1]]
            ranks[changed] = self._ranks_of(symbols[changed], symbols[changed + 1])
        owners = np.concatenate([o for o, _ in done])
        order = np.argsort(owners, kind="stable")
        ids = np.concatenate([s for _, s in done])[order].astype("<u4").tobytes()
        ends = (np.cumsum(np.bincount(owners, minlength=len(words))) * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        words, before = split_words(texts)
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        distinct = words.dictionary_encode()  # so each word is looked up once, however often it occurs
        different, which = distinct.dictionary.to_numpy(zero_copy_only=False).tolist(), distinct.indices.to_numpy()
        found = list(map(self.known.get, different))
        if missing := [k for k, ids in enumerate(found) if ids is None]:
            new = [different[k] for k in missing]
            for k, word, ids in zip(missing, new, self.merge(new)):
                found[k] = self.known[word] = ids
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        first = np.cumsum(sizes) - sizes
        ends = np.concatenate([[0], np.cumsum(sizes[which])])  # tokens before each word, and all
        at = np.repeat(first[which] - ends[:-1], sizes[which]) + np.arange(ends[-1])
        ids, cuts = np.frombuffer(b"".join(found), "<u4")[at].tobytes(), (4 * ends[before]).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        pieces, marks = [], []  # texts are cut at added tokens; marks: what follows each piece
        for text in texts:
            at = 0
            for mark in self.marks.finditer(text) if self.marks else ():
                pieces.append(text[at:mark.start()])
                marks.append(self.added[mark[0]])
                at = mark.end()
            pieces.append(text[at:])
            marks.append(None)
        encoded, block, size = [], [], 0
        for piece in pieces:
            block.append(piece)
            size += len(piece)
            if size >= SPLIT_AT_A_TIME:
                encoded += self._encode_plain(block)
                block, size = [], 0
        encoded += self._encode_plain(block)
        out, parts = [], []
        for ids, mark in zip(encoded, marks):
            parts.append(ids)
            if mark is None:
                out.append(b"".join(parts))
                parts = []
            else:
                parts.append(mark.to_bytes(4, "little"))
        return out

    def decode(self, ids: bytes) -> str:
        """The text of the ids; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def read_model(spark, path: str) -> str:
    """A tokenizer file's JSON, read by the driver from a local path or any store Spark reads."""
    if "://" not in path:
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]


def _with_codec(documents: DataFrame, tokenizer: str, text_column: str, added: T.StructType, values) -> DataFrame:
    """``values`` turns (codec, texts) into one list for each added column."""
    model = documents.sparkSession.sparkContext.broadcast(read_model(documents.sparkSession, tokenizer))

    def start():
        codec = _codec_of(model)
        return lambda texts: values(codec, [t or "" for t in texts])

    return add_columns(documents, text_column, added, start)


_codecs: dict[int, BytePairCodec] = {}


def _codec_of(model) -> BytePairCodec:
    """A worker keeps its codec, and the words it remembers, from one task to the next."""
    key = hash(model.value)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = BytePairCodec(model.value)
    return _codecs[key]


def encode_texts(documents: DataFrame, tokenizer: str, text_column: str = "text") -> DataFrame:
    """``documents`` with ``ids``, each text's token ids as little-endian unsigned 32-bit numbers.

    ``tokenizer`` is the path of a byte-level BPE tokenizer's JSON file. Null and empty texts have no ids.
    """
    added = T.StructType([T.StructField("ids", T.BinaryType())])
    return _with_codec(documents, tokenizer, text_column, added, lambda codec, texts: [codec.encode(texts)])


def round_trip_digests(documents: DataFrame, tokenizer: str, text_column: str = "text") -> DataFrame:
    """``documents`` with the digests of each text's ids and of the text that these decode to.

    Adds ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``, so that two tokenizer versions, or a
    tokenized corpus and its source, can be compared without moving either. A null text is empty.
    """
    added = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
                          T.StructField("decoded_sha256", T.StringType())])

    def values(codec, texts):
        encoded = codec.encode(texts)
        digest = lambda b: hashlib.sha256(b).hexdigest()
        return [[len(i) // 4 for i in encoded], [digest(i) for i in encoded],
                [digest(codec.decode(i).encode("utf-8")) for i in encoded]]

    return _with_codec(documents, tokenizer, text_column, added, values)
