"""Token sequences of one length, packed from documents by best-fit decreasing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm import bpe

#: Rows packed together, at most; what a task holds in memory is this many times the row length.
ROWS_AT_A_TIME = 512
SCHEMA = ("ids binary, cumulative_lengths array<int>, positions binary, "
          "pieces array<struct<doc_id:long,first_token:long,length:int>>")


class Room:
    """A segment tree over capacities that finds the fullest row with room for a piece.

    Leaves are the capacities 0 to ``length``; a node tells how many rows stand below it.
    """

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.count = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def _change(self, capacity: int, by: int) -> None:
        node = capacity + self.size
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, row: int, capacity: int) -> None:
        self.rows[capacity].append(row)
        self._change(capacity, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """A row with the smallest capacity of ``least`` or more, and that capacity."""
        node = least + self.size
        while not self.count[node]:
            while node & 1:  # a right child: nothing larger below its parent
                node >>= 1
                if node <= 1:
                    return None
            node += 1
        while node < self.size:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        capacity = node - self.size
        self._change(capacity, -1)
        return self.rows[capacity].pop(), capacity


def best_fit(lengths: list[int], row_length: int) -> list[list[int]]:
    """Rows of indices into ``lengths`` (each 1 to ``row_length``), longest pieces placed first."""
    room, rows = Room(row_length), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = room.take(lengths[i])
        if found is None:
            rows.append([])
            found = len(rows) - 1, row_length
        row, capacity = found
        rows[row].append(i)
        room.put(row, capacity - lengths[i])
    return rows


def _packed(pieces: list[tuple], row_length: int, filler: int) -> pa.RecordBatch:
    ids, ends, positions, owners = [], [], [], []
    counted = np.arange(row_length, dtype="<u4").tobytes()
    for row in best_fit([len(p[2]) for p in pieces], row_length):
        held = [pieces[i] for i in row]
        lengths = [len(p[2]) for p in held]
        rest = row_length - sum(lengths)
        ids.append(np.concatenate([*(p[2] for p in held), np.full(rest, filler, "<u4")]).tobytes())
        positions.append(b"".join(counted[:4 * n] for n in [*lengths, rest]))
        ends.append(np.cumsum([0, *lengths]).tolist())
        owners.append([{"doc_id": p[0], "first_token": p[1], "length": n} for p, n in zip(held, lengths)])
    owner = pa.struct([("doc_id", pa.int64()), ("first_token", pa.int64()), ("length", pa.int32())])
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.binary()), pa.array(ends, pa.list_(pa.int32())), pa.array(positions, pa.binary()), pa.array(owners, pa.list_(owner))],
        names=["ids", "cumulative_lengths", "positions", "pieces"])


def pack_tokens(encoded: DataFrame, row_length: int = 2048, filler: int = 0, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """Rows of exactly ``row_length`` token ids, made of whole documents where they fit.

    ``ids_column`` holds little-endian unsigned 32-bit ids. Documents longer than a row are split,
    and every token lands in exactly one row. Each row has its ``ids`` and ``positions`` (counted
    anew from 0 in every piece, and in the filler at the end) in the same binary form,
    ``cumulative_lengths`` of its pieces from 0 on, and ``pieces``: whose tokens they are and from
    where. Documents with null or no ids have no piece. Rows are packed as a task reads them, a
    bounded number at a time, without a shuffle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, tokens = [], 0
        for batch in batches:
            for owner, raw in zip(batch.column(0), batch.column(1)):
                ids = np.frombuffer(raw.as_py() or b"", "<u4")
                for first in range(0, len(ids), row_length):
                    waiting.append((owner.as_py(), first, ids[first:first + row_length]))
                    tokens += len(waiting[-1][2])
                    if tokens >= ROWS_AT_A_TIME * row_length:
                        yield _packed(waiting, row_length, filler)
                        waiting, tokens = [], 0
        if waiting:
            yield _packed(waiting, row_length, filler)

    return encoded.select(F.col(id_column).cast("long"), ids_column).mapInArrow(run, SCHEMA)


def pack_texts(documents: DataFrame, tokenizer: str, row_length: int = 2048, filler: int = 0) -> DataFrame:
    """Encode the texts of ``documents`` (doc_id, text) and pack their tokens."""
    return pack_tokens(bpe.encode_texts(documents.select("doc_id", "text"), tokenizer).drop("text"), row_length, filler)
