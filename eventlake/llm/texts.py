"""Shared helpers: per-text work over Arrow batches, and plain word splitting."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Texts handed to the work function at a time, which bounds a worker's memory.
TEXTS_AT_A_TIME = 500

#: Byte table: ASCII letters in lower case, digits and all non-ASCII bytes kept, the rest a space.
WORD_BYTES = bytes(
    ord(chr(b).lower()) if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(0x80)
) + bytes(range(0x80, 0x100))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) words of letters, digits and non-ASCII characters, as UTF-8."""
    return text.encode("utf-8").translate(WORD_BYTES).split() if text else []


def computed_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body's functions read it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def add_columns(
    frame: DataFrame,
    text_column: str,
    added: T.StructType,
    start: Callable[[], Callable[[list[str | None]], list[list]]],
) -> DataFrame:
    """``frame`` with columns computed from each text, without a shuffle.

    ``start`` runs once per task and returns a function from a list of texts to one list of values
    per added column. Columns of ``frame`` that bear an added name are replaced; all others stay.
    """
    clashing = {f.name.lower() for f in added}
    kept = [c for c in frame.columns if c.lower() not in clashing]
    first = sorted(kept, key=lambda c: c.lower() != text_column.lower())
    replaced = text_column.lower() in clashing  # then the text is read, but not returned
    source = frame.select(*([frame[f"`{text_column}`"].alias("\0text")] if replaced else []), *[frame[f"`{c}`"] for c in first])
    returned = source.columns[replaced:]
    schema = T.StructType([*source.schema.fields[replaced:], *added.fields])
    kinds = [to_arrow_type(f.dataType) for f in added]
    names = [f.name for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_A_TIME):
                part = batch.slice(first, TEXTS_AT_A_TIME)
                values = work(part.column(0).to_pylist())
                arrays = [pa.array(v, type=k) for v, k in zip(values, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[replaced:], *arrays], names=names)

    done = source.mapInArrow(run, schema)
    return done.select(*[done[f"`{c}`"] for c in (*kept, *names[len(returned):])])
