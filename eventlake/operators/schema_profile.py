"""Which fields JSON lines really hold, in which types and since when."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fields that a task counts before it hands on what it has, in case names are data and keep coming.
MOST_FIELDS = 100_000


class Members(list):
    """An object's (name, value) pairs, repeated names included."""


class Decimal(str):
    """A number written with a fraction or an exponent."""


class Integer(str):
    """A number written without either."""


def _no_number(word: str):
    raise ValueError(f"{word} is not JSON")


TYPES = {Members: "object", list: "array", str: "string", bool: "boolean", type(None): "null", Integer: "integer", Decimal: "decimal"}


def line_fields(line: str | None) -> set[tuple[str, str]]:
    """The path and type of every value inside a JSON object; none for any other text."""
    try:
        parsed = json.loads(line or "", object_pairs_hook=Members, parse_int=Integer, parse_float=Decimal, parse_constant=_no_number)
    except (ValueError, RecursionError):
        return set()
    fields, left = set(), [("", parsed)] if isinstance(parsed, Members) else []
    while left:
        path, value = left.pop()
        inside = value if isinstance(value, Members) else [(None, v) for v in value]
        for name, member in inside:
            at = f"{path}[]" if name is None else f"{path}.{name}" if path else name
            fields.add((at, TYPES[type(member)]))
            if isinstance(member, list):
                left.append((at, member))
    return fields


def schema_profile(lines: DataFrame, line_column: str = "line", run_column: str = "run_date") -> DataFrame:
    """``path, json_type, line_count, first_run_date, last_run_date`` of the fields in lines that are JSON objects.

    A path joins the names that lead to a value by dots, with ``[]`` for each list it is an element of. A line counts once for
    each path and type. Each task sends on one row for each field it has seen, not one for each value.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    names = ["path", "json_type", "line_count", "first_run_date", "last_run_date"]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[tuple[str, str], list] = {}

        def found() -> pd.DataFrame:
            return pd.DataFrame([(path.encode("utf-8", "replace").decode(), kind, *rest) for (path, kind), rest in seen.items()], columns=names)

        for batch in batches:
            for line, run in zip(batch["line"], batch["run"]):
                for field in line_fields(line):
                    known = seen.setdefault(field, [0, run, run])
                    known[0] += 1
                    known[1:] = min(known[1], run), max(known[2], run)
            if len(seen) > MOST_FIELDS:
                yield found()
                seen.clear()
        yield found()

    rows = lines.select(F.col(line_column).alias("line"), F.col(run_column).alias("run"))
    counted = rows.mapInPandas(count, "path string, json_type string, line_count long, first_run_date date, last_run_date date")
    return counted.groupBy("path", "json_type").agg(F.sum("line_count").alias("line_count"), F.min("first_run_date").alias("first_run_date"),
                                                    F.max("last_run_date").alias("last_run_date"))
