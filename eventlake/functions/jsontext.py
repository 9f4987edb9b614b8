"""JSON text helpers for response bodies and feature lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FEATURES = T.StructType([T.StructField("features", T.ArrayType(T.StringType()), True)])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object(text: Column | str) -> Column:
    """True when the text parses as a JSON object (null, truncated text, lists and scalars are not)."""
    return F.json_object_keys(_col(text)).isNotNull()


def features_list(body: Column | str) -> Column:
    """The ``features`` member of a JSON object as an array of JSON texts, one per entry.

    Null when the body is not an object or ``features`` is missing or not a list.
    """
    return F.from_json(_col(body), _FEATURES).getField("features")


def feature_count(body: Column | str) -> Column:
    """Features in a response body: the length of an object's ``features`` list, the length of a
    bare list, otherwise 0."""
    body = _col(body)
    return F.coalesce(F.array_size(features_list(body)), F.json_array_length(body), F.lit(0)).cast("int")


def single_line(text: Column | str) -> Column:
    """Replace raw line breaks by spaces. In JSON they can only stand between tokens, so the value
    is unchanged and the text fits on one line of a text file."""
    return F.regexp_replace(_col(text), r"[\r\n]+", " ")
