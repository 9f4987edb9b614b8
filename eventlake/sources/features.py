"""Feature records from JSON text: response bodies, feature lines and stored arrays.

Parsing uses declared schemas only. The lenient reader keeps every numeric leaf as text and reads it
with ``to_number``; the strict reader accepts only true JSON numbers, as the oldest profile did.
Both produce the nested shape of the typed feature table, so one flatten step serves all inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake import schemas
from eventlake.functions.jsontext import features_list, is_json_object
from eventlake.functions.numbers import double_to_int, double_to_long, to_int, to_long, to_number


def _typed_struct(raw: Column) -> Column:
    """Turn the text-leaved record into the typed nested feature record."""
    p = raw.getField("properties")
    g = raw.getField("geometry")
    coords = F.transform(g.getField("coordinates"), lambda x: to_number(x))
    props = F.struct(
        to_number(p.getField("mag")).alias("mag"),
        p.getField("place").alias("place"),
        to_long(p.getField("time")).alias("time"),
        to_long(p.getField("updated")).alias("updated"),
        to_int(p.getField("felt")).alias("felt"),
        p.getField("status").alias("status"),
        to_int(p.getField("tsunami")).alias("tsunami"),
        to_int(p.getField("sig")).alias("sig"),
        p.getField("net").alias("net"),
        p.getField("code").alias("code"),
        p.getField("magType").alias("magType"),
        p.getField("type").alias("type"),
        p.getField("title").alias("title"),
        p.getField("url").alias("url"),
    )
    geometry = F.when(g.isNotNull(), F.struct(g.getField("type").alias("type"), coords.alias("coordinates")))
    return F.struct(
        raw.getField("id").alias("id"),
        raw.getField("type").alias("type"),
        geometry.alias("geometry"),
        props.alias("properties"),
    )


def parse_feature_text(text: Column | str) -> Column:
    """Lenient parse of one feature's JSON text into the typed nested record.

    Numbers may arrive as JSON numbers or numeric text; integers are truncated toward zero.
    Null when the text is not a JSON object.
    """
    text = F.col(text) if isinstance(text, str) else text
    raw = F.from_json(text, schemas.RAW_FEATURE)
    return F.when(is_json_object(text), _typed_struct(raw))


def _strict_struct(raw: Column) -> Column:
    p = raw.getField("properties")
    g = raw.getField("geometry")
    props = F.struct(
        p.getField("mag").alias("mag"),
        p.getField("place").alias("place"),
        double_to_long(p.getField("time")).alias("time"),
        double_to_long(p.getField("updated")).alias("updated"),
        F.lit(None).cast("int").alias("felt"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("int").alias("tsunami"),
        double_to_int(p.getField("sig")).alias("sig"),
        F.lit(None).cast("string").alias("net"),
        F.lit(None).cast("string").alias("code"),
        p.getField("magType").alias("magType"),
        F.lit(None).cast("string").alias("type"),
        p.getField("title").alias("title"),
        p.getField("url").alias("url"),
    )
    geometry = F.when(g.isNotNull(), F.struct(F.lit(None).cast("string").alias("type"),
                                             g.getField("coordinates").alias("coordinates")))
    return F.struct(raw.getField("id").alias("id"), F.lit("Feature").alias("type"),
                    geometry.alias("geometry"), props.alias("properties"))


def parse_feature_text_strict(text: Column | str) -> Column:
    """Strict parse: numeric leaves keep only true JSON numbers (numeric text gives null)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(is_json_object(text), _strict_struct(F.from_json(text, schemas.STRICT_FEATURE)))


def features_from_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None,
                        strict: bool = False) -> DataFrame:
    """Parse a column of feature JSON texts into nested records with the typed feature table's shape
    (``id, type, geometry, properties``) plus the ``keep`` columns. Lines that are not JSON objects
    give no row.

    Each line is parsed once. The raw record comes out of a generator (a one-element array,
    exploded): Catalyst neither pushes later filters below it nor splits it into one pruned parse
    per accessed field, either of which would parse every line many times over.
    """
    keep = keep if keep is not None else [c for c in lines.columns if c != line_col]
    text = F.col(line_col)
    schema = schemas.STRICT_FEATURE if strict else schemas.RAW_FEATURE
    staged = lines.select(
        *keep,
        F.explode(F.array(F.struct(is_json_object(text).alias("ok"), F.from_json(text, schema).alias("raw"))))
        .alias("_p"),
    )
    typed = (_strict_struct if strict else _typed_struct)(F.col("_p.raw"))
    return staged.where(F.col("_p.ok")).select(typed.alias("_rec"), *keep).select("_rec.*", *keep)


def parsed_feature_columns(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Bronze feature text parsed into flat typed columns: ``id, coordinates, time, updated, mag,
    sig, magType, place, title, url`` after the ``keep`` columns."""
    nested = features_from_lines(lines, line_col, keep)
    keep = keep if keep is not None else [c for c in lines.columns if c != line_col]
    p = F.col("properties")
    return nested.select(
        *keep,
        F.col("id"),
        F.col("geometry.coordinates").alias("coordinates"),
        p.getField("time").alias("time"),
        p.getField("updated").alias("updated"),
        p.getField("mag").alias("mag"),
        p.getField("sig").alias("sig"),
        p.getField("magType").alias("magType"),
        p.getField("place").alias("place"),
        p.getField("title").alias("title"),
        p.getField("url").alias("url"),
    )


def explode_features(payloads: DataFrame, body_col: str = "body", keep: list[str] | None = None) -> DataFrame:
    """One row per entry of each body's ``features`` list: ``keep`` columns, ``feature_index``
    (0-based list position) and ``feature``, the entry as JSON text with all its fields.

    Bodies that are not JSON objects, objects without a ``features`` list and empty lists give no rows.
    """
    keep = keep if keep is not None else [c for c in payloads.columns if c != body_col]
    return payloads.select(
        *keep, F.posexplode(features_list(F.col(body_col))).alias("feature_index", "feature")
    ).withColumn("feature_index", F.col("feature_index").cast("int"))
