"""Column -> Column expressions. All are Spark built-ins, so they stay inside whole-stage codegen."""

from eventlake.functions.classes import class_match, sig_class
from eventlake.functions.geometry import coordinate, valid_position
from eventlake.functions.jsontext import feature_count, features_list, is_json_object, single_line
from eventlake.functions.numbers import finite_or_null, nan_to_null, to_int, to_long, to_number
from eventlake.functions.times import (
    date_text,
    epoch_ms_to_date,
    epoch_ms_to_iso,
    epoch_ms_to_seconds,
    epoch_ms_to_timestamp,
    iso_date_part,
    midnight,
    timestamp_to_date,
)

__all__ = [
    "sig_class", "coordinate", "valid_position", "feature_count", "features_list",
    "is_json_object", "single_line", "finite_or_null", "nan_to_null", "to_int", "to_long",
    "date_text", "epoch_ms_to_date",
     "midnight", "timestamp_to_date",
]
