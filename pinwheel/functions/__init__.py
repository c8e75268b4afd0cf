"""Column functions of the pin pipeline: counts, text, dates and JSON records."""

from pinwheel.functions.counts import count_value, expand_count_suffix, parse_count, parse_count_literal
from pinwheel.functions.dates import folder_date, folder_values, key_segment, object_key, utc_date, utc_hour
from pinwheel.functions.records import (
    as_generated,
    checked_int,
    decode_text,
    encode_record,
    has_repeated_key,
    is_json,
    is_json_object,
    json_field_int,
    json_field_text,
    read_record,
    read_record_field,
    read_fields,
    top_level_text,
    scalar_int,
    scalar_text,
)
from pinwheel.functions.text import flag_to_bool, null_if_equal, sanitize_id, strip_marker, strip_prefix

__all__ = [
    "as_generated",
    "checked_int",
    "count_value",
    "decode_text",
    "encode_record",
    "expand_count_suffix",
    "flag_to_bool",
    "folder_date",
    "folder_values",
    "has_repeated_key",
    "is_json",
    "is_json_object",
    "json_field_int",
    "json_field_text",
    "key_segment",
    "null_if_equal",
    "object_key",
    "parse_count",
    "parse_count_literal",
    "read_record",
    "read_record_field",
    "read_fields",
    "sanitize_id",
    "strip_marker",
    "strip_prefix",
    "top_level_text",
    "utc_date",
    "utc_hour",
    "scalar_int",
    "scalar_text",
]
