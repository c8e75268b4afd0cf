"""DataFrame-to-DataFrame operators of the pin pipeline."""

from pinwheel.operators.cleaning import (
    clean_records,
    key_columns,
    normalise_fields,
    null_safe_join_condition,
    null_sentinels,
    project_clean,
    require_non_null,
)
from pinwheel.operators.dedup import (
    any_per_key,
    dedup_rows,
    distinct_rows,
    first_per_key,
    latest_per_key,
)
from pinwheel.operators.limits import preview
from pinwheel.operators.records import (
    accepted,
    decode_value,
    encode_json,
    parse_json,
    partition_key,
    rejected,
    to_messages,
    validate_records,
)

__all__ = [
    "accepted",
    "any_per_key",
    "clean_records",
    "decode_value",
    "dedup_rows",
    "distinct_rows",
    "encode_json",
    "first_per_key",
    "key_columns",
    "latest_per_key",
    "normalise_fields",
    "null_safe_join_condition",
    "null_sentinels",
    "parse_json",
    "partition_key",
    "preview",
    "project_clean",
    "rejected",
    "require_non_null",
    "to_messages",
]
