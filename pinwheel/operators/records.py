"""Record-level JSON operators over DataFrames: check, parse, encode, decode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pinwheel.functions.records import (
    as_generated,
    checked_int,
    decode_text,
    encode_record,
    is_json_object,
    is_one_value,
    read_fields,
    read_record,
    scalar_text,
)
from pinwheel.schema import INT_FIELDS, MESSAGE_ID, RECORD_FIELDS, RECORD_SCHEMA


def _text_of(df: DataFrame, col: str):
    if isinstance(df.schema[col].dataType, T.BinaryType):
        return decode_text(col)
    return F.col(col)


def validate_records(
    df: DataFrame, col: str = "body", keep: Sequence[str] = ("request_id",), fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """`keep` columns, the typed record fields and `errors`, the failing field names (empty when valid).

    A NULL, empty or malformed text, a top level that is not an object, or an
    object repeating a top-level key fails every field. Otherwise a field fails
    when missing or null; an integer field takes a JSON integer, a fraction
    truncated toward zero, or a string holding a signed integer with
    surrounding blanks, within 32 bits; a text field takes a string as is and a
    number or boolean as its JSON text; arrays and objects fail. A failing
    field is NULL.

    Two passes over the text read all fields, once as VARIANTs, which know
    their JSON type, and once as text; the per-field checks run on those
    small values. The result leaves through a generator, so
    filters on the checked fields stay above it instead of being rewritten
    into copies of the whole check.
    """
    keep = list(keep)
    text = df.select(*keep, _text_of(df, col).alias("__t"))
    parsed = text.select(
        *keep,
        F.when(is_one_value("__t"), F.json_object_keys("__t")).alias("__k"),
        read_fields("__t", fields).alias("__r"),
        read_fields("__t", fields, "string").alias("__s"),
    )
    whole = F.col("__k").isNotNull() & (F.size("__k") == F.size(F.array_distinct("__k")))
    typed = parsed.select(
        *keep,
        F.coalesce(whole, F.lit(False)).alias("__whole"),
        *[F.col(f"__s.{f}").alias(f"__text_{f}") for f in fields],
        *[F.col(f"__r.{f}").alias(f"__fv_{f}") for f in fields],
        *[F.schema_of_variant(F.col(f"__r.{f}")).alias(f"__kind_{f}") for f in fields],
    )
    values = typed.select(
        *keep,
        *[
            F.when(
                F.col("__whole"),
                checked_int(F.col(f"__fv_{f}"), F.col(f"__kind_{f}"))
                if f in INT_FIELDS
                else scalar_text(F.col(f"__text_{f}"), F.col(f"__kind_{f}")),
            ).alias(f)
            for f in fields
        ],
    )
    errors = F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in fields]))
    return values.select(*keep, as_generated(*[F.col(f) for f in fields], errors.alias("errors")))


def accepted(checked: DataFrame) -> DataFrame:
    """Rows of `validate_records` output without errors, `errors` dropped."""
    return checked.filter(F.size("errors") == 0).drop("errors")


def rejected(checked: DataFrame) -> DataFrame:
    """Rows of `validate_records` output with at least one error."""
    return checked.filter(F.size("errors") > 0)


def decode_value(df: DataFrame, keep: Sequence[str] = MESSAGE_ID, col: str = "value", alias: str = "text") -> DataFrame:
    """Message bytes as UTF-8 text, keeping only the `keep` envelope columns."""
    return df.select(*keep, decode_text(col).alias(alias))


def parse_json(df: DataFrame, col: str = "value", keep: Sequence[str] = MESSAGE_ID, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """`keep` columns plus the record fields read from the JSON text in `col`.

    A field that is missing or of the wrong type is NULL on its own; a NULL,
    empty or malformed text, or one that is not a JSON object, gives every
    field NULL.
    """
    # A malformed text gives no fields at all: from_json alone would keep the
    # fields it read before the break. The fields leave through a generator
    # (see as_generated), so later filters do not repeat the parse.
    text = df.select(*keep, _text_of(df, col).alias("__t"))
    record = F.when(is_json_object("__t"), read_record(F.col("__t"), schema))
    return text.select(*keep, F.inline(F.array(record)))


def encode_json(df: DataFrame, keep: Sequence[str] = ("seq",), fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """`keep` columns plus `value`, the record as one JSON object text in field order."""
    return df.select(*keep, encode_record(fields).alias("value"))


def to_messages(df: DataFrame, fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """Keyless topic messages: `key` NULL and `value` the UTF-8 JSON of the record."""
    return df.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(encode_record(fields), "UTF-8").alias("value"),
    )


def partition_key(df: DataFrame, ts: str = "ingest_ts", id_col: str = "unique_id") -> DataFrame:
    """`df` with the archive folder values (year, month, day) and object key of each record.

    The values are the UTC date of `ts`, zero-padded; the key is
    raw_data/year=YYYY/month=MM/day=DD/<storage id>.json.
    """
    from pinwheel.functions.dates import folder_values, object_key

    y, m, d = folder_values(ts)
    return df.withColumns({"year": y, "month": m, "day": d, "object_key": object_key(ts, id_col)})
