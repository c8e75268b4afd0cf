"""JSON reading, checking and writing of pin records as Column expressions.

Two readers with different strictness:

* `read_record` is the stream leg's parse: `from_json` against the nullable
  record schema; a bad field becomes NULL on its own, a bad text makes every
  field NULL.
* The ingest model check (`operators.validate_records`) parses to a VARIANT,
  so it can see each value's JSON type, coerce scalars the way the record
  model does, and name the fields at fault. Its per-field pieces are here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pinwheel.schema import RECORD_FIELDS, RECORD_SCHEMA

_INTEGRAL = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,0\))$"
_FRACTIONAL = r"^(FLOAT|DOUBLE|DECIMAL\([0-9]+,[1-9][0-9]*\))$"
_SCALAR = r"^(STRING|BOOLEAN|TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\([0-9]+,[0-9]+\))$"
_INT_TEXT = r"^[ \t\n\r\f]*([+-]?[0-9]+)[ \t\n\r\f]*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_text(c="value") -> Column:
    """Message bytes as UTF-8 text; NULL stays NULL and empty bytes give ''."""
    return _col(c).cast("string")


def read_record(text, schema=RECORD_SCHEMA) -> Column:
    """Struct of the record fields read from JSON text (the stream leg's parse)."""
    return F.from_json(_col(text), schema)


def read_record_field(text, name: str, schema=RECORD_SCHEMA) -> Column:
    """One field of the record as the stream leg's parse reads it; NULL for a malformed text.

    `from_json` alone keeps fields read before a syntax error, so the text
    must also pass a full syntax check.
    """
    t = _col(text)
    return F.when(is_json_object(t), read_record(t, schema).getField(name))


def is_one_value(text) -> Column:
    """True when a text is one well-formed JSON value and nothing else; the readers themselves stop after the first.

    The text is read as an array's first element. The second and last must be
    the text's own hash, which no text can bring along. Strings in single quotes
    and raw line breaks or tabs inside strings are no JSON.
    """
    t = _col(text)
    mark = F.xxhash64(t).cast("string")
    pair = F.from_json(F.concat(F.lit("["), t, F.lit(","), mark, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce((F.size(pair) == 2) & (F.get(pair, 1) == mark), F.lit(False))


def is_json_object(text) -> Column:
    """True when the text is well-formed JSON whose top level is an object."""
    t = _col(text)
    return F.coalesce(F.json_object_keys(t).isNotNull(), F.lit(False)) & is_one_value(t)


def is_json(text) -> Column:
    """True when the text is well-formed JSON of any kind."""
    t = _col(text)
    return F.coalesce(F.json_object_keys(t).isNotNull() | F.try_parse_json(t).isNotNull(), F.lit(False)) & is_one_value(t)


def has_repeated_key(text) -> Column:
    """True when a JSON object repeats a key at its top level."""
    keys = F.json_object_keys(_col(text))
    return F.coalesce(F.size(keys) != F.size(F.array_distinct(keys)), F.lit(False))


def top_level_text(text, name: str) -> Column:
    """A top-level field of a JSON object as text, a non-string as its JSON text; NULL if missing or null."""
    return F.get_json_object(_col(text), f"$.{name}")


def scalar_text(text: Column, kind: Column) -> Column:
    """A JSON scalar as text (a string as is, a number or boolean as its JSON text); NULL for arrays and objects.

    `text` is the field read as a string and `kind` the `schema_of_variant` of the field read as a VARIANT,
    which alone would lose the fraction of 25.0.
    """
    return F.when(kind.rlike(_SCALAR), text)


def scalar_int(text: Column, kind: Column) -> Column:
    """A field as BIGINT only when it holds a JSON integer that fits (so neither "7" nor 7.0)."""
    return F.when(kind.rlike(_INTEGRAL) & text.rlike("^-?[0-9]+$"), text.try_cast("bigint"))


def _field_alone(text, name: str) -> tuple[Column, Column]:
    t = _col(text)
    kind = F.schema_of_variant(F.from_json(t, f"struct<{name}:variant>").getField(name))
    return F.from_json(t, f"struct<{name}:string>").getField(name), kind


def json_field_text(text, name: str) -> Column:
    """One top-level field of a JSON object as text, as `scalar_text` reads it.

    NULL when the text is not an object, or the field is missing, null, an
    array or an object. For several fields of one text, parse once instead
    (see `sources.objects.object_records`).
    """
    return F.when(is_json_object(text), scalar_text(*_field_alone(text, name)))


def json_field_int(text, name: str) -> Column:
    """One top-level field of a JSON object as BIGINT, only when it is a JSON integer."""
    return F.when(is_json_object(text), scalar_int(*_field_alone(text, name)))


def read_fields(text, fields=RECORD_FIELDS, kind: str = "variant") -> Column:
    """Struct of the named top-level fields, all read as `kind`.

    Fields that aren't named play no part. A field that can't be read, such as
    an object that repeats a key, is NULL on its own.
    """
    return F.from_json(_col(text), "struct<" + ",".join(f"{f}:{kind}" for f in fields) + ">")


def checked_int(fv: Column, kind: Column) -> Column:
    """An integer field as the record model coerces it: JSON integer, fraction (truncated) or integer text; 32 bits."""
    as_text = F.try_variant_get(fv, "$", "string")
    return (
        F.when(kind.rlike(_INTEGRAL), F.try_variant_get(fv, "$", "int"))
        .when(kind.rlike(_FRACTIONAL), F.try_variant_get(fv, "$", "double").try_cast("int"))
        .when(
            (kind == "STRING") & as_text.rlike(_INT_TEXT),
            F.regexp_extract(as_text, _INT_TEXT, 1).try_cast("int"),
        )
    )


def as_generated(*cols) -> Column:
    """The given columns emitted by a one-row generator (`inline` of a one-element array).

    Catalyst does not push a filter on generated columns below the
    generator, so the expressions here are computed once per row however
    many filters above read them; without it, each filter on a field would
    be rewritten into another copy of the JSON parse behind it.
    """
    return F.inline(F.array(F.struct(*cols)))


def encode_record(fields=RECORD_FIELDS) -> Column:
    """JSON object text of the record fields in order, NULL written as null."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
