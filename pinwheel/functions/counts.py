"""Follower-count parsing as Column expressions (JVM-side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix letters and the zeros they stand for.
SUFFIX_ZEROS = (("k", "000"), ("M", "000000"), ("B", "000000000"))
SUFFIX_FACTOR = {"k": 1_000, "M": 1_000_000, "B": 1_000_000_000}

_SCALED = r"^([0-9]+(\.[0-9]+)?)([kMB]?)\z"
_LITERAL = r"^([+-]?[0-9]+)(\.[0-9]*)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def expand_count_suffix(c) -> Column:
    """Replace every k, M and B by their zeros, as plain text ('1.5k' -> '1.5000')."""
    out = _col(c)
    for letter, zeros in SUFFIX_ZEROS:
        out = F.replace(out, F.lit(letter), F.lit(zeros))
    return out


def parse_count(c) -> Column:
    """Whole number of a count like 613, 25k, 1.5k, 4M or 2B; NULL when it does not parse.

    Only U+0020 is trimmed. The digits are read as DECIMAL(24,6), scaled by the
    suffix and floored, so '1.5k' is 1500 and '3B' is 3000000000; a value beyond
    BIGINT is NULL.
    """
    text = F.trim(_col(c))
    ok = text.rlike(_SCALED)
    number = F.regexp_extract(text, _SCALED, 1).try_cast("decimal(24,6)")
    suffix = F.regexp_extract(text, _SCALED, 3)
    factor = (
        F.when(suffix == "k", F.lit(SUFFIX_FACTOR["k"]))
        .when(suffix == "M", F.lit(SUFFIX_FACTOR["M"]))
        .when(suffix == "B", F.lit(SUFFIX_FACTOR["B"]))
        .otherwise(F.lit(1))
    )
    scaled = F.floor(number * factor.cast("decimal(10,0)"))
    return F.when(ok, scaled.try_cast("bigint"))


def parse_count_literal(c) -> Column:
    """The legacy reading: expand suffixes as text, then take the signed integer part as INT.

    '1.5k' becomes '1.5000' and so 1; '3B' overflows 32 bits and is NULL.
    """
    text = F.trim(expand_count_suffix(c))
    ok = text.rlike(_LITERAL)
    return F.when(ok, F.regexp_extract(text, _LITERAL, 1).try_cast("int"))


def count_value(c, mode: str = "scaled") -> Column:
    """parse_count in 'scaled' mode, parse_count_literal in 'literal' mode."""
    if mode == "scaled":
        return parse_count(c)
    if mode == "literal":
        return parse_count_literal(c)
    raise ValueError(f"unknown count mode {mode!r}")
