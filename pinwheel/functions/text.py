"""Small text and flag normalisations used by the cleaning rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pinwheel.schema import SAVE_PREFIX, STORY_MARKER


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_prefix(c, text: str = SAVE_PREFIX) -> Column:
    """Remove every occurrence of `text` (default 'Local save in ') from the value."""
    return F.replace(_col(c), F.lit(text), F.lit(""))


def strip_marker(c, text: str = STORY_MARKER) -> Column:
    """Remove every occurrence of the story-page marker, parentheses included."""
    return F.replace(_col(c), F.lit(text), F.lit(""))


def flag_to_bool(c) -> Column:
    """0 is false, any other integer true, NULL stays NULL."""
    return _col(c).cast("boolean")


def sanitize_id(c) -> Column:
    """Storage id of a pin: every '-' turned into '_', nothing else changed."""
    return F.translate(_col(c), "-", "_")


def null_if_equal(c, placeholder: str) -> Column:
    """NULL when the value equals `placeholder` byte for byte, else the value."""
    return F.nullif(_col(c), F.lit(placeholder))
