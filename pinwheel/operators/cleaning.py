"""The shared cleaning of the batch and stream legs.

`clean_records` is the whole rule set; the steps are public so reports and
repairs can use them alone. On a streaming DataFrame the dedup step keeps state
across micro-batches; on a batch it keeps the earliest arrival of each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pinwheel.functions.counts import count_value
from pinwheel.functions.text import flag_to_bool, null_if_equal, strip_marker, strip_prefix
from pinwheel.operators.dedup import dedup_rows
from pinwheel.schema import CLEAN_COLUMNS, CONTENT_COLUMNS, PIN_RULES, PLACEHOLDERS, CleaningRules


def null_sentinels(df: DataFrame, mapping: dict | None = None) -> DataFrame:
    """NULL each text column's placeholder on an exact, case-sensitive match; one projection.

    Columns that are absent or no longer text (a parsed count) are left alone.
    """
    mapping = PLACEHOLDERS if mapping is None else mapping
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    present = {c: null_if_equal(c, p) for c, p in mapping.items() if c in text}
    return df.withColumns(present) if present else df


def require_non_null(df: DataFrame, cols: Sequence[str] = CONTENT_COLUMNS, at_least: int = 2) -> DataFrame:
    """Keep rows with at least `at_least` non-NULL values among `cols`; '' counts as present."""
    return df.na.drop(thresh=at_least, subset=list(cols))


def project_clean(df: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """The clean columns in their fixed order."""
    return df.select(*columns)


def normalise_fields(df: DataFrame, rules: CleaningRules = PIN_RULES) -> DataFrame:
    """Counts to numbers, save paths without their prefix, media type without the marker, flag to boolean."""
    count_type = "bigint" if rules.count_mode == "scaled" else "int"
    return df.withColumns(
        {
            "follower_count": count_value("follower_count", rules.count_mode).cast(count_type),
            "save_location": strip_prefix("save_location", rules.save_prefix),
            "is_image_or_video": strip_marker("is_image_or_video", rules.story_marker),
            "downloaded": flag_to_bool("downloaded"),
        }
    )


def clean_records(df: DataFrame, rules: CleaningRules = PIN_RULES, order_by: Sequence[str] | None = ("ingest_ts", "seq")) -> DataFrame:
    """Placeholders to NULL, one row per dedup key, sparse rows dropped, fields normalised, clean columns.

    Only the clean columns and the order columns are read.
    The sparse-row filter reads only dedup-key columns, so it runs before the
    dedup: the result is the same and dropped rows take no shuffle or state.
    """
    needed = set(rules.columns) | set(order_by or ())
    out = df.select(*[c for c in df.columns if c in needed])
    out = null_sentinels(out, rules.placeholders)
    out = require_non_null(out, rules.content, rules.at_least)
    out = dedup_rows(out, rules.keys, order_by)
    out = normalise_fields(out, rules)
    return project_clean(out, rules.columns)


def null_safe_join_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    """Equi-join condition where NULL matches NULL on every key."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def key_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct key tuples of a DataFrame."""
    return df.select(*[F.col(k) for k in keys]).distinct()
