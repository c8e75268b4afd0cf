"""Keeping one row per key.

All of these stay skew-safe when one key holds a large share of the rows:
`first_per_key` filters on `row_number() == 1`, which Spark plans with a
partial WindowGroupLimit before the shuffle, so each map task sends at most
one row per key; `distinct_rows` and `any_per_key` are aggregates with a
map-side partial step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pinwheel.schema import DEDUP_KEYS

_RN = "__row_in_key"


def _tie_breakers(df: DataFrame, named: set) -> list[Column]:
    unsortable = (T.MapType, T.VariantType)
    return [
        F.col(f.name).asc_nulls_last()
        for f in df.schema.fields
        if f.name not in named and not isinstance(f.dataType, unsortable)
    ]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], descending: bool = False, break_ties: bool = True
) -> DataFrame:
    """One row per key (NULL equal to NULL): the first by the `order` columns.

    Ascending puts NULL last; descending (greatest first) also puts NULL last,
    as older than any value. Rows still tied are ordered by their remaining
    columns, ascending, so reruns pick the same survivor; the sort compares
    them only on a tie.
    """
    direction = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_last() for c in order]
    extra = _tie_breakers(df, set(keys) | set(order)) if break_ties else []
    w = Window.partitionBy(*keys).orderBy(*direction, *extra)
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)


def any_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, which one unspecified (batch or stream)."""
    return df.dropDuplicates(list(keys))


def dedup_rows(df: DataFrame, keys: Sequence[str] = DEDUP_KEYS, order_by: Sequence[str] | None = ("ingest_ts", "seq")) -> DataFrame:
    """One row per dedup key, NULL equal to NULL; the earliest by `order_by` wins.

    With `order_by=None` any row of a key may survive. A streaming input keeps
    dedup state across micro-batches instead (see `pinwheel.streaming.dedup`).
    """
    if df.isStreaming or not order_by:
        return any_per_key(df, keys)
    return first_per_key(df, keys, order_by)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("ingest_ts", "seq")) -> DataFrame:
    """One row per key: the greatest by `order_by`, NULL older than any value."""
    return first_per_key(df, keys, order_by, descending=True)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column (NULL equal to NULL) become one."""
    return df.distinct()
