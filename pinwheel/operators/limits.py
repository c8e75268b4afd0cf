"""Bounded looks at a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def preview(df: DataFrame, n: int = 20, order_by: Sequence | None = ("seq",)) -> DataFrame:
    """The first `n` rows by `order_by` (names sort ascending, NULL last); unordered without it.

    Spark plans an ordered limit as a per-partition top-n and a final merge, so
    no task sorts the whole table.
    """
    if not order_by:
        return df.limit(n)
    cols = [o if isinstance(o, Column) else F.col(o).asc_nulls_last() for o in order_by]
    return df.orderBy(*cols).limit(n)
