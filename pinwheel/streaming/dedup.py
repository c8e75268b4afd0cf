"""Stateful deduplication of a stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinwheel.schema import DEDUP_KEYS

_SALT = "__salt"


def _dedup(df: DataFrame, keys: list, watermark: str | None) -> DataFrame:
    return df.dropDuplicatesWithinWatermark(keys) if watermark else df.dropDuplicates(keys)


def frequent_values(rows: DataFrame, column: str, share: float = 0.01) -> list:
    """Values of a column that more than about `share` of all rows hold, by a sketch of bounded size.

    For a column of texts or numbers of a batch DataFrame, such as the topic's
    last day. NULL is never one of them.
    """
    most = int(1 / share)
    found = rows.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(`{column}`, {most}, {100 * most})").alias("top")).first()
    return [r["item"] for r in found["top"] or [] if r["item"] is not None and r["count"] > share * found["n"]]


def stream_dedup(
    df: DataFrame,
    keys: Sequence[str] = DEDUP_KEYS,
    watermark: str | None = None,
    event_time: str = "timestamp",
    salt_buckets: int | None = None,
    salt_by: Sequence[str] = ("partition", "offset"),
    hot: Column | None = None,
) -> DataFrame:
    """Drop rows whose key was already seen in this or an earlier micro-batch.

    With no watermark the state never expires and no row is late, as for the
    life of the query. With a watermark (for example '1 hour') on `event_time`,
    rows behind it are dropped and a key's state expires that long after the
    key was first seen, so the state stays bounded.

    With `salt_buckets`, a hot key is split before its shuffle: the first
    stage deduplicates on (key, salt), the salt a hash of `salt_by` (the
    message position, so a re-run batch salts alike), which spreads one key's
    rows over that many tasks; the second stage deduplicates on the key, for
    the life of the query, and receives at most `salt_buckets` rows per key.
    Both stages keep their keys for the life of the query, or for the
    watermark's delay. With `hot`, a condition that picks the rows of busy keys
    (see `frequent_values`), only these pass the first stage, and every other key
    has one entry in the state. A restart may bring another condition. No clock but the rows' own event time plays a part, so
    a restart on a machine whose clock is behind loses nothing.
    """
    keys = list(keys)
    if watermark:
        df = df.withWatermark(event_time, watermark)
    if not salt_buckets:
        return _dedup(df, keys, watermark)
    salted = df.withColumn(_SALT, F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.lit(salt_buckets)))
    if hot is None:
        return _dedup(_dedup(salted, keys + [_SALT], watermark), keys, watermark).drop(_SALT)
    busy = F.coalesce(hot, F.lit(False))
    thinned = _dedup(salted.where(busy), keys + [_SALT], watermark).drop(_SALT)
    return _dedup(df.where(~busy).union(thinned), keys, watermark)
