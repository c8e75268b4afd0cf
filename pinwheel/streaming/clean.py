"""The streaming clean: topic messages to clean pin rows, deduplicated for the life of the query."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from pinwheel.operators.cleaning import normalise_fields, null_sentinels, project_clean, require_non_null
from pinwheel.operators.records import parse_json
from pinwheel.schema import PIN_RULES, CleaningRules
from pinwheel.streaming.dedup import stream_dedup
from pinwheel.streaming.delivery import foreach_batch, use_rocksdb_state


def parse_messages(messages: DataFrame, keep=("timestamp", "partition", "offset")) -> DataFrame:
    """Message values read as records, with the envelope columns in `keep`."""
    return parse_json(messages, keep=keep)


def clean_stream(
    records: DataFrame,
    rules: CleaningRules = PIN_RULES,
    watermark: str | None = None,
    event_time: str = "timestamp",
    salt_buckets: int | None = 16,
    hot: Column | None = None,
) -> DataFrame:
    """The shared cleaning over a stream of records.

    The sparse-row filter runs before the stateful dedup (it reads only key
    columns), so rows it drops never enter the state store. The dedup is
    salted (see `stream_dedup`) when the records carry the message position, for
    the rows that `hot` picks or, without it, for all.
    """
    out = null_sentinels(records, rules.placeholders)
    out = require_non_null(out, rules.content, rules.at_least)
    salt = salt_buckets if {"partition", "offset"} <= set(records.columns) else None
    out = stream_dedup(out, rules.keys, watermark, event_time, salt_buckets=salt, hot=hot)
    out = normalise_fields(out, rules)
    return project_clean(out, rules.columns)


def start_stream_clean(
    messages: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    rules: CleaningRules = PIN_RULES,
    watermark: str | None = None,
    trigger: dict | None = None,
    rocksdb_state: bool = True,
    salt_buckets: int | None = 16,
    hot: Column | None = None,
) -> StreamingQuery:
    """Topic to clean rows to `sink(batch_df, batch_id)`, continuously, checkpointed.

    The dedup state lives for the life of the query, so by default it is kept
    in RocksDB (off-heap, checkpointed to the shared folder).
    """
    if rocksdb_state:
        use_rocksdb_state(messages.sparkSession)
    cleaned = clean_stream(parse_messages(messages), rules, watermark, salt_buckets=salt_buckets, hot=hot)
    return foreach_batch(cleaned, sink, checkpoint, trigger)
