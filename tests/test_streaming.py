"""Streaming jobs: restart on one checkpoint, delivery laws, and key sets of the stream results."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duckdb_over
from pinwheel.plans import sql_parts, serving
from pinwheel.schema import DEDUP_KEYS, MESSAGE_SCHEMA, RECORD_FIELDS
from pinwheel.streaming import frequent_values, stream_dedup
from pinwheel.streaming.delivery import batch_files_sink, read_batch_files, run_available


def message(pin, ts, offset):
    # A made-up pin record for the test.
    rec = {f: f"{f}-{pin}" for f in RECORD_FIELDS}
    rec.update(unique_id=pin, index=offset, downloaded=1)
    return (None, json.dumps(rec).encode(), "pins", 0, offset, ts, 0)


def jan(day, h, m, s):
    return dt.datetime(2024, 1, day, h, m, s, tzinfo=dt.timezone.utc)


RUN1 = [("a", jan(5, 0, 0, 0)), ("a", jan(5, 0, 0, 1)), ("b", jan(5, 0, 0, 2))]
RUN2 = [("a", jan(5, 0, 10, 0)), ("late", jan(1, 0, 0, 0)), ("c", jan(5, 0, 20, 0))]


def _drop(spark, folder, name, pins, first_offset):
    msgs = [message(p, ts, first_offset + i) for i, (p, ts) in enumerate(pins)]
    spark.createDataFrame(msgs, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


PARSED_KEYS_SQL = f"""
SELECT DISTINCT {sql_parts.KEYS} FROM (SELECT {', '.join(sql_parts.parsed_fields('j'))} FROM ({sql_parts.DECODED_MESSAGES}))
"""


@pytest.fixture(scope="module")
def con(tables):
    return duckdb_over(tables)


def test_serving_merge(spark, tables, con):
    merged = serving.serving_merge(spark, tables)
    assert merged.count() == merged.select(*DEDUP_KEYS).distinct().count()
    keys_sql = f"SELECT DISTINCT {sql_parts.KEYS} FROM (SELECT {sql_parts.KEYS} FROM served_pins UNION ALL {serving.STREAM_CLEAN_KEYS_SQL})"
    assert_same(merged, con, keys_sql, columns=list(DEDUP_KEYS))
    served = {tuple(r) for r in spark.read.parquet(f"{tables}/served_pins.parquet").collect()}
    served_keys = {r[:3] + (r[4],) for r in served}
    for row in merged.collect():
        if (row[0], row[1], row[2], row[4]) in served_keys:
            assert tuple(row) in served


def test_serving_merge_is_idempotent(spark, tables):
    from pinwheel.plans.serving import merge_serving
    from pinwheel.plans.topic import stream_rules_batch

    incoming = stream_rules_batch(spark.read.parquet(f"{tables}/pin_messages.parquet"))
    once = merge_serving(spark.read.parquet(f"{tables}/served_pins.parquet"), incoming)
    rows = Counter(tuple(r) for r in once.collect())
    twice = merge_serving(spark.createDataFrame(list(rows.elements()), once.schema), incoming)
    assert Counter(tuple(r) for r in twice.collect()) == rows


def test_only_busy_keys_take_more_than_one_state_entry(spark, scratch):
    pins = ["busy"] * 600 + [f"pin {i}" for i in range(300)]  # made-up topic with one busy pin
    rows = [(0, i, pin) for i, pin in enumerate(pins)]
    spark.createDataFrame(rows, "partition int, offset long, unique_id string").repartition(3).write.parquet(f"{scratch}/in")
    batch = spark.read.parquet(f"{scratch}/in")
    busy = frequent_values(batch, "unique_id", 0.1)
    assert busy == ["busy"]
    stream = spark.readStream.schema(batch.schema).option("maxFilesPerTrigger", "1").parquet(f"{scratch}/in")
    deduped = stream_dedup(stream, ["unique_id"], salt_buckets=8, hot=F.col("unique_id").isin(busy))
    query = run_available(deduped, batch_files_sink(f"{scratch}/out"), f"{scratch}/cp", skip_idle_batch=True)
    held = sorted(s["numRowsTotal"] for s in query.lastProgress["stateOperators"])
    assert held == [8, 301]
    assert sorted(r["unique_id"] for r in read_batch_files(spark, f"{scratch}/out").collect()) == sorted(set(pins))
