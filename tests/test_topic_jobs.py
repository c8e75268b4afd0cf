"""Per-partition sequence jobs against brute force, and the approximate reports within their bounds."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from pinwheel.plans import daily, reports, topic
from pinwheel.plans.topic import late_messages_of, offset_gaps_of


def made_up_messages(seed=7):
    # Made-up offsets and times for the test: gaps, late stamps, several partitions.
    rnd = random.Random(seed)
    rows = []
    base = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    for part in range(3):
        t = base
        for off in range(0, 300):
            if rnd.random() < 0.1:
                continue
            t += dt.timedelta(minutes=rnd.randint(0, 30))
            stamp = t - dt.timedelta(hours=rnd.choice([0, 0, 0, 2, 5])) if rnd.random() < 0.2 else t
            rows.append(("pins", part, off, stamp))
    return rows


def brute_late(rows):
    out = set()
    for topic_, part, off, ts in rows:
        earlier = [t for (tp, p, o, t) in rows if tp == topic_ and p == part and o < off]
        if earlier and (max(earlier) - ts).total_seconds() > 3600:
            out.add((topic_, part, off, math.floor((max(earlier) - ts).total_seconds())))
    return out


def brute_gaps(rows):
    out = set()
    parts = {}
    for topic_, part, off, _ in rows:
        parts.setdefault((topic_, part), set()).add(off)
    for (topic_, part), offs in parts.items():
        s = sorted(offs)
        for a, b in zip(s, s[1:]):
            if b > a + 1:
                out.add((topic_, part, a + 1, b - 1))
    return out


@pytest.fixture(scope="module")
def made_up(spark):
    rows = made_up_messages()
    return rows, spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp")


@pytest.mark.parametrize("block", [7, 64, 1 << 20])
def test_late_messages_any_block_size(made_up, block):
    rows, df = made_up
    got = {(r[0], r[1], r[2], r[4]) for r in late_messages_of(df, block=block).collect()}
    assert got == brute_late(rows)


@pytest.mark.parametrize("block", [5, 50, 1 << 20])
def test_offset_gaps_any_block_size(made_up, block):
    rows, df = made_up
    assert {tuple(r) for r in offset_gaps_of(df, block=block).collect()} == brute_gaps(rows)


def test_follower_count_quantiles_ranks(spark, tables):
    from pinwheel.functions import parse_count

    values = sorted(
        r[0] for r in spark.read.parquet(f"{tables}/pin_archive.parquet").select(parse_count("follower_count")).collect()
        if r[0] is not None
    )
    row = reports.follower_count_quantiles(spark, tables).first()
    n = len(values)
    assert row["n"] == n
    for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        target = math.ceil(q * n)
        lo, hi = max(1, target - math.floor(0.01 * n)), min(n, target + math.floor(0.01 * n))
        assert values[lo - 1] <= row[name] <= values[hi - 1], name


def test_follower_count_quantiles_empty(spark):
    empty = spark.createDataFrame([], "follower_count string")
    from pinwheel.functions import parse_count

    q = empty.select(parse_count("follower_count").alias("v")).filter(F.col("v").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("v", [0.5], 10000).alias("q")
    ).first()
    assert q["n"] == 0 and q["q"] is None


def test_approx_distinct_pins_within_five_percent(spark, tables):
    from pinwheel.functions import read_record_field, utc_date

    exact = {
        r["event_date"]: r
        for r in spark.read.parquet(f"{tables}/pin_messages.parquet")
        .select(utc_date("timestamp").alias("event_date"), read_record_field(F.col("value").cast("string"), "unique_id").alias("u"))
        .groupBy("event_date").agg(F.count(F.lit(1)).alias("m"), F.countDistinct("u").alias("d"))
        .collect()
    }
    got = topic.approx_distinct_pins_daily(spark, tables).collect()
    assert {r["event_date"] for r in got} == set(exact)
    for r in got:
        e = exact[r["event_date"]]
        assert r["messages"] == e["m"]
        assert abs(r["approx_pins"] - e["d"]) <= 0.05 * e["d"]


def test_infer_archive_schema_finds_record_fields(spark, tables):
    from pinwheel.schema import RECORD_FIELDS

    inferred = daily.infer_archive_schema(spark, tables)
    rows = {r["field"]: r for r in inferred.collect()}
    assert set(RECORD_FIELDS) <= set(rows)
    assert rows["title"]["type"] == "STRING"
    schema = daily.record_schema_of(inferred)
    assert {f.name for f in schema.fields} == set(rows)
