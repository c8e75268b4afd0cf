"""Property tests: operators against plain-Python brute force on generated rows."""

import datetime as dt
import math
import re
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pinwheel import operators as ops
from pinwheel.functions import parse_count, parse_count_literal

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

count_texts = st.one_of(
    st.from_regex(r"\A ?[0-9]{1,6}(\.[0-9]{1,4})?[kMB]? ?\Z", fullmatch=True),
    st.from_regex(r"\A[+-]?[0-9]{0,4}[.,]?[0-9]{0,3}[kKmMB]{0,2}\Z", fullmatch=True),
    st.text(alphabet="0123456789.kMB -+,xK", max_size=8),
)


def scaled(text):
    t = text.strip(" ")
    m = re.fullmatch(r"([0-9]+(\.[0-9]+)?)([kMB]?)", t)
    if not m:
        return None
    v = math.floor(Decimal(m.group(1)) * {"": 1, "k": 1000, "M": 10**6, "B": 10**9}[m.group(3)])
    return v if -(2**63) <= v < 2**63 else None


def literal(text):
    t = text.replace("k", "000").replace("M", "000000").replace("B", "000000000").strip(" ")
    m = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", t)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


@SETTINGS
@given(st.lists(count_texts, min_size=1, max_size=30))
def test_count_rules_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", parse_count("t").alias("s"), parse_count_literal("t").alias("l")).collect()
    for row in got:
        assert row["s"] == scaled(row["t"]), row
        assert row["l"] == literal(row["t"]), row


key_part = st.sampled_from([None, "", "a", "b", "No Title Data Available"])
times = st.one_of(st.none(), st.integers(0, 3).map(lambda h: dt.datetime(2024, 2, 1, h)))
rows = st.lists(
    st.tuples(key_part, key_part, key_part, key_part, times, st.one_of(st.none(), st.integers(0, 5)), st.text("xyz", max_size=2)),
    min_size=1,
    max_size=40,
)
SCHEMA = "unique_id string, title string, description string, tag_list string, ingest_ts timestamp, seq long, other string"


def first_by_brute_force(data, descending):
    groups = defaultdict(list)
    for r in data:
        groups[r[:4]].append(r)

    def order(r):
        ts, seq = r[4], r[5]
        if descending:
            return ((ts is None), -(ts.timestamp() if ts else 0), (seq is None), -(seq or 0), (r[6] is None), r[6] or "")
        return ((ts is None), (ts.timestamp() if ts else 0), (seq is None), (seq or 0), (r[6] is None), r[6] or "")

    return sorted((min(g, key=order) for g in groups.values()), key=repr)


@SETTINGS
@given(rows)
def test_dedup_rows_matches_brute_force(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    got = sorted((tuple(r) for r in ops.dedup_rows(df).collect()), key=repr)
    assert got == first_by_brute_force(data, descending=False)


@SETTINGS
@given(rows)
def test_latest_per_key_matches_brute_force(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    keys = ["unique_id", "title", "description", "tag_list"]
    got = sorted((tuple(r) for r in ops.latest_per_key(df, keys).collect()), key=repr)
    assert got == first_by_brute_force(data, descending=True)


@SETTINGS
@given(rows)
def test_dedup_is_idempotent_and_partition_free(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    once = ops.dedup_rows(df)
    again = ops.dedup_rows(once)
    spread = ops.dedup_rows(df.repartition(7))
    a, b, c = (sorted((tuple(r) for r in x.collect()), key=repr) for x in (once, again, spread))
    assert a == b == c


@SETTINGS
@given(rows)
def test_require_non_null_matches_brute_force(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    got = sorted((tuple(r) for r in ops.require_non_null(df).collect()), key=repr)
    want = sorted((r for r in data if sum(v is not None for v in r[1:4]) >= 2), key=repr)
    assert got == want
