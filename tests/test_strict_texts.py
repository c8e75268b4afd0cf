"""Texts that only begin like a record or a count."""

import json

import pytest
from pyspark.sql import functions as F

from pinwheel.functions.counts import parse_count, parse_count_literal
from pinwheel.operators.records import parse_json, validate_records
from pinwheel.schema import RECORD_FIELDS
from pinwheel.sources.objects import object_records

RECORD = json.dumps({f: 1 if f in ("index", "downloaded") else f for f in RECORD_FIELDS})


def test_counts_with_a_line_break_do_not_parse(spark):
    df = spark.createDataFrame([("25k\n",), ("25k\r\n",), ("25\u2028",), ("25",)], "c string")
    assert [tuple(r) for r in df.select(parse_count("c"), parse_count_literal("c")).collect()] == [(None, None)] * 3 + [(25, 25)]


def test_only_the_field_that_repeats_a_key_fails(spark):
    twice = '{"a": 1, "a": 2}'
    extra, tags = RECORD[:-1] + f', "more": {twice}}}', RECORD.replace('"tag_list": "tag_list"', f'"tag_list": {twice}')
    df = spark.createDataFrame([(1, extra), (2, tags), (3, RECORD[:-1] + ', "title": "again"}')], "request_id long, body string")
    errors = {r.request_id: r.errors for r in validate_records(df).collect()}
    assert errors == {1: [], 2: ["tag_list"], 3: list(RECORD_FIELDS)}
    folders = df.where("request_id < 3").select("body", F.lit("2024").alias("year"), F.lit("02").alias("month"), F.lit("05").alias("day"))
    assert [r.title for r in object_records(folders).collect()] == ["title", "title"]


def test_whole_valued_fractions(spark):
    body = RECORD.replace('"follower_count": "follower_count"', '"follower_count": 25.0').replace('"index": 1', '"index": 1.0')
    df = spark.createDataFrame([(1, body)], "request_id long, body string")
    checked = validate_records(df).first()
    assert (checked.follower_count, checked["index"], checked.errors) == ("25.0", 1, [])
    row = object_records(df.select("body", F.lit("2024").alias("year"), F.lit("02").alias("month"), F.lit("05").alias("day"))).first()
    assert (row.follower_count, row["index"], row.downloaded) == ("25.0", None, 1)
