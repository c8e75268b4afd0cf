"""Payload checks, topic parsing and JSON encoding on hand-built bodies."""

import json

import pytest

from pinwheel import operators as ops
from pinwheel.schema import RECORD_FIELDS

# A made-up pin record for the test; each case changes one part of it.
BASE = {
    "category": "diy",
    "index": 1,
    "unique_id": "a-1",
    "title": "Shelf",
    "description": "Oak shelf",
    "follower_count": "25k",
    "tag_list": "wood,home",
    "is_image_or_video": "image",
    "image_src": "https://img.example.com/1.jpg",
    "downloaded": 1,
    "save_location": "Local save in /data/diy",
}


def body(**changes):
    rec = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            rec.pop(k)
        else:
            rec[k] = v
    return json.dumps(rec)


ALL = list(RECORD_FIELDS)

# body, expected errors, expected index, expected follower_count
CHECKS = [
    (body(), [], 1, "25k"),
    (body(extra="x"), [], 1, "25k"),
    (body(index="7"), [], 7, "25k"),
    (body(index=" -7 "), [], -7, "25k"),
    (body(index=7.9), [], 7, "25k"),
    (body(index=-7.9), [], -7, "25k"),
    (body(index="x"), ["index"], None, "25k"),
    (body(index="7.0"), ["index"], None, "25k"),
    (body(index=3000000000), ["index"], None, "25k"),
    (body(follower_count=25), [], 1, "25"),
    (body(title=...), ["title"], 1, "25k"),
    (body(title=None), ["title"], 1, "25k"),
    (body(title=True), [], 1, "25k"),
    (body(tag_list=["a"]), ["tag_list"], 1, "25k"),
    (body(tag_list={"a": 1}), ["tag_list"], 1, "25k"),
    (body(downloaded=None, title=...), ["title", "downloaded"], 1, "25k"),
    ('{"category": "diy", "category": "art"}', ALL, None, None),
    ('{"category": "diy", "ind', ALL, None, None),
    ("", ALL, None, None),
    ("[1, 2]", ALL, None, None),
    ('"text"', ALL, None, None),
    (None, ALL, None, None),
]


@pytest.fixture(scope="module")
def checked(spark):
    df = spark.createDataFrame([(i, b) for i, (b, *_rest) in enumerate(CHECKS)], "request_id long, body string")
    return {r["request_id"]: r for r in ops.validate_records(df).collect()}


@pytest.mark.parametrize("i", range(len(CHECKS)))
def test_check_record(checked, i):
    _body, errors, index, count = CHECKS[i]
    row = checked[i]
    assert row["errors"] == errors
    assert row["index"] == index
    assert row["follower_count"] == count
    for f in RECORD_FIELDS:
        assert (row[f] is None) == (f in errors)


def test_boolean_title_is_its_json_text(checked):
    assert checked[12]["title"] == "true"


# body, expected index, expected title, expected tag_list
PARSES = [
    (body(), 1, "Shelf", "wood,home"),
    (body(index="7"), None, "Shelf", "wood,home"),
    (body(index=7.9), None, "Shelf", "wood,home"),
    (body(index=3000000000), None, "Shelf", "wood,home"),
    (body(title=25), 1, "25", "wood,home"),
    (body(tag_list=["a"]), 1, "Shelf", '["a"]'),
    (body(title=...), 1, None, "wood,home"),
    ('{"category": "diy", "ind', None, None, None),
    ("[1]", None, None, None),
    ("", None, None, None),
    (None, None, None, None),
]


def test_parse_json(spark):
    rows = [(0, i, None if b is None else b.encode()) for i, (b, *_r) in enumerate(PARSES)]
    df = spark.createDataFrame(rows, "partition int, offset long, value binary").selectExpr(
        "'t' AS topic", "partition", "offset", "value"
    )
    got = {r["offset"]: r for r in ops.parse_json(df).collect()}
    for i, (_b, index, title, tags) in enumerate(PARSES):
        assert (got[i]["index"], got[i]["title"], got[i]["tag_list"]) == (index, title, tags), i


def test_encode_json_round_trip(spark):
    # Made-up records for the test, one with NULLs and non-ASCII text.
    recs = [dict(BASE), dict(BASE, title=None, index=None, description="Café \"quoted\"\n")]
    df = spark.createDataFrame([tuple(r[f] for f in RECORD_FIELDS) + (i,) for i, r in enumerate(recs)],
                               ", ".join(f"{f} {'int' if f in ('index', 'downloaded') else 'string'}" for f in RECORD_FIELDS) + ", seq long")
    out = {r["seq"]: r["value"] for r in ops.encode_json(df).collect()}
    for i, rec in enumerate(recs):
        parsed = json.loads(out[i])
        assert list(parsed) == list(RECORD_FIELDS)
        assert parsed == rec
