"""The shared cleaning on hand-written archive rows, and its laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pinwheel import operators as ops
from pinwheel.plans.daily import clean_day, clean_days
from pinwheel.schema import ARCHIVE_SCHEMA, CLEAN_COLUMNS, DEDUP_KEYS

# Hand-written pin rows, made up for the test: one base record and the change each row makes.
TS = dt.datetime(2024, 1, 5, 12, 0, tzinfo=dt.timezone.utc)
BASE = dict(
    category="diy", index=1, unique_id="a-1", title="Shelf", description="Oak shelf", follower_count="25k",
    tag_list="wood,home", is_image_or_video="image", image_src="https://img.example.com/1.jpg", downloaded=1,
    save_location="Local save in /data/diy", ingest_ts=TS, seq=None, year="2024", month="01", day="05",
)
CHANGES = {
    1: {},
    2: {"follower_count": "26k"},
    3: {"title": "Shelf v2"},
    4: {"unique_id": "b-1", "title": "No Title Data Available"},
    5: {"unique_id": "b-1", "title": None},
    6: {"unique_id": "c-1", "title": "No Title Data Available", "description": "No description available Story format"},
    7: {"unique_id": "d-1", "follower_count": "User Info Error", "image_src": "Image src error.", "downloaded": 0},
    8: {"unique_id": "e-1", "title": "", "description": "no description available story format",
        "tag_list": "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e"},
    9: {"unique_id": None},
    10: {"unique_id": "a_1", "is_image_or_video": "multi-video(story page format)", "downloaded": 2},
}


def rows(spark, seqs):
    data = []
    for seq in seqs:
        rec = dict(BASE, seq=seq, **CHANGES[seq])
        data.append(tuple(rec[f.name] for f in ARCHIVE_SCHEMA.fields))
    return spark.createDataFrame(data, ARCHIVE_SCHEMA)


@pytest.fixture(scope="module")
def archive(spark):
    return rows(spark, range(1, 11))


def test_clean_records_hand_rows(archive):
    out = ops.clean_records(archive, order_by=("seq",)).collect()
    by_key = {(r["unique_id"], r["title"]): r for r in out}
    assert len(out) == 7
    first = by_key[("a-1", "Shelf")]
    assert (first["follower_count"], first["downloaded"], first["save_location"]) == (25000, True, "/data/diy")
    assert ("a-1", "Shelf v2") in by_key
    assert ("b-1", None) in by_key and ("c-1", None) not in by_key
    d1 = by_key[("d-1", "Shelf")]
    assert (d1["follower_count"], d1["image_src"], d1["downloaded"]) == (None, None, False)
    e1 = by_key[("e-1", "")]
    assert e1["tag_list"] is None and e1["description"] == "no description available story format"
    assert (None, "Shelf") in by_key
    a_1 = by_key[("a_1", "Shelf")]
    assert (a_1["is_image_or_video"], a_1["downloaded"]) == ("multi-video", True)


def test_earliest_arrival_wins(archive):
    out = ops.clean_records(archive, order_by=("seq",)).filter(F.col("unique_id") == "a-1").collect()
    assert sorted(r["follower_count"] for r in out) == [25000, 25000]


def test_daily_clean_hand_rows(spark):
    day = rows(spark, [s for s in range(1, 11) if s != 9])
    out = {r["unique_id"]: r for r in clean_day(day).collect()}
    assert set(out) == {"b-1", "d-1", "e-1", "a_1"}
    assert out["b-1"]["title"] is None


def test_clean_days_equals_clean_day_per_day(spark, tables):
    from pinwheel.sources.tables import read_table

    archive = read_table(spark, tables, "pin_archive")
    days = [r[0] for r in archive.select("day").distinct().limit(3).collect()]
    all_days = clean_days(archive)
    for d in days:
        one = clean_day(archive.filter(F.col("day") == d)).collect()
        same = all_days.filter(F.col("day") == d).select(*CLEAN_COLUMNS).collect()
        assert sorted(map(tuple, one), key=repr) == sorted(map(tuple, same), key=repr)


def test_idempotent_on_keys(spark, tables):
    from pinwheel.sources.tables import read_table

    archive = read_table(spark, tables, "pin_archive")
    once = ops.clean_records(archive)
    keys = sorted(map(tuple, once.select(*DEDUP_KEYS).collect()), key=repr)
    twice = ops.clean_records(once.withColumn("ingest_ts", F.lit(None).cast("timestamp")).withColumn("seq", F.lit(None).cast("bigint")))
    assert sorted(map(tuple, twice.select(*DEDUP_KEYS).collect()), key=repr) == keys


def test_independent_of_partitioning(spark, tables):
    from pinwheel.sources.tables import read_table

    archive = read_table(spark, tables, "pin_archive")
    a = sorted(map(tuple, ops.clean_records(archive).collect()), key=repr)
    b = sorted(map(tuple, ops.clean_records(archive.repartition(13, "title")).collect()), key=repr)
    assert a == b


def test_filter_runs_before_the_dedup(spark, tables):
    from pinwheel.sources.tables import read_table

    plan = ops.clean_records(read_table(spark, tables, "pin_archive"))._jdf.queryExecution().executedPlan().toString()
    exchange = plan.find("Exchange")
    assert "atleastnnonnulls" in plan[exchange:], "the sparse-row filter should sit below the shuffle"
    assert "WindowGroupLimit" in plan[exchange:], "a partial top-1 per key should run before the shuffle"
