"""More operators against plain-Python brute force on generated rows."""

import datetime as dt
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pinwheel.plans.serving import merge_serving
from pinwheel.plans.topic import one_side_only
from pinwheel.schema import CLEAN_COLUMNS, CLEAN_SCHEMA
from pinwheel.sources.objects import latest_objects

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
part = st.sampled_from([None, "", "a", "b"])
pairs = st.lists(st.tuples(part, part), max_size=15)


@SETTINGS
@given(pairs, pairs)
def test_one_side_only_matches_sets(spark, left, right):
    l_df = spark.createDataFrame(left or [(None, None)], "x string, y string").limit(len(left))
    r_df = spark.createDataFrame(right or [(None, None)], "x string, y string").limit(len(right))
    got = {(r["x"], r["y"], r["side"]) for r in one_side_only(l_df, r_df, ["x", "y"], "L", "R").collect()}
    want = {(x, y, "L") for x, y in set(left) - set(right)} | {(x, y, "R") for x, y in set(right) - set(left)}
    assert got == want


def clean_row(key, other):
    # Made-up clean rows for the test: key parts plus one varying non-key column.
    uid, title = key
    return (uid, title, "d", other, "t", "image", None, True, "/data/x", "diy")


rows = st.lists(st.tuples(st.tuples(part, part), st.integers(0, 3)), max_size=15)


@SETTINGS
@given(rows, rows)
def test_merge_serving_matches_brute_force(spark, served, incoming):
    s_rows = [clean_row(k, o) for k, o in served]
    i_rows = [clean_row(k, o) for k, o in incoming]
    s_df = spark.createDataFrame(s_rows, CLEAN_SCHEMA)
    i_df = spark.createDataFrame(i_rows, CLEAN_SCHEMA)
    got = [tuple(r) for r in merge_serving(s_df, i_df).collect()]
    def key(r):
        return (r[0], r[1], r[2], r[4])

    assert len(got) == len({key(r) for r in got})
    assert {key(r) for r in got} == {key(r) for r in s_rows} | {key(r) for r in i_rows}
    served_keys = {key(r) for r in s_rows}
    for r in got:
        assert r in (s_rows if key(r) in served_keys else i_rows)
    assert CLEAN_COLUMNS == tuple(merge_serving(s_df, i_df).columns)


versions = st.lists(
    st.tuples(st.sampled_from(["raw_data/year=2024/month=02/day=01/a.json", "raw_data/year=2024/month=02/day=02/b.json", "x/b.json"]),
              st.integers(0, 3), st.text("xyz", max_size=2)),
    min_size=1, max_size=15,
)


@SETTINGS
@given(versions)
def test_latest_objects_matches_brute_force(spark, data):
    base = dt.datetime(2024, 2, 1)
    listing = [(f"v{i}", k, base + dt.timedelta(hours=h), len(b), b) for i, (k, h, b) in enumerate(data)]
    df = spark.createDataFrame(listing, "version_id string, object_key string, last_modified timestamp, size_bytes long, body string")
    got = {r["object_key"]: r for r in latest_objects(df).collect()}
    newest = {}
    for v in listing:
        newest[v[1]] = max(newest.get(v[1], v[2]), v[2])
    assert set(got) == set(newest)
    for k, r in got.items():
        assert r["last_modified"] == newest[k]
        assert r["body"] in {v[4] for v in listing if v[1] == k and v[2] == newest[k]}
        m = re.search(r"year=([^/]*)/month=[^/]*/day=([^/]*)/", k)
        assert (r["year"], r["day"]) == (m.groups() if m else (None, None))
    assert Counter(r["object_key"] for r in latest_objects(df).collect()) == Counter(set(newest))
