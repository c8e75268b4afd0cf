"""The record-model check against a plain-Python statement of its rules, on generated payloads."""

import json
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pinwheel import operators as ops
from pinwheel.schema import INT_FIELDS, RECORD_FIELDS

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
MISSING = object()

values = st.one_of(
    st.just(MISSING),
    st.none(),
    st.text(alphabet="ab -+07", max_size=6),
    st.integers(-(2**40), 2**40),
    st.floats(-1e6, 1e6, allow_nan=False).map(lambda f: round(f, 2)),
    st.booleans(),
    st.lists(st.integers(0, 3), max_size=2),
    st.dictionaries(st.sampled_from("xy"), st.integers(0, 3), max_size=1),
)
records = st.fixed_dictionaries({f: values for f in RECORD_FIELDS})
# Made-up payload texts for the test: generated records, plus junk and repeated keys.
payloads = st.one_of(
    records.map(lambda r: json.dumps({k: v for k, v in r.items() if v is not MISSING})),
    records.map(lambda r: json.dumps({k: v for k, v in r.items() if v is not MISSING})[:-3]),
    st.sampled_from(["", "[]", "null", "7", '"x"', '{"category": "a", "category": "b"}']),
)

INT_TEXT = re.compile(r"[ \t\n\r\f]*([+-]?[0-9]+)[ \t\n\r\f]*")


def expected(text):
    try:
        pairs = json.loads(text, object_pairs_hook=lambda kv: kv)
    except (ValueError, TypeError):
        return {f: None for f in RECORD_FIELDS}, list(RECORD_FIELDS)
    if not isinstance(pairs, list) or (pairs and not isinstance(pairs[0], tuple)) or len({k for k, _ in pairs}) != len(pairs):
        return {f: None for f in RECORD_FIELDS}, list(RECORD_FIELDS)
    rec = dict(pairs)
    out = {}
    for f in RECORD_FIELDS:
        v = rec.get(f)
        if f in INT_FIELDS:
            if isinstance(v, bool) or v is None or isinstance(v, (list, tuple, dict)):
                r = None
            elif isinstance(v, int):
                r = v
            elif isinstance(v, float):
                r = math.trunc(v)
            else:
                m = INT_TEXT.fullmatch(v)
                r = int(m.group(1)) if m else None
            out[f] = r if r is not None and -(2**31) <= r < 2**31 else None
        else:
            if isinstance(v, str):
                out[f] = v
            elif isinstance(v, bool):
                out[f] = "true" if v else "false"
            elif isinstance(v, int):
                out[f] = str(v)
            elif isinstance(v, float):
                out[f] = repr(v) if v != int(v) else None  # whole-valued floats are checked separately
            else:
                out[f] = None
    return out, [f for f in RECORD_FIELDS if out[f] is None and not _whole_float(rec.get(f), f)]


def _whole_float(v, f):
    return f not in INT_FIELDS and isinstance(v, float) and not isinstance(v, bool) and v == int(v)


@SETTINGS
@given(st.lists(payloads, min_size=1, max_size=25))
def test_check_matches_python_rules(spark, bodies):
    df = spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string")
    got = {r["request_id"]: r for r in ops.validate_records(df).collect()}
    for i, body in enumerate(bodies):
        want, errors = expected(body)
        row = got[i]
        assert row["errors"] == errors, (body, row["errors"], errors)
        for f in RECORD_FIELDS:
            if _whole_float(json.loads(body).get(f) if errors != list(RECORD_FIELDS) else None, f):
                assert row[f] is not None
            else:
                assert row[f] == want[f], (body, f, row[f], want[f])


def parse_expected(text):
    try:
        obj = json.loads(text)
    except (ValueError, TypeError):
        obj = None
    if not isinstance(obj, dict):
        return {f: None for f in RECORD_FIELDS}
    out = {}
    for f in RECORD_FIELDS:
        v = obj.get(f)
        if f in INT_FIELDS:
            ok = isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31
            out[f] = v if ok else None
        elif v is None or isinstance(v, str):
            out[f] = v
        elif isinstance(v, bool):
            out[f] = "true" if v else "false"
        elif isinstance(v, (int, float)):
            out[f] = v  # compared as a number: the JSON text's spelling is open
        else:
            out[f] = v  # arrays and objects: compared as parsed JSON
    return out


@SETTINGS
@given(st.lists(payloads.filter(lambda p: '"category": "a", "category"' not in p), min_size=1, max_size=25))
def test_parse_matches_python_rules(spark, bodies):
    rows = [(0, i, b.encode()) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "partition int, offset long, value binary").selectExpr("'t' AS topic", "*")
    got = {r["offset"]: r for r in ops.parse_json(df).collect()}
    for i, body in enumerate(bodies):
        want = parse_expected(body)
        for f in RECORD_FIELDS:
            g, w = got[i][f], want[f]
            if isinstance(w, (list, dict)) or (isinstance(w, (int, float)) and not isinstance(w, bool) and f not in INT_FIELDS):
                assert g is not None and json.loads(g) == w, (body, f, g, w)
            else:
                assert g == w, (body, f, g, w)
